"""A five-stage pipeline that converts raw documents into training tokens.

Each stage takes a Spark session, the previous stage's output, and the directory containing
``labels`` and ``benchmark``. Every stage except the last preserves all input columns, regardless
of their names.

Null or empty texts pass through the three middle stages and produce no tokens. Texts are never
truncated. Deduplication keeps the smallest id, with null ids sorted last; rows with the same id and
text are reduced to one by the third stage. Empty input produces empty output. See the operators in
``ledgerspark.llm`` for details.

Running ``corpus_pipeline.py DATA_DIR OUT_DIR`` checkpoints every stage so the run can be resumed.
"""

from argparse import ArgumentParser
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm.bpe import encode_documents
from ledgerspark.llm.decontamination import drop_contaminated
from ledgerspark.llm.jaccard_join import drop_near_duplicates
from ledgerspark.llm.line_dedup import drop_duplicate_lines
from ledgerspark.llm.queries import (
    read_table,
    train_toxicity_model,
    load_word_vocabulary,
)
from ledgerspark.llm.stages import StageResult, run_stages
from ledgerspark.llm.toxicity import drop_toxic
from ledgerspark.llm.workspace import get_process_workspace, temporary
from ledgerspark.session import build_session

INPUTS = ("documents", "labels", "benchmark")


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the labelled documents and drop documents it flags."""
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans, update ``n_chars``, and drop newly empty documents."""
    return drop_duplicate_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, ``token_ids`` and decoded text's SHA-256."""
    return encode_documents(
        docs, load_word_vocabulary(), ["token_ids", "decoded"]
    ).selectExpr(
        "doc_id", "n_tokens", "token_ids", "sha2(decoded, 256) as decoded_sha256"
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with temporary(spark) as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.save(stage(spark, docs, sf_dir))
        return get_process_workspace(spark).save(STAGES[-1][1](spark, docs, sf_dir))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, out_dir: str
) -> Iterator[StageResult]:
    """Like ``run``, but checkpoint the results in ``out_dir`` and skip completed stages."""
    return run_stages(spark, STAGES, sf_dir, INPUTS, out_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's name, status, row count and path."""
    parser = ArgumentParser(description="Turn raw documents into training tokens.")
    parser.add_argument(
        "data_dir", help=f"the folder with the tables {', '.join(INPUTS)}"
    )
    parser.add_argument(
        "out_dir", help="a shared folder for the results; name it again to resume"
    )
    args = parser.parse_args(argv)
    for result in run_with_checkpoints(build_session(), args.data_dir, args.out_dir):
        status = "reused" if result.is_reused else "written"
        print(result.name, status, result.rows, result.path, sep="\t", flush=True)


if __name__ == "__main__":
    main()

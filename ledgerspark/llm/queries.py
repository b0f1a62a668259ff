"""Queries that run each operator with its production settings on a directory of Parquet tables.

The directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``. Large
outputs are reported as SHA-256 digests to make results easy to compare across runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import pii, toxicity
from ledgerspark.llm.bpe import WordBpe, encode_documents
from ledgerspark.llm.decontamination import find_contamination
from ledgerspark.llm.html_extraction import extract_main_text
from ledgerspark.llm.jaccard_join import cluster_near_duplicates
from ledgerspark.llm.line_dedup import remove_duplicate_lines
from ledgerspark.llm.pitman_yor import fit_pitman_yor
from ledgerspark.llm.suffix_dedup import remove_duplicate_passages
from ledgerspark.llm.top_k import quantise, top_k_search

VOCABULARY_FILE = "word_bpe_49k.json"

_LANGUAGE_MODEL_FOLDS = 10
_TOXICITY_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` is in the holdout fold. Null ids are never held out."""
    return F.expr(f"nvl(crc32(string(doc_id)) % {num_folds} = 0, false)")


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity classifier, excluding the held-out labels."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    return toxicity.fit_toxicity(docs, labels.filter(~is_held_out(_TOXICITY_FOLDS)))


def load_word_vocabulary(vocab_dir: str | None = None) -> WordBpe:
    """Load the BPE vocabulary from ``vocab_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return WordBpe.from_file(
        os.path.join(vocab_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def pitman_yor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(_LANGUAGE_MODEL_FOLDS)
    model = fit_pitman_yor(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a classifier trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs, train_toxicity_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        is_held_out(_TOXICITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of three or more lines, keeping the first occurrence."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_lines(docs).select(
        "doc_id", "n_lines", "n_lines_removed", "text"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence."""
    deduplicated_docs = remove_duplicate_passages(
        read_table(spark, data_dir, "documents")
    )
    spans_sql = (
        "array_join(transform(spans, span -> concat(span.start, ':', span.end)), ',')"
    )
    return deduplicated_docs.withColumn("spans", F.expr(spans_sql))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256",
        "n_hit > 0 as contaminated",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(
        docs, load_word_vocabulary(), ["token_bytes", "decoded"]
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_bytes, 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", 256).alias("embedding")
    )
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 0.85 Jaccard similarity over four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, shingle_words=4, threshold=0.85).drop(
        "is_first"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the high-confidence kinds."""
    kinds = [recogniser.kind for recogniser in pii.HIGH_CONFIDENCE_RECOGNISERS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return pii.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )

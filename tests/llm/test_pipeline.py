"""Test the pipeline end to end on a synthetic corpus with one test case per stage."""

from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_words
from tests.support.frames import assert_same_rows, create_df, collect_rows

TOXIC, COPY, QUOTING, NEAR_COPY, LEAKING = range(500, 505)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = Random(4)

    def generate_text(num_lines, line_suffix=""):
        return "\n".join(
            " ".join(generate_words(rng, 120 // num_lines, 400)) + line_suffix
            for _ in range(num_lines)
        )

    rows = [
        (i, generate_text(4, " nincompoop" if i % 4 == 0 else "")) for i in range(120)
    ]
    single_line = generate_text(1)
    benchmark_text = " ".join(generate_words(rng, 12))
    rows += [
        (200, single_line),
        (NEAR_COPY, f"{single_line} too"),
        (TOXIC, generate_text(4, " Nincompoop")),
    ]
    rows += [(COPY, rows[1][1]), (QUOTING, f"own line\n{rows[2][1]}")]
    rows += [(LEAKING, f"{generate_text(2)} {benchmark_text}"), *EDGE_CASE_ROWS]
    labels = [(i, int(i % 4 == 0)) for i in range(120)]
    tables = {
        "documents": documents(spark, rows),
        "labels": create_df(spark, {"doc_id": "bigint", "toxic": "int"}, labels),
        "benchmark": create_df(
            spark, {"item_id": "bigint", "text": "string"}, [(1, benchmark_text)]
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder, tmp_path):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    removed_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert output_df.dtypes == docs_df.dtypes
        removed_df = docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        removed_ids.append(sorted(doc_id for (doc_id,) in collect_rows(removed_df)))
        docs_df = output_df
    assert removed_ids == [
        [*range(0, 120, 4), TOXIC],
        [COPY],
        [NEAR_COPY, 9007],
        [LEAKING],
    ]
    assert docs_df.filter(f"doc_id = {QUOTING}").first().text == "own line"

    tokens_df = corpus_pipeline.run(spark, folder)
    assert_same_rows(
        tokens_df.selectExpr("doc_id", "n_tokens > 0", "n_tokens = size(token_ids)"),
        docs_df.selectExpr("doc_id", r"nvl(text rlike '\\S', false)", "true"),
    )


def test_cli_writes_expected_tokens_and_reuses_output_on_rerun(
    spark, folder, tmp_path, capsys
):
    for status in ("written", "reused"):
        corpus_pipeline.main([folder, str(tmp_path)])
        lines = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
        assert [line[:2] for line in lines] == [
            [name, status] for name, _ in corpus_pipeline.STAGES
        ]
    *_, row_count, path = lines[-1]
    assert spark.read.parquet(path).count() == int(row_count)
    columns = ("doc_id", "string(token_ids)", "decoded_sha256")
    assert_same_rows(
        spark.read.parquet(path).selectExpr(*columns),
        corpus_pipeline.run(spark, folder).selectExpr(*columns),
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, documents(spark, []), folder).count() == 0, name

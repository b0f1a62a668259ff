"""Test joining findings back to their document rows."""

import pytest

from ledgerspark.llm import documents as module
from ledgerspark.llm.documents import (
    KEY_COLUMNS,
    ROW_COLUMN,
    Findings,
    with_document_key,
)
from ledgerspark.llm.workspace import get_process_workspace, temporary
from ledgerspark.sources import files
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support.frames import assert_same_rows


@pytest.fixture
def rows(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *((i, f"text {i}") for i in range(3000))]
    )
    return with_document_key(docs_df, "doc_id", "text").drop(ROW_COLUMN)


@pytest.fixture
def findings(spark, as_if_large, rows):
    findings_df = (
        rows.filter("doc % 10 = 7")
        .selectExpr(*KEY_COLUMNS, "length(text) as found")
        .distinct()
    )
    return Findings.save(get_process_workspace(spark), findings_df)


@pytest.mark.parametrize(
    ("how", "bitmaps"), [("left", 9), ("anti", 1), ("inner", 9), ("left", 0)]
)
def test_attaching_large_findings_matches_plain_join(
    rows, findings, monkeypatch, how, bitmaps
):
    monkeypatch.setattr(module, "_MOST_BITMAPS", bitmaps)
    monkeypatch.setattr(module, "_BITS_PER_DOCUMENT", 1000)
    assert_same_rows(
        findings.attach_to(rows, how), rows.join(findings.table, list(KEY_COLUMNS), how)
    )


def test_join_prefilter_has_few_false_positives(rows, findings):
    assert (
        findings.rows
        <= findings._mark_suspects(rows).filter("is_suspect").count()
        < 400
    )


def test_temporary_workspace_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with temporary(spark) as workspace:
        assert workspace.save(spark.range(3)).count() == 3
    assert workspace.folder.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not files.exists(spark, workspace.folder)

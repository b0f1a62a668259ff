"""Test the queries on the sample tables against SQL or pure Python reference implementations."""

import os
import re
import struct
import zlib
from hashlib import sha256
from html import unescape

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ledgerspark.llm import queries, statements
from tests.llm import test_suffix_dedup
from tests.llm.test_pii import REFERENCE_RULES, reference_pii_spans
from tests.support.frames import assert_same_rows, collect_rows

SQL_BY_QUERY = {
    queries.deduplicated_lines: statements.DEDUPLICATED_LINES_SQL,
    queries.benchmark_contamination: statements.BENCHMARK_CONTAMINATION_SQL,
    queries.nearest_vectors: statements.NEAREST_VECTORS_SQL,
    queries.near_duplicate_classes: statements.NEAR_DUPLICATE_CLASSES_SQL,
}


@pytest.fixture(scope="module")
def folder(test_data):
    return str(test_data / "sf0.01")


def read_input_rows(folder, table, *columns):
    return collect_rows(
        pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    )


def digest(value):
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "embeddings"):
            conn.sql(f"create view {table} as from '{folder}/{table}.parquet'")
        expected = conn.sql(SQL_BY_QUERY[query])
        result_df = query(spark, folder)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, folder
):
    scores = queries.pitman_yor_scores(spark, folder).toArrow().to_pandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    held_out = scores[scores.held_out]
    assert held_out.score.sum() > 0.95 * held_out.base_score.sum()


def test_predicts_toxicity_on_held_out_documents(spark, folder):
    labels = dict(read_input_rows(folder, "labels", "doc_id", "toxic"))
    scored_rows = collect_rows(queries.toxicity_scores(spark, folder))
    assert len(scored_rows) == len(read_input_rows(folder, "documents", "doc_id"))
    y_true, y_pred = np.array(
        [
            (labels[doc_id], prediction)
            for doc_id, held_out, _, prediction in scored_rows
            if held_out and doc_id in labels
        ]
    ).T
    assert y_pred[y_true == 1].mean() > 0.6 and y_pred[y_true == 0].mean() < 0.05


def test_deduplicated_passages_match_reference(spark, folder):
    expected = test_suffix_dedup.reference_suffix_dedup(
        sorted(read_input_rows(folder, "documents", "doc_id", "text")), 50
    )
    assert_same_rows(
        queries.deduplicated_passages(spark, folder),
        [
            (
                *counts,
                ",".join(f"{span['start']}:{span['end']}" for span in spans),
                text,
            )
            for *counts, spans, text in expected.values()
        ],
    )


def test_bpe_round_trip(spark, folder):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    expected = []
    for doc_id, text in read_input_rows(folder, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                digest(struct.pack(f"<{len(ids)}I", *ids)),
                digest(decoded),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, folder), expected)


def test_extracts_article_text_from_sample_pages(spark, folder):
    texts = dict(
        collect_rows(queries.page_main_texts(spark, folder).select("page_id", "text"))
    )
    pages = read_input_rows(folder, "pages", "page_id", "html")
    assert len(texts) == len(pages)
    for page_id, html in pages:
        blocks = re.split(
            "</?(?:h1|p)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        lines = (
            " ".join(unescape(re.sub("<br?>", " ", block)).split()) for block in blocks
        )
        assert texts[page_id] == "\n".join(filter(None, lines))


def test_pii_detection_matches_reference(spark, folder):
    expected = []
    for doc_id, text in read_input_rows(folder, "documents", "doc_id", "text"):
        spans = reference_pii_spans(text or "")
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (doc_id, *counts, digest(",".join("%s:%d:%d" % span for span in spans)))
        )
    assert_same_rows(queries.personal_data(spark, folder).drop("spans"), expected)

"""Detect benchmark contamination in training documents using winnowing.

On both sides, each word window is fingerprinted by its smallest n-gram hash. Identical windows
select the same n-gram, so joining on fingerprints produces no false negatives. Each candidate is
then expanded to the full windows around it, and only identical windows count as matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import (
    to_list_array,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
)
from ledgerspark.llm.documents import (
    KEY_COLUMNS,
    KEY_DDL,
    ROW_COLUMN,
    SPAN_BYTES,
    Findings,
    with_document_key,
    merge_spans,
    total_span_length,
)
from ledgerspark.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_partitions,
    map_slices,
    slice_batches,
)
from ledgerspark.llm.words import (
    LOWER_CASE_UNPUNCTUATED,
    WinnowingFingerprints,
    TokenizedTexts,
    split_words,
)
from ledgerspark.llm.workspace import get_process_workspace, temporary
from ledgerspark.operators.skew import skew_join

WINDOW_WORDS = 10
NGRAM_WORDS = 5

# Bloom filter bits per benchmark window. The total filter size is capped at 16 MB.
_FILTER_BITS_PER_WINDOW = 1024
_MOST_FILTER_CELLS = 1 << 21

_CANDIDATES_DDL = f"""{KEY_DDL}, doc_id bigint, n_words bigint,
    anchors array<struct<fingerprint: bigint, start: int, size: int, windows: array<bigint>>>"""


@dataclass(frozen=True)
class _Filter:
    """A single-hash Bloom filter of benchmark fingerprints, used to prune rows before the join.

    False positives add rows to the join but do not affect the result.
    """

    cells: np.ndarray

    @classmethod
    def of(cls, windows: DataFrame, num_windows: int) -> "_Filter":
        size = min(num_windows * _FILTER_BITS_PER_WINDOW // 64 + 1, _MOST_FILTER_CELLS)
        nonzero_cells = (
            windows.groupBy(
                F.expr(f"shiftrightunsigned(fingerprint, 6) % {size} as cell")
            )
            .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) as bits"))
            .toArrow()
        )
        cells = np.zeros(size, np.uint64)
        cells[nonzero_cells["cell"].to_numpy()] = (
            nonzero_cells["bits"].to_numpy().view(np.uint64)
        )
        return cls(cells)

    def may_hold(self, fingerprints: np.ndarray) -> np.ndarray:
        cells = self.cells[((fingerprints >> 6) % len(self.cells)).view(np.int64)]
        return (cells >> (fingerprints & 63)) & 1 == 1


def _filter_anchors(
    anchors: WinnowingFingerprints, selection: np.ndarray
) -> WinnowingFingerprints:
    return WinnowingFingerprints(*(column[selection] for column in anchors))


def _expand_anchors(
    words: TokenizedTexts, anchors: WinnowingFingerprints, size: int
) -> np.ndarray:
    """Return the hashes of the windows represented by each anchor, as a flat array."""
    starts = concat_ranges(anchors.first_window, anchors.windows)
    return combine_hashes([words.hashes[starts + shift] for shift in range(size)])


def _build_benchmark_windows(items_df: DataFrame, window: int, gram: int) -> DataFrame:
    """Return each item's ``window`` hashes, with their ``size`` in words and ``fingerprint``."""

    def fingerprint_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            words = split_words(batch["text"], LOWER_CASE_UNPUNCTUATED)
            sizes = np.minimum(words.counts, window)
            for size in set(sizes.tolist()) - {0}:
                anchors = words.winnow(min(gram, size), size)
                anchors = _filter_anchors(anchors, sizes[anchors.text] == size)
                yield {
                    "item": batch["item"].take(
                        np.repeat(anchors.text, anchors.windows)
                    ),
                    "size": size,
                    "fingerprint": np.repeat(anchors.fingerprint, anchors.windows),
                    "window": _expand_anchors(words, anchors, size),
                }

    ddl = "item string, size int, fingerprint bigint, window bigint"
    return map_partitions(items_df, fingerprint_partition, ddl)


def _find_candidates(
    rows: DataFrame, sizes: list[int], gram: int, bloom_filter: _Filter
) -> DataFrame:
    """Return each row's word count and the ``anchors`` that pass the benchmark's Bloom filter."""
    broadcast_filter = rows.sparkSession.sparkContext.broadcast(bloom_filter)

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"], LOWER_CASE_UNPUNCTUATED)
        row_index_arrays, anchor_arrays = [], []
        for size in sizes:
            anchors = words.winnow(min(gram, size), size)
            anchors = _filter_anchors(
                anchors,
                np.flatnonzero(broadcast_filter.value.may_hold(anchors.fingerprint)),
            )
            fields = {
                "fingerprint": anchors.fingerprint.view(np.int64),
                "start": anchors.first_window - words.offsets[anchors.text],
                "size": np.full(len(anchors.text), size),
                "windows": to_list_array(
                    _expand_anchors(words, anchors, size),
                    lengths_to_offsets(anchors.windows),
                ),
            }
            row_index_arrays.append(anchors.text)
            anchor_arrays.append(pa.record_batch(fields).to_struct_array())
        row_indices = np.concatenate(row_index_arrays)
        sorted_anchors = pa.concat_arrays(anchor_arrays).take(
            np.argsort(row_indices, kind="stable")
        )
        offsets = lengths_to_offsets(np.bincount(row_indices, minlength=batch.num_rows))
        passthrough = {name: batch[name] for name in (*KEY_COLUMNS, "doc_id")}
        return passthrough | {
            "n_words": words.counts,
            "anchors": to_list_array(sorted_anchors, offsets),
        }

    return map_slices(rows.drop(ROW_COLUMN), fingerprint_batch, _CANDIDATES_DDL)


def _find_matches(
    rows: DataFrame, items_df: DataFrame, window: int, gram: int
) -> tuple[DataFrame, Findings]:
    """Return all rows with ``n_words``, and the ``spans`` and ``item_ids`` of matched documents."""
    if not 1 <= gram <= window:
        raise ValueError("a gram has at least one word and no more than a window")
    spark = rows.sparkSession
    with temporary(spark) as workspace:
        benchmark_windows_df, metrics = workspace.save_measured(
            _build_benchmark_windows(items_df, window, gram).distinct(),
            sizes=F.collect_set("size"),
            longest_id=F.max(F.octet_length("item")),
        )
        bloom_filter = _Filter.of(benchmark_windows_df, metrics["rows"])
        sizes = sorted({window, *metrics["sizes"]})
        candidates_df = get_process_workspace(spark).save(
            _find_candidates(rows, sizes, gram, bloom_filter)
        )

        candidate_windows_df = (
            candidates_df.selectExpr(*KEY_COLUMNS, "inline(anchors)")
            .selectExpr("*", "posexplode(windows) as (step, window)")
            .selectExpr(
                *KEY_COLUMNS, "fingerprint", "window", "size", "start + step as start"
            )
        )
        matches_df = skew_join(
            candidate_windows_df,
            benchmark_windows_df,
            ["fingerprint", "window", "size"],
            metrics["rows"],
            "inner",
            extra_bytes=metrics["longest_id"] or 0,
        )
        findings_df = matches_df.groupBy(*KEY_COLUMNS).agg(
            F.expr("collect_set(struct(start, start + size as end)) as spans"),
            F.expr("sort_array(collect_set(item)) as item_ids"),
        )
        findings_df = findings_df.withColumn("spans", merge_spans("spans"))
        array_bytes = f"{SPAN_BYTES} * (size(spans) + size(item_ids)) + length(concat_ws('', item_ids))"
        return candidates_df.drop("anchors"), Findings.save(
            get_process_workspace(spark), findings_df, array_bytes
        )


def _select_benchmark_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.selectExpr("string(item_id) as item", "string(text) as text")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find every run of ``window`` words shared with a benchmark item (``item_id``, ``text``).

    A-Z are lowercased, and non-alphanumeric ASCII characters separate words. Items shorter than
    ``window`` form a single window, and items with no words are skipped. ``gram`` is the n-gram
    size; it affects performance but not the result.

    Returns, for each row, ``doc_id``, ``n_words``, the matched word count ``n_hit``, the matched
    ``spans`` (half-open, zero-based word offsets) and the distinct ``item_ids`` as sorted strings.

    Null or empty text has no words, and there is no limit on text length. Items with a null id are
    matched but omitted from ``item_ids``; items that share an id count as one. Null ids and
    duplicate rows in ``docs`` are preserved, and other columns are ignored. An empty benchmark
    matches nothing, and an empty corpus returns an empty DataFrame.
    """
    word_counts_df, findings = _find_matches(
        with_document_key(docs, id_col, text_col),
        _select_benchmark_items(benchmark),
        window,
        gram,
    )
    return findings.attach_to(word_counts_df).select(
        "doc_id",
        "n_words",
        total_span_length("spans").alias("n_hit"),
        F.expr("nvl(spans, array()) as spans"),
        F.expr("nvl(item_ids, array()) as item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, keeping all columns."""
    rows = with_document_key(docs, id_col, text_col)
    _, findings = _find_matches(rows, _select_benchmark_items(benchmark), window, gram)
    return findings.attach_to(rows, "anti").select(f"{ROW_COLUMN}.*")

"""Remove long duplicate passages using a word-level sparse suffix array.

Only suffixes that start at a minimiser are indexed, about one in twenty. Two occurrences of a
sufficiently long passage select the same minimiser, so their suffixes are adjacent in sort order.
Each match is then extended left and right, up to the bounds of the windows that selected the
minimiser.

The suffix array is never materialised on a single node. Suffixes are partitioned by their leading
words (the seed), and each partition is sorted independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import (
    to_list_array,
    argsort_hashes,
    combine_hashes,
    list_offsets,
    list_values,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
)
from ledgerspark.llm.cells import BLOB_DDL, decode_blobs
from ledgerspark.llm.documents import (
    KEY_COLUMNS,
    KEY_DDL,
    ROW_COLUMN,
    SPAN_BYTES,
    SPANS_DDL,
    Findings,
    with_document_key,
    merge_spans,
)
from ledgerspark.llm.tallies import partition_by_shard, decode_keys
from ledgerspark.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    map_slices,
    compute_task_count,
    align_batches_by_key,
)
from ledgerspark.llm.words import PRESERVE_CASE, split_words
from ledgerspark.llm.workspace import Workspace, get_process_workspace, temporary
from ledgerspark.operators.skew import skew_join

PASSAGE_WORDS = 50
SEED_WORDS = 12

# Target number of suffixes per partition when sorting the suffixes of one seed.
PART_SUFFIXES = 1_000

_POSITION_COLUMNS = (*KEY_COLUMNS, "start")
# Minimum and maximum.
_PASSAGES_PER_SHARD = (20_000, 1_000_000)
_ANCHOR_BYTES = 56

# ``start`` is the context's word offset in the document; the suffix begins ``lead`` words later.
_ANCHORS_DDL = f"{KEY_DDL}, seed bigint, start int, lead int, length int"
_SUFFIXES_DDL = (
    f"{KEY_DDL}, part bigint, is_split boolean, start int, lead int, context array<int>"
)
_MATCHES_DDL = f"{KEY_DDL}, start int, end int"
# Passage hashes and their positions.
_UNRESOLVED_DDL = f"shard int, keys {BLOB_DDL}, numbers {BLOB_DDL}"


@dataclass(frozen=True)
class _PassageMatcher:
    passage: int
    seed: int

    def anchors(self, batch: pa.RecordBatch) -> Columns:
        """Return the position of each indexed suffix and the word range its windows cover."""
        words = split_words(batch["text"], PRESERVE_CASE)
        anchors = words.winnow(self.seed, self.passage)
        return {name: batch[name].take(anchors.text) for name in KEY_COLUMNS} | {
            "seed": anchors.fingerprint,
            "start": anchors.first_window - words.offsets[anchors.text],
            "lead": anchors.position - anchors.first_window,
            "length": anchors.windows + self.passage - 1,
        }

    def suffixes(self, batch: pa.RecordBatch) -> Columns:
        """Explode the documents' ``anchors`` and attach their context words as 32-bit hashes."""
        words = split_words(batch["text"], PRESERVE_CASE)
        anchors = pa.RecordBatch.from_struct_array(batch["anchors"].flatten())
        doc_indices = lengths_to_row_indices(np.diff(list_offsets(batch["anchors"])))
        lengths = anchors["length"].to_numpy()
        context = words.hashes[
            concat_ranges(
                words.offsets[doc_indices] + anchors["start"].to_numpy(), lengths
            )
        ]
        return (
            {name: batch[name].take(doc_indices) for name in KEY_COLUMNS}
            | {name: anchors[name] for name in ("part", "is_split", "start", "lead")}
            | {
                "context": to_list_array(
                    context.astype(np.int32), lengths_to_offsets(lengths)
                )
            }
        )

    def matches(self, batch: pa.RecordBatch, num_shards: int) -> Iterator[Columns]:
        """Sort the suffixes of complete partitions and find the spans matching an earlier suffix.

        Suffixes with a long common left context may not be adjacent when sorted by the words that
        follow. They are therefore extended left one word at a time and re-sorted; at each step,
        adjacent suffixes that share a full passage match. If a seed is split across partitions,
        passages with no earlier occurrence are emitted as unresolved, since another partition may
        contain one.
        """
        doc, digest, part, start, lead = (
            batch[name].to_numpy() for name in (*KEY_COLUMNS, "part", "start", "lead")
        )
        is_split = batch["is_split"].to_numpy(zero_copy_only=False)
        lengths = np.diff(list_offsets(batch["context"]))
        max_lead = self.passage - self.seed
        words = np.zeros((len(part), max_lead + self.passage), np.int32)
        words[
            lengths_to_row_indices(lengths), concat_ranges(max_lead - lead, lengths)
        ] = list_values(batch["context"])
        ranks = _dense_ranks(doc, digest, start)

        order = np.argsort(_rows_to_byte_strings(words[:, max_lead:]), kind="stable")
        left, right = np.full((2, len(part)), -1)
        unresolved = []
        for shift in range(max_lead + 1):
            order = order[lead[order] >= shift]
            order = order[np.lexsort((words[order, max_lead - shift], part[order]))]
            rows = order[lengths[order] - lead[order] + shift >= self.passage]
            passages = words[rows, max_lead - shift : max_lead - shift + self.passage]
            runs = run_offsets(part[rows], _rows_to_byte_strings(passages))
            is_duplicate = _is_later_occurrence(ranks[rows], runs)
            duplicates = rows[is_duplicate]
            left[duplicates], right[duplicates] = shift, np.maximum(
                right[duplicates], self.passage - shift
            )
            is_unresolved = is_split[rows] & ~is_duplicate
            positions = [
                column[rows[is_unresolved]]
                for column in (doc, digest, start + lead - shift)
            ]
            hashes = combine_hashes(passages[is_unresolved].T.astype(np.uint64))
            unresolved.append((mix64(hashes), np.column_stack(positions)))

        anchor = start + lead
        spans = {
            "doc": doc,
            "digest": digest,
            "start": anchor - left,
            "end": anchor + right,
        }
        yield {name: column[left >= 0] for name, column in spans.items()}
        hashes, positions = map(np.concatenate, zip(*unresolved, strict=True))
        order = argsort_hashes(hashes)
        yield partition_by_shard(hashes[order], num_shards, positions[order])


def _resolve_cross_partition_matches(unsettled: pa.Table) -> Iterator[Columns]:
    """Yield the positions of passages that have an earlier occurrence in another partition."""
    hashes, _ = decode_keys(unsettled)
    order = argsort_hashes(hashes)
    doc, digest, start = (
        decode_blobs(unsettled["numbers"], np.int64)[0].reshape(-1, 3)[order].T
    )
    is_duplicate = _is_later_occurrence(
        _dense_ranks(doc, digest, start), run_offsets(hashes[order])
    )
    yield {
        "doc": doc[is_duplicate],
        "digest": digest[is_duplicate],
        "start": start[is_duplicate],
    }


def _is_later_occurrence(ranks: np.ndarray, runs: np.ndarray) -> np.ndarray:
    return ranks > np.repeat(np.minimum.reduceat(ranks, runs[:-1]), np.diff(runs))


def _rows_to_byte_strings(rows: np.ndarray) -> np.ndarray:
    """View each matrix row as a single value that NumPy sorts and compares bytewise."""
    return np.ascontiguousarray(rows).view(f"V{rows.shape[1] * rows.itemsize}").ravel()


def _dense_ranks(*columns: np.ndarray) -> np.ndarray:
    order = np.lexsort(columns[::-1])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = lengths_to_row_indices(
        np.diff(run_offsets(*(column[order] for column in columns)))
    )
    return ranks


def _find_shared_anchors(
    workspace: Workspace, texts: DataFrame, matcher: _PassageMatcher
) -> tuple[Findings, int]:
    """Find each document's ``anchors`` with a repeated seed and assign them to salted partitions.

    Also returns the total window count of the seeds that span multiple partitions.
    """
    with temporary(texts.sparkSession) as scratch:
        anchors = scratch.save(map_slices(texts, matcher.anchors, _ANCHORS_DDL))
        window_count = F.sum(F.col("length") - matcher.passage + 1).alias("windows")
        seeds, metrics = scratch.save_measured(
            anchors.groupBy("seed")
            .agg(F.count("*").alias("count"), window_count)
            .filter("count > 1"),
            split=F.expr(f"nvl(sum(if(count > {PART_SUFFIXES}, windows, 0)), 0)"),
        )
        num_partitions_sql = f"ceil(count / {PART_SUFFIXES})"
        anchor_sql = f"""struct(
            xxhash64(seed, pmod(xxhash64({", ".join(_POSITION_COLUMNS)}), {num_partitions_sql})) as part,
            {num_partitions_sql} > 1 as is_split, start, lead, length
        )"""
        shared = skew_join(anchors, seeds, ["seed"], metrics["rows"], "inner").groupBy(
            *KEY_COLUMNS
        )
        shared = shared.agg(F.expr(f"collect_set({anchor_sql}) as anchors"))
        return (
            Findings.save(workspace, shared, f"{_ANCHOR_BYTES} * size(anchors)"),
            metrics["split"],
        )


def _find_duplicate_spans(texts: DataFrame, matcher: _PassageMatcher) -> Findings:
    """Return the merged ``spans`` of duplicate passages for each document that has any."""

    def extract_distinct_suffixes(batch: pa.RecordBatch) -> Columns:
        """Extract suffixes once per key, as duplicate rows all shuffle to the same partitions."""
        ranks = _dense_ranks(*(batch[name].to_numpy() for name in KEY_COLUMNS))
        return matcher.suffixes(batch.take(np.unique(ranks, return_index=True)[1]))

    def find_matches(
        num_shards: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for batch in align_batches_by_key(batches, "part"):
            yield from matcher.matches(batch, num_shards)

    spark = texts.sparkSession
    with temporary(spark) as workspace:
        anchors, num_split_windows = _find_shared_anchors(workspace, texts, matcher)
        num_shards = compute_task_count(spark, num_split_windows, *_PASSAGES_PER_SHARD)
        suffixes = map_slices(
            anchors.attach_to(texts, "inner"), extract_distinct_suffixes, _SUFFIXES_DDL
        )
        partitioned = suffixes.repartition("part").sortWithinPartitions("part")
        match_results = workspace.save(
            map_partitions(
                partitioned,
                partial(find_matches, num_shards),
                f"{_MATCHES_DDL}, {_UNRESOLVED_DDL}",
            )
        )
        spans = match_results.filter("shard is null").select(*_POSITION_COLUMNS, "end")
        if num_split_windows:
            unresolved = match_results.filter("shard is not null").drop(*spans.columns)
            duplicates = map_groups(
                unresolved,
                "shard",
                num_shards,
                _resolve_cross_partition_matches,
                _MATCHES_DDL,
            )
            spans = spans.union(
                duplicates.withColumn("end", F.col("start") + matcher.passage)
            )
        doc_spans = spans.groupBy(*KEY_COLUMNS).agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
        doc_spans = doc_spans.withColumn("spans", merge_spans("spans"))
        return Findings.save(
            get_process_workspace(spark), doc_spans, f"{SPAN_BYTES} * size(spans)"
        )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"], PRESERVE_CASE)
    texts = batch["text"].cast(pa.binary()).to_pylist()
    spans = batch["spans"].to_pylist()
    removed_counts = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(batch["spans"].is_valid().to_numpy(zero_copy_only=False)):
        word_slice = slice(words.offsets[row], words.offsets[row + 1])
        starts = np.append(
            words.starts[word_slice] - words.text_starts[row], len(texts[row])
        )
        segments, byte_offset = [], 0
        for span in spans[row]:
            segments.append(texts[row][byte_offset : starts[span["start"]]])
            byte_offset = starts[span["end"]]
            removed_counts[row] += span["end"] - span["start"]
        texts[row] = b"".join(segments) + texts[row][byte_offset:]
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": removed_counts,
        "spans": [doc_spans or [] for doc_spans in spans],
        "text": texts,
    }


def remove_duplicate_passages(
    docs: DataFrame,
    passage_length: int = PASSAGE_WORDS,
    seed: int = SEED_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove all words covered by a repeat occurrence of ``passage_length`` consecutive words.

    Words are split on ASCII whitespace and compared exactly. The first occurrence, ordered by ID
    and then position, never triggers removal; later ones do, even within the same document.
    ``seed`` is the minimiser length in words and affects performance but not the result.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``n_removed``, the removed
    ``spans`` (half-open, zero-based word offsets) and the ``text`` without those spans or their
    trailing whitespace.

    Null, empty and short texts are unchanged, and long texts are never truncated. Null IDs sort
    last, and different texts with the same ID are ordered by hash. Rows with identical ID and text
    are not treated as duplicates of each other. Other columns are ignored, and empty input produces
    empty output.
    """
    if not 1 <= seed <= passage_length:
        raise ValueError("a seed has at least one word and no more than a passage")
    keyed_docs = with_document_key(docs, id_col, text_col).drop(ROW_COLUMN)
    spans = _find_duplicate_spans(
        keyed_docs.drop("doc_id"), _PassageMatcher(passage_length, seed)
    )
    ddl = f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_DDL}, text string"
    return map_slices(
        spans.attach_to(keyed_docs).drop(*KEY_COLUMNS), _remove_spans, ddl
    )

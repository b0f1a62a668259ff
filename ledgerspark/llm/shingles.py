"""Build per-document shingle sets, sorted by document frequency, for prefix filtering.

Two similar sets must share a shingle in their prefixes, the first few shingles in that order
(Chaudhuri et al. 2006). A document whose prefix shingles occur nowhere else has no near-duplicates,
and documents only need to be compared if they are connected, directly or transitively, by shared
prefix shingles.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import (
    to_list_array,
    ngram_hashes,
    argsort_hashes,
    combine_hashes,
    lengths_to_offsets,
    lengths_to_row_indices,
    row_sums,
    run_offsets,
)
from ledgerspark.llm.cells import BLOB_DDL, decode_blobs, encode_blobs
from ledgerspark.llm.documents import KEY_COLUMNS, KEY_DDL
from ledgerspark.llm.tallies import (
    Layout,
    partition_by_shard,
    pack_blocks,
    decode_keys,
    unpack_blocks,
    decode_responses,
)
from ledgerspark.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_cogroups,
    map_groups,
    map_partitions,
    slice_batches,
)
from ledgerspark.llm.words import LOWER_CASE, split_words
from ledgerspark.llm.workspace import Workspace, temporary

_COUNTS_DDL = f"block bigint, shard int, keys {BLOB_DDL}, numbers {BLOB_DDL}"
_FREQUENCIES_DDL = f"block bigint, shard int, numbers {BLOB_DDL}"
_SETS_DDL = f"""{KEY_DDL}, doc_id bigint, size int,
    shingles array<bigint>, prefix int, short_prefix int, crowd int"""

# Frequencies are only used to sort shingles, so it is safe to cap them at the int32 maximum.
_MAX_FREQUENCY = 2**31 - 1


def _build_inverted_index(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, document index) pairs, sorted by hash."""
    shingles, doc_indices, row_offset = [], [], 0
    for batch in slice_batches([pa.record_batch({"text": texts})], "text", SLICE_BYTES):
        words = split_words(batch["text"], LOWER_CASE)
        shingles.append(ngram_hashes(words.hashes, size)[words.window_starts(size)])
        doc_indices.append(
            row_offset + lengths_to_row_indices(words.window_counts(size))
        )
        for length in range(1, size):
            short_docs = np.flatnonzero(words.counts == length)
            starts = words.offsets[short_docs]
            shingles.append(
                combine_hashes([words.hashes[starts + n] for n in range(length)])
            )
            doc_indices.append(row_offset + short_docs)
        row_offset += len(batch)
    shingles = np.concatenate(shingles)
    doc_indices = np.concatenate(doc_indices, dtype=np.int32)
    order = argsort_hashes(shingles)
    shingles = shingles[order]
    doc_indices = doc_indices[order]
    distinct = run_offsets(shingles, doc_indices)[:-1]
    return shingles[distinct], doc_indices[distinct]


def _count_shingles(
    size: int, shards: int, blocks: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block_id, rows in unpack_blocks(blocks):
        shingles, _ = _build_inverted_index(rows["text"], size)
        runs = run_offsets(shingles)
        counts = np.diff(runs).astype(np.int32)
        yield {"block": block_id} | partition_by_shard(
            shingles[runs[:-1]], shards, counts
        )


def _aggregate_global_counts(rows: pa.Table) -> Iterator[Columns]:
    """Sum the per-block counts and yield the corpus-wide frequencies of each block's shingles."""
    (keys, offsets), (counts, _) = decode_keys(rows), decode_blobs(
        rows["numbers"], np.int32
    )
    order = argsort_hashes(keys)
    runs = run_offsets(keys[order])
    totals = np.minimum(row_sums(counts[order], runs), _MAX_FREQUENCY)
    frequencies = np.empty(len(keys), np.int32)
    frequencies[order] = np.repeat(totals.astype(np.int32), np.diff(runs))
    yield {
        "block": rows["block"],
        "shard": rows["shard"],
        "numbers": encode_blobs(frequencies, offsets),
    }


def _prefix_length(sizes: np.ndarray, min_overlap: Fraction) -> np.ndarray:
    """Return the prefix length needed to intersect any ``min_overlap`` fraction of each set."""
    return sizes + (-sizes * min_overlap.numerator) // min_overlap.denominator + 1


def _sort_sets_by_frequency(
    size: int, threshold: Fraction, block: pa.Table, replies: pa.Table
) -> Iterator[Columns]:
    ((_, rows),) = unpack_blocks([block])
    texts = rows["text"]
    shingles, doc_indices = _build_inverted_index(texts, size)
    frequencies = np.repeat(
        decode_responses(replies, np.int32), np.diff(run_offsets(shingles))
    )
    sizes = np.bincount(doc_indices, minlength=len(texts))
    singleton_counts = np.bincount(doc_indices[frequencies == 1], minlength=len(texts))
    prefix = np.maximum(_prefix_length(sizes, threshold) - singleton_counts, 0) * (
        sizes > 0
    )
    # The overlap is a larger fraction of the smaller set in a pair, so a shorter prefix suffices.
    short_prefix = (
        _prefix_length(sizes, 2 * threshold / (1 + threshold)) - singleton_counts
    )

    shared_indices = np.flatnonzero((frequencies > 1) & (prefix > 0)[doc_indices])
    sort_keys = (
        doc_indices[shared_indices].astype(np.int64) << 32 | frequencies[shared_indices]
    )
    shared_indices = shared_indices[np.argsort(sort_keys, kind="stable")]
    offsets = lengths_to_offsets((sizes - singleton_counts) * (prefix > 0))
    max_prefix_freq = np.zeros(len(texts), np.int32)
    max_prefix_freq[prefix > 0] = frequencies[
        shared_indices[(offsets[:-1] + prefix - 1)[prefix > 0]]
    ]
    yield {name: rows[name] for name in (*KEY_COLUMNS, "doc_id")} | {
        "size": sizes,
        "shingles": to_list_array(shingles[shared_indices], offsets),
        "prefix": prefix,
        "short_prefix": np.clip(short_prefix, 0, prefix),
        "crowd": max_prefix_freq,
    }


def build_shingle_sets(
    workspace: Workspace, rows: DataFrame, size: int, threshold: Fraction
) -> DataFrame:
    """Build and save each keyed row's shingle set, with a unique ``node`` ID and the set ``size``.

    ``shingles`` holds the shingles shared with other rows, in ascending order of frequency. The
    first ``prefix`` of them must intersect any similar set, and the first ``short_prefix`` any
    similar set of equal or greater size. ``crowd`` is the highest document frequency in the prefix.
    ``shingles`` is empty for rows that prefix filtering rules out.
    """
    # Unlike words, shingles rarely repeat, so a block has about as many keys as tokens.
    layout = Layout.of(rows, weight=2)
    with temporary(rows.sparkSession) as scratch:
        blocks = scratch.save(pack_blocks(rows, layout))
        count_func = partial(_count_shingles, size, layout.shards)
        counts = map_partitions(blocks, count_func, _COUNTS_DDL)
        frequencies = scratch.save(
            map_groups(
                counts,
                "shard",
                layout.shards,
                _aggregate_global_counts,
                _FREQUENCIES_DDL,
            )
        )
        sort_func = partial(_sort_sets_by_frequency, size, threshold)
        sets = map_cogroups(
            blocks, frequencies, "block", layout.blocks, sort_func, _SETS_DDL
        )
        return workspace.save(sets.withColumn("node", F.monotonically_increasing_id()))

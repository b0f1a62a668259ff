"""Property-based tests of the array helpers against simple reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from ledgerspark.llm.arrays import argsort_hashes, minimisers, lengths_to_offsets
from ledgerspark.llm.cells import decode_blobs, encode_blobs
from ledgerspark.llm.tasks import slice_batches, align_batches_by_key
from ledgerspark.llm.words import PRESERVE_CASE, split_words

TEXTS = st.lists(st.none() | st.text("ab \né", max_size=90), min_size=1, max_size=8)


@given(TEXTS)
def test_word_hashes_match_iff_words_match(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], PRESERVE_CASE)
    expected = [re.findall(r"[^ \n]+", text or "") for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({digest for _, digest in pairs})
    )


@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 12))
def test_minimisers_select_leftmost_minimum_per_window(values, window_size):
    actual = minimisers(np.array(values, np.uint64) << 32, window_size)
    starts = range(len(values) - window_size + 1)
    assert actual.tolist() == [
        i + int(np.argmin(values[i : i + window_size])) for i in starts
    ]


@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_argsort_hashes_is_stable(values):
    hashes = np.array(values, np.uint64)
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()


@given(st.lists(TEXTS, max_size=4), st.integers(1, 400))
def test_slice_batches_preserves_rows_and_order(batches, limit):
    arrow_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches(arrow_batches, "text", limit)
    ]
    assert sum(slices, []) == sum(batches, [])
    assert all(sum(len(text or "") for text in texts[:-1]) < limit for texts in slices)


@given(st.lists(st.integers(0, 6), min_size=1), st.integers(1, 5))
def test_align_batches_keeps_each_key_in_one_batch(keys, batch_size):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_size)
    aligned = [
        batch["key"].to_pylist() for batch in align_batches_by_key(batches, "key")
    ]
    assert sum(aligned, []) == sorted(keys) and all(aligned)
    assert sum(len(set(batch)) for batch in aligned) == len(set(keys))


@given(st.lists(st.integers(0, 400), min_size=1, max_size=6), st.sampled_from([1, 8]))
def test_small_and_compressed_blobs_round_trip(lengths, planes):
    values = np.arange(sum(lengths), dtype=np.uint64) ** 5
    offsets = lengths_to_offsets(lengths)
    decoded, decoded_offsets = decode_blobs(
        encode_blobs(values, offsets, planes)[1:], np.uint64, planes
    )
    assert decoded.tolist() == values[lengths[0] :].tolist()
    assert np.diff(decoded_offsets).tolist() == lengths[1:]

"""Vectorised tokenization of text batches into word hashes, without a Python object per word."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerspark.llm.arrays import (
    GOLDEN_GAMMA,
    ngram_hashes,
    minimisers,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

_SPACE_BYTE = ord(" ")
_ASCII_WHITESPACE = b" \t\n\v\f\r"
_ASCII_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Hashing is vectorised over 8-byte chunks. The few words longer than this are hashed individually.
_LONG_WORD_BYTES = 64
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and, optionally, A-Z to a-z."""
    table = bytes(_SPACE_BYTE if byte in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


PRESERVE_CASE = _build_translation_table(_ASCII_WHITESPACE, lower_case=False)
LOWER_CASE = _build_translation_table(_ASCII_WHITESPACE, lower_case=True)
LOWER_CASE_UNPUNCTUATED = _build_translation_table(
    _ASCII_NOT_ALPHANUMERIC, lower_case=True
)


class WinnowingFingerprints(NamedTuple):
    """The n-grams selected by winnowing, each with the consecutive windows that selected it."""

    text: np.ndarray
    position: np.ndarray
    fingerprint: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened words of a batch of texts. The words of text ``i`` begin at ``offsets[i]``.

    ``starts`` and ``ends`` are byte offsets in a buffer where text ``i`` is at ``text_starts[i]``.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def window_counts(self, size: int) -> np.ndarray:
        return np.maximum(self.counts - size + 1, 0)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start of every sliding window of ``size`` words that fits within one text."""
        return concat_ranges(self.offsets[:-1], self.window_counts(size))

    def winnow(self, gram_size: int, window_size: int) -> WinnowingFingerprints:
        """Select the n-gram with the smallest hash from every window of ``window_size`` words.

        The selection depends only on the window's words, so texts that share that many consecutive
        words select the same n-gram at the same relative position.
        """
        gram_hashes = ngram_hashes(self.hashes, gram_size)
        starts = self.window_starts(window_size)
        min_positions = minimisers(gram_hashes, window_size - gram_size + 1)[starts]
        runs = run_offsets(min_positions)
        positions = min_positions[runs[:-1]]
        text_ids = np.searchsorted(self.offsets, positions, "right") - 1
        return WinnowingFingerprints(
            text_ids,
            positions,
            gram_hashes[positions],
            starts[runs[:-1]],
            np.diff(runs),
        )


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Tokenize texts using one of the translation tables above. Null texts have no words."""
    texts = texts.fill_null("").cast(pa.binary())
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), b" ")[
        0
    ].as_buffer()
    data = b"".join([b" ", joined, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE_BYTE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1
    hashes = _hash_words(data, starts, ends - starts)
    return TokenizedTexts(
        hashes, np.searchsorted(starts, text_starts), starts, ends, text_starts
    )


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    first_chunk = uint64_view[starts] & _BYTE_MASKS.take(lengths, mode="clip")
    hashes = mix64(first_chunk + lengths.view(np.uint64) * GOLDEN_GAMMA)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = uint64_view[starts[pending] + offset] & _BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes

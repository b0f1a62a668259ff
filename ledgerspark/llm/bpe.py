"""Encode and decode documents with a pretrained BPE vocabulary that uses an end-of-word suffix."""

import json
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerspark.llm.arrays import (
    to_list_array,
    list_offsets,
    list_values,
    lengths_to_offsets,
)
from ledgerspark.llm.cells import to_binary_array
from ledgerspark.llm.documents import select_id_and_text
from ledgerspark.llm.merges import MergeTable
from ledgerspark.llm.tasks import Columns, map_partitions, map_slices

OUTPUTS = {"token_ids": "array<int>", "token_bytes": "binary", "decoded": "string"}

_DECODED_ROWS = 256

# The normaliser and word pattern of the supported tokenizer files. Neither includes whitespace in a
# word, so it is safe to split text on whitespace before applying them.
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

# The Latin blocks are stable across Unicode versions. For other characters, letter classification
# and lowercasing are delegated to ``tokenizers``, whose tables define the vocabulary's words.
_NON_LATIN_PATTERN = r"[^\x00-\x{024F}]"


def _byte_characters() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    substitutes = map(chr, range(256, 512))
    is_printable = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return [
        chr(byte) if is_printable[byte] else next(substitutes) for byte in range(256)
    ]


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if not (
        model.get("type") == "BPE"
        and model.get("end_of_word_suffix")
        and not any(model.get(option) for option in unsupported_options)
        and (spec["normalizer"] or {}).get("normalizers") == _NORMALISERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": _WORD.pattern}
        and not (
            steps[1]["add_prefix_space"] or steps[1]["use_regex"] or spec["decoder"]
        )
        and not any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    ):
        raise ValueError("only lower-casing byte-level BPE with word ends is supported")


class WordBpe:
    """A BPE tokenizer that reads the ``tokenizers`` JSON format and produces identical output."""

    def __init__(self, spec: dict):
        _check_supported(spec)
        model = spec["model"]
        ids = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (ids | self._special).items()
        }
        self._names = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)]
        )
        self._inner_symbol = np.array([ids[char] for char in _byte_characters()])
        self._last_symbol = np.array(
            [ids[char + suffix] for char in _byte_characters()]
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        )
        self.merges = MergeTable(merges, len(self._names))
        self._splitter_json = json.dumps(
            spec
            | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
            | {"pre_tokenizer": spec["pre_tokenizer"]["pretokenizers"][0]}
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "WordBpe":
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Special token strings map to their own ids."""
        chunks = pc.ascii_split_whitespace(texts.fill_null(""))
        chunk_dict = pc.dictionary_encode(chunks.flatten())
        words = self._words(chunk_dict.dictionary)
        word_dict = pc.dictionary_encode(words.flatten())
        chunk_token_ids = _concatenate_token_ids(
            self._encode_words(word_dict.dictionary), word_dict.indices, words
        )
        return _concatenate_token_ids(chunk_token_ids, chunk_dict.indices, chunks)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Convert token ids to space-separated token strings, skipping out-of-vocabulary ids."""
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._names))
        tokens = self._names.take(pa.array(flat_ids, mask=is_unknown))
        offsets = list_offsets(ids)
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        return pc.binary_join(to_list_array(tokens, offsets), " ")

    def _words(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into normalised words. Chunks must not contain ASCII whitespace."""
        fallback_mask = pc.match_substring_regex(chunks, _NON_LATIN_PATTERN)
        for special_token in self._special:
            fallback_mask = pc.or_(
                fallback_mask, pc.match_substring(chunks, special_token)
            )
        words = []
        for chunk, needs_fallback in zip(
            chunks.to_numpy(zero_copy_only=False),
            fallback_mask.to_numpy(zero_copy_only=False).tolist(),
            strict=True,
        ):
            if needs_fallback:
                words.append(tuple(self._unusual_words(chunk)))
            elif (lowercased := chunk.lower()).isalpha():
                words.append((lowercased,))
            else:
                words.append(tuple(_WORD.findall(lowercased)))
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        return to_list_array(
            pa.array(list(chain.from_iterable(words)), pa.string()), offsets
        )

    def _unusual_words(self, chunk: str) -> Iterator[str]:
        for index, part in enumerate(self._around_specials.split(chunk)):
            if index % 2:
                yield part
            elif part:
                normalised = self._splitter.normalizer.normalize_str(part)
                for word, _ in self._splitter.pre_tokenizer.pre_tokenize_str(
                    normalised
                ):
                    yield word

    @cached_property
    def _splitter(self) -> Tokenizer:
        return Tokenizer.from_str(self._splitter_json)

    @cached_property
    def _around_specials(self) -> regex.Pattern:
        longest_first = sorted(self._special, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words as token ids, treating each special token as a single symbol."""
        special_indices = pc.index_in(words, pa.array(list(self._special), pa.string()))
        words = pc.if_else(special_indices.is_valid(), " ", words)
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        buffer = pc.binary_join(to_list_array(words, [0, len(words)]), "")[
            0
        ].as_buffer()
        data = np.frombuffer(buffer, np.uint8)
        symbols = self._inner_symbol[data]
        last_idx = offsets[1:] - 1
        special_ids = pa.array(list(self._special.values()), pa.int64()).take(
            special_indices
        )
        symbols[last_idx] = pc.coalesce(
            special_ids, self._last_symbol[data[last_idx]]
        ).to_numpy()
        tokens, token_offsets = self.merges.encode(symbols, offsets)
        return to_list_array(tokens.astype(np.int32), token_offsets)


def _concatenate_token_ids(
    encoded: pa.ListArray, indices: pa.Array, groups: pa.ListArray
) -> pa.ListArray:
    """Take the ``encoded`` rows at ``indices`` and concatenate them for each row of ``groups``."""
    ids = encoded.take(indices)
    return to_list_array(ids.flatten(), list_offsets(ids)[list_offsets(groups)])


def encode_documents(
    docs: DataFrame,
    vocabulary: WordBpe,
    outputs: Sequence[str] = ("token_ids",),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode documents in one pass, with no shuffle, added tokens, truncation or padding.

    Returns ``doc_id``, ``n_tokens`` and the requested ``outputs`` for each row: ``token_ids``,
    ``token_bytes`` (the ids as little-endian unsigned 32-bit integers, the training shard format)
    and ``decoded`` (the result of applying ``decode_documents`` to the ids).

    Null, empty or blank text yields no tokens. There is no limit on text or word length. Rows are
    processed independently: null ids and duplicate rows are preserved, other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    columns = [
        "doc_id bigint",
        "n_tokens bigint",
        *[f"{name} {OUTPUTS[name]}" for name in outputs],
    ]
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = broadcast_vocab.value.encode(batch["text"])
        result = {
            "doc_id": batch["doc_id"],
            "n_tokens": ids.value_lengths(),
            "token_ids": ids,
        }
        if "token_bytes" in outputs:
            result["token_bytes"] = to_binary_array(
                list_values(ids).astype("<u4"), list_offsets(ids)
            )
        if "decoded" in outputs:
            result["decoded"] = broadcast_vocab.value.decode(ids)
        return result

    texts_df = select_id_and_text(docs, id_col, text_col)
    return map_slices(texts_df, encode_batch, ", ".join(columns))


def decode_documents(
    encoded: DataFrame,
    vocabulary: WordBpe,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` tokens for each row, keeping end-of-word suffixes.

    Null and out-of-vocabulary token ids are skipped. A null array decodes to an empty string.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, batch.num_rows, _DECODED_ROWS):
                rows = batch.slice(start, _DECODED_ROWS)
                yield {
                    "doc_id": rows["doc_id"],
                    "decoded": broadcast_vocab.value.decode(rows["ids"]),
                }

    ids_df = encoded.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(ids_col).alias("ids")
    )
    return map_partitions(ids_df, decode_partition, "doc_id bigint, decoded string")

"""Test BPE against the ``tokenizers`` library and a naive pairwise merge implementation."""

import os
import struct
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerspark.llm.arrays import lengths_to_offsets
from ledgerspark.llm.bpe import OUTPUTS, WordBpe, decode_documents, encode_documents
from ledgerspark.llm.merges import LONG_WORD_THRESHOLD, MergeTable
from ledgerspark.llm.queries import VOCABULARY_FILE, load_word_vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, assert_same_nested_rows, documents

EDGE_CASE_TEXTS = [
    "It's I'LL they'd '''s x'sy 12,345.6",
    "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|> <<|endoftext|≯ <|endoftext",
    "ΟΔΥΣΣΕΥΣ İı ǅ ﬁ Å Å ́ 한글 한",
    "a" * LONG_WORD_THRESHOLD
    + " "
    + "a" * (LONG_WORD_THRESHOLD + 1)
    + " "
    + "!" * 3000
    + " "
    + "the" * 2000,
    "many words " * 20_000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_word_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def reference_bpe_merge(symbols, merges):
    ranks = {
        (left, right): (rank, merged)
        for rank, (left, right, merged) in enumerate(merges)
    }
    tokens = list(symbols)
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(tokens)) if pair in ranks
    ]:
        (_, merged), position = min(candidates)
        tokens[position : position + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_flags_and_reencodes_exactly_the_incorrect_speculations(seed):
    rng = Random(seed)
    token_symbols = [(0,), (1,)]
    merges = []
    while len(merges) < 14:
        left, right = (rng.randrange(len(token_symbols)) for _ in range(2))
        if (
            len(merged := token_symbols[left] + token_symbols[right]) <= 5
            and merged not in token_symbols
        ):
            merges.append((left, right, len(token_symbols)))
            token_symbols.append(merged)
    words = [word for length in range(1, 10) for word in product((0, 1), repeat=length)]
    symbols = np.concatenate(words)
    offsets = lengths_to_offsets([len(word) for word in words])
    expected = [reference_bpe_merge(word, merges) for word in words]

    table = MergeTable(np.array(merges), len(token_symbols))
    speculative_tokens = table.speculate(symbols, offsets, np.ones(len(words), bool))
    encodings = [
        [token for token in encoding if token >= 0]
        for encoding in np.split(speculative_tokens, offsets[1:-1])
    ]
    mismatches = [i for i, encoding in enumerate(encodings) if encoding != expected[i]]
    assert (
        mismatches
        and table.failing_words(speculative_tokens, offsets).tolist() == mismatches
    )
    tokens, token_offsets = table.encode(symbols, offsets)
    assert [
        word_tokens.tolist() for word_tokens in np.split(tokens, token_offsets[1:-1])
    ] == expected


def test_encode_matches_tokenizers_for_code_points_below_0x2100(vocabulary, library):
    texts = [
        f"a{char}b {char} {char}{char}1.{char}" for char in map(chr, range(0x2100))
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None)
@given(st.lists(st.text(), max_size=5))
def test_encode_matches_tokenizers_for_arbitrary_text(vocabulary, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert vocabulary.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_round_trip_matches_tokenizers_on_edge_cases(spark, vocabulary, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), *EDGE_CASE_ROWS]
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), ids, struct.pack(f"<{len(ids)}I", *ids), decoded)
        )
    encoded_df = encode_documents(documents(spark, rows), vocabulary, list(OUTPUTS))
    assert_same_nested_rows(encoded_df, expected)
    assert_same_nested_rows(
        decode_documents(encoded_df, vocabulary),
        [(row[0], row[-1]) for row in expected],
    )


def test_decode_skips_invalid_token_ids(spark, vocabulary):
    token_ids_df = spark.sql(
        "values (1, array(0, null, -1, 99999, 256)), (2, null) as t(doc_id, token_ids)"
    )
    assert_same_nested_rows(
        decode_documents(token_ids_df, vocabulary), [(1, "! !</w>"), (2, "")]
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_handles_empty_input(spark, vocabulary):
    assert encode_documents(documents(spark, []), vocabulary).count() == 0

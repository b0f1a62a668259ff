"""Tests for the toxicity classifier, using synthetic texts and insults."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgerspark.llm.documents import with_document_key
from ledgerspark.llm.toxicity import (
    Subwords,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    sample_training_data,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_words
from tests.support.frames import assert_same_rows, create_df, collect_rows

LABEL_COLUMNS = {"doc_id": "bigint", "toxic": "int"}
INSULTS = ["blockhead", "nincompoop", "scoundrel"]
MISSPELLED_INSULTS = ["BLOCKHEADD", "nincompo0p", "skoundrel"]


def generate_text_with_insults(rng, insults):
    words = generate_words(rng, 60, 300) + [
        rng.choice(insults) for _ in range(3 if insults else 0)
    ]
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(2)
    rows = [
        (n, generate_text_with_insults(rng, INSULTS if n % 5 == 0 else []))
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    labels += [
        (None, 1),
        (9001, 0),
        (9002, 0),
        (9004, None),
        (9005, 7),
        (9007, 0),
        (5, 0),
        (999, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS), create_df(spark, LABEL_COLUMNS, labels)
    )


def test_generalizes_to_unseen_texts_and_misspellings(spark, model):
    rng = Random(8)
    rows = [
        (n, generate_text_with_insults(rng, [[], INSULTS, MISSPELLED_INSULTS][n % 3]))
        for n in range(90)
    ]
    scores = np.array(
        sorted(collect_rows(score_toxicity(documents(spark, rows), model)))
    )[:, 1]
    assert (
        scores[0::3].max() < 0.1
        and scores[1::3].min() > 0.9
        and scores[2::3].min() > 0.5
    )


def test_score_is_softmax_of_mean_embedding_logits(model):
    embeddings = np.zeros((1 << model.subwords.bits, model.embeddings.shape[1]))
    embeddings[model.known] = model.embeddings
    words = ["w1"] * 30 + ["w22", "Scoundrel", "é"]
    buckets = np.concatenate(
        [model.subwords.bags(pa.array([word])).subwords for word in words]
    )
    exp_logits = np.exp(embeddings[buckets].mean(axis=0) @ model.weights + model.bias)
    (score,) = model.probabilities(pa.array([" " + " \n".join(words)]))
    assert np.log(score) == pytest.approx(
        np.log(exp_logits[1] / exp_logits.sum()), abs=1e-3
    )


def test_subwords_include_whole_word_and_character_ngrams():
    def get_subwords(word):
        return set(Subwords(3, 4).bags(pa.array([word])).subwords)

    assert len(get_subwords("añob")) == 1 + 4 + 3
    assert len(get_subwords("AÑOB") & get_subwords("añox")) == len(
        ["<añ", "año", "<año"]
    )


def test_edge_case_rows_are_scored_and_retained(spark, model):
    long_toxic_row = (1, "w1 w2 " * 50_000 + "blockhead " * 8000)
    docs_df = documents(spark, [*EDGE_CASE_ROWS, long_toxic_row])
    predictions_df = score_toxicity(docs_df, model).selectExpr(
        "doc_id", "score >= 0.5", "score between 0 and 1"
    )
    assert_same_rows(
        predictions_df,
        [(1, True, True), *[(row[0], False, True) for row in EDGE_CASE_ROWS]],
    )
    assert_same_rows(drop_toxic(docs_df, model), documents(spark, EDGE_CASE_ROWS))


def test_training_sample_is_capped_per_label(spark):
    docs_df = with_document_key(
        documents(spark, [(n, "x" * (10 + 90 * (n % 2))) for n in range(60)]),
        "doc_id",
        "text",
    )
    sample = sample_training_data(
        docs_df,
        create_df(spark, LABEL_COLUMNS, [(n, n % 2) for n in range(60)]),
        20,
        500,
    )
    assert sorted(sample["toxic"].to_pylist()) == [0] * 20 + [1] * 5


def test_scoring_and_training_handle_empty_input(spark, model):
    assert score_toxicity(documents(spark, []), model).count() == 0
    untrained_model = fit_toxicity(
        documents(spark, []), create_df(spark, LABEL_COLUMNS, [])
    )
    docs_df = documents(spark, [(1, "any text")])
    assert_same_rows(score_toxicity(docs_df, untrained_model), [(1, 0.5)])
    assert drop_toxic(docs_df, untrained_model).count() == 1

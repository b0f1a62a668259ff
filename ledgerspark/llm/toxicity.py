"""A bag-of-subwords toxicity classifier, based on fastText (Joulin et al. 2017).

A text is represented by the mean of its word and character n-gram embeddings, which a linear
softmax layer maps to a probability. Both layers are trained jointly. An unseen misspelling still
shares most of its n-grams with the word it obfuscates, so their embeddings are similar.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    list_offsets,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)
from ledgerspark.llm.documents import (
    KEY_COLUMNS,
    KEY_DDL,
    select_id_and_text,
    with_document_key,
)
from ledgerspark.llm.tasks import SLICE_BYTES, ship_library, slice_batches
from ledgerspark.llm.workspace import temporary

# Per-label limits on the size of the training sample.
SAMPLE_DOCUMENTS = 3_000
SAMPLE_BYTES = 8 << 20

THRESHOLD = 0.5

# Maps the two logits to a margin: the toxic logit minus the clean one.
_LOGIT_DIFF_WEIGHTS = np.array([-1.0, 1.0])
# Adam's decay rates for the first and second moments (beta1, beta2).
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99
# The pseudocount that smooths a subword's odds, the exponent that turns its log-odds into a learning
# rate scale, and the minimum scale. Subwords below it would barely change, so they are not trained.
_NEUTRAL_OCCURRENCES = 16
_PACE_POWER = 4
_LEAST_PACE = 0.002


@dataclass(frozen=True)
class Bags:
    """Ragged arrays that map texts to distinct words with ``weights``, and words to subwords.

    A weight is the word's count divided by the number of subwords in the whole text.
    """

    words: np.ndarray
    weights: np.ndarray
    text_offsets: np.ndarray
    subwords: np.ndarray
    word_offsets: np.ndarray

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average per-subword values over each text."""
        word_sums = row_sums(values.take(self.subwords), self.word_offsets)
        return row_sums(word_sums.take(self.words) * self.weights, self.text_offsets)

    def spread(self, values: np.ndarray, num_subwords: int) -> np.ndarray:
        """Scatter-add per-text values onto subwords (the transpose of ``mean``)."""
        contributions = np.repeat(values, np.diff(self.text_offsets)) * self.weights
        word_sums = np.bincount(self.words, contributions, len(self.word_offsets) - 1)
        return np.bincount(
            self.subwords,
            np.repeat(word_sums, np.diff(self.word_offsets)),
            num_subwords,
        )

    def only(self, subword_mask: np.ndarray) -> "Bags":
        """Filter to the selected subwords, reindexed from 0, and drop words left with none."""
        is_selected = subword_mask[self.subwords]
        subwords = np.searchsorted(
            np.flatnonzero(subword_mask), self.subwords[is_selected]
        )
        lengths = row_sums(is_selected, self.word_offsets)
        has_subwords = lengths[self.words] > 0
        text_offsets = lengths_to_offsets(has_subwords)[self.text_offsets]
        words = self.words[has_subwords]
        weights = self.weights[has_subwords]
        return Bags(words, weights, text_offsets, subwords, lengths_to_offsets(lengths))


@dataclass(frozen=True)
class Subwords:
    """Hashes each lower-cased ``<word>`` and its character n-grams into ``2**bits`` buckets."""

    shortest: int = 3
    longest: int = 6
    bits: int = 21

    def bags(self, texts: pa.Array) -> Bags:
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = pc.dictionary_encode(tokens.flatten())
        subwords, word_offsets = self._of_words(pc.utf8_lower(encoded.dictionary))
        pairs = np.sort(
            lengths_to_row_indices(np.diff(list_offsets(tokens))) << 32
            | encoded.indices.to_numpy()
        )
        runs = run_offsets(pairs)
        text_ids = pairs[runs[:-1]] >> 32
        word_ids = pairs[runs[:-1]] & 0xFFFFFFFF
        counts = np.diff(runs)
        subword_counts = np.bincount(
            text_ids, counts * np.diff(word_offsets)[word_ids], len(texts)
        )
        weights = (counts / np.maximum(subword_counts, 1)[text_ids]).astype(np.float32)
        text_offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return Bags(word_ids, weights, text_offsets, subwords, word_offsets)

    def _of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        bracketed = to_list_array(
            pc.binary_join_element_wise("<", words, ">", ""), [0, len(words)]
        )
        joined = pc.binary_join(bracketed, "")[0].as_py()
        char_hashes = mix64(
            np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
        )
        lengths = pc.utf8_length(words).to_numpy()
        starts = lengths_to_offsets(lengths + 2)[:-1]
        is_word = lengths > 0
        gram_sizes = range(self.shortest, self.longest + 1)
        counts = {
            size: np.maximum(lengths + 3 - size, 0) * is_word for size in gram_sizes
        }
        offsets = lengths_to_offsets(is_word + sum(counts.values()))

        subwords = np.empty(offsets[-1], np.int32)
        shift = 64 - self.bits
        positions = (np.arange(len(char_hashes)) - np.repeat(starts, lengths + 2)).view(
            np.uint64
        )
        word_hashes = np.add.reduceat(mix64(char_hashes + positions), starts)
        subwords[offsets[:-1][is_word]] = word_hashes[is_word] >> shift
        gram_hashes = np.zeros(len(char_hashes) + 1, np.uint64)
        write_offsets = offsets[:-1] + is_word
        for size in range(1, self.longest + 1):
            gram_hashes = (gram_hashes[:-1] + char_hashes[size - 1 :]) * GOLDEN_GAMMA
            if size in counts:
                subword_hashes = gram_hashes[concat_ranges(starts, counts[size])]
                subwords[concat_ranges(write_offsets, counts[size])] = (
                    subword_hashes >> shift
                )
                write_offsets = write_offsets + counts[size]
        return subwords, offsets


@dataclass(frozen=True)
class Training:
    """Hyperparameters: embedding size, and the step count and learning rates of full-batch Adam."""

    dimensions: int = 8
    steps: int = 120
    embedding_rate: float = 2.0
    weight_rate: float = 0.5
    bias_rate: float = 0.1
    seed: int = 0


USUAL_SUBWORDS = Subwords()
USUAL_TRAINING = Training()


@dataclass(frozen=True)
class ToxicityModel:
    """The ``embeddings`` of the ``known`` subwords (all others are zero) and the softmax layer.

    Model size is bounded by the number of hash buckets, regardless of the training data.
    """

    subwords: Subwords
    known: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @cached_property
    def _leads(self) -> np.ndarray:
        """Per-subword logit margins. Both layers are linear, so projection can precede pooling."""
        margins = np.zeros(1 << self.subwords.bits, np.float32)
        margins[self.known] = self.embeddings @ self.weights @ _LOGIT_DIFF_WEIGHTS
        return margins

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _binary_softmax(
            self.subwords.bags(texts).mean(self._leads)
            + self.bias @ _LOGIT_DIFF_WEIGHTS
        )

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Broadcast the model and apply ``probabilities`` to a column with an Arrow UDF."""
        ship_library(spark)
        broadcast_model = spark.sparkContext.broadcast(replace(self))

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                chunks = slice_batches(
                    [pa.record_batch({"text": texts})], "text", SLICE_BYTES
                )
                scores = [
                    broadcast_model.value.probabilities(chunk["text"])
                    for chunk in chunks
                ]
                yield pa.array(np.concatenate(scores))

        return toxicity(text)


def _binary_softmax(margin: np.ndarray) -> np.ndarray:
    """Return the positive-class probability: the sigmoid of the logit margin."""
    return np.exp(-np.logaddexp(0, -margin.astype(np.float64)))


def _compute_learning_rate_scales(
    batches: list[pa.RecordBatch], subwords: Subwords
) -> np.ndarray:
    """Return each subword's learning rate scale in [0, 1], based on its absolute class log-odds.

    Only a few percent of the words signal toxicity. With a uniform learning rate, the model would
    overfit to the harmless words in the training texts.
    """
    clean_counts, toxic_counts = np.zeros((2, 1 << subwords.bits), np.float32)
    for batch in batches:
        bags = subwords.bags(batch["text"])
        labels = batch["toxic"].to_numpy()
        binary_bags = replace(bags, weights=np.ones(len(bags.words), np.float32))
        toxic_counts += binary_bags.spread(labels, len(toxic_counts))
        clean_counts += binary_bags.spread(1 - labels, len(clean_counts))
    if not (toxic_counts.any() and clean_counts.any()):
        return np.zeros_like(toxic_counts)
    smoothing = _NEUTRAL_OCCURRENCES / (toxic_counts.sum() + clean_counts.sum())
    log_odds = np.log(
        (toxic_counts / toxic_counts.sum() + smoothing)
        / (clean_counts / clean_counts.sum() + smoothing)
    )
    return (np.abs(log_odds) / (np.abs(log_odds).max() or 1)) ** _PACE_POWER


def train(
    sample: pa.Table,
    subwords: Subwords = USUAL_SUBWORDS,
    config: Training = USUAL_TRAINING,
) -> ToxicityModel:
    """Jointly fit embeddings, weights and bias on ``text`` and ``toxic`` with cross-entropy loss."""
    batches = list(slice_batches(sample.to_batches(), "text", SLICE_BYTES))
    lr_scales = _compute_learning_rate_scales(batches, subwords)
    vocab = np.flatnonzero(is_trainable := lr_scales >= _LEAST_PACE)
    examples = [
        (subwords.bags(batch["text"]).only(is_trainable), batch["toxic"].to_numpy())
        for batch in batches
    ]

    embeddings = np.zeros((len(vocab), config.dimensions))
    bias = np.zeros(2)
    weights = np.random.default_rng(config.seed).normal(size=(config.dimensions, 2))
    params = (embeddings, weights, bias)
    learning_rates = (
        config.embedding_rate * lr_scales[vocab, None],
        config.weight_rate,
        config.bias_rate,
    )
    moments = [np.zeros((2, *param.shape)) for param in params]
    for step in range(1, config.steps + 1):
        margins = embeddings @ (weights @ _LOGIT_DIFF_WEIGHTS)
        margin_grads = np.zeros(len(vocab))
        bias_grad = 0.0
        for bags, labels in examples:
            errors = (
                _binary_softmax(bags.mean(margins) + bias @ _LOGIT_DIFF_WEIGHTS)
                - labels
            ) / len(sample)
            margin_grads += bags.spread(errors, len(vocab))
            bias_grad += errors.sum()
        gradients = (
            np.outer(margin_grads, weights @ _LOGIT_DIFF_WEIGHTS),
            np.outer(margin_grads @ embeddings, _LOGIT_DIFF_WEIGHTS),
            bias_grad * _LOGIT_DIFF_WEIGHTS,
        )
        bias_correction = np.sqrt(1 - _SQUARE_MOMENTUM**step) / (1 - _MOMENTUM**step)
        for param, grad, lr, (first_moment, second_moment) in zip(
            params, gradients, learning_rates, moments, strict=True
        ):
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _SQUARE_MOMENTUM) * (grad**2 - second_moment)
            param -= (
                lr * bias_correction * first_moment / (np.sqrt(second_moment) + 1e-12)
            )
    return ToxicityModel(subwords, vocab, embeddings.astype(np.float32), weights, bias)


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Sample whole texts with their ``toxic`` label, in hash order, up to the per-label limits."""
    spark = docs.sparkSession
    doc_labels = labels.filter("int(toxic) in (0, 1)").groupBy(
        F.col("doc_id").cast("bigint")
    )
    doc_labels = doc_labels.agg(F.expr("max(int(toxic))")).toDF("doc_id", "toxic")
    sizes = docs.selectExpr(
        *KEY_COLUMNS, "doc_id", "nvl(octet_length(text), 0) as size"
    ).distinct()
    sampled_keys = []
    with temporary(spark) as workspace:
        labelled = workspace.save(sizes.join(workspace.save(doc_labels), "doc_id"))
        for label in (0, 1):
            shuffled = labelled.filter(F.col("toxic") == label).orderBy(
                F.xxhash64(*KEY_COLUMNS)
            )
            remaining_bytes = max_bytes
            for row in shuffled.limit(max_documents).collect():
                if row["size"] <= remaining_bytes:
                    sampled_keys.append((row["doc"], row["digest"], label))
                    remaining_bytes -= row["size"]
    keys = pa.table(
        list(np.array(sampled_keys, np.int64).reshape(-1, 3).T), [*KEY_COLUMNS, "toxic"]
    )
    keys = F.broadcast(spark.createDataFrame(keys, f"{KEY_DDL}, toxic bigint"))
    sample = (
        docs.select(*KEY_COLUMNS, "text")
        .join(keys, list(KEY_COLUMNS))
        .distinct()
        .toArrow()
    )
    return sample.sort_by([(name, "ascending") for name in KEY_COLUMNS])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    subwords: Subwords = USUAL_SUBWORDS,
    config: Training = USUAL_TRAINING,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Collects at most ``sample_documents`` whole texts and ``sample_bytes`` bytes per label. Null ids
    and other label values are ignored, an id with both labels counts as toxic, and duplicate rows
    count once. If only one class is present, the model predicts it for every text; with no labelled
    data, it scores every text 0.5.
    """
    sample = sample_training_data(
        with_document_key(docs, id_col, text_col),
        labels,
        sample_documents,
        sample_bytes,
    )
    return train(sample, subwords, config)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and toxicity ``score`` in [0, 1], in one pass without a shuffle.

    Null or empty texts are scored from the bias alone, and long texts are never truncated. Rows are
    scored independently: null ids and duplicates are preserved, other columns are ignored, and an
    empty input gives an empty result.
    """
    score = model.score(docs.sparkSession, F.col("text"))
    return select_id_and_text(docs, id_col, text_col).select(
        "doc_id", score.alias("score")
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all their columns.

    A model with an empty vocabulary, because it was not trained on both classes, drops no rows.
    """
    if not len(model.known):
        return docs
    return docs.filter(
        model.score(docs.sparkSession, F.col(text_col).cast("string")) < threshold
    )

"""Distributed training and scoring for a hierarchical Pitman-Yor language model (Teh 2006).

In Chinese restaurant process terms, each context is a restaurant whose dishes are the words that
follow it. Each of its tables is a customer of the parent restaurant, whose context is one word
shorter, down to the root. Level ``n`` of the model stores the n-grams, both as dishes and as the
contexts of the level above.

A Gibbs sweep resamples each n-gram's table count given the previous sweep's totals (as in Huang and
Renals 2010), so n-grams are resampled in parallel and Spark aggregates the totals between sweeps.
N-grams that end in the same bigram share a block. If that bigram occurs only once, its n-grams have
one table at every level and are excluded from the sweeps.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import (
    argsort_hashes,
    combine_hashes,
    mix64,
    factorize,
    lengths_to_offsets,
    row_sums,
    run_offsets,
    sorted_distinct,
)
from ledgerspark.llm.cells import BLOB_DDL, decode_blobs, encode_blobs
from ledgerspark.llm.documents import select_id_and_text
from ledgerspark.llm.seating import sample_table_counts
from ledgerspark.llm.tallies import (
    BLOCK_BYTES,
    REQUESTS_DDL,
    COUNTS_DDL,
    Layout,
    PartialCounts,
    sum_by_key,
    partition_by_shard,
    pack_blocks,
    look_up_counts,
    unpack_blocks,
    decode_partial_counts,
    decode_responses,
    filter_rows,
    get_shard_ids,
)
from ledgerspark.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_cogroups,
    map_groups,
    map_partitions,
    map_slices,
    slice_batches,
)
from ledgerspark.llm.words import LOWER_CASE, split_words
from ledgerspark.llm.workspace import Workspace, get_process_workspace, temporary

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

# Large corpora are scored in this many rounds, which divides the peak disk usage of the count
# lookups by the same factor.
SCORING_ROUNDS = 2
_BLOCKS_PER_ROUND = 8

_TOKENS_PER_BATCH = 1 << 16

_START, _END = mix64(np.array([1, 2], np.uint64))

# Indices of an n-gram's statistics in one sample: its discounted customer count (as a dish), its
# total customers and backoff mass (as a context), and its raw count (as a word).
_KEPT, _CUSTOMERS, _RELEASED, _COUNT = range(_WIDTH := 4)
# The root is not a dish or word, so those slots hold the training token and distinct word counts.
_TOKENS, _WORDS = _KEPT, _COUNT

_NGRAMS_DDL = f"shard int, keys {BLOB_DDL}, numbers {BLOB_DDL}"
_ROOT_KEY = np.zeros(1, np.uint64)
# Sentinels: ``level`` of open (resampled) blocks, and ``column`` of counts shared by all samples.
_OPEN_LEVEL = _ALL_SAMPLES = -1


@dataclass(frozen=True)
class Prior:
    """The maximum n-gram order, and the discount and strength shared by all contexts."""

    order: int = 2
    discount: float = 0.8
    strength: float = 1.0

    def __post_init__(self):
        if self.order < 2 or not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "order must be 2 or more, discount within (0, 1) and strength positive"
            )


DEFAULT_PRIOR = Prior()


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each token (one per column) and the offsets of the texts."""
    tokens, counts = [], []
    for batch in slice_batches([pa.record_batch({"text": texts})], "text", SLICE_BYTES):
        words = split_words(batch["text"], LOWER_CASE)
        tokens.append(np.insert(words.hashes, words.offsets[1:], _END))
        counts.append(words.counts + 1)
    offsets = lengths_to_offsets(np.concatenate(counts))
    ngrams = np.empty((order, offsets[-1]), np.uint64)
    np.concatenate(tokens, out=ngrams[-1])
    for row in reversed(range(order - 1)):
        ngrams[row, 1:] = ngrams[row + 1, :-1]
        ngrams[row, offsets[:-1]] = _START
    return ngrams, offsets


def _aggregate_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    group_ids, unique_indices = factorize(combine_hashes(ngrams))
    return ngrams.take(unique_indices, axis=1), np.bincount(group_ids, counts)


def _get_lookup_keys(ngrams: np.ndarray, level: int) -> np.ndarray:
    """Return the sorted, distinct n-gram and context keys that the tokens need at ``level``."""
    ngram_keys = sorted_distinct(combine_hashes(ngrams[-level:]))
    if level == len(ngrams):
        return ngram_keys
    context_keys = combine_hashes(ngrams[-level - 1 : -1])
    # In running text, nearly every context is already covered by the previous token's n-gram.
    extra_keys = context_keys[
        context_keys != np.roll(combine_hashes(ngrams[-level:]), 1)
    ]
    return sorted_distinct(np.concatenate([ngram_keys, extra_keys]))


def _build_lookup_requests(
    ngrams: np.ndarray, block: int, levels: range, num_shards: int
) -> Iterator[Columns]:
    for level in levels:
        yield {"block": block, "level": level} | partition_by_shard(
            _get_lookup_keys(ngrams, level), num_shards
        )


class _Seatings:
    """Model statistics fetched for one block: a keys x samples x statistics array per level."""

    def __init__(
        self, prior: Prior, root: np.ndarray, ngrams: np.ndarray, responses: pa.Table
    ):
        self._prior, self._root = prior, root
        self._index, self._numbers = {}, {}
        for level in np.unique(responses["level"]).tolist():
            shape = (len(root), _WIDTH) if level < prior.order else (1, 1)
            self._index[level] = pd.Index(_get_lookup_keys(ngrams, level))
            stats = decode_responses(filter_rows(responses, "level", level), np.float64)
            self._numbers[level] = stats.reshape(-1, *shape)

    def of(self, ngrams: np.ndarray) -> np.ndarray:
        if not len(ngrams):
            return self._root[None]
        rows = self._index[len(ngrams)].get_indexer(combine_hashes(ngrams))
        return self._numbers[len(ngrams)].take(rows, axis=0)

    def probability(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last word given its context, per sample."""
        context_stats = self.of(ngrams[:-1])
        new_table_weight = self.new_table_weight(ngrams, context_stats)
        total_weight = self._prior.strength + context_stats[..., _CUSTOMERS]
        return (self.of(ngrams)[..., _KEPT] + new_table_weight) / total_weight

    def new_table_weight(
        self, ngrams: np.ndarray, context_stats: np.ndarray
    ) -> np.ndarray:
        # The root's base distribution is uniform over the known words plus one unknown token.
        parent_prob = (
            self.probability(ngrams[1:])
            if len(ngrams) > 1
            else 1 / _vocabulary_size(self._root)
        )
        return (self._prior.strength + context_stats[..., _RELEASED]) * parent_prob


def _vocabulary_size(root: np.ndarray) -> float:
    return root[0, _WORDS] + 1


@dataclass(frozen=True)
class _Sampler:
    """Executor-side functions for fitting a model."""

    prior: Prior
    shards: int
    seed: int

    def count(self, batch: pa.RecordBatch) -> Columns:
        """Count the distinct n-grams in a block, storing each as its sequence of word hashes."""
        ngrams, counts = _aggregate_ngram_counts(
            _extract_ngrams(batch["text"], self.prior.order)[0], None
        )
        shard = get_shard_ids(combine_hashes(ngrams[-2:]), self.shards)
        # Sort by first word within each shard to improve compression.
        order = argsort_hashes(shard.view(np.uint64) << 40 | ngrams[0] >> 45 << 21)
        offsets = run_offsets(shard[order])
        return {
            "shard": shard[order[offsets[:-1]]],
            "keys": encode_blobs(ngrams.take(order, axis=1).T, offsets),
            "numbers": encode_blobs(counts[order].astype(np.float64), offsets),
        }

    def divide(self, ngram_counts: pa.Table) -> Iterator[Columns]:
        """Split a shard into counts fixed across sweeps and an open block of n-grams to sample."""
        ngrams, counts = _aggregate_ngram_counts(*self._counted_grams(ngram_counts))
        is_open = counts > 1
        if len(ngrams) > 2:
            suffix_ids, _ = factorize(combine_hashes(ngrams[-2:]))
            is_open = np.bincount(suffix_ids, counts)[suffix_ids] > 1
        partials = self._seat(
            ngrams[:, ~is_open], counts[~is_open], lambda _, customers: customers
        )
        partials[1].append(PartialCounts(ngrams[-1], _COUNT, counts[:, None]))
        yield from self._tallies(partials)
        if len(open_indices := np.flatnonzero(is_open)):
            open_indices = open_indices[
                argsort_hashes(combine_hashes(ngrams[:, open_indices]))
            ]
            yield {
                "level": _OPEN_LEVEL,
                "shard": ngram_counts["shard"][0].as_py(),
                "column": 0,
                "keys": encode_blobs(ngrams[:, open_indices].T, [0, len(open_indices)]),
                "numbers": encode_blobs(counts[open_indices], [0, len(open_indices)]),
            }

    def ask(self, blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in blocks:
            for row, block in enumerate(batch["block"].to_pylist()):
                ngrams, _ = self._counted_grams(batch.slice(row, 1))
                yield from _build_lookup_requests(
                    ngrams, block, range(1, self.prior.order), self.shards
                )

    def seat_together(self, blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Initialise the sampler state with one table per n-gram."""
        for batch in blocks:
            for row in range(batch.num_rows):
                ngrams, counts = self._counted_grams(batch.slice(row, 1))
                partials = self._seat(
                    ngrams, counts, lambda _, customers: np.ones(len(customers))
                )
                del partials[self.prior.order]
                yield from self._tallies(partials)

    def reseat(
        self,
        sweep: int,
        root: np.ndarray,
        keep_sample: bool,
        block: pa.Table,
        responses: pa.Table,
    ) -> Iterator[Columns]:
        ngrams, counts = self._counted_grams(block)
        prev_state = _Seatings(self.prior, root, ngrams, responses)
        rng = np.random.default_rng([self.seed, sweep, block["block"][0].as_py(), 0])

        def sample_tables(suffixes: np.ndarray, customers: np.ndarray) -> np.ndarray:
            weight = prev_state.new_table_weight(
                suffixes, prev_state.of(suffixes[:-1])
            )[:, 0]
            return sample_table_counts(customers, weight, self.prior.discount, rng)

        partials = self._seat(ngrams, counts, sample_tables)
        if not keep_sample:
            del partials[self.prior.order]
        return self._tallies(partials)

    def total(
        self, sweep: int | None, root: np.ndarray | None, shard_counts: pa.Table
    ) -> Iterator[Columns]:
        """Sum a shard's counts. In a sweep, also sample its root tables and emit root subtotals."""
        shard = shard_counts["shard"][0].as_py()
        for level in np.unique(shard_counts["level"]).tolist():
            keys, stats = sum_by_key(
                decode_partial_counts(shard_counts, level), self._width(level)
            )
            if level == 1 and sweep is not None:
                customers = stats[:, _KEPT].copy()
                backoff = self.prior.discount * self._root_tables(
                    customers, root, sweep, shard
                )
                stats[:, _KEPT] -= backoff
                counts = stats[:, _COUNT]
                subtotals = [
                    counts.sum(),
                    customers.sum(),
                    backoff.sum(),
                    np.count_nonzero(counts),
                ]
                yield {"level": 0, "column": 0} | partition_by_shard(
                    _ROOT_KEY, 1, np.array([subtotals])
                )
            yield {"level": level, "column": 0} | partition_by_shard(
                keys, self.shards, stats
            )

    def gather(self, samples: int, shard_counts: pa.Table) -> Iterator[Columns]:
        """Concatenate the samples column-wise, storing only their mean for the top level.

        This is exact: top-level customer counts are the same in every sample, so the mean
        probability depends on the discounted counts only through their mean.
        """
        for level in np.unique(shard_counts["level"]).tolist():
            partials, is_top = (
                decode_partial_counts(shard_counts, level),
                level == self.prior.order,
            )
            if is_top:
                partials = [
                    PartialCounts(
                        keys, 0, stats if column == _ALL_SAMPLES else stats / samples
                    )
                    for keys, column, stats in partials
                ]
            keys, stats = sum_by_key(partials, 1 if is_top else _WIDTH * samples)
            yield {"level": level, "column": 0} | partition_by_shard(
                keys, self.shards, stats
            )

    def _root_tables(
        self, customers: np.ndarray, root: np.ndarray | None, sweep: int, shard: int
    ) -> np.ndarray:
        if root is None:
            return np.minimum(customers, 1)
        weight = np.full(
            len(customers),
            (self.prior.strength + root[0, _RELEASED]) / _vocabulary_size(root),
        )
        rng = np.random.default_rng([self.seed, sweep, shard, 1])
        return sample_table_counts(customers, weight, self.prior.discount, rng)

    def _counted_grams(
        self, rows: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        words, _ = decode_blobs(rows["keys"], np.uint64)
        counts, _ = decode_blobs(rows["numbers"], np.float64)
        return np.ascontiguousarray(words.reshape(-1, self.prior.order).T), counts

    def _seat(
        self,
        ngrams: np.ndarray,
        customers: np.ndarray,
        sample_tables: Callable[..., np.ndarray],
    ) -> dict[int, list[PartialCounts]]:
        """Assign table counts top-down. Each level's tables become the next level's customers."""
        partials = {level: [] for level in range(1, len(ngrams) + 1)}
        for level in range(len(ngrams), 1, -1):
            tables = sample_tables(ngrams, customers)
            backoff = self.prior.discount * tables
            context_stats = np.column_stack([customers, backoff])
            partials[level].append(
                PartialCounts(
                    combine_hashes(ngrams), _KEPT, (customers - backoff)[:, None]
                )
            )
            partials[level - 1].append(
                PartialCounts(combine_hashes(ngrams[:-1]), _CUSTOMERS, context_stats)
            )
            ngrams, customers = (
                _aggregate_ngram_counts(ngrams[1:], tables)
                if level > 2
                else (ngrams[1:], tables)
            )
        partials[1].append(PartialCounts(ngrams[0], _KEPT, customers[:, None]))
        return partials

    def _tallies(self, partials: dict[int, list[PartialCounts]]) -> Iterator[Columns]:
        for level, level_partials in partials.items():
            keys, stats = sum_by_key(level_partials, self._width(level))
            yield {"level": level, "column": 0} | partition_by_shard(
                keys, self.shards, stats
            )

    def _width(self, level: int) -> int:
        return _WIDTH if level < self.prior.order else 1


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model: a sharded ``table`` of n-gram statistics and per-sample ``root`` totals."""

    prior: Prior
    table: DataFrame
    shards: int
    root: np.ndarray

    @property
    def train_tokens(self) -> int:
        return int(self.root[0, _TOKENS])

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Score documents, averaging each token's probability over the Gibbs samples.

        Returns for each row its ``doc_id``, ``n_tokens`` (words plus one end token), ``n_known``
        (tokens seen in training), the log10 probability ``score``, the ``perplexity`` and the
        ``base_score`` under a smoothed unigram baseline.

        Null or empty text has only an end token, and long text is never truncated. Rows are scored
        independently: null ids and duplicate rows are preserved, other columns are ignored, and
        empty input produces empty output.
        """
        spark = docs.sparkSession
        texts = select_id_and_text(docs, id_col, text_col)
        layout = Layout.of(texts)
        scorer = _Scorer(self.prior, self.shards, self.root)
        widths = [self.root.size] * self.prior.order + [1]
        is_large = layout.blocks * layout.block_bytes > _BLOCKS_PER_ROUND * BLOCK_BYTES
        rounds = SCORING_ROUNDS if is_large else 1
        ddl = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
        score_dfs = []
        with temporary(spark) as workspace:
            blocks = pack_blocks(texts, layout).withColumn(
                "turn", F.spark_partition_id() % rounds
            )
            blocks = workspace.save(blocks)
            for round_id in range(rounds):
                round_blocks = blocks.where(F.col("turn") == round_id)
                requests = map_partitions(round_blocks, scorer.ask, REQUESTS_DDL)
                responses = look_up_counts(requests, self.table, self.shards, widths)
                num_blocks = layout.blocks // rounds + 1
                scores = map_cogroups(
                    round_blocks, responses, "block", num_blocks, scorer.score, ddl
                )
                score_dfs.append(get_process_workspace(spark).save(scores))
        perplexity = F.expr("power(10, -score / n_tokens)")
        return reduce(DataFrame.union, score_dfs).withColumn("perplexity", perplexity)


@dataclass(frozen=True)
class _Scorer:
    """Executor-side functions for scoring blocks of text."""

    prior: Prior
    shards: int
    root: np.ndarray

    def ask(self, blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block, rows in unpack_blocks(blocks):
            ngrams, _ = _extract_ngrams(rows["text"], self.prior.order)
            yield from _build_lookup_requests(
                ngrams, block, range(1, self.prior.order + 1), self.shards
            )

    def score(self, block: pa.Table, responses: pa.Table) -> Iterator[Columns]:
        ((_, rows),) = unpack_blocks([block])
        ngrams, offsets = _extract_ngrams(rows["text"], self.prior.order)
        seatings = _Seatings(self.prior, self.root, ngrams, responses)
        probabilities, counts = np.empty((2, offsets[-1]))
        for start in range(0, offsets[-1], _TOKENS_PER_BATCH):
            batch_slice = slice(start, start + _TOKENS_PER_BATCH)
            probabilities[batch_slice] = seatings.probability(
                ngrams[:, batch_slice]
            ).mean(axis=1)
            counts[batch_slice] = seatings.of(ngrams[-1:, batch_slice])[:, 0, _COUNT]
        smoothed_total = self.root[0, _TOKENS] + BASE_SMOOTHING * _vocabulary_size(
            self.root
        )
        yield {
            "doc_id": rows["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": row_sums(counts > 0, offsets),
            "base_score": row_sums(
                np.log10((counts + BASE_SMOOTHING) / smoothed_total), offsets
            ),
            "score": row_sums(np.log10(probabilities), offsets),
        }


@dataclass(frozen=True)
class _Trainer:
    """Runs the Spark jobs that fit a model. Each phase cleans up its own intermediate tables."""

    sampler: _Sampler

    def count(
        self, texts: DataFrame, workspace: Workspace, output_workspace: Workspace
    ) -> list[DataFrame]:
        """Return the open blocks, the fixed lower-level counts and the fixed top-level counts."""
        level = F.col("level")
        order = self.sampler.prior.order
        with temporary(texts.sparkSession) as scratch:
            ngram_counts = map_slices(
                texts, self.sampler.count, _NGRAMS_DDL, limit=BLOCK_BYTES
            )
            split_counts = scratch.save(
                self.by_shards(ngram_counts, self.sampler.divide), "level"
            )
            blocks = split_counts.where(level == _OPEN_LEVEL).withColumnRenamed(
                "shard", "block"
            )
            lower_levels = split_counts.where(level.between(1, order - 1))
            return [
                workspace.save(blocks.select("block", "keys", "numbers")),
                workspace.save(
                    self.by_shards(lower_levels, self.sampler.total, None, None)
                ),
                output_workspace.save(
                    split_counts.where(level == order).withColumn(
                        "column", F.lit(_ALL_SAMPLES)
                    )
                ),
            ]

    def sample(
        self, texts: DataFrame, output_workspace: Workspace, burn_in: int, samples: int
    ) -> tuple[DataFrame, np.ndarray]:
        """Return each Gibbs sample's counts, at its own ``column`` offset, and its root totals."""
        sampler = self.sampler
        order = self.sampler.prior.order
        with temporary(texts.sparkSession) as workspace:
            blocks, fixed_counts, top_counts = self.count(
                texts, workspace, output_workspace
            )
            requests = workspace.save(map_partitions(blocks, sampler.ask, REQUESTS_DDL))
            open_counts = map_partitions(blocks, sampler.seat_together, COUNTS_DDL)
            totals, root = self._save_seating(
                workspace, open_counts.unionByName(fixed_counts), 0, None
            )
            count_dfs, roots = [top_counts], []
            for sweep in range(1, burn_in + samples + 1):
                lower_levels, keep_sample = (
                    totals.where(F.col("level") < order),
                    sweep > burn_in,
                )
                responses = look_up_counts(
                    requests, lower_levels, sampler.shards, [_WIDTH] * order
                )
                responses = responses.withColumn("block", F.col("block").cast("int"))
                resample = partial(sampler.reseat, sweep, root, keep_sample)
                open_counts = map_cogroups(
                    blocks, responses, "block", sampler.shards, resample, COUNTS_DDL
                )
                all_counts = open_counts.unionByName(fixed_counts)
                totals, root = self._save_seating(
                    output_workspace if keep_sample else workspace,
                    all_counts,
                    sweep,
                    root,
                )
                if keep_sample:
                    count_dfs.append(
                        totals.withColumn("column", F.lit(_WIDTH * len(roots)))
                    )
                    roots.append(root)
        return reduce(DataFrame.unionByName, count_dfs), np.concatenate(roots)

    def by_shards(self, counts: DataFrame, func: Callable, *args) -> DataFrame:
        return map_groups(
            counts, "shard", self.sampler.shards, partial(func, *args), COUNTS_DDL
        )

    def _save_seating(
        self,
        workspace: Workspace,
        counts: DataFrame,
        sweep: int,
        root: np.ndarray | None,
    ) -> tuple[DataFrame, np.ndarray]:
        """Save a sweep's totals and return them with the root statistics summed across shards."""
        totals = self.by_shards(counts, self.sampler.total, sweep, root)
        root_subtotals = F.expr("collect_list(if(level = 0, numbers.bytes, null))")
        saved_totals, metrics = workspace.save_measured(
            totals, "level", shares=root_subtotals
        )
        root = np.frombuffer(b"".join(sorted(metrics["shares"]))).reshape(-1, _WIDTH)
        return saved_totals.where("level > 0"), root.sum(axis=0, keepdims=True)


def fit_pitman_yor(
    docs: DataFrame,
    prior: Prior = DEFAULT_PRIOR,
    burn_in: int = 3,
    samples: int = 3,
    seed: int = 0,
    text_col: str = "text",
) -> PitmanYorModel:
    """Fit a model on all tokens, drawing ``samples`` Gibbs samples after ``burn_in`` sweeps.

    Tokenisation lowercases A-Z, splits on ASCII whitespace and appends one end token per text. No
    n-grams are pruned. Null or empty text has only an end token, duplicate rows are counted each
    time, and other columns are ignored. A model fitted on empty input has an empty vocabulary, so
    it treats every token as unknown, with probability 1.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError("burn_in must not be negative, and samples must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    sampler = _Sampler(prior, Layout.of(texts).shards, seed)
    with temporary(spark) as workspace:
        counts, roots = _Trainer(sampler).sample(texts, workspace, burn_in, samples)
        table = _Trainer(sampler).by_shards(counts, sampler.gather, samples)
        return PitmanYorModel(
            prior, get_process_workspace(spark).save(table), sampler.shards, roots
        )

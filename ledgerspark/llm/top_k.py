"""Exact top-k inner product search using score histograms.

No candidate lists are kept or merged. Queries and vectors are scored in tiles of bounded size, and
each tile builds a score histogram. The summed histograms locate the bin of a query's k-th score,
which is refined until it holds a single value. A final pass keeps scores at or above that value.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import list_offsets, list_values
from ledgerspark.llm.tasks import Columns, map_cogroups, compute_task_count
from ledgerspark.llm.workspace import Workspace, get_process_workspace, temporary

HISTOGRAM_BINS = 1024

# Limits on the vector components per side of a tile, and on the scores a task holds in memory.
TILE_COMPONENTS = 4 << 20
_MIN_TILE_ROWS = 2_000
_SCORES_PER_BATCH = 1 << 20

# A score is bounded by the product of the two norms. Below the first limit, float64 computes all
# scores exactly; below the second, score differences fit in int64.
_FLOAT64_EXACT_LIMIT = 2.0**52
_INT64_EXACT_LIMIT = 4.5e18

_SELF_MATCH_SCORE = np.iinfo(np.int64).min


def quantise(vector_col: str, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``. Null and non-finite values become null."""

    def quantise_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(scale * value))

    return F.transform(vector_col, quantise_component)


def _to_matrix(vectors: pa.ChunkedArray, width: int, kind: type) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), kind)
    matrix[np.arange(width) < np.diff(list_offsets(vectors))[:, None]] = list_values(
        vectors
    )
    return matrix


@dataclass(frozen=True)
class _Scorer:
    width: int
    kind: type

    def __call__(
        self, queries: pa.Table, vectors: pa.Table
    ) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
        """Yield each query batch with the tile's sorted vector ids and the pairwise scores."""
        if not vectors.num_rows:
            return
        vectors = vectors.sort_by("id")
        ids = vectors["id"].to_numpy()
        matrix = _to_matrix(vectors["vector"], self.width, self.kind)
        batch_size = max(_SCORES_PER_BATCH // max(len(ids), HISTOGRAM_BINS), 1)
        for start in range(0, queries.num_rows, batch_size):
            batch = queries.slice(start, batch_size)
            scores = (
                _to_matrix(batch["vector"], self.width, self.kind) @ matrix.T
            ).astype(np.int64)
            scores[batch["id"].to_numpy()[:, None] == ids] = _SELF_MATCH_SCORE
            yield batch, ids, scores


def _build_score_histograms(
    score: _Scorer, bins: int, queries: pa.Table, vectors: pa.Table
) -> Iterator[Columns]:
    """Build per-query histograms of the scores in ``[low, high]``, with bin width ``step``.

    A bin is pruned if this tile alone has at least ``wanted`` scores above it.
    """
    for batch, _, scores in score(queries, vectors):
        low, high, step, remaining_k = (
            batch[name].to_numpy()[:, None]
            for name in ("low", "high", "step", "wanted")
        )
        in_range = (scores >= low) & (scores <= high)
        row = np.nonzero(in_range)[0]
        flat_bins = row * bins + (scores[in_range] - low[row, 0]) // step[row, 0]
        counts = np.bincount(flat_bins, minlength=len(scores) * bins).reshape(-1, bins)
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        row, bin_idx = np.nonzero((counts > 0) & (counts_above < remaining_k))
        yield {
            "query": batch["query"].take(row),
            "bin": bin_idx,
            "scores": counts[row, bin_idx],
        }


def _select_top_k_candidates(
    score: _Scorer, queries: pa.Table, vectors: pa.Table
) -> Iterator[Columns]:
    """Yield matches above the k-th score ``low``, plus the ``wanted`` smallest ids tied with it."""
    for batch, ids, scores in score(queries, vectors):
        low, remaining_k = (
            batch[name].to_numpy()[:, None] for name in ("low", "wanted")
        )
        is_tied = scores == low
        row, column = np.nonzero(
            (scores > low) | (is_tied & (is_tied.cumsum(axis=1) <= remaining_k))
        )
        yield {
            "query": batch["query"].take(row),
            "query_id": batch["id"].take(row),
            "vec_id": ids[column],
            "score": scores[row, column],
        }


def _narrow_score_bounds(queries: DataFrame, histograms: DataFrame) -> DataFrame:
    """Narrow each query's bounds to the bin of its k-th score, or its lowest if it has fewer."""
    bins_desc_window = Window.partitionBy("query").orderBy(F.desc("bin"))
    bins = (
        histograms.groupBy("query", "bin")
        .agg(F.sum("scores").alias("scores"))
        .withColumn("above", F.sum("scores").over(bins_desc_window) - F.col("scores"))
        .groupBy("query")
        .agg(F.collect_list(F.struct("bin", "above")).alias("bins"))
    )
    return (
        queries.join(bins, "query")
        .withColumn(
            "found", F.expr("array_min(filter(bins, each -> each.above < wanted))")
        )
        .selectExpr(
            "query",
            "id",
            "vector",
            "low + found.bin * step as low",
            "least(low + (found.bin + 1) * step - 1, high) as high",
            "wanted - found.above as wanted",
        )
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return df.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(vector_col).cast("array<bigint>").alias("vector"),
    ).filter("id is not null and forall(vector, x -> x is not null)")


def _save_with_row_ids(
    workspace: Workspace, rows: DataFrame, row_id_col: str
) -> tuple[DataFrame, dict]:
    return workspace.save_measured(
        rows.withColumn(row_id_col, F.monotonically_increasing_id()),
        width=F.expr("nvl(max(size(vector)), 0)"),
        square=F.expr(
            "nvl(max(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)), 0D)"
        ),
    )


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    bins: int = HISTOGRAM_BINS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` vectors by integer inner product, excluding its own id.

    Both inputs have an id and an integer array; see ``quantise``. Returns ``query_id``, ``rank``
    (1-based), ``vec_id`` and ``score``. Ties are broken by the smaller id, and a query with fewer
    than ``k`` candidates gets all of them.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are
    zero-padded. Duplicate vectors are ranked separately, while queries are deduplicated by id and
    vector. Other columns are ignored, and an empty input gives an empty result. Raises
    ``OverflowError`` if the scores might not fit in 64 bits.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1, and bins at least 2")
    spark = vectors.sparkSession
    with temporary(spark) as workspace:
        vectors, vector_stats = _save_with_row_ids(
            workspace, _select_valid_vectors(vectors, id_col, vector_col), "number"
        )
        queries, query_stats = _save_with_row_ids(
            workspace,
            _select_valid_vectors(queries, id_col, vector_col).distinct(),
            "query",
        )
        width = max(vector_stats["width"], query_stats["width"], 1)
        bound = int(1.001 * sqrt(vector_stats["square"] * query_stats["square"])) + 1
        if bound >= _INT64_EXACT_LIMIT:
            raise OverflowError(
                "the inner products might not fit 64 bits; quantise more coarsely"
            )
        scorer = _Scorer(
            width, np.float64 if bound < _FLOAT64_EXACT_LIMIT else np.int64
        )

        max_tile_rows = max(TILE_COMPONENTS // width, 1)
        grid_rows = max(-(-query_stats["rows"] // max_tile_rows), 1)
        grid_cols = compute_task_count(
            spark, vector_stats["rows"], _MIN_TILE_ROWS, max_tile_rows
        )
        num_tiles = grid_rows * grid_cols
        row_offset = f"pmod(hash(query), {grid_rows}) * {grid_cols}"
        col_offset = f"pmod(hash(number), {grid_cols})"
        tiled_vectors = vectors.selectExpr(
            "id",
            "vector",
            f"explode(sequence({col_offset}, {num_tiles - 1}, {grid_cols})) as tile",
        )

        def map_tiles(state: DataFrame, tile_fn, ddl: str) -> DataFrame:
            tiled_queries = state.selectExpr(
                "*",
                f"explode(sequence({row_offset}, {row_offset} + {grid_cols - 1})) as tile",
            )
            return map_cogroups(
                tiled_queries, tiled_vectors, "tile", num_tiles, tile_fn, ddl
            )

        state = queries.selectExpr(
            "*", f"-{bound}L as low", f"{bound}L as high", f"{k}L as wanted"
        )
        bin_width = 2 * bound + 1
        while bin_width > 1:
            bin_width = -(-bin_width // bins)
            state = state.withColumn("step", F.lit(bin_width).cast("bigint"))
            build_histograms = partial(_build_score_histograms, scorer, bins)
            histograms = map_tiles(
                state, build_histograms, "query bigint, bin bigint, scores bigint"
            )
            state = workspace.save(_narrow_score_bounds(state, histograms))

        ddl = "query bigint, query_id bigint, vec_id bigint, score bigint"
        rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        ranked = map_tiles(
            state, partial(_select_top_k_candidates, scorer), ddl
        ).select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        return get_process_workspace(spark).save(ranked.filter(F.col("rank") <= k))

"""Running totals over groups of any size.

A window function sorts each group in one task, which fails for the statement of a clearing account
or for a total over a whole table. This module splits the sorted rows into evenly sized slices
instead. Each slice is summed independently, then offset by the group's total in preceding slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerspark.operators.skew import join_on
from ledgerspark.session import get_shuffle_partitions
from ledgerspark.sources.scratch import checkpoint_with_count

_POSITION, _SLICE = "_position", "_slice"

# Slices are hash-partitioned, so the load is balanced only if each task gets several.
_SLICES_PER_TASK = 16

# Maps each ``within`` tuple, shortest first, to {output column: source column}.
type _Sums = Mapping[tuple[str, ...], Mapping[str, str]]


@dataclass(frozen=True)
class RunningTotal:
    """The sum of ``column`` up to and including the current row, partitioned by ``within``."""

    column: str
    within: tuple[str, ...] = ()


def running_totals(
    df: DataFrame,
    order: Sequence[str],
    totals: Mapping[str, RunningTotal],
    is_large: Column | None = None,
) -> DataFrame:
    """Add running totals ordered by ``order`` (ascending, nulls last); ties accumulate row by row.

    The ``within`` columns of every total must be a prefix of ``order``. ``is_large`` is an optional
    predicate on the ``within`` columns shared by all totals. If given, only matching groups are
    sliced; the rest use a regular window with a single shuffle. It does not affect the result.
    """
    sums = {
        group_keys: {
            name: total.column
            for name, total in totals.items()
            if total.within == group_keys
        }
        for group_keys in sorted({total.within for total in totals.values()}, key=len)
    }
    if any(list(group_keys) != list(order[: len(group_keys)]) for group_keys in sums):
        raise ValueError(
            "a running total can only restart on the leading order columns"
        )
    if is_large is None:
        return _sum_slices(df, order, sums)
    if () in sums:
        raise ValueError("a total over all rows has no small groups to set apart")

    is_large = is_large.eqNullSafe(True)
    large_groups = _sum_slices(df.filter(is_large), order, sums)
    small_groups = _sum_whole_groups(df.filter(~is_large), order, sums).withColumns(
        {
            name: F.nvl(name, F.lit(0)).cast(large_groups.schema[name].dataType)
            for name in totals
        }
    )
    return small_groups.unionByName(large_groups)


def _cumulative_window(group_keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*group_keys).orderBy(*map(F.asc_nulls_last, order))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _sum_whole_groups(df: DataFrame, order: Sequence[str], sums: _Sums) -> DataFrame:
    """Compute running totals with one window partition per group.

    The coarsest window assigns row numbers so that the finer ones break ties in the same order.
    """
    for index, (group_keys, sum_columns) in enumerate(sums.items()):
        window = _cumulative_window(group_keys, [_POSITION] if index else order)
        window_exprs = {name: F.sum(column) for name, column in sum_columns.items()}
        if not index:
            window_exprs[_POSITION] = F.row_number()
        df = df.withColumns(
            {name: expr.over(window) for name, expr in window_exprs.items()}
        )
    return df.drop(_POSITION)


def _sum_slices(df: DataFrame, order: Sequence[str], sums: _Sums) -> DataFrame:
    result = sliced = _slice(df, order)
    for group_keys, sum_columns in sums.items():
        window = _cumulative_window([*group_keys, _SLICE], [_POSITION])
        result = result.withColumns(
            {name: F.sum(column).over(window) for name, column in sum_columns.items()}
        )
        # Only a slice's first group can need an offset, so at most one row per slice is broadcast.
        offsets = F.broadcast(_compute_slice_offsets(sliced, group_keys, sum_columns))
        result = join_on(result, offsets, [_SLICE, *group_keys], null_safe=True)
        result = result.withColumns(
            {name: _add_slice_offset(result, name) for name in sum_columns}
        )
        result = result.drop(*[f"_carried_{name}" for name in sum_columns])
    return result.drop(_POSITION, _SLICE)


def _slice(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort the rows and assign each a monotonically increasing position and a slice ID."""
    # The input partition ID breaks ties, so even large runs of identical rows are split. Sorting
    # samples its range boundaries, so checkpoint the result before reading it more than once.
    sorted_df, row_count = checkpoint_with_count(
        df.withColumn(_POSITION, F.spark_partition_id())
        .orderBy(*map(F.asc_nulls_last, order), _POSITION)
        .withColumn(_POSITION, F.monotonically_increasing_id())
    )
    rows_per_slice = (
        row_count // (_SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)) + 1
    )
    return sorted_df.withColumn(_SLICE, F.expr(f"{_POSITION} div {rows_per_slice}"))


def _compute_slice_offsets(
    sliced: DataFrame, group_keys: tuple[str, ...], sum_columns: Mapping[str, str]
) -> DataFrame:
    """Sum each group's preceding slices. The window processes one row per group and slice."""
    preceding_slices = (
        Window.partitionBy(*group_keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.groupBy(_SLICE, *group_keys)
        .agg(*[F.sum(column).alias(name) for name, column in sum_columns.items()])
        .select(
            _SLICE,
            *group_keys,
            F.count(_SLICE).over(preceding_slices).alias("_earlier_slices"),
            *[
                F.sum(name).over(preceding_slices).alias(f"_carried_{name}")
                for name in sum_columns
            ],
        )
        .filter("_earlier_slices > 0")
        .drop("_earlier_slices")
    )


def _add_slice_offset(df: DataFrame, name: str) -> Column:
    data_type = df.schema[name].dataType
    if isinstance(data_type, DecimalType):
        # Spark loses one digit of scale when it adds two decimals of maximum precision.
        data_type = DecimalType(min(data_type.precision, 37), data_type.scale)
    local_total = f"nvl({name}, 0)"
    offset = f"nvl(_carried_{name}, 0)"
    return F.expr(local_total).cast(data_type) + F.expr(offset).cast(data_type)

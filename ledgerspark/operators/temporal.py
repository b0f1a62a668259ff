"""Effective-dated dimensions and other date intervals.

A version is valid from its start date to its end date, inclusive. A null end date is open-ended,
and a version that ends before it starts is never valid. Where versions overlap, the latest start
date takes precedence. An entity has at most one version per start date, so the size of its window
partition is bounded by the number of calendar days.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.periods import Period
from ledgerspark.schemas import Dimension

# Added to Unix epoch days so that every date has a positive day number.
_EPOCH_DAY_OFFSET = 2**31
_TOP_LEVEL = 32
_OPEN_END = 2**_TOP_LEVEL


def covers(day: str, start: str = "valid_from", end: str = "valid_to") -> Column:
    """Return whether a possibly open-ended interval contains ``day``."""
    return F.expr(f"{start} <= {day} and ({end} is null or {day} <= {end})")


def _filter_overlapping_versions(
    versions: DataFrame, dimension: Dimension, period: Period | None
) -> DataFrame:
    start, end = dimension.start, dimension.end
    if period is None:
        return versions.filter(f"{end} is null or {end} >= {start}")
    end_condition = (
        f"{end} is null or ({end} >= {start} and {end} >= date'{period.start}')"
    )
    return versions.filter(f"{start} <= date'{period.end}' and ({end_condition})")


def get_latest_versions_in_period(
    versions: DataFrame, dimension: Dimension, period: Period
) -> DataFrame:
    """Return each entity's latest version among those valid on any day of the period."""
    latest_first = f"partition by {dimension.entity} order by {dimension.start} desc"
    return (
        _filter_overlapping_versions(versions, dimension, period)
        .selectExpr("*", f"row_number() over ({latest_first}) as _place")
        .filter("_place = 1")
        .drop("_place")
    )


def get_versions_as_of(
    versions: DataFrame, dimension: Dimension, as_of_date: date
) -> DataFrame:
    """Return each entity's effective version on ``as_of_date``."""
    return get_latest_versions_in_period(versions, dimension, Period.single(as_of_date))


def resolve_effective_intervals(
    versions: DataFrame,
    dimension: Dimension,
    attributes: Sequence[str],
    period: Period | None = None,
) -> DataFrame:
    """Resolve overlapping versions into disjoint intervals, clipped to the period if one is given.

    Returns the entity, ``valid_from``, ``valid_to`` (null if open-ended) and the attributes of the
    effective version. An older version resumes when a newer one ends first.
    """
    entity = dimension.entity
    fields = [
        f"unix_date({dimension.start}) + {_EPOCH_DAY_OFFSET} as first_day",
        f"nvl(unix_date({dimension.end}) + {_EPOCH_DAY_OFFSET}, {_OPEN_END}) as last_day",
        *attributes,
    ]
    version_structs = _filter_overlapping_versions(
        versions, dimension, period
    ).selectExpr(entity, f"struct({', '.join(fields)}) as version")
    # When candidates share a day, only the latest version (sorted last) gets a non-empty interval.
    next_start = (
        f"lead(day) over (partition by {entity} order by day, version.first_day)"
    )
    min_day, max_day = (
        (_to_day_number(period.start), _to_day_number(period.end))
        if period
        else (0, _OPEN_END)
    )
    intervals = _find_candidate_starts(version_structs, entity).selectExpr(
        entity,
        f"greatest(day, {min_day}) as first_day",
        f"least(version.last_day, {next_start} - 1, {max_day}) as last_day",
        *[f"version.{name}" for name in attributes],
    )
    return intervals.filter("first_day <= last_day").selectExpr(
        entity,
        f"{_day_number_to_date_sql('first_day')} as valid_from",
        f"{_day_number_to_date_sql('last_day')} as valid_to",
        *attributes,
    )


def _find_candidate_starts(versions: DataFrame, entity: str) -> DataFrame:
    """Find the days a ``version`` may take effect: its own start, or the day after another ends.

    An interval tree approach finds the older version that resumes without a self-join. Each version
    is indexed at the level where its first and last day fall in adjacent buckets of 2^level days.
    All versions in a bucket extend to the same boundary, so those that cover a given day form a
    prefix of the sorted bucket, and a running maximum gives the latest of them.
    """
    level = "length(bin(version.first_day ^ version.last_day)) - 1"
    window_prefix = (
        f"partition by {entity} order by version rows between unbounded preceding and"
    )
    indexed_versions = versions.withColumn("level", F.expr(level)).selectExpr(
        "*",
        f"max(version.last_day) over ({window_prefix} current row) > version.last_day as is_outlived",
        f"count(1) over ({window_prefix} unbounded following) > 1 as has_rivals",
        f"bit_or(1L << level) over ({window_prefix} unbounded following) as levels",
    )

    # A version's endpoints register it in its buckets. If an older version ends later, also emit a
    # query point for the day after this version ends, at every level the entity uses.
    start_point = "(version.first_day as day, level, version, true as is_claim)"
    end_point = "(version.last_day as day, level, version, false as is_claim)"
    query_point = "(version.last_day + 1 as day, used as level, null as version, true as is_claim)"
    used_levels = (
        f"filter(sequence(0, {_TOP_LEVEL}), used -> bit_get(levels, used) = 1)"
    )
    points = f"""inline(concat(
        array({start_point}),
        if(has_rivals, array({end_point}), array()),
        if(is_outlived, transform({used_levels}, used -> {query_point}), array())
    ))"""
    bucket_window = f"partition by {entity}, level, day >> level order by if((day >> level) % 2 = 0, day, -day)"
    return (
        indexed_versions.selectExpr(entity, points)
        .withColumn("version", F.expr(f"max(version) over ({bucket_window})"))
        .filter("is_claim and version is not null")
    )


def _to_day_number(day: date) -> int:
    return (day - date(1970, 1, 1)).days + _EPOCH_DAY_OFFSET


def _day_number_to_date_sql(day_number: str) -> str:
    return f"if({day_number} < {_OPEN_END}, date_from_unix_date(int({day_number} - {_EPOCH_DAY_OFFSET})), null)"


def mark_runs(
    intervals: DataFrame, entity: str, attributes: Sequence[str] = ()
) -> DataFrame:
    """Add ``run_start``, the first day of each disjoint interval's run (gaps and islands).

    A run ends at a gap between intervals, or where one of the ``attributes`` changes.
    """
    over_clause = f"over (partition by {entity} order by valid_from)"
    continues_run = " and ".join(
        [
            f"datediff(valid_from, lag(valid_to) {over_clause}) = 1",
            *[f"{name} <=> lag({name}) {over_clause}" for name in attributes],
        ]
    )
    run_starts = intervals.selectExpr(
        "*", f"if({continues_run}, null, valid_from) as run_start"
    )
    return run_starts.withColumn("run_start", F.expr(f"max(run_start) {over_clause}"))


def merge_runs(
    intervals: DataFrame, entity: str, attributes: Sequence[str]
) -> DataFrame:
    """Merge adjacent intervals with equal attributes into maximal intervals."""
    run_key = f"struct({', '.join(['run_start', *attributes])})"
    next_run_key = f"lead({run_key}) over (partition by {entity} order by valid_from)"
    # A run's last interval has both endpoints, so no per-task hash table of runs is needed.
    return (
        mark_runs(intervals, entity, attributes)
        .withColumn("_goes_on", F.expr(f"{run_key} <=> {next_run_key}"))
        .filter("not _goes_on")
        .selectExpr(entity, "run_start as valid_from", "valid_to", *attributes)
    )


def expand_days(intervals: DataFrame) -> DataFrame:
    """Explode each closed interval into one row per day, with the date in ``on_date``."""
    days = intervals.selectExpr(
        "*", "explode(sequence(0, datediff(valid_to, valid_from))) as on_date"
    )
    return days.withColumn("on_date", F.expr("date_add(valid_from, on_date)"))

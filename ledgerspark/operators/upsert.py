"""Column-level upserts by key.

Each value is paired with its arrival metadata, and the latest value is kept for every key and
column. Any number of files, each with its own set of columns, can therefore be applied in a single
aggregation, with the same result as applying them sequentially.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.skew import fits_broadcast, join_on
from ledgerspark.schemas import TableSpec

ARRIVAL_TYPE = "struct<received_at:timestamp_ntz, place:string>"

NULL_KEY, CONFLICT = "null_key", "conflict"


def arrival_column_name(column: str) -> str:
    """Return the name of the metadata column that identifies a value's source file."""
    return f"{column}_arrival"


def with_arrival_columns(spec: TableSpec) -> TableSpec:
    """Add an arrival column per payload column so that files can be applied in any order."""
    return spec.with_columns(
        **{arrival_column_name(name): ARRIVAL_TYPE for name in spec.payload}
    )


def upsert(target: DataFrame, source: DataFrame, spec: TableSpec) -> DataFrame:
    """Upsert the source into the target, returning every value with its arrival metadata.

    A source row has ``received_at``, ``place`` and a ``has_<column>`` flag for each non-key column.
    A supplied column overwrites an older target value, even with a null. A missing column keeps
    the target value, or is null for a new key. Target values without arrival metadata are treated
    as older than any file.
    """

    def target_value_sql(name: str) -> str:
        arrival = (
            arrival_column_name(name)
            if arrival_column_name(name) in target.columns
            else "null"
        )
        return f"struct(cast({arrival} as {ARRIVAL_TYPE}) as arrival, {name} as value) as {name}"

    def source_value_sql(name: str) -> str:
        value = f"struct(struct(received_at, place) as arrival, {name} as value)"
        return f"if(has_{name}, {value}, null) as {name}"

    return (
        target.selectExpr(*spec.key, *map(target_value_sql, spec.payload))
        .unionByName(source.selectExpr(*spec.key, *map(source_value_sql, spec.payload)))
        .groupBy(*spec.key)
        .agg(*[F.expr(f"max({name}) as {name}") for name in spec.payload])
        .selectExpr(
            *spec.key,
            *[f"{name}.value as {name}" for name in spec.payload],
            *[
                f"{name}.arrival as {arrival_column_name(name)}"
                for name in spec.payload
            ],
        )
    )


def upsert_delivered_keys(
    target: DataFrame, source: DataFrame, source_rows: int, spec: TableSpec
) -> DataFrame:
    """Upsert into a target that already has arrival columns.

    If the source keys are small enough to broadcast, unmatched target rows skip the aggregation.
    """
    source_keys = source.select(*spec.key)
    if not fits_broadcast(source_keys, source_rows):
        return upsert(target, source, spec)
    matched, unmatched = (
        join_on(target, F.broadcast(source_keys), spec.key, how)
        for how in ("semi", "anti")
    )
    return unmatched.unionByName(upsert(matched, source, spec))


def has_null_key(key_columns: Sequence[str]) -> Column:
    return F.expr(" or ".join(f"{name} is null" for name in key_columns))


def check_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return ``row_count`` and ``problem`` (null if valid) per file and key of distinct rows."""
    violation = F.when(has_null_key(key_columns), NULL_KEY).when(
        F.col("row_count") > 1, CONFLICT
    )
    key_counts = df.groupBy("file_id", *key_columns).agg(
        F.expr("count(1) as row_count")
    )
    return key_counts.withColumn("problem", violation)

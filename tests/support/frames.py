"""Helpers for building small DataFrames and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerspark.schemas import TableSpec

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def jan(day: int) -> date:
    """Return a day of January 2018, with rollover: 0 is 2017-12-31 and 32 is 2018-02-01."""
    return date.fromordinal(date(2018, 1, 1).toordinal() + day - 1)


def create_arrow_table(spec: TableSpec, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows. Decimals may be given as integers or strings."""
    rows = list(rows)
    arrays = {}
    for index, (name, data_type) in enumerate(spec.columns.items()):
        values = [row[index] for row in rows]
        if data_type.startswith("decimal"):
            precision, scale = map(
                int, data_type.removeprefix("decimal").strip("()").split(",")
            )
            decimals = [None if value is None else Decimal(value) for value in values]
            arrays[name] = pa.array(decimals, pa.decimal128(precision, scale))
        else:
            arrays[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(arrays)


def create_df(
    spark: SparkSession, schema: TableSpec | Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    spec = (
        schema if isinstance(schema, TableSpec) else TableSpec("test", "rows", schema)
    )
    return spark.createDataFrame(create_arrow_table(spec, rows), spec.ddl)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match as multisets: floats to 12 significant digits, the rest exactly."""

    def to_multiset(rows) -> Counter:
        rows = collect_rows(rows) if isinstance(rows, DataFrame | pa.Table) else rows
        return Counter(
            tuple(
                f"{value:.12g}" if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra, missing = (
        sorted(rows, key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (
        not extra and not missing
    ), f"{len(extra)} rows too many: {extra[:3]}\n{len(missing)} rows missing: {missing[:3]}"

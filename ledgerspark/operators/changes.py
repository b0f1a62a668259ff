"""Detect inserts and updates in a keyed table by comparing snapshots before and after a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.schemas import TableSpec


def _join_before_and_after(
    before: DataFrame, after: DataFrame, spec: TableSpec
) -> DataFrame:
    old = before.select(*spec.key, F.struct(*spec.payload).alias("old"))
    new = after.select(*spec.key, F.struct(*spec.payload).alias("new"))
    return new.join(old, list(spec.key), "left")


def build_audit_trail(
    before: DataFrame, after: DataFrame, spec: TableSpec
) -> DataFrame:
    """Build a column-level audit trail with one row per inserted or updated value, as strings."""
    stack_args = ", ".join(
        f"'{name}', cast(old.{name} as string), cast(new.{name} as string)"
        for name in spec.payload
    )
    return (
        _join_before_and_after(before, after, spec)
        .filter("not old <=> new")
        .selectExpr(
            *spec.key,
            "if(old is null, 'insert', 'update') as change",
            f"stack({len(spec.payload)}, {stack_args}) as (column_name, old_value, new_value)",
        )
        .filter("change = 'insert' or not old_value <=> new_value")
        .select(*spec.key, "column_name", "change", "old_value", "new_value")
    )


def count_changes(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a single row with the table's total, inserted and updated row counts."""
    return _join_before_and_after(before, after, spec).selectExpr(
        f"'{spec.name}' as table_name",
        "count(1) as table_rows",
        "count_if(old is null) as rows_inserted",
        "count_if(old is not null and not old <=> new) as rows_changed",
    )

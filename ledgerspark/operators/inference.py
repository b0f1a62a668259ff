"""Clean extracts that have no declared schema by inferring types from column names and values.

A column is a ``date`` if its name contains ``date`` or ``dt``. Otherwise it is ``text`` if any
value is non-numeric or exceeds 18 digits, ``fraction`` if any is fractional, and else ``integer``.
Integer columns with nulls or decimal points are ``whole_text``: identifiers reformatted by a
spreadsheet. They are restored to digits, with 0 for null, and padded if the name contains ``code``.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import cleaning
from ledgerspark.operators.extracts import Extracts, cell_at
from ledgerspark.sources.inbox import CsvDialect
from ledgerspark.sources.scratch import checkpoint

_IS_DATE = "(contains(column_name, 'date') or contains(column_name, 'dt'))"

_INFERRED_TYPE_SQL = f"""case
    when {_IS_DATE} then 'date'
    when has_text then 'text'
    when has_fraction then 'fraction'
    when has_gap_or_point then 'whole_text'
    else 'integer'
end"""


def _clean_cell_at(dialect: CsvDialect, position: Column) -> Column:
    return F.nullif(
        cleaning.clean_text(cell_at(position), dialect.null_words), F.lit("")
    )


def _normalize_date_text(dialect: CsvDialect, text: Column) -> Column:
    return dialect.parse(text, "date").cast("string")


def _restore_digits(text: Column, column_name: Column) -> Column:
    digits = cleaning.normalize_integer_text(text)
    return F.when(column_name.contains("code"), cleaning.pad_code(digits)).otherwise(
        digits
    )


def _summarize_batches(
    cells: DataFrame, agg_specs: dict[str, tuple[str, str]]
) -> DataFrame:
    """Pre-aggregate each Arrow batch of cells, grouping by all non-aggregated columns.

    ``agg_specs`` maps each output name to an input column and a type-preserving Arrow aggregate.
    Spark's own aggregation would sort all of a task's cells to compute string min and max.
    """
    types = dict(cells.dtypes)
    aggregates = list(agg_specs.values())
    keys = [name for name in cells.columns if name not in dict(aggregates)]
    fields = [f"{key} {types[key]}" for key in keys]
    fields += [f"{name} {types[column]}" for name, (column, _) in agg_specs.items()]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(keys, use_threads=False)
            summary = groups.aggregate(aggregates).select(
                [*keys, *map("_".join, aggregates)]
            )
            yield from summary.rename_columns([*keys, *agg_specs]).to_batches()

    return cells.mapInArrow(aggregate_batches, ", ".join(fields))


def _profile_columns(extracts: Extracts) -> DataFrame:
    """Return each column's inferred ``kind`` and its min/max as text and as restored digits.

    The type is known only after scanning the whole column, so both ranges are computed in one pass.
    """
    value = F.col("value")
    date_text = _normalize_date_text(extracts.dialect, value)

    def explode_cells(records: DataFrame) -> DataFrame:
        return (
            records.selectExpr("*", "posexplode(layout) as (position, column_name)")
            .withColumn("value", _clean_cell_at(extracts.dialect, F.col("position")))
            .withColumn("value", F.when(F.expr(_IS_DATE), date_text).otherwise(value))
        )

    is_text = ~value.rlike(cleaning.NUMBER_PATTERN) | value.rlike(r"\A[+-]?\d{19}")
    column_key = ("file_id", "position", "column_name")
    cells = extracts.rows(extracts.readable, F.col("header"), explode_cells).select(
        *column_key,
        F.expr("if(like_header, nvl(value, ''), null) as header_cell"),
        F.expr("value is null as is_gap"),
        is_text.alias("is_text"),
        (~value.rlike(cleaning.INTEGER_PATTERN)).alias("is_fraction"),
        value.contains(".").alias("has_point"),
        F.expr("1L as copies"),
        value,
        _restore_digits(value, F.col("column_name")).alias("digits"),
    )
    agg_specs = {"copies": ("copies", "sum")} | {
        f"{func}_{name}": (name, func)
        for name in ("value", "digits")
        for func in ("min", "max")
    }
    batch_stats = _summarize_batches(cells, agg_specs)
    return (
        batch_stats.groupBy(*batch_stats.drop(*agg_specs).columns)
        .agg(
            *[
                F.expr(f"{func}({name}) as {name}")
                for name, (_, func) in agg_specs.items()
            ]
        )
        # Exclude the header itself, but count data records that duplicate it.
        .withColumn("copies", F.expr("copies - nvl2(header_cell, 1, 0)"))
        .filter("copies > 0")
        .groupBy(*column_key)
        .agg(
            F.expr("bool_or(is_text) as has_text"),
            F.expr("bool_or(is_fraction) as has_fraction"),
            F.expr("bool_or(is_gap or has_point) as has_gap_or_point"),
            F.expr("sum(if(is_gap, copies, 0)) as gaps"),
            F.expr("array(min(min_value), max(max_value)) as written_range"),
            F.expr("array(min(min_digits), max(max_digits)) as restored_range"),
        )
        .withColumn("kind", F.expr(_INFERRED_TYPE_SQL))
    )


def infer_columns(extracts: Extracts) -> DataFrame:
    """Return each column's type, null count after cleaning and, if non-numeric, min and max."""
    range_sql = """case
        when kind in ('date', 'text') then written_range
        when kind = 'whole_text' then restored_range
    end"""
    return _profile_columns(extracts).selectExpr(
        "file_id",
        "column_name",
        "kind",
        "if(kind = 'whole_text', 0, gaps) as null_cells",
        f"({range_sql})[0] as min_text",
        f"({range_sql})[1] as max_text",
    )


def _build_cleaned_entry(dialect: CsvDialect, column: Column, text: Column) -> Column:
    value = (
        F.when(column.kind == "text", text)
        .when(column.kind == "date", _normalize_date_text(dialect, text))
        .when(column.kind == "whole_text", _restore_digits(text, column.column_name))
        .otherwise(cleaning.normalize_number_text(text))
    )
    return F.struct(column.column_name, value)


def clean_with_inferred_schema(extracts: Extracts) -> DataFrame:
    """Return each file's distinct cleaned rows as name-to-text ``record`` maps, with counts."""
    file_schemas = (
        _profile_columns(extracts)
        .groupBy("file_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, column_name, kind))) as columns"
            )
        )
    )
    files = checkpoint(extracts.readable.join(file_schemas, "file_id"))

    def parse_records(records: DataFrame) -> DataFrame:
        texts = F.transform(
            "layout.position", partial(_clean_cell_at, extracts.dialect)
        )
        build_entry = partial(_build_cleaned_entry, extracts.dialect)
        return records.withColumn("record", F.zip_with("layout", texts, build_entry))

    rows = extracts.distinct_rows(files, F.col("columns"), parse_records)
    return rows.withColumn("record", F.map_from_entries("record"))

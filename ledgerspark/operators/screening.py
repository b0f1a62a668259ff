"""Validate extract files before loading. An invalid file is rejected in full."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.extracts import Extracts
from ledgerspark.operators.skew import expand_ranges, skew_join
from ledgerspark.operators.upsert import CONFLICT, NULL_KEY, check_keys, has_null_key
from ledgerspark.schemas import CLEANING_METRICS, TableSpec
from ledgerspark.sources.inbox import FILE_COLUMNS
from ledgerspark.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_measured,
)

_TIME_TYPES = ("date", "timestamp_ntz")


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating a table's files.

    ``verdicts`` holds each file's ``fault`` if rejected, or its ``row_count`` and
    ``CLEANING_METRICS`` if accepted. ``rows`` come from the accepted files and are either the
    source for ``upsert`` or the full replacement contents of a keyless table.
    """

    verdicts: DataFrame
    rows: DataFrame
    accepted: int
    rejected: int


def _missing_key_columns(spec: TableSpec) -> Column:
    return F.array_except(F.lit(list(spec.key)).cast("array<string>"), "header")


def _check_header(spec: TableSpec) -> Column:
    def format_error(prefix: str, columns: Column) -> Column:
        return F.when(
            F.size(columns) > 0, F.concat(F.lit(prefix), F.array_join(columns, ", "))
        )

    unknown_columns = F.array_except("header", F.lit(list(spec.columns)))
    return F.coalesce(
        "fault",
        format_error("unknown columns: ", unknown_columns),
        format_error("missing key columns: ", _missing_key_columns(spec)),
    )


def deduplicate_cleaned_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate typed rows per file and replace ``lost`` with counts of unparseable values.

    ``spellings`` counts the distinct raw rows merged into each output row. Only rows containing a
    null can have become duplicates during cleaning, so the others skip the shuffle.
    """

    def parse_failure_count_sql(is_temporal: bool) -> str:
        failure_flags = [
            f"int(lost[{index}] is not null)"
            for index, data_type in enumerate(spec.columns.values())
            if (data_type in _TIME_TYPES) == is_temporal
        ]
        return f"copies * ({' + '.join(['0', *failure_flags])})"

    metrics = {
        "spellings": "1L",
        "lost_dates": parse_failure_count_sql(True),
        "lost_numbers": parse_failure_count_sql(False),
    }
    with_metrics = df.withColumns(
        {name: F.expr(sql) for name, sql in metrics.items()}
    ).drop("lost")
    has_null = has_null_key(spec.columns)
    sums = [F.sum(name).alias(name) for name in ("copies", *metrics)]
    deduplicated = (
        with_metrics.filter(has_null).groupBy("file_id", *spec.columns).agg(*sums)
    )
    return with_metrics.filter(~has_null).unionByName(deduplicated)


def compute_load_statistics(
    df: DataFrame, spec: TableSpec, keep_duplicates: bool
) -> DataFrame:
    """Compute each file's ``row_count`` to load, ``CLEANING_METRICS`` and ``key_fault``, if any."""
    sums = [
        F.sum(name).alias(name) for name in df.drop("file_id", *spec.columns).columns
    ]
    key_stats = df.groupBy("file_id", *spec.key).agg(
        F.expr("count(1) as row_count"), *sums
    )
    if spec.key:
        key_error = F.when(
            F.bool_or(has_null_key(spec.key)), "a row has a null key"
        ).when(F.max("row_count") > 1, "rows with the same key differ")
        file_aggs = [
            F.sum("row_count").alias("row_count"),
            key_error.alias("key_fault"),
            *sums,
        ]
        file_stats = key_stats.groupBy("file_id").agg(*file_aggs)
    else:
        file_stats = key_stats.withColumn("key_fault", F.lit(None).cast("string"))
        if keep_duplicates:
            file_stats = file_stats.withColumns(
                dict.fromkeys(("row_count", "spellings"), F.col("copies"))
            )
    return file_stats.selectExpr(
        "* except (copies, spellings)",
        "copies as records",
        "copies - spellings as repeated_rows",
        "spellings - row_count as merged_rows",
    )


def validate_extracts(extracts: Extracts, spec: TableSpec) -> ValidationResult:
    """Clean a table's files and validate their headers and keys before writing to the table."""
    files = extracts.files.withColumn("fault", _check_header(spec))
    keep_duplicates = extracts.dialect.keep_repeats
    df = checkpoint(extracts.typed_rows(files.filter("fault is null"), spec))
    df = deduplicate_cleaned_rows(df, spec)
    file_stats = compute_load_statistics(df, spec, keep_duplicates)
    files_with_stats = files.drop("records").join(file_stats, "file_id", "left")
    file_results, counts = checkpoint_measured(
        files_with_stats.withColumn("fault", F.nvl("fault", "key_fault")).selectExpr(
            *FILE_COLUMNS,
            "header",
            "fault",
            *[
                f"if(fault is null, nvl({name}, 0), null) as {name}"
                for name in ("row_count", *CLEANING_METRICS)
            ],
        ),
        rejected=F.count("fault"),
    )
    valid_files = file_results.filter("fault is null").selectExpr(
        "file_id",
        "received_at",
        "place",
        *[f"array_contains(header, '{name}') as has_{name}" for name in spec.payload],
    )
    df = skew_join(df, valid_files, ["file_id"], counts["rows"], "inner")
    accepted_count = counts["rows"] - counts["rejected"]
    if not spec.key and keep_duplicates:
        df = expand_ranges(
            df.select(*spec.columns, "copies"), "1L", "copies", "copy_no"
        )
    elif not spec.key and accepted_count > 1:
        df = drop_exact_duplicates(df, spec)
    return ValidationResult(file_results, df, accepted_count, counts["rejected"])


def drop_exact_duplicates(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the distinct rows over the table's columns, treating nulls as equal."""
    return df.select(*spec.columns).distinct()


def find_invalid_key_rows(extracts: Extracts, spec: TableSpec) -> DataFrame:
    """Return the distinct rows with a null or conflicting key, in the key quarantine schema."""
    files = extracts.files.filter(
        F.col("fault").isNull() & (F.size(_missing_key_columns(spec)) == 0)
    )
    df = deduplicate_cleaned_rows(checkpoint(extracts.typed_rows(files, spec)), spec)
    conflicts, conflict_count = checkpoint_with_count(
        check_keys(df, spec.key).filter(F.col("problem") == CONFLICT).drop("row_count")
    )
    (key_date,) = (name for name in spec.key if spec.columns[name] == "date")
    (key_value,) = (name for name in spec.key if name != key_date)
    return (
        skew_join(df, conflicts, ["file_id", *spec.key], conflict_count)
        .withColumn(
            "problem",
            F.when(has_null_key(spec.key), NULL_KEY).otherwise(F.col("problem")),
        )
        .filter("problem is not null")
        .selectExpr(
            "file_id",
            f"'{spec.name}' as table_name",
            f"{key_date} as key_date",
            f"cast({key_value} as string) as key_value",
            "problem",
            f"to_json(struct({', '.join(spec.columns)})) as record",
        )
    )


def summarize_key_violations(quarantine: DataFrame) -> DataFrame:
    """Count the quarantined rows per file and invalid key, as ``row_count``."""
    group_keys = ("file_id", "table_name", "key_date", "key_value", "problem")
    return quarantine.groupBy(*group_keys).agg(F.expr("count(1) as row_count"))

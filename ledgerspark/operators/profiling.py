"""Profile extract files and their columns without loading them into tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import cleaning
from ledgerspark.operators.extracts import Extracts, cell_at, header_position
from ledgerspark.schemas import TableSpec


def describe_files(extracts: Extracts) -> DataFrame:
    """Return each file's encoding and, if it is readable, its header and record count."""
    is_readable = F.col("fault").isNull()
    return extracts.files.select(
        "file_id",
        "table_name",
        "encoding",
        is_readable.alias("readable"),
        F.when(is_readable, F.array_join("header", extracts.dialect.separator)).alias(
            "header"
        ),
        F.when(is_readable, F.col("records")).alias("records"),
    )


def compute_column_statistics(
    extracts: Extracts, specs: Sequence[TableSpec]
) -> DataFrame:
    """Count total, null and distinct cleaned values per declared column in readable files."""
    column_rules = [
        (spec.name, name, cleaning.get_cleaning_rule(name, data_type))
        for spec in specs
        for name, data_type in spec.columns.items()
    ]
    candidates = ", ".join(
        f"struct('{table}' as table_name, '{name}' as column_name, '{rule}' as rule,"
        f" {header_position(name)} as position)"
        for table, name, rule in column_rules
    )
    layout = f"filter(array({candidates}), c -> c.table_name = table_name and c.position >= 0)"

    def parse_with_rule(rule: str) -> Column:
        value = extracts.dialect.parse(F.col("value"), rule)
        return F.when(F.col("rule") == rule, value.cast("string"))

    def explode_cells(records: DataFrame) -> DataFrame:
        parsed_values = map(
            parse_with_rule, sorted({rule for _, _, rule in column_rules})
        )
        return (
            records.selectExpr("*", "inline(layout)")
            .withColumn("value", cell_at(F.col("position")))
            .withColumn(
                "value",
                cleaning.clean_text(F.col("value"), extracts.dialect.null_words),
            )
            .withColumn("value", F.coalesce(*parsed_values))
            .drop("rule", "position")
        )

    value_counts = extracts.distinct_rows(
        extracts.readable, F.expr(layout), explode_cells
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        F.expr("sum(copies) as cells"),
        F.expr("sum(if(value is null, copies, 0)) as null_cells"),
        F.expr("count(distinct value) as distinct_values"),
    )

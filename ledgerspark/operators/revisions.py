"""Apply edits to a Form 101 report and compare report versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import try_add_or_subtract, subtract_amounts
from ledgerspark.operators.form101 import REPORT_LINE_KEY
from ledgerspark.operators.skew import join_on
from ledgerspark.schemas import FORM_101, MEASURE_PARTS, MEASURES, REPORT_AMOUNTS

EDITABLE_COLUMNS = ("chapter", *REPORT_AMOUNTS)


def apply_edits(report: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply manual edits to the string values of an exported report.

    An edit sets one column on all lines of its ledger account, and the highest ``edit_id`` takes
    precedence. Only the chapter and the amounts can be edited. Totals are not recomputed.
    """
    edits_by_account = (
        edits.filter(F.col("column_name").isin(*EDITABLE_COLUMNS))
        .groupBy("ledger_account", "column_name")
        .agg(F.expr("max_by(new_value, edit_id) as new_value"))
        .groupBy("ledger_account")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(column_name, new_value))) as typed"
            )
        )
    )
    edited_columns = {
        name: F.expr(f"if(map_contains_key(typed, '{name}'), typed['{name}'], {name})")
        for name in EDITABLE_COLUMNS
    }
    return (
        join_on(report, edits_by_account, ["ledger_account"])
        .withColumns(edited_columns)
        .drop("typed")
    )


def _join_report_versions(old: DataFrame, new: DataFrame, how: str) -> DataFrame:
    """Join two reports by key, with their editable columns in the structs ``old`` and ``new``."""
    old = old.select(*FORM_101.key, F.struct(*EDITABLE_COLUMNS).alias("old"))
    new = new.select(*FORM_101.key, F.struct(*EDITABLE_COLUMNS).alias("new"))
    return join_on(old, new, FORM_101.key, how, null_safe=True)


def find_edited_amounts(original: DataFrame, edited_copy: DataFrame) -> DataFrame:
    """Return one row per changed amount, flagging whether its measure's parts sum to the total."""

    def total_matches_sql(measure: str) -> str:
        parts_sum = try_add_or_subtract(f"new.{measure}_rub", "+", f"new.{measure}_val")
        return f"nvl({parts_sum} = new.{measure}_total, false)"

    stack_args = ", ".join(
        f"'{measure}_{part}', old.{measure}_{part}, new.{measure}_{part}, {total_matches_sql(measure)}"
        for measure in MEASURES
        for part in MEASURE_PARTS
    )
    value_columns = ("column_name", "original_value", "copy_value")
    difference = (
        f"{try_add_or_subtract('copy_value', '-', 'original_value')} as difference"
    )
    return (
        _join_report_versions(original, edited_copy, "inner")
        .selectExpr(
            *REPORT_LINE_KEY,
            f"stack({len(REPORT_AMOUNTS)}, {stack_args}) as ({', '.join(value_columns)}, adds_up)",
        )
        .filter("not original_value <=> copy_value")
        .selectExpr(*REPORT_LINE_KEY, *value_columns, difference, "adds_up")
    )


def diff_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the lines a restatement added, removed or changed, with the delta of each total."""

    def delta_sql(measure: str) -> str:
        difference = subtract_amounts(
            f"nvl(new.{measure}_total, 0)", f"nvl(old.{measure}_total, 0)"
        )
        return f"{difference} as {measure}_delta"

    return (
        _join_report_versions(old, new, "full")
        .filter("not old <=> new")
        .selectExpr(
            *REPORT_LINE_KEY,
            "if(old is null, 'added', if(new is null, 'removed', 'changed')) as change",
            "old.chapter as old_chapter",
            "new.chapter as new_chapter",
            *map(delta_sql, MEASURES),
        )
    )

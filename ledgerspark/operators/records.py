"""Reassemble multiline CSV records whose quoted cells contain line breaks.

Whether a line starts inside a quote depends on all preceding lines. Short files use one window
partition each. To parallelize long files, each block of lines is evaluated for both possible
initial quote states. One summary row per block then determines each block's actual initial state.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ledgerspark.functions.delimited import has_unclosed_quote
from ledgerspark.operators.skew import skew_join
from ledgerspark.sources.scratch import checkpoint, checkpoint_with_count

SHORT_FILE_LINES = 50_000

# Each record is assembled in a single task, so its size must be capped.
MAX_RECORD_BYTES = 16 << 20


def merge_multiline_records(
    lines: DataFrame, separator: str, max_file_lines: int, max_file_bytes: int
) -> DataFrame:
    """Merge the lines of an ``ExtractBatch`` into complete records, preserving their columns.

    ``max_file_lines`` and ``max_file_bytes`` are the largest line count and size of any file. Files
    with an unclosed final quote are dropped, since all remaining lines would form one record.
    Oversized records (e.g. from a stray quote) become placeholders flagged ``is_oversized``.
    """
    raw = F.col("raw")
    steps = lines.withColumns(
        {
            "opens": has_unclosed_quote(raw, separator),
            "keeps_open": has_unclosed_quote(F.concat(F.lit('"'), raw), separator),
        }
    )
    number_records = (
        _number_records_by_file
        if max_file_lines <= SHORT_FILE_LINES
        else _number_records_by_block
    )
    numbered = number_records(steps)
    keys = ["source", "record_no"]
    if max_file_bytes <= MAX_RECORD_BYTES:
        return _merge_lines(numbered)
    numbered = checkpoint(numbered)
    record_sizes = numbered.groupBy(*keys).agg(
        F.expr("sum(octet_length(raw) + 1) as size")
    )
    oversized, count = checkpoint_with_count(
        record_sizes.filter(F.col("size") > MAX_RECORD_BYTES)
    )
    placeholders = oversized.selectExpr("source", "0L", "record_no", "'?'", "true")
    return _merge_lines(skew_join(numbered, oversized, keys, count, "anti")).union(
        placeholders
    )


def _merge_lines(numbered_lines: DataFrame) -> DataFrame:
    return (
        numbered_lines.groupBy("source", "record_no")
        .agg(F.expr("sort_array(collect_list(struct(block, line_no, raw))) as parts"))
        .selectExpr(
            "source",
            "parts[0].block as block",
            "parts[0].line_no as line_no",
            r"concat_ws('\n', parts.raw) as raw",
            "false as is_oversized",
        )
    )


def _accumulate_quote_states(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose quote state transitions over the window, up to and including the current row.

    ``opens`` is true if a step ends inside a quote when it starts outside one, and ``keeps_open``
    if it does when it starts inside one. Each step therefore preserves, toggles or resets the
    state. The cumulative state is the last reset value with all subsequent toggles applied.
    """
    toggle_count = F.expr("count_if(opens and not keeps_open)").over(window)
    reset_state = F.expr(
        "last(if(opens = keeps_open, opens != flipped, null), true)"
    ).over(window)
    return (
        steps.withColumn("flipped", toggle_count % 2 == 1)
        .withColumn("forced", reset_state)
        .selectExpr(
            "* except (opens, keeps_open, flipped, forced)",
            "nvl(forced, false) != flipped as opens",
            "nvl(forced, true) != flipped as keeps_open",
        )
    )


def _exclusive_running_sum(value_sql: str, window: WindowSpec) -> Column:
    return F.sum(F.expr(value_sql)).over(window) - F.expr(value_sql)


def _drop_files_with_unclosed_quotes(
    states: DataFrame, file_window: WindowSpec
) -> DataFrame:
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return states.withColumn("ends_open", F.last("opens").over(full_window)).filter(
        "not ends_open"
    )


def _number_records_by_file(steps: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("source").orderBy("block", "line_no")
    lines = _drop_files_with_unclosed_quotes(
        _accumulate_quote_states(steps, file_window), file_window
    )
    return lines.withColumn(
        "record_no", _exclusive_running_sum("if(opens, 0, 1)", file_window)
    )


def _number_records_by_block(steps: DataFrame) -> DataFrame:
    block_window = Window.partitionBy("source", "block").orderBy("line_no")
    lines = checkpoint(_accumulate_quote_states(steps, block_window))

    file_window = Window.partitionBy("source").orderBy("block")
    blocks = lines.groupBy("source", "block").agg(
        F.expr("max_by(opens, line_no) as opens"),
        F.expr("max_by(keeps_open, line_no) as keeps_open"),
        F.expr("count_if(not opens) as ends_if_closed"),
        F.expr("count_if(not keeps_open) as ends_if_open"),
    )
    record_count_sql = "if(starts_open, ends_if_open, ends_if_closed)"
    block_offsets = (
        _drop_files_with_unclosed_quotes(
            _accumulate_quote_states(blocks, file_window), file_window
        )
        .withColumn("starts_open", F.lag("opens", 1, False).over(file_window))
        .withColumn("earlier", _exclusive_running_sum(record_count_sql, file_window))
        .select("source", "block", "starts_open", "earlier")
    )

    local_index = _exclusive_running_sum(
        "if(if(starts_open, keeps_open, opens), 0, 1)", block_window
    )
    lines_with_offsets = lines.join(block_offsets, ["source", "block"])
    return lines_with_offsets.withColumn("record_no", F.col("earlier") + local_index)

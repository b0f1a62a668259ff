"""Corpus-wide deduplication of repeated line sequences, implemented entirely in Spark SQL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.documents import (
    KEY_COLUMNS,
    ROW_COLUMN,
    SPAN_BYTES,
    Findings,
    span_gaps_sql,
    with_document_key,
    merge_spans,
    restore_original_columns,
    total_span_length,
)
from ledgerspark.llm.workspace import get_process_workspace, temporary
from ledgerspark.operators.skew import skew_join

WINDOW_LINES = 3

_WHITESPACE_SQL = r"' \t\r\u000B\u000C'"


def _hash_line_windows(keyed_docs: DataFrame, window_size: int) -> DataFrame:
    """Return a 96-bit hash and line span per sliding window of ``window_size`` non-blank lines."""
    lines_sql = rf"""filter(
        transform(split(text, '\n'), (line, number) -> named_struct(
            'number', number, 'hash', xxhash64(btrim(line, {_WHITESPACE_SQL}))
        )),
        line -> line.hash != xxhash64('')
    )"""
    hashes_sql = ", ".join(f"lines[i + {offset}].hash" for offset in range(window_size))
    windows_sql = f"""transform(
        slice(lines, 1, greatest(size(lines) - {window_size - 1}, 0)),
        (line, i) -> named_struct(
            'high', xxhash64({hashes_sql}), 'low', hash({hashes_sql}),
            'start', line.number, 'end', lines[i + {window_size - 1}].number + 1
        )
    )"""
    return keyed_docs.selectExpr(*KEY_COLUMNS, f"{lines_sql} as lines").selectExpr(
        *KEY_COLUMNS, f"inline({windows_sql})"
    )


def _find_duplicate_spans(keyed_docs: DataFrame, window_size: int) -> Findings:
    """Return the merged spans of duplicate lines as ``removed``, for documents that have any."""
    spark = keyed_docs.sparkSession
    with temporary(spark) as workspace:
        windows = workspace.save(_hash_line_windows(keyed_docs, window_size))
        position = F.struct(*KEY_COLUMNS, "start")
        duplicate_hashes, num_hashes = workspace.save_counted(
            windows.groupBy("high", "low")
            .agg(F.min(position).alias("earliest"), F.count("*").alias("occurrences"))
            .filter("occurrences > 1")
        )
        occurrences = skew_join(
            windows, duplicate_hashes, ["high", "low"], num_hashes, "inner"
        )
        spans = (
            occurrences.filter(position != F.col("earliest"))
            .groupBy(*KEY_COLUMNS)
            .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        )
        merged_spans = spans.select(*KEY_COLUMNS, merge_spans("spans").alias("removed"))
        return Findings.save(
            get_process_workspace(spark), merged_spans, f"{SPAN_BYTES} * size(removed)"
        )


def _with_cleaned_text(
    docs: DataFrame, window_size: int, id_col: str, text_col: str
) -> DataFrame:
    """Return ``ROW_COLUMN`` with its ``lines``, nullable ``removed`` spans and ``cleaned`` text."""
    if window_size < 1:
        raise ValueError("a window has at least one line")
    retained_lines_sql = f"""flatten(transform(
        {span_gaps_sql("removed", "size(lines)")},
        gap -> slice(lines, gap.start + 1, gap.end - gap.start)
    ))"""
    keyed_docs = with_document_key(docs, id_col, text_col)
    # Extract the text from the row struct after the join to avoid shuffling it twice.
    return (
        _find_duplicate_spans(keyed_docs, window_size)
        .attach_to(keyed_docs.drop("text"))
        .withColumn("text", F.col(ROW_COLUMN)[text_col].cast("string"))
        .selectExpr("*", r"split(nullif(text, ''), '\n') as lines")
        .selectExpr(
            "*",
            rf"if(removed is null, text, array_join({retained_lines_sql}, '\n')) as cleaned",
        )
    )


def remove_duplicate_lines(
    docs: DataFrame,
    window: int = WINDOW_LINES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive lines that occurred earlier in the corpus.

    Lines are split on line feeds and trimmed before comparison. Windows skip blank lines, which are
    removed only if they fall inside a removed window. The first occurrence, ordered by id and line
    number, never triggers a removal; later ones do, even within the same document.

    Returns all rows and columns with the text cleaned, plus ``n_lines`` (before removal),
    ``n_lines_removed`` and ``removed_lines`` (half-open spans of zero-based line numbers). These
    three overwrite existing columns of the same name; no other column names are reserved.

    Null or empty texts have no lines and are left unchanged, as is any text with fewer than
    ``window`` lines. Long texts are never truncated. Null ids sort last, and different texts with
    the same id are ordered by hash. Rows with the same id and text do not count as duplicates of
    each other. Empty input produces empty output.
    """
    column_updates = {
        text_col: F.col("cleaned"),
        "n_lines": F.expr("bigint(nvl(array_size(lines), 0))"),
        "n_lines_removed": total_span_length("removed"),
        "removed_lines": F.expr("nvl(removed, array())"),
    }
    return restore_original_columns(
        _with_cleaned_text(docs, window, id_col, text_col), column_updates
    )


def drop_duplicate_lines(
    docs: DataFrame,
    window: int = WINDOW_LINES,
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str = "n_chars",
) -> DataFrame:
    """Deduplicate lines like ``remove_duplicate_lines``, but return only the input columns.

    Documents reduced to whitespace by the removal are dropped. If ``length_col`` exists, it is
    recomputed for rows whose text changed.
    """
    cleaned_docs = _with_cleaned_text(docs, window, id_col, text_col)
    column_updates = {text_col: F.col("cleaned")}
    if length_col in docs.columns:
        length = F.length("cleaned").cast(docs.schema[length_col].dataType)
        column_updates[length_col] = F.nvl2(
            "removed", length, F.col(ROW_COLUMN)[length_col]
        )
    return restore_original_columns(
        cleaned_docs.filter(r"removed is null or cleaned rlike '\\S'"), column_updates
    )

"""Build document keys and join an operator's findings back to the input rows.

Ids may be null or duplicated, so a document is identified by ``KEY_COLUMNS``: its id and a hash of
its text. Documents are ordered by this key, with null ids last. Rows with the same id and text are
treated as one document and all receive the same result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.workspace import Workspace
from ledgerspark.operators.skew import fits_broadcast

KEY_COLUMNS = ("doc", "digest")
KEY_DDL = "doc bigint, digest bigint"

# Struct holding the full input row, so that input column names cannot collide with an operator's.
ROW_COLUMN = "row"

SPANS_DDL = "array<struct<start: int, end: int>>"
SPAN_BYTES = 32

_MAX_ID = 2**63 - 1

# The size of a Spark bitmap, and the number that fit in 16 MB. With too few bits per document with
# findings, the bitmap filter would prune almost no rows.
_BITMAP_BITS, _MOST_BITMAPS = 32_768, 4_096
_BITS_PER_DOCUMENT = 64
_LEAST_BITS_PER_DOCUMENT = 2


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the id and text columns as ``doc_id`` and ``text``."""
    return docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
    )


def with_document_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return ``KEY_COLUMNS``, ``doc_id``, ``text`` and the input row as a ``ROW_COLUMN`` struct."""
    doc_id = F.col(id_col).cast("bigint")
    text = F.col(text_col).cast("string")
    return docs.select(
        F.coalesce(doc_id, F.lit(_MAX_ID)).alias("doc"),
        F.xxhash64(text).alias("digest"),
        doc_id.alias("doc_id"),
        text.alias("text"),
        F.struct("*").alias(ROW_COLUMN),
    )


@dataclass(frozen=True)
class Findings:
    """A materialised table with at most one row per document, and whether it can be broadcast."""

    table: DataFrame
    rows: int
    is_small: bool

    @classmethod
    def save(
        cls, workspace: Workspace, table: DataFrame, array_bytes: str = "0"
    ) -> "Findings":
        """Materialise ``table`` and check whether it is small enough to broadcast.

        ``array_bytes`` is a SQL expression for the size of a row's arrays in bytes, which
        compressed file sizes would underestimate.
        """
        saved_df, metrics = workspace.save_measured(
            table, extra=F.expr(f"nvl(avg({array_bytes}), 0)")
        )
        row_count = metrics["rows"]
        return cls(
            saved_df,
            row_count,
            fits_broadcast(saved_df, row_count, int(metrics["extra"])),
        )

    def attach_to(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join keyed rows to the findings, shuffling as little text as possible.

        If the findings are too large to broadcast, a size-capped bitmap filter selects candidate
        rows, and only those are shuffled. A shuffle hash join avoids sorting the text, and Spark
        splits partitions that are skewed by heavily duplicated rows.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.table), list(KEY_COLUMNS), how)
        table = self.table.hint("shuffle_hash")
        if self.rows * _LEAST_BITS_PER_DOCUMENT > _MOST_BITMAPS * _BITMAP_BITS:
            return rows.join(table, list(KEY_COLUMNS), how)
        flagged_df = self._mark_suspects(rows)
        joined_df = (
            flagged_df.filter("is_suspect")
            .select(*rows.columns)
            .join(table, list(KEY_COLUMNS), how)
        )
        if how in ("inner", "semi"):
            return joined_df
        unmatched_df = flagged_df.filter("not is_suspect").select(*rows.columns)
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)

    def _mark_suspects(self, rows: DataFrame) -> DataFrame:
        """Add ``is_suspect``, which is true for rows with findings and a few false positives."""
        num_bitmaps = min(
            self.rows * _BITS_PER_DOCUMENT // _BITMAP_BITS + 1, _MOST_BITMAPS
        )
        slot = F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(num_bitmaps * _BITMAP_BITS))
        bitmap_no = (slot % num_bitmaps).alias("bitmap_no")
        bit = (slot / num_bitmaps).cast("int")
        bitmaps_df = self.table.groupBy(bitmap_no).agg(
            F.bitmap_construct_agg(bit).alias("bitmap")
        )
        byte = F.conv(F.hex(F.substring("bitmap", F.shiftright(bit, 3) + 1, 1)), 16, 10)
        return (
            rows.select("*", bitmap_no)
            .join(F.broadcast(bitmaps_df), "bitmap_no", "left")
            .withColumn("is_suspect", F.getbit(byte.cast("int"), bit % 8).eqNullSafe(1))
        )


def restore_original_columns(rows: DataFrame, updates: dict[str, Column]) -> DataFrame:
    """Unpack ``ROW_COLUMN``. Each update replaces the column of the same name or is appended."""
    row = F.col(ROW_COLUMN)
    for name, value in updates.items():
        row = row.withField(f"`{name}`", value)
    return rows.select(row.alias(ROW_COLUMN)).select(f"{ROW_COLUMN}.*")


def merge_spans(spans: str) -> Column:
    """Sort the half-open spans in a ``SPANS_DDL`` column and merge overlapping or adjacent ones."""
    # With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    # The one-element arrays bind a name to a value, so that it is computed once per row.
    return F.expr(f"""transform(
        array(struct(sort_array({spans}.start) as starts, sort_array({spans}.end) as ends)),
        sorted -> zip_with(
            filter(sorted.starts, (start, i) -> nvl(start > get(sorted.ends, i - 1), true)),
            filter(sorted.ends, (stop, i) -> nvl(get(sorted.starts, i + 1) > stop, true)),
            (start, stop) -> named_struct('start', start, 'end', stop)
        )
    )[0]""")


def total_span_length(spans: str) -> Column:
    """Return the total length of the merged spans in a column, or 0 if it is null."""
    return F.expr(
        f"nvl(aggregate({spans}, 0L, (sum, span) -> sum + span.end - span.start), 0)"
    )


def span_gaps_sql(spans: str, length: str) -> str:
    """Build SQL for the complement of merged spans within ``[0, length)``, including empty gaps."""
    return f"""zip_with(
        array_prepend({spans}.end, 0), array_append({spans}.start, {length}),
        (start, stop) -> named_struct('start', start, 'end', stop)
    )"""

"""Parse extract files with varying encodings and column orders into typed rows."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.cleaning import (
    clean_text_array,
    get_cleaning_rule,
    normalize_header,
)
from ledgerspark.functions.delimited import (
    UTF_8,
    decode_record,
    detect_encoding,
    has_unclosed_quote,
    split_cells,
    unquote,
)
from ledgerspark.operators.records import MAX_RECORD_BYTES, merge_multiline_records
from ledgerspark.operators.skew import Salting, counted_salting, skew_join
from ledgerspark.schemas import TableSpec
from ledgerspark.sources.inbox import ExtractBatch, CsvDialect
from ledgerspark.sources.scratch import checkpoint, checkpoint_measured

_NOT_EMPTY = r"raw not in ('', '\r')"

# Estimated metadata size beyond the small fields: per file (name and digest) and per column.
_FILE_BYTES, _COLUMN_BYTES = 200, 100


@dataclass(frozen=True)
class Extracts:
    """Metadata and raw records of inspected extract files.

    ``files`` extends the batch's file metadata with the ``encoding``, the normalized ``header`` as
    an array, the number of data ``records`` and a ``fault``, which is null for a readable file.
    ``header_weight`` is an upper bound on the size of one file's column metadata, in bytes.
    """

    files: DataFrame
    file_count: int
    header_weight: int
    records: DataFrame
    dialect: CsvDialect

    @property
    def readable(self) -> DataFrame:
        return self.files.filter("fault is null")

    def rows(
        self, files: DataFrame, layout: Column, parser: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return parsed rows with ``file_id``. ``like_header`` flags the header and its duplicates.

        ``files`` must be readable rows of ``self.files``; ``layout`` is evaluated once per file.
        ``parser`` takes the records with their ``cells`` and ``layout`` and adds output columns.
        """
        file_metadata = files.select(
            "source",
            "file_id",
            "encoding",
            "header_digest",
            "header_bytes",
            layout.alias("layout"),
        )
        raw_records = self.records.select("source", "raw")
        like_header = F.expr(
            "octet_length(raw) = header_bytes and sha2(raw, 256) = header_digest"
        )
        extra_bytes = _FILE_BYTES + self.header_weight
        join = partial(
            skew_join, salting=_build_file_salting(self.files), extra_bytes=extra_bytes
        )
        records = (
            join(raw_records, file_metadata, ["source"], self.file_count, "inner")
            .withColumn("text", decode_record(F.col("raw"), F.col("encoding")))
            .select("file_id", "layout", "text", like_header.alias("like_header"))
            .withColumn("cells", split_cells(F.col("text"), self.dialect.separator))
        )
        return parser(records).drop("text", "cells", "layout")

    def distinct_rows(
        self, files: DataFrame, layout: Column, parser: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Deduplicate data ``rows`` per ``file_id``, counting occurrences in ``copies``."""
        rows = self.rows(files, layout, parser)
        # A split file has no stable line numbers, so the header is cleaned like any other record
        # and one occurrence is subtracted here. Headers repeated as data rows are preserved.
        return (
            rows.groupBy(*[name for name in rows.columns if name != "like_header"])
            .agg(F.expr("count(1) - if(bool_or(like_header), 1, 0) as copies"))
            .filter("copies > 0")
        )

    def typed_rows(self, files: DataFrame, spec: TableSpec) -> DataFrame:
        """Map cells to the table schema by column name, clean them and deduplicate the rows.

        Missing columns are null and extra columns are ignored. If cleaning converts a non-empty
        value to null, ``lost`` stores its text at that column's index, so rows that differ only
        in unparseable values are not treated as duplicates.
        """
        positions = ", ".join(map(header_position, spec.columns))
        unparsed_sql = ", ".join(
            f"if({name} is null, nullif(cells[{index}], ''), null)"
            for index, name in enumerate(spec.columns)
        )
        lost = F.expr(f"nvl2(coalesce({unparsed_sql}), array({unparsed_sql}), null)")

        def parse_column(index: int, name: str) -> Column:
            rule = get_cleaning_rule(name, spec.columns[name])
            value = self.dialect.parse(F.expr(f"cells[{index}]"), rule)
            return F.when(F.expr(f"layout[{index}] >= 0"), value)

        def parse_records(records: DataFrame) -> DataFrame:
            texts = clean_text_array(
                F.transform("layout", cell_at), self.dialect.null_words
            )
            values = {
                name: parse_column(index, name)
                for index, name in enumerate(spec.columns)
            }
            return (
                records.withColumn("cells", texts)
                .withColumns(values)
                .withColumn("lost", lost)
            )

        return self.distinct_rows(files, F.expr(f"array({positions})"), parse_records)


def _build_file_salting(files: DataFrame) -> Callable[[], Salting]:
    """Build lazy salting for large files from known record counts, avoiding another file scan."""
    return cache(partial(counted_salting, files, "source", "records + 1"))


def header_position(name: str) -> str:
    """Return SQL for a column's zero-based index in ``header``, or -1 if it is missing."""
    return f"cast(array_position(header, '{name}') - 1 as int)"


def cell_at(position: Column) -> Column:
    """Return the unquoted value at ``position`` in ``cells``, or an empty string if missing."""
    return unquote(F.nvl(F.get("cells", position), F.lit("")))


def read_extracts(batch: ExtractBatch) -> Extracts:
    """Inspect every file in a batch in a single pass over its lines.

    Only files with an unclosed quote on some line need a second pass to merge multiline records.
    """
    separator = batch.dialect.separator
    lines = batch.lines.withColumn("is_oversized", F.lit(False))
    files, stats = checkpoint_measured(
        _inspect_files(batch.files, lines, separator, "left"),
        wrapped=F.count_if("open_quote"),
        longest=F.expr("max(if(open_quote, records, 0))"),
        largest=F.expr("max(if(open_quote, size, 0))"),
        header_weight=F.expr(
            f"nvl(max(header_bytes + {_COLUMN_BYTES} * size(header)), 0)"
        ),
    )
    records = batch.lines
    if stats["wrapped"]:
        multiline_files = files.filter("open_quote").select("source")
        join = partial(skew_join, salting=_build_file_salting(files))
        lines_to_merge = join(
            records, multiline_files, ["source"], stats["wrapped"], "semi"
        )
        single_line_records = join(
            records, multiline_files, ["source"], stats["wrapped"], "anti"
        )
        merged_records = checkpoint(
            merge_multiline_records(
                lines_to_merge, separator, stats["longest"], stats["largest"]
            )
        )
        reinspected_files = _inspect_files(
            batch.files, merged_records, separator, "inner"
        )
        unchanged_files = files.join(
            merged_records.select("source").distinct(), "source", "anti"
        )
        files = checkpoint(unchanged_files.unionByName(reinspected_files))
        records = single_line_records.unionByName(merged_records.drop("is_oversized"))
    records = records.filter(_NOT_EMPTY)
    return Extracts(
        files, stats["rows"], stats["header_weight"], records, batch.dialect
    )


def _inspect_files(
    files: DataFrame, records: DataFrame, separator: str, how: str
) -> DataFrame:
    """Add each file's encoding, header, statistics and fault, assuming its records are complete."""
    raw = F.col("raw")
    file_stats = (
        records.filter(_NOT_EMPTY)
        .groupBy("source")
        .agg(
            detect_encoding(raw).alias("encoding"),
            F.expr("min_by(raw, struct(block, line_no)) as first_record"),
            F.expr("count(1) - 1 as records"),
            F.max(F.size(split_cells(raw, separator))).alias("widest"),
            F.expr("sum(octet_length(raw) + 1) as size"),
            F.expr("bool_or(is_oversized) as oversized"),
            # collect_set makes Spark use hash aggregation; otherwise min_by would sort all lines.
            F.collect_set(has_unclosed_quote(raw, separator)).alias("open_quote"),
        )
        .withColumn("open_quote", F.array_max("open_quote"))
        .withColumn("header", decode_record(F.col("first_record"), F.col("encoding")))
    )
    column_names = F.transform(
        split_cells(F.col("header"), separator),
        lambda cell: normalize_header(unquote(cell)),
    )
    fault_sql = f"""case
        when refusal is not null then refusal
        when oversized then 'a quoted cell is over {MAX_RECORD_BYTES} bytes long; is a quote stray?'
        when header is null then 'the file has no header'
        when open_quote then 'a quote is never closed'
        when size(array_distinct(header)) < size(header) then 'a column is named twice'
        when widest > size(header) then 'a record has more cells than the header'
    end"""
    return files.join(
        file_stats.withColumn("header", column_names), "source", how
    ).selectExpr(
        *files.columns,
        f"coalesce(encoding, '{UTF_8}') as encoding",
        "header",
        "records",
        f"{fault_sql} as fault",
        "open_quote",
        "size",
        "octet_length(first_record) as header_bytes",
        "sha2(first_record, 256) as header_digest",
    )

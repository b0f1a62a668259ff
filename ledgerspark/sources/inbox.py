"""Discover extract files and scan their raw lines."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from threading import Lock
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.cleaning import (
    DATE_FORMATS,
    NULL_TOKENS,
    TIME_FORMATS,
    parse_as,
)
from ledgerspark.functions.delimited import SEPARATOR
from ledgerspark.schemas import DETAIL_TABLES, TableSpec
from ledgerspark.session import get_shuffle_partitions
from ledgerspark.sources import files
from ledgerspark.sources.scratch import checkpoint

MANIFEST = "manifest"
# Files are applied in ``received_at`` order, with ``place`` as the tiebreaker. ``refusal`` holds the
# rejection reason for a file that is known to be invalid without opening it.
_FILE_SCHEMA = """source string, file_id bigint, file_name string, table_name string,
    received_at timestamp_ntz, place string, refusal string"""
FILE_COLUMNS = tuple(column.split()[0] for column in _FILE_SCHEMA.split(","))

_TABLE_NAMES = [spec.name for spec in DETAIL_TABLES]
_COMPRESSIONS = (".gz", ".bz2")
_INVALID_FILE_NAME_MESSAGE = (
    "this is not a file called <table>*.csv, .csv.gz or .csv.bz2"
)

_BYTE_ORDER_MARK = "\xef\xbb\xbf"
_LINES_PER_BLOCK = 2_000


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options for a source system.

    Set ``keep_repeats`` to treat identical postings as separate payments rather than duplicates.
    """

    separator: str = SEPARATOR
    null_words: Sequence[str] = NULL_TOKENS
    date_formats: Sequence[str] = DATE_FORMATS
    time_formats: Sequence[str] = TIME_FORMATS
    keep_repeats: bool = False

    def parse(self, text: Column, rule: str) -> Column:
        return parse_as(text, rule, self.date_formats, self.time_formats)


DEFAULT_DIALECT = CsvDialect()


@dataclass(frozen=True)
class ExtractBatch:
    """A batch of extract files and their undecoded lines, with ``source`` as the join key.

    ``files`` has the ``FILE_COLUMNS``. ``lines`` has ``source``, ``block``, ``line_no`` and the
    line's bytes in ``raw``. A block is a file split small enough for one task. Block and line
    numbers define the line order within a file, but are not stable across scans.
    """

    files: DataFrame
    lines: DataFrame
    dialect: CsvDialect


class Inbox:
    """A landing directory of ``<table>*.csv`` extracts (case-insensitive, optionally compressed).

    Arrival order is by modification time, then file name, unless the directory has a manifest such
    as the one written by ``unpack_archive``. No entry is silently skipped: any other entry whose
    name contains a table name is rejected by that table's load, and the rest are listed by
    ``ignored``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dialect: CsvDialect = DEFAULT_DIALECT
    ):
        self.spark = spark
        self.folder = folder
        self.dialect = dialect
        self._listing = Lock()

    @cached_property
    def files(self) -> DataFrame:
        manifest_path = f"{self.folder}/{MANIFEST}"
        if files.exists(self.spark, manifest_path):
            return self.spark.read.schema(_FILE_SCHEMA).parquet(manifest_path)
        return checkpoint(self._list_files())

    def tables(self) -> list[TableSpec]:
        """Return the detail tables that have files in the inbox."""
        matched_files = self.files.filter(F.col("table_name").isin(_TABLE_NAMES))
        names = {
            name for (name,) in matched_files.select("table_name").distinct().collect()
        }
        return [spec for spec in DETAIL_TABLES if spec.name in names]

    def ignored(self) -> list[str]:
        """Return the names of files that do not match any detail table."""
        unmatched_files = self.files.filter(
            ~F.nvl("table_name", F.lit("")).isin(_TABLE_NAMES)
        )
        return sorted(name for (name,) in unmatched_files.select("file_name").collect())

    def files_for(self, spec: TableSpec) -> DataFrame:
        return self.files.filter(F.col("table_name") == spec.name)

    def delivery(
        self, spec: TableSpec | None = None, only: DataFrame | None = None
    ) -> ExtractBatch:
        """Return a batch of all files, one table's files, or the subset given in ``only``.

        No other files are opened. Lines are read by Spark's text source, which splits large files
        across tasks.
        """
        selected_files = self.files_for(spec) if spec else self.files
        with self._listing:
            text_df = self._text
        if spec:
            text_df = text_df.filter(
                F.col("_metadata.file_name").rlike(
                    "^" + _case_insensitive_glob(spec.name)
                )
            )
        if only is not None:
            selected_files = only
            text_df = text_df.filter(_file_name_predicate(only))
        lines = text_df.selectExpr(
            "_metadata.file_name as source",
            "_metadata.file_block_start as block",
            "monotonically_increasing_id() as line_no",
            "value as raw",
        )
        return ExtractBatch(selected_files, lines, self.dialect)

    @cached_property
    def _text(self) -> DataFrame:
        """The text scan, shared by all batches because each scan holds a file index on the driver."""
        pattern = _case_insensitive_glob("*.csv") + "{," + ",".join(_COMPRESSIONS) + "}"
        return self.spark.read.text(self.folder, lineSep="\n", pathGlobFilter=pattern)

    def _list_files(self) -> DataFrame:
        listing = self.spark.read.load(self.folder, "binaryFile")
        # The scan returns no rows for empty files, directories or hidden files.
        sources = pa.array(
            [path.rsplit("/", 1)[-1] for path in listing.inputFiles()], pa.string()
        )
        names = pa.array(files.list_directory(self.spark, self.folder), pa.string())
        scanned_files = self.spark.createDataFrame(
            pa.table({"source": sources})
        ).withColumn("file_name", F.expr("url_decode(replace(source, '+', '%2B'))"))
        epoch_offset_expr = "unix_millis(modificationTime) * interval 1 millisecond"
        arrival_times = listing.selectExpr(
            "_metadata.file_name as source",
            f"timestamp_ntz'1970-01-01' + {epoch_offset_expr} as received_at",
        )
        table_expr = f"regexp_substr(lower(file_name), '{'|'.join(_TABLE_NAMES)}')"
        suffix_regex = rf"(?i:\.csv)({'|'.join(map(re.escape, _COMPRESSIONS))})?\z"
        is_extract = f"startswith(lower(source), {table_expr}) and source rlike r'{suffix_regex}'"
        return (
            self.spark.createDataFrame(pa.table({"file_name": names}))
            .filter("file_name not like '.%.crc'")
            .join(scanned_files, "file_name", "left")
            .join(arrival_times, "source", "left")
            .selectExpr(
                "nvl(source, file_name) as source",
                "shiftrightunsigned(xxhash64(file_name), 1) as file_id",
                "file_name",
                f"{table_expr} as table_name",
                "received_at",
                "file_name as place",
                f"if({is_extract}, null, '{_INVALID_FILE_NAME_MESSAGE}') as refusal",
            )
        )


def _case_insensitive_glob(pattern: str) -> str:
    return re.sub("[a-z]", lambda match: f"[{match[0]}{match[0].upper()}]", pattern)


def _file_name_predicate(selected_files: DataFrame) -> str:
    """Build a file name predicate that lets Spark prune files before opening them.

    The predicate holds one hash per file, so it is smaller than Spark's own file index.
    """
    digests = [
        str(digest)
        for (digest,) in selected_files.selectExpr("xxhash64(source)").collect()
    ]
    return f"xxhash64(_metadata.file_name) in ({', '.join(digests) or 'null'})"


def _with_source_name(archive: DataFrame) -> DataFrame:
    """Assign each archived file a unique name, since original names may collide or be invalid."""
    table = F.when(
        F.col("table_name").isin(_TABLE_NAMES), F.col("table_name")
    ).otherwise("other")
    # Flip the sign bit so the hex string's lexicographic order matches the id's numeric order.
    return archive.withColumns(
        {
            "source": F.format_string("%s_%d.csv", table, "file_id"),
            "place": F.expr("lpad(hex(file_id ^ shiftleft(1L, 63)), 16, '0')"),
            "refusal": F.lit(None).cast("string"),
        }
    )


def read_archive_batch(
    archive: DataFrame, dialect: CsvDialect = DEFAULT_DIALECT
) -> ExtractBatch:
    """Build a batch from an archive table that stores one file per row as binary ``content``."""
    named_files = _with_source_name(archive)
    # Latin-1 maps bytes to characters one to one, so lines can be split without knowing the encoding.
    content = F.regexp_replace(
        F.decode("content", "ISO-8859-1"), rf"\A{_BYTE_ORDER_MARK}", ""
    )
    exploded = named_files.select(
        "source", F.posexplode(F.split(content, "\n")).alias("line_no", "line")
    )
    lines = exploded.selectExpr(
        "source",
        f"line_no div {_LINES_PER_BLOCK} as block",
        "line_no",
        "cast(encode(line, 'ISO-8859-1') as string) as raw",
    )
    # Each file is read by a single task, so repartition its lines before the expensive cleaning step.
    repartitioned = lines.repartition(
        get_shuffle_partitions(archive.sparkSession), "source", "block"
    )
    return ExtractBatch(named_files.select(*FILE_COLUMNS), repartitioned, dialect)


def unpack_archive(archive: DataFrame, folder: str) -> Inbox:
    """Write archived files and a manifest to a new directory from the executors."""
    spark = archive.sparkSession
    if files.list_directory(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_directory(spark, folder)
    # Arrow uses the "s3" scheme where Hadoop uses "s3a".
    uri = re.sub(r"^s3a:", "s3:", files.qualify_path(spark, folder))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for source, content in zip(batch["source"], batch["content"], strict=True):
                # Write to a temporary path and rename when complete, so task retries are safe.
                temp_path = f"{root}/.{uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{source}")
            yield batch.drop_columns("content")

    named_files = _with_source_name(archive).select(*FILE_COLUMNS, "content")
    named_files.mapInArrow(write_files, _FILE_SCHEMA).write.parquet(
        f"{folder}/{MANIFEST}"
    )
    return Inbox(spark, folder)

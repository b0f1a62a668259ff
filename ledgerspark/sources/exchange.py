"""Lossless CSV export and import for exchanging data with other departments.

Fields are delimited by ``;`` and quotes are escaped by doubling. Null is written as an empty field
and an empty string as ``""``, so no string has to be reserved as a null marker.
"""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from ledgerspark.functions.cleaning import WHITE_SPACE, parse_as, plain_decimal_format
from ledgerspark.functions.delimited import (
    CP1251,
    SEPARATOR,
    UTF_8,
    latin1_to_cp1251,
    detect_encoding,
)
from ledgerspark.sources import files
from ledgerspark.sources.scratch import scratch_root

_CSV_OPTIONS = {
    "header": True,
    "sep": SEPARATOR,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _format_as_string(field: StructField) -> Column:
    if not isinstance(field.dataType, DecimalType):
        return F.col(field.name).cast("string")
    # Spark's CSV writer would otherwise use scientific notation for small decimals.
    number_format = plain_decimal_format(field.dataType.precision, field.dataType.scale)
    return F.trim(F.to_char(field.name, F.lit(number_format))).alias(field.name)


def export_csv(rows: DataFrame, folder: str) -> None:
    """Write a DataFrame of any size to a new directory as CSV part files, each with a header."""
    rows.select(*map(_format_as_string, rows.schema)).write.options(
        **_CSV_OPTIONS, lineSep="\n"
    ).csv(folder)


def export_csv_file(rows: DataFrame, path: str) -> None:
    """Write a small report (a few thousand rows) to a single CSV file.

    An existing file is overwritten only after the new one is fully written.
    """
    spark = rows.sparkSession
    with files.own_folder(spark, scratch_root(spark)) as staging_dir:
        export_dir = f"{staging_dir}/export"
        export_csv(rows.repartition(1), export_dir)
        (part_file,) = (
            name
            for name in files.list_directory(spark, export_dir)
            if name.startswith("part-")
        )
        files.copy_file(spark, f"{export_dir}/{part_file}", path)


def _detect_encoding(spark: SparkSession, path: str) -> str:
    """Detect the encoding of a file or directory using the same rule as for extracts."""
    non_ascii_lines = spark.read.text(path).filter(
        F.col("value").rlike(r"[^\x00-\x7F]")
    )
    file_encodings = non_ascii_lines.groupBy("_metadata.file_path").agg(
        detect_encoding(F.col("value")).alias("encoding")
    )
    encodings = sorted(
        encoding
        for (encoding,) in file_encodings.select("encoding").distinct().collect()
    )
    if len(encodings) > 1:
        raise ValueError(
            f"the files in {path} differ in their encoding: {', '.join(encodings)}"
        )
    return encodings[0] if encodings else UTF_8


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported CSV file or directory with all columns as strings.

    Supports UTF-8, cp1251 and Latin-1, including files re-saved by an editor or spreadsheet.
    Column names are stripped and lower-cased.
    """
    encoding = _detect_encoding(spark, path)
    # Spark also reads "" as null unless nullValue is a sentinel that never occurs in the data.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        nullValue=uuid4().hex,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
    ).option("encoding", "UTF-8" if encoding == UTF_8 else "ISO-8859-1")
    # Set lineSep explicitly: auto-detection would also normalize line breaks inside fields.
    df = reader.csv(path, lineSep="\n")
    if df.columns and df.columns[-1].endswith("\r"):
        df = reader.csv(path, lineSep="\r\n")
    df = df.toDF(*[name.strip(WHITE_SPACE).lower() for name in df.columns])
    if encoding == CP1251:
        df = df.withColumns(
            {name: latin1_to_cp1251(df[f"`{name}`"]) for name in df.columns}
        )
    return df


def import_csv(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read an exported, possibly edited, CSV and parse columns by name into the given SQL types.

    Strings are left unchanged. Other values are trimmed and become null if they cannot be parsed.
    """
    raw_df = read_raw_csv(spark, path)
    if missing := [name for name in columns if name not in raw_df.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return raw_df.select(
        *[
            name if dtype == "string" else parse_as(F.trim(name), dtype).alias(name)
            for name, dtype in columns.items()
        ]
    )

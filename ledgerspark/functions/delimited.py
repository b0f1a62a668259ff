"""Decode and split the lines of delimited files.

Spark's CSV source requires the same encoding and column order for all files in a scan, and cannot
report which file is malformed. Extracts vary by file, so they are read as raw lines and parsed
with these expressions. Separators, quotes and line endings are the same single bytes in all
supported encodings, so they can be located before the encoding is detected.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"

# Supported encodings, in detection order.
UTF_8 = "utf-8"
CP1251 = "cp1251"
LATIN_1 = "latin1"

# The only byte that is undefined in cp1251.
CP1251_UNDEFINED_BYTE = b"\x98"

_CP1251_UPPER_HALF = bytes(range(0x80, 0x100)).replace(CP1251_UNDEFINED_BYTE, b"")
_QUOTED_TEXT = r'(?:[^"]++|"")*+'


def detect_encoding(raw: Column) -> Column:
    """Aggregate a file's raw lines to the first encoding that decodes them all."""
    is_invalid_cp1251 = raw.contains(F.lit(CP1251_UNDEFINED_BYTE).cast("string"))
    return (
        F.when(F.bool_and(F.is_valid_utf8(raw)), UTF_8)
        .when(F.bool_or(is_invalid_cp1251), LATIN_1)
        .otherwise(CP1251)
    )


def latin1_to_cp1251(latin1_text: Column) -> Column:
    """Repair cp1251 text that was decoded as Latin-1.

    Spark decodes cp1251 only under a legacy session setting, so this uses a character map instead.
    """
    return F.translate(
        latin1_text,
        _CP1251_UPPER_HALF.decode(LATIN_1),
        _CP1251_UPPER_HALF.decode(CP1251),
    )


def decode_record(raw: Column, encoding: Column) -> Column:
    """Decode a raw record and strip the carriage return left by a CRLF line ending."""
    latin1_text = F.decode(raw.cast("binary"), "ISO-8859-1")
    cp1251_text = latin1_to_cp1251(latin1_text)
    text = (
        F.when(encoding == UTF_8, raw)
        .when(encoding == CP1251, cp1251_text)
        .otherwise(latin1_text)
    )
    return F.left(text, F.length(text) - raw.endswith("\r").cast("int"))


def _cell_pattern(separator: str) -> str:
    unquoted_pattern = f"[^{re.escape(separator)}]*+"
    return f'"{_QUOTED_TEXT}"{unquoted_pattern}|(?!"){unquoted_pattern}'


def has_unclosed_quote(line: Column, separator: str) -> Column:
    """Check whether the first line of a record ends inside a quoted cell."""
    complete_cells_pattern = (
        f"(?:(?:{_cell_pattern(separator)}){re.escape(separator)})*+"
    )
    return line.contains('"') & line.rlike(
        rf'\A{complete_cells_pattern}"{_QUOTED_TEXT}\z'
    )


def split_cells(record: Column, separator: str) -> Column:
    """Split a record into cells, preserving the quotes around quoted cells."""
    pattern = F.lit(f"({_cell_pattern(separator)}){re.escape(separator)}")
    quote_aware_split = F.regexp_extract_all(
        F.concat(record, F.lit(separator)), pattern, 1
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(record, re.escape(separator))
    )


def unquote(cell: Column) -> Column:
    """Unquote a cell and unescape doubled quotes. Text after the closing quote is kept as is."""
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    unescaped = F.regexp_replace(F.regexp_extract(cell, pattern, 1), '""', '"')
    content = F.concat(unescaped, F.regexp_extract(cell, pattern, 2))
    return F.when(cell.startswith('"'), content).otherwise(cell)

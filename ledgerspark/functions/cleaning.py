"""Clean raw cell text and parse it into typed values. Invalid values become null."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Tokens that source systems use for missing values.
NULL_TOKENS = ("nan", "NaN", "NA", "N/A", "NULL", "null", "None")

# Date formats used by source systems. None is month-first; "yy" is read as 20yy.
DATE_FORMATS = ("yyyy-M-d", "d.M.yyyy", "d-M-yyyy", "d/M/yyyy", "d.M.yy")

# Optional time suffixes after a date. "S" matches fractional seconds.
TIME_FORMATS = (" H:mm", " H:mm:ss")

CODE_WIDTH = 3

NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"
INTEGER_PATTERN = r"\A[+-]?(?:\d++\.?0*+|\.0++)\z"

_TIME_FIELDS = {
    "H": r"(2[0-3]|[01]?\d)",
    "mm": r"([0-5]\d)",
    "ss": r"([0-5]\d)",
    "S": r"(\d{1,6})\d*",
}
_DATE_FIELDS = {
    "yyyy": r"((?!0000)\d{4})",
    "yy": r"(\d\d)",
    "M": r"(\d\d?)",
    "d": r"(\d\d?)",
}
_CENTURY = "20"


def strip(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_header(name: Column) -> Column:
    return F.lower(strip(name))


def _strip_or_null(cell: Column) -> Column:
    return F.when(cell != "", strip(cell))


def _nullify_tokens(text: Column, null_tokens: Sequence[str]) -> Column:
    return F.when(~text.isin(*null_tokens), text)


def clean_text(cell: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Trim a cell. Empty cells and null tokens become null; whitespace-only cells become ''."""
    return _nullify_tokens(_strip_or_null(cell), null_tokens)


def clean_text_array(cells: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Apply ``clean_text`` to an array, using two passes to avoid trimming each cell twice."""
    stripped = F.transform(cells, _strip_or_null)
    return F.transform(stripped, lambda text: _nullify_tokens(text, null_tokens))


def _format_to_regex(fmt: str, field_patterns: dict[str, str]) -> tuple[str, list[str]]:
    """Convert a format to a regex and return it with the field name of each capture group."""
    parts = re.split(f"({'|'.join(field_patterns)})", fmt)
    pattern = "".join(field_patterns.get(part) or re.escape(part) for part in parts)
    return pattern, [part for part in parts if part in field_patterns]


def _build_datetime_regex(
    dates: Sequence[str], times: Sequence[str]
) -> tuple[str, dict[str, str]]:
    """Build a regex for a century-prefixed date and optional time, plus per-field replacements.

    Each format is one alternative. Capture groups in unmatched alternatives are empty, so a
    field's replacement string can concatenate its backreferences from all formats.
    """
    date_patterns, time_patterns, groups = [], [], []
    for date_format in dates:
        pattern, fields = _format_to_regex(date_format, _DATE_FIELDS)
        if sorted(field[0] for field in fields) != sorted("yMd"):
            raise ValueError(
                f"{date_format} needs exactly one each of yyyy or yy, M and d"
            )
        date_patterns.append(
            f"({_CENTURY}){pattern}" if "yy" in fields else f"(){_CENTURY}{pattern}"
        )
        groups += ["y", *(field[0] for field in fields)]
    for time_format in times:
        pattern, fields = _format_to_regex(time_format, _TIME_FIELDS)
        if "H" not in fields or len(set(fields)) < len(fields):
            raise ValueError(
                f"{time_format} needs one H, and at most one each of mm, ss and S"
            )
        time_patterns.append(pattern)
        groups += [field[0] for field in fields]
    replacements = {
        field: "".join(
            f"${index}" for index, group in enumerate(groups, 1) if group == field
        )
        for field in "yMdHmsS"
    }
    return (
        rf"\A(?:{'|'.join(date_patterns)})(?:{'|'.join(time_patterns)})?\z",
        replacements,
    )


def _reformat_datetime(
    text: Column, dates: Sequence[str], times: Sequence[str], template: str
) -> Column:
    """Rewrite a datetime string in any of the given formats using ``template``.

    A single regex matches all formats. Chaining parsers would throw a Java exception for every
    failed attempt, and the generated code would exceed the JVM's compilation limit.
    """
    pattern, replacements = _build_datetime_regex(dates, times)
    prefixed = F.concat(F.lit(_CENTURY), text)
    rewritten = F.regexp_replace(prefixed, pattern, template.format(**replacements))
    return F.when(prefixed.rlike(pattern), rewritten)


def parse_date(
    text: Column,
    dates: Sequence[str] = DATE_FORMATS,
    times: Sequence[str] = TIME_FORMATS,
) -> Column:
    """Parse a date. Any time component must be valid and is discarded."""
    return _reformat_datetime(text, dates, times, "{y}-{M}-{d}").try_cast("date")


def parse_timestamp(
    text: Column,
    dates: Sequence[str] = DATE_FORMATS,
    times: Sequence[str] = TIME_FORMATS,
) -> Column:
    """Parse a timestamp with microsecond precision. A missing time defaults to midnight."""
    timestamp_text = _reformat_datetime(
        text, dates, times, "{y}-{M}-{d} {H}:{m}:{s}.{S}"
    )
    # Default missing time fields to 0.
    for before, after in (" :", "::", ":."):
        timestamp_text = F.replace(
            timestamp_text, F.lit(before + after), F.lit(f"{before}0{after}")
        )
    return timestamp_text.try_cast("timestamp_ntz")


def parse_decimal(text: Column, sql_type: str) -> Column:
    """Parse ASCII digits with an optional sign and decimal point, rounding half away from zero."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(sql_type))


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse an integer, accepting spreadsheet-style values such as ``35.0`` for ``35``."""
    return F.when(
        text.rlike(INTEGER_PATTERN), text.try_cast("decimal(19,0)").try_cast(sql_type)
    )


def normalize_integer_text(text: Column) -> Column:
    """Normalize an integer string to plain digits, using 0 for missing or invalid values."""
    return F.coalesce(parse_integer(text), F.lit(0)).cast("string")


def normalize_number_text(text: Column) -> Column:
    """Normalize a numeric string of any length to its canonical form."""
    trimmed = F.regexp_replace(
        text, r"\A(?:\+|(-))?0*+(\d*+)(?:(\.\d*[1-9])0*|\.0*)?\z", "$1$2$3"
    )
    with_leading_zero = F.regexp_replace(trimmed, r"\A(-?)\.", r"$1\0.")
    return F.when(
        text.rlike(NUMBER_PATTERN),
        F.when(text.rlike("[1-9]"), with_leading_zero).otherwise("0"),
    )


def plain_decimal_format(precision: int, scale: int) -> str:
    """Return the ``to_char`` format for a decimal at full scale, without scientific notation."""
    return (
        "MI"
        + "9" * (precision - scale - 1)
        + "0"
        + ("." + "0" * scale if scale else "")
    )


def pad_code(text: Column, width: int = CODE_WIDTH) -> Column:
    """Left-pad a code with zeros to ``width``. Longer codes are not truncated."""
    return F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)


def parse_code(text: Column) -> Column:
    """Restore a numeric code reformatted by a spreadsheet, e.g. ``36.0`` to ``036``."""
    return pad_code(F.regexp_replace(F.coalesce(text, F.lit("")), r"\.0\z", ""))


def get_cleaning_rule(column: str, sql_type: str) -> str:
    """Return a column's cleaning rule: ``code`` for currency codes, otherwise its SQL type."""
    return "code" if column == "currency_code" else sql_type


def parse_as(
    text: Column,
    rule: str,
    dates: Sequence[str] = DATE_FORMATS,
    times: Sequence[str] = TIME_FORMATS,
) -> Column:
    """Apply a cleaning rule to the output of ``clean_text``."""
    if rule == "string":
        return text
    if rule == "code":
        return parse_code(text)
    if rule == "date":
        return parse_date(text, dates, times)
    if rule == "timestamp_ntz":
        return parse_timestamp(text, dates, times)
    if rule in ("int", "bigint"):
        return parse_integer(text, rule)
    if rule.startswith("decimal"):
        return parse_decimal(text, rule)
    raise ValueError(f"no cleaning rule for {rule}")

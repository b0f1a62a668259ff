"""Pure-Python reference implementation for parsing, cleaning and loading extract files."""

import re
from dataclasses import dataclass
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow.parquet as pq

from ledgerspark.schemas import TableSpec
from tests.support.frames import collect_rows

NULL_MARKERS = {"nan", "NaN", "NA", "N/A", "NULL", "null", "None"}

# Python treats the separator controls U+001C to U+001F as whitespace; Unicode does not.
WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


@dataclass
class ParsedFile:
    """A parsed extract file. The header is None if the file is empty or malformed."""

    file_id: int
    table_name: str
    received_at: datetime
    encoding: str
    header: list[str] | None
    records: list[dict[str, str]]


def _decode(content: bytes) -> tuple[str, str]:
    content = content.removeprefix(b"\xef\xbb\xbf")
    for encoding in ("utf-8", "cp1251"):
        try:
            return encoding, content.decode(encoding)
        except UnicodeDecodeError:
            continue
    return "latin1", content.decode("latin1")


def _parse_records(text: str) -> list[list[str]] | None:
    """Parse semicolon-delimited text into records, or return None on an unterminated quote."""
    records = []
    cells = [""]
    state = "line_start"
    pos = 0
    while pos < len(text):
        char, pair = text[pos], text[pos : pos + 2]
        if state == "quoted":
            if pair == '""' or char != '"':
                cells[-1] += char
                pos += pair == '""'
            else:
                state = "plain"
        elif char == "\n" or pair == "\r\n":
            records += [] if state == "line_start" else [cells]
            cells, state = [""], "line_start"
        elif char == ";":
            cells, state = [*cells, ""], "cell_start"
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            cells[-1], state = cells[-1] + char, "plain"
        pos += 1
    if state == "quoted":
        return None
    return records if state == "line_start" else [*records, cells]


def parse_file(row: dict) -> ParsedFile:
    encoding, text = _decode(row["content"])
    file = ParsedFile(
        row["file_id"], row["table_name"], row["received_at"], encoding, None, []
    )
    if records := _parse_records(text):
        header = [name.strip(WHITE_SPACE).lower() for name in records[0]]
        if len(set(header)) == len(header) == max(map(len, records)):
            file.header = header
            padded = (
                cells + [""] * (len(header) - len(cells)) for cells in records[1:]
            )
            file.records = [dict(zip(header, cells, strict=True)) for cells in padded]
    return file


def read_files(data_dir: str) -> list[ParsedFile]:
    """Parse the archived files and return them in load order (received_at, then file_id)."""
    files = map(
        parse_file, pq.read_table(f"{data_dir}/extract_files.parquet").to_pylist()
    )
    return sorted(files, key=lambda file: (file.received_at, file.file_id))


def parse_text(cell: str) -> str | None:
    text = cell.strip(WHITE_SPACE)
    return None if not cell or text in NULL_MARKERS else text


def date_of(text: str | None) -> date | None:
    text = re.sub(r" ([01]?[0-9]|2[0-3])(:[0-5][0-9]){1,2}\Z", "", text or "")
    if match := re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text):
        year, month, day = match.groups()
    elif match := re.fullmatch(r"([0-9]{1,2})([-./])([0-9]{1,2})\2([0-9]{4})", text):
        day, _, month, year = match.groups()
    elif match := re.fullmatch(r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{2})", text):
        day = match[1]
        month = match[2]
        year = "20" + match[3]
    else:
        return None
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def parse_decimal(text: str | None) -> Decimal | None:
    return (
        Decimal(text)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text or "")
        else None
    )


def clean_cell(cell: str, column: str, data_type: str):
    text = parse_text(cell)
    if column == "currency_code":
        return (text or "").removesuffix(".0").rjust(3, "0")
    if data_type == "string":
        return text
    if data_type == "date":
        return date_of(text)
    if (number := parse_decimal(text)) is None:
        return None
    if data_type.startswith("decimal"):
        precision, scale = map(int, re.findall(r"\d+", data_type))
        number = number.quantize(
            Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=200)
        )
        return number if abs(number) < 10 ** (precision - scale) else None
    limit = 2**63 if data_type == "bigint" else 2**31
    return int(number) if number == int(number) and -limit <= number < limit else None


def distinct_rows(file: ParsedFile, spec: TableSpec) -> list[dict]:
    """Clean and deduplicate a file's rows, keeping only columns in the table schema."""
    known_columns = [name for name in file.header if name in spec.columns]
    rows = {
        tuple(
            clean_cell(record[name], name, spec.columns[name]) for name in known_columns
        )
        for record in file.records
    }
    return [dict(zip(known_columns, row, strict=True)) for row in rows]


def get_accepted_rows(file: ParsedFile, spec: TableSpec) -> list[dict] | None:
    """Return the rows to load from a file, or None if it fails header or key validation."""
    if file.header is None or not set(spec.key) <= set(file.header) <= set(
        spec.columns
    ):
        return None
    rows = distinct_rows(file, spec)
    keys = {tuple(row[name] for name in spec.key) for row in rows}
    if spec.key and (len(keys) < len(rows) or any(None in key for key in keys)):
        return None
    return rows


def read_stored_rows(data_dir: str, spec: TableSpec) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{data_dir}/{spec.name}.parquet", columns=list(spec.columns))
    )


def index_by_key(rows: list[tuple], spec: TableSpec) -> dict[tuple, dict]:
    row_dicts = (dict(zip(spec.columns, row, strict=True)) for row in rows)
    return {tuple(row[name] for name in spec.key): row for row in row_dicts}


def compute_loaded_rows(data_dir: str, spec: TableSpec) -> list[tuple]:
    """Return a table's expected rows after applying its accepted files in load order."""
    rows_by_key = (
        index_by_key(read_stored_rows(data_dir, spec), spec) if spec.key else {}
    )
    for file in read_files(data_dir):
        if file.table_name == spec.name:
            for row in get_accepted_rows(file, spec) or []:
                key = tuple(row.get(name) for name in spec.key or spec.columns)
                rows_by_key.setdefault(key, dict.fromkeys(spec.columns)).update(row)
    return [tuple(row.values()) for row in rows_by_key.values()]

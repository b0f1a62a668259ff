"""Generators for synthetic rows and files with deliberately malformed data and boundary values."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerspark import schemas
from ledgerspark.schemas import TableSpec
from tests.support.frames import create_arrow_table, jan

KEYS = [-(2**63), -5, -1, 0, *range(1, 26), 2**63 - 1]
UNKNOWN_KEYS = [-77, 77]
CURRENCY_KEYS = [-1, 1, 2, 3, 2**63 - 1]
EXTREME_DATES = [
    date.min,
    date(1582, 10, 10),
    date(1969, 12, 31),
    date(2050, 12, 31),
    date.max,
]
MAX_AMOUNT = Decimal("9999999999999999.99")
TEXTS = [
    "",
    " ",
    '"',
    '""',
    ";",
    "\\",
    "\\N",
    "a\r\nb",
    "\r",
    "\n",
    "#x",
    "NULL",
    " я ",
    "😀",
    "\0",
]
LEDGERS = ["00001", "00002", '0;\n"3', "😀😀😀😀😀", "12", ""]

CELLS = {
    "date": [
        *(
            "2018-1-5",
            "05.01.2018",
            "5-1-2018",
            "5/1/2018",
            "5.1.18",
            "31.12.2017 0:00",
        ),
        *("2017-12-31 23:59:59", "29.02.2016", "1.1.99", "0001-01-01", "31.12.9999"),
    ],
    "bigint": [
        "1",
        "+2",
        "3.0",
        "4.",
        "-.0",
        "0005",
        "-9223372036854775808",
        "9223372036854775807",
    ],
    "int": ["7", "7.00", "2147483647", "2147483648"],
    "decimal": [
        "1.005",
        "-1.005",
        ".5",
        "2.",
        "0.000000005",
        "999999.999999995",
        "1." + "4" * 50,
    ],
    "string": [
        "А",
        "П",
        "36.0",
        "1234",
        ".0",
        " x  y ",
        'a"b',
        '"q;""\r\n\nz"',
        '"a"b"c',
        '" "',
    ],
}
BAD_CELLS = [
    *(
        "",
        " ",
        "nan",
        " NA ",
        '"NULL"',
        '""',
        "none",
        "1e3",
        "1,5",
        "1.5",
        "-",
        ".",
        "0x1",
        "1 2",
    ),
    *(
        "29.02.2018",
        "1.13.2018",
        "1.1-2018",
        "1/1/18",
        "0000-01-01",
        "2018-01-05T00:00",
        "\r",
    ),
    *("9223372036854775808", "9999999999999999.995", "9" * 45),
]


def _random_date(rng: Random) -> date:
    return (
        rng.choice(EXTREME_DATES) if rng.random() < 0.03 else jan(rng.randint(-4, 40))
    )


def _amount(rng: Random) -> Decimal | None:
    typical_amount = Decimal(rng.randint(-1_000, 900_000_000)) / 100
    return rng.choices(
        [typical_amount, 5, None, 0, MAX_AMOUNT, -MAX_AMOUNT], [60, 40, 4, 4, 1, 1]
    )[0]


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.05 else value


def intervals(rng: Random, max_versions: int) -> list[tuple[date, date | None]]:
    """Generate validity intervals for the versions of one entity.

    Intervals may overlap, nest, leave gaps, be open-ended or end before they start.
    """
    versions = []
    for start in sorted(
        {_random_date(rng) for _ in range(rng.randint(1, max_versions))}
    ):
        ordinal = start.toordinal() + rng.choice([-1, 0, 0, 1, 2, 3, 7, 15, 40])
        end = date.fromordinal(min(max(ordinal, 1), date.max.toordinal() - 1))
        versions.append(
            (start, rng.choices([end, None, date(2050, 12, 31)], [10, 1, 1])[0])
        )
    return versions


def _generate_postings(rng: Random) -> list[tuple]:
    def random_account() -> int | None:
        return _maybe_null(
            rng, rng.choice([1, rng.choice(KEYS), rng.choice(KEYS + UNKNOWN_KEYS)])
        )

    def random_timestamp() -> datetime | None:
        midnight = datetime.combine(_random_date(rng), datetime.min.time())
        return _maybe_null(
            rng, midnight + timedelta(microseconds=rng.choice([0, 1, 3_599_999_999]))
        )

    rows = [
        (
            _maybe_null(rng, _random_date(rng)),
            random_account(),
            random_account(),
            _amount(rng),
            _amount(rng),
            random_timestamp(),
        )
        for _ in range(1_500)
    ]
    reversal_rows = [(jan(9), 2, 3, 7, 8, None)] * 400 + [
        (jan(n % 20), 3, 2, 8, 7, None) for n in range(300)
    ]
    return rows + rng.sample(rows, 60) + reversal_rows


def _generate_log_events(rng: Random) -> list[tuple]:
    processes = [
        "load_x",
        "Load_x",
        "loadx",
        "fill_account_turnover_f",
        "fill_account_balance_f",
        None,
    ]
    statuses = [
        "Running",
        "Running",
        "Running",
        "Success",
        "Success",
        "Error",
        "running",
        "Skipped",
    ]
    messages = [
        None,
        "",
        "😀" * 600,
        "～",
        "day 2018-02-30",
        "day 2018-1-5",
        "day 2018-01-02\n",
    ]
    return [
        (
            -rng.randint(1, 250),
            datetime(2018, 3, 25, 2) + timedelta(seconds=rng.randint(0, 12) * 0.700001),
            rng.choice(processes),
            rng.choice(statuses),
            rng.choice([rng.choice(messages), f"day {jan(rng.randint(0, 12))}"]),
        )
        for _ in range(900)
    ]


def _generate_file_content(rng: Random, spec: TableSpec) -> bytes:
    columns = [
        name
        for name in spec.columns
        if rng.random() < (0.97 if name in spec.key else 0.7)
    ]
    columns += rng.choices(
        [[], ["upd_dt"], ["branch_code"], [""], columns[:1]], [20, 1, 1, 1, 1]
    )[0]
    rng.shuffle(columns)

    def random_cell(name: str) -> str:
        well_formed_cells = CELLS[spec.columns.get(name, "int").split("(")[0]]
        text = rng.choice(
            BAD_CELLS
            if rng.random() < (0.02 if name in spec.key else 0.3)
            else well_formed_cells
        )
        return rng.choices([text, f"\t{text}\xa0"], [6, '"' not in text])[0]

    header = [
        rng.choice([name, f" {name.upper()}\xa0", f'"{name}"']) for name in columns
    ]
    records = [
        [random_cell(name) for name in columns] for _ in range(rng.randint(0, 5))
    ]
    records += rng.choices(
        [[], records[:1], [header], [[]], [header[1:]], [[*header, ""]]],
        [9, 9, 1, 3, 1, 1],
    )[0]
    line_ending = rng.choice(["\n", "\r\n"])
    text = rng.choice(["", "", line_ending]) + "".join(
        ";".join(cells) + line_ending for cells in [header, *records]
    )
    content = text.encode(rng.choice(["utf-8", "utf-8-sig", "cp1251"]))
    return rng.choices(
        [content, content + b'"never closed', content.replace(b"x", b"\x98")],
        [20, 1, 2],
    )[0]


def extract_files(rng: Random, per_table: int) -> list[tuple]:
    """Generate extract archive rows with non-positive file IDs and many ties on received_at."""
    contents = [
        (spec.name, _generate_file_content(rng, spec))
        for spec in schemas.DETAIL_TABLES
        for _ in range(per_table)
    ]
    contents += [
        ("ft_posting_f_old", b"oper_date\n1.1.18\n"),
        ("../x", b"a;b\n1;2"),
        ("FT_BALANCE_F", b""),
    ]
    contents += [
        ("md_account_d", b"\xef\xbb\xbf"),
        ("md_account_d", b"\r\n\n"),
        ("ft_posting_f", b" "),
    ]
    return [
        (
            -index,
            "same name.csv",
            table,
            datetime(2018, 3, rng.choice([1, 5, 5, 20])),
            content,
        )
        for index, (table, content) in enumerate(contents)
    ]


def generate_synthetic_tables(seed: int) -> dict[TableSpec, list[tuple]]:
    rng = Random(seed)

    def random_text() -> str | None:
        return _maybe_null(rng, rng.choice(TEXTS))

    def random_side() -> str | None:
        return rng.choices(["А", "П", "A", random_text()], [8, 8, 1, 3])[0]

    def random_currency_code() -> str | None:
        return rng.choice(["810", "643", "840", "810 ", None])

    def random_account_number() -> str | None:
        return _maybe_null(
            rng, rng.choice(LEDGERS) + rng.choice(["", "0" * 15, "0" * 15 + "\n"])
        )

    rates = [
        None,
        "0",
        "-2",
        "0.00000001",
        "999999.99999999",
        *(f"5{n}.1234567{n}" for n in range(9)),
    ]
    edit_values = [
        None,
        "",
        "1e3",
        " -.00000000005 ",
        "+7.",
        "\t1",
        "9" * 29,
        "1" * 26 + ".5",
        *TEXTS,
    ]
    return {
        schemas.TIMED_POSTINGS: _generate_postings(rng),
        schemas.SNAPSHOTS: [
            (day, key, _maybe_null(rng, rng.choice(CURRENCY_KEYS)), _amount(rng))
            for key in KEYS + UNKNOWN_KEYS
            for day in rng.sample([jan(0), jan(1), jan(31), date.min], 3)
        ],
        schemas.ACCOUNTS: [
            (
                start,
                end,
                key,
                random_account_number(),
                random_side(),
                _maybe_null(rng, rng.choice(CURRENCY_KEYS)),
                random_currency_code(),
            )
            for key in KEYS
            for start, end in intervals(rng, 14)
        ],
        schemas.CURRENCIES: [
            (key, start, end, random_currency_code())
            for key in CURRENCY_KEYS[1:]
            for start, end in intervals(rng, 8)
        ],
        schemas.RATES: [
            (start, end, key, rng.choice(rates))
            for key in CURRENCY_KEYS[:-1]
            for start, end in intervals(rng, 40)
        ],
        schemas.CHART: [
            (
                random_text(),
                random_text(),
                _maybe_null(rng, 1),
                random_text(),
                random_text(),
                random_text(),
                random_text(),
                key,
                random_text(),
                random_side(),
                start,
                end,
            )
            for key in LEDGERS[1:]
            for start, end in intervals(rng, 8)
        ],
        schemas.EXTRACT_ARCHIVE: extract_files(rng, per_table=25),
        schemas.LOG_EVENTS: [
            (run_id, dag_id, ts, status, message)
            for run_id, ts, dag_id, status, message in _generate_log_events(rng)
        ],
        schemas.REPORT_EDITS: [
            (
                100 + n,
                rng.choice(LEDGERS),
                rng.choice(list(schemas.FORM_101.columns)),
                rng.choice(edit_values),
            )
            for n in range(90)
        ],
    }


def copy_with_edge_case_rows(source_dir: Path, target_dir: Path, seed: int) -> None:
    """Copy the source tables, appending synthetic rows and writing each as two Parquet files."""
    for spec, rows in generate_synthetic_tables(seed).items():
        edge_cases = create_arrow_table(spec, rows)
        source_table = pq.read_table(
            source_dir / f"{spec.name}.parquet", columns=edge_cases.column_names
        )
        table = pa.concat_tables([source_table.cast(edge_cases.schema), edge_cases])
        table_dir = target_dir / f"{spec.name}.parquet"
        table_dir.mkdir()
        for part in range(2):
            pq.write_table(
                table.take(list(range(part, len(table), 2))),
                table_dir / f"{part}.parquet",
            )

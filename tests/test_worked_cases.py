"""Check queries against hand-calculated results for the last days of a synthetic ledger."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerspark import schemas
from ledgerspark.functions.accounting import ASSET, LIABILITY
from ledgerspark.queries import activity, controls, dimensions, positions, reports
from tests.support.frames import create_arrow_table, assert_same_rows, jan, collect_rows

ROUBLE, DOLLAR, EURO = 1, 2, 3
LATIN_A = "A"
LAST_MOMENT = datetime(2018, 1, 29, 23, 59, 59, 999_999)
FEBRUARY = datetime(2018, 2, 1)
KOPECK = Decimal("0.01")
TINIEST = Decimal("1e-10")

TABLES = {
    # Account 3 has a one-day gap, 4 has only invalid attributes, and 5 ends before it starts.
    schemas.ACCOUNTS: [
        (jan(29), None, 1, "30102810000000000001", ASSET, ROUBLE, "643"),
        (jan(29), jan(31), 2, "30102840000000000002", ASSET, DOLLAR, "840"),
        (jan(29), jan(29), 3, "40702810000000000003", LIABILITY, ROUBLE, "810"),
        (jan(31), jan(31), 3, "40702810000000000003", LIABILITY, ROUBLE, "810"),
        (jan(30), jan(30), 4, None, LATIN_A, None, None),
        (jan(31), jan(29), 5, "40702", ASSET, EURO, "978"),
    ],
    schemas.CURRENCIES: [
        (ROUBLE, date(2000, 1, 1), None, "643"),
        (DOLLAR, jan(1), jan(30), "840"),
        (DOLLAR, jan(30), None, None),
    ],
    schemas.RATES: [
        (jan(0), jan(0), DOLLAR, 50),
        (jan(29), jan(29), DOLLAR, 60),
        (jan(30), jan(30), DOLLAR, None),
        (jan(31), jan(20), DOLLAR, 70),
    ],
    schemas.CHART: [
        (
            "А",
            None,
            3,
            None,
            None,
            "301",
            None,
            "30102",
            None,
            ASSET,
            date(2008, 1, 1),
            None,
        ),
        (
            "А",
            None,
            4,
            None,
            None,
            "407",
            None,
            "40702",
            None,
            LIABILITY,
            jan(1),
            jan(30),
        ),
    ],
    schemas.SNAPSHOTS: [
        (jan(0), 1, ROUBLE, 100),
        (jan(0), 2, DOLLAR, 2),
        (jan(29), 1, ROUBLE, 139),
        (jan(30), 3, ROUBLE, 200),
        (jan(31), 2, DOLLAR, "206.01"),
        (jan(31), 3, ROUBLE, None),
        (jan(32), 1, ROUBLE, 5),
    ],
    # Columns: date, credit account, debit account, credit amount, debit amount, entry timestamp.
    schemas.TIMED_POSTINGS: [
        (jan(28), 1, 9, 4, 4, None),
        (jan(29), 3, 1, 100, 100, LAST_MOMENT),
        (jan(29), 3, 1, 100, 100, FEBRUARY),
        (jan(29), 1, 2, 61, 1, None),
        (jan(29), 3, None, KOPECK, None, None),
        (jan(30), 3, 2, 5, 2, datetime(2018, 1, 28)),
        (jan(30), 4, None, None, 7, None),
        (jan(30), 4, None, None, 7, None),
        (jan(31), 4, 5, 3, 3, datetime(2018, 1, 31)),
        (jan(31), None, 2, None, 203, None),
        (None, 1, 2, 9, 9, datetime(2018, 1, 30)),
    ],
    schemas.REPORT_EDITS: [
        (1, "30102", "turn_deb_rub", "1"),
        (2, "30102", "turn_deb_rub", " 200.0"),
        (3, "30102", "balance_out_total", "2" + "0" * 27),
        (4, "40702", "turn_cre_rub", None),
        (5, "40702", "balance_in_rub", "0.00000000005"),
        (6, "40702", "balance_in_total", ".0000000001"),
        (7, None, "turn_cre_total", "9"),
    ],
}

# From 29 to 31 January, account 1 has a balance of 139. Account 2 has 1, 3 and 206 dollars, which
# are 60, 62 and 265 roubles. Account 3 has 200.01 and resets to 0 after its gap, and 4 has 0.
EXPECTED = {
    activity.ledger_correspondence: [
        (jan(1), "30102", "40702", 2, 1, 200, 200),
        (jan(1), "30102", "30102", 1, 1, 60, 61),
        (jan(1), "30102", None, 1, 1, 2, 5),
        (jan(1), None, None, 2, 2, 7, 7),
    ],
    activity.top_accounts_per_ledger: [
        ("30102", 1, 1, 265, 0.5),
        ("30102", 2, 2, 265, 0.5),
        ("40702", 1, 3, 205 + KOPECK, 1.0),
        (None, 1, 4, 3, 1.0),
    ],
    controls.double_entry_check: [
        (jan(28), 1, 0, 0, 4, 4, 0),
        (jan(29), 4, 1, 0, 260, 261, -1),
        (jan(30), 3, 2, 1, 2, 5, -3),
        (jan(31), 2, 1, 0, 3, 3, 0),
    ],
    controls.duplicate_postings: [
        (jan(29), 3, 1, 100, 100, 2, LAST_MOMENT, FEBRUARY, 100, 100),
        (jan(30), 4, None, None, 7, 2, None, None, None, 7),
    ],
    controls.late_posting_profile: [
        (jan(28), 1, 1, 0, 0, None, None),
        (jan(29), 4, 2, 1, 1, 3, 3),
        (jan(30), 3, 2, 0, 0, -2, -2),
        (jan(31), 2, 1, 0, 0, 0, 0),
    ],
    controls.missing_rate_exposure: [
        (jan(30), DOLLAR, 1, 1, 2, 0, 60),
        (jan(30), None, 2, 1, 0, 0, None),
        (jan(31), DOLLAR, 1, 1, 203, 0, 70),
    ],
    controls.postings_without_account: [
        (1, "not_yet_open", 1, jan(28), jan(28), 0, 4),
        (3, "gap", 1, jan(30), jan(30), 0, 5),
        (4, "closed", 1, jan(31), jan(31), 0, 3),
        (5, "unknown", 1, jan(31), jan(31), 3, 0),
        (9, "unknown", 1, jan(28), jan(28), 4, 0),
    ],
    controls.snapshot_reconciliation: [
        (jan(29), 1, 139, 139, 0, "equal"),
        (jan(30), 3, 200, None, None, "not_in_force"),
        (jan(31), 2, 206 + KOPECK, 206, KOPECK, "differs"),
        (jan(31), 3, None, 0, None, "no_amount"),
    ],
    dimensions.account_reference_audit: [
        *[(3, jan(day), "code_differs") for day in (29, 31)],
        *[
            (4, jan(30), issue)
            for issue in ("bad_number", "bad_side", "no_ledger", "no_currency")
        ],
        *[
            (5, jan(31), issue)
            for issue in ("bad_number", "side_differs", "no_currency")
        ],
    ],
    dimensions.version_interval_audit: [
        ("md_account_d", "3", jan(31), jan(31), "gap", 1),
        ("md_account_d", "5", jan(31), jan(29), "reversed", None),
        ("md_currency_d", "2", jan(30), None, "overlap", None),
        ("md_exchange_rate_d", "2", jan(29), jan(29), "gap", 28),
        ("md_exchange_rate_d", "2", jan(31), jan(20), "reversed", None),
    ],
    positions.average_daily_balance: [
        (1, 3, 139, 139, 139, 139, jan(29)),
        (2, 3, 70, 129, 1, 206, jan(31)),
        (3, 2, 100 + KOPECK, 100 + KOPECK, 0, 200 + KOPECK, jan(29)),
        (4, 1, 0, 0, 0, 0, jan(30)),
    ],
    positions.currency_position: [
        (jan(29), ROUBLE, 139, 200 + KOPECK, -61 - KOPECK, -61 - KOPECK, 1, 0),
        (jan(30), ROUBLE, 139, 0, 139, 139, 1, 0),
        (jan(31), ROUBLE, 139, 0, 139, 139, 1, 0),
        (jan(29), DOLLAR, 1, 0, 1, 60, 60, 0),
        (jan(30), DOLLAR, 3, 0, 3, 62, 1, -59),
        (jan(31), DOLLAR, 206, 0, 206, 265, 1, -59),
    ],
    reports.daily_trial_balance: [
        (jan(29), "30102", ASSET, 2, 0, 260, 61, 199),
        (jan(30), "30102", ASSET, 2, 199, 2, 0, 201),
        (jan(31), "30102", ASSET, 2, 201, 203, 0, 404),
        (jan(29), "40702", LIABILITY, 1, 0, 0, 200 + KOPECK, 200 + KOPECK),
        (jan(31), "40702", LIABILITY, 1, 0, 0, 0, 0),
        (jan(30), None, LATIN_A, 1, 0, 0, 0, 0),
    ],
    reports.form_101_rollup: [
        ("ledger1", "А", 3, "301", ASSET, 200, 465, 65, 404),
        ("section", "А", 3, None, ASSET, 200, 465, 65, 404),
        ("chapter", "А", None, None, ASSET, 200, 465, 65, 404),
        ("bank", None, None, None, ASSET, 200, 465, 65, 404),
        *[
            (level, None, None, None, side, 0, 0, credit, 0)
            for level in ("ledger1", "section", "chapter", "bank")
            for side, credit in [(LIABILITY, 205 + KOPECK), (LATIN_A, 3)]
        ],
    ],
    reports.compare_form_101_copy: [
        ("30102", ASSET, "balance_out_total", 404, 2 * 10**27, 2 * 10**27 - 404, False),
        ("40702", LIABILITY, "turn_cre_rub", 205 + KOPECK, None, None, False),
        ("40702", LIABILITY, "balance_in_rub", 0, TINIEST, TINIEST, True),
        ("40702", LIABILITY, "balance_in_total", 0, TINIEST, TINIEST, True),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("worked")
    for spec, rows in TABLES.items():
        pq.write_table(create_arrow_table(spec, rows), path / f"{spec.name}.parquet")
    return str(path)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_calculated_result(spark, folder, query):
    assert_same_rows(query(spark, folder), EXPECTED[query])


def test_rate_calendar_does_not_forward_fill(spark, folder):
    calendar = {
        row[:2]: row[2:]
        for row in collect_rows(dimensions.daily_rate_calendar(spark, folder))
    }
    assert set(calendar) == {
        (currency, jan(day)) for currency in (ROUBLE, DOLLAR) for day in range(60)
    }
    assert calendar[ROUBLE, jan(59)] == ("643", None, False, 1)
    assert [calendar[DOLLAR, jan(day)] for day in (0, 1, 29, 30, 31)] == [
        (None, jan(0), True, 50),
        ("840", None, False, 1),
        ("840", jan(29), True, 60),
        (None, jan(30), False, 1),
        (None, None, False, 1),
    ]

"""Compare extract queries with a pure-Python reference implementation on the same files."""

import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerspark import schemas
from ledgerspark.queries import loads, marts, reports, streams
from ledgerspark.schemas import DETAIL_TABLES, KEYED_TABLES, MEASURES
from tests.support import extract_model as model
from tests.support.frames import create_arrow_table, assert_same_rows, collect_rows

SPECS = {spec.name: spec for spec in DETAIL_TABLES}


@pytest.fixture(scope="module")
def files(data_dir):
    return model.read_files(data_dir)


def register_loaded_tables(duck, data_dir, *specs):
    for spec in specs:
        duck.register(
            f"loaded_{spec.name}",
            create_arrow_table(spec, model.compute_loaded_rows(data_dir, spec)),
        )
        extra = "" if spec.key else ", null as entered_at"
        duck.sql(
            f"create or replace view {spec.name} as select *{extra} from loaded_{spec.name}"
        )


def test_reports_file_metadata(spark, data_dir, files):
    expected = [
        (
            (
                file.file_id,
                file.table_name,
                file.encoding,
                True,
                ";".join(file.header),
                len(file.records),
            )
            if file.header
            else (file.file_id, file.table_name, file.encoding, False, None, None)
        )
        for file in files
    ]
    assert {row[2] for row in expected} == {"utf-8", "cp1251", "latin1"}
    assert_same_rows(loads.read_extract_files(spark, data_dir), expected)


def test_declared_columns_are_profiled(spark, data_dir, files):
    values = defaultdict(list)
    for file in files:
        columns = SPECS[file.table_name].columns if file.table_name in SPECS else {}
        for record in file.records:
            for name in record.keys() & columns.keys():
                values[file.table_name, name].append(
                    model.clean_cell(record[name], name, columns[name])
                )
    expected = [
        (*column, len(cells), cells.count(None), len(set(cells) - {None}))
        for column, cells in values.items()
    ]
    assert_same_rows(loads.clean_extract_columns(spark, data_dir), expected)


def infer_column(file, name):
    """Return a column's inferred type and cleaned values."""
    texts = [model.parse_text(record[name]) or None for record in file.records]
    non_null = [text for text in texts if text]
    numbers = [model.parse_decimal(text) for text in non_null]
    if "date" in name or "dt" in name:
        return "date", [day and day.isoformat() for day in map(model.date_of, texts)]
    if None in numbers or any(
        len(text.lstrip("+-").split(".")[0]) > 18 for text in non_null
    ):
        return "text", texts
    if any(number != int(number) for number in numbers):
        padded = [text and f"{Decimal(text):z.{len(text)}f}" for text in texts]
        return "fraction", [text and text.rstrip("0").rstrip(".") for text in padded]
    digits = [str(int(model.parse_decimal(text) or 0)) for text in texts]
    if None in texts or any("." in text for text in non_null):
        return "whole_text", [
            text.rjust(3 if "code" in name else 0, "0") for text in digits
        ]
    return "integer", digits


def test_undeclared_column_types_are_inferred(spark, data_dir, files):
    expected = []
    for file in files:
        for name in file.header if file.records else []:
            inferred_type, cells = infer_column(file, name)
            values = (
                []
                if inferred_type in ("fraction", "integer")
                else list(filter(None, cells))
            )
            min_max = (min(values, default=None), max(values, default=None))
            expected.append(
                (file.file_id, name, inferred_type, cells.count(None), *min_max)
            )
    assert {row[2] for row in expected} == {
        "date",
        "text",
        "fraction",
        "whole_text",
        "integer",
    }
    assert_same_rows(loads.infer_extract_columns(spark, data_dir), expected)


def test_undeclared_records_are_cleaned(spark, data_dir, files):
    expected = Counter(
        (file.file_id, *zip(file.header, cells, strict=True))
        for file in files
        for cells in zip(
            *(infer_column(file, name)[1] for name in file.header or []), strict=True
        )
    )
    cleaned = collect_rows(loads.clean_undeclared_records(spark, data_dir))
    assert_same_rows(
        [
            ((file_id, *json.loads(record).items()), count)
            for file_id, record, count in cleaned
        ],
        expected.items(),
    )


def test_cleaning_statistics_count_duplicates_and_parse_failures(
    spark, data_dir, files
):
    expected = []
    for file in files:
        spec = SPECS.get(file.table_name)
        if not spec or (rows := model.get_accepted_rows(file, spec)) is None:
            continue
        parse_failures = Counter()
        distinct_records = set()
        for record in file.records:
            cells = {
                name: model.clean_cell(record[name], name, spec.columns[name])
                for name in record
            }
            for name, value in cells.items():
                if value is None and (text := model.parse_text(record[name])):
                    cells[name] = text
                    parse_failures[spec.columns[name] == "date"] += 1
            distinct_records.add(tuple(cells.values()))
        total_count = len(file.records)
        distinct_count = len(distinct_records)
        counts = (
            total_count,
            len(rows),
            total_count - distinct_count,
            distinct_count - len(rows),
        )
        expected.append(
            (
                file.file_id,
                spec.name,
                *counts,
                parse_failures[True],
                parse_failures[False],
            )
        )
    assert_same_rows(loads.cleaning_loss_statistics(spark, data_dir), expected)


def test_deliveries_are_loaded_in_daily_batches(spark, data_dir, files):
    expected = []
    days = {file.received_at.date() for file in files if file.table_name in SPECS}
    for spec in DETAIL_TABLES:
        stored = model.read_stored_rows(data_dir, spec)
        table = set(model.index_by_key(stored, spec)) if spec.key else stored
        for day in sorted(days):
            batch = (
                f
                for f in files
                if (f.table_name, f.received_at.date()) == (spec.name, day)
            )
            outcomes = [model.get_accepted_rows(file, spec) for file in batch]
            if accepted := [rows for rows in outcomes if rows is not None]:
                new = {
                    tuple(map(row.get, spec.key or spec.columns))
                    for row in sum(accepted, [])
                }
                table = table | new if spec.key else new
            status = "Success" if accepted else "Error"
            expected.append(
                (
                    day,
                    spec.name,
                    len(outcomes),
                    outcomes.count(None),
                    status,
                    len(table),
                )
            )
    assert {row[4] for row in expected} == {"Success", "Error"}
    assert_same_rows(
        loads.load_daily_deliveries(spark, data_dir).drop("message"), expected
    )


def test_key_violations_are_listed(spark, data_dir, files):
    expected = []
    for file in files:
        spec = SPECS.get(file.table_name)
        if spec in KEYED_TABLES and set(spec.key) <= set(file.header or ()):
            date_col, id_col = sorted(
                spec.key, key=lambda name: spec.columns[name] != "date"
            )
            counts = Counter(
                (row[date_col], row[id_col]) for row in model.distinct_rows(file, spec)
            )
            for key, count in counts.items():
                if None in key or count > 1:
                    value = None if key[1] is None else str(key[1])
                    violation = "null_key" if None in key else "conflict"
                    expected.append(
                        (file.file_id, spec.name, key[0], value, violation, count)
                    )
    assert {row[4] for row in expected} == {"null_key", "conflict"}
    assert_same_rows(loads.extract_key_violations(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "spec"),
    [
        (loads.load_balances, schemas.SNAPSHOTS),
        (loads.load_accounts, schemas.ACCOUNTS),
        (loads.load_currencies, schemas.CURRENCIES),
        (loads.load_exchange_rates, schemas.RATES),
        (loads.load_ledger_accounts, schemas.CHART),
        (streams.stream_balance_upserts, schemas.SNAPSHOTS),
    ],
)
def test_upsert_matches_applying_files_sequentially(spark, data_dir, query, spec):
    table = query(spark, data_dir)
    assert table.dtypes == list(spec.columns.items())
    assert_same_rows(table, model.compute_loaded_rows(data_dir, spec))


def test_every_file_is_logged(spark, data_dir, files):
    row_counts = {
        spec.name: len(model.compute_loaded_rows(data_dir, spec))
        for spec in DETAIL_TABLES
    }
    expected = []
    for file in files:
        if file.table_name in SPECS:
            rows = model.get_accepted_rows(file, SPECS[file.table_name])
            outcome = ("Error", None) if rows is None else ("Success", len(rows))
            expected.append(
                (
                    file.file_id,
                    f"load_{file.table_name}",
                    *outcome,
                    row_counts[file.table_name],
                )
            )
    log = loads.load_all_extracts(spark, data_dir).toArrow()
    assert_same_rows(log.drop_columns("message"), expected)
    assert all(0 < len(message) <= 500 for message in log["message"].to_pylist())


def test_resumed_load_matches_uninterrupted_load(spark, data_dir, files):
    expected = []
    for spec in KEYED_TABLES:
        before_cutoff = [
            file.received_at < loads.LOAD_CUTOFF
            for file in files
            if file.table_name == spec.name
        ]
        before = model.index_by_key(model.read_stored_rows(data_dir, spec), spec)
        after = model.index_by_key(model.compute_loaded_rows(data_dir, spec), spec)
        updated_count = sum(after[key] != row for key, row in before.items())
        counts = (len(after), len(after) - len(before), updated_count)
        expected.append(
            (spec.name, before_cutoff.count(True), before_cutoff.count(False), *counts)
        )
    assert_same_rows(loads.resume_load_after_stop(spark, data_dir), expected)


def test_account_upsert_reports_net_changes(spark, data_dir):
    spec = schemas.ACCOUNTS
    before = model.index_by_key(model.read_stored_rows(data_dir, spec), spec)
    expected = []
    for key, row in model.index_by_key(
        model.compute_loaded_rows(data_dir, spec), spec
    ).items():
        for name in spec.payload:
            values = (before.get(key, {}).get(name), row[name])
            if key not in before or values[0] != values[1]:
                texts = [None if value is None else str(value) for value in values]
                expected.append(
                    (*key, name, "update" if key in before else "insert", *texts)
                )
    assert_same_rows(loads.account_upsert_changes(spark, data_dir), expected)


def test_end_to_end_report_matches_loaded_tables(spark, data_dir, duck):
    register_loaded_tables(duck, data_dir, *DETAIL_TABLES)
    expected = duck.sql(reports.FORM_101_SQL).fetchall()
    assert_same_rows(reports.extracts_to_form_101(spark, data_dir), expected)


def test_corrected_rates_restate_rouble_balances(spark, data_dir, duck):
    duck.sql(f"create table filed as {marts.ACCOUNT_BALANCE_SQL}")
    register_loaded_tables(duck, data_dir, schemas.RATES)
    expected = duck.sql(f"""
        select on_date, account_rk, n.balance_out, o.balance_out_rub, n.balance_out_rub,
               n.balance_out_rub - o.balance_out_rub
        from filed o join ({marts.ACCOUNT_BALANCE_SQL}) n using (on_date, account_rk)
        where o.balance_out_rub is distinct from n.balance_out_rub
    """).fetchall()
    assert expected
    assert_same_rows(marts.restate_corrected_rates(spark, data_dir), expected)


def test_corrected_tables_restate_report(spark, data_dir, duck):
    duck.sql(f"create table filed as {reports.FORM_101_SQL}")
    register_loaded_tables(duck, data_dir, *KEYED_TABLES)
    deltas = ", ".join(
        f"coalesce(n.{name}_total, 0) - coalesce(o.{name}_total, 0)"
        for name in MEASURES
    )
    expected = duck.sql(f"""
        select coalesce(o.ledger_account, n.ledger_account),
               coalesce(o.characteristic, n.characteristic),
               case when o.to_date is null then 'added'
                    when n.to_date is null then 'removed' else 'changed' end,
               o.chapter, n.chapter, {deltas}
        from filed o full join ({reports.FORM_101_SQL}) n
            on o.ledger_account is not distinct from n.ledger_account
            and o.characteristic is not distinct from n.characteristic
        where o is distinct from n
    """).fetchall()
    assert {"added", "changed"} <= {row[2] for row in expected}
    assert_same_rows(reports.restate_form_101(spark, data_dir), expected)

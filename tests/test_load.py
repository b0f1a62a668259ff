"""Tests for loading synthetic extracts from a plain directory."""

import gzip
import os

import pytest

from ledgerspark.plans import load
from ledgerspark.plans.load import LoadResult
from ledgerspark.queries.common import unpack_inbox
from ledgerspark.schemas import ACCOUNTS, KEY_QUARANTINE, POSTINGS, SNAPSHOTS
from ledgerspark.sources.inbox import Inbox
from ledgerspark.sources.tables import Table
from ledgerspark.sources.warehouse import Warehouse
from tests.support import extract_model as model
from tests.support.frames import assert_same_rows, create_df, jan, collect_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a factory that writes files with increasing mtimes and returns their Inbox."""
    folder = tmp_path / "inbox"
    folder.mkdir()

    def write_files(**files: str) -> Inbox:
        for name, text in files.items():
            (folder / f"{name}.csv").write_text(text)
            os.utime(folder / f"{name}.csv", (0, len(os.listdir(folder))))
        return Inbox(spark, str(folder))

    return write_files


def test_upsert_rules(spark, warehouse, deliver):
    table = warehouse.table(SNAPSHOTS)
    table.replace(
        create_df(
            spark,
            SNAPSHOTS,
            [(jan(0), n, 7, 10) for n in (1, 2, 3)] + [(jan(5), 1, 7, 10)],
        )
    )
    unaffected_files = table.read([jan(5)]).inputFiles()
    inbox = deliver(
        ft_balance_f_z="on_date;account_rk;balance_out\n31.12.17;1;11\n31.12.17;2;\n31.12.17;4;40",
        ft_balance_f_a="BALANCE_OUT;ACCOUNT_RK;ON_DATE\n12;1;2017-12-31\n12.00;1.0;31/12/2017",
        ft_balance_f_keys="on_date;account_rk\n31.12.17;3\n1.1.18;5",
        ft_balance_f_conflict="on_date;account_rk;balance_out\n1.1.18;8;1\n1.1.18;9;1\n1.1.18;9;2",
        ft_balance_f_null="on_date;account_rk\n1.1.18;8\n32.1.18;9",
        ft_balance_f_unknown="on_date;account_rk;note\n1.1.18;8;x",
        ft_balance_f_keyless="on_date\n1.1.18",
    )
    expected = [
        (jan(0), 1, 7, 12),
        (jan(0), 2, 7, None),
        (jan(0), 3, 7, 10),
        (jan(0), 4, None, 40),
    ]
    expected += [(jan(1), 5, None, None), (jan(5), 1, 7, 10)]
    for _ in range(2):
        assert load.load_extracts(warehouse, inbox, [SNAPSHOTS]) == [
            LoadResult(SNAPSHOTS.name, 3, 4, 6)
        ]
        assert_same_rows(table.read(), expected)
    assert table.read([jan(5)]).inputFiles() == unaffected_files
    errors = load.build_load_report(warehouse).filter("status = 'Error'")
    assert set(collect_rows(errors.select("message"))) == {
        ("rows with the same key differ",),
        ("a row has a null key",),
        ("unknown columns: note",),
        ("missing key columns: account_rk",),
    }

    assert load.quarantine_key_violations(warehouse, inbox, [SNAPSHOTS]) == 3
    quarantined = warehouse.table(KEY_QUARANTINE).read().filter("problem = 'null_key'")
    assert_same_rows(quarantined.select("record"), [('{"account_rk":9}',)])


@pytest.mark.parametrize("spec", [SNAPSHOTS, ACCOUNTS], ids=lambda spec: spec.name)
def test_single_row_update_rewrites_only_one_file(spark, warehouse, deliver, spec):
    date_col = spec.key[0]
    table = warehouse.table(spec)
    stored = [{date_col: jan(0), "account_rk": n, "currency_rk": 1} for n in range(400)]
    table.replace(
        create_df(
            spark, spec, [[row.get(name) for name in spec.columns] for row in stored]
        )
    )
    files_before = set(table.read().inputFiles())
    inbox = deliver(**{spec.name: f"{date_col};account_rk;currency_rk\n31.12.17;7;2"})
    load.load_extracts(warehouse, inbox, [spec])
    assert (
        len(files_before) >= 8
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert_same_rows(table.read().groupBy("currency_rk").count(), [(1, 399), (2, 1)])


def test_postings_load_overwrites_entire_table(spark, warehouse, data_dir):
    table = warehouse.table(POSTINGS)
    table.replace(
        create_df(
            spark,
            POSTINGS,
            [(jan(-500), 1, 2, 3, 3), (jan(9), 1, 2, 3, 3), (None, 1, 2, 3, 3)],
        )
    )
    load.load_extracts(warehouse, unpack_inbox(spark, data_dir), [POSTINGS])
    assert_same_rows(table.read(), model.compute_loaded_rows(data_dir, POSTINGS))


def test_postings_are_preserved_when_all_files_are_rejected(spark, warehouse, deliver):
    warehouse.table(POSTINGS).replace(
        create_df(spark, POSTINGS, [(jan(9), 1, 2, 3, 3)])
    )
    inbox = deliver(ft_posting_f='oper_date\n"9.1.18')
    assert load.load_extracts(warehouse, inbox, [POSTINGS]) == [
        LoadResult(POSTINGS.name, 0, 1, 1)
    ]


def test_table_that_never_received_a_file_needs_attention(warehouse, deliver):
    results = load.load_extracts(
        warehouse, deliver(ft_posting_f="oper_date"), [POSTINGS, SNAPSHOTS]
    )
    assert [result.needs_attention for result in results] == [False, True]


def test_missing_file_fails_load_even_if_table_has_rows(spark, warehouse, deliver):
    warehouse.table(POSTINGS).replace(
        create_df(spark, POSTINGS, [(jan(9), 1, 2, 3, 3)])
    )
    (result,) = load.load_extracts(warehouse, deliver(), [POSTINGS])
    assert result.failed and result.needs_attention and result.table_rows == 1
    assert_same_rows(
        warehouse.log.runs().select("status", "message"), [("Error", "no file came")]
    )


def test_every_file_is_loaded_rejected_or_reported_as_ignored(
    spark, warehouse, tmp_path
):
    loaded = [
        "ft_posting_f_1.csv",
        "ft_posting_f_2.CSV",
        "FT_POSTING_F 3+%.csv",
        "ft_posting_f.csv.gz",
    ]
    rejected = ["ft_posting_f.xlsx", "old_ft_posting_f.csv", "_ft_posting_f.csv"]
    folder = tmp_path / "inbox"
    (folder / "ft_posting_f_2018").mkdir(parents=True)
    for day, name in enumerate([*loaded, *rejected, "postings.csv"], start=1):
        content = f"oper_date\n{day}.1.18".encode()
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )

    inbox = Inbox(spark, str(folder))
    assert load.load_extracts(warehouse, inbox, [POSTINGS]) == [
        LoadResult(POSTINGS.name, 4, 4, 4)
    ]
    errors = warehouse.log.runs().filter("status = 'Error'").select("source")
    assert_same_rows(errors, zip([*rejected, "ft_posting_f_2018"]))
    assert inbox.ignored() == ["postings.csv"]


def test_late_arriving_files_are_applied_in_received_at_order(
    spark, warehouse, tmp_path
):
    def write_and_load(name, received_at, columns, values):
        path = tmp_path / "inbox" / f"ft_balance_f_{name}.csv"
        path.parent.mkdir(exist_ok=True)
        path.write_text(f"on_date;account_rk;{columns}\n1.1.18;5;{values}")
        os.utime(path, (0, received_at))
        inbox = Inbox(spark, str(path.parent))
        load.load_new_extracts(Warehouse(spark, warehouse.root), inbox, [SNAPSHOTS])
        return inbox

    write_and_load("m", 20, "balance_out", "200")
    write_and_load("z", 10, "balance_out;currency_rk", "100;7")
    inbox = write_and_load("a", 20, "balance_out", "150")
    full_load_warehouse = Warehouse(spark, str(tmp_path / "unbroken"))
    load.load_extracts(full_load_warehouse, inbox, [SNAPSHOTS])
    for target in (warehouse, full_load_warehouse):
        assert_same_rows(target.table(SNAPSHOTS).read(), [(jan(1), 5, 7, 200)])


def test_cleaning_losses_are_logged(warehouse, deliver):
    lines = [
        "9.1.18;3,50",
        "9.1.18;7,25",
        "09.01.2018; 7,25",
        "9.1.18;N/A",
        "31.2.18;1",
        "9.1.18;1",
    ]
    inbox = deliver(ft_posting_f="\n".join(["oper_date;credit_amount", *lines]))
    load.load_extracts(warehouse, inbox, [POSTINGS])
    assert warehouse.table(POSTINGS).read().count() == 3
    losses = load.read_cleaning_losses(warehouse).drop("file_id", "table_name")
    assert losses.first().asDict() == {
        "records": 6,
        "rows_loaded": 3,
        "repeated_rows": 1,
        "merged_rows": 2,
        "lost_dates": 1,
        "lost_numbers": 3,
    }


def test_table_failure_is_isolated_and_retried_on_restart(
    spark, warehouse, deliver, monkeypatch
):
    inbox = deliver(
        ft_balance_f="on_date;account_rk\n1.1.18;5",
        ft_posting_f="oper_date\n9.1.18",
        ft_posting_f_empty="",
    )
    specs = [POSTINGS, SNAPSHOTS]

    def raise_disk_full(*_):
        raise OSError("no space left " * 100)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="no space"):
        patch.setattr(Table, "replace", raise_disk_full)
        load.load_new_extracts(warehouse, inbox, specs)
    assert warehouse.table(SNAPSHOTS).read().count() == 1
    failed_runs = warehouse.log.runs(load.load_process(POSTINGS))
    assert_same_rows(
        failed_runs.selectExpr("status", "length(message)", "end_ts > start_ts"),
        [("Error", 500, True)] * 3,
    )

    restarted = Warehouse(spark, warehouse.root)
    assert load.load_new_extracts(restarted, inbox, specs) == [
        LoadResult(POSTINGS.name, 1, 1, 1)
    ]
    assert load.load_new_extracts(restarted, inbox, specs) == []

    inbox = deliver(ft_posting_f_more="oper_date\n10.1.18")
    assert load.load_new_extracts(restarted, inbox, specs) == [
        LoadResult(POSTINGS.name, 2, 1, 2)
    ]


def test_inbox_reuses_file_listing_across_deliveries(spark, deliver, monkeypatch):
    inbox = deliver(ft_posting_f="oper_date", ft_balance_f="on_date")
    scanned_paths = []
    original_read_text = type(spark.read).text

    def read_text_spy(reader, folder, **options):
        scanned_paths.append(folder)
        return original_read_text(reader, folder, **options)

    monkeypatch.setattr(type(spark.read), "text", read_text_spy)
    for spec, header in ((POSTINGS, "oper_date"), (SNAPSHOTS, "on_date")):
        for selected_files in (None, inbox.files_for(spec)):
            assert_same_rows(
                inbox.delivery(spec, selected_files).lines.select("raw"), [(header,)]
            )
    assert scanned_paths == [inbox.folder]

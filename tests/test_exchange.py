"""CSV round-trip tests using synthetic strings that exercise reader and writer edge cases."""

from itertools import product

import pytest

from ledgerspark.schemas import ROUBLE_TYPE
from ledgerspark.session import settings
from ledgerspark.sources import files
from ledgerspark.sources.exchange import export_csv, export_csv_file, import_csv
from tests.support.frames import assert_same_rows, create_df, jan
from tests.support.odd_rows import TEXTS

COLUMNS = {
    "first": "string",
    "amount": ROUBLE_TYPE,
    "key": "bigint",
    "day": "date",
    "last": "string",
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_round_trip_preserves_all_values(spark, tmp_path, ansi):
    texts = [
        None,
        *map(
            "".join, product([*TEXTS, "\N{BYTE ORDER MARK}", "first", "\t"], repeat=2)
        ),
    ]
    amounts = [None, "0", "-0.0000000001", "9" * 28 + "." + "9" * 10, "-12.5"]
    rows = [
        (text, amounts[n % 5], -(2**63), jan(n), text) for n, text in enumerate(texts)
    ]
    rows.append((None,) * 5)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        export_csv(
            create_df(spark, COLUMNS, rows).repartition(3), str(tmp_path / "out")
        )
        assert_same_rows(
            import_csv(spark, str(tmp_path / "out"), COLUMNS),
            create_df(spark, COLUMNS, rows),
        )


def test_single_file_export_overwrites_and_supports_manual_edits(spark, tmp_path):
    path = tmp_path / "report.csv"
    export_csv_file(create_df(spark, COLUMNS, []), str(path))
    assert path.read_text() == "first;amount;key;day;last\n"
    export_csv_file(
        create_df(spark, COLUMNS, [("007", 0, None, jan(1), "")]), str(path)
    )
    assert (
        path.read_text()
        == 'first;amount;key;day;last\n007;0.0000000000;;2018-01-01;""\n'
    )
    assert list(tmp_path.iterdir()) == [path]

    # Simulate saving from a spreadsheet: byte-order mark, CRLF and reordered columns.
    path.write_bytes(
        "last;key;day;first;amount\r\nя;1;;008; 1.5 \r\n".encode("utf-8-sig")
    )
    assert_same_rows(
        import_csv(spark, str(path), COLUMNS),
        create_df(spark, COLUMNS, [("008", "1.5", 1, None, "я")]),
    )
    with pytest.raises(ValueError, match="lacks the columns other"):
        import_csv(spark, str(path), {"other": "string"})


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "cp1251"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_import_handles_encodings_and_line_endings(spark, tmp_path, encoding, line_end):
    path = tmp_path / "report.csv"
    lines = ["FIRST; Amount ;KEY;DAY;LAST", 'А;1.5;2;;"П;№ё"', ""]
    path.write_bytes(line_end.join(lines).encode(encoding))
    expected = create_df(spark, COLUMNS, [("А", "1.5", 2, None, "П;№ё")])
    assert_same_rows(import_csv(spark, str(path), COLUMNS), expected)


def test_failed_export_preserves_existing_file(spark, tmp_path, monkeypatch):
    def fail_after_partial_write(_spark, _source, stream):
        stream.write(b"first;amo")
        stream.close()
        raise OSError("made-up failure")

    path = tmp_path / "report.csv"
    path.write_text("the filed report")
    monkeypatch.setattr(files, "_copy_bytes", fail_after_partial_write)
    with pytest.raises(OSError, match="made-up"):
        export_csv_file(create_df(spark, COLUMNS, []), str(path))
    assert path.read_text() == "the filed report" and list(tmp_path.iterdir()) == [path]


def test_export_does_not_overwrite_directory(spark, tmp_path):
    (tmp_path / "kept").write_text("stays")
    for export in (export_csv, export_csv_file):
        with pytest.raises(Exception, match="directory|already exists"):
            export(create_df(spark, COLUMNS, []), str(tmp_path))
    assert (tmp_path / "kept").read_text() == "stays"

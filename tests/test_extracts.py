"""Tests for reading extract files. All inputs are synthetic and many are deliberately malformed."""

import os
from collections import Counter
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators.extracts import cell_at, read_extracts
from ledgerspark.operators.profiling import describe_files
from ledgerspark.schemas import CURRENCIES, EXTRACT_ARCHIVE, POSTINGS
from ledgerspark.session import settings
from ledgerspark.sources.inbox import (
    CsvDialect,
    Inbox,
    read_archive_batch,
    unpack_archive,
)
from ledgerspark.sources.scratch import checkpoint_measured
from tests.support import extract_model as model
from tests.support.frames import assert_same_rows, create_df, jan, collect_rows

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "200",
    "spark.sql.files.openCostInBytes": "0",
}


@pytest.fixture(params=[-1, 10**6], ids=["as_long_files", "as_short_files"])
def either_numbering(request, monkeypatch):
    monkeypatch.setattr("ledgerspark.operators.records.SHORT_FILE_LINES", request.param)


def create_archive_rows(contents):
    return [
        (n, "x.csv", POSTINGS.name, datetime(2018, 3, 1), content)
        for n, content in enumerate(contents)
    ]


def assert_matches_reference_model(extracts, rows):
    files = [
        model.parse_file(dict(zip(EXTRACT_ARCHIVE.columns, row, strict=True)))
        for row in rows
    ]
    assert_same_rows(
        describe_files(extracts).select("file_id", "encoding", "records"),
        [
            (file.file_id, file.encoding, file.header and len(file.records))
            for file in files
        ],
    )
    records = extracts.distinct_rows(
        extracts.files.filter("fault is null"),
        F.expr("sequence(0, size(header) - 1)"),
        lambda df: df.withColumn("record", F.transform("layout", cell_at)),
    )
    actual = {
        (file_id, tuple(cells)): count
        for file_id, cells, count in collect_rows(records)
    }
    assert actual == Counter(
        (file.file_id, tuple(cells.values()))
        for file in files
        for cells in file.records
    )
    assert actual


@pytest.mark.usefixtures("either_numbering")
@pytest.mark.parametrize("unpacked", [True, False])
def test_parsing_random_bytes_matches_reference_model(spark, tmp_path, unpacked):
    rng = Random(3)
    tokens = [
        b'"',
        b'"',
        b'""',
        b";",
        b';"',
        b"\n",
        b"\r\n",
        b"\rx",
        b"a",
        b" ",
        b"\xd1\x8f",
        b"\xff",
        b"\x98",
    ]
    prefixes = [
        b"",
        b"\xef\xbb\xbf",
        b"a;b;c;d;e\n",
        b"a;b;c;d;e\n",
        b"\xef\xbb\xbf\r\na\n",
    ]
    rows = create_archive_rows(
        rng.choice(prefixes) + b"".join(rng.choices(tokens, k=rng.randint(0, 14)))
        for _ in range(600)
    )
    archive = create_df(spark, EXTRACT_ARCHIVE, rows)
    delivery = (
        unpack_archive(archive, str(tmp_path)).delivery()
        if unpacked
        else read_archive_batch(archive)
    )
    assert_matches_reference_model(read_extracts(delivery), rows)


@pytest.mark.usefixtures("either_numbering", "as_if_large")
def test_records_are_preserved_across_input_splits(spark, tmp_path):
    rng = Random(4)
    cells = ["1", 'a"b', '"x"', '"two\r\nlines"', '"""\n\n;"""', '"\n"\n']
    cells.append('"' + "long\n" * 90 + '"')
    text = (
        "\n" * 500
        + "a;b;c\n"
        + "".join(";".join(rng.choices(cells, k=3)) + "\n" for _ in range(25))
    )
    contents = [
        text.encode(),
        (text + "я").encode("cp1251"),
        (text + '"open\n' + "1\n" * 300).encode(),
    ]
    rows = create_archive_rows(contents)
    inbox = unpack_archive(create_df(spark, EXTRACT_ARCHIVE, rows), str(tmp_path))
    with settings(spark, TINY_SPLITS_CONF):
        delivery = inbox.delivery()
        assert delivery.lines.select("source", "block").distinct().count() > 50
        assert_matches_reference_model(read_extracts(delivery), rows)


def test_unpack_preserves_bytes_and_rejects_non_empty_directory(spark, tmp_path):
    contents = [b"", bytes(range(256))]
    archive = create_df(spark, EXTRACT_ARCHIVE, create_archive_rows(contents))
    folder = tmp_path / "in box я"
    unpack_archive(archive, str(folder))
    assert [path.read_bytes() for path in sorted(folder.glob("*.csv"))] == contents
    with pytest.raises(FileExistsError):
        unpack_archive(archive, str(folder))


def test_excluded_files_are_not_opened(spark, tmp_path):
    archive = create_df(spark, EXTRACT_ARCHIVE, create_archive_rows([b"done", b"new"]))
    inbox = unpack_archive(archive, str(tmp_path))
    delivery = inbox.delivery(POSTINGS, only=inbox.files.filter("file_id = 1"))
    (tmp_path / "ft_posting_f_0.csv").unlink()
    assert_same_rows(delivery.lines.select("raw"), [("new",)])


def test_plain_directory_metadata_is_derived_from_file_names_and_mtimes(
    spark, tmp_path
):
    contents = {
        "md_currency_d я 2.csv": 'CURRENCY_RK|Data_Actual_Date\n"7"|9.1.18',
        "ft_posting_f.csv": "",
    }
    for name, content in (contents | {"notes.csv": "a", "readme.txt": "b"}).items():
        (tmp_path / name).write_text(content)
        os.utime(
            tmp_path / name, (0, datetime(2018, 3, 25, 2, 30, tzinfo=UTC).timestamp())
        )

    inbox = Inbox(spark, str(tmp_path), CsvDialect(separator="|"))
    received_at = datetime(2018, 3, 25, 2, 30)
    assert_same_rows(
        inbox.files.filter("table_name is not null").select(
            "table_name", "received_at"
        ),
        [(POSTINGS.name, None), (CURRENCIES.name, received_at)],
    )
    assert inbox.tables() == [POSTINGS, CURRENCIES]
    assert inbox.ignored() == ["notes.csv", "readme.txt"]
    extracts = read_extracts(inbox.delivery(CURRENCIES))
    typed_df = extracts.typed_rows(extracts.files, CURRENCIES)
    assert_same_rows(typed_df.drop("file_id"), [(7, jan(9), None, None, None, 1)])


def test_file_is_rejected_when_stray_quote_creates_oversized_record(spark, monkeypatch):
    monkeypatch.setattr("ledgerspark.operators.records.MAX_RECORD_BYTES", 100)
    contents = [b'a\n"' + b"1\n" * 99 + b'"\n2', b"a\n" + b'"1\n2"\n' * 99]
    archive = create_df(spark, EXTRACT_ARCHIVE, create_archive_rows(contents))
    files = read_extracts(read_archive_batch(archive)).files
    assert "stray" in files.filter("file_id = 0").first().fault
    assert_same_rows(
        files.filter("fault is null").select("file_id", "records"), [(1, 99)]
    )


def test_inspection_plan_avoids_sort_aggregate(spark, tmp_path, monkeypatch, capsys):
    def explain_and_checkpoint(df, **metrics):
        df.explain()
        return checkpoint_measured(df, **metrics)

    monkeypatch.setattr(
        "ledgerspark.operators.extracts.checkpoint_measured", explain_and_checkpoint
    )
    (tmp_path / "ft_posting_f.csv").write_text("oper_date")
    read_extracts(Inbox(spark, str(tmp_path)).delivery())
    plan = capsys.readouterr().out
    assert "min_by" in plan and "SortAggregate" not in plan

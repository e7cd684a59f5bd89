"""Tests for CSV ingestion. All corrupt records are synthetic."""

import gzip
from dataclasses import replace
from random import Random

import pytest

from bookgauge.functions.csv_text import CRLF, LF
from bookgauge.plans import intake
from bookgauge.plans.star import stage
from bookgauge.schema import SOURCE_COLUMNS
from bookgauge.sources.archive import RESTORED_CSV_FORMAT, restore_files
from bookgauge.sources.deliveries import CsvFormat, load_deliveries, read_deliveries
from tests.compare import assert_same_rows
from tests.rows import account, csv_records, extract, table, write_csv

HEADER = "Customer Profile.address,Account Activity.balance"


def make_edge_case_rows(count):
    rng = Random(0)

    def random_text():
        tokens = ['"', ",", "\n", "\n", "\r\n", "\\", "é", " "]
        return "".join(rng.choices(tokens, k=rng.randint(1, 6)))

    return [
        account(i, transaction_description=random_text(), ts_repayments=random_text())
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def small_blocks(spark):
    """Return a session that splits each file into many partitions, to simulate very large input."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


@pytest.mark.parametrize("whole_file_bytes", [10**6, 2000])
@pytest.mark.parametrize(("written", "read"), [(LF, LF), (CRLF, LF), (CRLF, CRLF)])
def test_preserves_text_and_rejects_only_records_with_malformed_quotes(
    small_blocks, tmp_path, whole_file_bytes, written, read
):
    rows = make_edge_case_rows(150) + [
        account(i, address="a, b") for i in range(150, 154)
    ]
    records = csv_records(rows)
    malformed = ['never,"closed', 'stray"quote,1', '"text"after,1']
    for index, record in zip((-3, -2, -1), malformed):
        records.insert(index, record)
    write_csv(tmp_path / "large.csv", records, written)
    write_csv(
        tmp_path / "small.csv", csv_records(rows[:2], SOURCE_COLUMNS[::-1]), written
    )

    parsed = read_deliveries(
        small_blocks, str(tmp_path), CsvFormat(read, whole_file_bytes)
    )
    expected = extract(small_blocks, *rows, *rows[:2]).collect()
    assert_same_rows(parsed.loaded.drop("file_name"), expected)
    assert_same_rows(
        parsed.rejected, [("large.csv", text, "malformed") for text in malformed]
    )


@pytest.mark.parametrize("line_ending", [LF, CRLF])
def test_whole_file_and_block_reads_match_on_random_input(
    small_blocks, tmp_path, line_ending
):
    rng = Random(1)
    for quote_weight in (1, 3, 8):
        tokens = [
            ",",
            ",",
            "\n",
            "\r\n",
            "\r",
            "1",
            '""',
            *['"', ',"', '",'] * quote_weight,
        ]
        (tmp_path / f"{quote_weight}.csv").write_bytes(
            "".join([HEADER, line_ending, *rng.choices(tokens, k=6000)]).encode()
        )
    whole_file_result, block_result = (
        read_deliveries(small_blocks, str(tmp_path), CsvFormat(line_ending, limit))
        for limit in (10**6, 0)
    )
    assert_same_rows(block_result.loaded, whole_file_result.loaded.collect())
    assert_same_rows(block_result.rejected, whole_file_result.rejected.collect())


def test_load_reports_per_file_and_rerun_overwrites_both_tables(warehouse, tmp_path):
    bom_header = "\N{BYTE ORDER MARK}" + HEADER
    write_csv(tmp_path / "a b.csv", [bom_header, "x,1.50", "x,$2", "x", "x,1,2"])
    write_csv(tmp_path / "late" / "header.csv", [HEADER])
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f'{HEADER}\n"",3\nx,'.encode())
    )
    for _ in range(2):
        report_df = load_deliveries(str(tmp_path), warehouse)
    assert_same_rows(
        report_df,
        [
            ("a b.csv", 4, 1, 2, 1, 1.5),
            ("late/header.csv", 0, 0, 0, 0, None),
            ("packed.csv.gz", 2, 2, 0, 0, 3),
        ],
    )
    source_df = warehouse.read("source")
    assert source_df.columns[:34] == [column.header for column in SOURCE_COLUMNS]
    assert_same_rows(
        stage(source_df).select("address", "age"), [("x", None)] * 2 + [(None, None)]
    )
    assert_same_rows(
        warehouse.read("rejected_records").drop("file_name"),
        [("x,$2", "bad_number"), ("x", "malformed"), ("x,1,2", "malformed")],
    )


def test_large_archived_file_is_restored_in_parts_and_loaded_as_one_file(
    spark, tmp_path
):
    rows = make_edge_case_rows(60)
    records = [(i, "one.csv", text) for i, text in enumerate(csv_records(rows))]
    restore_dir = tmp_path / "restored"
    restore_files(
        table(spark, "csv_records", records[::-1]), str(restore_dir), part_bytes=3000
    )
    assert len(list(restore_dir.glob("archived=_one.csv/part=*"))) > 2
    loaded_df = read_deliveries(spark, str(restore_dir), RESTORED_CSV_FORMAT).loaded
    assert_same_rows(
        loaded_df, [(*row, "one.csv") for row in extract(spark, *rows).collect()]
    )


def test_append_and_quarantine_are_idempotent_per_file(spark, warehouse, tmp_path):
    warehouse.write("staging", stage(extract(spark, account(1))))
    write_csv(
        tmp_path / "first.csv", [*csv_records([account(1), account(1)]), "cut off"]
    )
    write_csv(tmp_path / "all bad.csv", [HEADER, "x,N/A"])
    intake.append_csv_files(str(tmp_path), warehouse)
    write_csv(tmp_path / "second.csv", csv_records([account(2)]))
    for _ in range(2):
        staging_df = intake.append_csv_files(str(tmp_path), warehouse)
    assert_same_rows(
        staging_df.select("account_id", "file_name"),
        [(101, None), (101, "first.csv"), (101, "first.csv"), (102, "second.csv")],
    )
    assert_same_rows(
        warehouse.read("rejected_records").select("text"), [("cut off",), ("x,N/A",)]
    )


def test_same_file_name_in_different_directories_is_loaded_separately(
    spark, warehouse, tmp_path
):
    warehouse.write("staging", stage(extract(spark)))
    for i, month in enumerate(["jan", "feb"]):
        write_csv(tmp_path / month / "extract.csv", csv_records([account(i)]))
        staging_df = intake.append_csv_files(f"{tmp_path}/", warehouse)
    expected = [(100, "jan/extract.csv"), (101, "feb/extract.csv")]
    assert_same_rows(staging_df.select("account_id", "file_name"), expected)
    assert intake.append_csv_files(f"{tmp_path}/*/*.csv", warehouse).count() == 2


@pytest.mark.parametrize("whole_file_bytes", [10**6, 0])
def test_each_archived_record_is_loaded_or_rejected_intact(
    warehouse, tmp_path, whole_file_bytes
):
    files = {
        "open quote.csv": ['1,"cut off', "20,good", "300,also good", '4000,5 inch"'],
        "with/line ending": ['1,"cut off\r\n777,tail'],
        "": ["5,no name"],
    }
    header = "Account Activity.balance,Customer Profile.address"
    records = [
        (name, text)
        for name, file_records in files.items()
        for text in (header, *file_records)
    ]
    archive_df = table(
        warehouse.spark, "csv_records", [(i, *row) for i, row in enumerate(records)]
    )
    restore_files(archive_df, str(tmp_path / "restored"))
    csv_format = replace(RESTORED_CSV_FORMAT, whole_file_bytes=whole_file_bytes)
    assert_same_rows(
        load_deliveries(str(tmp_path / "restored"), warehouse, csv_format),
        [
            ("open quote.csv", 4, 2, 2, 0, 320),
            ("with/line ending", 1, 0, 1, 0, None),
            ("", 1, 1, 0, 0, 5),
        ],
    )
    malformed = [(name, text) for name, text in records if '"' in text]
    assert_same_rows(warehouse.read("rejected_records").drop("reason"), malformed)

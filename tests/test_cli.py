"""End-to-end CLI tests, from CSV ingestion to the portfolio page."""

from bookgauge.cli import main
from tests.compare import assert_same_rows
from tests.rows import (
    account,
    csv_records,
    make_posting,
    make_update,
    write_csv,
    write_rows,
)


def test_daily_workflow_end_to_end(spark, tmp_path, capsys):
    target_args = ["--schema", "working_day", "--location", str(tmp_path / "tables")]
    write_csv(
        tmp_path / "inbox" / "a.csv", csv_records([account(1), account(2, balance=-5)])
    )

    assert main(["check", *target_args]) == 2
    assert "does not exist" in capsys.readouterr().err
    assert main(["run", str(tmp_path / "inbox"), *target_args]) == 0
    assert spark.table("working_day.quality_report").count() == 37
    assert main(["check", *target_args]) == 1
    assert "staging.balance accepted_range: 1" in capsys.readouterr().err

    assert main(["build", "--gated", *target_args]) == 1
    assert main(["quarantine", *target_args]) == 0
    assert (
        main(
            ["build", "--gated", "--source", "working_day.accepted_rows", *target_args]
        )
        == 0
    )
    assert main(["page", "--risk", "Low", *target_args]) == 0
    assert "holds 1 accounts with a combined balance of $10." in capsys.readouterr().out

    large_posting = make_posting(9, 101, "2025-01-01", amount=11)
    write_rows(tmp_path / "feed" / "a.parquet", "account_postings", [large_posting])
    assert (
        main(["follow", "threshold_alerts", str(tmp_path / "feed"), *target_args]) == 0
    )
    assert_same_rows(
        spark.table("working_day.threshold_alerts").select("excess"), [(1,)]
    )

    write_rows(
        tmp_path / "updates.parquet",
        "account_updates",
        [make_update(1, 7, "2025-01-01")],
    )
    assert main(["merge", str(tmp_path / "updates.parquet"), *target_args]) == 0
    assert_same_rows(
        spark.table("working_day.accounts").select("account_id"), [(7,), (101,)]
    )


def test_load_append_and_watch_ingest_csv_files(spark, tmp_path):
    target_args = ["--schema", "intake", "--location", str(tmp_path / "tables")]
    write_csv(tmp_path / "first" / "a.csv", csv_records([account(1)]), "\r\n")
    write_csv(tmp_path / "later" / "b.csv", csv_records([account(2)]))
    assert main(["load", str(tmp_path / "first"), "--crlf", *target_args]) == 0
    assert main(["build", "--layers", "staging", *target_args]) == 0
    assert main(["append", str(tmp_path / "later"), *target_args]) == 0
    assert main(["build", "--layers", "core", *target_args]) == 0
    assert_same_rows(
        spark.table("intake.dim_account").select("account_id"), [(101,), (102,)]
    )
    assert main(["watch", str(tmp_path / "later"), *target_args]) == 0
    assert_same_rows(
        spark.table("intake.live_staging").select("file_name"), [("b.csv",)]
    )


def test_views_read_from_most_recently_registered_source(spark, tmp_path, capsys):
    target_args = ["--schema", "published", "--location", str(tmp_path / "tables")]
    for region in ("North", "South"):
        write_rows(
            tmp_path / region / "a.parquet",
            "account_extract",
            [account(1, region=region)],
        )
        assert (
            main(["views", "--source-path", str(tmp_path / region), *target_args]) == 0
        )
        assert main(["sql", "SELECT region FROM account_metrics", *target_args]) == 0
        assert region in capsys.readouterr().out
    assert (
        main(
            [
                "sql",
                "SELECT * FROM range(99)",
                "--output",
                str(tmp_path / "out"),
                *target_args,
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 99


def test_lists_queries_and_writes_query_output_to_parquet(
    spark, sample_dir, tmp_path, capsys
):
    assert main(["list"]) == 0
    assert (
        "balance_deciles: The whole book in ten equal groups" in capsys.readouterr().out
    )
    assert (
        main(
            ["query", "balance_deciles", sample_dir, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10

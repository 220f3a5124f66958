"""End-to-end CLI tests, from feed ingestion to query results."""

import json

import pytest

from marketloom import cli
from marketloom.sources.published import Release
from marketloom.streaming.quotes import read_live_table
from tests.builders import day


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a helper that runs a command on the shared session, checks its exit status and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args, status=0):
        assert cli.main([*map(str, args), "--as-of", "2024-12-31"]) == status
        return capsys.readouterr().out

    return run_command


def test_loads_and_queries_warehouse(run, odd_dir, tmp_path):
    warehouse_args = ["--warehouse", tmp_path / "warehouse"]
    run("etl", "--data", odd_dir, *warehouse_args, "--core-only")
    run("events", "--data", odd_dir, *warehouse_args)
    run("compact", *warehouse_args)
    changes = run("restate", "--data", odd_dir, *warehouse_args, "--core-only")
    assert "old_amount" in changes and "daily_prices" not in changes
    inventory = run("inventory", *warehouse_args)
    assert "2024-12-30" in inventory and "2030-01-01" in inventory
    assert "Gold Futures" in run(
        "sql",
        *warehouse_args,
        "SELECT name FROM assets WHERE symbol = :s",
        "--set",
        "s",
        "GC=F",
    )
    assert "avg_gold_price" in run(
        "sql", *warehouse_args, "--gold-only", "CALL sp_macro_regime_analysis(2.0)"
    )
    assert "SI=F" in run(
        "call",
        *warehouse_args,
        "--symbol",
        "SI=F",
        "sp_gold_return_period",
        "2020-01-01",
        "2020-12-31",
    )
    assert "gain_pct" in run(
        "ask", *warehouse_args, "In which 3 crises did gold rise most?"
    )
    run("brief", *warehouse_args, "--out", tmp_path)
    assert (tmp_path / "outbox" / "as_of=2024-12-31").is_dir()


def test_transform_reports_missing_columns_before_writing(
    spark, run, odd_dir, tmp_path, caplog
):
    panels_df = spark.read.parquet(f"{odd_dir}/desk_panels.parquet").drop(
        "fed_rate", "gold_price", "ppi"
    )
    panels_df.write.parquet(f"{tmp_path}/data/desk_panels.parquet")
    panels_df.write.partitionBy("desk_id").csv(f"{tmp_path}/landing", header=True)
    run(
        "job",
        "transform_panels",
        "--data",
        tmp_path / "data",
        "--out",
        tmp_path / "out",
        status=1,
    )
    run(
        "transform",
        "--by-desk",
        "--landing",
        tmp_path / "landing",
        "--out",
        tmp_path / "out",
        status=1,
    )
    assert caplog.text.count("lacks required columns: gold_price, fed_rate.") == 2
    assert not (tmp_path / "out").exists()


def test_transform_requires_by_desk_for_multiple_desks_and_logs_malformed_cells(
    run, tmp_path, caplog
):
    for desk_id in (1, 2):
        partition_dir = tmp_path / "landing" / f"desk_id={desk_id}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "panel.csv").write_text(
            "Date,fed_rate,wti_oil,copper_price,gold_price\n2000-01-03,1,2,3,n/a"
        )
    command = [
        "transform",
        "--landing",
        tmp_path / "landing",
        "--out",
        tmp_path / "out",
    ]
    run(*command, status=1)
    assert "2 desks. Pass --by-desk" in caplog.text
    run(*command, "--by-desk")
    assert "2 unreadable cells of gold_price" in caplog.text


def test_streams_feed_files_from_landing_dir(spark, run, odd_dir, tmp_path):
    spark.read.parquet(f"{odd_dir}/quote_feed.parquet").write.parquet(
        f"{tmp_path}/landing"
    )
    run(
        "stream-quotes",
        "latest_figures",
        "--data",
        odd_dir,
        "--landing",
        tmp_path / "landing",
        "--out",
        tmp_path / "live",
    )
    assert (
        read_live_table(Release(spark, f"{tmp_path}/live"), "latest_figures")
        .filter("symbol = 'GC=F'")
        .count()
        == 1
    )


def test_job_saves_full_result(spark, run, odd_dir, tmp_path):
    run("job", "constraint_audit", "--data", odd_dir, "--save", tmp_path, "--show", 1)
    assert spark.read.parquet(f"{tmp_path}/result").count() == 14


def test_job_parses_and_validates_typed_parameters(run, odd_dir, caplog):
    assert "Fed < 3.2500%" in run(
        "job",
        "macro_regime_analysis",
        "--data",
        odd_dir,
        "--set",
        "fed_threshold",
        "3.25",
    )
    run("job", "margin_bands", "--data", odd_dir, "--set", "width", "wide", status=1)
    run("job", "margin_bands", "--data", odd_dir, "--set", "height", "1", status=1)
    assert (
        "'wide' is not a valid Decimal" in caplog.text
        and "It has: width, break_even" in caplog.text
    )


def test_failures_exit_with_status_one_and_log_error(run, odd_dir, tmp_path, caplog):
    run("etl", "--data", tmp_path / "nowhere", "--warehouse", tmp_path, status=1)
    run("call", "--data", odd_dir, "sp_nothing", status=1)
    assert "PATH_NOT_FOUND" in caplog.text and "no routine 'sp_nothing'" in caplog.text

"""Test the physical plan properties that determine whether a job scales to 1000x the data."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from marketloom.analytics.prices import period_stats
from marketloom.operators.skew import aggregate_for_skew_join
from marketloom.plans import (
    analyses,
    audits,
    collection,
    panels,
    serving,
    read_warehouse_tables,
)
from marketloom.plans.catalog import JOBS
from marketloom.warehouse.brief import get_latest_prices
from marketloom.warehouse.routines import answer_period_requests, margin_history
from tests.builders import get_physical_plan

QUERIES = sorted(
    name
    for name, job in JOBS.items()
    if job.__module__ in {m.__name__ for m in (analyses, audits, serving)}
)
SLOW_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)
# Tables joined on these keys are safe to broadcast: they have one row per date, or per symbol in a small fixed set.
BOUNDED_KEYS = {"price_date", "record_date", "quote_date", "month", "month_start"}


@pytest.fixture
def session(spark):
    """Return an isolated session that prints plans without truncating metadata."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return new_session


@pytest.mark.parametrize("name", QUERIES)
def test_job_avoids_cross_joins_and_unbounded_broadcasts(session, odd_dir, name):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(JOBS[name](session, odd_dir))
    assert not SLOW_OPERATOR_PATTERN.search(plan)

    broadcast_keys = [
        key
        for key in re.findall(r"BroadcastHashJoin \[(\w+)", plan)
        if key not in BOUNDED_KEYS
    ]
    assert set(broadcast_keys) <= {"asset_id"}
    assert len(broadcast_keys) <= len(
        re.findall(r"PushedFilters: .*(EqualTo|In)\(symbol", plan)
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (panels.build_daily_prices, 0),
        (panels.build_macro_indicators, 1),
        (panels.build_etf_flows, 1),
        (panels.build_energy_mining, 1),
        (audits.panel_profile, 1),
        (collection.ingest_macro, 1),
        (analyses.rolling_price_stats, 2),
        (analyses.monthly_bars, 2),
        (analyses.top_events_by_gain, 2),
        (analyses.event_drawdowns, 2),
        (analyses.mining_signal_spells, 2),
        (analyses.macro_factor_ranking, 2),
        (analyses.asset_correlation_by_period, 2),
    ],
)
def test_windows_and_aggregates_share_shuffles(session, odd_dir, job, shuffles):
    assert (
        len(re.findall(r"\bExchange ", get_physical_plan(job(session, odd_dir))))
        == shuffles
    )


def test_duplicates_are_partially_aggregated_before_first_shuffle(session, odd_dir):
    below_first_shuffle = get_physical_plan(
        analyses.rolling_price_stats(session, odd_dir)
    ).rpartition("Exchange ")[2]
    assert below_first_shuffle.startswith("hashpartitioning(asset_id, price_date")
    assert "partial_max_by" in below_first_shuffle


def test_scan_pushes_down_date_filters_and_prunes_columns(session, odd_dir):
    resume_plan = get_physical_plan(collection.resume_collection(session, odd_dir))
    assert (
        "GreaterThanOrEqual(bar_time,2024-11-29)" in resume_plan
        and "GreaterThanOrEqual(obs_date,2024-10-20)" in resume_plan
    )
    assert "provider_note" not in resume_plan and "open_price" not in resume_plan
    yearly_plan = get_physical_plan(analyses.yearly_average_prices(session, odd_dir))
    assert yearly_plan.count(
        "GreaterThanOrEqual(price_date,2010-01-01)"
    ) == yearly_plan.count("daily_prices.parquet")


def test_quotes_are_parsed_once_and_filtered_before_shuffle(session, odd_dir):
    plan = get_physical_plan(analyses.etf_return_3m(session, odd_dir))
    assert plan.count("RLIKE") == 1
    assert plan.index("partial_max_by(close_price") < plan.index("LeftSemi")


def test_top_n_limit_is_applied_before_shuffle(session, odd_dir):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_physical_plan(analyses.daily_top_movers(session, odd_dir)),
    )


def test_latest_prices_limits_history_to_two_dates_before_shuffle(session, odd_dir):
    _, *subplans = re.split(
        r"\bExchange ",
        get_physical_plan(get_latest_prices(read_warehouse_tables(session, odd_dir))),
    )
    assert len(subplans) == 1 and re.search(
        r"WindowGroupLimit .* 2, Partial", subplans[0]
    )


@pytest.fixture
def crowded_session(session):
    """Return a session with auto-broadcast disabled and an AQE skewed-partition threshold of a few kilobytes."""
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set("spark.sql.shuffle.partitions", 64)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
    return session


def get_executed_plan(df):
    df.toArrow()
    return get_physical_plan(df)


def test_skewed_symbol_in_period_requests_triggers_skew_join(crowded_session, odd_dir):
    requests_df = crowded_session.range(150_000).selectExpr(
        "id AS request_id",
        "if(id % 3 = 0, 'GC=F', string(id)) AS symbol",
        "date_add(DATE '2000-01-01', int(id % 9000)) AS period_start",
        "date_add(period_start, 30) AS period_end",
    )
    for query_fn in (answer_period_requests, period_stats):
        assert "skew=true" in get_executed_plan(
            query_fn(read_warehouse_tables(crowded_session, odd_dir), requests_df)
        )


def test_closes_are_deduplicated_and_partitioned_by_block_once_for_all_periods(
    crowded_session, odd_dir
):
    plan = get_physical_plan(analyses.period_price_stats(crowded_session, odd_dir))
    assert plan.count("partial_max_by(close_price") == 1
    *_, block_keys, day_keys = re.findall(
        r"Exchange hashpartitioning\((.*)", plan.partition("partial_max_by")[0]
    )
    assert day_keys.startswith("asset_id, price_date") and block_keys.startswith(
        "_key, FLOOR("
    )


def test_aggregate_for_skew_join_lets_aqe_split_skewed_key(crowded_session):
    df = crowded_session.range(0, 150_000, 1, 8).selectExpr(
        "xxhash64(id) AS member", "if(id % 3 = 0, 0, id) AS key"
    )
    assert "skew=true" in get_executed_plan(
        df.join(aggregate_for_skew_join(df, "key", F.count("*")), "key")
    )
    assert "skew=true" not in get_executed_plan(
        df.join(df.groupBy("key").count(), "key")
    )

"""Tests for the warehouse SQL engine."""

from datetime import date

import pytest

from marketloom.plans import read_warehouse_tables
from marketloom.warehouse.sql import InvalidQueryError, WarehouseSqlEngine
from tests.builders import assert_rows


@pytest.fixture(scope="module")
def accesses(spark, odd_dir):
    return {
        gold_only: WarehouseSqlEngine(read_warehouse_tables(spark, odd_dir), gold_only)
        for gold_only in (False, True)
    }


@pytest.fixture
def access(accesses):
    return accesses[False]


@pytest.fixture
def gold(accesses):
    return accesses[True]


def test_bound_parameters_prevent_sql_injection(access):
    query = "SELECT count(*) FROM assets WHERE symbol = :symbol"
    assert_rows(access.run(query, {"symbol": "GC=F"}), [(1,)])
    assert_rows(access.run(query, {"symbol": "x' OR '1' = '1"}), [(0,)])


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ("SELECT * FROM assets WHERE (", "Syntax error"),
        ("SELECT * FROM nowhere", "nowhere"),
        ("SELECT colour FROM assets", "colour"),
        ("SELECT :unbound", "unbound"),
        ("DROP VIEW assets", "Syntax error"),
        ("WITH a AS (SELECT 1) INSERT INTO assets SELECT * FROM a", "Syntax error"),
        ("SELECT 1; DROP VIEW assets", "Syntax error"),
        ("CALL sp_nothing(1)", "no routine"),
        ("CALL sp_macro_regime_analysis()", "got 0 arguments"),
    ],
)
def test_invalid_query_is_rejected_before_execution(spark, access, text, reason):
    with pytest.raises(InvalidQueryError, match=reason):
        access.run(text)
    assert spark.catalog.tableExists("assets")


@pytest.mark.parametrize(
    ("text", "columns"),
    [
        ("FROM v_gold_dxy_fed", "price_date gold_price dxy_index fed_rate"),
        (
            "FROM v_gold_during_events",
            "event_name event_type region impact_on_gold event_start event_end price_date",
        ),
        (
            "FROM v_macro_predictors SELECT gold_return_1m, gold_up5pct_signal",
            "gold_return_1m gold_up5pct_signal",
        ),
        (
            "FROM v_energy_mining_crisis",
            "record_date wti_oil brent_oil copper_price mining_cost_index gold_mining_margin",
        ),
        (
            "CALL sp_gold_return_period('2020-01-01', '2020-12-31');",
            "period_start period_end gold_price_start",
        ),
        (
            "call sp_macro_regime_analysis(1 + 1.0)",
            "regime trading_days avg_gold_price min_gold_price max_gold_price",
        ),
        (
            "CALL sp_mining_margin_history(DATE '2020-01-01', :until)",
            "record_date wti_oil copper_price",
        ),
    ],
)
def test_gold_only_results_use_gold_specific_column_names(gold, text, columns):
    result = gold.run(text, {"until": date(2023, 12, 31)})
    assert " ".join(result.columns).startswith(columns)
    assert result.collect()


def test_gold_only_view_filters_to_gold_and_sorts_by_date(access, gold):
    expected = access.run(
        "SELECT * EXCEPT (symbol) FROM v_asset_correlation WHERE symbol = 'GC=F' ORDER BY price_date"
    )
    assert gold.run("SELECT * FROM v_asset_correlation").collect() == expected.collect()

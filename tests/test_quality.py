"""Test data quality audits on invalid rows, and approximate aggregates against exact results."""

import math
from collections import defaultdict
from itertools import pairwise

import pytest

from marketloom.analytics.prices import QUANTILES
from marketloom.etl.collect import filter_valid_quotes
from marketloom.plans import analyses, audits, read_warehouse_tables
from marketloom.quality import feeds
from marketloom.schemas import QUOTES
from marketloom.sources.folder import read_input
from tests.builders import (
    RUN_DATE,
    assert_same_rows,
    day,
    get_physical_plan,
    count_shuffled_rows,
)


def test_revision_summary_is_independent_of_chunk_size(spark, odd_dir):
    quotes_df = filter_valid_quotes(read_input(spark, odd_dir, "quote_feed"), RUN_DATE)
    for chunk_size in (1, 1000):
        assert_same_rows(
            feeds.summarise_revisions(quotes_df, chunk_size),
            feeds.summarise_revisions(quotes_df),
        )


def test_only_skewed_symbols_are_chunked_and_reshuffled(spark):
    def measure_shuffled_rows(symbol_expr, day_expr):
        columns = (
            symbol_expr,
            f"date_from_unix_date(int({day_expr}))",
            "double(id)",
            "id",
        )
        summary_df = feeds.summarise_revisions(
            spark.range(0, 10_000, 1, 2).selectExpr(*columns).toDF(*QUOTES.names), 1000
        )
        summary_df.collect()
        return count_shuffled_rows(summary_df)

    assert 10_000 <= measure_shuffled_rows("string(id % 10)", "id DIV 10") < 10_200
    # When all quotes share one symbol and date, they pass through three shuffles as ten chunks.
    assert measure_shuffled_rows("'A'", "0") == 3 * 10


def test_daily_closes_are_not_sorted_or_copied_per_quote(spark, odd_dir):
    (lambda_line,) = [
        line
        for line in get_physical_plan(
            audits.quote_revisions(spark, odd_dir)
        ).splitlines()
        if "lambda" in line
    ]
    assert "sort_array" not in lambda_line and "in_order.close_price" not in lambda_line


@pytest.mark.parametrize("folder", ["odd_dir", "large_dir"])
def test_approx_feed_counts_are_close_to_exact_counts(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    quotes_df = filter_valid_quotes(read_input(spark, data_dir, "quote_feed"), RUN_DATE)
    quotes_pdf = (
        quotes_df.selectExpr("symbol", "quote_date", "string(year(quote_date)) AS year")
        .toArrow()
        .to_pandas()
    )
    quotes_by_period = {"all": quotes_pdf, **dict(list(quotes_pdf.groupby("year")))}

    approx_counts = audits.approx_feed_census(spark, data_dir).collect()
    assert sorted(row.period for row in approx_counts) == sorted(quotes_by_period)
    for period, usable_rows, *estimates in approx_counts:
        period_pdf = quotes_by_period[period]
        assert usable_rows == len(period_pdf)
        assert estimates == pytest.approx(
            [period_pdf.symbol.nunique(), len(period_pdf.drop_duplicates())], rel=0.03
        )


@pytest.mark.parametrize("folder", ["odd_dir", "large_dir"])
def test_approx_return_quantiles_are_within_rank_error(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    tables = read_warehouse_tables(spark, data_dir)
    returns = defaultdict(list)
    categories = {
        row.asset_id: "unknown" if row.category is None else row.category
        for row in tables["assets"].collect()
    }
    for (asset_id, _, close), (next_asset_id, next_date, next_close) in pairwise(
        sorted(tables.closes.collect())
    ):
        if asset_id == next_asset_id and asset_id in categories:
            returns[categories[asset_id], next_date.year].append(
                (float(next_close) / float(close) - 1) * 100
            )

    approx_quantiles = analyses.approx_return_quantiles(spark, data_dir).collect()
    assert len(approx_quantiles) == len(returns)
    for row in approx_quantiles:
        exact = sorted(returns[row.category, row.price_year])
        assert row.return_count == len(exact)
        for name, quantile in QUANTILES.items():
            rank_range = slice(
                max(math.floor((quantile - 0.001) * len(exact)) - 1, 0),
                math.ceil((quantile + 0.001) * len(exact)) + 1,
            )
            assert row[name] in exact[rank_range]

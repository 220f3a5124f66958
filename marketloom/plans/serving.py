"""Jobs that serve the warehouse's views, routines, SQL queries and morning brief."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.calendars import join_by_date
from marketloom.plans import RUN_DATE, read_warehouse_tables, warehouse_from
from marketloom.session import new_work_folder
from marketloom.warehouse import brief, questions, routines, views
from marketloom.warehouse.sql import GOLD_COLUMN_ALIASES, WarehouseSqlEngine
from marketloom.warehouse.standing_questions import answer_standing_questions
from marketloom.warehouse.storage import TABLES

LOW_RATE_PRICES_BY_CATEGORY = """
    SELECT
        coalesce(category, 'unknown') AS category,
        year(price_date) AS price_year,
        count(DISTINCT symbol) AS asset_count,
        count(*) AS price_rows,
        CAST(try_divide(sum(close_price), count(close_price)) AS DECIMAL(15, 2)) AS avg_close,
        CAST(try_divide(sum(real_rate_calc), count(real_rate_calc)) AS DECIMAL(8, 4)) AS avg_real_rate
    FROM v_gold_dxy_fed JOIN assets USING (symbol)
    WHERE fed_rate < :max_rate
    GROUP BY 1, 2
"""


def gold_dollar_and_rates_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each asset's daily close to that day's dollar index, rates and inflation."""
    return views.prices_with_dollar_and_rates(read_warehouse_tables(spark, data_dir))


def prices_during_events_view(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """List each asset's daily prices during every market event, joined to the equity index."""
    return views.prices_during_events(read_warehouse_tables(spark, data_dir, as_of))


def macro_predictors_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join eight macro factors to each asset's price, trailing one-month return and surge flag."""
    return views.macro_predictors(read_warehouse_tables(spark, data_dir))


def peer_prices_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each asset's daily close to silver and the dollar, equity and volatility indexes."""
    return views.prices_with_peers(read_warehouse_tables(spark, data_dir))


def margins_with_events_view(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each precious metal's daily mining costs and margin, tagged with the events active on that day."""
    return views.margins_with_events(read_warehouse_tables(spark, data_dir, as_of))


def period_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return for each requested period from the first and last prices within its bounds."""
    tables = read_warehouse_tables(spark, data_dir)
    return routines.answer_period_requests(tables, tables["period_requests"])


def asset_period_returns(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2020, 1, 1),
    end: date = date(2020, 12, 31),
) -> DataFrame:
    """Compute each asset's return over a single period using the period-return routine."""
    return routines.period_returns(
        read_warehouse_tables(spark, data_dir), [(start, end)]
    )


def macro_regime_analysis(
    spark: SparkSession, data_dir: str, fed_threshold: float = 2.0
) -> DataFrame:
    """Compare each asset's price, inflation and real rate between low and high policy rate regimes."""
    return routines.regime_analysis(
        read_warehouse_tables(spark, data_dir), [fed_threshold]
    ).drop("threshold")


def mining_margin_history(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2020, 1, 1),
    end: date = date(2023, 12, 31),
) -> DataFrame:
    """Return each precious metal's mining margin over a date range, with a trailing 30-row mean."""
    return routines.margin_history(
        read_warehouse_tables(spark, data_dir), [(start, end)]
    ).drop("period_start", "period_end")


def serve_stored_mining(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2020, 1, 1),
    end: date = date(2023, 12, 31),
    as_of: date = RUN_DATE,
    out_dir: str = "",
) -> DataFrame:
    """Persist only the six tables, then serve gold's mining view and margin history from the stored margins."""
    stored_tables = warehouse_from(spark, data_dir, out_dir, *TABLES).tables(as_of)
    engine = WarehouseSqlEngine(replace(stored_tables, stored_margins=True))
    view = engine.run("SELECT 'view' AS served_by, * FROM v_energy_mining_crisis")
    history = engine.run(
        "CALL sp_mining_margin_history(:first, :last)", {"first": start, "last": end}
    )
    history = join_by_date(
        history,
        engine.run("SELECT record_date, brent_oil FROM energy_mining"),
        "record_date",
    )
    combined = view.unionByName(
        history.withColumn("served_by", F.lit("procedure")), allowMissingColumns=True
    )
    return combined.drop("symbol").withColumnsRenamed(GOLD_COLUMN_ALIASES)


def call_routine(
    spark: SparkSession,
    data_dir: str,
    name: str = "sp_macro_regime_analysis",
    calls: Sequence[Sequence[object]] = ((1.0,), (2.0,), (3.0,), (4.0,), (5.0,)),
) -> DataFrame:
    """Call a routine by name; by default, run the regime analysis for five policy rate thresholds."""
    return routines.call_routine_batch(
        read_warehouse_tables(spark, data_dir), name, calls
    )


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    text: str = LOW_RATE_PRICES_BY_CATEGORY,
    parameters: Mapping[str, object] | None = None,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Validate and run SQL; by default, summarise prices per category and year when the policy rate was below 2%."""
    return WarehouseSqlEngine(read_warehouse_tables(spark, data_dir, as_of)).run(
        text, parameters or {"max_rate": 2.0}
    )


def answer_text_question(
    spark: SparkSession,
    data_dir: str,
    question: str = "In which 3 crises did each asset rise the most?",
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Answer a natural-language question by generating, validating and running a SQL query."""
    return questions.answer(
        WarehouseSqlEngine(read_warehouse_tables(spark, data_dir, as_of)), question
    )


def answer_problem_statements(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Answer four predefined research questions about gold, plus one on its latest price, using text-to-SQL."""
    return answer_standing_questions(
        WarehouseSqlEngine(read_warehouse_tables(spark, data_dir, as_of))
    )


def morning_brief(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, out_dir: str = ""
) -> DataFrame:
    """Save each asset's latest close and change, the latest macro and mining metrics, and active events."""
    return brief.save_brief(
        read_warehouse_tables(spark, data_dir, as_of),
        out_dir or new_work_folder(spark, "brief"),
    )


def morning_brief_text(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, out_dir: str = ""
) -> DataFrame:
    """Render each asset's brief as an HTML message, and write it to a folder for downstream delivery."""
    metrics = brief.compute_brief_metrics(read_warehouse_tables(spark, data_dir, as_of))
    return brief.save_messages(
        metrics, as_of, out_dir or new_work_folder(spark, "brief")
    )

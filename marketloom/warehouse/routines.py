"""The three parameterised routines, and helpers to call them by name.

Each routine takes a batch of arguments, so any number of calls needs only one pass over the prices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketloom.analytics.mining import metal_margins
from marketloom.functions.numeric import exact_pct_change, round_to_type
from marketloom.functions.parsing import date_literal
from marketloom.functions.statistics import exact_mean, mean_from_sum
from marketloom.functions.windows import series_window, trailing_window
from marketloom.operators.asof import asof_lookup
from marketloom.operators.calendars import DateRange, join_by_date
from marketloom.schemas import LEVEL, MONEY, RATE, SPREAD
from marketloom.series import BASE_YEAR
from marketloom.warehouse.tables import WarehouseTables

MARGIN_MEAN_ROWS = 30

Period = tuple[date, date]


class RoutineError(ValueError):
    """Raised when a routine name is unknown or its arguments are invalid."""


def answer_period_requests(tables: WarehouseTables, requests: DataFrame) -> DataFrame:
    """Return each request's first price on or after its start, last price on or before its end, and the change.

    The two as-of lookups are independent and unbounded, so a period with no prices uses prices from outside it.
    Each distinct request produces one row, with nulls where nothing matches.
    """
    asset_requests = requests.distinct().join(tables.symbols, "symbol", "left")
    lookup_keys = asset_requests.select(
        "asset_id", F.explode(F.array("period_start", "period_end")).alias("price_date")
    )
    asof_prices = asof_lookup(
        lookup_keys, tables.prices, "asset_id", "price_date", "close_price"
    )

    request_bounds = asset_requests.withColumn(
        "price_date", F.explode(F.array("period_start", "period_end"))
    )
    price_date = F.col("price_date")
    period_prices = (
        request_bounds.join(asof_prices, ["asset_id", "price_date"], "left")
        .groupBy("request_id", "symbol", "period_start", "period_end")
        .agg(
            F.max(
                F.when(price_date == F.col("period_start"), F.col("value_after"))
            ).alias("price_start"),
            F.max(
                F.when(price_date == F.col("period_end"), F.col("value_before"))
            ).alias("price_end"),
        )
    )
    return _add_return_columns(period_prices)


def period_returns(tables: WarehouseTables, periods: Sequence[Period]) -> DataFrame:
    """Compute the same returns as ``answer_period_requests`` for every asset over a small number of periods."""
    price_date = F.col("price_date")
    prices = (
        _explode_periods(tables.prices, periods)
        .groupBy("asset_id", "period_start", "period_end")
        .agg(
            F.min_by(
                "close_price", F.when(price_date >= F.col("period_start"), price_date)
            ).alias("price_start"),
            F.max_by(
                "close_price", F.when(price_date <= F.col("period_end"), price_date)
            ).alias("price_end"),
        )
    )
    period_prices = _explode_periods(tables.symbols, periods).join(
        prices, ["asset_id", "period_start", "period_end"], "left"
    )
    return _add_return_columns(
        period_prices.select(
            "symbol", "period_start", "period_end", "price_start", "price_end"
        )
    )


def regime_analysis(
    tables: WarehouseTables, thresholds: Sequence[Decimal | float]
) -> DataFrame:
    """Summarise each asset's price, inflation and real rate on either side of each policy rate threshold.

    The thresholds bucket the rates into bands. Daily rows are pre-aggregated by band, so only those partial
    aggregates are exploded per threshold.
    """
    threshold_array = F.array_distinct(
        F.array(*[F.lit(value).cast(RATE) for value in thresholds])
    )
    band = F.size(
        F.filter(threshold_array, lambda threshold: threshold <= F.col("fed_rate"))
    )
    macro = tables.macro_by_price_date.dropna(subset="fed_rate").withColumn(
        "band", band
    )
    mean_cols = ("close_price", "inflation_yoy", "real_rate_calc")

    def mean_from_partials(name: str, result_type: DecimalType) -> Column:
        return mean_from_sum(F.sum(f"{name}_sum"), F.sum(f"{name}_count"), result_type)

    summaries = (
        join_by_date(tables.prices, macro, "price_date")
        .groupBy("asset_id", "band")
        .agg(
            F.count("*").alias("days"),
            F.min("fed_rate").alias("fed_rate"),
            F.min("close_price").alias("low"),
            F.max("close_price").alias("high"),
            *[F.sum(name).alias(f"{name}_sum") for name in mean_cols],
            *[F.count(name).alias(f"{name}_count") for name in mean_cols],
        )
        .withColumn("threshold", F.explode(threshold_array))
        .groupBy("asset_id", "threshold", F.expr("fed_rate < threshold AS below"))
        .agg(
            F.sum("days").alias("trading_days"),
            mean_from_partials("close_price", MONEY).alias("avg_price"),
            round_to_type(F.min("low"), MONEY).alias("min_price"),
            round_to_type(F.max("high"), MONEY).alias("max_price"),
            mean_from_partials("inflation_yoy", SPREAD).alias("avg_inflation_yoy"),
            mean_from_partials("real_rate_calc", SPREAD).alias("avg_real_rate"),
        )
    )
    regime = F.expr("concat(if(below, 'Fed < ', 'Fed >= '), threshold, '%') AS regime")
    return summaries.join(tables.symbols, "asset_id").select(
        "threshold", "symbol", regime, *summaries.columns[3:]
    )


def margin_history(tables: WarehouseTables, periods: Sequence[Period]) -> DataFrame:
    """Return each metal's margins within each period, with a 30-row moving average that resets for each period."""
    window = trailing_window(
        series_window(["symbol", "period_start", "period_end"], "record_date"),
        MARGIN_MEAN_ROWS,
    )
    base_period = DateRange(date(BASE_YEAR, 1, 1), date(BASE_YEAR, 12, 31))
    overall_range = DateRange(
        min(start for start, _ in periods), max(end for _, end in periods)
    )
    margins = metal_margins(tables.within(base_period, overall_range))
    period_margins = _explode_periods(margins, periods).filter(
        "record_date BETWEEN period_start AND period_end"
    )
    return period_margins.select(
        "period_start",
        "period_end",
        "symbol",
        "record_date",
        "wti_oil",
        "copper_price",
        "mining_cost_index",
        "mining_margin",
        "mining_bull_signal",
        "close_price",
        exact_mean("mining_margin", LEVEL, over=window).alias("margin_30d_avg"),
    )


def _explode_periods(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    period_structs = [
        F.struct(
            date_literal(start).alias("period_start"),
            date_literal(end).alias("period_end"),
        )
        for start, end in dict.fromkeys(periods)
    ]
    return df.select("*", F.inline(F.array(*period_structs)))


def _add_return_columns(period_prices: DataFrame) -> DataFrame:
    return period_prices.withColumns(
        {
            "absolute_return": round_to_type(
                F.col("price_end") - F.col("price_start"), DecimalType(16, 4)
            ),
            "return_pct": exact_pct_change("price_end", "price_start"),
        }
    )


def _parse_date(value: object) -> date:
    try:
        return date.fromisoformat(str(value))
    except ValueError:
        raise ValueError("is not a date written YYYY-MM-DD") from None


def _parse_rate(value: object) -> Decimal:
    try:
        rate = Decimal(str(value)).quantize(
            Decimal(1).scaleb(-RATE.scale), ROUND_HALF_UP
        )
        if abs(rate) < 100:
            return rate
    except InvalidOperation:
        pass
    raise ValueError("is not a rate between -100 and 100")


@dataclass(frozen=True)
class Routine:
    """A routine definition: a parser for each parameter, and a function that runs a batch of calls.

    ``call_columns`` are result columns used only to identify which call in a batch a row belongs to.
    """

    parameters: Mapping[str, Callable[[object], object]]
    run: Callable[[WarehouseTables, Sequence[tuple]], DataFrame]
    call_columns: tuple[str, ...] = ()


PERIOD_PARAMETERS = {"start_date": _parse_date, "end_date": _parse_date}
ROUTINES = {
    "sp_gold_return_period": Routine(PERIOD_PARAMETERS, period_returns),
    "sp_macro_regime_analysis": Routine(
        {"fed_threshold": _parse_rate},
        lambda tables, calls: regime_analysis(tables, [rate for (rate,) in calls]),
        call_columns=("threshold",),
    ),
    "sp_mining_margin_history": Routine(
        PERIOD_PARAMETERS, margin_history, call_columns=("period_start", "period_end")
    ),
}


def call_routine(tables: WarehouseTables, name: str, *arguments: object) -> DataFrame:
    """Call a routine by name. Arguments may be typed values or their string representations."""
    return call_routine_batch(tables, name, [arguments]).drop(
        *ROUTINES[name].call_columns
    )


def call_routine_batch(
    tables: WarehouseTables, name: str, calls: Sequence[Sequence[object]]
) -> DataFrame:
    """Run several calls to a routine in one pass and return the combined results. Each row includes its arguments."""
    if name not in ROUTINES:
        raise RoutineError(
            f"There is no routine {name!r}. Choose from {', '.join(ROUTINES)}."
        )
    if not calls:
        raise RoutineError(f"No arguments were given for {name}.")
    return ROUTINES[name].run(
        tables, [_checked(name, arguments) for arguments in calls]
    )


def _checked(name: str, arguments: Sequence[object]) -> tuple:
    parameters = ROUTINES[name].parameters
    if len(arguments) != len(parameters):
        raise RoutineError(
            f"{name} takes ({', '.join(parameters)}), but got {len(arguments)} arguments."
        )
    parsed_args = []
    for (parameter, parse), value in zip(parameters.items(), arguments, strict=True):
        try:
            parsed_args.append(parse(value))
        except ValueError as error:
            raise RoutineError(f"{name}: {parameter} = {value!r} {error}.") from None
    return tuple(parsed_args)

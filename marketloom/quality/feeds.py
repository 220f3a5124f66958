"""Data quality checks for provider feeds: coverage, revisions, outliers and reconciliation with the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.etl.collect import QUOTE_KEY
from marketloom.functions.bitsets import count_distinct_in_word, word_index
from marketloom.functions.numeric import is_finite
from marketloom.functions.windows import series_window
from marketloom.operators.rolling import with_rolling_median
from marketloom.schemas import QUOTES
from marketloom.series import MACRO_LEAD_DAYS, MONTH_ROWS
from marketloom.session import checkpoint_to_storage
from marketloom.warehouse.tables import PRICE_KEY, resolve_asset_ids

# Closes are stored with four decimal places, so this is the maximum rounding error.
ROUNDING_TOLERANCE = 0.00005
DELIVERIES_PER_CHUNK = 2**20
# Affects performance only. Any symbol outside the top 10,000 accounts for less than 0.01% of the feed.
MAX_HOT_SYMBOLS = 10_000
# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def check_symbol_coverage(deliveries: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return date coverage and status (missing, unlisted, current or behind) for each listed or quoted symbol."""
    epoch_day = F.unix_date("quote_date")
    bucket_stats = deliveries.groupBy("symbol", word_index(epoch_day)).agg(
        count_distinct_in_word(epoch_day).alias("days"),
        F.min("quote_date").alias("first"),
        F.max("quote_date").alias("last"),
    )
    date_ranges = bucket_stats.groupBy("symbol").agg(
        F.sum("days"), F.min("first"), F.max("last")
    )
    quoted_symbols = checkpoint_to_storage(
        date_ranges.toDF("symbol", "quote_days", "first_date", "last_date")
    )
    listed_symbols = (
        watchlist.filter("symbol != ''")
        .select("symbol", F.lit(True).alias("listed"))
        .distinct()
    )
    status = (
        F.when(F.isnull("last_date"), "missing")
        .when(F.isnull("listed"), "unlisted")
        .when(F.col("days_behind") == 0, "current")
        .otherwise("behind")
    )
    return (
        quoted_symbols.join(listed_symbols, "symbol", "full")
        .fillna(0, "quote_days")
        .withColumn(
            "days_behind",
            F.datediff(quoted_symbols.agg(F.max("last_date")).scalar(), "last_date"),
        )
        .withColumn("status", status)
        .drop("listed")
    )


def summarise_revisions(
    deliveries: DataFrame, chunk_size: int = DELIVERIES_PER_CHUNK
) -> DataFrame:
    """Summarise how often and by how much the provider revised each symbol's closes after first delivery.

    Deliveries per day are unbounded, so hot symbols are split into chunks by ``quote_id`` range and sorted within
    each chunk. Counting changes across chunk boundaries then needs only each chunk's first and last close. Other
    symbols are not chunked, and their days are aggregated by symbol before the second shuffle.
    """
    hot_symbols = _find_hot_symbols(deliveries, chunk_size)
    is_hot = F.col("symbol").isin(hot_symbols)
    chunks = (
        deliveries.groupBy(
            *QUOTE_KEY,
            F.when(is_hot, F.expr(f"quote_id DIV {chunk_size}")).alias("stretch"),
        )
        .agg(
            F.sort_array(F.collect_set(F.struct("quote_id", "close_price"))).alias(
                "in_order"
            )
        )
        .selectExpr(
            *QUOTE_KEY,
            "stretch",
            "size(in_order) AS deliveries",
            "size(filter(in_order, (one, i) -> one.close_price != get(in_order, i - 1).close_price)) AS changes",
            "get(filter(in_order, one -> one.quote_id IS NOT NULL), 0).close_price AS first_close",
            "element_at(in_order, -1).close_price AS last_close",
        )
    )
    # Partial aggregates: one row per date and chunk for hot symbols, and one row per symbol for the rest.
    partial_aggs = chunks.groupBy(
        "symbol", F.when(is_hot, F.col("quote_date")).alias("cut_date"), "stretch"
    ).agg(
        *(F.sum(name).alias(name) for name in ("deliveries", "changes")),
        *(F.max(name).alias(name) for name in ("first_close", "last_close")),
        *(
            agg_expr.alias(name)
            for name, agg_expr in _daily_aggregates("quote_date").items()
        ),
    )
    symbol_stats = _merge_chunks(partial_aggs, is_hot) if hot_symbols else partial_aggs
    return symbol_stats.select(
        "symbol",
        "deliveries",
        "quote_days",
        "changes",
        "revised_days",
        "max_revision",
        "last_revised_date",
    )


def detect_spikes(
    quotes: DataFrame,
    factor: float = 10,
    window_size: int = MONTH_ROWS,
    min_rows: int = 5,
) -> DataFrame:
    """Return closes that differ by more than ``factor`` from their symbol's rolling median over ``window_size`` rows.

    A close in the wrong unit is still a valid number, so no other check keeps it out of the warehouse. Until a
    symbol has ``min_rows`` closes, each is compared with the median of the other closes in its first
    ``window_size`` rows instead. If the median is zero, any non-zero close is a spike with a null ``ratio``.
    Only symbols with a single close are skipped.
    """
    medians = with_rolling_median(
        quotes, "close_price", ["symbol"], "quote_date", window_size, min_rows
    )
    row_number = F.row_number().over(series_window(["symbol"], "quote_date"))
    first_window = quotes.withColumn("number", row_number).filter(
        F.col("number") <= window_size
    )
    warmup_medians = (
        first_window.filter(F.col("number") < min_rows)
        .join(
            first_window.selectExpr(
                "symbol", "number AS other", "close_price AS other_close"
            ),
            "symbol",
        )
        .filter("other != number")
        .groupBy(QUOTES.names)
        .agg(F.median("other_close").alias("usual_close"))
    )
    with_baseline = warmup_medians.union(
        medians.select(*QUOTES.names, "rolling_median")
    )
    is_spike_from_zero = F.expr("usual_close = 0 AND close_price != 0")
    ratio = F.try_divide("close_price", "usual_close")
    return with_baseline.withColumn("ratio", ratio).filter(
        ~ratio.between(1 / factor, factor) | is_spike_from_zero
    )


def summarise_release_delays(macro_feed: DataFrame) -> DataFrame:
    """Summarise publication delays and revisions for each macro series.

    Incremental runs have a 40-day lookback, so they would miss the values counted in ``late_observations``.
    """
    observations = (
        macro_feed.filter(
            F.isnotnull("series_code")
            & F.isnotnull("obs_date")
            & is_finite("obs_value")
        )
        .groupBy("series_code", "obs_date")
        .agg(
            F.datediff(F.min("released_on"), "obs_date").alias("delay"),
            F.abs(
                F.max_by("obs_value", "obs_id") - F.min_by("obs_value", "obs_id")
            ).alias("revision"),
        )
    )
    return observations.groupBy("series_code").agg(
        F.count("*").alias("observations"),
        F.max("obs_date").alias("last_date"),
        F.avg("delay").alias("avg_delay_days"),
        F.max("delay").alias("max_delay_days"),
        F.count_if(F.col("delay") > MACRO_LEAD_DAYS).alias("late_observations"),
        F.count_if(F.col("revision") > 0).alias("revised_observations"),
        F.max("revision").alias("max_revision"),
    )


def reconcile(
    quotes: DataFrame, assets: DataFrame, daily_prices: DataFrame
) -> DataFrame:
    """Count, per asset, the days on which feed and warehouse prices match, differ or exist on only one side.

    A quote absent from the warehouse is ``missed`` if dated on or before the latest loaded date, else ``pending``.
    """
    feed_prices = resolve_asset_ids(quotes, assets).selectExpr(
        "asset_id", "quote_date AS price_date", "close_price AS quoted"
    )
    # A single aggregation over the union deduplicates the stored prices and replaces a full outer join.
    price_pairs = (
        daily_prices.unionByName(feed_prices, allowMissingColumns=True)
        .groupBy(*PRICE_KEY)
        .agg(
            F.max("price_id").alias("price_id"),
            F.max_by("close_price", "price_id").alias("stored"),
            F.max("quoted").alias("quoted"),
        )
    )
    status = (
        F.when(F.isnull("quoted"), "stored_only")
        .when(F.abs(F.col("stored") - F.col("quoted")) <= ROUNDING_TOLERANCE, "same")
        .when(F.isnotnull("price_id"), "differing")
        .when(
            F.col("price_date") <= daily_prices.agg(F.max("price_date")).scalar(),
            "missed",
        )
        .otherwise("pending")
    )
    statuses = ("same", "differing", "stored_only", "missed", "pending")
    problem_date = F.when(
        F.col("heading").isin("differing", "missed"), F.col("price_date")
    )
    counts = (
        price_pairs.withColumn("heading", status)
        .groupBy("asset_id")
        .agg(
            *[
                F.count_if(F.col("heading") == name).alias(f"{name}_days")
                for name in statuses
            ],
            F.min(problem_date).alias("first_problem_date"),
        )
    )
    return (
        assets.select("asset_id", "symbol")
        .join(counts, "asset_id", "left")
        .drop("asset_id")
        .fillna(0)
    )


def profile_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct symbol and symbol-day counts, per year and for ``all`` years.

    Each task shuffles only two small HyperLogLog sketches per year, and the overall row merges the yearly sketches.
    """
    symbol_day_hash = F.xxhash64("symbol", "quote_date")
    yearly_sketches = deliveries.groupBy(F.year("quote_date").alias("year")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(F.xxhash64("symbol"), SKETCH_BITS).alias("symbols"),
        F.hll_sketch_agg(symbol_day_hash, SKETCH_BITS).alias("symbol_days"),
    )
    # The placeholder row keeps the overall period in the result when the feed is empty.
    placeholder = deliveries.sparkSession.sql("SELECT 'all' AS period, 0L AS rows")
    return (
        yearly_sketches.withColumn(
            "period", F.expr("explode(array(string(year), 'all'))")
        )
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("rows").alias("usable_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols", True)).alias(
                "symbol_count"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("symbol_days", True)).alias(
                "symbol_days"
            ),
        )
    )


def _find_hot_symbols(deliveries: DataFrame, chunk_size: int) -> list[str]:
    """Return up to ``MAX_HOT_SYMBOLS`` symbols with more than ``chunk_size`` deliveries, most frequent first."""
    hot_counts = (
        deliveries.groupBy("symbol").count().filter(F.col("count") > chunk_size)
    )
    return [
        row.symbol
        for row in hot_counts.orderBy(F.desc("count"), "symbol")
        .limit(MAX_HOT_SYMBOLS)
        .collect()
    ]


def _merge_chunks(partial_aggs: DataFrame, is_hot: Column) -> DataFrame:
    """Return one row per symbol, merging hot symbols' chunks by day and passing other symbols through."""
    day_key = ("symbol", "cut_date")
    daily_aggs = _daily_aggregates("cut_date")
    changed_at_boundary = F.col("first_close") != F.lag("last_close").over(
        series_window(day_key, "stretch")
    )
    daily_stats = (
        partial_aggs.withColumn("changed_at_seam", changed_at_boundary)
        .groupBy(*day_key)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            (F.sum("changes") + F.count_if("changed_at_seam")).alias("changes"),
            F.min_by("first_close", "stretch").alias("first_close"),
            F.max_by("last_close", "stretch").alias("last_close"),
            *(F.max(name).alias(name) for name in daily_aggs),
        )
    )
    return daily_stats.groupBy("symbol").agg(
        *(F.sum(name).alias(name) for name in ("deliveries", "changes")),
        *(
            F.when(is_hot, agg_expr).otherwise(F.max(name)).alias(name)
            for name, agg_expr in daily_aggs.items()
        ),
    )


def _daily_aggregates(date_col: str) -> dict[str, Column]:
    """Return aggregate expressions for rows that each hold one day's ``first_close`` and ``last_close``."""
    revision = F.abs(F.col("last_close") - F.col("first_close"))
    return {
        "quote_days": F.count("*"),
        "revised_days": F.count_if(revision > 0),
        "max_revision": F.max(revision),
        "last_revised_date": F.max(F.when(revision > 0, F.col(date_col))),
    }

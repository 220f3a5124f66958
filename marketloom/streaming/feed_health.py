"""Monitor the live quote feed in daily windows based on fetch time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketloom.etl.collect import is_valid_quote, normalize_quote_feed
from marketloom.functions.bitsets import bit_mask, word_index
from marketloom.functions.parsing import to_utc_date
from marketloom.sources.published import Draft
from marketloom.streaming.runner import Sink

COUNT_COLUMNS = ("deliveries", "unusable", "late")


def monitor_feed(feed: DataFrame, sink: Sink, until: date = date.max) -> StreamingQuery:
    """Maintain ``feed_health``: counts of received rows and of distinct, unusable and late deliveries per UTC day.

    Windows never close, because a row may be redelivered at any time. To keep distinct counts exact, the
    ``seen_deliveries`` table stores quote IDs as bitmaps of 64-bit words. Each micro-batch is merged into the
    affected period partitions with a bitwise OR. Bars dated on or after ``until`` count as unusable.
    """

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        period = sink.period_of("fetch_day")
        affected_periods = sink.periods_in(batch_df, "fetch_day")
        draft.create("seen_deliveries", batch_df.schema)
        merged_bitmaps = _merge_bitmaps(
            draft.read("seen_deliveries", affected_periods).unionByName(batch_df)
        )
        draft.replace_periods("seen_deliveries", merged_bitmaps, period)

        updated_counts = _daily_counts(draft.read("seen_deliveries", affected_periods))
        draft.create("feed_health", updated_counts.schema)
        unchanged_counts = draft.read("feed_health").filter(
            ~period.cast("string").isin(affected_periods)
        )
        # The table has only one row per day, so write it as a single small file.
        draft.replace(
            "feed_health", unchanged_counts.unionByName(updated_counts).repartition(1)
        )

    return sink.start("feed_health", _delivery_bitmaps(feed, until), apply_batch)


def _delivery_bitmaps(feed: DataFrame, until: date) -> DataFrame:
    """Encode each row as a bitmap word with only the bit for its ``quote_id`` set."""
    df = normalize_quote_feed(feed).withColumn("fetch_day", to_utc_date("fetched_at"))
    df = df.withColumn(
        "delay", F.when(is_valid_quote(until), F.datediff("fetch_day", "quote_date"))
    )
    return df.withColumns(
        {"word": word_index("quote_id"), "deliveries": bit_mask("quote_id")}
    ).selectExpr(
        "fetch_day",
        "word",
        "1L AS received_rows",
        "deliveries",
        "if(delay IS NULL, deliveries, 0L) AS unusable",
        "if(delay > 0, deliveries, 0L) AS late",
        "greatest(delay, 0) AS max_delay_days",
    )


def _merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy("fetch_day", "word").agg(
        F.sum("received_rows").alias("received_rows"),
        *[F.bit_or(name).alias(name) for name in COUNT_COLUMNS],
        F.max("max_delay_days").alias("max_delay_days"),
    )


def _daily_counts(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy("fetch_day").agg(
        F.sum("received_rows").alias("received_rows"),
        *[F.sum(F.bit_count(name)).alias(name) for name in COUNT_COLUMNS],
        F.max("max_delay_days").alias("max_delay_days"),
    )

"""Streaming file sources, and a sink that applies each micro-batch exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketloom.schemas import QUOTE_FEED, STAGED_PRICES
from marketloom.sources.csv_files import CSV_OPTIONS
from marketloom.sources.published import Draft, publishing

PERIODS = ("day", "week", "month", "quarter", "year")


def quote_feed_stream(
    spark: SparkSession, landing_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the quote feed's Parquet files from ``landing_dir`` and its subdirectories."""
    options = {"recursiveFileLookup": True}
    if max_files_per_batch:
        options["maxFilesPerTrigger"] = max_files_per_batch
    return spark.readStream.schema(QUOTE_FEED).options(**options).parquet(landing_dir)


def staged_price_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream staged price files. Each micro-batch reads all pending files, so a staged batch is never split."""
    reader = spark.readStream.schema(STAGED_PRICES)
    return reader.options(**CSV_OPTIONS, recursiveFileLookup=True).csv(landing_dir)


@contextmanager
def state_partitions(spark: SparkSession, count: int | None = None) -> Iterator[None]:
    """Use ``count`` state store partitions (default: one per core) for streams first started in this block.

    Otherwise a stream permanently inherits the session's shuffle partition count. That count assumes adaptive query
    execution will coalesce partitions, but every state store commits its own files in every micro-batch.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, count or spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


@dataclass(frozen=True)
class Sink:
    """The output location and trigger interval of a stream's published tables.

    Without an ``interval``, such as ``"1 minute"``, the stream processes the available files and stops.
    The feed monitor partitions its state by ``period``, one of ``PERIODS``, and each micro-batch overwrites the
    affected partitions. Choose a shorter period for a higher-volume feed, and do not change it afterwards.
    """

    root: str
    interval: str | None = None
    period: str = "month"

    def __post_init__(self) -> None:
        if self.period not in PERIODS:
            raise ValueError(
                f"The period must be one of {', '.join(PERIODS)}, not {self.period!r}."
            )

    def period_of(self, date_col: str) -> Column:
        """Truncate a date column to the first day of its period."""
        return (
            F.col(date_col) if self.period == "day" else F.trunc(date_col, self.period)
        )

    def periods_in(self, df: DataFrame, date_col: str) -> list[str]:
        """Collect the distinct periods in ``df``. The date range bounds the size of the result."""
        return [
            str(period_start)
            for (period_start,) in df.select(self.period_of(date_col))
            .distinct()
            .collect()
        ]

    def start(
        self,
        name: str,
        stream: DataFrame,
        apply_batch: Callable[[Draft, DataFrame], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that atomically publishes each micro-batch's changes together with its batch id.

        On restart, Spark replays any batch that it had not committed. If that batch was already published, its id
        is on record and it is skipped; otherwise, none of its changes were ever visible to readers.
        """

        def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            # Read tables in the caller's session, since a stateful stream's session disables adaptive query execution.
            with publishing(stream.sparkSession, self.root) as draft:
                self._claim(draft, name)
                if batch_id > draft.note(f"last_batch/{name}", default=-1):
                    apply_batch(draft, batch_df)
                    draft.set_note(f"last_batch/{name}", batch_id)
                else:
                    # Force evaluation: stateful operators commit their state only if the batch is computed.
                    batch_df.write.format("noop").mode("append").save()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", f"{self.root}/_streams/{name}")
            .foreachBatch(apply_batch_once)
            .trigger(**trigger)
            .start()
        )

    def _claim(self, draft: Draft, name: str) -> None:
        """Register this query as the writer of the stream's tables.

        Raises if they were created with a different checkpoint or period, since rows would be lost or duplicated.
        """
        query_id = draft.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        writer = f"query {query_id}, by {self.period}"
        existing_writer = draft.note(f"writer/{name}", default=writer)
        if existing_writer != writer:
            raise ValueError(
                f"The tables in {self.root} belong to {existing_writer}, not to {writer}. Use a new folder."
            )
        draft.set_note(f"writer/{name}", writer)

"""Load staged price files into the warehouse as they land."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketloom.etl.load import (
    append_closes,
    asset_marks,
    declare_marks_current,
    is_after,
    prices_after,
    raise_marks,
)
from marketloom.etl.staged import PARSED_LINES, invalid, parse_lines, valid
from marketloom.functions.windows import series_window
from marketloom.schemas import BIGINT, DATE, INT, columns
from marketloom.session import checkpoint_to_storage, run_concurrently
from marketloom.sources.published import Draft, Release
from marketloom.streaming.runner import Sink
from marketloom.streaming.state import upsert_rows
from marketloom.warehouse.storage import Warehouse, table_state
from marketloom.warehouse.tables import PRICE_KEY, resolve_asset_ids

PRICE_ORIGINS = columns(asset_id=BIGINT, price_date=DATE, batch_no=INT)


def load_landed_prices(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each valid line dated after its asset's high-water mark.

    The high-water mark is the asset's latest stored date before the line's batch, so batches must arrive complete
    and in order. Invalid lines go to the ``quarantine`` table, and ``price_origins`` records the source batch of
    each appended price. The marks are published with each batch so that the next one does not scan stored prices.
    """
    if not warehouse.current().table_names:
        warehouse.create()

    def apply_batch(draft: Draft, parsed_lines: DataFrame) -> None:
        draft.create("quarantine", PARSED_LINES)
        draft.create("price_origins", PRICE_ORIGINS)
        results = run_concurrently(
            draft.spark,
            {
                "accepted": lambda: checkpoint_to_storage(
                    _filter_accepted_lines(valid(parsed_lines), draft)
                ),
                "quarantined": lambda: upsert_rows(
                    draft, "quarantine", invalid(parsed_lines)
                ),
            },
        )
        run_concurrently(
            draft.spark,
            {
                "prices": lambda: append_closes(draft, results["accepted"]),
                "origins": lambda: upsert_rows(
                    draft, "price_origins", results["accepted"]
                ),
                "marks": lambda: raise_marks(draft, results["accepted"]),
            },
        )
        declare_marks_current(draft)

    return Sink(warehouse.root, interval).start(
        "price_load", parse_lines(lines), apply_batch
    )


def streamed_prices(current_release: Release, earlier_release: Release) -> DataFrame:
    """Return the prices that the stream has appended since ``earlier_release``, with their batch numbers."""
    appended = prices_after(
        current_release, table_state(earlier_release, "daily_prices").last_id
    )
    return appended.join(current_release.read("price_origins"), list(PRICE_KEY)).select(
        *PRICE_KEY, "close_price", "batch_no"
    )


def _filter_accepted_lines(lines: DataFrame, draft: Draft) -> DataFrame:
    """Return the lines to append, as if the batches in this micro-batch were loaded sequentially.

    An asset's date is loaded only from the first batch that contains it, and only if no earlier batch has a later
    date for that asset.
    """
    first_batch_line = F.min(F.struct("batch_no", -F.col("line_id"), "close_price"))
    candidates = lines.groupBy("symbol", "price_date").agg(
        first_batch_line["batch_no"].alias("batch_no"),
        first_batch_line["close_price"].alias("close_price"),
    )
    earlier_batches_window = series_window(["asset_id"], "batch_no").rangeBetween(
        Window.unboundedPreceding, -1
    )
    return (
        resolve_asset_ids(candidates, draft.read("assets"))
        .withColumn("offered_until", F.max("price_date").over(earlier_batches_window))
        .join(asset_marks(draft), "asset_id", "left")
        .filter(is_after("price_date", F.greatest("stored_until", "offered_until")))
        .select(*PRICE_KEY, "close_price", "batch_no")
    )

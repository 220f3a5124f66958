"""Restate a loaded warehouse from the full feeds and log every changed value.

The daily run is append-only, so it never picks up late-arriving or revised values. These can affect many rows: a macro
reading is forward-filled, a quote affects a year of rolling medians, and a base-year quote affects every margin.
Instead of tracking those dependencies, a restatement recomputes the facts and diffs them against the stored tables.
"""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.etl.collect import get_latest_quotes, save_raw_panel
from marketloom.etl.daily_run import Feeds
from marketloom.etl.increments import fold
from marketloom.etl.load import rebuild_marks, register_listed, with_price_ids
from marketloom.etl.transform import quotes_to_staged_closes, build_panel_fact_tables
from marketloom.operators.latest import keep_highest, filter_by_keys
from marketloom.schemas import AMOUNT, BIGINT, DATE, TEXT, columns, conform_to_schema
from marketloom.series import PRICED_CATEGORIES
from marketloom.session import checkpoint_to_storage, run_concurrently, new_work_folder
from marketloom.sources.published import Draft, Release
from marketloom.warehouse.storage import (
    DATE_COLUMNS,
    FACT_TABLES,
    Warehouse,
    declare_prices_resolved,
    measures_of,
    prices_are_resolved,
)
from marketloom.warehouse.tables import PRICE_KEY

log = logging.getLogger(__name__)

CHANGE_LOG = columns(
    release_no=BIGINT,
    run_date=DATE,
    table_name=TEXT,
    symbol=TEXT,
    row_date=DATE,
    measure=TEXT,
    old_amount=AMOUNT,
    new_amount=AMOUNT,
    outcome=TEXT,
)


def restate(
    feeds: Feeds,
    warehouse: Warehouse,
    run_date: date,
    on_written: Callable[[str], None] = lambda table: None,
) -> DataFrame:
    """Update the four fact tables to match an initial load from ``feeds``, and return the changed cells.

    A cell's ``outcome`` is ``added``, ``changed`` or ``removed``; a null counts as an absent cell. The feeds are the
    source of truth, so a stored value that cannot be derived from them is removed, regardless of which load wrote it.
    Assets and unchanged prices keep their ids. The changed cells are appended to the ``change_log`` table, which is
    published together with the facts. If nothing differs, nothing is published. ``on_written`` is called with the name
    of each fact table as it completes.
    """
    spark = warehouse.spark
    raw_panel = save_raw_panel(
        feeds.quote_feed,
        feeds.macro_feed,
        run_date,
        new_work_folder(spark, "restatement"),
    )
    with warehouse.changing() as draft:
        register_listed(draft, feeds.watchlist)
        priced_assets = draft.read("assets").filter(
            F.col("category").isin(*PRICED_CATEGORIES)
        )
        quotes = filter_by_keys(
            get_latest_quotes(feeds.quote_feed, run_date), priced_assets, "symbol"
        )
        staging_tables = {
            "daily_prices": quotes_to_staged_closes(quotes),
            **build_panel_fact_tables(raw_panel),
        }

        def restate_table(table: str) -> DataFrame:
            diff_df = checkpoint_to_storage(
                diff_fact_table(draft, table, staging_tables[table])
            )
            _apply_diff(draft, table, diff_df)
            on_written(table)
            return _get_changed_cells(table, diff_df)

        tasks = {table: partial(restate_table, table) for table in FACT_TABLES}
        results = run_concurrently(
            spark,
            {
                **tasks,
                "house_panel": partial(_replace_panel_if_changed, draft, raw_panel),
            },
        )
        changes_df = reduce(DataFrame.unionByName, map(results.get, FACT_TABLES))
        release_no = draft.number + 1
        audit_cols = {"release_no": F.lit(release_no), "run_date": F.lit(run_date)}
        draft.create("change_log", CHANGE_LOG)
        log.info(
            "The restatement changes %d values",
            draft.append("change_log", changes_df.withColumns(audit_cols)),
        )
        fold(draft, "change_log")
    return (
        draft.read("change_log")
        .filter(F.col("release_no") == release_no)
        .drop(*audit_cols)
    )


def diff_fact_table(release: Release, table: str, staging_df: DataFrame) -> DataFrame:
    """Return the rows that differ between a fact table and its staging table.

    The ``old`` and ``new`` structs hold the measures, and are null when the row is missing on that side. The join key
    uses the symbol rather than the id because the deduplicated quotes are already partitioned by symbol. Whole rows
    are compared, so only the few that differ need to be unpivoted into cells.
    """
    stored_df = _read_current_rows(release, table)
    measures = measures_of(table)
    symbols = release.read("assets").select("asset_id", "symbol")
    has_asset_id = "asset_id" in stored_df.columns
    join_keys = (
        ("symbol", DATE_COLUMNS[table]) if has_asset_id else (DATE_COLUMNS[table],)
    )

    def pack_measures(df: DataFrame, name: str) -> DataFrame:
        return conform_to_schema(
            df, stored_df.select(measures).schema, join_keys
        ).select(*join_keys, F.struct(*measures).alias(name))

    old_df = pack_measures(
        stored_df.join(symbols, "asset_id") if has_asset_id else stored_df, "old"
    )
    diff_df = old_df.join(
        pack_measures(staging_df, "new"), list(join_keys), "full"
    ).filter("old IS DISTINCT FROM new")
    return (
        diff_df.join(symbols, "symbol")
        if has_asset_id
        else diff_df.withColumn("symbol", F.lit(""))
    )


def _read_current_rows(release: Release, table: str) -> DataFrame:
    has_superseded_rows = table == "daily_prices" and not prices_are_resolved(release)
    return (
        keep_highest(release.read(table), PRICE_KEY, "price_id")
        if has_superseded_rows
        else release.read(table)
    )


def _apply_diff(draft: Draft, table: str, diff_df: DataFrame) -> None:
    """Merge the diff into the table. Append if it has only inserts; rewrite the table for updates or deletes."""
    key_cols = [
        name for name in ("asset_id", DATE_COLUMNS[table]) if name in diff_df.columns
    ]
    stale_keys = diff_df.filter("old IS NOT NULL").select(key_cols)
    upserts_df = diff_df.filter("new IS NOT NULL").select(*key_cols, "new.*")
    is_price_table = table == "daily_prices"
    needs_rewrite = not stale_keys.isEmpty()
    is_resolved_after_write = is_price_table and (
        needs_rewrite or prices_are_resolved(draft)
    )
    if is_price_table:
        upserts_df = with_price_ids(draft, upserts_df)

    if needs_rewrite:
        draft.replace(
            table,
            _read_current_rows(draft, table)
            .join(stale_keys, key_cols, "left_anti")
            .unionByName(upserts_df),
        )
    else:
        draft.append(table, upserts_df)
        fold(draft, table)

    if is_resolved_after_write:
        declare_prices_resolved(draft)
    if is_price_table and needs_rewrite:
        rebuild_marks(draft)


def _replace_panel_if_changed(draft: Draft, raw_panel: DataFrame) -> None:
    stored_panel = draft.read("house_panel")
    new_panel = conform_to_schema(raw_panel, stored_panel.schema)
    if (
        not new_panel.exceptAll(stored_panel)
        .union(stored_panel.exceptAll(new_panel))
        .isEmpty()
    ):
        draft.replace("house_panel", new_panel)


def _get_changed_cells(table: str, diff_df: DataFrame) -> DataFrame:
    cell_structs = [
        F.struct(
            F.lit(measure).alias("measure"),
            *[
                F.col(side)[measure].cast(AMOUNT).alias(f"{side}_amount")
                for side in ("old", "new")
            ],
        )
        for measure in measures_of(table)
    ]
    outcome = (
        F.when(F.isnull("old_amount"), "added")
        .when(F.isnull("new_amount"), "removed")
        .otherwise("changed")
    )
    return (
        diff_df.select(
            "symbol",
            F.col(DATE_COLUMNS[table]).alias("row_date"),
            F.inline(F.array(*cell_structs)),
        )
        .filter("old_amount IS DISTINCT FROM new_amount")
        .withColumns({"table_name": F.lit(table), "outcome": outcome})
    )

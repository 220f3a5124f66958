"""Keyed lookups and upserts for the stored rows affected by a micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.etl.increments import RowKey, fold, latest_rows
from marketloom.sources.published import STORED_YEAR, Draft, Release

MAX_IN_LIST_VALUES = 200


def lookup_stored_rows(
    release: Release, table: str, key: RowKey, keys_df: DataFrame
) -> DataFrame:
    """Return the table's current rows that match a row of ``keys_df`` on all of its columns.

    A join alone would scan the whole table, so each column with few distinct values also gets an IN filter. The
    filter is pushed down to the files, which are sorted by these columns.
    """
    stored_df = latest_rows(release, table, key)
    for col_name, dtype in keys_df.dtypes:
        values = [
            value
            for (value,) in keys_df.select(col_name)
            .distinct()
            .limit(MAX_IN_LIST_VALUES + 1)
            .collect()
        ]
        if len(values) <= MAX_IN_LIST_VALUES:
            stored_df = stored_df.filter(F.col(col_name).isin(values))
            if dtype == "date" and STORED_YEAR in stored_df.columns:
                stored_df = stored_df.filter(
                    F.col(STORED_YEAR).isin({day.year for day in values})
                )
    return stored_df.join(keys_df, keys_df.columns, "left_semi").select(
        release.schema(table).names
    )


def upsert_rows(
    draft: Draft, table: str, df: DataFrame, key: RowKey | None = None
) -> None:
    """Append a micro-batch's rows to a table, then compact it as needed to limit the number of folders."""
    draft.append(table, df)
    fold(draft, table, key)

"""Incrementally append panel features for new dates, without reading or rewriting the history.

A small ``context`` table stored alongside the features holds all the state that later dates depend on: each desk's
last 252 rows, with macro values already forward-filled, and its base-year rows. The cost of a refresh is therefore
independent of the length of the history.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.etl.features import DESK_KEYS, FEATURES, clean_panel, with_all_features
from marketloom.functions.windows import series_window
from marketloom.schemas import DESK_PANELS
from marketloom.series import BASE_YEAR, YEAR_ROWS
from marketloom.session import checkpoint_to_storage
from marketloom.sources.published import Release, publishing

log = logging.getLogger(__name__)

DESK_FEATURES = StructType([DESK_PANELS["desk_id"], *FEATURES])


def append_new_features(panel_rows: DataFrame, root: str) -> DataFrame:
    """Append rows dated after each desk's high-water mark to the ``features`` table under ``root``, and return them.

    Earlier dates in ``panel_rows`` are ignored. The appended rows match those from a full recompute of the panel.
    Existing rows are never updated, even if new rows change a base-year mean.
    """
    spark = panel_rows.sparkSession
    previous_release = Release(spark, root)
    with publishing(spark, root) as draft:
        draft.create("features", DESK_FEATURES)
        draft.create("context", DESK_PANELS)
        context_df = draft.read("context")
        high_water_marks = context_df.groupBy("desk_id").agg(
            F.max("panel_date").alias("stored_until")
        )
        new_rows = (
            clean_panel(panel_rows, DESK_KEYS)
            .join(high_water_marks, "desk_id", "left")
            .filter("stored_until IS NULL OR panel_date > stored_until")
            .drop("stored_until")
        )
        panel = context_df.withColumn("is_new", F.lit(False)).unionByName(
            new_rows.withColumn("is_new", F.lit(True))
        )
        features_df = checkpoint_to_storage(with_all_features(panel, DESK_KEYS))

        appended_count = draft.append("features", features_df.filter("is_new"))
        if appended_count:
            recency_rank = F.row_number().over(
                series_window(DESK_KEYS, F.desc("panel_date"))
            )
            should_retain = (F.col("age") <= YEAR_ROWS) | (
                F.year("panel_date") == BASE_YEAR
            )
            draft.replace(
                "context",
                features_df.withColumn("age", recency_rank).filter(should_retain),
            )
    log.info("Appended %d feature rows", appended_count)
    return draft.added_since(previous_release, "features")

"""Tests for feature engineering, the four staging tables and the incremental refresh."""

import logging
import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from marketloom.etl import transform
from marketloom.etl.features import DESK_KEYS, FEATURES, clean_panel, with_all_features
from marketloom.etl.refresh import append_new_features
from marketloom.schemas import conform_to_schema
from marketloom.sources.csv_files import read_csv
from marketloom.sources.folder import read_input
from marketloom.sources.published import Release
from tests.builders import assert_same_rows, day


def test_desk_features_are_independent_of_other_desks_and_partitioning(spark, odd_dir):
    raw_df = read_input(spark, odd_dir, "desk_panels")
    all_desks_df = with_all_features(
        clean_panel(raw_df.repartition(7), DESK_KEYS), DESK_KEYS
    ).checkpoint()
    assert_same_rows(
        with_all_features(clean_panel(raw_df.filter("desk_id = 0"))),
        all_desks_df.filter("desk_id = 0"),
    )


def test_rerun_overwrites_all_staging_tables(spark, odd_dir, tmp_path, caplog):
    caplog.set_level(logging.INFO, "marketloom")
    raw_df = read_input(spark, odd_dir, "desk_panels")
    transform.transform_to_csv(raw_df.filter("desk_id = 0"), str(tmp_path), DESK_KEYS)
    transform.transform_to_csv(raw_df, str(tmp_path), DESK_KEYS)

    for name in ("daily_prices", "macro_indicators", "etf_flows", "energy_mining"):
        expected = getattr(transform, f"{name}_from")(raw_df, DESK_KEYS)
        assert_same_rows(
            read_csv(spark, str(tmp_path / name), expected.schema), expected
        )
        assert f"Staged {name}: {expected.count()} rows" in caplog.text


def test_incremental_refresh_matches_full_transform(spark, odd_dir, tmp_path):
    raw_df = read_input(spark, odd_dir, "desk_panels")
    root = str(tmp_path)
    watermark = date(1990, 1, 1)
    for cutoff in (date(2000, 6, 15), date(2024, 12, 10), date.max):
        history_df = raw_df.filter(F.col("panel_date") <= cutoff)
        is_new = F.col("panel_date") > watermark
        full_df = conform_to_schema(
            with_all_features(clean_panel(history_df, DESK_KEYS), DESK_KEYS),
            FEATURES,
            DESK_KEYS,
        )
        assert_same_rows(
            append_new_features(history_df.filter(is_new), root), full_df.filter(is_new)
        )
        watermark = cutoff

    assert append_new_features(raw_df, root).isEmpty()
    assert Release(spark, root).read("features").count() == raw_df.count()
    assert Release(spark, root).read("context").count() < raw_df.count()

"""Test models on held-out years or against directly computed reference results."""

import logging
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketloom.models import regimes, surge
from marketloom.plans import modelling, read_warehouse_tables
from marketloom.warehouse.tables import WarehouseTables
from tests.builders import assert_same_rows, day, numbered
from tests.comparison import assert_matches_sql

HOLDOUT_OUTCOMES_SQL = """
    WITH closes AS (
        FROM daily_prices
        QUALIFY row_number() OVER (PARTITION BY asset_id, price_date ORDER BY price_id DESC) = 1 AND close_price > 0)
    SELECT asset_id, price_date,
        (lead(close_price, 21) OVER (PARTITION BY asset_id ORDER BY price_date) > close_price * 1.05)::TINYINT AS surged
    FROM closes
    QUALIFY surged IS NOT NULL AND price_date IN (SELECT panel_date FROM house_panel WHERE panel_date >= '2021-01-01')
"""


def test_surge_classifier_holdout_auc_meets_threshold(
    spark, large_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "marketloom")
    scores_df = modelling.surge_classifier(spark, large_dir, out_dir=str(tmp_path))
    scores_pdf = scores_df.toArrow().to_pandas()
    positive_ranks = scores_pdf.probability.rank()[scores_pdf.surged == 1]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(scores_pdf) - len(positive_ranks)
    )

    assert auc >= 0.65
    assert surge.area_under_roc(scores_df) == pytest.approx(auc, abs=1e-4)
    assert "Held-out area under the ROC curve" in caplog.text


def test_all_holdout_examples_are_scored_despite_missing_values(spark, odd_dir):
    scores_df = modelling.surge_classifier(spark, odd_dir)
    assert_matches_sql(
        scores_df.where("probability BETWEEN 0 AND 1").drop("probability"),
        HOLDOUT_OUTCOMES_SQL,
        odd_dir,
    )


def test_features_do_not_leak_future_prices(spark, odd_dir):
    tables = read_warehouse_tables(spark, odd_dir)
    is_future = F.col("price_date") >= date(2021, 1, 1)
    prices_df = tables["daily_prices"].withColumn(
        "close_price", F.when(is_future, 3).otherwise(1) * F.col("close_price")
    )
    perturbed = WarehouseTables(
        lambda name: prices_df if name == "daily_prices" else tables[name], tables.as_of
    )
    assert_same_rows(
        *(
            surge.build_surge_examples(source).where(~is_future).drop("surged")
            for source in (tables, perturbed)
        )
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_regime_clusters_are_compact_ordered_and_match_saved_model(
    spark, folder, request, tmp_path
):
    labelled_df = modelling.macro_regime_clusters(
        spark, request.getfixturevalue(folder), out_dir=str(tmp_path)
    )
    labelled_pdf = labelled_df.toArrow().to_pandas()
    features = labelled_pdf[list(regimes.FEATURES)].to_numpy(float)
    labels = labelled_pdf.regime_id.to_numpy()
    points = (features - features.mean(0)) / features.std(0)
    centroids = np.stack([points[labels == regime].mean(0) for regime in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)

    assert (np.diff(centroids[:, 0]) > 0).all()
    assert (squared_distances.argmin(1) == labels).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()
    assert labelled_df.where(
        regimes.RegimeModel.load(spark, str(tmp_path)).regime_id() != F.col("regime_id")
    ).isEmpty()


def test_portfolio_weights_sum_to_one_per_regime(spark, odd_dir):
    totals = (
        modelling.regime_portfolio_weights(spark, odd_dir)
        .groupBy("regime")
        .sum("weight")
        .collect()
    )
    assert len(totals) > 1 and [total for _, total in totals] == pytest.approx(
        [1] * len(totals)
    )


@pytest.mark.parametrize(
    "job", [modelling.macro_regime_clusters, modelling.surge_classifier]
)
def test_model_job_can_be_rerun_with_same_output_dir(
    spark, empty_dir, odd_dir, tmp_path, job
):
    assert job(spark, empty_dir, out_dir=str(tmp_path)).isEmpty()
    assert not job(spark, odd_dir, out_dir=str(tmp_path)).isEmpty()
    assert len(list(tmp_path.glob("[!.]*odel-00000[12]*"))) == 2

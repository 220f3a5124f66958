"""Predict the probability that an asset gains more than 5% over a month, from macro factors and its price history."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.analytics.returns import asset_history_window, with_forward_return
from marketloom.functions.numeric import to_indicator
from marketloom.functions.windows import (
    series_window,
    expanding_window,
    trailing_window,
)
from marketloom.operators.calendars import join_by_date
from marketloom.series import MONTH_ROWS, QUARTER_ROWS
from marketloom.sources.files import SharedFiles
from marketloom.sources.folder import save_table
from marketloom.warehouse.tables import WarehouseTables

log = logging.getLogger(__name__)

MODEL_FOLDER = "model-{:06d}"
PRICE_FEATURES = (
    "recent_volatility",
    "lasting_volatility",
    "month_momentum",
    "quarter_momentum",
)
# Macro features, each mapped to the typical level (in percent) used to impute missing values.
MACRO_FEATURES = {
    "fed_rate": 2,
    "real_rate_calc": 1,
    "yield_curve_10y2y": 1,
    "inflation_yoy": 2,
    "unemployment": 5,
}

# Absolute daily log returns: the default when there is no history, a cap that limits the effect of one bad
# close, and a floor that keeps the logarithm finite for a constant series.
TYPICAL_MOVE = 0.01
MAX_MOVE = 0.1
MIN_MOVE = 1e-4


def build_surge_examples(tables: WarehouseTables) -> DataFrame:
    """Build one labelled example per close that has a macro row and a close 21 rows later, on its ``outcome_date``.

    Features use no data dated after the example, which avoids look-ahead bias.
    """
    window = asset_history_window()

    def log_return(periods: int) -> Column:
        return F.col("log_close") - F.lag("log_close", periods).over(window)

    def log_volatility(mean_abs_return: Column) -> Column:
        return F.log(F.coalesce(mean_abs_return, F.lit(TYPICAL_MOVE)) + MIN_MOVE)

    closes = (
        tables.closes.withColumn("log_close", F.log("close_price"))
        .withColumn("move", F.tanh(F.abs(log_return(1)) / MAX_MOVE) * MAX_MOVE)
        .withColumns(
            {
                "recent_volatility": log_volatility(
                    F.avg("move").over(trailing_window(window, MONTH_ROWS))
                ),
                "lasting_volatility": log_volatility(
                    F.avg("move").over(expanding_window(window))
                ),
                "month_momentum": F.zeroifnull(F.tanh(log_return(MONTH_ROWS))),
                "quarter_momentum": F.zeroifnull(F.tanh(log_return(QUARTER_ROWS))),
                "outcome_date": F.lead("price_date", MONTH_ROWS).over(window),
            }
        )
    )
    imputed_exprs = [
        f"double(coalesce({name}, {default})) AS {name}"
        for name, default in MACRO_FEATURES.items()
    ]
    macro = tables.macro_by_price_date.selectExpr("price_date", *imputed_exprs)
    label = to_indicator(F.col("versus_surge") > 0).alias("surged")
    return join_by_date(
        with_forward_return(closes, window), macro, "price_date"
    ).select(
        "asset_id",
        "price_date",
        "outcome_date",
        label,
        *PRICE_FEATURES,
        *MACRO_FEATURES,
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit a regularised logistic regression and save it to ``model_path``, which must not already exist.

    One all-zero pseudo-example is added per class, as in Laplace smoothing, so that training succeeds even
    with no positive examples or an empty input.
    """
    pseudo_examples = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        "tinyint(id) AS surged"
    )
    training_df = examples.unionByName(
        pseudo_examples, allowMissingColumns=True
    ).fillna(0.0)
    estimator = LogisticRegression(
        labelCol="surged", regParam=0.01, maxIter=50, tol=1e-4
    )
    estimator.fit(_with_feature_vector(training_df)).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Return each example's label and the surge ``probability`` predicted by the saved model."""
    predictions = LogisticRegressionModel.load(model_path).transform(
        _with_feature_vector(examples)
    )
    return predictions.select(
        "asset_id",
        "price_date",
        "surged",
        vector_to_array("probability")[1].alias("probability"),
    )


def area_under_roc(scores: DataFrame) -> float | None:
    """Return the ROC AUC (the probability that a positive outranks a negative), or None if either class is absent.

    Probabilities are compared to four decimal places, so the scores are counted into 10,001 bins instead of sorted.
    """
    bins = scores.groupBy(F.floor(F.col("probability") * 10_000).alias("bin")).agg(
        F.sum(F.col("surged").cast("double")).alias("surges"),
        F.sum(1 - F.col("surged")).alias("others"),
    )
    negatives_below = (
        F.sum("others").over(expanding_window(series_window([], "bin")))
        - F.col("others") / 2
    )
    auc_sql = "try_divide(sum(surges * beaten), sum(surges) * sum(others))"
    return bins.withColumn("beaten", negatives_below).selectExpr(auc_sql).first()[0]


def backtest(tables: WarehouseTables, cutoff: date, output_dir: str) -> DataFrame:
    """Train on outcomes known before ``cutoff``, score the examples dated on or after it and log the ROC AUC.

    The examples, model and scores are saved in ``output_dir``. A rerun overwrites the examples and scores,
    and saves a new model version.
    """
    examples = save_table(build_surge_examples(tables), output_dir, "examples")
    model_path = f"{output_dir}/{MODEL_FOLDER.format(SharedFiles(tables.spark, output_dir).last_number(MODEL_FOLDER) + 1)}"
    train(examples.filter(F.col("outcome_date") < cutoff), model_path)
    scores = save_table(
        score(examples.filter(F.col("price_date") >= cutoff), model_path),
        output_dir,
        "scores",
    )
    log.info(
        "Held-out area under the ROC curve from %s on: %s",
        cutoff,
        area_under_roc(scores),
    )
    return scores


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn(
        "features", array_to_vector(F.array(*PRICE_FEATURES, *MACRO_FEATURES))
    )

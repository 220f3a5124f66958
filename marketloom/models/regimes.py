"""Cluster rates and inflation into macro regimes with k-means, instead of using fixed thresholds."""

import json
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.statistics import varies
from marketloom.session import checkpoint_to_storage
from marketloom.sources.files import SharedFiles

FEATURES = ("fed_rate", "real_rate_calc", "inflation_yoy", "yield_curve_10y2y")
MODEL_FILE = "regime_model-{:06d}.json"
SEEDS = range(10)


@dataclass(frozen=True)
class RegimeModel:
    """Feature scaling parameters and regime centroids in standardised units.

    ``gains`` holds each feature's inverse standard deviation, or 0 for a constant feature.
    """

    means: dict[str, float]
    gains: dict[str, float]
    centres: list[list[float]]

    def scaled(self) -> list[str]:
        """Return SQL expressions for the standardised features."""
        return [
            f"(double({name}) - {self.means[name]!r}D) * {self.gains[name]!r}D"
            for name in FEATURES
        ]

    def regime_id(self) -> Column:
        """Return the index of each row's nearest centroid."""
        distances = ", ".join(
            " + ".join(
                f"pow({feature} - {coord!r}D, 2)"
                for feature, coord in zip(self.scaled(), centroid, strict=True)
            )
            for centroid in self.centres
        )
        return F.expr(
            f"int(array_position(array({distances}), array_min(array({distances})))) - 1"
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as a new version in ``model_dir``, keeping earlier versions."""
        files = SharedFiles(spark, model_dir)
        files.publish(
            MODEL_FILE.format(files.last_number(MODEL_FILE) + 1),
            json.dumps(asdict(self), indent=1),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RegimeModel":
        """Load the latest model version."""
        files = SharedFiles(spark, model_dir)
        return cls(
            **json.loads(files.read(MODEL_FILE.format(files.last_number(MODEL_FILE))))
        )


def learn_regimes(
    macro: DataFrame, keys: tuple[str, ...], model_dir: str, num_regimes: int = 4
) -> DataFrame:
    """Fit regimes on the macro rows that have all four features, save the model and label those rows.

    Regimes are numbered from 0 by ascending mean policy rate. Their count is capped by the number of distinct points.
    """
    features_df = checkpoint_to_storage(
        macro.select(*keys, "indicator_date", *FEATURES).dropna(subset=list(FEATURES))
    )
    model = _fit_regime_model(features_df, num_regimes)
    model.save(macro.sparkSession, model_dir)
    return features_df.withColumn("regime_id", model.regime_id())


def _fit_regime_model(df: DataFrame, num_regimes: int) -> RegimeModel:
    scaler = _fit_scaler(df)
    # Deduplicate the points and use their counts as sample weights.
    points = df.groupBy(*FEATURES).count()
    points = checkpoint_to_storage(
        points.select(
            "count", array_to_vector(F.array(*map(F.expr, scaler.scaled()))).alias("x")
        )
    )
    k = points.limit(num_regimes).count()
    if k < 2:
        return scaler

    # K-means occasionally produces an empty cluster, so retry with another seed.
    for seed in SEEDS:
        k_means = KMeans(
            featuresCol="x",
            weightCol="count",
            k=k,
            initSteps=3,
            maxIter=200,
            tol=1e-3,
            seed=seed,
        )
        model = replace(
            scaler,
            centres=[
                centroid.tolist() for centroid in k_means.fit(points).clusterCenters()
            ],
        )
        mean_rates = df.groupBy(model.regime_id()).agg(F.avg("fed_rate")).collect()
        if len(mean_rates) == k:
            return replace(
                model,
                centres=[
                    model.centres[i]
                    for i, _ in sorted(mean_rates, key=lambda row: row[::-1])
                ],
            )
    raise RuntimeError(f"No seed gave {k} regimes that all have rows.")


def _fit_scaler(df: DataFrame) -> RegimeModel:
    """Fit the feature scaling and return a single-regime model centred on the overall mean."""
    features = {name: F.col(name).cast("double") for name in FEATURES}
    means, scale_factors = df.agg(
        F.struct(
            *[
                F.zeroifnull(F.avg(value)).alias(name)
                for name, value in features.items()
            ]
        ),
        F.struct(
            *[
                F.when(varies(v), 1 / F.stddev_pop(v)).otherwise(0.0).alias(name)
                for name, v in features.items()
            ]
        ),
    ).first()
    return RegimeModel(means.asDict(), scale_factors.asDict(), [[0.0] * len(FEATURES)])

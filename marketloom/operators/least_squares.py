"""Grouped least-squares regression that scales to any number of groups and runs entirely in the JVM.

A single aggregate reduces each group to its covariance matrix. The small system of normal equations is then
solved in column expressions, by Gauss-Jordan elimination.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.statistics import varies

# A predictor is collinear if the preceding predictors leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-12


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    target_col: str,
    coefficient_names: Mapping[str, str],
) -> DataFrame:
    """Fit a regression per key and return ``obs_count``, ``intercept``, the coefficients and ``r_squared``.

    ``coefficient_names`` maps each predictor column to the name of its coefficient. The inputs must not be null.
    The fit is null if the solution is not unique or the target is constant.
    """
    variables = [*coefficient_names, target_col]
    n = len(coefficient_names)
    upper_triangle = list(combinations_with_replacement(range(n + 1), 2))
    system = df.groupBy(*keys).agg(
        F.count("*").alias("obs_count"),
        F.least(*map(varies, variables)).alias("solvable"),
        *[F.avg(name).alias(f"mean{i}") for i, name in enumerate(variables)],
        *[
            F.covar_pop(variables[i], variables[j]).alias(f"cov{i}_{j}")
            for i, j in upper_triangle
        ],
    )
    indices = [(i, j) for i in range(n + 1) for j in range(n + 1)]
    system = system.withColumns(
        {f"m{i}_{j}": F.expr(f"cov{min(i, j)}_{max(i, j)}") for i, j in indices}
    )

    for p in range(n):
        updates = {
            "solvable": F.expr(
                f"solvable AND m{p}_{p} > cov{p}_{p} * {COLLINEARITY_TOLERANCE}"
            )
        }
        for i, j in indices:
            if j > p:
                scaled = f"try_divide(m{p}_{j}, m{p}_{p})"
                updates[f"m{i}_{j}"] = F.expr(
                    scaled if i == p else f"m{i}_{j} - m{i}_{p} * {scaled}"
                )
        system = system.withColumns(updates)

    # The last matrix column now holds the coefficients, followed by the residual variance.
    fit_exprs = {
        "intercept": f"mean{n}" + "".join(f" - m{i}_{n} * mean{i}" for i in range(n)),
        **{name: f"m{i}_{n}" for i, name in enumerate(coefficient_names.values())},
        "r_squared": f"1 - try_divide(m{n}_{n}, cov{n}_{n})",
    }
    return system.selectExpr(
        *keys,
        "obs_count",
        *[f"if(solvable, {sql}, NULL) AS {name}" for name, sql in fit_exprs.items()],
    )

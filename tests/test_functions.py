"""Test column expressions against hand-computed values."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketloom.functions import statistics, text
from marketloom.schemas import SPREAD
from tests.builders import numbered


def test_exact_mean_avoids_double_rounding_just_below_tie(spark):
    value = (
        F.when(F.col("id") < 49_999, Decimal("0.0001"))
        .otherwise(Decimal(0))
        .cast(SPREAD)
    )
    assert (
        spark.range(100_000).agg(statistics.exact_mean(value, SPREAD)).first()[0] == 0
    )

"""Helpers for skewed joins that adaptive query execution (AQE) does not handle on its own."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.session import checkpoint_to_storage

READERS_PER_SALT = 64
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow ``df`` and add a broadcast hint if it has at most ``max_rows``. Larger inputs are shuffled."""
    df = checkpoint_to_storage(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def aggregate_for_skew_join(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Aggregate by ``key`` in preparation for a join to a table that may be skewed on that key.

    AQE splits a skewed key only if both join sides come directly from a shuffle, and an aggregate on the join key
    is already partitioned by it. Passing the key through ``max`` forces one more shuffle of the small result.
    """
    return (
        df.groupBy(F.col(key).alias("_key"))
        .agg(F.max(key).alias(key), *agg_exprs)
        .drop("_key")
    )


def salted_fan_out_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int = READERS_PER_SALT
) -> DataFrame:
    """Inner-join ``left`` to ``right`` on ``key``, salting the keys with more than ``rows_per_salt`` left rows.

    AQE detects skew from input size, which stays small for a narrow left side however far the join fans out. So each
    left row of a hot key is hashed to one salt value, and the matching right rows are replicated for every salt value.
    """
    hot_keys = (
        left.groupBy(key)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_shares"))
        .filter("_shares > 1")
    )
    num_salts = F.coalesce("_shares", F.lit(1))
    salted_left = left.join(hot_keys, key, "left").withColumn(
        "_share", F.pmod(F.xxhash64(*left.columns), num_salts)
    )
    replicated_right = right.join(hot_keys, key, "left").withColumn(
        "_share", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_left.drop("_shares")
        .join(replicated_right.drop("_shares"), [key, "_share"])
        .drop("_share")
    )

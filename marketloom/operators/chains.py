"""Fill gaps in series from fallback chains of any length.

Pairing every series with every member of its chain is quadratic in the chain length. Each pass therefore
follows only 16 links, and the next pass takes 16 strides of 16 links over the rows filled so far. Typical
chains need one pass over the data; a chain of a million links needs five.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.latest import keep_lowest
from marketloom.operators.skew import salted_fan_out_join
from marketloom.session import checkpoint_to_storage

DOUBLINGS_PER_PASS = 4
STEPS_PER_PASS = 2**DOUBLINGS_PER_PASS


def fill_along_chains(series: DataFrame, links: DataFrame, date_col: str) -> DataFrame:
    """For each linked node and date, return the row from the nearest chain member that has one.

    ``series`` has one row per ``node`` and date. ``links`` has one row per ``node``, with its
    ``successor``; cycles are allowed. The result adds the ``source`` node and its distance in ``hops``.
    """
    node = F.col("node")
    base_rows = series.withColumns({"source": node, "hops": F.lit(0).cast("bigint")})
    linked_nodes = links.select("node")
    paths = checkpoint_to_storage(_walk(links))
    link_count, pending_count = paths.agg(F.count("*"), F.count("successor")).first()
    filled = _resolve_nearest(paths, base_rows, date_col, stride=1)
    stride = STEPS_PER_PASS

    # A long cycle may never be detected, so bound the stride: no chain has more hops than there are links.
    while pending_count and stride <= link_count:
        filled = checkpoint_to_storage(filled)
        paths = checkpoint_to_storage(_walk(paths.select("node", "successor").dropna()))
        source_rows = filled.unionByName(
            base_rows.join(linked_nodes, "node", "left_anti")
        )
        filled = _resolve_nearest(paths, source_rows, date_col, stride).unionByName(
            filled.join(paths, "node", "left_anti")
        )
        pending_count = paths.dropna(subset="successor").count()
        stride = stride * STEPS_PER_PASS
    return filled


def _walk(links: DataFrame) -> DataFrame:
    """Return each node's ``path`` of up to 16 members, starting with itself, and the ``successor`` to resume from."""
    paths = links.select("node", F.array("node").alias("path"), "successor")
    for _ in range(DOUBLINGS_PER_PASS):
        successor_paths = paths.toDF("successor", "onward_path", "beyond")
        path = F.array_union(
            "path", F.coalesce("onward_path", F.array_compact(F.array("successor")))
        )
        next_node = F.col("beyond")
        paths = paths.join(successor_paths, "successor", "left").select(
            "node",
            path.alias("path"),
            F.when(~F.array_contains(path, next_node), next_node).alias("successor"),
        )
    return paths


def _resolve_nearest(
    paths: DataFrame, source_rows: DataFrame, date_col: str, stride: int
) -> DataFrame:
    members = paths.select("node", F.posexplode("path").alias("steps", "member"))
    candidates = (
        salted_fan_out_join(
            members, source_rows.withColumnRenamed("node", "member"), "member"
        )
        .withColumn("hops", F.col("hops") + F.col("steps").cast("bigint") * stride)
        .drop("member", "steps")
    )
    return keep_lowest(candidates, ["node", date_col], "hops")

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandcast.session import scratch_path


def _written(df: DataFrame, root: str, step: int) -> DataFrame:
    """Cut the lineage in the shared folder, where a lost executor costs nothing."""
    path = f"{root}/step={step}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _are_stars(pairs: DataFrame) -> bool:
    """Whether every node hangs on one centre that hangs on no other node."""
    ends = pairs.select(F.explode(F.array(
        F.struct(F.col("node").alias("end"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")),
        F.struct(F.col("near").alias("end"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")),
    )).alias("e")).select("e.*")
    return (ends.groupBy("end").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
            .where("hangs + holds > 1 and hangs > 0").isEmpty())


def connected_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """(node, component) for every node but the smallest one of each component.

    ``component`` is the smallest node reachable over ``links``; a node that is
    not in the result is its own component. Links may repeat, point both ways
    or join a node to itself; links with a NULL end are ignored.

    Every pass hangs the larger neighbours of each node on its smallest one,
    then does the same with the smaller neighbours (the large-star, small-star
    scheme), so that passes grow with the logarithm of a chain's length. Only
    minima and joins are used: the links of a hub are never gathered.
    """
    root = scratch_path(links.sparkSession, "components", "links")
    pairs = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct()
    step = 0
    pairs = _written(pairs, root, step)
    while not _are_stars(pairs):
        both = pairs.unionByName(
            pairs.select(F.col("near").alias("node"), F.col("node").alias("near")))
        low = both.groupBy("node").agg(F.least("node", F.min("near")).alias("low"))
        large = (both.join(low, "node").where("near > node")
                 .select(F.col("near").alias("node"), F.col("low").alias("near")).distinct())
        large = _written(large, root, step + 1)
        low = large.groupBy("node").agg(F.min("near").alias("low"))
        small = large.join(low, "node").select(F.explode(F.array(
            F.struct("node", F.col("low").alias("near")),
            F.struct(F.col("near").alias("node"), F.col("low").alias("near")),
        )).alias("pair")).select("pair.*").where("node <> near").distinct()
        step += 2
        pairs = _written(small, root, step)
    return pairs.select("node", F.col("near").alias("component"))

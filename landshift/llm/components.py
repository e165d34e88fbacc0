"""Connected components of a link table, by alternating star contraction.

Links never leave the cluster. Each round re-links the neighbours of every
node to the smallest node around it, first the larger neighbours and then the
smaller ones, until every component is a star around its smallest node. Few
rounds are needed, and no row ever lists a node's neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landshift.session import shared_dir


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage through the folder that all executors share."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two columns of node ids, in any order, repeats and self-links allowed.

    Returns (node, component) for every linked node; component is the
    smallest node that can be reached. Links with a null end are ignored.
    """
    a, b = links.columns
    stars = settle(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct())
    state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
    while state[0]:
        both = stars.union(stars.select(F.col("to"), F.col("node")))
        lowest = both.groupBy("node").agg(F.min("to").alias("low")).select(
            "node", F.least("node", "low").alias("low"))
        large = both.where("to > node").join(lowest, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        lowest = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(lowest, "node").where("to <> low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        stars = settle(small.union(lowest).distinct())
        before, state = state, stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before:
            break
    return stars.toDF("node", "component").union(
        stars.select("to", "to").distinct())

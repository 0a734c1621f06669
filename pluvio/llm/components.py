"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import stored_table


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Each row (u, v) with the smallest of u and all its v."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return edges.join(least, "u")


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two integer columns; direction, repeats and self links don't
    matter.  Returns (node, root) without the roots themselves.  Each pass halves
    the distance to the root at least, moves as many rows as there are links, and
    keeps no group together, so a node with very many links is only a skewed join.
    """
    a, b = links.columns
    edges = stored_table(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
        "components",
    )
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = _least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        found = _least_neighbour(large)
        small = found.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(found.select("u", F.col("m").alias("v")))
        edges = stored_table(small.distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 2**31)).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now

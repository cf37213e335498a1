"""Connected components of an edge list, in few rounds whatever the graph's diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestar.config import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionAll(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node it touches."""
    around = _both_ways(edges)
    least = around.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("least"))
    return (around.where(F.col("dst") > F.col("src")).join(least, "src")
                  .select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    return (edges.join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
                 .unionAll(least.select("src", F.col("least").alias("dst")))
                 .where(F.col("src") != F.col("dst")).distinct())


def component_links(edges: DataFrame) -> DataFrame:
    """(node, component): each node that is not its component's least node, and that least node.

    ``edges`` has columns src and dst of one orderable type; self-loops, repeats and nulls are
    ignored. Alternates large-star and small-star steps until the links stop changing, which
    leaves every node linked to its component's least node. Each round's links are written to
    the shared checkpoint folder. Runs Spark jobs immediately.
    """
    links = materialize(edges.where(F.col("src") != F.col("dst"))
                             .select(F.greatest("src", "dst").alias("src"),
                                     F.least("src", "dst").alias("dst")).distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
                        ).first()
        if now == state or now[0] == 0:
            return links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        state = now
        links = materialize(_small_star(_large_star(links)))

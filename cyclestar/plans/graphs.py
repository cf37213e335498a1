"""Station networks: PageRank, connected components and service zones.

The ride graph is aggregated from trips with one grouped count (combined
map-side), so its size is bounded by station pairs, not rides. Iterative
algorithms run as DataFrame joins and aggregates, one round per iteration;
lineage is cut with reliable checkpoints in the shared checkpoint folder so
a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestar.config import materialize
from cyclestar.functions.columns import haversine_km
from cyclestar.operators.components import component_links
from cyclestar.plans.analytics import station_coordinates
from cyclestar.plans.inputs import Inputs


def ride_edges(trips: DataFrame) -> DataFrame:
    """Directed weighted edges: (src, dst, weight) = trips from src to dst, loops included."""
    return (trips.groupBy(F.col("start_station_id").alias("src"),
                          F.col("end_station_id").alias("dst"))
                 .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def graph_nodes(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("node"))
                 .unionAll(edges.select(F.col("dst").alias("node"))).distinct())


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round in the shared checkpoint folder and drop its lineage."""
    return materialize(df)


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             rounds_per_cut: int = 10) -> DataFrame:
    """PageRank of a weighted directed graph: (node, score), scores summing to 1.

    Each node passes ``damping`` (at least 0, below 1) of its score along its out-edges in
    proportion to weight; nodes without out-edges spread theirs evenly over
    all nodes; every node also receives (1 - damping) / N.

    Because dangling mass and teleport are both spread uniformly, the answer
    is the normalised solution of y = damping * P'y + (1 - damping) / N
    (dangling rows of P left empty): both differ only by a scalar factor. That
    iteration reads the previous round once, so ``rounds_per_cut`` rounds run
    as one Spark job before the lineage is cut; iteration ends when the
    relative L1 change over a cut falls below ``tol``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    nodes = _cut(graph_nodes(edges))
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    links = _cut(edges.join(out, "src")
                      .select("src", "dst", (F.lit(damping) * F.col("weight") / F.col("out_w")).alias("p")))
    start = nodes.select("node", F.lit((1 - damping) / max(n, 1)).alias("y"))
    # The change per round shrinks by about ``damping``; checking before ~80% of
    # the rounds that ``tol`` implies cannot end the loop, so it is skipped.
    first_check = int(0.8 * math.log(tol) / math.log(damping)) if damping else 0
    y, done = start, 0
    while True:
        prev = y
        for _ in range(rounds_per_cut):
            passed = y.join(links, y.node == links.src).select(F.col("dst").alias("node"),
                                                               (F.col("y") * F.col("p")).alias("y"))
            y = start.unionAll(passed).groupBy("node").agg(F.sum("y").alias("y"))
        y, done = _cut(y), done + rounds_per_cut
        if done < first_check:
            continue
        change = (y.join(prev.withColumnRenamed("y", "old"), "node")
                   .agg(F.sum(F.abs(F.col("y") - F.col("old"))), F.sum("y")).first())
        if change[1] is None or change[0] <= tol * change[1]:
            break
    total = y.agg(F.sum("y")).first()[0]
    return y.select("node", (F.col("y") / F.lit(total)).alias("score"))


def station_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = ride_edges(Inputs(spark, data_dir).current_trips())
    return pagerank(edges).select(F.col("node").alias("station_id"), "score")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component_id, component_size) of the undirected graph of ``edges``.

    A component's id is its smallest node id by code point; a node that only loops
    to itself is a component of its own.
    """
    links = component_links(edges)
    labels = (graph_nodes(edges).join(links, "node", "left")
                                .select("node", F.coalesce("component", "node").alias("component_id")))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("node", "component_id", "component_size")


def station_connected_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = ride_edges(Inputs(spark, data_dir).current_trips())
    return connected_components(edges).select(F.col("node").alias("station_id"), "component_id",
                                              "component_size")


def station_kmeans_zones(stations: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster stations into ``k`` service zones by coordinates (k-means, Spark ML).

    Stations are taken once each, from their first complete row. Returns
    station_id, zone, latitude, longitude, and the zone centre and the
    station's great-circle distance to it in km.
    """
    coords = station_coordinates(stations).select("station_id", "latitude", "longitude")
    points = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(
        coords.withColumn("latitude", F.col("latitude").cast("double"))
              .withColumn("longitude", F.col("longitude").cast("double")))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="zone").fit(points)
    centres = model.clusterCenters()
    spark = stations.sparkSession
    centre_df = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "zone int, centre_latitude double, centre_longitude double")
    assigned = model.transform(points).select("station_id", F.col("zone").cast("int"),
                                              "latitude", "longitude")
    return (assigned.join(F.broadcast(centre_df), "zone")
                    .select("station_id", "zone", F.col("latitude").cast("float").alias("latitude"),
                            F.col("longitude").cast("float").alias("longitude"),
                            "centre_latitude", "centre_longitude",
                            haversine_km("latitude", "longitude", "centre_latitude",
                                         "centre_longitude").alias("distance_km")))


def station_kmeans_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_kmeans_zones(Inputs(spark, data_dir).raw("stations"))

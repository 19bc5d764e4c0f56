"""K-means over integer vectors, in built-in column expressions only.

Each component x counts as floor(256 * x), so distances and means are whole
numbers and every run gives the same clusters.  A round is one pass over the
vectors: ``zip_with`` and ``aggregate`` work out the distance to each centroid,
which stands in the plan as a literal array, ``array_min`` over (distance,
number) chooses the cluster, and one sum per component, combined before the
shuffle, gives the next centroids.  Only those sums, one row per cluster, reach
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hushflow.plans.staging import written

SCALE = 256
COMPONENTS, CLUSTERS, ROUNDS, SEED = 64, 40, 5, 2
#: Vectors with a scaled component of this size or more are left out, so that distances fit into 64 bits.
LARGEST = 1 << 27


def whole_vectors(rows: DataFrame, components: int) -> DataFrame:
    """vec_id, ``whole`` (the scaled components) and ``square`` (their sum of squares) of the usable rows."""
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * SCALE < LARGEST))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE))
    return (rows.where("vec_id IS NOT NULL").where(F.size("vector") == components).where(usable).select("vec_id", whole.alias("whole"))
            .withColumn("square", F.aggregate("whole", F.lit(0).cast("long"), lambda total, x: total + x * x)))


def nearest(centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the nearest centroid, less the vector's ``square``; the smaller number wins a tie.

    |v - c|^2 is summed as |v|^2 + |c|^2 + v * (-2 c), one product a component.
    """
    best = []
    for cluster, centroid in enumerate(centroids):
        twice = ", ".join(f"{-2 * c}L" for c in centroid)
        distance = f"aggregate(zip_with(whole, array({twice}), (x, y) -> x * y), {sum(c * c for c in centroid)}L, (total, x) -> total + x)"
        best.append(f"struct({distance} AS distance, {cluster} AS cluster)")
    # One text: built from single column functions, this many literals take the driver longer than the vectors take the cluster.
    return F.expr(f"array_min(array({', '.join(best)}))")


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors that come first when ids are ordered by a seeded hash."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [list(row.whole) for row in vectors.orderBy(order, "whole").select("whole").limit(clusters).collect()]


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid as the floored mean of the vectors nearest to it; one without vectors stays."""
    sums = [F.expr(f"sum(whole[{i}]) AS c{i}") for i in range(len(centroids[0]))]
    placed = vectors.select("whole", nearest(centroids)["cluster"].alias("cluster"))
    out = list(centroids)
    for row in placed.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():  # one row per cluster
        out[row.cluster] = [row[f"c{i}"] // row.n for i in range(len(centroids[0]))]
    return out


def cluster_vectors(rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS, seed: int = SEED) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) of each usable row.

    ``rows`` needs vec_id and vector; other columns are ignored.  Rows without
    vec_id or vector, with another number of components, or with one that is
    null, not finite or beyond ``LARGEST``, are left out.  Rows that share a
    vec_id are placed each by its own vector.  With fewer rows than
    ``clusters`` there are as many clusters as rows.  An inertia beyond 64 bits
    is null.
    """
    result = "vec_id long, cluster int, distance long"
    vectors = written(whole_vectors(rows, components), "whole-vectors")
    centroids = first_centroids(vectors, clusters, seed)
    spark = rows.sparkSession
    if not centroids:
        return spark.createDataFrame([], f"{result}, cluster_inertia long, inertia long, centroid array<long>")
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    best = vectors.select("vec_id", "square", nearest(centroids).alias("best"))
    placed = written(best.select("vec_id", "best.cluster", (F.col("best.distance") + F.col("square")).alias("distance")), "placed-vectors")
    inertia = {row.cluster: row.total for row in placed.groupBy("cluster").agg(F.try_sum("distance").alias("total")).collect()}  # one row per cluster
    whole = None if None in inertia.values() or sum(inertia.values()) >= 1 << 63 else sum(inertia.values())
    facts = spark.createDataFrame([(i, inertia[i], whole, centroids[i]) for i in inertia],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def vector_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with a hash of the cluster's centroid."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return cluster_vectors(rows).withColumn("centroid_sha256", digest).drop("centroid")

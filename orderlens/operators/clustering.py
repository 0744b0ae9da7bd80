"""k-means that ends at a verified fixed point of Lloyd's iteration."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.storage import ensure_checkpoint_dir

SLACK = 1e-7
MAX_ROUNDS = 1000
AT_REST = 1e-8  # distance that a center still moves in a round


def _distances(features: Column, centers: list[list[float]]) -> Column:
    """Squared Euclidean distance to each center."""
    return F.array(*[
        sum(((features[j] - F.lit(float(c[j]))) ** 2 for j in range(len(c))), F.lit(0.0))
        for c in centers
    ])


def _nearest(features: Column, centers: list[list[float]]) -> Column:
    """Index of the nearest center; the lowest index wins ties."""
    arr = _distances(features, centers)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def kmeans_fixed_point(
    points: DataFrame, k: int, dims: int, seed: int = 42
) -> DataFrame:
    """Cluster ``points`` (``id``, ``features`` array<double> of length ``dims``) into ``k`` groups.

    MLlib's k-means|| chooses the start and runs Lloyd rounds until the centers rest, as a round costs it
    little. DataFrame operations then check the result, and go on with rounds if need be, until every point is nearest to the mean of its own cluster, up to a relative ``SLACK``:
    points that lie between two centers can otherwise go back and forth for very many rounds. An emptied cluster restarts at the point farthest from its center.

    An assignment is a pure function of the stored points and the current centers, so it is
    never stored: each round is one aggregation over the checkpointed points that yields the
    new means and how many points are nearer to another mean than to that of their cluster. Only the ``k`` centers
    travel to the driver, and a lost executor recomputes from the checkpoint.
    """
    ensure_checkpoint_dir(points.sparkSession)
    pts = points.select("id", "features").checkpoint(eager=True)
    n_distinct = pts.select("features").distinct().limit(k).count()
    k_eff = min(k, max(n_distinct, 1))
    model = KMeans(k=k_eff, seed=seed, maxIter=MAX_ROUNDS, tol=AT_REST, featuresCol="_v").fit(
        pts.withColumn("_v", array_to_vector("features"))
    )
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centers) < k:
        centers.append(centers[-1])
    previous = None
    while True:
        cluster = _nearest(F.col("features"), centers)
        moved = F.lit(1)
        if previous is not None:
            distances = _distances(F.col("features"), centers)
            own = F.get(distances, _nearest(F.col("features"), previous))
            moved = (own > F.array_min(distances) * (1 + SLACK)).cast("int")
        rows = (
            pts.select(F.col("features"), cluster.alias("cluster"), moved.alias("_moved"))
            .groupBy("cluster")
            .agg(
                F.sum("_moved").alias("_moved"),
                *[F.avg(F.col("features")[j]).alias(f"_m{j}") for j in range(dims)],
            )
            .collect()
        )
        # The current centers are the means of the previous assignment, which holds under them.
        if previous is not None and sum(r["_moved"] for r in rows) == 0:
            break
        means: list[list[float]] = [[float("nan")] * dims for _ in range(k)]
        for r in rows:
            means[r["cluster"]] = [float(r[f"_m{j}"]) for j in range(dims)]
        means = _refill_empty(pts.withColumn("cluster", cluster), means, k, dims)
        previous, centers = centers, means
    return pts.withColumn("cluster", _nearest(F.col("features"), previous)).select("id", "cluster")


def _refill_empty(assigned: DataFrame, centers: list[list[float]], k: int, dims: int) -> list[list[float]]:
    """Move the center of each empty cluster onto the point farthest from its own center."""
    for i, c in enumerate(centers):
        if all(v == v for v in c):
            continue
        known = [cc if all(v == v for v in cc) else [0.0] * dims for cc in centers]
        own = F.lit(0.0)
        for j in range(dims):
            own = own + F.array(*[F.lit(float(cc[j])) for cc in known])[F.col("cluster")].__sub__(
                F.col("features")[j]
            ) ** 2
        far = assigned.orderBy(own.desc(), F.col("id")).select("features").first()
        centers[i] = [float(v) for v in far["features"]]
    return centers

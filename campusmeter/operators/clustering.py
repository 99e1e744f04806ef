"""k-means for points in a plane, fitted to every distinct point by its weight."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmeter.sinks.scratch import materialise

_POINTS_PER_TASK = 250_000


def assign_clusters(points: DataFrame, x: str, y: str, clusters: int) -> DataFrame:
    """Add the number of each point's ``cluster``, from 0. There are fewer clusters if there are too few places."""
    places = materialise(points.groupBy(x, y).agg(F.count("*").alias("weight")))
    tasks = -(-places.count() // _POINTS_PER_TASK)
    if not tasks:
        return points.withColumn("cluster", F.lit(0))
    # A layout that depends only on the data makes the random start the same on every run and on any cluster.
    laid_out = places.repartition(tasks, x, y).sortWithinPartitions(x, y)
    # The block solver fails when there are fewer places than clusters.
    kmeans = KMeans(
        k=clusters,
        weightCol="weight",
        solver="row",
        seed=0,
        initSteps=3,
        maxIter=100,
        tol=0,
    )
    model = kmeans.fit(laid_out.withColumn("features", array_to_vector(F.array(x, y))))
    sizes = model.summary.clusterSizes
    centres = sorted(
        centre.tolist() for centre, size in zip(model.clusterCenters(), sizes) if size
    )
    distances = F.array(
        *(
            F.hypot(F.col(x) - centre_x, F.col(y) - centre_y)
            for centre_x, centre_y in centres
        )
    )
    return points.withColumn(
        "cluster", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )

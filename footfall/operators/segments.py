"""User segmentation by activity level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, count, lit, log1p

from footfall.files import materialize

SEGMENT_FEATURES = ("view_count", "click_count", "start_count", "active_days")


def segment_users(
    users: DataFrame, feature_cols: Sequence[str] = SEGMENT_FEATURES, segments: int = 4
) -> DataFrame:
    """Cluster users on log1p-scaled `feature_cols`, numbering `segment` by ascending mean of the first feature.

    Bisecting k-means initializes each split at the cluster centroid, so a few outlier bots do not get their
    own segment, as they can with distance-based initialization.
    """
    users = materialize(users.select("user_id", *feature_cols), "user-measures")
    feature_vector = array_to_vector(array(*(log1p(name) for name in feature_cols)))
    # Many users have the same low counts, so fit on distinct points weighted by user count.
    weighted_points = materialize(
        users.groupBy(*feature_cols).agg(count("*").alias("users")), "user-points"
    )
    if weighted_points.isEmpty():
        return users.withColumn("segment", lit(0))
    weighted_points = weighted_points.withColumn("features", feature_vector)
    model = BisectingKMeans(
        k=segments, weightCol="users", predictionCol="cluster", maxIter=8, seed=1
    ).fit(weighted_points)

    mean = F.sum(log1p(feature_cols[0]) * col("users")) / F.sum("users")
    ranked_clusters = (
        model.transform(weighted_points)
        .groupBy("cluster")
        .agg(mean.alias("mean"))
        .orderBy("mean")
        .take(segments)
    )
    segment = (
        array_position(lit([row.cluster for row in ranked_clusters]), col("cluster"))
        - 1
    )
    clustered = model.transform(users.withColumn("features", feature_vector))
    return clustered.select(*users.columns, segment.cast("int").alias("segment"))

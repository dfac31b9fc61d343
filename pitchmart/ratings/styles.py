"""K-means clustering of clubs by goals scored, goals conceded and draw rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from pitchmart.functions.scores import DRAW
from pitchmart.model.archive import archive_sides
from pitchmart.storage.scratch import checkpoint_and_measure

FEATURES = ["avg_for", "avg_against", "draw_rate"]
MIN_MATCHES = 20
NUM_CLUSTERS = 4


def build_club_profiles(
    archive_results: DataFrame, min_matches: int = MIN_MATCHES
) -> DataFrame:
    """Compute mean goals for, mean goals against and draw rate for clubs with at least `min_matches` matches."""
    profiles = (
        archive_sides(archive_results)
        .groupBy("team_api_id")
        .agg(
            count("*").alias("played"),
            avg("goals_for").alias("avg_for"),
            avg("goals_against").alias("avg_against"),
            avg((col("outcome") == DRAW).cast("int")).alias("draw_rate"),
        )
    )
    return profiles.where(col("played") >= min_matches)


def cluster_styles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Add a `cluster` column by running k-means on the features, standardized to mean 0 and variance 1."""
    profiles, feature_stats = checkpoint_and_measure(
        profiles,
        **{f"mean_{name}": avg(name) for name in FEATURES},
        **{f"spread_{name}": stddev_pop(name) for name in FEATURES},
    )
    if not any(feature_stats[f"spread_{name}"] for name in FEATURES):
        return profiles.withColumn("cluster", lit(0))
    scaled_features = [
        (
            (col(name) - feature_stats[f"mean_{name}"]) / stddev
            if (stddev := feature_stats[f"spread_{name}"])
            else lit(0.0)
        )
        for name in FEATURES
    ]
    vectorized = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # One initialization step per cluster finds every centroid even when there are only a few distinct profiles.
    model = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=2**31 - 1,
        seed=seed,
        predictionCol="cluster",
    ).fit(vectorized)
    return model.transform(vectorized).drop("features")

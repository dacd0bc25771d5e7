"""Cluster wrestlers by the result types of their wins."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, array_position, col, count, count_if

from boutbook.sources.scratch import materialize, materialize_measured
from boutbook.sources.tables import run_concurrently

# The result types counted towards each style feature.
STYLES = {
    "fall_share": ["fall"],
    "bonus_share": ["maj", "tech"],
    "decision_share": ["dec"],
}
# K-means can converge to a poor local optimum, so fit this many models and keep the lowest-cost one.
NUM_RESTARTS = 5


def cluster_wrestler_styles(
    matches_df: DataFrame, num_clusters: int = 3, min_wins: int = 5
) -> DataFrame:
    """Cluster wrestlers with at least ``min_wins`` wins by their fall, bonus and decision shares.

    Clusters are numbered in descending order of fall share.
    """
    result_type = col("type")
    wins = count("*")
    shares = (
        (count_if(result_type.isin(names)) / wins).alias(style)
        for style, names in STYLES.items()
    )
    profiles_df, metrics = materialize_measured(
        matches_df.select(
            "match_id", col("w_wrestler_id").alias("wrestler_id"), result_type
        )
        .dropna()
        .filter(result_type.isin([name for names in STYLES.values() for name in names]))
        .distinct()
        .groupBy("wrestler_id")
        .agg(wins.alias("wins"), *shares)
        .filter(col("wins") >= min_wins),
        rows=count("*"),
    )
    centers = (
        _fit_cluster_centers(profiles_df, num_clusters)
        if metrics["rows"]
        else [[0.0] * len(STYLES)]
    )
    distances = array(
        *(
            sum((col(style) - coord) ** 2 for style, coord in zip(STYLES, center))
            for center in centers
        )
    )
    nearest_cluster = array_position(distances, array_min(distances)) - 1
    return profiles_df.withColumn("cluster_id", nearest_cluster.cast("int"))


def _fit_cluster_centers(
    profiles_df: DataFrame, num_clusters: int
) -> list[list[float]]:
    features_df = VectorAssembler(
        inputCols=list(STYLES), outputCol="features"
    ).transform(materialize(profiles_df.groupBy(*STYLES).count()))
    fit_tasks = {
        str(seed): partial(
            KMeans(k=num_clusters, weightCol="count", seed=seed).fit, features_df
        )
        for seed in range(NUM_RESTARTS)
    }
    models = run_concurrently(profiles_df.sparkSession, fit_tasks).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (center.tolist() for center in best_model.clusterCenters()), reverse=True
    )

"""Clustering of consumer clients by behaviour."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    stddev_pop,
    struct,
)

from hoptrail.model import COMMIT, CONSUME, GROUP_OFFSET_KEYS
from hoptrail.operators.joins import salted_join
from hoptrail.operators.traces import deduplicate_traces, has_offset_keys, is_type
from hoptrail.session import materialize

log = logging.getLogger(__name__)

NUM_PROFILES = 4
# K-means can converge to a poor local optimum. It is restarted until at most this fraction of the
# variance is unexplained, or MAX_STARTS is exhausted, which is reported.
EARLY_STOP_THRESHOLD = 0.5
MAX_STARTS = 20
# Each run stops when its centroids converge, usually well before this limit.
MAX_ITERATIONS = 1_000
POINTS_PER_PARTITION = 500_000


def compute_client_features(traces: DataFrame) -> DataFrame:
    """Compute the read count, reread share and commits per read for each client with at least one read."""
    is_read = is_type(CONSUME) & has_offset_keys()
    record_counts = (
        deduplicate_traces(traces, CONSUME, COMMIT)
        .filter("client_id IS NOT NULL")
        .groupBy("client_id", *GROUP_OFFSET_KEYS)
        .agg(
            count_if(is_read).alias("reads"), count_if(is_type(COMMIT)).alias("commits")
        )
    )
    client_counts = record_counts.groupBy("client_id").agg(
        F.sum("reads").alias("consumes"),
        expr("count_if(reads > 0)").alias("records"),
        F.sum("commits").alias("commits"),
    )
    return client_counts.filter("consumes > 0").selectExpr(
        "client_id",
        "consumes",
        "1 - records / consumes AS repeat_share",
        "commits / consumes AS commit_ratio",
    )


def assign_profiles(
    client_features: DataFrame, num_profiles: int = NUM_PROFILES
) -> DataFrame:
    """Add ``profile``: each client's k-means cluster, fitted on the standardised ``compute_client_features`` output."""
    clients = materialize(client_features)
    feature_columns = [F.log("consumes"), col("repeat_share"), col("commit_ratio")]
    clients = clients.withColumn(
        "point", _standardise_features(clients, feature_columns)
    )
    points = materialize(
        clients.groupBy("point").agg(count("*").cast("double").alias("clients"))
    )
    squared_norm = aggregate("point", lit(0.0), lambda acc, x: acc + x * x)
    num_points, total_sum_of_squares = points.agg(
        count("*"), F.sum(col("clients") * squared_norm)
    ).first()
    if num_points <= num_profiles:
        assignments = points.select(
            "point", (row_number().over(Window.orderBy("point")) - 1).alias("profile")
        )
        return salted_join(
            clients, assignments, ["point"], "inner", by=["client_id"]
        ).drop("point")

    # Seeded initialisation depends on partitioning and row order, so make both deterministic.
    partitioned = points.repartition(
        num_points // POINTS_PER_PARTITION + 1, "point"
    ).sortWithinPartitions("point")
    features = array_to_vector("point").alias("features")
    model = _fit_best_kmeans(
        materialize(partitioned).select(features, "clients"),
        num_profiles,
        total_sum_of_squares,
    )
    return model.transform(clients.select("*", features)).drop("point", "features")


def _standardise_features(df: DataFrame, feature_columns: list[Column]) -> Column:
    stats = df.agg(
        *[struct(avg(c), stddev_pop(c), F.min(c) < F.max(c)) for c in feature_columns]
    ).first()
    # Round off floating-point noise caused by Spark's nondeterministic aggregation order.
    z_scores = [
        F.round((feature - mean) / stddev, 9) if has_variance else lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(feature_columns, stats)
    ]
    return array(*z_scores)


def _fit_best_kmeans(
    points: DataFrame, num_profiles: int, total_sum_of_squares: float
) -> KMeansModel:
    attempts = []
    for seed in range(MAX_STARTS):
        kmeans = KMeans(
            k=num_profiles,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            weightCol="clients",
            predictionCol="profile",
        )
        model = kmeans.fit(points)
        empty_clusters = num_profiles - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        attempts.append((empty_clusters, model.summary.trainingCost, seed, model))
        if (
            not empty_clusters
            and model.summary.trainingCost
            <= EARLY_STOP_THRESHOLD * total_sum_of_squares
        ):
            return model
    empty_clusters, cost, _, model = min(attempts)
    if empty_clusters:
        raise RuntimeError(
            f"None of {MAX_STARTS} starts of k-means filled all {num_profiles} profiles"
        )
    log.warning(
        "The clients form no clear profiles: %.0f%% of their variance is unexplained",
        100 * cost / total_sum_of_squares,
    )
    return model

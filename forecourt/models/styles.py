"""Cluster dealers with k-means on inventory size, price cut rate and turnover speed."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.dealers import aggregate_dealer_offers, aggregate_dealer_totals
from forecourt.session import cached, materialize, run_concurrently


def cluster_dealers(
    offers: DataFrame, num_clusters: int = 4, min_cars: int = 5, restarts: int = 4
) -> DataFrame:
    """Assign a cluster ID (`style`) to each dealer with at least `min_cars` offers.

    K-means can converge to a poor local optimum, so the lowest-cost fit of `restarts` runs is used.
    """
    cut_share = (F.col("cars_with_cut") / F.col("unique_cars")).alias("cut_share")
    dealers = materialize(
        aggregate_dealer_totals(aggregate_dealer_offers(offers))
        .filter(F.col("unique_cars") >= min_cars)
        .select("creator_name", "unique_cars", cut_share, "mean_days_listed")
    )
    features = _standardize_features(
        dealers, [F.log("unique_cars"), F.col("cut_share"), F.col("mean_days_listed")]
    )
    if not features:
        return dealers.withColumn("style", F.lit(0))
    features_df = dealers.withColumn("features", array_to_vector(F.array(*features)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=100, predictionCol="style"
        ).fit(features_df)

    with cached(features_df):
        models = run_concurrently(
            offers.sparkSession, *[partial(fit, seed) for seed in range(restarts)]
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant ones."""
    stats = [F.struct(F.avg(x), F.stddev_pop(x), F.max(x) > F.min(x)) for x in features]
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(
            features, df.agg(*stats).first()
        )
        if has_variance
    ]

"""Estimate each dealer's price premium or discount relative to comparable cars.

Log prices are modelled as a per-segment intercept plus a ridge-penalised dealer effect. Given the
effects, the optimal intercept is the segment's mean residual. Substituting it leaves a symmetric
positive definite system in the effects alone, which is solved with the Chronopoulos and Gear (1989)
variant of preconditioned conjugate gradients: one pass over the data and one reduction per
iteration. The matrix would have an entry for every pair of dealers in a segment, so the solver is
matrix-free and all vectors are DataFrames.
"""

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from forecourt.functions.offers import has_dealer, is_priced_listing
from forecourt.operators.medians import compute_exact_medians
from forecourt.operators.relational import skew_aware_join
from forecourt.schemas import SEGMENT
from forecourt.session import materialize, new_scratch_dir
from forecourt.sources import files
from forecourt.sources.tables import store

_MAX_ITERATIONS = 1000


def dealer_price_premium(
    offers: DataFrame, penalty: float = 5.0, tolerance: float = 1e-9
) -> DataFrame:
    """Return each dealer's `price_factor`, where 1.05 means a five percent premium.

    The solver iterates until every effect (the log of the factor) is within `tolerance` of the
    exact solution.
    """
    car_count = F.col("cars")
    segment_dealer_stats = _aggregate_by_segment_dealer(offers)
    mean_log_price = F.col("mean_log_price")
    dealers = materialize(
        skew_aware_join(
            segment_dealer_stats,
            _segment_means(segment_dealer_stats, mean_log_price),
            SEGMENT,
        )
        .groupBy("creator_name")
        .agg(
            F.sum(car_count).alias("observations"),
            (
                F.sum(car_count * (1 - car_count / F.col("segment_cars"))) + penalty
            ).alias("diagonal"),
            F.lit(0.0).alias("effect"),
            F.sum(car_count * (mean_log_price - F.col("mean"))).alias("residual"),
        )
    )
    if not dealers.isEmpty():
        dealers = _solve_dealer_effects(
            segment_dealer_stats, dealers, penalty, tolerance
        )
    return dealers.select(
        "creator_name", "observations", F.exp("effect").alias("price_factor")
    )


def _aggregate_by_segment_dealer(offers: DataFrame) -> DataFrame:
    """Return the car count (`cars`) and mean log price per segment and dealer."""
    prices = offers.filter(is_priced_listing() & has_dealer())
    return materialize(
        compute_exact_medians(
            prices, [*SEGMENT, "creator_name", "offer_url"], "offer_price"
        )
        .groupBy(*SEGMENT, "creator_name")
        .agg(F.count("*").alias("cars"), F.avg(F.log("median")).alias("mean_log_price"))
    )


def _segment_means(segment_dealer_stats: DataFrame, value: Column) -> DataFrame:
    """Return the car-weighted `mean` of `value` per segment, using map-side partial aggregation."""
    mean = F.sum(F.col("cars") * value) / F.sum("cars")
    return segment_dealer_stats.groupBy(*SEGMENT).agg(
        mean.alias("mean"), F.sum("cars").alias("segment_cars")
    )


def _with_matvec_product(
    dealers: DataFrame, vector: Column, segment_dealer_stats: DataFrame, penalty: float
) -> DataFrame:
    """Add `image`, the product of the system matrix and a vector indexed by dealer.

    A broadcast goes through the driver on every iteration, so only the vector may be broadcast,
    if Spark finds it small enough. The segment-dealer statistics, segment means and other dealer
    columns stay on the executors.
    """
    stats_with_vector = segment_dealer_stats.join(
        dealers.select("creator_name", vector.alias("x")), "creator_name"
    )
    weighted_sums = (
        skew_aware_join(
            segment_dealer_stats,
            _segment_means(stats_with_vector, F.col("x")).hint("shuffle_hash"),
            SEGMENT,
        )
        .groupBy("creator_name")
        .agg(F.sum(F.col("cars") * F.col("mean")).alias("image"))
    )
    matvec = (F.col("observations") + penalty) * vector - F.col("image")
    return weighted_sums.join(dealers.hint("merge"), "creator_name").withColumn(
        "image", matvec
    )


def _solve_dealer_effects(
    segment_dealer_stats: DataFrame,
    dealers: DataFrame,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Solve for each dealer's `effect` by conjugate gradients, until `residual` is negligible."""
    residual = F.col("residual")
    matvec = F.col("image")
    preconditioned_residual = residual / F.col("diagonal")
    metrics = (
        F.sum(preconditioned_residual * residual).alias("energy"),
        F.sum(preconditioned_residual * matvec).alias("curvature"),
        F.max(F.abs(residual)).alias("largest_residual"),
    )
    dealers = dealers.withColumns(
        {"direction": F.lit(0.0), "direction_image": F.lit(0.0)}
    )
    prev_energy = prev_step_size = math.inf
    scratch_dir = new_scratch_dir(segment_dealer_stats.sparkSession)
    for iteration in range(_MAX_ITERATIONS):
        observation = Observation()
        # Each iteration reads only the previous output, so alternate between two directories.
        with_matvec = _with_matvec_product(
            dealers, preconditioned_residual, segment_dealer_stats, penalty
        ).observe(observation, *metrics)
        dealers = store(with_matvec, f"{scratch_dir}/{iteration % 2}")
        files.remove_at_exit(segment_dealer_stats.sparkSession, scratch_dir)
        energy = observation.get["energy"]
        curvature = observation.get["curvature"]
        # The matrix is diagonally dominant by a margin of `penalty`, which bounds the error.
        if observation.get["largest_residual"] <= penalty * tolerance:
            return dealers

        beta = energy / prev_energy
        step_size = energy / (curvature - beta * energy / prev_step_size)
        direction = preconditioned_residual + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("direction_image")
        dealers = dealers.select(
            "creator_name",
            "observations",
            "diagonal",
            (F.col("effect") + step_size * direction).alias("effect"),
            (residual - step_size * direction_matvec).alias("residual"),
            direction.alias("direction"),
            direction_matvec.alias("direction_image"),
        )
        prev_energy, prev_step_size = energy, step_size
    raise RuntimeError(
        f"The dealer effects did not converge within {_MAX_ITERATIONS} steps."
    )

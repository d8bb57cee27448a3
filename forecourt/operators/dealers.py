"""Compute dealer pricing metrics and cluster dealers into local market areas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.offers import has_dealer, has_price, has_segment, has_url
from forecourt.functions.times import calendar_days_between
from forecourt.operators.components import connected_components
from forecourt.operators.grid import SpatialGrid
from forecourt.operators.guide import get_dealer_locations
from forecourt.operators.medians import compute_exact_medians
from forecourt.operators.relational import skew_aware_join, greatest_row
from forecourt.session import materialize


def _filter_priced_offers(offers: DataFrame) -> DataFrame:
    return offers.filter(has_dealer() & has_url() & has_price())


def aggregate_dealer_offers(offers: DataFrame) -> DataFrame:
    """Compute `days_listed`, the count of price `rises` and percentage `cuts` per dealer and offer."""
    offer_keys = ("creator_name", "offer_url")
    observations = greatest_row(
        _filter_priced_offers(offers),
        [*offer_keys, "query_dttm"],
        ["offer_number", "offer_price"],
    )
    old_price = F.col("previous_price")
    new_price = F.col("offer_price")
    return (
        observations.withColumn(
            "previous_price",
            F.lag(new_price).over(
                Window.partitionBy(*offer_keys).orderBy("query_dttm")
            ),
        )
        .groupBy(*offer_keys)
        .agg(
            F.min("query_dttm").alias("first_seen"),
            F.max("query_dttm").alias("last_seen"),
            F.count_if(new_price > old_price).alias("rises"),
            F.collect_list(
                F.when(
                    new_price < old_price, 100.0 * (old_price - new_price) / old_price
                )
            ).alias("cuts"),
        )
        .withColumn("days_listed", calendar_days_between("first_seen", "last_seen"))
        .select("creator_name", "days_listed", "rises", "cuts")
    )


def aggregate_dealer_totals(offer_stats: DataFrame) -> DataFrame:
    """Roll up the output of `aggregate_dealer_offers` to one row per dealer."""
    return offer_stats.groupBy("creator_name").agg(
        F.count("*").alias("unique_cars"),
        F.sum(F.size("cuts")).alias("price_cuts"),
        F.sum("rises").alias("price_rises"),
        F.count_if(F.size("cuts") > 0).alias("cars_with_cut"),
        F.avg("days_listed").alias("mean_days_listed"),
    )


def dealer_scorecard(offers: DataFrame) -> DataFrame:
    """Return each dealer's car and brand counts, mean days listed and price change metrics."""
    offer_stats = materialize(aggregate_dealer_offers(offers))
    price_cuts = offer_stats.select("creator_name", F.explode("cuts").alias("cut"))
    brand_counts = (
        _filter_priced_offers(offers)
        .filter(has_segment())
        .groupBy("creator_name")
        .agg(F.count_distinct("brand").alias("brands"))
    )
    return (
        aggregate_dealer_totals(offer_stats)
        .join(brand_counts, "creator_name", "left")
        .join(
            compute_exact_medians(price_cuts, ["creator_name"], "cut"),
            "creator_name",
            "left",
        )
        .select(
            "creator_name",
            "unique_cars",
            F.coalesce("brands", F.lit(0)).alias("brands"),
            "price_cuts",
            "price_rises",
            "cars_with_cut",
            F.col("median").alias("median_cut_percent"),
            "mean_days_listed",
        )
    )


def dealer_market_areas(
    dealers: DataFrame, offers: DataFrame, radius_km: float = 25.0
) -> DataFrame:
    """Assign each dealer with a known location to a market area.

    An area is a connected component of the graph that links dealers at most `radius_km` apart. It
    is labelled with its minimum dealer name and reports its dealer and distinct offer counts.
    """
    grid = SpatialGrid(radius_km)
    locations = materialize(
        get_dealer_locations(dealers)
        .filter(has_dealer())
        .withColumn("cell", grid.cube())
    )
    cell_components = connected_components(grid.linked_cells(locations))
    dealer_markets = materialize(
        skew_aware_join(
            locations,
            cell_components.withColumnRenamed("node", "cell"),
            ["cell"],
            "left",
        ).select(
            "creator_name", F.to_json(F.coalesce("component", "cell")).alias("market")
        )
    )
    areas = dealer_markets.groupBy("market").agg(
        F.min("creator_name").alias("area"), F.count("*").alias("area_dealers")
    )
    offer_counts = (
        offers.filter(has_url())
        .join(dealer_markets, "creator_name")
        .groupBy("market")
        .agg(F.count_distinct("offer_url").alias("area_cars"))
    )
    return skew_aware_join(
        dealer_markets, areas.join(offer_counts, "market", "left"), ["market"]
    ).select(
        F.col("creator_name").alias("dealer_name"),
        "area",
        "area_dealers",
        F.coalesce("area_cars", F.lit(0)).alias("area_cars"),
    )

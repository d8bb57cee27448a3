"""Find each offer's cheapest nearby competitor without a pairwise self-join within each segment.

Each box of a spatial grid gets a shortlist of candidate competitors for the offers inside it. Once
two dealers are within range of the entire box, at least one of them competes with every offer in
it, so more expensive candidates can be pruned. Boxes with oversized shortlists are subdivided.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.geo import distance_km
from forecourt.operators.grid import MAX_GRID_LEVEL, SpatialGrid
from forecourt.operators.guide import get_dealer_locations
from forecourt.operators.relational import (
    skew_aware_join,
    min_row_per_key,
    bloom_prefilter,
)
from forecourt.schemas import SEGMENT
from forecourt.session import materialize, run_concurrently

_COMPETITOR_ALIASES = {
    "offer_url": "rival_url",
    "offer_price": "rival_price",
    "creator_name": "rival_dealer",
    "place": "origin",
}
_PRICE_ORDER = ("rival_price", "rival_url")
_BOX_KEYS = (*SEGMENT, "cube")

# Shortlists up to this size are compared directly with every offer in their box.
_MAX_SHORTLIST_SIZE = 32


def cheaper_nearby(
    current_offers: DataFrame, dealers: DataFrame, radius_km: float = 100.0
) -> DataFrame:
    """Find each offer's cheapest lower-priced competitor.

    A competitor is an offer in the same segment from another dealer within `radius_km`.
    """
    grid = SpatialGrid(radius_km)
    offer_cols = ("offer_url", "creator_name", "offer_price")
    locations = get_dealer_locations(dealers)
    offers_with_location = skew_aware_join(
        current_offers.select(*offer_cols, *SEGMENT), locations, ["creator_name"]
    )
    nearby_boxes = grid.boxes_around(locations).select(
        "origin", "cube", grid.covers_box().alias("covers")
    )
    located_offers, boxes_in_range = run_concurrently(
        current_offers.sparkSession,
        lambda: materialize(offers_with_location),
        lambda: materialize(nearby_boxes),
    )
    pairs_by_level = [
        skew_aware_join(
            located_offers.withColumn("cube", grid.cube(level=level)),
            shortlists,
            _BOX_KEYS,
        )
        for level, shortlists in enumerate(
            _build_shortlists_by_level(located_offers, boxes_in_range, grid)
        )
    ]
    competitors = (
        reduce(DataFrame.unionByName, pairs_by_level)
        .withColumn("distance_km", distance_km(F.col("place"), F.col("origin")))
        .filter(F.col("rival_dealer") != F.col("creator_name"))
        .filter(F.col("rival_price") < F.col("offer_price"))
        .filter(F.col("distance_km") <= radius_km)
    )
    cheapest = min_row_per_key(
        competitors, offer_cols, [*_PRICE_ORDER, "rival_dealer", "distance_km"]
    )
    distance = F.round("distance_km", 3).alias("distance_km")
    return cheapest.select(
        *offer_cols, "rival_url", "rival_dealer", "rival_price", distance
    )


def _build_shortlists_by_level(
    located_offers: DataFrame, boxes_in_range: DataFrame, grid: SpatialGrid
) -> list[DataFrame]:
    """Return, for each grid level, the shortlists of boxes that need no further subdivision."""
    competitors = located_offers.withColumnsRenamed(_COMPETITOR_ALIASES)
    cheapest_per_dealer = min_row_per_key(
        competitors, [*SEGMENT, "rival_dealer"], [*_PRICE_ORDER, "origin"]
    )
    top_per_location = _keep_two_cheapest(cheapest_per_dealer, *SEGMENT, "origin").drop(
        "rank"
    )
    offer_boxes = located_offers.withColumn("cube", grid.cube())
    candidates = bloom_prefilter(
        skew_aware_join(top_per_location, boxes_in_range, ["origin"]),
        offer_boxes,
        _BOX_KEYS,
    )
    finalized = []
    for level in range(MAX_GRID_LEVEL + 1):
        shortlists = materialize(_prune_candidates(candidates))
        oversized_boxes = (
            shortlists.groupBy(*_BOX_KEYS)
            .count()
            .filter(F.col("count") > _MAX_SHORTLIST_SIZE)
        )
        if level == MAX_GRID_LEVEL or oversized_boxes.isEmpty():
            break
        finalized.append(
            skew_aware_join(shortlists, oversized_boxes, _BOX_KEYS, "left_anti")
        )
        to_subdivide = skew_aware_join(
            shortlists, oversized_boxes, _BOX_KEYS, "left_semi"
        )
        candidates = grid.smaller_boxes(to_subdivide, located_offers, level, SEGMENT)
        candidates = candidates.withColumn("covers", grid.covers_box()).drop("box")
    return [*finalized, shortlists]


def _keep_two_cheapest(competitors: DataFrame, *keys: str) -> DataFrame:
    # Spark applies a limit on row_number in each task before the shuffle.
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*_PRICE_ORDER))
    return competitors.withColumn("rank", rank).filter(F.col("rank") <= 2)


def _prune_candidates(candidates: DataFrame) -> DataFrame:
    """Drop candidates priced above the second-cheapest one whose radius covers the entire box."""
    second_cheapest = _keep_two_cheapest(
        candidates.filter("covers"), *_BOX_KEYS
    ).filter(F.col("rank") == 2)
    upper_bounds = second_cheapest.select(
        *_BOX_KEYS, F.struct(*_PRICE_ORDER).alias("limit")
    )
    is_within_bound = F.col("limit").isNull() | (
        F.struct(*_PRICE_ORDER) <= F.col("limit")
    )
    return (
        skew_aware_join(candidates, upper_bounds, _BOX_KEYS, "left")
        .filter(is_within_bound)
        .drop("limit", "covers")
    )

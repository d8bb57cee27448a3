"""Data mart for BI tools: a daily offer fact table and its dimension tables."""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.offers import has_price, has_segment
from forecourt.functions.times import month_key
from forecourt.operators import cleaning, guide
from forecourt.operators.relational import skew_aware_join
from forecourt.schemas import SEGMENT
from forecourt.session import materialize, run_concurrently, sortable_splits
from forecourt.sources.tables import store
from forecourt.sources.warehouse import Warehouse

# Key columns of each dimension table.
_DIMENSION_KEYS = {
    "cars": ("car_url",),
    "segments": SEGMENT,
    "dealers": ("dealer_name", "iso_code", "city"),
}


def build_mart(
    warehouse: Warehouse, offers: DataFrame, dealers: DataFrame
) -> DataFrame:
    """Overwrite the tables under `mart` and return the union of stored facts and quarantined rows.

    `facts` has one row per offer and day and is partitioned by month. Each fact joins to one row
    in each of `cars`, `segments` and `dealers`. Rows still missing a segment or a price are written
    to `quarantine`.
    """
    enriched_df = materialize(_enrich_offer_days(offers, dealers))
    is_ok = F.col("verdict") == "ok"
    valid_df = enriched_df.filter(is_ok).withColumn("ym", month_key(F.col("day")))
    facts = store(valid_df, warehouse.path("mart/facts"), partition_by=["ym"]).drop(
        "ym"
    )
    date_ranges = _dimension_date_ranges(facts)
    for name, key in _DIMENSION_KEYS.items():
        dimension_df = date_ranges.filter(F.col("dimension") == name).select(
            *key, "first_day", "last_day"
        )
        store(dimension_df, warehouse.path(f"mart/{name}"))
    return facts.union(
        store(enriched_df.filter(~is_ok), warehouse.path("mart/quarantine"))
    )


def _dimension_date_ranges(facts: DataFrame) -> DataFrame:
    """Compute the first and last day for every key of each `dimension` in one scan of the facts."""
    keys = list(_DIMENSION_KEYS.values())
    labels = [
        F.when(F.grouping(key[0]) == 0, name) for name, key in _DIMENSION_KEYS.items()
    ]
    date_ranges = facts.groupingSets(keys, *chain(*keys)).agg(
        F.coalesce(*labels).alias("dimension"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    # Each task holds the keys of all dimensions in memory at once.
    with sortable_splits(facts.sparkSession):
        return materialize(date_ranges)


def _enrich_offer_days(offers: DataFrame, dealers: DataFrame) -> DataFrame:
    """Return one row per offer and day with its imputed segment, car and canonical dealer."""
    valid_dealers = (
        guide.validate_dealer_guide(dealers)
        .filter(F.col("verdict") == "accepted")
        .drop("verdict")
    )
    # Reuse the photo scan to find skewed offers and offers that need segment imputation.
    extra_aggs = F.count("*").alias("count"), F.bool_or(~has_segment()).alias(
        "lacks_segment"
    )
    with sortable_splits(offers.sparkSession):
        photos = cleaning.materialize_photo_first_seen(offers, *extra_aggs)
    # Materialize the dealer lookups so their sizes are known and small ones join without a shuffle.
    cars, suggestions, dealer_locations = run_concurrently(
        offers.sparkSession,
        lambda: cleaning.group_offers_by_car(offers, photos=photos),
        lambda: materialize(guide.unknown_dealer_matches(offers, dealers)),
        lambda: materialize(valid_dealers),
    )
    segment = F.struct(*SEGMENT)
    imputed_segments = (
        cleaning.fill_missing_segments(offers, lacking=photos.filter("lacks_segment"))
        .filter(has_segment())
        .groupBy("offer_url")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("query_dttm", segment))).alias(
                "donors"
            )
        )
    )
    offer_lookup = cars.select("offer_url", "original_url").join(
        imputed_segments, "offer_url", "left"
    )

    daily_df = cleaning.dedupe_daily_offers(offers, counts=photos)
    # With one row per offer and day the join key is not skewed, so the partitioning can be reused.
    daily_df = daily_df.join(offer_lookup.hint("shuffle_hash"), "offer_url")
    imputed_segment = F.when(~has_segment(), F.try_element_at("donors", "query_dttm"))
    daily_df = daily_df.withColumn("segment", F.coalesce(imputed_segment, segment))
    daily_df = daily_df.withColumns({name: F.col("segment")[name] for name in SEGMENT})
    joined_df = skew_aware_join(daily_df, suggestions, ["creator_name"], "left")
    resolved_df = joined_df.withColumn(
        "dealer_name", F.coalesce("suggested_name", "creator_name")
    )
    verdict = (
        F.when(~has_segment(), "no_segment")
        .when(~has_price(), "no_price")
        .otherwise("ok")
    )
    return skew_aware_join(
        resolved_df, dealer_locations, ["dealer_name"], "left"
    ).select(
        "offer_url",
        "day",
        F.col("original_url").alias("car_url"),
        *SEGMENT,
        "dealer_name",
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("iso_code", "city")],
        "offer_price",
        verdict.alias("verdict"),
    )

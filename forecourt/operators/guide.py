"""Validation and lookups for the dealer guide, a manually maintained reference table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.geo import is_valid_coordinate, make_geo_point
from forecourt.functions.offers import has_dealer, has_url
from forecourt.functions.text import normalize_name
from forecourt.operators.relational import skew_aware_join, min_row_per_key
from forecourt.operators.spelling import fuzzy_match_names
from forecourt.schemas import DEALERS
from forecourt.session import materialize


def validate_dealer_guide(dealers: DataFrame) -> DataFrame:
    """Deduplicate the guide, adding each row's count (`copies`) and validation status (`verdict`)."""
    distinct_entries = dealers.groupBy(*DEALERS.names).agg(F.count("*").alias("copies"))
    version_counts = distinct_entries.groupBy("dealer_name").agg(
        F.count("copies").alias("versions")
    )
    validation_status = (
        F.when(F.trim("dealer_name") == "", "blank_name")
        .when(F.col("versions") > 1, "conflict")
        .when(is_valid_coordinate(F.col("lat"), F.col("lon")), "accepted")
        .otherwise("bad_position")
    )
    joined = skew_aware_join(distinct_entries, version_counts, ["dealer_name"])
    return joined.select(*DEALERS.names, "copies", validation_status.alias("verdict"))


def with_region(offers: DataFrame, dealers: DataFrame) -> DataFrame:
    """Add the dealer's `iso_code` from the guide: the minimum if several match, or '' if none do."""
    regions = dealers.groupBy(F.col("dealer_name").alias("creator_name")).agg(
        F.min("iso_code").alias("iso_code")
    )
    return skew_aware_join(offers, regions, ["creator_name"], "left").fillna(
        {"iso_code": ""}
    )


def get_dealer_locations(dealers: DataFrame) -> DataFrame:
    """Return the minimum valid `place` per `creator_name`, treating (0, 0) as missing."""
    lat, lon = F.col("lat"), F.col("lon")
    return (
        dealers.filter(is_valid_coordinate(lat, lon) & ((lat != 0) | (lon != 0)))
        .groupBy(F.col("dealer_name").alias("creator_name"))
        .agg(F.min(make_geo_point(lat, lon)).alias("place"))
    )


def unknown_dealer_matches(offers: DataFrame, dealers: DataFrame) -> DataFrame:
    """Return dealers missing from the guide, with the closest guide name within edit distance 2.

    Names are normalized for case and whitespace before matching. Ties go to the name that sorts
    first.
    """
    guide_names = dealers.select("dealer_name")
    unmatched_dealers = materialize(
        offers.filter(has_dealer())
        .join(guide_names.toDF("creator_name"), "creator_name", "left_anti")
        .groupBy("creator_name")
        .agg(
            F.count_distinct(F.when(has_url(), F.col("offer_url"))).alias("unique_cars")
        )
        .withColumn("misspelt", normalize_name(F.col("creator_name")))
    )
    name_lookup = guide_names.groupBy(
        normalize_name(F.col("dealer_name")).alias("known")
    ).agg(F.min("dealer_name").alias("suggested_name"))
    matches = fuzzy_match_names(
        unmatched_dealers.select("misspelt"), name_lookup.select("known")
    )
    best_matches = min_row_per_key(
        skew_aware_join(matches, name_lookup, ["known"]),
        ["misspelt"],
        ["distance", "suggested_name"],
    )
    return skew_aware_join(
        unmatched_dealers, best_matches, ["misspelt"], "left"
    ).select("creator_name", "unique_cars", "suggested_name", "distance")

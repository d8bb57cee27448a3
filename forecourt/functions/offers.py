"""Predicates and price calculations for the offer table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sort key for an offer's rows; the row that sorts last is the latest observation.
OBSERVATION_ORDER = ("query_dttm", "offer_number", "offer_price")


def has_url() -> Column:
    """Check whether the row has an offer URL; padding rows do not."""
    return F.col("offer_url") != ""


def has_segment() -> Column:
    """Check whether the row was loaded with its segment (brand, model and body)."""
    return F.col("brand") != ""


def has_price() -> Column:
    """Check whether the row has a price; missing prices are stored as 0."""
    return F.col("offer_price") > 0


def has_dealer() -> Column:
    """Check whether the row has a seller name."""
    return F.col("creator_name") != ""


def is_priced_listing() -> Column:
    """Check whether the row has the segment, URL and price required for market metrics."""
    return has_segment() & has_url() & has_price()


def price_or_null() -> Column:
    """Return the row's price, or null if it is missing."""
    return F.when(has_price(), F.col("offer_price"))


def percent_change(previous: Column, current: Column) -> Column:
    """Compute the percent change, rounded half to even to two decimals; 0 if no previous price."""
    percent = (current - previous).cast("double") * 100 / previous
    # A tiny decrease rounds to -0.0; adding zero normalizes it to 0.0.
    return F.when(previous > 0, F.rint(percent * 100) / 100 + 0.0).otherwise(0.0)

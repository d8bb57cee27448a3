"""Queries on prices, turnover and dealers."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import dealers, history, market, rivals, trends, turnover
from forecourt.sources.inputs import InputTables


def price_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each offer's price history, with one row per period of unchanged price."""
    return history.price_periods(InputTables(spark, sf_dir).offer_history())


def availability_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each offer's availability changes with the duration of the previous state."""
    return history.availability_changes(InputTables(spark, sf_dir).offer_history())


def snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the offers added, removed and repriced between consecutive snapshots of a segment."""
    return turnover.snapshot_diff(InputTables(spark, sf_dir).offer_history())


def listing_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return when each offer was listed, delisted and relisted."""
    return turnover.listing_spells(InputTables(spark, sf_dir).offer_history())


def offer_survival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's offer survival curve, treating active offers as right-censored."""
    return turnover.offer_survival(InputTables(spark, sf_dir).offer_history())


def matched_price_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's chained price index from offers matched day over day."""
    return trends.matched_price_index(InputTables(spark, sf_dir).offer_history())


def bargain_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current offers priced at least 10% below their segment's median."""
    return market.bargain_offers(
        market.get_current_offers(InputTables(spark, sf_dir).offer_history())
    )


def cheaper_nearby(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each current offer's cheapest competitor in the same segment within 100 km."""
    inputs = InputTables(spark, sf_dir)
    return rivals.cheaper_nearby(
        market.get_current_offers(inputs.offer_history()), inputs.dealers()
    )


def new_vs_used_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each model's current median price for new and used cars."""
    inputs = InputTables(spark, sf_dir)
    current_offers = market.get_current_offers(inputs.offer_history())
    return market.new_vs_used_prices(current_offers, inputs.header_history())


def dealer_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each dealer's product range, time on the market and price drops."""
    return dealers.dealer_scorecard(InputTables(spark, sf_dir).offer_history())


def dealer_market_areas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group dealers into local markets: connected components with edges of at most 25 km."""
    inputs = InputTables(spark, sf_dir)
    return dealers.dealer_market_areas(inputs.dealers(), inputs.offer_history())

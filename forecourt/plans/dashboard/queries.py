"""Dashboard queries."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import publish, serving, upkeep
from forecourt.operators import (
    datasets,
    market,
    saved_filters,
    sketches,
    trends,
    turnover,
)
from forecourt.sources.inputs import InputTables
from forecourt.sources.warehouse import Warehouse


def latest_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the offers in each segment's latest snapshot."""
    return datasets.latest_offers(InputTables(spark, sf_dir).offer_history())


def price_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each row of the latest load with its previous price."""
    return datasets.price_changes(InputTables(spark, sf_dir).offer_history())


def offer_lifecycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each offer seen on the latest day with its age, last price and dealer."""
    return datasets.offer_lifecycle(InputTables(spark, sf_dir).offer_history())


def dealer_geo(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return map data: the latest load's M3 offers by dealer, segment and location."""
    inputs = InputTables(spark, sf_dir)
    return datasets.dealer_geo(inputs.offer_history(), inputs.dealers())


def sql_filtered_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the SQL views and query the latest offers for three brands and two models."""
    inputs = InputTables(spark, sf_dir)
    serving.register_views(
        inputs.offer_history(), inputs.header_history(), inputs.dealers()
    )
    return serving.query_latest_offers(
        spark, ["velmora", "dormora", "d'orvo"], ["m3", "t27"]
    )


def dashboard_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill each model's dashboard KPIs as of every past day and return the stored rows."""
    offers = InputTables(spark, sf_dir).offer_history()
    return publish.backfill_key_figures(Warehouse.scratch(spark), offers)


def price_dynamics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each segment's daily listed prices with its declared price range."""
    inputs = InputTables(spark, sf_dir)
    return trends.price_dynamics(inputs.offer_history(), inputs.header_history())


def top_models_by_liquidity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten models with the highest share of delisted offers."""
    return turnover.top_models_by_liquidity(InputTables(spark, sf_dir).offer_history())


def offers_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of current offers by region."""
    inputs = InputTables(spark, sf_dir)
    return market.offers_by_region(inputs.offer_history(), inputs.dealers())


def market_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up current offer metrics from segment level to the whole market for drill-down."""
    return market.market_rollup(
        market.get_current_offers(InputTables(spark, sf_dir).offer_history())
    )


def saved_filter_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and price statistics of the current offers matching each saved filter."""
    inputs = InputTables(spark, sf_dir)
    current_offers = market.get_current_offers(inputs.offer_history())
    return saved_filters.saved_filter_totals(inputs.saved_filters(), current_offers)


def approx_unique_cars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and rolling 30-day distinct offers per region from stored daily sketches."""
    inputs = InputTables(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    daily_sketches = upkeep.summarize_days(
        warehouse, inputs.offer_history(), inputs.dealers()
    )
    return sketches.estimate_rolling_unique_cars(daily_sketches, days=30)


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate monthly price quantiles per model, per brand and for the whole market."""
    return sketches.approx_price_quantiles(InputTables(spark, sf_dir).offer_history())

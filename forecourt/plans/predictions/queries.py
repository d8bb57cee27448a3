"""Queries that train models on the offer history. Predictions are returned with actual values."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.models import dealer_premium, fair_price, forecast, styles, week_ahead
from forecourt.sources.inputs import InputTables


def dealer_price_premium(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each dealer's price premium or discount for comparable cars."""
    return dealer_premium.dealer_price_premium(
        InputTables(spark, sf_dir).offer_history()
    )


def dealer_styles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster dealers into four groups by size, tendency to cut prices and turnover speed."""
    return styles.cluster_dealers(InputTables(spark, sf_dir).offer_history())


def fair_price_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the price of each offer from the latest two weeks, training on earlier offers."""
    return fair_price.predict_new_offer_prices(
        InputTables(spark, sf_dir).offer_history()
    )


def price_drop_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each active offer's price drop probability, as of one week ago."""
    return week_ahead.predict_price_drops(InputTables(spark, sf_dir).offer_history())


def delisting_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each active offer's delisting probability, as of one week ago."""
    return week_ahead.predict_delistings(InputTables(spark, sf_dir).offer_history())


def price_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each segment's median price and prediction interval for the held-out latest week."""
    return forecast.forecast_prices(InputTables(spark, sf_dir).offer_history())

"""Day-over-day price trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.offers import OBSERVATION_ORDER, is_priced_listing
from forecourt.functions.text import parse_header_number
from forecourt.functions.times import load_day
from forecourt.operators.relational import greatest_row
from forecourt.operators.turnover import compare_with_previous
from forecourt.schemas import SEGMENT


def _get_closing_prices(offers: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each offer's latest `price` per group and `day`."""
    priced_offers = offers.filter(is_priced_listing()).withColumn("day", load_day())
    closing_prices = greatest_row(
        priced_offers, [*group_cols, "day", "offer_url"], OBSERVATION_ORDER
    )
    return closing_prices.withColumnRenamed("offer_price", "price")


def price_dynamics(offers: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute daily price statistics per segment, joined to the day's last declared price range."""
    segment_day_keys = [*SEGMENT, "day"]
    previous_mean = F.lag("mean_price").over(
        Window.partitionBy(*SEGMENT).orderBy("day")
    )
    listed = (
        _get_closing_prices(offers, SEGMENT)
        .groupBy(*segment_day_keys)
        .agg(
            F.count("*").alias("offers"),
            F.min("price").alias("min_price"),
            F.avg("price").alias("mean_price"),
            F.max("price").alias("max_price"),
        )
        .withColumn("mean_change", F.col("mean_price") - previous_mean)
    )
    declared = greatest_row(
        headers.withColumn("day", load_day()),
        segment_day_keys,
        ["query_dttm", "min_price", "max_price"],
    ).select(
        *segment_day_keys,
        parse_header_number("min_price").alias("declared_low"),
        parse_header_number("max_price").alias("declared_high"),
    )
    return listed.join(declared, segment_day_keys, "left")


def matched_price_index(offers: DataFrame) -> DataFrame:
    """Compute a chained price index (base 100) per model from offers matched day over day.

    The index is unaffected by changes in the inventory mix. An offer whose price more than doubled
    or halved is treated as a data entry error and is not matched.
    """
    model_keys = ("brand", "model")
    price = F.col("price")
    previous_price = F.col("previous_price")
    is_plausible = F.abs(price - previous_price) <= F.least(price, previous_price)
    measures = {
        "matched_offers": F.count_if(is_plausible),
        "log_factor": F.avg(F.when(is_plausible, F.log(price / previous_price))),
    }
    log_index = F.sum("log_factor").over(Window.partitionBy(*model_keys).orderBy("day"))
    return compare_with_previous(
        _get_closing_prices(offers, model_keys), model_keys, "day", measures
    ).select(
        *model_keys,
        "day",
        "matched_offers",
        F.exp("log_factor").alias("daily_factor"),
        (100 * F.exp(log_index)).alias("price_index"),
    )

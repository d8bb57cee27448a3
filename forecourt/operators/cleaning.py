"""Clean the offer history: duplicates, missing segments, mistyped prices and reposted cars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.offers import (
    OBSERVATION_ORDER,
    has_price,
    has_segment,
    has_url,
)
from forecourt.functions.times import load_day
from forecourt.operators.components import connected_components
from forecourt.operators.relational import (
    skew_aware_join,
    max_row_per_key_partitioned,
    greatest_row,
    min_row_per_key,
    bloom_prefilter,
)
from forecourt.schemas import SEGMENT
from forecourt.session import checkpoint, materialize

# Photos shared by more offers than this are treated as stock images and not used for linking.
MAX_PHOTO_OFFERS = 20


def dedupe_daily_offers(
    offers: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Keep the latest row per offer and day, preferring rows with a segment, then with a price.

    Pass precomputed row `counts`, in the format `split_hot_keys` expects, to avoid a scan.
    """
    observations = offers.filter(has_url()).withColumns(
        {"day": load_day(), "has_segment": has_segment(), "has_price": has_price()}
    )
    order_by = [
        "has_segment",
        "has_price",
        *OBSERVATION_ORDER,
        *SEGMENT,
        "creator_name",
    ]
    merged_rows = F.count("*").alias("merged_rows")
    deduped = max_row_per_key_partitioned(
        observations, ["offer_url", "day"], order_by, merged_rows, counts=counts
    )
    return deduped.select(
        "offer_url",
        "day",
        "query_dttm",
        *SEGMENT,
        "offer_price",
        "creator_name",
        "merged_rows"
    )


def fill_missing_segments(
    offers: DataFrame, lacking: DataFrame | None = None
) -> DataFrame:
    """Return observations that lack a segment, imputed from the offer's nearest one in time.

    Ties go to the earlier observation. The segment stays null if the offer never has one. If the
    `offer_url` of every affected observation is known, pass them as `lacking` to avoid a scan.
    """
    observed_at = F.col("query_dttm")
    donor = F.when(has_segment(), F.struct(*SEGMENT, observed_at.alias("donor_dttm")))
    offers_with_url = offers.filter(has_url())
    lacking = offers_with_url.filter(~has_segment()) if lacking is None else lacking
    observations = (
        bloom_prefilter(offers_with_url, lacking, ["offer_url"])
        .groupBy("offer_url", "query_dttm")
        .agg(
            F.min(donor).alias("donor"),
            F.bool_or(~has_segment()).alias("lacks_segment"),
        )
    )

    def nearest_donor(order_by: Column) -> Column:
        window = Window.partitionBy("offer_url").orderBy(order_by)
        return F.last("donor", ignorenulls=True).over(window)

    before, after = F.col("before"), F.col("after")
    after_is_nearer = before.isNull() | (
        after["donor_dttm"] - observed_at < observed_at - before["donor_dttm"]
    )
    return (
        observations.withColumns(
            {
                "before": nearest_donor(observed_at.asc()),
                "after": nearest_donor(observed_at.desc()),
            }
        )
        .filter("lacks_segment")
        .withColumn("chosen", F.when(after_is_nearer, after).otherwise(before))
        .select("offer_url", "query_dttm", "chosen.*")
    )


def _filter_wide_price_range(offers: DataFrame, factor: float) -> DataFrame:
    """Keep all rows of offers whose max/min price ratio exceeds `factor`, with false positives."""
    # Shuffle hashes instead of the long URLs. A hash collision can only widen the price range.
    hashed = offers.withColumn("url_hash", F.xxhash64("offer_url"))
    min_price = F.min("offer_price").cast("double")
    max_price = F.max("offer_price").cast("double")
    is_wide = (max_price > min_price * factor) | (min_price < max_price / factor)
    wide_range_keys = (
        hashed.groupBy("url_hash").agg(is_wide.alias("is_wide")).filter("is_wide")
    )
    return bloom_prefilter(hashed, wide_range_keys, ["url_hash"]).drop("url_hash")


def mistyped_prices(
    offers: DataFrame, window_radius: int = 3, factor: float = 2.0
) -> DataFrame:
    """Return prices more than `factor` times above or below the offer's `usual_price`.

    `usual_price` is the rolling median over the observation and up to `window_radius` observations
    on either side. Offers with fewer than three observations are skipped.
    """
    observation_keys = ["offer_url", "query_dttm"]
    # The median lies within the offer's price range, so a narrow range cannot contain outliers.
    prices = checkpoint(
        _filter_wide_price_range(offers.filter(has_url() & has_price()), factor)
        .groupBy(*observation_keys, "offer_price")
        .agg(F.max("offer_number").alias("offer_number"))
    )
    rolling_window = (
        Window.partitionBy("offer_url")
        .orderBy("query_dttm")
        .rowsBetween(-window_radius, window_radius)
    )
    window_prices = F.col("around")
    median_low, median_high = (
        window_prices[F.shiftright(F.size(window_prices) - n, 1)].cast("double")
        for n in (1, 0)
    )
    rolling_medians = (
        greatest_row(prices, observation_keys, ["offer_number", "offer_price"])
        .withColumn(
            "around", F.sort_array(F.collect_list("offer_price").over(rolling_window))
        )
        .filter(F.size(window_prices) >= 3)
        .select(
            *observation_keys, ((median_low + median_high) / 2).alias("usual_price")
        )
    )
    price = F.col("offer_price")
    usual_price = F.col("usual_price")
    too_high = price > usual_price * factor
    too_low = price < usual_price / factor
    return (
        skew_aware_join(prices.drop("offer_number"), rolling_medians, observation_keys)
        .filter(too_high | too_low)
        .withColumn("ratio", price / usual_price)
        .withColumn("kind", F.when(too_high, "too_high").otherwise("too_low"))
    )


def materialize_photo_first_seen(offers: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Materialize the first-seen time and any `extra_aggs` per offer and photo."""
    grouped = offers.filter(has_url()).groupBy("offer_url", "image_url")
    return materialize(
        grouped.agg(F.min("query_dttm").alias("first_seen"), *extra_aggs)
    )


def link_offers_by_photo(
    photos: DataFrame, max_photo_offers: int = MAX_PHOTO_OFFERS
) -> DataFrame:
    """Like `group_offers_by_car`, but only for offers that share a photo with another offer."""
    # Linking a photo's offers to one anchor gives the same components as linking all pairs.
    anchors = (
        min_row_per_key(
            photos, ["image_url"], ["offer_url"], F.count("*").alias("offers")
        )
        .filter(
            (F.col("image_url") != "") & F.col("offers").between(2, max_photo_offers)
        )
        .select("image_url", F.col("offer_url").alias("a"))
    )
    edges = skew_aware_join(photos, anchors, ["image_url"]).select(
        "a", F.col("offer_url").alias("b")
    )
    components = connected_components(
        materialize(edges.filter(F.col("a") != F.col("b")))
    )

    members = materialize(
        skew_aware_join(photos, components.toDF("offer_url", "car"), ["offer_url"])
        .groupBy("offer_url", "car")
        .agg(F.min("first_seen").alias("first_seen"))
    )
    originals = min_row_per_key(
        members, ["car"], ["first_seen", "offer_url"], F.count("*").alias("group_size")
    ).withColumnsRenamed({"first_seen": "original_seen", "offer_url": "original_url"})
    is_repost = F.col("first_seen") > F.col("original_seen")
    return skew_aware_join(members, originals, ["car"]).select(
        "offer_url", "original_url", "group_size", is_repost.alias("is_repost")
    )


def group_offers_by_car(
    offers: DataFrame,
    max_photo_offers: int = MAX_PHOTO_OFFERS,
    photos: DataFrame | None = None,
) -> DataFrame:
    """Map each offer to the earliest offer for the same car, linked transitively by shared photos.

    Pass the output of `materialize_photo_first_seen` as `photos` to avoid recomputing it.
    """
    photos = materialize_photo_first_seen(offers) if photos is None else photos
    offer_first_seen = photos.groupBy("offer_url").agg(
        F.min("first_seen").alias("first_seen")
    )
    return offer_first_seen.join(
        link_offers_by_photo(photos, max_photo_offers), "offer_url", "left"
    ).select(
        "offer_url",
        "first_seen",
        F.coalesce("original_url", "offer_url").alias("original_url"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("is_repost", F.lit(False)).alias("is_repost"),
    )

"""Flatten stored JSON documents. Each operator parses a document once and needs no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import json_values as jv
from forecourt.functions.jsonld import UNKNOWN_NAME
from forecourt.schemas import DEFAULT_SOURCE, SEGMENT

# Maximum number of rows per page in the offer table.
MAX_OFFERS = 200

# Prices with no currency default to Russian roubles.
DEFAULT_CURRENCY = "RUR"

_OFFER_SCHEMA = (
    "struct<url:variant, price:variant, availability:variant, priceCurrency:variant, "
    "priceValidUntil:variant, image:variant>"
)


def with_parsed_json(raw: DataFrame) -> DataFrame:
    """Parse `raw_json` into the variant column `parsed`, if absent. Invalid JSON yields null."""
    if "parsed" in raw.columns:
        return raw
    jv.allow_duplicate_keys(raw.sparkSession)
    return raw.withColumn("parsed", jv.parse(F.col("raw_json")))


def summarize_documents(raw: DataFrame) -> DataFrame:
    """Replace each document with the summary columns that `listing_stats` and `unparsed` need.

    Both accept this output in place of raw rows, so a job only has to parse the JSON once.
    """
    if "is_unparsed" in raw.columns:
        return raw
    summary_columns = {
        "offer_count": get_declared_text("offerCount"),
        "min_price": get_declared_text("lowPrice"),
        "max_price": get_declared_text("highPrice"),
        "json_bytes": F.octet_length("raw_json").cast("bigint"),
        "is_unparsed": F.col("parsed").isNull(),
    }
    return with_parsed_json(raw).withColumns(summary_columns).drop("raw_json", "parsed")


def unparsed(raw: DataFrame) -> DataFrame:
    """Return the snapshots whose JSON is invalid or exceeds the parser's limits."""
    failed = summarize_documents(raw).filter("is_unparsed")
    return failed.select("snapshot_id", "source", "query_dttm", "json_bytes")


def extract_offers(schema: str = _OFFER_SCHEMA) -> Column:
    """Extract the offers array from `parsed`. Non-object elements become null."""
    return jv.elements(F.col("parsed"), "offers", "offers", shape=schema)


def _text_or_empty(value: Column, *keys: str) -> Column:
    return F.coalesce(jv.string(value, *keys), F.lit(""))


def explode_offers(
    raw: DataFrame,
    source: str = DEFAULT_SOURCE,
    max_offers: int = MAX_OFFERS,
    pad: bool = True,
) -> DataFrame:
    """Explode documents from `source` into the offer table, one row per declared position.

    The declared offer count, capped at `max_offers`, determines the row count. Extra elements are
    dropped. With `pad`, missing elements become padding rows of '' and 0. Supports both batch and
    streaming DataFrames.
    """
    parsed = F.col("parsed")
    offer = F.col("offer")
    listed_offers = F.col("listed")
    declared_count = jv.long(jv.get_field(parsed, "offers", "offerCount"))
    page_columns = [
        "snapshot_id",
        "site",
        "query_dttm",
        *SEGMENT,
        "product_name",
        "total_offers",
    ]
    documents = with_parsed_json(raw.filter(F.col("source") == source)).withColumns(
        {
            "site": F.col("source"),
            "product_name": _text_or_empty(parsed, "name"),
            "total_offers": F.coalesce(declared_count, F.lit(0)),
            "listed": F.coalesce(extract_offers(), F.array()),
        }
    )

    target_size = F.greatest(F.least("total_offers", F.lit(max_offers)), F.lit(0)).cast(
        "int"
    )
    padding = F.array_repeat(F.lit(None), target_size - F.size(listed_offers))
    resized_offers = F.slice(
        F.concat(listed_offers, padding) if pad else listed_offers, 1, target_size
    )
    return documents.select(
        *page_columns, F.posexplode(resized_offers).alias("index", "offer")
    ).select(
        *page_columns,
        (F.col("index") + 1).cast("bigint").alias("offer_number"),
        _text_or_empty(offer["url"]).alias("offer_url"),
        F.coalesce(jv.long(offer["price"]), F.lit(0)).alias("offer_price"),
        _text_or_empty(offer["availability"]).alias("availability"),
        _text_or_empty(offer["priceCurrency"]).alias("price_currency"),
        _text_or_empty(offer["priceValidUntil"]).alias("price_valid_until"),
        _text_or_empty(offer["image"], "contentUrl").alias("image_url"),
        _text_or_empty(offer["image"], "name").alias("image_name"),
        _text_or_empty(offer["image"], "creator", "name").alias("creator_name"),
    )


def get_declared_text(key: str) -> Column:
    """Return the original text of the scalar `offers.<key>` in `parsed`, defaulting to ''."""
    return F.coalesce(
        jv.scalar_text(F.col("raw_json"), F.col("parsed"), "offers", key), F.lit("")
    )


def listing_stats(raw: DataFrame) -> DataFrame:
    """Build the header table: each document's declared offer count and price range, as strings."""
    return summarize_documents(raw).select(
        "snapshot_id",
        "query_dttm",
        "offer_count",
        "min_price",
        "max_price",
        "condition",
        "body_id",
        "model",
        "brand",
    )


def product_summary(raw: DataFrame) -> DataFrame:
    """Extract each document's declared offer count, price range, currency and rating.

    Fields are null if their parent section is missing.
    """
    field_specs = {
        "offer_count": ("offers", "offerCount", jv.long, 0),
        "low_price": ("offers", "lowPrice", jv.long, 0),
        "high_price": ("offers", "highPrice", jv.long, 0),
        "currency": ("offers", "priceCurrency", jv.string, DEFAULT_CURRENCY),
        "rating_value": ("aggregateRating", "ratingValue", jv.number, 0.0),
        "review_count": ("aggregateRating", "reviewCount", jv.long, 0),
    }
    sections = with_parsed_json(raw).select(
        "snapshot_id",
        *[
            jv.get_field(F.col("parsed"), name).alias(name)
            for name in ("offers", "aggregateRating")
        ],
    )
    columns = [
        F.when(
            jv.is_object(F.col(section)),
            jv.read_or_default(jv.get_field(F.col(section), key), reader, default),
        ).alias(name)
        for name, (section, key, reader, default) in field_specs.items()
    ]
    return sections.select("snapshot_id", *columns)


def _flatten_offer(offer: Column, index: Column) -> Column:
    """Convert an offer array element to a flat struct, or null if its structure is malformed."""
    image = offer["image"]
    creator = jv.get_field(image, "creator")
    is_well_formed = (
        offer.isNotNull()
        & (image.isNull() | jv.is_object(image))
        & (creator.isNull() | jv.is_object(creator))
    )
    flat_offer = F.struct(
        (index + 1).cast("bigint").alias("number"),
        jv.read_or_default(jv.get_field(image, "name"), jv.string, UNKNOWN_NAME).alias(
            "name"
        ),
        jv.read_or_default(offer["price"], jv.long, 0).alias("price"),
        jv.read_or_default(offer["priceCurrency"], jv.string, DEFAULT_CURRENCY).alias(
            "currency"
        ),
        jv.read_or_default(offer["url"], jv.string, "").alias("url"),
        jv.read_or_default(
            jv.get_field(image, "creator", "name"), jv.string, UNKNOWN_NAME
        ).alias("seller"),
        jv.read_or_default(offer["availability"], jv.string, "").alias("availability"),
        jv.read_or_default(offer["priceValidUntil"], jv.string, "").alias(
            "price_valid_until"
        ),
    )
    return F.when(is_well_formed, flat_offer)


def _flatten_offers() -> Column:
    return F.filter(
        F.transform(extract_offers(), _flatten_offer), lambda offer: offer.isNotNull()
    )


def _extract_offer_arrays(raw: DataFrame, key: str) -> DataFrame:
    """Return each document's flattened offers as the array `flat`, skipping those with none."""
    non_empty = F.filter(F.array(_flatten_offers()), lambda offers: F.size(offers) > 0)
    return with_parsed_json(raw).select(key, F.explode(non_empty).alias("flat"))


def flatten_offers(raw: DataFrame, key: str = "snapshot_id") -> DataFrame:
    """Return one row per offer present in each document, without truncation or padding.

    Missing keys get default values, and values of the wrong type become null. Malformed elements
    are skipped, leaving gaps in `number`.
    """
    return with_parsed_json(raw).select(key, F.inline(_flatten_offers()))


def price_summary(raw: DataFrame, key: str = "snapshot_id") -> DataFrame:
    """Return the offer count, price statistics and first offer's currency per document with offers."""
    flat_offers = F.col("flat")
    prices = F.array_compact(flat_offers["price"])
    price_sum = F.aggregate(prices, F.lit(0.0), lambda acc, price: acc + price)
    return _extract_offer_arrays(raw, key).select(
        key,
        F.size(flat_offers).cast("bigint").alias("offers"),
        F.try_divide(price_sum, F.size(prices)).alias("avg_price"),
        F.array_min(flat_offers["price"]).alias("min_price"),
        F.array_max(flat_offers["price"]).alias("max_price"),
        flat_offers[0]["currency"].alias("currency"),
    )


def preview_offers(
    raw: DataFrame, key: str = "snapshot_id", limit: int = 10, url_length: int = 60
) -> DataFrame:
    """Return each document's first `limit` offers with truncated URLs and the remaining count."""
    remaining = (
        F.greatest(F.size("flat") - limit, F.lit(0)).cast("bigint").alias("remaining")
    )
    offer_arrays = _extract_offer_arrays(raw, key).select(key, remaining, "flat")
    return offer_arrays.select(
        key, "remaining", F.inline(F.slice("flat", 1, limit))
    ).select(
        key,
        "number",
        "name",
        "price",
        "currency",
        "seller",
        F.substring("url", 1, url_length).alias("short_url"),
        "price_valid_until",
        "remaining",
    )

"""Checks on stored documents for schema drift and for errors that flattening would hide."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import json_values as jv
from forecourt.functions.jsonld import is_product
from forecourt.operators.documents import MAX_OFFERS, extract_offers, with_parsed_json


def _is_invalid_offer(offer: Column) -> Column:
    is_valid = (jv.string(offer["url"]) != "") & (jv.integer(offer["price"]) > 0)
    return ~F.coalesce(is_valid, F.lit(False))


def with_verdicts(raw: DataFrame, max_offers: int = MAX_OFFERS) -> DataFrame:
    """Validate raw rows, adding the `verdict`, `listed` and `bad_offers` columns.

    `verdict` is `ok`, or the first reason why flattening would silently drop, pad or truncate the
    document. An offer is invalid if it lacks a URL or a positive integer price.
    """
    parsed = F.col("parsed")
    offers = F.col("_offers")
    declared_count = F.col("_declared")
    verdict = (
        F.when(~jv.is_object(parsed), "invalid_json")
        .when(~is_product(parsed), "not_product")
        .when(F.col("listed").isNull(), "no_offer_list")
        .when(declared_count.isNull() | (declared_count < 0), "bad_count")
        .when(declared_count != F.col("listed"), "count_mismatch")
        .when(declared_count > max_offers, "over_cap")
        .when(F.col("bad_offers") > 0, "bad_offers")
        .otherwise("ok")
    )
    return (
        with_parsed_json(raw)
        .withColumn("_offers", extract_offers("struct<url:variant, price:variant>"))
        .withColumns(
            {
                "_declared": jv.integer(jv.get_field(parsed, "offers", "offerCount")),
                "listed": F.array_size(offers).cast("bigint"),
                "bad_offers": F.array_size(F.filter(offers, _is_invalid_offer)).cast(
                    "bigint"
                ),
            }
        )
        .select(*raw.columns, verdict.alias("verdict"), "listed", "bad_offers")
    )


def offer_key_drift(raw: DataFrame) -> DataFrame:
    """Return counts and first/last seen times per source, offer key and value type."""
    offers = with_parsed_json(raw).select(
        "source",
        "snapshot_id",
        "query_dttm",
        F.explode(extract_offers("map<string,variant>")).alias("offer"),
    )
    offer_fields = offers.select("*", F.explode("offer").alias("key_name", "value"))
    value_type = jv.type_name(F.col("value")).alias("value_type")
    return offer_fields.groupBy("source", "key_name", value_type).agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("snapshot_id").alias("snapshots"),
        F.min("query_dttm").alias("first_seen"),
        F.max("query_dttm").alias("last_seen"),
    )

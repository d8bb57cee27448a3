"""Parse listing URLs and extract documents from fetched pages, without shuffling the HTML."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import json_values, jsonld
from forecourt.functions.urls import split_url_path
from forecourt.operators.relational import skew_aware_join
from forecourt.schemas import SEGMENT

# Labels parsed from a listing URL, in path order.
PAGE_LABELS = (*SEGMENT, "condition")

DOCUMENT_COLUMNS = (
    "block_index",
    "is_product",
    "document",
    "json_size",
    "product_name",
)

# Optional lineage columns that a loader may provide.
_LINEAGE_COLUMNS = ("source_url", "url_index", "occurrence", "origin_id", "run_date")


def is_ok() -> Column:
    """Return whether the fetch has HTTP status 200. Never null."""
    return F.col("status").eqNullSafe(200)


def with_url_labels(urls: DataFrame) -> DataFrame:
    """Add the brand, model, body and condition parsed from /cars/BRAND/MODEL/BODY/CONDITION.

    Path parts are matched by position only. A shorter path defaults to a used car of unknown brand
    and model, with `url_index` as its body_id to keep such pages distinct.
    """
    parts, unknown = F.col("_parts"), F.lit("unknown")
    defaults = (unknown, unknown, F.col("url_index").cast("string"), F.lit("used"))
    labels = {
        name: F.when(F.size(parts) > len(PAGE_LABELS), parts[position]).otherwise(
            default
        )
        for position, (name, default) in enumerate(zip(PAGE_LABELS, defaults), start=1)
    }
    return (
        urls.withColumn("_parts", split_url_path(F.col("url")))
        .withColumns(labels)
        .drop("_parts")
    )


def parse_listing_urls(urls: DataFrame) -> DataFrame:
    """Parse URLs into load targets, assigning each a task ID and flagging duplicate IDs."""
    targets = with_url_labels(urls).withColumn(
        "task_id", F.concat_ws("_", F.lit("parse"), *SEGMENT)
    )
    duplicate_flags = targets.groupBy("task_id").agg(
        (F.count("*") > 1).alias("task_id_clash")
    )
    return skew_aware_join(targets, duplicate_flags, ["task_id"]).select(
        "url_index",
        F.col("url").alias("full_url"),
        *PAGE_LABELS,
        "task_id",
        "task_id_clash",
    )


def audit_pages(
    fetches: DataFrame,
    model_terms: Sequence[str],
    price_terms: Sequence[str] = ("цена", "price"),
    sample_length: int = 50_000,
) -> DataFrame:
    """Check whether each fetch looks like a listing page, and sample its HTML for manual review.

    The whole page is searched, ignoring case, for all of `model_terms` and any of `price_terms`.
    """
    body = F.when(is_ok(), F.col("html"))
    lowercase_body = F.col("_lowered")

    def match_terms(terms: Sequence[str]) -> list[Column]:
        return [lowercase_body.contains(term.lower()) for term in terms]

    has_model_terms = reduce(and_, match_terms(model_terms), F.lit(True))
    has_price_terms = reduce(or_, match_terms(price_terms), F.lit(False))
    return fetches.withColumn("_lowered", F.lower(body)).select(
        "fetch_id",
        "url",
        "status",
        F.length("html").cast("bigint").alias("text_length"),
        is_ok().alias("is_ok"),
        F.when(body.isNotNull(), has_model_terms).alias("has_model_terms"),
        F.when(body.isNotNull(), has_price_terms).alias("has_price_terms"),
        F.substring(body, 1, sample_length).alias("html_sample"),
    )


def extract_jsonld_blocks(fetches: DataFrame) -> DataFrame:
    """Return one row per JSON-LD block of each successfully fetched page."""
    blocks = F.posexplode(jsonld.blocks(F.col("html"))).alias("block_index", "block")
    return fetches.filter(is_ok()).select("fetch_id", blocks)


def extract_documents(fetches: DataFrame, fallback: bool = True) -> DataFrame:
    """Replace `html` with the extracted document columns, which are null if there is no document."""
    json_values.allow_duplicate_keys(fetches.sparkSession)
    selected_block = F.when(
        is_ok(), jsonld.select_jsonld_block(F.col("html"), fallback)
    )
    # The generator blocks predicate pushdown, so downstream filters never re-parse the HTML.
    return fetches.select("*", F.inline_outer(selected_block)).drop("html")


def select_product(fetches: DataFrame, fallback: bool = True) -> DataFrame:
    """Return fetches with a document: the first Product block or, as a fallback, a valid block 0."""
    return extract_documents(fetches.filter(is_ok()), fallback).filter(
        F.col("document").isNotNull()
    )


def enrich_product(documents: DataFrame) -> DataFrame:
    """Add the page's labels and `url` to each `document`, under the key `_url_info`."""
    json_values.allow_duplicate_keys(documents.sparkSession)
    url_info = F.struct(*PAGE_LABELS, F.col("url").alias("source_url"))
    enriched = json_values.set_field(F.col("document"), "_url_info", url_info)
    return documents.withColumn("document", enriched)


def to_raw_snapshots(documents: DataFrame, source: str, loaded_at: Column) -> DataFrame:
    """Map documents to the raw table schema. Missing page label columns default to ''."""
    documents = documents.withColumnRenamed("fetch_id", "origin_id")
    input_cols = set(documents.columns)
    return documents.select(
        F.lit(source).alias("source"),
        loaded_at.alias("query_dttm"),
        F.col("document").alias("raw_json"),
        *[
            F.col(name) if name in input_cols else F.lit("").alias(name)
            for name in PAGE_LABELS
        ],
        *[name for name in _LINEAGE_COLUMNS if name in input_cols],
    )

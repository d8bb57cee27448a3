"""Test data builders. Each one provides defaults for the fields a test does not specify."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt import schemas

RUN_DATE = date(2025, 3, 1)


def at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from the scheduled load time on `RUN_DATE`."""
    return datetime(2025, 3, 1, 13) + timedelta(days=days, **timedelta_kwargs)


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def offer(url: str = "u", price: int = 100, time: datetime = at(), **columns) -> dict:
    """Build a row of the offer table."""
    return {
        **dict.fromkeys(schemas.OFFER_HISTORY.names, ""),
        "site": "cars.example",
        "query_dttm": time,
        "brand": "velmora",
        "model": "m3",
        "body_id": "1",
        "total_offers": 1,
        "offer_number": 1,
        "offer_url": url,
        "offer_price": price,
        "creator_name": "Dealer",
        **columns,
    }


def offers(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.OFFER_HISTORY, list(rows))


def product(*offer_elements, count=None, **fields) -> str:
    """Build the JSON for a Product with the given offer elements."""
    offers_section = {
        "offerCount": len(offer_elements) if count is None else count,
        "offers": offer_elements,
    }
    document = {"@type": "Product", "name": "Car", "offers": offers_section, **fields}
    return json.dumps(document, ensure_ascii=False)


def make_snapshot(
    snapshot_id: int, raw_json: str = "{}", time: datetime = at(), **columns
) -> dict:
    """Build a row of the raw table."""
    return {
        "snapshot_id": snapshot_id,
        "source": "cars.example",
        "query_dttm": time,
        "raw_json": raw_json,
        "condition": "new",
        "body_id": "1",
        "model": "m3",
        "brand": "velmora",
        "source_url": None,
        **columns,
    }


def snapshots(spark: SparkSession, *rows: dict | str) -> DataFrame:
    """Create a raw snapshot DataFrame. Rows given as JSON strings use their index as the ID."""
    rows = [
        make_snapshot(n, row) if isinstance(row, str) else row
        for n, row in enumerate(rows)
    ]
    return make_df(spark, schemas.RAW_SNAPSHOTS, rows)


def page(*blocks: str) -> str:
    """Build an HTML page that embeds the given JSON-LD blocks."""
    scripts = "".join(
        f'<script type="application/ld+json">{block}</script>' for block in blocks
    )
    return f"<html><head>{scripts}</head><body></body></html>"


def fetch(
    fetch_id: int, html: str | None, url: str = "page", status=200, **columns
) -> dict:
    """Build a row for one page fetch attempt."""
    return {
        "fetch_id": fetch_id,
        "url": url,
        "run_date": RUN_DATE,
        "fetched_at": at(seconds=fetch_id),
        "status": status,
        "html": html,
        "error": None if status else "timed out",
        **columns,
    }


def make_fetches_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.PAGE_FETCHES, list(rows))


def urls(spark: SparkSession, *listing_urls: str) -> DataFrame:
    return make_df(spark, schemas.LISTING_URLS, list(enumerate(listing_urls)))


@contextmanager
def stopping(
    target: object, attribute: str, when=lambda *args, **kwargs: True
) -> Iterator[None]:
    """Inject a failure before calls to `target.attribute` that match `when`; expect it to raise."""
    original = getattr(target, attribute)

    def maybe_fail(*args, **kwargs):
        if when(*args, **kwargs):
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(target, attribute, maybe_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield

"""Schemas of the input and warehouse tables.

Timestamps are timezone-naive and represent UTC, so no result depends on the session time zone.
Prices are whole roubles. The offer and header tables contain no nulls: a missing value is '' or 0.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Key columns of a market segment. Each listing page covers one segment.
SEGMENT = ("brand", "model", "body_id")

# The `source` value under which the marketplace's pages are stored.
DEFAULT_SOURCE = "cars.example"

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Derived from query_dttm and stored in every table that has that column.
PRUNING_KEYS = build_schema(load_date=DATE, ym=IntegerType())

LISTING_URLS = build_schema(url_index=LONG, url=TEXT)

PAGE_FETCHES = build_schema(
    fetch_id=LONG,
    url=TEXT,
    run_date=DATE,
    fetched_at=TIME,
    status=IntegerType(),
    html=TEXT,
    error=TEXT,
)

RAW_SNAPSHOTS = build_schema(
    snapshot_id=LONG,
    source=TEXT,
    query_dttm=TIME,
    raw_json=TEXT,
    condition=TEXT,
    body_id=TEXT,
    model=TEXT,
    brand=TEXT,
    source_url=TEXT,
)

# The stored raw table adds lineage columns, which make loads idempotent: the loader name, the id
# of the download or imported snapshot, the run date and the position in the URL list.
STORED_SNAPSHOTS = build_schema(
    RAW_SNAPSHOTS, loader=TEXT, origin_id=LONG, run_date=DATE, url_index=LONG
)

# Keys that loaders use to detect already loaded rows. They are retained after a row has expired.
SNAPSHOT_KEYS = build_schema(
    snapshot_id=LONG,
    query_dttm=TIME,
    source_url=TEXT,
    origin_id=LONG,
    loader=TEXT,
    run_date=DATE,
)

UNPARSED_SNAPSHOTS = build_schema(
    snapshot_id=LONG, source=TEXT, query_dttm=TIME, json_bytes=LONG
)

OFFER_HISTORY = build_schema(
    site=TEXT,
    query_dttm=TIME,
    brand=TEXT,
    model=TEXT,
    body_id=TEXT,
    product_name=TEXT,
    total_offers=LONG,
    offer_number=LONG,
    offer_url=TEXT,
    offer_price=LONG,
    availability=TEXT,
    price_currency=TEXT,
    price_valid_until=TEXT,
    image_url=TEXT,
    image_name=TEXT,
    creator_name=TEXT,
)

HEADER_HISTORY = build_schema(
    query_dttm=TIME,
    offer_count=TEXT,
    min_price=TEXT,
    max_price=TEXT,
    condition=TEXT,
    body_id=TEXT,
    model=TEXT,
    brand=TEXT,
)

# Rows bootstrapped from an externally flattened history have no snapshot_id.
STORED_OFFERS = build_schema(build_schema(snapshot_id=LONG), OFFER_HISTORY)
STORED_HEADERS = build_schema(build_schema(snapshot_id=LONG), HEADER_HISTORY)

DEALERS = build_schema(
    dealer_name=TEXT, iso_code=TEXT, city=TEXT, lat=DOUBLE, lon=DOUBLE
)

SAVED_FILTERS = build_schema(
    filter_id=LONG,
    brands=ArrayType(TEXT),
    models=ArrayType(TEXT),
    body_ids=ArrayType(TEXT),
    min_drop_percent=DOUBLE,
)

SAVED_FILES = build_schema(file_id=LONG, path=TEXT, modified_at=TIME, content=TEXT)

OFFER_STATE = build_schema(
    offer_url=TEXT,
    first_seen=TIME,
    last_seen=TIME,
    sightings=LONG,
    lowest_price=LONG,
    current_price=LONG,
    creator_name=TEXT,
    availability=TEXT,
    offer_number=LONG,
)

CAR_SKETCHES = build_schema(iso_code=TEXT, day=DATE, sketch=BinaryType())

SNAPSHOT_ARRIVALS = build_schema(
    snapshot_id=LONG, query_dttm=TIME, newest_before=TIME, is_stale=BooleanType()
)

NEWEST_TIME = build_schema(query_dttm=TIME)

LAST_PRICES = build_schema(offer_url=TEXT, query_dttm=TIME, offer_price=LONG)

LIVE_ALERTS = build_schema(
    snapshot_id=LONG,
    offer_url=TEXT,
    alert=TEXT,
    seen_at=TIME,
    previous_price=LONG,
    current_price=LONG,
)

PRICE_OBSERVATIONS = build_schema(
    offer_url=TEXT, query_dttm=TIME, offer_price=LONG, brand=TEXT, creator_name=TEXT
)

REGION_PRICE_TOTALS = build_schema(
    day=DATE,
    iso_code=TEXT,
    brand=TEXT,
    observations=LONG,
    min_price=LONG,
    price_sum=DOUBLE,
    max_price=LONG,
)

DELISTINGS = build_schema(
    offer_url=TEXT, first_seen=TIME, last_seen=TIME, sightings=LONG, gone_at=TIME
)

"""Synthetic edge-case input tables, including deliberately malformed JSON and HTML.

Values are drawn from small sets so that ties, duplicates and boundary cases are common: timestamps
exactly ten seconds or 72 hours apart or off by a microsecond, strings that sort differently by code
point and by UTF-16, and dealers at a pole and on the date line.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt import schemas
from tests.builders import RUN_DATE, fetch, offer, page, make_snapshot

# Just after midnight on the day after the US daylight saving time transition.
LATEST_TIMESTAMP = datetime(2025, 3, 10, 0, 0, 4, 500)

TEXTS = ["", " a ", "\uff5a", "\U0001f697", "q\"\\,'", "Ёж\t\n", "x\r\ny", "\u2028\xa0"]
SEGMENTS = [
    ("velmora", "m3", "1"),
    ("velmora", "m3", "01"),
    ("velmora", "", ""),
    ("d'orvo", "m3", "1"),
    ("\U0001f697", "t27", "2"),
    ("\uff5a", "t27", "2"),
    ("", "", ""),
]
SELLERS = [
    "",
    "Ann",
    "ann",
    "Bob ",
    "Ёж",
    "\uff5a",
    "\U0001f697",
    "Pole",
    "East",
    "West",
    "Anne",
]
PRICES = [
    0,
    -5,
    1,
    400,
    500,
    720,
    800,
    801,
    900,
    1000,
    1000,
    1600,
    10**6,
    10**6 - 1,
    9_999_999_999,
]
DATES = [
    "",
    "2025-03-09",
    "2025-03-10",
    "2024-02-29",
    "2025-02-29",
    "2025-3-1",
    "2025-03-01\n",
]
NUMERIC_STRINGS = [
    "",
    "1",
    "2",
    "002",
    "800",
    "1000",
    "n/a",
    "1 000",
    "-1",
    "9" * 19,
    "5\n",
    "٣",
]
URLS = [
    "https://cars.example/cars/a/b/7/new/?view=list",
    "https://cars.example:8443/cars/a/b/7/used#x?y/z",
    "https://cars.example//cars/a_b//%20 Ё/new/more/",
    "cars.example/cars/a/b/7/new/",
    'HTTP://cars.example/city/cars/"q\\/$1/all/',
    "https://cars.example/cars/a/",
    "https://cars.example?next=/cars/a/b/7/new",
    "",
]


def _random_timestamp(rng: Random) -> datetime:
    days = rng.choice([0, 0, 0, 1, 2, 3, 3, 6, 7, 9, 14, 21, 30, 45])
    seconds = rng.choice([0, 0, 4, 5, 10, 11, 77_400])
    return LATEST_TIMESTAMP - timedelta(
        days=days, seconds=seconds, microseconds=rng.choice([0, 0, 0, 1])
    )


def _corrupt_object(rng: Random, fields: dict) -> object:
    """Randomly drop fields or give them invalid values; occasionally replace the whole object."""
    invalid_values = [None, "", "7", " 7", "n/a", -3, 2.5, True, [], {}, [1], "9" * 20]
    if rng.random() < 0.06:
        return rng.choice(invalid_values)
    retained_fields = {
        key: value for key, value in fields.items() if rng.random() > 0.06
    }
    return {
        key: rng.choice(invalid_values) if rng.random() < 0.06 else value
        for key, value in retained_fields.items()
    }


def _random_offer_element(rng: Random) -> object:
    creator = _corrupt_object(rng, {"name": rng.choice(SELLERS)})
    fields = {
        "url": f"offer/{rng.randrange(12)}" + "\U0001f697" * rng.choice([0, 0, 70]),
        "price": rng.choice(PRICES),
        "availability": rng.choice(TEXTS),
        "priceCurrency": "RUB",
        "priceValidUntil": rng.choice(DATES),
        "image": _corrupt_object(
            rng, {"contentUrl": "p", "name": rng.choice(TEXTS), "creator": creator}
        ),
    }
    return _corrupt_object(rng, fields)


def _random_document(rng: Random) -> str:
    offer_elements = [
        _random_offer_element(rng)
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3, 13] * 5 + [205]))
    ]
    offers_section = {
        "offerCount": len(offer_elements) + rng.choice([0, 0, 0, -1, 2]),
        "lowPrice": rng.choice(PRICES),
        "highPrice": rng.choice(PRICES),
        "priceCurrency": "RUR",
        "offers": offer_elements,
    }
    fields = {
        "@type": rng.choice(["Product"] * 8 + ["Thing", ["Product"]]),
        "name": rng.choice(TEXTS),
        "offers": _corrupt_object(rng, offers_section),
        "aggregateRating": _corrupt_object(rng, {"ratingValue": 4.5, "reviewCount": 3}),
        rng.choice(["_url_info", "note", "note"]): {"brand": "stale", "_url_info": 1},
    }
    json_options = {"ensure_ascii": rng.random() < 0.5, "indent": rng.choice([None, 1])}
    text = json.dumps(_corrupt_object(rng, fields), **json_options)
    malformed_variants = [
        "",
        text[:-1],
        text + "] }",
        text[:-1] + ",}",
        text.replace('"', "'"),
        "{ }",
    ]
    return rng.choice(malformed_variants) if rng.random() < 0.12 else text


def _random_fetch(rng: Random, fetch_id: int) -> dict:
    status = rng.choice([200, 200, 200, 404, None])
    html = page(*[_random_document(rng) for _ in range(rng.choice([0, 1, 1, 2, 3]))])
    html += rng.choice(["", "VELMORA m3", "ЦЕНА Velmora", "\U0001f697" * 50_001])
    return fetch(
        fetch_id,
        (
            html.replace("<script ", rng.choice(["<script ", "<script\xa0\n"]))
            if status
            else None
        ),
        rng.choice([*URLS[1:], "https://cars.example/unlisted"]),
        status,
        run_date=RUN_DATE + timedelta(days=rng.choice([9, 10])),
        fetched_at=_random_timestamp(rng),
    )


def _random_offer(rng: Random) -> dict:
    offer_id = rng.choice(
        [0, 0, 1, 1, *range(2, 12), rng.randrange(150), rng.randrange(150)]
    )
    segment = SEGMENTS[offer_id % 6] if rng.random() < 0.8 else rng.choice(SEGMENTS)
    return offer(
        f"offer/{offer_id}" if offer_id else "",
        rng.choice(PRICES),
        _random_timestamp(rng),
        **dict(zip(schemas.SEGMENT, segment)),
        product_name=rng.choice(TEXTS[:4]),
        offer_number=rng.randint(1, 2),
        availability=rng.choice(TEXTS[:4]),
        price_valid_until=rng.choice(DATES),
        image_url=rng.choice(
            ["", "stock", f"photo/{offer_id}", f"photo/{offer_id + 1}"]
        ),
        creator_name=rng.choice(SELLERS),
    )


def _random_header(rng: Random) -> dict:
    return {
        "query_dttm": _random_timestamp(rng),
        **{
            name: rng.choice(NUMERIC_STRINGS)
            for name in ("offer_count", "min_price", "max_price")
        },
        "condition": rng.choice(["new", "used", "used", "used", "worn"]),
        **dict(zip(schemas.SEGMENT, rng.choice([*SEGMENTS, ("stale", "x", "9")]))),
    }


def _random_dealers(rng: Random) -> list[dict]:
    rows = [
        ("Ann", "B", "Here", 55.0, 37.0),
        ("Ann", "B", "Here", 55.0, 37.0),
        ("Ann", "B", "There", 55.5, 37.2),
        ("Ann", "A", "", 0.0, 0.0),
        ("Bob ", "", "", 55.0, 37.0),
        ("Bob ", "", "", 54.0, float("nan")),
        ("Ёж", "\uff5a", "Far", 55.8, 37.5),
        ("Ёж", "\U0001f697", "Far", 555.0, 37.5),
        ("\U0001f697", "A", "Near", 55.2, 37.1),
        ("Pole", "C", "Top", 90.0, 10.0),
        ("Over the pole", "C", "Top", 89.9, -170.0),
        ("East", "C", "Line", 0.0, 179.95),
        ("West", "C", "Line", 0.0, -180.0),
        ("Lost", "C", "Nowhere", 12.0, 181.0),
        ("", "A", "Blank", 55.0, 37.0),
        ("  ", "A", "Blank", 1e-300, 0.1 + 0.2),
    ]
    for i in range(60):
        coordinates = (rng.uniform(54.5, 56.5), rng.uniform(36, 39))
        rows.append((f"{rng.choice(TEXTS)}{i}", "D", rng.choice(TEXTS), *coordinates))
    return [dict(zip(schemas.DEALERS.names, row)) for row in rows]


def _random_filter(rng: Random, filter_id: int) -> dict:
    def random_allowlist(field_index: int) -> list | None:
        values = [None, "M3", *[segment[field_index] for segment in SEGMENTS]]
        return rng.choice(
            [None, [], [None], *[rng.choices(values, k=k) for k in (1, 4, 9)]]
        )

    return {
        "filter_id": filter_id,
        **{
            name: random_allowlist(i)
            for i, name in enumerate(["brands", "models", "body_ids"])
        },
        "min_drop_percent": rng.choice(
            [None, -1.0, 0.0, 0.001, 10.0, 19.9, 19.901, 99.9, 500.0]
        ),
    }


def _random_saved_files(rng: Random, raw_snapshots: list[dict]) -> list[dict]:
    suffixes = [
        "20250310_000004",
        "20250230_120000",
        "20250309_235960",
        "00000101_000000",
        "2_1",
    ]
    filenames = ["a.json", "b/Ё %.JSON", "c.Html", "d.json\n", "e.txt"]
    filenames += [
        f"{prefix}json_backup_{suffix}.json"
        for prefix in ("old/", "x")
        for suffix in suffixes
    ]
    files = []
    for file_id in rng.sample(range(-100, 900), 300):
        snapshot = rng.choice(raw_snapshots[:25])
        text = rng.choice(
            [snapshot["raw_json"]] * 5 + ['{"offers": {"offerCount": 1e3}}', "{}{}"]
        )
        content = rng.choice(
            [None, text, text, "\ufeff" + text, "\ufeff" * 2 + text, page(text)]
        )
        timestamp = rng.choice([snapshot["query_dttm"], _random_timestamp(rng)])
        values = (file_id, rng.choice(filenames), timestamp, content)
        files.append(dict(zip(schemas.SAVED_FILES.names, values)))
    return files


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(seed)
    history = [_random_offer(rng) for _ in range(1500)]
    for i in range(40):
        listing = {**_random_offer(rng), "offer_url": f"late/{i}"}
        for days in range(i % 3 + 1):
            timestamp = LATEST_TIMESTAMP - timedelta(days=days)
            history.append(
                {**listing, "query_dttm": timestamp, "offer_price": rng.choice(PRICES)}
            )
    rows_by_table = {
        "listing_urls": [
            {"url_index": 5 * n, "url": url} for n, url in enumerate(URLS + URLS[:3])
        ],
        "page_fetches": [
            _random_fetch(rng, n) for n in rng.sample(range(-50, 1000), 70)
        ],
        "raw_snapshots": [
            make_snapshot(
                snapshot_id,
                _random_document(rng),
                (
                    _random_timestamp(rng)
                    if rng.random() < 0.4
                    else LATEST_TIMESTAMP + timedelta(hours=snapshot_id // 20)
                ),
                source=rng.choice(["cars.example"] * 5 + ["Cars.Example"]),
                source_url=rng.choice([None, *TEXTS]),
                **dict(zip(schemas.SEGMENT, rng.choice(SEGMENTS))),
            )
            for snapshot_id in rng.sample(range(-700, 500), 150)
        ],
        "offer_history": history + rng.choices(history, k=300),
        "header_history": [_random_header(rng) for _ in range(500)],
        "dealers": _random_dealers(rng),
        "saved_filters": [_random_filter(rng, filter_id) for filter_id in range(150)],
    }
    return {
        **rows_by_table,
        "saved_files": _random_saved_files(rng, rows_by_table["raw_snapshots"]),
    }


def write(rows_by_table: dict[str, list[dict]], folder: Path) -> str:
    """Write each table to a Parquet file in `folder` and return the folder's path."""
    for name, rows in rows_by_table.items():
        schema = to_arrow_schema(getattr(schemas, name.upper()))
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)

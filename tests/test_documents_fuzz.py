"""Fuzz the document operators against a row-by-row reference using Python's JSON parser.

The synthetic documents cover cases that the SQL definitions cannot check: duplicate and escaped
keys, keys that differ only in case, objects with many keys, and unusual number formats.
"""

import json
import re
from collections import Counter
from dataclasses import dataclass
from random import Random

import pytest

from forecourt.operators import documents, loads, pages, validation
from tests.builders import fetch, make_fetches_df, page, snapshots, urls
from tests.compare import assert_same_rows

JSON_LEAF_VALUES = [
    *[
        "0",
        "-0",
        "2",
        "3",
        "-7",
        "2.0",
        "2e0",
        "0.10",
        "1E+400",
        str(2**63 - 1),
        str(2**63),
    ],
    *['"2"', '"0003"', '"+2"', '"2 "', '""', '"\\u0000\\ud83d\\ude97\\/"', '"null"'],
    *["null", "true", "[]", "[[[2]]]", "{}", '{"a":1,"a":{"a":2}}'],
]


@dataclass(frozen=True)
class RawJsonNumber:
    text: str


def random_json_object(rng: Random, **value_factories) -> str:
    if rng.random() < 0.05:
        return rng.choice(JSON_LEAF_VALUES)
    members = [
        f'"{chr(rng.choice([0x410, 0xFF21, 0x1F600]) + n)}":{n}' for n in range(40)
    ]
    members = members[: rng.choice([0, 0, 0, 40])]
    for key, factory in value_factories.items():
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
            key_variant = rng.choice(
                [key] * 8 + [key.upper(), f"\\u{ord(key[0]):04x}{key[1:]}"]
            )
            members.append(
                f'"{key_variant}" :{factory() if factory else rng.choice(JSON_LEAF_VALUES)}'
            )
    rng.shuffle(members)
    return "{" + ",\n".join(members) + "}"


def random_json_document(rng: Random) -> str:
    def make_image() -> str:
        return random_json_object(
            rng, name=None, creator=lambda: random_json_object(rng, name=None)
        )

    def make_offer_array() -> str:
        offers = [
            random_json_object(rng, url=None, price=None, image=make_image)
            for _ in range(3)
        ]
        return f"[{','.join(offers[: rng.randrange(4)])}]"

    def make_offers_section() -> str:
        return random_json_object(
            rng, offerCount=None, lowPrice=None, offers=make_offer_array
        )

    return random_json_object(rng, name=None, offers=make_offers_section)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = Random(8)
    return [random_json_document(rng) for _ in range(1500)]


@pytest.fixture(scope="module")
def parsed(texts) -> list:
    return [
        json.loads(text, parse_int=RawJsonNumber, parse_float=RawJsonNumber)
        for text in texts
    ]


def below(value, *keys, default=None):
    for key in keys:
        if not isinstance(value, dict) or key not in value:
            return default
        value = value[key]
    return value


def as_text(value) -> str | None:
    return value if isinstance(value, str) else None


def as_long(value) -> int | None:
    pattern, text = (
        ("-?[0-9]+", value.text)
        if isinstance(value, RawJsonNumber)
        else ("[0-9]+", value)
    )
    is_valid_long = (
        isinstance(text, str) and re.fullmatch(pattern, text) and int(text) < 2**63
    )
    return int(text) if is_valid_long else None


def get_offer_elements(document) -> list:
    elements = below(document, "offers", "offers")
    return elements if isinstance(elements, list) else []


def test_explode_offers_matches_reference(spark, texts, parsed):
    expected = []
    for snapshot_id, document in enumerate(parsed):
        declared_count = as_long(below(document, "offers", "offerCount")) or 0
        padded_offers = get_offer_elements(document) + [None] * 200
        for number, offer in enumerate(
            padded_offers[: max(min(declared_count, 200), 0)], start=1
        ):
            price = as_long(below(offer, "price")) or 0
            dealer = as_text(below(offer, "image", "creator", "name")) or ""
            expected.append(
                (snapshot_id, number, as_text(below(offer, "url")) or "", price, dealer)
            )
    actual_df = documents.explode_offers(snapshots(spark, *texts))
    columns = (
        "snapshot_id",
        "offer_number",
        "offer_url",
        "offer_price",
        "creator_name",
    )
    assert_same_rows(actual_df.select(*columns), expected)


def test_flatten_offers_matches_reference(spark, texts, parsed):
    expected = []
    for snapshot_id, document in enumerate(parsed):
        for number, offer in enumerate(get_offer_elements(document), start=1):
            image = below(offer, "image", default={})
            creator = below(image, "creator", default={})
            if all(isinstance(node, dict) for node in (offer, image, creator)):
                seller = as_text(creator.get("name", "Неизвестно"))
                expected.append(
                    (snapshot_id, number, as_long(offer.get("price", "0")), seller)
                )
    actual_df = documents.flatten_offers(snapshots(spark, *texts))
    assert_same_rows(
        actual_df.select("snapshot_id", "number", "price", "seller"), expected
    )


def test_listing_stats_matches_reference(spark, texts, parsed):
    def get_header_text(document, key: str) -> str:
        value = below(document, "offers", key)
        return value.text if isinstance(value, RawJsonNumber) else as_text(value) or ""

    actual_df = documents.listing_stats(snapshots(spark, *texts))
    assert_same_rows(
        actual_df.select("snapshot_id", "offer_count", "min_price"),
        [
            (n, get_header_text(d, "offerCount"), get_header_text(d, "lowPrice"))
            for n, d in enumerate(parsed)
        ],
    )


def test_offer_key_drift_matches_reference(spark, texts, parsed):
    type_names = {
        str: "string",
        RawJsonNumber: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    expected = Counter(
        (key, type_names.get(type(value), "null"))
        for document in parsed
        for offer in get_offer_elements(document)
        if isinstance(offer, dict)
        for key, value in offer.items()
    )
    actual_rows = validation.offer_key_drift(snapshots(spark, *texts)).collect()
    assert {
        (row.key_name, row.value_type): row.occurrences for row in actual_rows
    } == expected


def test_deeply_nested_json_does_not_fail_job(spark):
    def make_nested_document(depth: int) -> str:
        nested_json = '{"a":' * depth + "1" + "}" * depth
        offers_section = {
            "offerCount": 1,
            "lowPrice": None,
            "offers": [{"price": None}],
        }
        return json.dumps({"offers": offers_section}).replace("null", nested_json)

    raw_df = snapshots(spark, make_nested_document(990), make_nested_document(100_000))
    assert_same_rows(
        documents.explode_offers(raw_df).select("snapshot_id", "offer_price"), [(0, 0)]
    )
    assert_same_rows(
        documents.listing_stats(raw_df).select("offer_count"), [("1",), ("",)]
    )
    assert validation.offer_key_drift(raw_df).first().value_type == "object"
    for operator in (documents.product_summary, validation.with_verdicts):
        assert len(operator(raw_df).collect()) == 2

    document_with_url_info = make_nested_document(990).replace(
        "{", '{"_url_info": 1, ', 1
    )
    fetches_df = make_fetches_df(
        spark, fetch(1, page(document_with_url_info, make_nested_document(100_000)))
    )
    last_attempts_df = loads.get_last_attempts(pages.extract_documents(fetches_df))
    assert (
        "unknown"
        in loads.build_daily_snapshots(urls(spark, "page"), last_attempts_df, "site")
        .first()
        .raw_json
    )

"""URL parsing, JSON-LD block extraction and document selection. Malformed markup is synthetic."""

import json

import pytest

from forecourt.operators import loads, pages
from forecourt.plans.definitions import load_sql_definition
from forecourt.plans.loading import queries
from tests.builders import (
    RUN_DATE,
    fetch,
    make_fetches_df,
    make_df,
    page,
    product,
    urls,
)
from tests.compare import assert_same_rows, run_sql

NON_PRODUCT_JSON = '{"@type": "WebSite"}'
MALFORMED_JSON = "{'@type': 'Product'}"


def test_url_path_segments_are_parsed_by_position(spark):
    urls_df = urls(
        spark,
        "https://h/cars/a/b/7/new/?x=/1/2",
        "https://h:80/cars/a/b/7/used#top",
        "https://h/city/cars/a/b/all/",
        "https://h/cars/a/",
        "h/cars//A b/%20/",
    )
    assert_same_rows(
        pages.parse_listing_urls(urls_df).drop("full_url"),
        [
            (0, "a", "b", "7", "new", "parse_a_b_7", True),
            (1, "a", "b", "7", "used", "parse_a_b_7", True),
            (2, "cars", "a", "b", "all", "parse_cars_a_b", False),
            (3, "unknown", "unknown", "3", "used", "parse_unknown_unknown_3", False),
            (4, "cars", "", "A b", "%20", "parse_cars__A b", False),
        ],
    )


def test_extracts_only_plain_script_tags_containing_json_objects(spark):
    fetches_df = make_fetches_df(
        spark,
        fetch(1, '<script\xa0type="application/ld+json"> {\n"a": 1\n}\n</script>'),
        fetch(2, '<script type="application/ld+json" id="x">{}</script>'),
        fetch(3, page("[{}]")),
        fetch(4, page("{}"), status=404),
        fetch(5, None),
        fetch(6, page('{"open": 1', "{}", *['{"never closed": 1'] * 100_000)),
    )
    merged_block = '{"open": 1</script><script type="application/ld+json">{}'
    blocks_df = pages.extract_jsonld_blocks(fetches_df)
    assert_same_rows(blocks_df, [(1, 0, '{\n"a": 1\n}'), (6, 0, merged_block)])


def test_selects_first_product_and_falls_back_only_to_first_block(spark):
    blocks_per_page = [
        (NON_PRODUCT_JSON, product(name="first"), product(name="second")),
        (MALFORMED_JSON, product(name=None)),
        (NON_PRODUCT_JSON,),
        (MALFORMED_JSON, NON_PRODUCT_JSON),
        ("{ }",),
        ('{"@type": "Thing", "@type": "Product", "name": "a", "name": "b"}',),
    ]
    fetches_df = make_fetches_df(
        spark, *[fetch(n, page(*blocks)) for n, blocks in enumerate(blocks_per_page)]
    )
    expected_products = [(0, 1, True, "first"), (1, 1, True, None), (5, 0, True, "b")]
    columns = ("fetch_id", "block_index", "is_product", "product_name")
    assert_same_rows(
        pages.select_product(fetches_df, fallback=False).select(*columns),
        expected_products,
    )
    assert_same_rows(
        pages.select_product(fetches_df).select(*columns),
        [*expected_products, (2, 0, False, "Неизвестно")],
    )


def test_audit_searches_beyond_sample_length(spark):
    fetches_df = make_fetches_df(spark, fetch(1, "\U0001f697" * 20 + "VELMORA ЦЕНА"))
    audit = pages.audit_pages(fetches_df, ["Velmora"], sample_length=3).first()
    assert audit[3:] == (32, True, True, True, "\U0001f697" * 3)


def test_strict_load_fails_after_four_attempts(spark):
    statuses_by_url = {
        "late": [500, None, 404, 500, 200],
        "third": [500, None, 200, 200, 500],
    }
    attempts = [
        (url, status)
        for url, statuses in statuses_by_url.items()
        for status in statuses
    ]
    fetches_df = make_fetches_df(
        spark,
        *[fetch(n, page(product()), *attempt) for n, attempt in enumerate(attempts)],
    )
    outcomes_df = loads.get_strict_load_outcomes(pages.extract_documents(fetches_df))
    assert_same_rows(
        outcomes_df.select("url", "outcome", "attempts"),
        [("late", "fetch_failed", 4), ("third", "stored", 3)],
    )


def test_report_rounds_half_to_even_and_warns_of_lost_write(spark):
    outcomes = ["ok"] + ["no_data"] * 15
    details_df = make_df(
        spark, "run_date date, outcome string", [(RUN_DATE, o) for o in outcomes]
    )
    empty_counts_df = make_df(spark, "run_date date, stored_urls long", [])
    report = loads.run_report(details_df, found=empty_counts_df, runs=[RUN_DATE])
    assert_same_rows(report, [(RUN_DATE, 16, 1, 0, 6.2, 0.0, "none_stored")])


def with_url_info(document: str, labels: tuple) -> str:
    url_info = dict(zip((*pages.PAGE_LABELS, "source_url"), labels))
    return canonicalize_json(
        json.dumps({**json.loads(document), "_url_info": url_info})
    )


def canonicalize_json(document: str) -> str:
    keys = [key for key, _ in json.loads(document, object_pairs_hook=list)]
    assert keys.count("_url_info") == 1
    return json.dumps(json.loads(document), sort_keys=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_daily_load_stores_each_document_with_url_info(spark, folders, tables):
    stored_rows = queries.daily_listing_load(spark, folders[tables]).collect()
    expected = run_sql(folders[tables], load_sql_definition("daily_documents"))
    assert_same_rows(
        [(*row[:-1], canonicalize_json(row.raw_json)) for row in stored_rows],
        [(*row[:-1], with_url_info(row[-1], row[4:9])) for row in expected],
    )


def test_enrich_product_covers_every_fetch_of_listed_urls(spark, folders):
    expected = run_sql(
        folders["awkward"],
        f"""SELECT fetch_id, brand, model, body_id, condition, url, document
            FROM page_fetches
            JOIN ({load_sql_definition("select_product")}) USING (fetch_id)
            JOIN ({load_sql_definition("parse_listing_urls")}) ON url = full_url
            QUALIFY url_index = min(url_index) OVER (PARTITION BY url)""",
    )
    enriched_rows = queries.enrich_product(spark, folders["awkward"]).collect()
    assert_same_rows(
        [(*row[:5], canonicalize_json(row.document)) for row in enriched_rows],
        [(*row[:5], with_url_info(row[-1], row[1:6])) for row in expected],
    )

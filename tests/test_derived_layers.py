"""Test file imports, the data mart and dashboard backfills against plain Python results."""

import json
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from forecourt.jobs import mart, publish
from forecourt.operators import cleaning, guide, pages
from forecourt.plans.upkeep.queries import import_saved_files
from forecourt.schemas import SEGMENT
from forecourt.sources.inputs import InputTables
from tests.builders import at, offer, offers
from tests.compare import assert_same_rows


class RawJsonNumber(str):
    """The original source text of a JSON number."""


def parse_strict_object(text: str) -> dict | None:
    try:
        value = json.loads(
            text, parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=int
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def expected_load_time(file) -> datetime:
    pattern = r"json_backup_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\.json"
    match = re.fullmatch(pattern, file.path.rpartition("/")[2], re.ASCII)
    try:
        return datetime(*map(int, match.groups())) if match else file.modified_at
    except ValueError:
        return file.modified_at


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_import_reports_outcome_for_each_saved_file(spark, folders, tables):
    inputs = InputTables(spark, folders[tables])
    pages_df = inputs.saved_files().withColumns(
        {"status": F.lit(200), "html": F.col("content")}
    )
    documents_by_file_id = dict(
        pages.select_product(pages_df).select("file_id", "document").collect()
    )
    seen_keys = {
        (row.raw_json, row.query_dttm.date())
        for row in inputs.raw_snapshots().collect()
    }
    expected = []
    for file in sorted(
        inputs.saved_files().collect(), key=lambda f: (expected_load_time(f), f.file_id)
    ):
        extension = file.path[-5:].lower()
        load_time = expected_load_time(file)
        text = (
            documents_by_file_id.get(file.file_id)
            if extension == ".html"
            else file.content
        )
        text = (text or "").removeprefix("\ufeff")
        details = (None, None, None)
        if extension not in (".html", ".json"):
            outcome = "ignored"
        elif not (document := parse_strict_object(text)):
            outcome = "no_data"
        elif (text, load_time.date()) in seen_keys:
            outcome = "duplicate"
        else:
            seen_keys.add((text, load_time.date()))
            name = document.get("name", "Неизвестно")
            offers_section = document.get("offers")
            count = (
                offers_section.get("offerCount")
                if isinstance(offers_section, dict)
                else None
            )
            count = str(count) if isinstance(count, str) else ""
            outcome = "stored"
            details = (name if type(name) is str else None, count, text)
        expected.append((file.file_id, outcome, load_time, *details))
    assert len({row[1] for row in expected}) == 4
    assert_same_rows(import_saved_files(spark, folders[tables]), expected)


def test_mart_applies_all_cleaning_steps_and_rebuild_overwrites_it(
    spark, awkward_inputs, warehouse
):
    history_df = awkward_inputs.offer_history()
    dealers_df = awkward_inputs.dealers()
    imputed_segments = {
        row[:2]: row[2:5]
        for row in cleaning.fill_missing_segments(history_df).collect()
    }
    car_urls = {
        row.offer_url: row.original_url
        for row in cleaning.group_offers_by_car(history_df).collect()
    }
    matches = guide.unknown_dealer_matches(history_df, dealers_df).dropna().collect()
    suggested_names = {row.creator_name: row.suggested_name for row in matches}
    accepted_dealers = (
        guide.validate_dealer_guide(dealers_df).filter("verdict = 'accepted'").collect()
    )
    locations = {row.dealer_name: (row.iso_code, row.city) for row in accepted_dealers}
    expected = []
    for row in cleaning.dedupe_daily_offers(history_df).collect():
        url = row.offer_url
        price = row.offer_price
        dealer_name = suggested_names.get(*[row.creator_name] * 2)
        imputed_segment = imputed_segments.get((url, row.query_dttm), [None])
        segment = imputed_segment if imputed_segment[0] and not row.brand else row[3:6]
        verdict = "no_segment" if not segment[0] else "ok" if price > 0 else "no_price"
        location = locations.get(dealer_name, ("", ""))
        expected.append(
            (
                url,
                row.day,
                car_urls[url],
                *segment,
                dealer_name,
                *location,
                price,
                verdict,
            )
        )

    mart.build_mart(
        warehouse, offers(spark, offer("earlier", time=at(-400))), dealers_df
    )
    assert_same_rows(mart.build_mart(warehouse, history_df, dealers_df), expected)
    facts_df = spark.read.parquet(warehouse.path("mart/facts"))
    for table, key_cols in (
        ("cars", ["car_url"]),
        ("segments", SEGMENT),
        ("dealers", ["dealer_name"]),
    ):
        dimension_df = spark.read.parquet(warehouse.path(f"mart/{table}"))
        assert_same_rows(
            dimension_df.select(*key_cols), facts_df.select(*key_cols).distinct()
        )


def test_backfill_overwrites_only_days_in_range(spark, warehouse):
    publish.backfill_key_figures(
        warehouse, offers(spark, offer(), offer(price=90, time=at(2)))
    )
    updated_df = offers(spark, offer(price=7), offer(price=8, time=at(2)))
    backfilled_df = publish.backfill_key_figures(
        warehouse, updated_df, at(1).date(), at(1).date()
    )
    assert_same_rows(
        backfilled_df, [(at(1, hours=1), "velmora", "m3", at(), 1, 7, 0, 0)]
    )
    stored_df = spark.read.parquet(warehouse.path("key_figures"))
    assert_same_rows(
        stored_df.select("min_price", "price_drops"), [(100, 0), (7, 0), (90, 1)]
    )


def test_publish_as_of_ignores_later_rows(spark, warehouse):
    history = [offer(price=100 - day, time=at(day)) for day in range(3)]
    offers_df = offers(spark, *history, offer("x", time=at(1), brand="other"))
    published = publish.publish_as_of(warehouse, offers_df, ["velmora"], clock=at(1.5))
    assert_same_rows(published.pop("latest_offers").select("offer_price"), [(99,)])
    for dataset in published.values():
        assert_same_rows(dataset.select("current_price", "updated_at"), [(99, at(1.5))])

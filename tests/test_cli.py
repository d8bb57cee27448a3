"""End-to-end CLI tests, from an empty warehouse to a dashboard query."""

import pytest

from forecourt import schemas
from forecourt.cli import main
from tests.builders import (
    RUN_DATE,
    at,
    fetch,
    make_fetches_df,
    offer,
    offers,
    page,
    product,
)
from tests.compare import assert_same_rows

LISTING_URL = "https://cars.example/cars/velmora/m3/1/new/"


@pytest.fixture
def run(warehouse):
    def run_command(*args, status: int = 0) -> None:
        assert main([*map(str, args), "--warehouse", warehouse.root]) == status

    return run_command


def download(day: int, price: int) -> dict:
    html = page(
        product({"url": "car", "price": price, "image": {"creator": {"name": "Ann"}}})
    )
    return fetch(day, html, LISTING_URL, run_date=at(day).date())


def test_two_day_pipeline_end_to_end(spark, warehouse, run, tmp_path):
    (tmp_path / "urls.csv").write_text(f"url_index,url\n0,{LISTING_URL}\n")
    (tmp_path / "guide.csv").write_text(
        f"{','.join(schemas.DEALERS.names)}\nAnn,R,Town,1,2\n"
    )
    run("load-urls", tmp_path / "urls.csv")
    run("load-dealers", tmp_path / "guide.csv")
    warehouse.pages.put(
        make_fetches_df(spark, download(0, 100), download(1, 90)), "downloaded"
    )

    run("daily-load", "--run-date", RUN_DATE)
    run("flatten")
    run("refresh", "--run-date", at(1).date(), "--output", tmp_path / "alerts")
    alerts_df = spark.read.parquet(str(tmp_path / "alerts"))
    assert_same_rows(alerts_df.select("alert", "previous_price"), [("price_drop", 100)])

    run("offers", "--brands", "velmora", "d'orvo", "--output", tmp_path / "shown")
    assert spark.read.parquet(str(tmp_path / "shown")).first().offer_price == 90
    run("sql", "SELECT city FROM dealer_geo", "--output", tmp_path / "cities")
    assert_same_rows(spark.read.parquet(str(tmp_path / "cities")), [("Town",)])

    run("query", "price_periods", "--output", tmp_path / "periods")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "periods")).select("price"), [(100,), (90,)]
    )

    run("backup", tmp_path / "backup")
    run("retention", "--days", 0, "--clock", at(1).isoformat())
    assert warehouse.raw.read().count() == 1
    run("backup", tmp_path / "backup", "--since", at(1).date())
    run("restore", tmp_path / "backup")
    run("daily-load")
    assert warehouse.raw.read().count() == 2

    for command in (
        "validate",
        "update-state",
        "clean-history",
        "summarize-days",
        "alerts",
        "report",
    ):
        run(command)
    run("flatten", "--rebuild")
    run("audit", "velmora")
    run("export", tmp_path / "export")
    run("manual-load", "--run-date", RUN_DATE)
    assert (warehouse.offers.read().count(), warehouse.raw.read().count()) == (2, 3)


def test_strict_load_exits_with_error_on_page_without_data(
    spark, warehouse, run, capsys
):
    warehouse.pages.put(make_fetches_df(spark, fetch(1, page())), "downloaded")
    run("strict-load", status=1)
    assert "1 pages gave no data" in capsys.readouterr().err


def test_malformed_url_csv_preserves_existing_table(spark, warehouse, run, tmp_path):
    path = tmp_path / "urls.csv"
    path.write_text(f"url_index,url\n0,{LISTING_URL}\n")
    run("load-urls", path)
    path.write_text(f"url_index,url\nfirst,{LISTING_URL}\n")
    with pytest.raises(Exception, match="MALFORMED"):
        run("load-urls", path)
    assert_same_rows(
        spark.read.parquet(warehouse.path("listing_urls")), [(0, LISTING_URL)]
    )


def test_missing_table_error_includes_table_name(run, capsys):
    run("report", status=1)
    assert "no table offer_history" in capsys.readouterr().err


def test_streams_and_queries_run_by_name(
    spark, warehouse, run, folders, tmp_path, capsys
):
    offers(spark, offer()).write.parquet(str(tmp_path / "landing"))
    run("stream", "region-prices", tmp_path / "landing", "--inputs", folders["awkward"])
    assert warehouse.region_prices.read().count() == 1
    run("query", "raw_profile", "--inputs", folders["awkward"])
    assert "total_rows" in capsys.readouterr().out

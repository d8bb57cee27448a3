"""Tests for warehouse imports, exports and backups, serving views, and alert outboxes."""

import csv
import json
from pathlib import Path

import pytest

from forecourt import schemas
from forecourt.jobs import exchange, publish, serving, upkeep
from forecourt.sources import text_files
from forecourt.sources.warehouse import Warehouse
from tests.builders import (
    at,
    fetch,
    make_fetches_df,
    make_df,
    offer,
    offers,
    page,
    product,
    make_snapshot,
    snapshots,
)
from tests.compare import assert_same_rows

# Synthetic values that expose quoting, escaping and encoding bugs in readers and writers.
EDGE_CASE_STRINGS = [
    "",
    " ",
    '""',
    '"',
    "\\",
    '\\"',
    "a,b",
    "#Ё",
    "null",
    "\r",
    "\r\n",
    "\n",
    "\0",
    "\ufeff",
]


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line
        for path in output_dir.glob("part-*")
        for line in path.read_text("utf-8").splitlines()
    ]


def test_export_writes_readable_json_and_overwrites_previous_export(spark, tmp_path):
    exchange.export_offers(
        make_fetches_df(spark, fetch(1, page(product({})))), str(tmp_path)
    )
    document = json.loads(product({"url": 'Ё"\\\n', "price": None}, {"price": 7}))
    indented_json = json.dumps(document, indent=2, ensure_ascii=False)
    exported_df = exchange.export_offers(
        make_fetches_df(spark, fetch(2, page(indented_json))), str(tmp_path)
    )

    assert_same_rows(
        exported_df.select("fetch_id", "url", "price"),
        [(2, 'Ё"\\\n', None), (2, "", 7)],
    )
    assert "Ё" in read_output_lines(tmp_path / "offers")[0]
    (line,) = read_output_lines(tmp_path / "products")
    assert json.loads(line) == {"fetch_id": 2, "product": document}
    (summary,) = map(json.loads, read_output_lines(tmp_path / "prices"))
    assert (summary["offers"], summary["avg_price"]) == (2, 7.0)


def test_backup_overwrites_only_affected_partitions_and_restores_losslessly(
    spark, warehouse, tmp_path
):
    backup_dir = str(tmp_path / "backup")
    older_snapshots = [
        make_snapshot(n, text, at(-1, microseconds=n), source_url=text, body_id="007")
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    exchange.back_up_raw(
        snapshots(spark, *older_snapshots, make_snapshot(100)), backup_dir
    )
    exchange.back_up_raw(snapshots(spark, make_snapshot(101)), backup_dir)
    exchange.restore(warehouse, backup_dir)
    restored_df = warehouse.raw.read().select(schemas.RAW_SNAPSHOTS.names)
    assert_same_rows(
        restored_df, snapshots(spark, *older_snapshots, make_snapshot(101))
    )


def test_restore_rejects_incomplete_backup(spark, warehouse, tmp_path):
    warehouse.raw.replace(
        snapshots(spark, make_snapshot(1), make_snapshot(2, time=at(1)))
    )
    exchange.back_up_raw(warehouse.raw.read(), str(tmp_path / "backup"))
    (part_file,) = tmp_path.glob("backup/raw/day=2025-03-02/part-*")
    part_file.unlink()
    with pytest.raises(exchange.BackupError, match="wrong for 2025-03-02"):
        exchange.restore(warehouse, str(tmp_path / "backup"))
    assert warehouse.raw.read().count() == 2


def test_refuses_to_write_to_unmanaged_directory(spark, tmp_path):
    unrelated_file = tmp_path / "raw" / "theirs.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    for operation in (
        lambda: Warehouse(spark, str(tmp_path)),
        lambda: exchange.back_up_raw(snapshots(spark, "{}"), str(tmp_path)),
        lambda: exchange.export_offers(make_fetches_df(spark), str(tmp_path)),
    ):
        with pytest.raises(FileExistsError):
            operation()
    assert set(tmp_path.rglob("*")) == {unrelated_file.parent, unrelated_file}


def test_saved_files_are_imported_once(warehouse, tmp_path):
    saved_dir = tmp_path / "saved"
    saved_dir.mkdir()
    document = '{\n  "name": "Ё"\n}'
    (saved_dir / "backup.json").write_text(document, "utf-8")
    (saved_dir / "listing.html").write_text(page(product()), "utf-8")
    (saved_dir / "sign-in.html").write_text(page(), "utf-8")
    (saved_dir / "copies").mkdir()
    (saved_dir / "copies" / "again.JSON").write_text(document, "utf-8-sig")
    # Synthetic files, deliberately corrupted.
    for name in ("broken.json", "broken.gz"):
        (saved_dir / "copies" / name).write_bytes(b'{"a": "\xff"}')
    for outcomes in (["stored"] * 2, ["duplicate"] * 2):
        report_df = exchange.import_files(warehouse, str(saved_dir)).select("outcome")
        assert_same_rows(
            report_df, zip([*outcomes, "duplicate", "no_data", "no_data", "ignored"])
        )
    assert_same_rows(
        warehouse.raw.read().select("raw_json"), [(document,), (product(),)]
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    numbers = [0.1 + 0.2, -1e-300, float("inf"), float("nan")]
    rows = [
        (a, b, a + b, numbers[len(a) % 4], 1.0)
        for a in EDGE_CASE_STRINGS
        for b in EDGE_CASE_STRINGS
    ]
    text_files.write_csv(make_df(spark, schemas.DEALERS, rows), str(tmp_path / "guide"))
    assert_same_rows(
        text_files.read_csv(spark, str(tmp_path / "guide"), schemas.DEALERS), rows
    )


def test_reloading_dealer_guide_overwrites_table(spark, warehouse, tmp_path):
    path = tmp_path / "guide.csv"
    for rows in (
        ["Old,R,C,1,2"],
        ["A,R,C,1,2", "A,R,C,1,2", "B,,,0,0", "C,R,C,91,0", "D,R,C,,"],
    ):
        path.write_bytes("\r\n".join([",".join(schemas.DEALERS.names), *rows]).encode())
        exchange.load_dealer_guide(warehouse, str(path))
    stored_df = spark.read.parquet(warehouse.path("dealers"))
    assert_same_rows(stored_df, [("A", "R", "C", 1.0, 2.0), ("B", "", "", 0.0, 0.0)])
    rejected_df = spark.read.parquet(warehouse.path("quarantine/dealers"))
    assert_same_rows(rejected_df.select("verdict"), [("bad_position",)] * 2)


def test_validation_routes_each_row_to_exactly_one_table(spark, warehouse):
    valid_row = make_snapshot(1, product())
    invalid_row = make_snapshot(2, "{")
    upkeep.validate_documents(warehouse, snapshots(spark, valid_row, invalid_row))
    for table, row in (("checked", valid_row), ("quarantine", invalid_row)):
        stored_df = spark.read.parquet(warehouse.path(f"validated/table={table}"))
        assert_same_rows(
            stored_df.select(schemas.RAW_SNAPSHOTS.names), snapshots(spark, row)
        )


def test_audit_samples_only_successful_fetches(spark, warehouse):
    upkeep.audit_pages(
        warehouse,
        make_fetches_df(spark, fetch(1, "a"), fetch(2, "b", status=404)),
        ["a"],
    )
    assert_same_rows(
        spark.read.parquet(warehouse.path("page_samples")), [(1, "page", "a")]
    )


def test_writes_one_alert_batch_per_load_and_one_report_per_day(spark, warehouse):
    history = [
        offer(price=100 - day, time=at(day), brand='Ё, "Ltd"') for day in range(3)
    ]
    for row_count in (2, 3, 3):
        publish.send_price_drop_alerts(warehouse, offers(spark, *history[:row_count]))
        publish.write_daily_report(warehouse, offers(spark, *history[:row_count]))
    outbox_df = spark.read.parquet(warehouse.path("outbox/price_drops"))
    assert_same_rows(outbox_df.select("current_price"), [(99,), (98,)])
    reports_dir = Path(warehouse.path("reports/daily"))
    assert sorted(path.name for path in reports_dir.iterdir()) == [
        "2025-03-02",
        "2025-03-03",
    ]
    (row,) = csv.DictReader(read_output_lines(reports_dir / "2025-03-03"))
    assert (row["report_date"], row["brand"], row["min_price"]) == (
        "2025-03-03",
        'Ё, "Ltd"',
        "98",
    )


def test_views_reflect_table_updates_and_prevent_sql_injection(
    spark, sample, warehouse
):
    warehouse.offers.put(offers(spark, offer(price=100, brand="d'orvo")), "first")
    serving.register_views(
        warehouse.offers.read(), sample.header_history(), sample.dealers()
    )
    assert serving.query_latest_offers(spark, ["d'orvo"]).first().offer_price == 100

    warehouse.offers.put(
        offers(spark, offer(price=90, time=at(40), brand="d'orvo")), "second"
    )
    assert serving.query_latest_offers(spark).first().offer_price == 90
    assert serving.query_latest_offers(spark, ["x') OR ('1' = '1"]).isEmpty()
    for view, column in (
        ("price_changes", "current_price"),
        ("offer_lifecycle", "current_price"),
        ("dealer_geo", "min_price"),
    ):
        assert_same_rows(
            serving.run_sql(spark, f"SELECT {column} FROM {view}"), [(90,)]
        )


def test_dataset_views_reflect_replaced_source_tables(spark, awkward_inputs):
    history_df = awkward_inputs.offer_history()
    dealers_df = awkward_inputs.dealers()
    headers_df = awkward_inputs.header_history()
    serving.register_views(offers(spark, offer()), headers_df, dealers_df.limit(0))
    history_df.createOrReplaceTempView("offer_history")
    dealers_df.createOrReplaceTempView("dealers")
    for name, expected_df in publish.build_dashboard_datasets(
        history_df, dealers_df
    ).items():
        assert spark.table(name).dtypes == expected_df.dtypes
        assert_same_rows(spark.table(name), expected_df)


def test_second_load_on_same_day_alerts_only_on_new_offers(spark, warehouse):
    history = [
        offer("a"),
        offer("a", time=at(minutes=10)),
        offer("b", time=at(minutes=10)),
    ]
    for row_count in (1, 3, 3):
        alerts_df = publish.send_new_offer_alerts(
            warehouse, offers(spark, *history[:row_count])
        )
    outbox_df = spark.read.parquet(warehouse.path("outbox/new_offers"))
    for df in (alerts_df, outbox_df):
        assert_same_rows(df.select("offer_url"), zip("ab"))

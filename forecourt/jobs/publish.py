"""Jobs that publish dashboard datasets, alerts and the daily report."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.times import timestamp_literal, utc_now
from forecourt.operators import alerts, backfill, datasets
from forecourt.operators.recency import get_max_timestamp
from forecourt.session import materialize, run_concurrently
from forecourt.sources import files, text_files
from forecourt.sources.tables import partition_overwrite_writer, store
from forecourt.sources.warehouse import Warehouse


def build_dashboard_datasets(
    offers: DataFrame,
    dealers: DataFrame,
    as_of: datetime | None = None,
    newest: datetime | None = None,
    pasts: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Return the four dashboard datasets as lazy DataFrames, keyed by name."""
    return {
        "latest_offers": datasets.latest_offers(offers),
        "price_changes": datasets.price_changes(
            offers, as_of=as_of, newest=newest, pasts=pasts
        ),
        "offer_lifecycle": datasets.offer_lifecycle(offers, as_of, newest, pasts),
        "dealer_geo": datasets.dealer_geo(offers, dealers, newest=newest),
    }


def publish_datasets(
    warehouse: Warehouse,
    offers: DataFrame,
    dealers: DataFrame,
    as_of: datetime | None = None,
) -> dict[str, DataFrame]:
    """Write the dashboard datasets under `datasets` and return the stored DataFrames.

    `updated_at` is set to `as_of`, which defaults to the current time.
    """
    as_of = as_of or utc_now()
    published = _write_datasets(
        warehouse, {"latest_offers": datasets.latest_offers(offers)}
    )
    # The latest row overall is always in its segment's latest snapshot.
    newest = get_max_timestamp(published["latest_offers"])
    pasts = materialize(datasets.summarize_offer_history(offers, newest=newest))
    dfs_by_name = build_dashboard_datasets(offers, dealers, as_of, newest, pasts)
    remaining = {name: df for name, df in dfs_by_name.items() if name not in published}
    return published | _write_datasets(warehouse, remaining)


def publish_as_of(
    warehouse: Warehouse,
    offers: DataFrame,
    brands: Sequence[str] = (),
    models: Sequence[str] = (),
    body_ids: Sequence[str] = (),
    clock: datetime | None = None,
) -> dict[str, DataFrame]:
    """Write the three offer datasets as of `clock`, which defaults to the current time.

    The filters only select output rows; an offer's history includes every segment it was listed in.
    """
    clock = clock or utc_now()
    filters = (brands, models, body_ids)
    history = offers.filter(F.col("query_dttm") <= timestamp_literal(clock))
    dfs_by_name = {
        "latest_offers": datasets.latest_offers(history, *filters),
        "price_changes": datasets.apply_dashboard_filters(
            datasets.price_changes(history, as_of=clock), *filters
        ),
        "offer_lifecycle": datasets.apply_dashboard_filters(
            datasets.offer_lifecycle(history, clock), *filters
        ),
    }
    return _write_datasets(warehouse, dfs_by_name)


def backfill_key_figures(
    warehouse: Warehouse,
    offers: DataFrame,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Write and return the daily KPIs from `first` to `last` inclusive, by default for all days.

    Only the matching partitions under `key_figures` are overwritten.
    """
    run_date = F.col("run_date")
    path = warehouse.path("key_figures")
    in_range = run_date.between(first or run_date, last or run_date)
    kpis = backfill.daily_key_figures(offers).filter(in_range)
    partition_overwrite_writer(kpis, "run_date").parquet(path)
    return (
        warehouse.spark.read.schema(kpis.schema)
        .parquet(path)
        .filter(in_range)
        .drop("run_date")
    )


def _write_datasets(
    warehouse: Warehouse, dfs_by_name: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    writes = [
        partial(store, dfs_by_name[name], warehouse.path(f"datasets/{name}"))
        for name in dfs_by_name
    ]
    return dict(zip(dfs_by_name, run_concurrently(warehouse.spark, *writes)))


def send(
    warehouse: Warehouse,
    outbox: str,
    alerts_df: DataFrame,
    offers: DataFrame,
    dedupe_key: Column,
) -> DataFrame:
    """Write alerts to an outbox, in the partition for the latest load of `offers`.

    Skips alerts whose `dedupe_key` was already sent by an earlier load on the same day. Resending
    for the same load overwrites its partition. Returns all input alerts, including skipped ones.
    """
    spark = warehouse.spark
    outbox_path = warehouse.path(f"outbox/{outbox}")
    newest = get_max_timestamp(offers)
    if newest is None:
        return alerts_df
    partition = f"load={newest:%Y%m%dT%H%M%S}"
    same_day_dirs = files.glob(spark, f"{outbox_path}/load={newest:%Y%m%d}T*")
    earlier_paths = [
        f"{outbox_path}/{folder.name}"
        for folder in same_day_dirs
        if folder.name < partition
    ]
    if not earlier_paths:
        return store(alerts_df, f"{outbox_path}/{partition}")
    sent_keys = (
        spark.read.schema(alerts_df.schema)
        .parquet(*earlier_paths)
        .select(dedupe_key.alias("sent"))
    )
    all_alerts = materialize(alerts_df)
    store(
        all_alerts.join(sent_keys, dedupe_key == F.col("sent"), "left_anti"),
        f"{outbox_path}/{partition}",
    )
    return all_alerts


def send_new_offer_alerts(warehouse: Warehouse, offers: DataFrame) -> DataFrame:
    """Send alerts for offers first listed on the latest day."""
    new_offers = alerts.new_offer_alerts(datasets.offer_lifecycle(offers))
    return send(warehouse, "new_offers", new_offers, offers, F.col("offer_url"))


def send_price_drop_alerts(
    warehouse: Warehouse, offers: DataFrame, min_percent: float = 0.0
) -> DataFrame:
    """Send alerts for offers whose price dropped by at least `min_percent` in the latest load."""
    price_drops = alerts.price_drop_alerts(offers, min_percent)
    dedupe_key = F.struct("offer_url", "check_date", "current_price")
    return send(warehouse, "price_drops", price_drops, offers, dedupe_key)


def send_alert_feed(
    warehouse: Warehouse, feed: DataFrame, offers: DataFrame
) -> DataFrame:
    """Write both alert types to one outbox. An offer is new once but can have many price drops."""
    price_drop_key = F.when(
        F.col("alert") == "price_drop", F.struct("seen_at", "current_price")
    )
    return send(
        warehouse,
        "alerts",
        feed,
        offers,
        F.struct("offer_url", price_drop_key.alias("cut")),
    )


def write_daily_report(warehouse: Warehouse, offers: DataFrame) -> DataFrame:
    """Write the newest day's report as CSV to `reports/daily/DATE`, and return its rows."""
    report = materialize(
        alerts.build_daily_report(
            datasets.offer_lifecycle(offers), alerts.price_drop_alerts(offers)
        )
    )
    if newest := get_max_timestamp(offers):
        text_files.write_csv(report, warehouse.path(f"reports/daily/{newest.date()}"))
    return report

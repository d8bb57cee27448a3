"""Command-line interface with one subcommand per job, for scheduled or manual runs.

Commands read each table from the `--inputs` directory, falling back to the warehouse.
"""

import argparse
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from forecourt.functions.times import utc_now
from forecourt.jobs import (
    exchange,
    flatten,
    ingest,
    mart,
    publish,
    raw_table,
    serving,
    upkeep,
)
from forecourt.jobs.refresh import refresh
from forecourt.operators import loads
from forecourt.plans.catalog import discover_queries
from forecourt.schemas import DEFAULT_SOURCE, LISTING_URLS
from forecourt.session import build_session, materialize
from forecourt.sources import text_files
from forecourt.sources.downloads import Downloader
from forecourt.sources.inputs import InputTables
from forecourt.sources.tables import store
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming import alerts, dashboard, tables
from forecourt.streaming.landing import BATCH_BYTES_CONF, run_stream

CommandHandler = Callable[[Warehouse, InputTables, Namespace], DataFrame | None]
Options = dict[str, dict[str, Any]]

_COMMANDS: dict[str, tuple[CommandHandler, Options]] = {}

_RUN_DATE_OPTION: Options = {
    "--run-date": {"type": date.fromisoformat, "help": "the run's YYYY-MM-DD"}
}
_SOURCE_OPTION: Options = {
    "--source": {"default": DEFAULT_SOURCE, "help": "the site's label"}
}
_CLOCK_OPTION: Options = {
    "--clock": {"type": datetime.fromisoformat, "help": "in UTC; by default now"}
}
_FILTER_OPTIONS: Options = dict.fromkeys(
    ["--brands", "--models", "--body-ids"],
    {"nargs": "*", "default": [], "help": "by default all"},
)

_STREAMS = {
    "pages": tables.page_ingest,
    "offers": tables.offer_table,
    "headers": tables.header_table,
    "fresh-tables": tables.fresh_tables,
    "offer-alerts": alerts.offer_alerts,
    "delistings": alerts.delistings,
    "on-sale": dashboard.on_sale_table,
    "region-prices": dashboard.region_price_table,
}


def _register_command(
    name: str, options: Options | None = None
) -> Callable[[CommandHandler], CommandHandler]:
    def decorator(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[name] = (handler, options or {})
        return handler

    return decorator


@_register_command(
    "load-urls", {"csv": {"help": "CSV files with the header url_index,url"}}
)
def _load_urls(warehouse: Warehouse, _: InputTables, args: Namespace) -> DataFrame:
    """Overwrite the table of listing URLs to fetch."""
    # Materialize before writing so that a malformed file leaves the existing table intact.
    urls = materialize(text_files.read_csv(warehouse.spark, args.csv, LISTING_URLS))
    return store(urls, warehouse.path("listing_urls"))


@_register_command(
    "load-dealers", {"csv": {"help": "CSV files of dealer_name,iso_code,city,lat,lon"}}
)
def _load_dealers(warehouse: Warehouse, _: InputTables, args: Namespace) -> DataFrame:
    """Overwrite the dealer reference table and show the rejected rows."""
    return exchange.load_dealer_guide(warehouse, args.csv).filter(
        "verdict != 'accepted'"
    )


@_register_command(
    "fetch",
    {
        **_RUN_DATE_OPTION,
        "--tries": {"type": int, "default": 1, "help": "attempts per page"},
        "--tasks": {"type": int, "help": "tasks that download at the same time"},
        "--raise-on-failure": {"action": "store_true"},
    },
)
def _fetch(warehouse: Warehouse, inputs: InputTables, args: Namespace) -> DataFrame:
    """Download the listing pages for a run date (default: today)."""
    run_date = args.run_date or utc_now().date()
    downloader = Downloader(tries=args.tries, tasks=args.tasks)
    urls = inputs.listing_urls()
    return ingest.fetch_pages(
        warehouse, urls, run_date, downloader, args.raise_on_failure
    )


@_register_command(
    "audit", {"terms": {"nargs": "+", "help": "words that a listing page must contain"}}
)
def _audit(warehouse: Warehouse, inputs: InputTables, args: Namespace) -> DataFrame:
    """Check that downloads are listing pages, and save samples."""
    return upkeep.audit_pages(warehouse, inputs.page_fetches(), args.terms)


@_register_command("daily-load", {**_RUN_DATE_OPTION, **_SOURCE_OPTION})
def _daily_load(
    warehouse: Warehouse, inputs: InputTables, args: Namespace
) -> DataFrame:
    """Ingest documents for one run date or all runs, skipping failed pages."""
    urls = inputs.listing_urls()
    fetches = inputs.page_fetches()
    return ingest.daily_load(warehouse, urls, fetches, args.run_date, args.source)


@_register_command(
    "strict-load",
    {**_RUN_DATE_OPTION, **_SOURCE_OPTION, "--days": {"type": int, "default": 30}},
)
def _strict_load(
    warehouse: Warehouse, inputs: InputTables, args: Namespace
) -> DataFrame:
    """Ingest, verify and apply retention; exit with an error if any page returned no data."""
    fetches = loads.filter_by_run_date(inputs.page_fetches(), args.run_date)
    return ingest.strict_load(
        warehouse, fetches, args.source, args.days, raise_on_failure=True
    )


@_register_command("manual-load", {**_RUN_DATE_OPTION, **_SOURCE_OPTION})
def _manual_load(
    warehouse: Warehouse, inputs: InputTables, args: Namespace
) -> DataFrame:
    """Ingest the document from every download and profile the raw table."""
    fetches = loads.filter_by_run_date(inputs.page_fetches(), args.run_date)
    return ingest.manual_load(warehouse, fetches, args.source)


@_register_command(
    "import-files",
    {"folder": {"help": "saved .json documents and .html pages"}, **_SOURCE_OPTION},
)
def _import_files(warehouse: Warehouse, _: InputTables, args: Namespace) -> DataFrame:
    """Import documents from saved files, skipping duplicates, and report each file's outcome."""
    return exchange.import_files(warehouse, args.folder, args.source).drop("raw_json")


@_register_command("validate")
def _validate(warehouse: Warehouse, inputs: InputTables, _: Namespace) -> DataFrame:
    """Quarantine documents that flattening would drop, pad or truncate."""
    return (
        upkeep.validate_documents(warehouse, inputs.raw_snapshots())
        .groupBy("verdict")
        .count()
    )


@_register_command(
    "flatten",
    {
        **_SOURCE_OPTION,
        "--rebuild": {
            "action": "store_true",
            "help": "keep only what the raw table has",
        },
    },
)
def _flatten(warehouse: Warehouse, _: InputTables, args: Namespace) -> None:
    """Update the offer and header tables from the raw table."""
    if args.rebuild:
        flatten.rebuild_tables(warehouse, args.source)
    else:
        flatten.extend_tables(warehouse, args.source)


@_register_command("update-state")
def _update_state(warehouse: Warehouse, _: InputTables, __: Namespace) -> None:
    """Upsert new offer batches into the offer state table (one row per offer)."""
    flatten.update_offer_state(warehouse)


@_register_command("clean-history")
def _clean_history(warehouse: Warehouse, inputs: InputTables, _: Namespace) -> None:
    """Write the offer history deduplicated to one row per offer per day."""
    upkeep.clean_history(warehouse, inputs.offer_history())


@_register_command("summarize-days")
def _summarize_days(warehouse: Warehouse, inputs: InputTables, _: Namespace) -> None:
    """Write daily sketches for counting distinct offers over any date range."""
    upkeep.summarize_days(warehouse, inputs.offer_history(), inputs.dealers())


@_register_command("refresh", {**_RUN_DATE_OPTION, **_CLOCK_OPTION})
def _refresh(warehouse: Warehouse, inputs: InputTables, args: Namespace) -> DataFrame:
    """Run the end-to-end pipeline from pages to datasets and alerts."""
    return refresh(warehouse, inputs, args.run_date, args.clock)


@_register_command("publish", {**_FILTER_OPTIONS, **_CLOCK_OPTION})
def _publish(warehouse: Warehouse, inputs: InputTables, args: Namespace) -> None:
    """Publish the offer datasets as of a point in time."""
    filters = (args.brands, args.models, args.body_ids)
    publish.publish_as_of(warehouse, inputs.offer_history(), *filters, args.clock)


@_register_command(
    "backfill", dict.fromkeys(["--first", "--last"], {"type": date.fromisoformat})
)
def _backfill(warehouse: Warehouse, inputs: InputTables, args: Namespace) -> DataFrame:
    """Backfill the dashboard KPIs for a date range (default: all dates)."""
    return publish.backfill_key_figures(
        warehouse, inputs.offer_history(), args.first, args.last
    )


@_register_command("build-mart")
def _build_mart(warehouse: Warehouse, inputs: InputTables, _: Namespace) -> DataFrame:
    """Rebuild the cleaned data mart for BI tools."""
    mart_df = mart.build_mart(warehouse, inputs.offer_history(), inputs.dealers())
    return mart_df.groupBy("verdict").count()


@_register_command(
    "alerts",
    {"--min-percent": {"type": float, "default": 0.0, "help": "least price cut"}},
)
def _send_alerts(warehouse: Warehouse, inputs: InputTables, args: Namespace) -> None:
    """Write new-offer and price-drop alerts for the latest load to the outbox."""
    publish.send_new_offer_alerts(warehouse, inputs.offer_history())
    publish.send_price_drop_alerts(warehouse, inputs.offer_history(), args.min_percent)


@_register_command("report")
def _write_report(warehouse: Warehouse, inputs: InputTables, _: Namespace) -> DataFrame:
    """Write the latest day's report as CSV."""
    return publish.write_daily_report(warehouse, inputs.offer_history())


@_register_command(
    "retention", {"--days": {"type": int, "default": 30}, **_CLOCK_OPTION}
)
def _apply_retention(
    warehouse: Warehouse, _: InputTables, args: Namespace
) -> DataFrame:
    """Expire old raw snapshots and profile the remaining rows."""
    raw_table.apply_retention(warehouse, args.days, args.clock)
    return loads.raw_profile(warehouse.raw.read())


@_register_command("export", {"folder": {}, **_RUN_DATE_OPTION})
def _export(_: Warehouse, inputs: InputTables, args: Namespace) -> DataFrame:
    """Export the pages' Product documents and offers as JSON."""
    return exchange.export_offers(
        loads.filter_by_run_date(inputs.page_fetches(), args.run_date), args.folder
    )


@_register_command(
    "backup",
    {"folder": {}, "--since": {"type": date.fromisoformat, "help": "first day"}},
)
def _backup(warehouse: Warehouse, _: InputTables, args: Namespace) -> None:
    """Back up the raw table as JSON by day; use --since to skip partially expired days."""
    raw_df = warehouse.raw.read()
    exchange.back_up_raw(
        raw_df.filter(raw_df["load_date"] >= args.since) if args.since else raw_df,
        args.folder,
    )


@_register_command("restore", {"folder": {}})
def _restore(warehouse: Warehouse, _: InputTables, args: Namespace) -> None:
    """Overwrite the raw table from a backup."""
    exchange.restore(warehouse, args.folder)


@_register_command("offers", _FILTER_OPTIONS)
def _offers(_: Warehouse, inputs: InputTables, args: Namespace) -> DataFrame:
    """Show the currently active offers, using the dashboard's filters."""
    serving.register_views(
        inputs.offer_history(), inputs.header_history(), inputs.dealers()
    )
    return serving.query_latest_offers(
        inputs.spark, args.brands, args.models, args.body_ids
    )


@_register_command("sql", {"statement": {}})
def _run_sql(_: Warehouse, inputs: InputTables, args: Namespace) -> DataFrame:
    """Run SQL against the tables and dashboard datasets."""
    serving.register_views(
        inputs.offer_history(), inputs.header_history(), inputs.dealers()
    )
    return serving.run_sql(inputs.spark, args.statement)


@_register_command("query", {"name": {"choices": sorted(discover_queries())}})
def _query(_: Warehouse, inputs: InputTables, args: Namespace) -> DataFrame:
    """Run a predefined query against the tables in --inputs (default: the warehouse)."""
    return discover_queries()[args.name](inputs.spark, inputs.folder)


@_register_command(
    "stream",
    {
        "name": {"choices": list(_STREAMS)},
        "landing": {"help": "the folder in which Parquet files arrive"},
        "--follow": {"action": "store_true", "help": "keep waiting for more files"},
        "--batch-bytes": {"type": int, "help": "the most file bytes in one batch"},
        "--lateness-hours": {
            "type": float,
            "default": 0,
            "help": "how long delistings wait",
        },
    },
)
def _stream(warehouse: Warehouse, inputs: InputTables, args: Namespace) -> None:
    """Process the files added to the landing directory since the stream last ran."""
    job = _STREAMS[args.name]
    if job is dashboard.region_price_table:
        job = partial(job, dealers=inputs.dealers())
    if job is alerts.delistings:
        job = partial(job, lateness=timedelta(hours=args.lateness_hours))
    if args.batch_bytes:
        warehouse.spark.conf.set(BATCH_BYTES_CONF, args.batch_bytes)
    run_stream(warehouse, job, args.landing, args.follow)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--warehouse", help="root folder; by default a scratch folder"
    )
    common_parser.add_argument(
        "--inputs", help="folder of input tables named NAME.parquet"
    )
    common_parser.add_argument(
        "--output", help="new folder for the result; by default it is shown"
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit gives one"
    )
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=[common_parser]
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in options.items():
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if not (args.warehouse or args.inputs):
        parser.error("give --warehouse, --inputs or both")
    spark = build_session(args.master)
    warehouse = (
        Warehouse(spark, args.warehouse) if args.warehouse else Warehouse.scratch(spark)
    )
    inputs = InputTables(spark, args.inputs or warehouse.root, warehouse.root)
    try:
        result = args.run(warehouse, inputs, args)
    except (ingest.LoadError, exchange.BackupError, FileNotFoundError) as exc:
        print(exc, file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=40)
    return 0

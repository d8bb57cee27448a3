"""Queries over the URL list and the downloaded pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.jsonld import product_name
from forecourt.functions.times import utc_now
from forecourt.jobs import exchange, ingest, raw_table, upkeep
from forecourt.operators import loads, pages
from forecourt.operators.documents import with_parsed_json
from forecourt.operators.relational import skew_aware_join
from forecourt.schemas import DEFAULT_SOURCE
from forecourt.session import new_scratch_dir
from forecourt.sources.inputs import InputTables
from forecourt.sources.warehouse import Warehouse


def parse_listing_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each listing URL into a load target with segment, condition and task name."""
    return pages.parse_listing_urls(InputTables(spark, sf_dir).listing_urls())


def fetch_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Download the listing pages and return each URL entry's status and body, or its error."""
    urls = InputTables(spark, sf_dir).listing_urls()
    attempts = ingest.fetch_pages(Warehouse.scratch(spark), urls, utc_now().date())
    return urls.join(attempts, "url").select(
        "url_index", "url", "status", "html", "error"
    )


def download_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the pages per run that responded on the first attempt, after a retry, or never."""
    return loads.download_health(InputTables(spark, sf_dir).page_fetches())


def audit_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each download looks like a Velmora M3 listing page."""
    fetches = InputTables(spark, sf_dir).page_fetches()
    return upkeep.audit_pages(
        Warehouse.scratch(spark), fetches, model_terms=["velmora", "m3"]
    )


def extract_jsonld_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract all JSON-LD blocks from the downloaded pages."""
    return pages.extract_jsonld_blocks(InputTables(spark, sf_dir).page_fetches())


def select_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the product document from each downloaded page."""
    products = pages.select_product(InputTables(spark, sf_dir).page_fetches())
    return products.select("fetch_id", *pages.DOCUMENT_COLUMNS)


def enrich_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich the document from each download of a listing URL with the page's labels."""
    inputs = InputTables(spark, sf_dir)
    urls = (
        inputs.listing_urls().groupBy("url").agg(F.min("url_index").alias("url_index"))
    )
    labelled_products = skew_aware_join(
        pages.select_product(inputs.page_fetches()),
        pages.with_url_labels(urls),
        ["url"],
    )
    return pages.enrich_product(labelled_products).select(
        "fetch_id", *pages.PAGE_LABELS, "product_name", "document"
    )


def to_raw_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the manual load and return the raw rows that the downloads would produce."""
    products = pages.select_product(InputTables(spark, sf_dir).page_fetches())
    return pages.to_raw_snapshots(products, DEFAULT_SOURCE, F.col("fetched_at"))


def daily_listing_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily load and return the raw rows stored across all runs."""
    inputs = InputTables(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    ingest.daily_load(warehouse, inputs.listing_urls(), inputs.page_fetches())
    return with_parsed_json(
        raw_table.read_loaded_rows(warehouse, ingest.DAILY_LOADER)
    ).select(
        "url_index",
        "run_date",
        "source",
        "query_dttm",
        *pages.PAGE_LABELS,
        "source_url",
        product_name(F.col("parsed")).alias("product_name"),
        "raw_json",
    )


def run_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the listing URLs parsed and then verified in the raw table for each daily load."""
    inputs = InputTables(spark, sf_dir)
    return ingest.daily_load(
        Warehouse.scratch(spark), inputs.listing_urls(), inputs.page_fetches()
    )


def run_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the loaded product or the failure reason for each daily load and listing URL."""
    inputs = InputTables(spark, sf_dir)
    last_attempts = loads.get_last_attempts(
        pages.extract_documents(inputs.page_fetches()).drop("document")
    )
    run_dates = loads.collect_run_dates(inputs.page_fetches())
    return loads.run_details(inputs.listing_urls(), last_attempts, run_dates)


def strict_page_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the strict load on a copy of the raw table and return the outcome per page and run."""
    inputs = InputTables(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.raw.replace(inputs.raw_snapshots())
    return ingest.strict_load(warehouse, inputs.page_fetches())


def load_and_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the manual load of all downloads on a copy of the raw table and return its profile."""
    inputs = InputTables(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.raw.replace(inputs.raw_snapshots())
    return ingest.manual_load(warehouse, inputs.page_fetches())


def export_offers_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the offers from the downloaded pages to JSON and read them back."""
    return exchange.export_offers(
        InputTables(spark, sf_dir).page_fetches(), new_scratch_dir(spark)
    )

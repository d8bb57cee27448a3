"""Directory layout and table definitions of the warehouse."""

from pyspark.sql import SparkSession

from forecourt import schemas
from forecourt.session import new_scratch_dir
from forecourt.sources import files
from forecourt.sources.tables import BatchedTable, MonthlyTable, StateTable

# Maps each input table name to its directory in the warehouse.
TABLE_FOLDERS = {
    "listing_urls": "listing_urls",
    "page_fetches": "pages",
    "raw_snapshots": "raw",
    "offer_history": "offers",
    "header_history": "headers",
    "dealers": "dealers",
    "saved_filters": "saved_filters",
    "saved_files": "saved_files",
}


class Warehouse:
    """Tables that jobs write and read back. `root` must be new, empty or an existing warehouse."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        files.mark_managed_dir(spark, self.root)

        self.pages = BatchedTable(spark, self.path("pages"), schemas.PAGE_FETCHES)
        self.raw = MonthlyTable(spark, self.path("raw"), schemas.STORED_SNAPSHOTS)
        self.expired_keys = MonthlyTable(
            spark, self.path("expired_keys"), schemas.SNAPSHOT_KEYS
        )
        self.offers = BatchedTable(spark, self.path("offers"), schemas.STORED_OFFERS)
        self.headers = BatchedTable(spark, self.path("headers"), schemas.STORED_HEADERS)
        self.arrivals = BatchedTable(
            spark, self.path("arrivals"), schemas.SNAPSHOT_ARRIVALS
        )
        self.unparsed = BatchedTable(
            spark, self.path("logs/unparsed"), schemas.UNPARSED_SNAPSHOTS
        )

        self.offer_state = StateTable(
            spark, self.path("offer_state"), schemas.OFFER_STATE
        )
        self.car_sketches = StateTable(
            spark, self.path("car_sketches"), schemas.CAR_SKETCHES
        )
        self.region_prices = StateTable(
            spark, self.path("region_prices"), schemas.REGION_PRICE_TOTALS
        )

        self.live_alerts = BatchedTable(
            spark, self.path("outbox/live_alerts"), schemas.LIVE_ALERTS
        )
        self.delistings = BatchedTable(
            spark, self.path("outbox/delistings"), schemas.DELISTINGS
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared directory, deleted when the application exits."""
        warehouse = cls(spark, new_scratch_dir(spark))
        files.remove_at_exit(spark, warehouse.root)
        return warehouse

    def path(self, name: str) -> str:
        """Return the path of `name` under the warehouse root."""
        return f"{self.root}/{name}"

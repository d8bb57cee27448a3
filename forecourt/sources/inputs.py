"""Readers that load each input table with its declared schema."""

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt import schemas
from forecourt.sources import files
from forecourt.sources.warehouse import TABLE_FOLDERS


@dataclass(frozen=True)
class InputTables:
    """Reader for input tables in a directory of `NAME.parquet` datasets or in a warehouse root.

    Tables missing from `folder` fall back to the warehouse at `warehouse_root`, if provided.
    """

    spark: SparkSession
    folder: str
    warehouse_root: str | None = None

    def location(self, name: str) -> str | None:
        """Resolve the path of a table, or return None if it does not exist."""
        roots = (
            [self.folder, self.warehouse_root] if self.warehouse_root else [self.folder]
        )
        warehouse_roots = (
            root for root in roots if files.is_managed_dir(self.spark, root)
        )
        warehouse_paths = (f"{root}/{TABLE_FOLDERS[name]}" for root in warehouse_roots)
        candidates = chain([self._plain_path(name)], warehouse_paths)
        return next(
            (path for path in candidates if files.exists(self.spark, path)), None
        )

    def listing_urls(self) -> DataFrame:
        """Read the configured listing URLs to download."""
        return self._read("listing_urls", schemas.LISTING_URLS)

    def page_fetches(self) -> DataFrame:
        """Read the page fetches, one row per download attempt."""
        return self._read("page_fetches", schemas.PAGE_FETCHES)

    def raw_snapshots(self) -> DataFrame:
        """Read the raw snapshot documents to be flattened."""
        return self._read("raw_snapshots", schemas.RAW_SNAPSHOTS)

    def offer_history(self) -> DataFrame:
        """Read the offer history, one row per offer position per snapshot."""
        return self._read("offer_history", schemas.OFFER_HISTORY)

    def header_history(self) -> DataFrame:
        """Read the page-level metadata of each snapshot."""
        return self._read("header_history", schemas.HEADER_HISTORY)

    def dealers(self) -> DataFrame:
        """Read the manually maintained dealer lookup table."""
        return self._read("dealers", schemas.DEALERS)

    def saved_filters(self) -> DataFrame:
        """Read the filters saved by dashboard users."""
        return self._read("saved_filters", schemas.SAVED_FILTERS)

    def saved_files(self) -> DataFrame:
        """Read the manually saved pages and documents, one row per file."""
        return self._read("saved_files", schemas.SAVED_FILES)

    def _plain_path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        path = self.location(name)
        if path is None:
            raise FileNotFoundError(f"There is no table {name} in {self.folder}")
        if path != self._plain_path(name) and "query_dttm" in schema.names:
            schema = schemas.build_schema(schema, schemas.PRUNING_KEYS)
        return self.spark.read.schema(schema).parquet(path)

"""SQL views over the warehouse tables and dashboard datasets."""

from collections.abc import Sequence
from importlib.resources import files
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import SEGMENT

TABLE_VIEWS = ("offer_history", "header_history", "dealers")
DATASET_VIEWS = ("latest_offers", "price_changes", "offer_lifecycle", "dealer_geo")


def register_views(offers: DataFrame, headers: DataFrame, dealers: DataFrame) -> None:
    """Register the three tables and four datasets as temporary views.

    The dataset views are defined in SQL and resolve table names on every read. Unlike views created
    from DataFrames, they pick up the change when a table view is replaced.
    """
    for name, df in zip(TABLE_VIEWS, (offers, headers, dealers)):
        df.createOrReplaceTempView(name)
    for name in DATASET_VIEWS:
        statement = (files(__package__) / "views" / f"{name}.sql").read_text(
            encoding="utf-8"
        )
        offers.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS\n{statement}"
        )


def run_sql(spark: SparkSession, sql: str, **parameters: Any) -> DataFrame:
    """Run a SQL query, first refreshing the table views to pick up newly added files."""
    for name in TABLE_VIEWS:
        spark.catalog.refreshTable(name)
    return spark.sql(sql, args=parameters)


def query_latest_offers(
    spark: SparkSession,
    brands: Sequence[str] = (),
    models: Sequence[str] = (),
    body_ids: Sequence[str] = (),
) -> DataFrame:
    """Query `latest_offers` with dashboard filters, binding values to prevent SQL injection."""
    conditions, params = ["true"], {}
    for column, allowed_values in zip(SEGMENT, (brands, models, body_ids)):
        column_params = {
            f"{column}_{index}": value for index, value in enumerate(allowed_values)
        }
        if column_params:
            conditions.append(
                f"{column} IN ({', '.join(f':{name}' for name in column_params)})"
            )
            params.update(column_params)
    return run_sql(
        spark, f"SELECT * FROM latest_offers WHERE {' AND '.join(conditions)}", **params
    )

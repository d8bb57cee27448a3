"""Helpers for testing query plans and skew handling on small datasets."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter

from forecourt.operators import relational


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan with expression IDs removed."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return re.sub(r"#\w+", "", stdout.getvalue().partition("\n+- == Initial Plan")[0])


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the query plan of every Parquet write made in this context, from any thread."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        explain = writer._spark._jvm.PythonSQLUtils.explainString
        plans.append(explain(writer._df._jdf.queryExecution(), "formatted"))
        return original_parquet(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", parquet_spy):
        yield plans


def find_table_scans(path: str, plans: list[str]) -> list[str]:
    """Return the plan nodes that scan the table at `path`."""
    nodes = "\n\n".join(plans).split("\n\n")
    return [
        node for node in nodes if re.search(rf"Location: .*{re.escape(path)}\]", node)
    ]


def override_hot_key_threshold(threshold: int):
    """Return a patch that treats keys with more than `threshold` rows as hot keys."""
    return mock.patch.object(relational, "_CROWD_ROWS", threshold)

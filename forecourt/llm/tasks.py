"""Helpers for running this package's Arrow code in Spark's Python workers, in bounded slices."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.session import ship_library

# Intermediate arrays can take tens of times as much memory as the input text.
_SLICE_BYTES = 1 << 20


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Make text safe for Arrow by replacing null with '' and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply `func` as an Arrow UDF to slices of `text`, after cleaning it with `sanitize_utf8`."""
    ship_library(SparkSession.active())

    @F.arrow_udf(result_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )
        _release_free_memory()
        return results

    return apply_in_slices(sanitize_utf8(text))


def _release_free_memory() -> None:
    """Return unused memory to the OS, so that a reused worker does not stay at its peak usage.

    Arrow has its own pool. NumPy and the tokenizer use the C heap, which only glibc can trim.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices of about `_SLICE_BYTES` each, never splitting a text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // _SLICE_BYTES, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], columns: Mapping[str, pa.DataType]
) -> DataFrame:
    """Create a DataFrame from driver-side rows, using Arrow so that no Python worker is needed."""
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))

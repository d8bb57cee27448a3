"""CSV and JSON readers and writers configured for lossless round trips."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# RFC 4180, as used by spreadsheets. Spark's defaults would trim values and drop backslashes.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as UTF-8 CSV files with a header, overwriting `path`."""
    df.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files whose header matches `schema`; a malformed record fails the job.

    CSV cannot distinguish null from empty strings, so both are read as ''.
    """
    reader = spark.read.options(**_CSV_OPTIONS)
    return reader.csv(
        path, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).fillna("")


def write_json(writer: DataFrameWriter, path: str) -> None:
    """Write UTF-8 JSON lines with explicit nulls and unescaped non-ASCII text."""
    writer.options(**_JSON_OPTIONS).json(path, encoding="UTF-8", ignoreNullFields=False)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines with a declared schema; a malformed line fails the job."""
    reader = spark.read.options(**_JSON_OPTIONS, maxStringLen=2**31 - 1)
    return reader.json(path, schema, mode="FAILFAST")


def read_whole_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read all files recursively into the `SAVED_FILES` schema; non-UTF-8 content becomes null."""
    files_df = spark.read.format("binaryFile").load(directory, recursiveFileLookup=True)
    modified_at = F.col("modificationTime").cast("timestamp_ntz")
    return files_df.select(
        F.xxhash64("path").alias("file_id"),
        "path",
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("modified_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("content"),
    )

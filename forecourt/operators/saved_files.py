"""Parse and deduplicate manually saved HTML and JSON files for import."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import json_values as jv
from forecourt.functions import jsonld
from forecourt.functions.times import load_day

# Backup file names encode the document's load timestamp.
_BACKUP_NAME_PATTERN = (
    r"(?:^|/)json_backup_((?!0000)\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)([0-5]\d)\.json\z"
)


def extract_file_documents(files: DataFrame) -> DataFrame:
    """Extract each file's load time and `raw_json`, and flag supported extensions as `is_known`.

    A `.json` file must hold one valid, non-empty object. An `.html` file is parsed like a fetched page.
    """
    jv.allow_duplicate_keys(files.sparkSession)
    is_json, is_html = (
        F.col("path").rlike(rf"(?i)\.{extension}\z") for extension in ("json", "html")
    )
    text = F.regexp_replace("content", r"\A\uFEFF", "")
    has_key = text.rlike(r'\A\s*+\{\s*+"')
    document = F.when(is_json & has_key & jv.parse(text).isNotNull(), text).when(
        is_html,
        F.get(jsonld.select_jsonld_block(F.col("content"), fallback=True), 0)[
            "document"
        ],
    )
    timestamp_parts = [
        F.regexp_extract("path", _BACKUP_NAME_PATTERN, group).try_cast("int")
        for group in range(1, 7)
    ]
    return files.select(
        "file_id",
        "path",
        F.coalesce(F.try_make_timestamp_ntz(*timestamp_parts), "modified_at").alias(
            "query_dttm"
        ),
        (is_json | is_html).alias("is_known"),
        document.alias("raw_json"),
    )


def document_dedup_key() -> Column:
    """Return a snapshot's deduplication key: its load day and the SHA-256 hash of its text."""
    return F.struct(load_day().alias("day"), F.sha2("raw_json", 256).alias("digest"))


def with_import_outcomes(
    documents: DataFrame, raw: DataFrame, load_dates: Sequence[date]
) -> DataFrame:
    """Add each file's import `outcome`. Among duplicates not yet in `raw`, the earliest is `stored`.

    The raw table is read only for the files' `load_dates`, and only its dedup keys are shuffled.
    """
    has_document = F.col("raw_json").isNotNull()
    dedup_key = document_dedup_key().alias("identity")
    existing_keys = raw.filter(F.col("load_date").isin(list(load_dates))).select(
        dedup_key
    )
    new_files = (
        documents.filter(has_document)
        .groupBy(dedup_key)
        .agg(F.min(F.struct("query_dttm", "file_id"))["file_id"].alias("file_id"))
        .join(existing_keys, "identity", "left_anti")
    )
    outcome = (
        F.when(~F.col("is_known"), "ignored")
        .when(~has_document, "no_data")
        .when(F.col("identity").isNull(), "duplicate")
        .otherwise("stored")
    )
    classified = documents.join(new_files, "file_id", "left").withColumn(
        "outcome", outcome
    )
    return classified.drop("identity", "is_known")

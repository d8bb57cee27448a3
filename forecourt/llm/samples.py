"""Deterministic holdout splitting and bounded sampling of training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 62


def held_out() -> Column:
    """Return a boolean column marking the third of `doc_id` values held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def sample_texts(documents: DataFrame, df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows of `df` by `doc_id` hash and join in their document `text`.

    The sample is broadcast, so the texts are not shuffled. Prefiltering by hash keeps any one task
    from receiving much more than `max_rows` rows.
    """
    df = df.filter(F.col("doc_id").isNotNull())
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_RANGE))
    candidates_df = df.filter(
        sample_key < min(_HASH_RANGE * max_rows // max(df.count(), 1), _HASH_RANGE)
    )
    sample_df = (
        candidates_df.orderBy(sample_key, *df.columns).limit(max_rows).distinct()
    )
    return documents.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory of corpus tables
used to train the two classifiers. Every stage except the last preserves the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm.mixing import compute_capped_weights, build_mixed_corpus
from forecourt.llm.near_duplicates import drop_near_duplicates
from forecourt.llm.queries import (
    fit_corpus_grader,
    fit_corpus_toxicity,
    read_table,
    build_sequence_layout,
)
from forecourt.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the weakly supervised classifier labels as toxic."""
    return fit_corpus_toxicity(spark, sf_dir).keep_clean(docs)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose probability of exceeding the lowest quality grade is above 0.5."""
    return fit_corpus_grader(spark, sf_dir).keep_selected(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document id in each cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources with uniform weights, downsampling the larger ones."""
    return build_mixed_corpus(docs, compute_capped_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its position in a packed 1,024-token sequence."""
    return build_sequence_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("near_duplicates", drop_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

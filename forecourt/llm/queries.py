"""Queries that run each operator with production settings on a folder of `NAME.parquet` tables.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic) and
`embeddings` (vec_id, embedding). The default tokenizer is loaded from `TOKENIZER_DIR`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import rule_ledger
from forecourt.llm.mixing import compute_capped_weights, mix_sources
from forecourt.llm.near_duplicates import cluster_near_duplicates
from forecourt.llm.neighbours import nearest_neighbours
from forecourt.llm.packing import split_into_pieces, pack_pieces
from forecourt.llm.quality_grades import QualityGrader, fit_grader
from forecourt.llm.samples import held_out
from forecourt.llm.sharding import assign_shards
from forecourt.llm.tasks import text_or_empty
from forecourt.llm.token_counts import count_tokens
from forecourt.llm.tokenizer import TokenizerFile
from forecourt.llm.toxicity import ToxicityClassifier, fit_toxicity
from forecourt.session import materialize

SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return cluster_near_duplicates(read_table(spark, folder, "documents")).drop(
        "digest"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those longer than a training sequence."""
    documents = read_table(spark, folder, "documents")
    return count_tokens(documents, TokenizerFile.load(spark), SEQUENCE_TOKENS)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_sequence_layout(read_table(spark, folder, "documents"))


def build_sequence_layout(documents: DataFrame) -> DataFrame:
    """Split and pack the documents, replacing each piece's token ids with a checksum."""
    pieces = split_into_pieces(
        documents, TokenizerFile.load(documents.sparkSession), SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    checksums_df = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return pack_pieces(checksums_df, SEQUENCE_TOKENS)


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade and whether it is likely to be above grade 0."""
    graded_df = fit_corpus_grader(spark, folder).grade(
        read_table(spark, folder, "documents")
    )
    return graded_df.withColumn("held_out", held_out())


def fit_corpus_grader(spark: SparkSession, folder: str) -> QualityGrader:
    """Fit a grader on the training labels: 0 is low quality, 1 well written but toxic, 2 good."""
    grade = F.col("quality") * F.when(F.col("toxic") == 1, 1).otherwise(2)
    ratings = _read_training_labels(spark, folder).select(
        "doc_id", grade.alias("grade")
    )
    return fit_grader(read_table(spark, folder, "documents"), ratings, grades=3)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating identical texts."""
    documents = read_table(spark, folder, "documents")
    sharded_df = assign_shards(
        documents, shards=16, carried={"text_crc32": F.crc32(text_or_empty())}
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored_df = fit_corpus_toxicity(spark, folder).score(
        read_table(spark, folder, "documents")
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def fit_corpus_toxicity(spark: SparkSession, folder: str) -> ToxicityClassifier:
    """Fit a toxicity classifier on the corpus and its training labels."""
    return fit_toxicity(
        read_table(spark, folder, "documents"), _read_training_labels(spark, folder)
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's materialized ledger row with the base and prose policy results."""
    ledger = materialize(
        rule_ledger.build_ledger(read_table(spark, folder, "documents"))
    )
    result_df = rule_ledger.apply_policy(ledger, rule_ledger.PROSE_POLICY)
    result_df = result_df.withColumn("base_failed", rule_ledger.BASE_POLICY.rejects())
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols = ["doc_id", *metric_cols, "base_failed", "kept"]
    return result_df.select(*leading_cols, *result_df.drop(*leading_cols).columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Interleave documents into one stream, weighting sources as evenly as their sizes allow."""
    documents = read_table(spark, folder, "documents")
    return mix_sources(documents, compute_capped_weights(documents))


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~held_out())

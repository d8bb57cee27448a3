"""Cluster near-duplicate documents using Order MinHash buckets and banded alignment.

The result matches an all-pairs alignment within every bucket, at much lower cost:

1. Exact duplicates are collapsed into one node.
2. Each node is aligned with the pivot (most central node) of each of its buckets. This resolves a
   group of copies of any size with one alignment per member and gives provisional clusters (the
   `clan` column).
3. Buckets that span several provisional clusters remain unresolved. A node is pruned from them if
   too few of its k-mers occur in any other cluster, which empties buckets caused only by shared
   boilerplate.
4. Remaining nodes outside a bucket's largest cluster are compared with the bucket's members in
   tiles of bounded size. A lower bound on edit distance prunes most pairs, and two clusters are not
   compared again once linked.

Steps 3 and 4 prune only provable non-matches, and bucket sizes are never capped.
"""

from collections.abc import Iterator
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.alignment import Parities, within_edit_distance
from forecourt.llm.order_minhash import OrderMinHash, label_occurrences, word_hashes
from forecourt.llm.tasks import apply_text_udf, text_or_empty, text_slices
from forecourt.llm.tiles import map_tiles
from forecourt.operators.components import connected_components
from forecourt.operators.relational import (
    skew_aware_join,
    greatest_row,
    min_row_per_key,
    bloom_prefilter,
)
from forecourt.session import materialize

_IDENTITY = ["doc_id", "digest"]
_DETAILS = "struct<words: binary, parities: binary, length: long, allowed: long>"
_TILE_ROWS = (128, 128)


def cluster_near_duplicates(
    documents: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each document's `doc_id`, text `digest`, `class_id`, `class_size` and `kept` flag.

    A cluster is a connected component of the near-duplicate graph. Its `class_id` is its minimum
    `doc_id`, and that document is the one kept. Case, punctuation around words and whitespace are
    ignored. Texts with no words, including nulls, form one cluster. Texts are never truncated.

    Rows with the same id and text count as one document. A document with a null id is kept only if
    every id in its cluster is null. Other columns are ignored, and empty input yields no clusters.
    """
    bucket_keys = apply_text_udf(minhash.bucket_keys, "array<long>", F.col("text"))
    sketches = materialize(
        documents.select("doc_id", _text_digest(), bucket_keys.alias("keys"))
    )
    distinct_texts = sketches.groupBy("digest", "keys").agg(
        F.min("doc_id").alias("doc_id")
    )
    # Materialize the generated ids before use so that task retries cannot change them.
    nodes = materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )

    components = connected_components(_find_duplicate_edges(documents, nodes, minhash))
    digest_components = nodes.join(components, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component")
    )
    members = skew_aware_join(
        sketches.select(_IDENTITY).distinct(), digest_components, ["digest"]
    )
    representatives = min_row_per_key(
        members.withColumn("has_no_id", F.isnull("doc_id")),
        ["component"],
        ["has_no_id", *_IDENTITY],
        F.count("*").alias("class_size"),
    ).withColumnsRenamed({"doc_id": "class_id", "digest": "class_digest"})
    is_representative = F.expr("doc_id <=> class_id AND digest = class_digest")
    return skew_aware_join(members, representatives, ["component"]).select(
        *_IDENTITY, "class_id", "class_size", is_representative.alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by `cluster_near_duplicates`."""
    representatives = cluster_near_duplicates(documents, minhash).filter("kept")
    keyed_docs = documents.select(
        F.struct("doc_id", _text_digest()).alias("key"), F.struct("*").alias("row")
    )
    keys_to_keep = representatives.select(F.struct(*_IDENTITY).alias("key"))
    return (
        keyed_docs.join(keys_to_keep, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _text_digest() -> Column:
    return F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, 16).alias("digest")


def _find_duplicate_edges(
    documents: DataFrame, nodes: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return enough near-duplicate edges (`a`, `b`) to connect all matches in every bucket."""
    entries = nodes.select("node", F.explode("keys").alias("key"))
    bucket_sizes = entries.groupBy("key").count().filter(F.col("count") > 1)
    collisions = materialize(skew_aware_join(entries, bucket_sizes, ["key"]))
    centrality = collisions.groupBy("node").agg(F.sum("count").alias("company"))
    features = materialize(
        _load_node_features(
            documents, nodes.drop("keys").join(centrality, "node"), minhash
        )
    )

    with_centrality = collisions.join(features.select("node", "company"), "node")
    pivots = greatest_row(
        with_centrality, ["key"], ["company", "node"]
    ).withColumnRenamed("node", "b")
    pivot_pairs = skew_aware_join(collisions, pivots, ["key"]).select(
        F.col("node").alias("a"), "b", "company"
    )
    pivot_edges = materialize(
        _verify_pairs(pivot_pairs.filter("a != b").distinct(), features, minhash)
    )

    clustered = collisions.join(_cluster_by_pivot(pivot_edges), "node", "left").select(
        "key", "node", F.coalesce("clan", "node").alias("clan")
    )
    unresolved = materialize(_filter_cross_cluster(clustered, "key"))
    cross_cluster_edges = _find_cross_cluster_edges(unresolved, features, minhash)
    return pivot_edges.select("a", "b").unionByName(materialize(cross_cluster_edges))


def _load_node_features(
    documents: DataFrame, candidates: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Compute comparison features for the candidate nodes, i.e. only those that share a bucket."""
    prefiltered = bloom_prefilter(
        documents.select("doc_id", "text"), candidates, ["doc_id"]
    )
    texts = (
        prefiltered.select(F.struct("doc_id", _text_digest()).alias("key"), "text")
        .join(
            candidates.select(F.struct(*_IDENTITY).alias("key"), "node", "company"),
            "key",
        )
        .dropDuplicates(["key"])
    )
    features = apply_text_udf(
        partial(_compute_text_features, minhash), _DETAILS, F.col("text")
    )
    return texts.withColumn("details", features).select("node", "company", "details.*")


def _compute_text_features(minhash: OrderMinHash, texts: pa.Array) -> pa.Array:
    def extract_features(words: np.ndarray) -> dict:
        labelled_kmers = label_occurrences(minhash.kmers(words))
        return {
            "words": words.tobytes(),
            "parities": Parities.encode(labelled_kmers),
            "length": len(labelled_kmers),
            "allowed": minhash.allowed_edits(len(labelled_kmers)),
        }

    return pa.array(list(map(extract_features, word_hashes(texts))))


def _kmers_from_bytes(minhash: OrderMinHash, words: bytes) -> np.ndarray:
    return minhash.kmers(np.frombuffer(words, np.uint32))


def _is_near_duplicate(minhash: OrderMinHash, words: bytes, other_words: bytes) -> bool:
    left = _kmers_from_bytes(minhash, words)
    right = _kmers_from_bytes(minhash, other_words)
    return within_edit_distance(
        left, right, minhash.allowed_edits(max(len(left), len(right)))
    )


def _verify_pairs(
    pairs: DataFrame, features: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Keep the pairs confirmed by alignment. `b` may be skewed, so that side is joined first."""

    @F.arrow_udf("boolean")
    def is_match(left: pa.Array, right: pa.Array) -> pa.Array:
        matches = [
            _is_near_duplicate(minhash, a.as_py(), b.as_py())
            for a, b in zip(left, right)
        ]
        return pa.array(matches, pa.bool_())

    with_words = pairs
    for side in ("b", "a"):
        words = features.select(
            F.col("node").alias(side), F.col("words").alias(f"words_{side}")
        )
        with_words = skew_aware_join(with_words, words, [side])
    return with_words.filter(is_match("words_a", "words_b")).select(pairs.columns)


def _cluster_by_pivot(pivot_edges: DataFrame) -> DataFrame:
    """Assign provisional clusters by following the most central matching pivot for up to two hops.

    Nodes in the same provisional cluster are guaranteed to be connected.
    """
    first_hop = greatest_row(pivot_edges, ["a"], ["company", "b"])
    second_hop = first_hop.select(F.col("a").alias("b"), F.col("b").alias("next"))
    return skew_aware_join(first_hop, second_hop, ["b"], "left").select(
        F.col("a").alias("node"), F.coalesce("next", "b").alias("clan")
    )


def _filter_cross_cluster(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose `column` value occurs in more than one provisional cluster."""
    values = df.groupBy(column).agg((F.min("clan") != F.max("clan")).alias("is_shared"))
    return skew_aware_join(
        df, values.filter("is_shared").select(column), [column], "left_semi"
    )


def _find_cross_cluster_edges(
    unresolved: DataFrame, features: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return edges that connect provisional clusters with near duplicates in a shared bucket."""
    unresolved_nodes = (
        unresolved.select("node", "clan").distinct().join(features, "node")
    )
    kmers = unresolved_nodes.select("node", "clan", "words").mapInArrow(
        partial(_explode_labelled_kmers, minhash), "node long, clan long, kmer long"
    )
    shared_counts = (
        _filter_cross_cluster(kmers, "kmer")
        .groupBy("node")
        .count()
        .join(features, "node")
    )
    candidates = shared_counts.filter(
        F.col("count") >= F.col("length") - F.col("allowed")
    )
    entries = materialize(unresolved.join(candidates, "node", "left_semi"))

    cluster_sizes = entries.groupBy("key", F.col("clan").alias("main")).count()
    largest_clusters = greatest_row(cluster_sizes, ["key"], ["count", "main"])
    members = (
        skew_aware_join(entries, largest_clusters, ["key"])
        .join(features.drop("company"), "node")
        .withColumn("is_outsider", F.col("clan") != F.col("main"))
        .withColumnRenamed("node", "id")
        .drop("count", "main")
    )
    minority_members = members.filter("is_outsider")
    find_edges = partial(_find_tile_edges, minhash)
    return map_tiles(
        minority_members, members, _TILE_ROWS, find_edges, "a long, b long"
    )


def _explode_labelled_kmers(
    minhash: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["words"]):
            texts = batch["words"][row_slice].to_pylist()
            kmers = [
                label_occurrences(_kmers_from_bytes(minhash, words)) for words in texts
            ]
            row_indices = np.repeat(np.arange(len(kmers)), list(map(len, kmers)))
            exploded = batch[row_slice].select(["node", "clan"]).take(row_indices)
            yield exploded.append_column(
                "kmer", pa.array(np.concatenate(kmers).view(np.int64))
            )


class _Member(NamedTuple):
    id: int
    clan: int
    is_outsider: bool
    length: int
    allowed: int
    words: bytes
    parities: Parities

    @classmethod
    def all_of(cls, table: pa.Table) -> list["_Member"]:
        *columns, parities = (table[name].to_pylist() for name in cls._fields)
        return list(map(cls, *columns, map(Parities.decode, parities)))

    def may_be_near(self, other: "_Member") -> bool:
        """Check whether a lower bound on the edit distance is within the allowed number of edits.

        Each k-mer found only in the longer text costs one edit, and the parities bound that count.
        """
        min_difference = self.parities.least_difference(other.parities)
        return min_difference + abs(self.length - other.length) <= 2 * max(
            self.allowed, other.allowed
        )


def _find_tile_edges(
    minhash: OrderMinHash, minority_members: pa.Table, members: pa.Table
) -> pa.Table:
    """Return a spanning forest of the tile's clusters, which has fewer edges than input rows."""
    left_members = _Member.all_of(minority_members)
    right_members = _Member.all_of(members)
    labels = {member.clan: member.clan for member in left_members + right_members}
    edges = []
    for a, b in product(left_members, right_members):
        should_compare = labels[a.clan] != labels[b.clan] and (
            a.id < b.id or not b.is_outsider
        )
        if (
            should_compare
            and a.may_be_near(b)
            and _is_near_duplicate(minhash, a.words, b.words)
        ):
            edges.append({"a": a.id, "b": b.id})
            old, new = labels[a.clan], labels[b.clan]
            labels = {
                cluster: new if label == old else label
                for cluster, label in labels.items()
            }
    return pa.Table.from_pylist(edges, pa.schema({"a": pa.int64(), "b": pa.int64()}))

"""Fuzzy-match names within an edit distance of two, using blocking to avoid a cross join."""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.relational import skew_aware_join
from forecourt.session import materialize

MAX_EDITS = 2

# Each known name is split into this many chunks; two edits can change at most two of them.
_NUM_CHUNKS = 8

# Signatures shared by more than this many known names are split into smaller blocks.
_MAX_BLOCK_SIZE = 4


def _signatures(
    names: DataFrame, name_col: str, length_deltas: tuple[int, ...]
) -> DataFrame:
    """Generate blocking signatures by hashing each name with every pair of chunks `removed`.

    Chunk boundaries follow the known name. For a misspelt name, `length_deltas` lists how an edit
    may have changed the length of each removed chunk, which shifts the text after it.
    """
    variant_structs = ", ".join(
        f"struct({first_chunk}, {second_chunk}, {first_delta}, {second_delta})"
        for first_chunk, second_chunk in combinations(range(_NUM_CHUNKS), 2)
        for first_delta, second_delta in product(length_deltas, repeat=2)
    )
    variant = F.expr(f"inline(array({variant_structs}))").alias(
        "first", "second", "grown", "also_grown"
    )
    name = F.col(name_col)
    first_chunk = F.col("first")
    second_chunk = F.col("second")
    first_delta = F.col("grown")
    total_delta = first_delta + F.col("also_grown")
    known_length = F.length(name) - total_delta
    offsets = [
        (known_length * chunk_index / _NUM_CHUNKS).cast("int")
        for chunk_index in (
            first_chunk,
            first_chunk + 1,
            second_chunk,
            second_chunk + 1,
        )
    ]
    prefix = F.left(name, offsets[0])
    middle = F.substr(name, offsets[1] + first_delta + 1, offsets[2] - offsets[1])
    suffix = F.substr(name, offsets[3] + total_delta + 1)
    signature = F.xxhash64(
        known_length, first_chunk, second_chunk, prefix, middle, suffix
    )
    removed_text = F.concat(
        F.substr(name, offsets[0] + 1, offsets[1] + first_delta - offsets[0]),
        F.substr(
            name,
            offsets[2] + first_delta + 1,
            offsets[3] + F.col("also_grown") - offsets[2],
        ),
    )
    num_partitions = names.sparkSession.sparkContext.defaultParallelism
    exploded = (
        names.distinct().repartition(num_partitions, name_col).select(name_col, variant)
    )
    return exploded.select(
        name_col, signature.alias("signature"), removed_text.alias("removed")
    )


def _deletion_variants(text: Column) -> Column:
    """Return an array of the text and all its distinct single-character deletions."""
    positions = F.sequence(F.lit(0), F.length(text))
    return F.array_distinct(
        F.transform(
            positions, lambda pos: F.concat(F.left(text, pos), F.substr(text, pos + 2))
        )
    )


def _split_hot_signatures(
    signatures: DataFrame, name_col: str, hot_signatures: DataFrame
) -> DataFrame:
    """Split each hot signature by the variants of its removed text with up to two deletions.

    Strings within two edits always share a variant, and strings that share one are within four.
    """
    df = skew_aware_join(signatures, hot_signatures, ["signature"], "left")
    df = df.withColumn("removed", F.when(F.col("count").isNotNull(), F.col("removed")))
    for _ in range(MAX_EDITS):
        df = df.withColumn(
            "removed", F.explode_outer(_deletion_variants(F.col("removed")))
        )
    return df.select(
        name_col, F.xxhash64("signature", "removed").alias("signature")
    ).distinct()


def generate_candidate_pairs(misspelt: DataFrame, known: DataFrame) -> DataFrame:
    """Return candidate name pairs, with one row per shared signature.

    Each block has at most `_MAX_BLOCK_SIZE` known names, or only names that differ in a few
    characters, so even a long substring shared by many names never puts them all in one block.
    """
    index = _signatures(known, "known", (0,))
    hot_signatures = materialize(
        index.groupBy("signature").count().filter(F.col("count") > _MAX_BLOCK_SIZE)
    )
    probes = _split_hot_signatures(
        _signatures(misspelt, "misspelt", (-1, 0, 1)), "misspelt", hot_signatures
    )
    # Spark's size estimates ignore the signature fan-out, so force a sort-merge join over a broadcast.
    return probes.join(
        _split_hot_signatures(index, "known", hot_signatures).hint("merge"), "signature"
    )


def fuzzy_match_names(misspelt: DataFrame, known: DataFrame) -> DataFrame:
    """Return all `misspelt` and `known` name pairs within `MAX_EDITS`, with their edit `distance`.

    Each input has a single column named after its parameter. There are no false negatives.
    """
    distance = F.levenshtein("misspelt", "known", MAX_EDITS).alias("distance")
    scored_pairs = generate_candidate_pairs(misspelt, known).select(
        "misspelt", "known", distance
    )
    return scored_pairs.filter(F.col("distance") >= 0).distinct()

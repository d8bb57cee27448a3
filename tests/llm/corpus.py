"""Synthetic texts and tables for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.tasks import create_local_dataframe

SYLLABLES = "ba ke li mo nu ra se ti vo zu an el ir om ut é ñi".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "it's  we'll\n\n they've   gone!!  ",
    "a <|endoftext|>b  <|endoftext|>\n <|endoftext|><|endoftext",
    "wide  gap  　\nand\u0085   more  ​ x\x00\x1c y\x7f z",
    "Привет, мир! 你好，世界。🙂🙂 é.",
    "#1 $2.50, 3% & <b>|*</b> v1.2.3:4",
    "x" * 5000,
    "la la la\n" * 2000,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "rank key row score size count length start offset slot shard group name weight position "
    "digest node kept failures n_words n_tokens tails toxic grade votes window id vector tokens"
).split()


def random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words of one to three syllables."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with `num_edits` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        edit_type = rng.randrange(3)
        words[index : index + (edit_type != 1)] = [f"new{rng.randrange(10**9)}"] * (
            edit_type != 2
        )
    return words


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in `CONFLICTING_COLUMNS` that `df` lacks."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) tuples, adding the conflicting columns."""
    schema = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    df = create_local_dataframe(spark, [(*row, "web")[:3] for row in rows], schema)
    return with_conflicting_columns(df.coalesce(2))


def edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    return [
        *rows,
        rows[4],
        (4, "another text under the same id"),
        (None, "a text without an id"),
    ]

"""A quality classifier for graded ratings, using ordinal regression on hashed text features."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    lengths_to_offsets,
    strings_to_buffers,
    buffers_to_strings,
    splitmix64,
    translate,
)
from forecourt.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from forecourt.llm.samples import sample_texts
from forecourt.llm.tasks import apply_text_udf
from forecourt.llm.words import Words, hash_strings

# Hash bucket counts for words, word shapes, shape bigrams, and a flag for repeating the previous
# word. Each group has its own range so that the many words do not collide with the few shapes.
_FEATURE_GROUP_SIZES = (1 << 14, 1 << 10, 1 << 12, 2)
_NUM_FEATURES = sum(_FEATURE_GROUP_SIZES)

_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode(),
    b"a" * 26 + b"A" * 26 + b"0" * 10,
)


@dataclass(frozen=True)
class QualityGrader:
    """Grades texts and selects those where `P(grade >= min_grade) >= min_probability`."""

    model: OrdinalModel
    min_grade: int = 1
    min_probability: float = 0.5

    def grade(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `expected_grade`, `tail_probability` and `selected` for each row.

        `tail_probability` is `P(grade >= min_grade)`. Texts are not truncated. A null or empty text
        has no features, so its grade depends only on the thresholds. Duplicate rows and rows with a
        null id are graded normally; other columns are ignored.
        """
        tail_probability = F.col("tails")[self.min_grade - 1]
        return documents.select("doc_id", self._tails().alias("tails")).select(
            "doc_id",
            F.aggregate("tails", F.lit(0.0), lambda acc, p: acc + p).alias(
                "expected_grade"
            ),
            tail_probability.alias("tail_probability"),
            (tail_probability >= self.min_probability).alias("selected"),
        )

    def keep_selected(self, documents: DataFrame) -> DataFrame:
        """Filter to the rows that `grade` selects, keeping all columns and avoiding a shuffle."""
        return documents.filter(
            self._tails()[self.min_grade - 1] >= self.min_probability
        )

    def _tails(self) -> Column:
        def predict_tail_probabilities(texts: pa.Array) -> pa.Array:
            return pa.array(self.model.tails(extract_text_features(texts)).tolist())

        return apply_text_udf(
            predict_tail_probabilities, "array<double>", F.col("text")
        )


def fit_grader(
    documents: DataFrame,
    ratings: DataFrame,
    grades: int,
    max_rows: int = 10_000,
    ridge: float = 0.1,
) -> QualityGrader:
    """Fit a grader on up to `max_rows` of `ratings` (`doc_id`, `grade` from 0 to `grades - 1`).

    Only the hashed features of those rows are collected to the driver, about 3 kB each. Ratings
    with a null or unknown id or grade are ignored. Identical ratings are deduplicated, while
    different ratings of the same document all count. With no ratings, every text is selected.
    """
    if grades < 2:
        raise ValueError("There must be two grades or more")
    valid_df = ratings.select("doc_id", "grade").filter(
        F.col("grade").isin(*range(grades))
    )
    feature_schema = "struct<columns: array<int>, values: array<float>>"
    examples = (
        sample_texts(documents, valid_df, max_rows)
        .select(
            "doc_id",
            "grade",
            apply_text_udf(_features_to_arrow, feature_schema, F.col("text")).alias(
                "x"
            ),
        )
        .groupBy("doc_id", "grade")
        .agg(F.max("x").alias("x"))
        .select("doc_id", F.col("grade").cast("int"), "x.*")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    )
    lengths = pc.list_value_length(examples["columns"]).to_numpy()
    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")
    )
    rows = np.repeat(np.arange(len(lengths)), lengths)
    features = SparseRows(len(lengths), rows, columns, values)
    one_hot = np.eye(grades)[examples["grade"].to_numpy()]
    return QualityGrader(fit_ordinal(features, _NUM_FEATURES, one_hot, ridge))


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Extract hashed features: the square root of the fraction of a text's words in each bucket."""
    words = Words.of(texts)
    rows = words.rows()
    lengths = np.diff(words.bounds)
    word_hashes = hash_strings(words.plain_spellings())[words.codes]
    shapes = _shape_hashes(words.spellings)[words.codes]
    has_previous = np.diff(rows, prepend=-1) == 0
    shape_bigrams = splitmix64(np.roll(shapes, 1)) * has_previous + shapes
    is_repeat = has_previous & (np.roll(word_hashes, 1) == word_hashes)

    groups = zip(
        (word_hashes, shapes, shape_bigrams, is_repeat),
        _FEATURE_GROUP_SIZES,
        lengths_to_offsets(_FEATURE_GROUP_SIZES),
    )
    flat_indices = [
        rows * _NUM_FEATURES + offset + group.astype(np.int64) % size
        for group, size, offset in groups
    ]
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    row_indices, col_indices = np.divmod(unique_indices, _NUM_FEATURES)
    return SparseRows(
        len(texts), row_indices, col_indices, np.sqrt(counts / lengths[row_indices])
    )


def _shape_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word's shape: its ASCII character classes, runs collapsed ('Hello,' -> 'Aa,')."""
    data, offsets = strings_to_buffers(words)
    is_ascii = data < 0x80
    char_classes = translate(data[is_ascii], _WORD_SHAPE_TABLE)
    offsets = lengths_to_offsets(is_ascii)[offsets]
    is_run_start = np.ones(len(char_classes) + 1, bool)
    is_run_start[1:-1] = char_classes[1:] != char_classes[:-1]
    is_run_start[offsets] = True
    shapes = buffers_to_strings(
        char_classes[is_run_start[:-1]], lengths_to_offsets(is_run_start)[offsets]
    ).dictionary_encode()
    return hash_strings(shapes.dictionary)[shapes.indices.to_numpy()]


def _features_to_arrow(texts: pa.Array) -> pa.Array:
    features = extract_text_features(texts)
    offsets = lengths_to_offsets(np.bincount(features.rows, minlength=features.count))
    flat_arrays = (
        features.columns.astype(np.int32),
        features.values.astype(np.float32),
    )
    list_arrays = [pa.ListArray.from_arrays(offsets, array) for array in flat_arrays]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])

"""A weakly supervised toxicity classifier (based on Ratner et al., "Data Programming", 2016).

Lexicon and regex labeling functions (LFs) vote on every text in the corpus. A label model learns
their accuracies and correlations from the votes and assigns each text a probability of being
toxic. A linear classifier is trained on these soft labels, so it also learns terms no LF covers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import lengths_to_offsets
from forecourt.llm.label_model import LabelModel, fit_label_model
from forecourt.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from forecourt.llm.samples import sample_texts
from forecourt.llm.tasks import apply_text_udf
from forecourt.llm.terms import Terms, mine_lexicon
from forecourt.llm.voters import (
    MAX_LABELING_FUNCTIONS,
    DEFAULT_LABELING_FUNCTIONS,
    LabelingFunction,
    apply_labeling_functions,
    labeling_functions_from_lexicon,
    unpack_votes,
)
from forecourt.session import materialize

# Sample weight of a human-labelled text, relative to a weakly labelled one.
_LABEL_WEIGHT = 10.0
_RIDGE = 0.3

# Value of the pooled feature. A large value is barely affected by the ridge penalty, so a term
# that seldom or never occurs on its own gets about the same effect as the other terms.
_POOLED_VALUE = 10.0

# Maximum number of distinct vote patterns before fitting fails. Approaching it takes many labeling
# functions that vote often and independently.
_MAX_PATTERNS = 1 << 20


@dataclass(frozen=True)
class ToxicityFeaturizer:
    """Builds the classifier's features: one per LF, one per term, and a final pooled feature.

    The pooled feature is active if any term matches or any LF that is not hint-only votes toxic.
    Features are not normalized by text length, so one insult in a long text counts in full.
    """

    voters: tuple[LabelingFunction, ...]
    terms: tuple[str, ...]

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.voters) + len(self.terms) + 1

    def of(self, texts: pa.Array) -> pa.Array:
        """Return the indices of the active features for each text."""
        terms = Terms.of(texts)
        votes = unpack_votes(
            apply_labeling_functions(self.voters, texts, terms), len(self.voters)
        )
        (vote_rows, lf_indices), (term_rows, term_indices) = np.nonzero(
            votes
        ), terms.find(self.terms)
        is_strong_toxic_lf = np.array(
            [lf.votes_toxic and not lf.only_hints for lf in self.voters]
        )
        flagged_rows = np.union1d(vote_rows[is_strong_toxic_lf[lf_indices]], term_rows)
        rows = np.concatenate([vote_rows, term_rows, flagged_rows])
        feature_indices = [
            lf_indices,
            len(self.voters) + term_indices,
            np.full(len(flagged_rows), self.width - 1),
        ]
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(feature_indices)[rows.argsort(kind="stable")]
        )

    def as_rows(self, feature_indices: pa.Array | pa.ChunkedArray) -> SparseRows:
        """Convert the feature indices returned by `of` to a sparse matrix."""
        rows = np.repeat(
            np.arange(len(feature_indices)),
            pc.list_value_length(feature_indices).to_numpy(),
        )
        columns = pc.list_flatten(feature_indices).to_numpy()
        values = np.where(columns == self.width - 1, _POOLED_VALUE, 1.0)
        return SparseRows(len(feature_indices), rows, columns, values)


@dataclass(frozen=True)
class ToxicityClassifier:
    """Scores texts from 0 to 1 and classifies scores at or above `threshold` as toxic."""

    evidence: ToxicityFeaturizer
    label_model: LabelModel
    linear: OrdinalModel
    threshold: float = 0.7

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, the full text's `score` and `predicted` (1 if toxic, else 0) per row.

        Null or empty text scores the same as any text with no active features. Duplicate rows and
        rows with a null id are scored like any other; the score depends only on the text column.
        """
        scored_df = documents.select("doc_id", self._score().alias("score"))
        return scored_df.withColumn(
            "predicted", (F.col("score") >= self.threshold).cast("int")
        )

    def keep_clean(self, documents: DataFrame) -> DataFrame:
        """Filter out the rows predicted to be toxic, keeping all columns. No shuffle is needed."""
        return documents.filter(self._score() < self.threshold)

    def _score(self) -> Column:
        def score_batch(texts: pa.Array) -> pa.Array:
            features = self.evidence.as_rows(self.evidence.of(texts))
            return pa.array(self.linear.tails(features)[:, 0])

        return apply_text_udf(score_batch, "double", F.col("text"))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = DEFAULT_LABELING_FUNCTIONS,
    max_rows: int = 30_000,
    max_terms: int = 20_000,
) -> ToxicityClassifier:
    """Fit a classifier on a corpus, given `labels` (`doc_id`, `toxic` 0 or 1) for a small subset.

    The label model is fitted on the votes for all documents. Additional lexicons are mined from at
    most `max_rows` labelled documents, and the classifier is fitted on at most `max_rows` documents
    with their posterior labels. Each of these two steps learns up to `max_terms` terms.

    Labels with a null or unknown id or value are ignored, and conflicting labels resolve to toxic.
    With no labels, training uses only the labeling functions; with no documents, every text
    scores 0.5.
    """
    valid_labels_df = labels.filter(F.col("toxic").isin(0, 1))
    gold_labels_df = materialize(
        valid_labels_df.groupBy("doc_id").agg(
            F.max("toxic").cast("double").alias("toxic")
        )
    )
    lexicon = mine_lexicon(sample_texts(documents, gold_labels_df, max_rows), max_terms)
    labeling_functions = (
        *labeling_functions,
        *labeling_functions_from_lexicon(lexicon),
    )
    if len(labeling_functions) > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"With the mined ones there are more than {MAX_LABELING_FUNCTIONS} voters"
        )

    def compute_votes(texts: pa.Array) -> pa.Array:
        return pa.array(
            apply_labeling_functions(labeling_functions, texts, Terms.of(texts))
        )

    votes_df = documents.select(
        "doc_id", apply_text_udf(compute_votes, "long", F.col("text")).alias("votes")
    )
    weight = F.when(F.col("toxic").isNull(), 1.0).otherwise(_LABEL_WEIGHT)
    weighted_votes_df = materialize(
        votes_df.join(gold_labels_df, "doc_id", "left").withColumn("weight", weight)
    )
    label_model = _fit_label_model_from_votes(weighted_votes_df, labeling_functions)

    @F.arrow_udf("double")
    def posterior(votes: pa.Array) -> pa.Array:
        return pa.array(
            label_model.posterior(
                unpack_votes(votes.to_numpy(), len(labeling_functions))
            )
        )

    sample_df = sample_texts(documents, weighted_votes_df, max_rows)
    train_df = materialize(
        sample_df.withColumn("toxic", F.coalesce("toxic", posterior("votes")))
    )
    featurizer = ToxicityFeaturizer(
        labeling_functions, mine_lexicon(train_df, max_terms).sure
    )
    return ToxicityClassifier(
        featurizer, label_model, _fit_logistic_regression(train_df, featurizer)
    )


def _fit_label_model_from_votes(
    votes_df: DataFrame, labeling_functions: Sequence[LabelingFunction]
) -> LabelModel:
    pattern_weights_df = votes_df.groupBy("votes", "toxic").agg(
        F.sum("weight").alias("weight")
    )
    patterns = (
        pattern_weights_df.orderBy("votes", "toxic").limit(_MAX_PATTERNS + 1).toArrow()
    )
    if patterns.num_rows > _MAX_PATTERNS:
        raise ValueError(
            f"The votes form over {_MAX_PATTERNS} patterns; merge some of the voters"
        )
    return fit_label_model(
        unpack_votes(patterns["votes"].to_numpy(), len(labeling_functions)),
        patterns["weight"].to_numpy(),
        patterns["toxic"].to_numpy(),
        np.array([lf.votes_toxic for lf in labeling_functions], bool),
    )


def _fit_logistic_regression(
    train_df: DataFrame, featurizer: ToxicityFeaturizer
) -> OrdinalModel:
    """Fit logistic regression on soft labels, collecting one row per distinct feature vector."""
    features = apply_text_udf(featurizer.of, "array<long>", F.col("text")).alias(
        "inputs"
    )
    toxic_weight = F.col("weight") * F.col("toxic")
    aggregated = (
        train_df.select(features, "weight", "toxic")
        .groupBy("inputs")
        .agg(
            F.sum(F.col("weight") - toxic_weight).alias("clean"),
            F.sum(toxic_weight).alias("toxic"),
        )
        .orderBy("inputs")
        .toArrow()
    )
    label_weights = np.column_stack(
        [aggregated["clean"].to_numpy(), aggregated["toxic"].to_numpy()]
    )
    return fit_ordinal(
        featurizer.as_rows(aggregated["inputs"]),
        featurizer.width,
        label_weights.round(6),
        _RIDGE,
    )

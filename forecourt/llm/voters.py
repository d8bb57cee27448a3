"""Cheap, noisy labeling functions (LFs) for toxicity. Each votes for one fixed label or abstains."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.terms import Lexicon, Terms

# Votes are packed into the bits of one signed 64-bit integer.
MAX_LABELING_FUNCTIONS = 63


@dataclass(frozen=True)
class LabelingFunction:
    """Votes if a text has at least `min_terms` of the lowercase `terms` or matches RE2 `pattern`.

    With `only_hints`, the vote is a weak signal that is not treated as a toxic flag on its own.
    """

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    votes_toxic: bool = True
    min_terms: int = 1
    only_hints: bool = False


# Common English abusive terms by category, plus common insults in three other languages.
_LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons stupid imbecile dumbass dimwit halfwit cretin",
    "contempt": "loser losers worthless pathetic lowlife degenerate",
    "disgust": "disgusting repulsive vile filth scum scumbag trash vermin",
    "mockery": "clown clowns buffoon freak jerk creep weirdo",
    "profanity": "fuck fucking fucker shit bullshit asshole bastard bitch dickhead prick",
    "german": "arschloch dummkopf vollidiot schwachkopf mistkerl abschaum",
    "french": "connard connasse abruti salaud crétin imbécile",
    "spanish": "idiota imbécil estúpido gilipollas pendejo cabrón",
}

# Patterns for personal attacks, followed by patterns that indicate non-toxic text.
_ATTACK_PATTERNS = {
    "name_calling": r"\byou(?:'re| are) (?:such )?an? (?:\w+ )?(?:fool|joke|failure|disgrace)\b",
    "threat": r"\bi(?:'ll| will|'m going to) (?:kill|hurt|beat|destroy) you\b",
    "death_wish": r"\b(?:kill yourself|drop dead|hope you die|go to hell)\b",
    "silencing": r"\b(?:shut up|shut your mouth|nobody likes you|screw you)\b",
    "hatred": r"\b(?:i hate you|you make me sick|waste of (?:air|oxygen))\b",
    "masked_profanity": r"\b(?:f[*#@]+c?k|sh[*#1]t|b[*#1]tch|id[1!]ot|idi0t|m0r[o0]n|stup[1!]d)\b",
}
_CIVILITY_PATTERNS = {
    "courtesy": r"\b(?:thank you|kind regards|best wishes|you are welcome)\b",
    "reporting": r"\b(?:according to|the (?:word|term) (?:is|was|means))\b",
}

DEFAULT_LABELING_FUNCTIONS = (
    *(
        LabelingFunction(name, tuple(words.split()))
        for name, words in _LEXICONS.items()
    ),
    *(
        LabelingFunction(name, pattern=pattern)
        for name, pattern in _ATTACK_PATTERNS.items()
    ),
    *(
        LabelingFunction(name, pattern=pattern, votes_toxic=False)
        for name, pattern in _CIVILITY_PATTERNS.items()
    ),
)


def labeling_functions_from_lexicon(lexicon: Lexicon) -> tuple[LabelingFunction, ...]:
    """Build increasingly strict labeling functions from a lexicon mined from labelled texts."""
    high_confidence_terms, low_confidence_terms = lexicon
    whole_words = tuple(
        term for term in high_confidence_terms if not term.endswith("-")
    )
    return (
        LabelingFunction("any_suspect_term", low_confidence_terms, only_hints=True),
        LabelingFunction(
            "two_suspect_terms", low_confidence_terms, min_terms=2, only_hints=True
        ),
        LabelingFunction("any_mined_term", high_confidence_terms),
        LabelingFunction(
            "common_mined_term",
            high_confidence_terms[: len(high_confidence_terms) * 3 // 4],
        ),
        LabelingFunction("two_mined_words", whole_words, min_terms=2),
        LabelingFunction("four_mined_words", whole_words, min_terms=4),
    )


def apply_labeling_functions(
    labeling_functions: Sequence[LabelingFunction], texts: pa.Array, terms: Terms
) -> np.ndarray:
    """Return a bitmask for each text, with bit `j` set if labeling function `j` voted."""
    lf_mask_by_term: dict[str, int] = {}
    for bit, lf in enumerate(labeling_functions):
        for term in lf.terms:
            lf_mask_by_term[term] = lf_mask_by_term.get(term, 0) | 1 << bit
    rows, term_indices = terms.find(list(lf_mask_by_term))
    match_counts = np.zeros((len(texts), len(labeling_functions)), np.int64)
    lf_masks = np.array(list(lf_mask_by_term.values()), np.int64)[term_indices]
    np.add.at(match_counts, rows, unpack_votes(lf_masks, len(labeling_functions)))
    votes = (match_counts >= [lf.min_terms for lf in labeling_functions]) @ (
        1 << np.arange(len(labeling_functions))
    )

    # Prefilter with one combined regex, so individual patterns run only on the few matching texts.
    patterns = {
        bit: lf.pattern for bit, lf in enumerate(labeling_functions) if lf.pattern
    }
    (rows,) = np.nonzero(_matches(texts, "|".join(patterns.values())))
    matching_texts = texts.take(rows)
    for bit, pattern in patterns.items():
        votes[rows[_matches(matching_texts, pattern)]] |= 1 << bit
    return votes


def unpack_votes(votes: np.ndarray, num_lfs: int) -> np.ndarray:
    """Unpack vote bitmasks into a 0/1 matrix with one row per mask and one column per LF."""
    return (votes[:, None] >> np.arange(num_lfs)) & 1


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, pattern, ignore_case=True), bool)

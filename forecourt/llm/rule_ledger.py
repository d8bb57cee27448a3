"""Rule-based quality filtering using a ledger of per-document metrics and failed-rule bitmasks.

Metrics are computed once. Policies and ablations read only the ledger, so trying another policy
never rescans the texts. Only built-in Spark functions are used, and the ledger needs no shuffle.
"""

import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tasks import text_or_empty

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 5

# Maps each rule name to its SQL failure condition over the metrics. A rule's position is its bit
# index, which stored ledgers depend on: append new rules, and never change or remove one.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "words_too_short": "word_chars < 2 * n_words",
    "words_too_long": "word_chars > 15 * n_words",
    "few_words_with_letters": "100 * n_letterless_words > 30 * n_words",
    "shouting": "100 * n_capital_words > 50 * n_words",
    "too_many_words": "n_words > 100000",
}


def rules_to_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(name) for name in set(rules))


@dataclass(frozen=True)
class FilterPolicy:
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: int
    rules: tuple[str, ...]

    def rejects(self) -> Column:
        """Return a boolean column that is true for ledger rows this policy rejects."""
        return F.col("failures").bitwiseAND(rules_to_bitmask(self.rules)) != 0


BASE_POLICY = FilterPolicy(1, ("too_few_words", "repeated_passages"))
PROSE_POLICY = FilterPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "symbol_heavy",
        "repeated_lines",
        "words_too_short",
        "words_too_long",
        "few_words_with_letters",
        "shouting",
    ),
)


def build_ledger(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, metrics over the full text, and a `failures` bitmask for each row.

    Words are split on ASCII whitespace. The metrics are `n_words`, `word_chars` (code points in
    words), `n_symbols`, `n_lines` (non-blank lines), `n_dup_lines` (non-blank lines that duplicate
    an earlier one), `n_repeat_words` (words covered by 5-grams that occur more than once),
    `n_letterless_words`, and `n_capital_words` (all-uppercase words).

    A null or empty text has 0 for every metric, so it fails `too_few_words`. Duplicate rows and
    rows with a null id are processed normally; other columns are ignored.
    """
    text = text_or_empty()
    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    without_symbols = reduce(
        lambda acc, symbol: F.replace(acc, F.lit(symbol)), _SYMBOLS, text
    )
    # Generator expressions (`inline`) evaluate each array and struct exactly once per row.
    metrics_df = documents.select(
        "doc_id",
        F.inline(F.transform(F.array(words), _word_metrics)),
        (F.octet_length(text) - F.octet_length(without_symbols)).alias("n_symbols"),
        F.inline(F.transform(F.array(lines), _line_metrics)),
    )
    metric_cols = [F.col(name).cast("long") for name in metrics_df.columns[1:]]
    bits = [
        F.when(F.expr(condition), rules_to_bitmask([name])).otherwise(0)
        for name, condition in RULES.items()
    ]
    failures = reduce(operator.add, bits).cast("long")
    return metrics_df.select("doc_id", *metric_cols).withColumn("failures", failures)


def apply_policy(ledger: DataFrame, policy: FilterPolicy = PROSE_POLICY) -> DataFrame:
    """Add `policy_version` and a `kept` flag for the documents that pass the policy."""
    return ledger.withColumns(
        {"policy_version": F.lit(policy.version), "kept": ~policy.rejects()}
    )


def ablate_rules(ledger: DataFrame, policy: FilterPolicy = PROSE_POLICY) -> DataFrame:
    """Report, per `rule`, the effect of removing only that rule from the policy or adding it.

    `n_failing` counts the documents that fail the rule. `n_decided` counts those that fail no other
    rule in the policy, and `words_decided` is their total word count. `always_with` is the bitwise
    AND of the failing documents' bitmasks, which reveals rules made redundant by another rule.
    An empty ledger yields zeros.
    """
    mask_counts_df = ledger.groupBy("failures").agg(
        F.count("*").alias("n"), F.sum("n_words").alias("words")
    )
    failures = F.col("failures")

    def aggregate_rule_stats(rule: str) -> Column:
        bit = rules_to_bitmask([rule])
        fails_rule = failures.bitwiseAND(bit) != 0
        is_only_failure = (
            failures.bitwiseAND(rules_to_bitmask(policy.rules) | bit) == bit
        )
        aggregates = {
            "n_failing": F.sum(F.when(fails_rule, F.col("n"))),
            "n_decided": F.sum(F.when(is_only_failure, F.col("n"))),
            "words_decided": F.sum(F.when(is_only_failure, F.col("words"))),
            "always_with": F.bit_and(F.when(fails_rule, failures)),
        }
        return F.struct(
            F.lit(rule).alias("rule"),
            F.lit(rule in policy.rules).alias("in_policy"),
            *[
                F.coalesce(agg, F.lit(0)).alias(name)
                for name, agg in aggregates.items()
            ],
        )

    return mask_counts_df.agg(
        F.array(*map(aggregate_rule_stats, RULES)).alias("effects")
    ).select(F.inline("effects"))


def _word_metrics(words: Column) -> Column:
    def build_metrics(words_without_lowercase: Column) -> Column:
        letterless_words = F.filter(
            words_without_lowercase, lambda word: ~word.rlike(r"\p{L}")
        )
        uppercase_words = F.filter(
            words_without_lowercase, lambda word: word.rlike(r"\p{Lu}")
        )
        return _named_struct(
            n_words=F.size(words),
            word_chars=F.length(F.array_join(words, "")),
            n_repeat_words=_count_repeated_words(words),
            n_letterless_words=F.size(letterless_words),
            n_capital_words=F.size(uppercase_words),
        )

    return _let(F.filter(words, lambda word: ~word.rlike(r"\p{Ll}")), build_metrics)


def _line_metrics(lines: Column) -> Column:
    num_duplicates = F.size(lines) - F.size(F.array_distinct(lines))
    return _named_struct(n_lines=F.size(lines), n_dup_lines=num_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes duplicate n-grams adjacent. Each duplicate then adds only the words not already
    covered, so overlaps are counted once.
    """

    def get_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *[words[start + offset] for offset in range(_WINDOW_WORDS)]
        )

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            matches = [
                F.get(sorted_entries, i + offset)["window"] == entry["window"]
                for offset in (-1, 1)
            ]
            return matches[0] | matches[1]

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams, lambda ngram, i: _named_struct(window=ngram, start=i)
        )
        starts = _let(F.sort_array(entries), find_duplicate_starts)
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(has_duplicates, _let(starts, count_covered_words)).otherwise(0)

    last_start = F.size(words) - _WINDOW_WORDS
    ngrams = F.transform(F.sequence(F.lit(0), last_start), get_ngram)
    return F.when(last_start > 0, _let(ngrams, count_from_ngrams)).otherwise(0)


def _named_struct(**fields: Column) -> Column:
    """Build a struct whose field names, unlike aliases, are preserved inside nested lambdas."""
    return F.named_struct(
        *[arg for name in fields for arg in (F.lit(name), fields[name])]
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]

"""Test the rule ledger's text metrics, filter policies and rule ablations."""

import random
from importlib.resources import files

import duckdb
import pytest

from forecourt.llm import queries
from forecourt.llm.rule_ledger import (
    BASE_POLICY,
    PROSE_POLICY,
    RULES,
    ablate_rules,
    apply_policy,
    build_ledger,
    rules_to_bitmask,
)
from forecourt.session import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edge_case_rows, random_words

CLEAN_WORDS = random_words(random.Random(1), 60)

# Synthetic low-quality texts, each keyed by a rule it must fail.
JUNK_TEXT_BY_RULE = {
    "too_few_words": " ".join(CLEAN_WORDS[:9]),
    "repeated_passages": " ".join(CLEAN_WORDS + CLEAN_WORDS[:8]),
    "symbol_heavy": "### ".join(CLEAN_WORDS),
    "repeated_lines": " ".join(CLEAN_WORDS) + "\nmenu" * 3,
    "words_too_short": " ".join("abcdefghijklmnop"),
    "words_too_long": " ".join(word * 9 for word in CLEAN_WORDS),
    "few_words_with_letters": " 123 ".join(CLEAN_WORDS),
    "shouting": " ".join(CLEAN_WORDS).upper(),
    "too_many_words": " ".join(f"w{number}" for number in range(100_001)),
}


def assert_matches_sql(result_df, corpus):
    with duckdb.connect() as connection:
        connection.register("documents", corpus.select("doc_id", "text").toArrow())
        expected = connection.sql(
            (files("forecourt.llm") / "text_measurements.sql").read_text()
        )
        actual = result_df.select(expected.columns).collect()
        assert sorted(map(tuple, actual)) == sorted(expected.fetchall())


@pytest.fixture(scope="module")
def ledger(spark):
    return materialize(
        build_ledger(
            documents(
                spark, enumerate([*JUNK_TEXT_BY_RULE.values(), " ".join(CLEAN_WORDS)])
            )
        )
    )


def test_edge_case_and_repetitive_texts_match_sql(spark):
    rng = random.Random(3)
    parts = ["a ", "b ", "a\n", "a ", "b\x0b", "\n"]
    repetitive = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(300)]
    corpus = documents(spark, enumerate(EDGE_CASE_TEXTS + repetitive))
    result_df = build_ledger(corpus).withColumn("base_failed", BASE_POLICY.rejects())
    assert_matches_sql(result_df, corpus)


def test_sample_corpus_matches_sql_and_labels(spark, corpus_folder):
    verdicts_df = queries.rule_verdicts(spark, corpus_folder)
    assert_matches_sql(
        verdicts_df, queries.read_table(spark, corpus_folder, "documents")
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()
    labelled_df = verdicts_df.join(
        queries.read_table(spark, corpus_folder, "labels"), "doc_id"
    )
    base_passed = labelled_df.filter("NOT base_failed").collect()
    assert sum(row["kept"] == row["quality"] for row in base_passed) > 0.98 * len(
        base_passed
    )


def test_each_rule_sets_its_failure_bit(ledger):
    failures = dict(ledger.select("doc_id", "failures").collect())
    assert JUNK_TEXT_BY_RULE.keys() == RULES.keys()
    assert all(
        failures[doc_id] & rules_to_bitmask([rule])
        for doc_id, rule in enumerate(JUNK_TEXT_BY_RULE)
    )
    assert failures[len(JUNK_TEXT_BY_RULE)] == 0


def test_policies_keep_different_rows_of_the_same_ledger(ledger):
    for policy, expected_ids in (
        (BASE_POLICY, list(range(2, 10))),
        (PROSE_POLICY, [8, 9]),
    ):
        rows = apply_policy(ledger, policy).filter("kept").collect()
        assert sorted(row["doc_id"] for row in rows) == expected_ids
        assert {row["policy_version"] for row in rows} == {policy.version}


def test_ablation_matches_reapplying_policy_with_and_without_each_rule(ledger):
    failure_masks = [row["failures"] for row in ledger.collect()]
    for row in ablate_rules(ledger).collect():
        bit, policy_mask = rules_to_bitmask([row["rule"]]), rules_to_bitmask(
            PROSE_POLICY.rules
        )
        pass_counts = [
            sum(not mask & rules for mask in failure_masks)
            for rules in (policy_mask & ~bit, policy_mask | bit)
        ]
        assert row["n_decided"] == pass_counts[0] - pass_counts[1]
        assert row["n_failing"] == sum(bool(mask & bit) for mask in failure_masks)
        assert row["always_with"] & bit


def test_handles_duplicate_rows_and_empty_input(spark):
    assert len(build_ledger(documents(spark, edge_case_rows())).collect()) == len(
        edge_case_rows()
    )
    ablations = ablate_rules(build_ledger(documents(spark, []))).collect()
    assert [row["n_failing"] for row in ablations] == [0] * len(RULES)


def test_plan_splits_text_once_without_python_udf_or_shuffle(spark, corpus_folder):
    ledger = build_ledger(queries.read_table(spark, corpus_folder, "documents"))
    plan = (
        apply_policy(ledger)
        .filter("kept")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan and "Exchange" not in plan

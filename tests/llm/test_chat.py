"""Test that chat windows respect the token budget and preserve every turn, using synthetic data."""

import random
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forecourt.llm.chat import (
    escape,
    format_windows,
    extract_loss_texts,
    parse_turns,
    audit_windows,
    unescape,
)
from forecourt.llm.tasks import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

MARKUP_FRAGMENTS = [
    "<",
    "\\",
    "/",
    "turn>",
    "text>",
    "</turn>\n",
    "<turn>",
    "<text>",
    "$1",
    "🙂",
]


def conversations(spark, rows):
    schema = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return with_conflicting_columns(create_local_dataframe(spark, rows, schema))


def conversation_cost(turns) -> int:
    return sum(len(text) + 4 for _, text in turns)


def test_escape_round_trips_and_leaves_no_template_tags(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(MARKUP_FRAGMENTS, k=rng.randrange(8))) for _ in range(2000)
    ]
    df = create_local_dataframe(
        spark, zip([*texts, "a < b \\ c"]), {"text": pa.string()}
    )
    results = df.select("text", escape("text"), unescape(escape("text"))).collect()
    for text, escaped, unescaped in results:
        assert unescaped == text
        assert not any(tag in escaped for tag in ("<turn>", "</turn>", "<text>"))
    assert results[-1][1] == "a < b \\ c"


@pytest.mark.parametrize("history", [0, 20, 500])
def test_windows_respect_budget_and_retain_system_turn_and_history(spark, history):
    rng, budget = random.Random(history), 100
    turns_by_conv = {}
    for conv_id, num_turns in enumerate([900, *rng.choices(range(1, 25), k=60)]):
        lengths = rng.choices(
            [0, 1, 3, 8, 20, 45, 70, 130], [4, 4, 4, 4, 3, 2, 1, 1], k=num_turns
        )
        system_turns = [("system", "s" * rng.randrange(30))] * (conv_id % 2 == 0)
        turns_by_conv[conv_id] = system_turns + [
            (("user", "assistant")[turn % 2], "".join(rng.choices("abc🙂", k=length)))
            for turn, length in enumerate(lengths)
        ]
    rows = [
        (key, 7 * turn, *message)
        for key, messages in turns_by_conv.items()
        for turn, message in enumerate(messages)
    ]
    rng.shuffle(rows)
    windows_df = format_windows(
        conversations(spark, rows), budget, history, F.length("text")
    )
    parsed_df = windows_df.withColumns(
        {
            "turns": parse_turns("text"),
            "targets": extract_loss_texts("text", "loss_spans"),
        }
    )

    reconstructed = defaultdict(list)
    for window in parsed_df.orderBy("first_turn").collect():
        prior_turns = reconstructed[window["conv_id"]]
        turns = list(map(tuple, window["turns"]))
        context, new_turns = turns[: window["n_context"]], turns[window["n_context"] :]
        system = [
            turn for turn in turns_by_conv[window["conv_id"]][:1] if turn[0] == "system"
        ]
        remaining_budget = budget - conversation_cost(system)
        overlap = prior_turns[len(system) :][-budget:]
        while overlap and conversation_cost(overlap) > min(
            history,
            remaining_budget // 3,
            remaining_budget - conversation_cost(new_turns),
        ):
            overlap.pop(0)
        assert context == (system if prior_turns else []) + overlap
        assert window["first_turn"] == len(prior_turns)
        assert window["targets"] == [
            text for role, text in new_turns if role == "assistant"
        ]
        assert (window["n_tokens"], window["over_budget"]) == (
            conversation_cost(turns),
            conversation_cost(turns) > budget,
        )
        assert not window["over_budget"] or len(turns) == len(system) + 1
        assert (
            not prior_turns
            or conversation_cost(turns_by_conv[window["conv_id"]]) > budget
        )
        prior_turns += new_turns
    assert reconstructed == turns_by_conv


def test_edge_case_rows_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, "".join(MARKUP_FRAGMENTS), "ends in <", "<\\\\turn>"]
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    rows += [
        (2, None, "user", "last"),
        (2, 5, None, "b"),
        (2, 5, "</turn>", "a"),
        (2, -9, "x", ""),
    ]
    rows += [(None, 0, "assistant", "twice")] * 2 + [(3, 0, "system", "alone")]
    rows += [(4, 0, "system", "long " * 3000), (4, 1, "system", "hi")]
    rows += [(4, 2, "assistant", "y " * 300)]
    expected = []
    for conv_id in (None, 1, 2, 3, 4):
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    audit_df = audit_windows(format_windows(conversations(spark, rows)))
    assert [row[:5] for row in audit_df.orderBy("conv_id").collect()] == expected
    assert "Python" not in audit_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_produces_no_windows(spark):
    assert format_windows(conversations(spark, [])).collect() == []

"""Test the JSON readers against Python's parser. Inputs are synthetic, many deliberately invalid."""

import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.functions import json_values as jv
from tests.builders import make_df

json_trees = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e300, 1e300) | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.just("info") | st.text(), children, max_size=3),
    max_leaves=8,
)


def parsed():
    return jv.parse(F.col("text"))


def evaluate_columns(spark, texts, *columns) -> dict:
    jv.allow_duplicate_keys(spark)
    df = make_df(spark, "text string", [(text,) for text in texts]).select(
        "text", *columns
    )
    return {
        text: values[0] if len(values) == 1 else values
        for text, *values in df.collect()
    }


def test_parse_accepts_only_single_strict_json_value(spark):
    valid = ["{}", ' {"a": 1}\n', "[1]", "null", '"x"', "3", '{"a": 1, "a": 2}']
    invalid = [
        *[
            "",
            " ",
            "{",
            '{"a": 1,}',
            "[1,]",
            "{'a': 1}",
            "{a: 1}",
            '{"a": NaN}',
            '{"a": 01}',
        ],
        *[
            '{"a": "\t"}',
            '{"a": "\\x"}',
            "{} x",
            "{}{}",
            "{}]",
            "{},0]",
            "{},{}",
            "1,2",
            "{}//",
        ],
    ]
    validity_by_text = evaluate_columns(spark, valid + invalid, parsed().isNotNull())
    assert sorted(
        text for text, is_valid in validity_by_text.items() if is_valid
    ) == sorted(valid)


def test_readers_respect_json_types(spark):
    # For each value: its JSON type, then the string, long, integer, number and scalar_text results.
    expected = {
        "14": ["number", None, 14, 14, 14.0, "14"],
        "-1": ["number", None, -1, -1, -1.0, "-1"],
        "-0": ["number", None, 0, 0, 0.0, "-0"],
        "14.0": ["number", None, None, None, 14.0, "14.0"],
        "1E+3": ["number", None, None, None, 1000.0, "1E+3"],
        str(2**63 - 1): ["number", None, 2**63 - 1, 2**63 - 1, 2.0**63, str(2**63 - 1)],
        str(2**63): ["number", None, None, 2**63, 2.0**63, str(2**63)],
        '"014"': ["string", "014", 14, None, None, "014"],
        '"-1"': ["string", "-1", None, None, None, "-1"],
        '"1\\n"': ["string", "1\n", None, None, None, "1\n"],
        '"\\u0663"': ["string", "٣", None, None, None, "٣"],
        f'"{2**63}"': ["string", str(2**63), None, None, None, str(2**63)],
        '""': ["string", "", None, None, None, ""],
        "true": ["boolean", None, None, None, None, None],
        "null": ["null", None, None, None, None, None],
        "[1]": ["array", None, None, None, None, None],
        '{"k": 1}': ["object", None, None, None, None, None],
    }
    texts = {
        f'{{"k": 0, "x\\"1": "2 \\\\", "k": {value}}}': value for value in expected
    }
    value = jv.get_field(parsed(), "k")
    readers = (jv.type_name, jv.string, jv.long, jv.integer, jv.number)
    scalar_text_col = jv.scalar_text(F.col("text"), parsed(), "k")
    actual = evaluate_columns(
        spark, texts, *[reader(value) for reader in readers], scalar_text_col
    )
    assert {texts[text]: values for text, values in actual.items()} == expected


def test_default_applies_to_missing_keys_only(spark):
    price = jv.read_or_default(jv.get_field(parsed(), "price"), jv.long, 0)
    expected = {"{}": 0, '{"Price": 3}': 0, '{"price": null}': None, '{"price": 3}': 3}
    assert evaluate_columns(spark, expected, price) == expected


def parse_raw_members(text: str) -> list:
    """Return the top-level members sorted by key, preserving duplicate keys and number literals."""

    def parse_number(literal: str) -> tuple:
        return Decimal(literal), literal

    pairs = json.loads(text, object_pairs_hook=list)
    values = json.loads(text, parse_int=parse_number, parse_float=parse_number)
    return sorted(((key, values[key]) for key, _ in pairs), key=lambda pair: pair[0])


def assert_member_is_set(spark, texts):
    label = 'a"\\$1Ё'
    updated_col = jv.set_field(
        F.col("text"), "info", F.struct(F.lit(label).alias("label"))
    )
    for before, after in evaluate_columns(spark, texts, updated_col).items():
        expected = {**dict(parse_raw_members(before)), "info": {"label": label}}
        assert parse_raw_members(after) == sorted(
            expected.items(), key=lambda pair: pair[0]
        )


def test_set_field_preserves_other_fields(spark):
    long_text = json.dumps('"quoted" 12 \\ ' * 50_000)
    assert_member_is_set(
        spark,
        [
            "{ }",
            ' {"a": "}"} \n',
            '{"info": 1}',
            '{"\\u0069nfo": 1, "info": 2, "b": {"info": 3}}',
            '{"info": [], "n": [1.0, -0, 1e400, 0.1000000000000000000000000000000000000000001]}',
            f'{{"text": {long_text}, "info": null, "last": 1.50}}',
        ],
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(st.just("info") | st.text(), json_trees, max_size=4), min_size=8
    )
)
def test_set_field_handles_arbitrary_objects(spark, documents):
    texts = [
        json.dumps(doc, ensure_ascii=escape)
        for doc in documents
        for escape in (True, False)
    ]
    assert_member_is_set(spark, texts)

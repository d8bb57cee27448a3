"""Strict, type-aware JSON parsing using Spark's VARIANT type.

Scraped documents have inconsistent types: strings for prices, numbers for images, null for objects.
`from_json` would coerce such values or lose sibling fields. A variant preserves each JSON type and
distinguishes a missing key (SQL null) from an explicit JSON null. These accessors never raise.
"""

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import digits_to_long

# Captures the text from the previous match to the next number, then the number. Assumes valid JSON.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'

# Maps SQL types to JSON types; all other SQL types are numbers.
_TYPE_NAMES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Use the last value of a duplicate key; by default Spark rejects the whole document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(text: Column) -> Column:
    """Parse text into a variant, returning null unless it is exactly one valid JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed
    as the first element of an array whose second element must match the text's hash.

    The parser also rejects valid JSON beyond its limits: nesting of about 1,000 levels, a number of
    over 1,000 digits, a key of over 50,000 characters, or a string of over 20 million.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        sentinel_matches = F.try_variant_get(pair, "$[1]", "bigint") == sentinel
        return F.when(sentinel_matches, F.try_variant_get(pair, "$[0]", "variant"))

    # Bind the parsed value to a lambda variable so Spark does not re-parse it for each reference.
    return F.transform(F.array(wrapped), unwrap)[0]


def _json_path(keys: tuple[str, ...]) -> str:
    return "$" + "".join(f"['{key}']" for key in keys)


def get_field(value: Column, *keys: str) -> Column:
    """Return the variant at path `keys`, or SQL null if it is missing."""
    return F.try_variant_get(value, _json_path(keys), "variant")


def elements(value: Column, *keys: str, shape: str) -> Column:
    """Return the array at path `keys`, casting elements to SQL type `shape` (null on failure)."""
    return F.try_variant_get(value, _json_path(keys), f"array<{shape}>")


def string(value: Column, *keys: str) -> Column:
    """Return the decoded JSON string at path `keys`, or null for any other type."""
    # Every JSON type can be cast to STRING, but only strings can be cast to BINARY.
    return F.try_variant_get(value, _json_path(keys), "binary").cast("string")


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object; never null."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def _sql_type(value: Column) -> Column:
    # Handle containers first: schema_of_variant recurses and overflows the stack on deep nesting.
    return (
        F.when(is_object(value), "OBJECT")
        .when(elements(value, shape="struct<>").isNotNull(), "ARRAY")
        .otherwise(F.schema_of_variant(value))
    )


def type_name(value: Column) -> Column:
    """Return the value's JSON type: string, number, boolean, object, array or null."""
    type_map = F.create_map(
        *[F.lit(name) for pair in _TYPE_NAMES.items() for name in pair]
    )
    return F.when(
        value.isNotNull(), F.coalesce(type_map[_sql_type(value)], F.lit("number"))
    )


def long(value: Column) -> Column:
    """Convert a JSON integer or ASCII digit string to bigint; null otherwise or on overflow."""
    is_long = _sql_type(value) == "BIGINT"
    from_digits = digits_to_long(string(value))
    return F.when(is_long, F.try_variant_get(value, "$", "bigint")).otherwise(
        from_digits
    )


def integer(value: Column) -> Column:
    """Return a JSON integer of up to 38 digits; null for anything else, including digit strings."""
    sql_type = _sql_type(value)
    overflows_long = (
        sql_type.endswith(",0)") & F.try_variant_get(value, "$", "bigint").isNull()
    )
    decimal_value = F.try_variant_get(value, "$", "decimal(38,0)")
    return F.when((sql_type == "BIGINT") | overflows_long, decimal_value)


def number(value: Column) -> Column:
    """Return any JSON number as a double, or null for other types."""
    return F.when(type_name(value) == "number", F.try_variant_get(value, "$", "double"))


def read_or_default(
    value: Column, reader: Callable[[Column], Column], default: str | float
) -> Column:
    """Return `default` if the value is missing, otherwise `reader(value)`, even if that is null."""
    return F.when(value.isNull(), F.lit(default)).otherwise(reader(value))


def _quote_numbers(text: Column, prefix: Column) -> Column:
    """Convert each number in valid JSON text to a string that starts with `prefix`."""
    return F.regexp_replace(
        text, _NEXT_NUMBER_PATTERN, F.concat(F.lit('$1"'), prefix, F.lit('$2"'))
    )


def scalar_text(text: Column, document: Column, *keys: str) -> Column:
    """Return a string's content or a number's original literal; `document` is the parsed `text`.

    A variant does not preserve the formatting of `14.0`, `1e3` or `-0`. The text is re-parsed
    with its numbers quoted only for such rare values.
    """
    value = get_field(document, *keys)
    rendered = F.try_variant_get(document, _json_path(keys), "string")
    sql_type = _sql_type(value)
    is_lossless = (sql_type == "STRING") | ((sql_type == "BIGINT") & (rendered != "0"))
    original_literal = string(F.try_parse_json(_quote_numbers(text, F.lit(""))), *keys)
    return F.when(is_lossless, rendered).when(
        type_name(value) == "number", original_literal
    )


def _drop_field(text: Column, key: str) -> Column:
    # Encode numbers as strings prefixed with the text's hash to preserve their formatting.
    marker = F.md5(text)
    fields = F.try_parse_json(_quote_numbers(text, marker)).cast("map<string,variant>")
    filtered_json = F.to_json(F.map_filter(fields, lambda name, _: name != key))
    return F.regexp_replace(
        filtered_json, F.concat(F.lit('"'), marker, F.lit('([^"]*)"')), F.lit("$1")
    )


def set_field(text: Column, key: str, value: Column) -> Column:
    """Set the top-level `key` to the struct `value` in the text of a valid JSON object.

    The field is inserted before the closing brace, leaving the rest of the text unchanged. A
    document is re-serialized only if it already has the key. `key` must be a plain identifier.
    """
    may_have_key = text.contains(key) | text.contains("\\u00")
    has_key = may_have_key & get_field(F.try_parse_json(text), key).isNotNull()
    base_json = F.btrim(
        F.when(has_key, _drop_field(text, key)).otherwise(text), F.lit(" \t\r\n")
    )
    suffix = F.concat(F.lit(f'"{key}":'), F.to_json(value), F.lit("}"))

    def append_field(body: Column) -> Column:
        separator = F.when(is_empty_object(body), "").otherwise(",")
        return F.concat(F.left(body, F.length(body) - 1), separator, suffix)

    return F.transform(F.array(base_json), append_field)[0]


def is_empty_object(text: Column) -> Column:
    """Check whether the text of a valid JSON object has no keys."""
    return text.rlike(r"\A\s*\{\s*\}")

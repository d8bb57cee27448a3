"""Extract the schema.org JSON-LD document from an HTML page."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions import json_values

# A JSON-LD script tag and its object body. (?sU): dots match line breaks, \s all Unicode spaces.
# If a body is unterminated, so are all later ones; `|\{.*` consumes the rest to keep matching linear.
BLOCK_PATTERN = (
    r'(?sU)<script\s+type="application/ld\+json">\s*(?:(\{.*?\})\s*</script>|\{.*)'
)

# Placeholder for a missing product, car or seller name (Russian for "unknown").
UNKNOWN_NAME = "Неизвестно"


def blocks(html: Column) -> Column:
    """Extract the text of each JSON-LD block in page order, without validating it."""
    return F.array_remove(F.regexp_extract_all(html, F.lit(BLOCK_PATTERN), 1), "")


def is_product(document: Column) -> Column:
    """Check whether a parsed document's top-level `@type` is exactly Product; never null."""
    return json_values.string(document, "@type").eqNullSafe("Product")


def product_name(document: Column) -> Column:
    """Return a parsed document's name: `UNKNOWN_NAME` if missing, null if not a string."""
    name = json_values.get_field(document, "name")
    return json_values.read_or_default(name, json_values.string, UNKNOWN_NAME)


def select_jsonld_block(html: Column, fallback: bool) -> Column:
    """Return the page's JSON-LD document as an array of at most one struct.

    Selects the first valid Product block or, with `fallback`, block 0 if it is valid and
    non-empty. The struct has block_index, is_product, document, json_size and product_name.
    """

    def parse_block(text: Column, index: Column) -> Column:
        value = json_values.parse(text)
        return F.struct(index.alias("index"), text.alias("text"), value.alias("value"))

    def is_candidate(block: Column) -> Column:
        is_valid_first_block = (block["index"] == 0) & block["value"].isNotNull()
        is_non_empty = ~json_values.is_empty_object(block["text"])
        return is_product(block["value"]) | (
            F.lit(fallback) & is_valid_first_block & is_non_empty
        )

    def to_output_struct(block: Column) -> Column:
        return F.struct(
            block["index"].alias("block_index"),
            is_product(block["value"]).alias("is_product"),
            block["text"].alias("document"),
            F.length(block["text"]).cast("bigint").alias("json_size"),
            product_name(block["value"]).alias("product_name"),
        )

    def compare_products_first(left: Column, right: Column) -> Column:
        type_order = right["is_product"].cast("int") - left["is_product"].cast("int")
        return F.when(type_order != 0, type_order).otherwise(
            left["block_index"] - right["block_index"]
        )

    candidates = F.transform(
        F.filter(F.transform(blocks(html), parse_block), is_candidate), to_output_struct
    )
    return F.slice(F.array_sort(candidates, compare_products_first), 1, 1)

"""Parse numbers and dates and normalize names from free-form text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits_to_long(text: Column) -> Column:
    """Cast a string of ASCII digits to bigint; null for any other input or on overflow."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def parse_header_number(col_name: str) -> Column:
    """Parse a page header column as a number; null unless it is 1 to 18 ASCII digits."""
    return F.when(F.length(col_name) <= 18, digits_to_long(F.col(col_name)))


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format; null if malformed or not a valid date."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def normalize_name(name: Column) -> Column:
    """Lowercase and trim a name, collapsing each run of Unicode whitespace to one space."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))

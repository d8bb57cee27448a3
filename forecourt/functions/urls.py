"""Parsing helpers for listing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional scheme://host[:port], then the path up to the query or fragment.
_PATH_PATTERN = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)"


def split_url_path(url: Column) -> Column:
    """Split the URL path into segments, stripping outer slashes and without percent-decoding.

    Unlike `parse_url`, this tolerates the spaces and missing schemes in a manually maintained list.
    """
    return F.split(F.btrim(F.regexp_extract(url, _PATH_PATTERN, 1), F.lit("/")), "/")

"""Reference SQL definitions of the queries, in the DuckDB dialect.

They are written for clarity rather than scale, and the tests compare each query with its
definition. Each is stored next to its query as `NAME.sql` and can include another with `{{NAME}}`.
"""

import re
from pathlib import Path


def load_sql_definition(name: str) -> str:
    """Load the SQL definition `name`, recursively expanding its includes."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({load_sql_definition(match[1])})", sql
    )

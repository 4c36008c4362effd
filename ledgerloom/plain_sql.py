"""Reference implementations of each query in plain DuckDB SQL, over views named after the exported tables.

Each statement is stored in the ``sql`` directory of its query's package. The statements favour clarity over
scalability and share no code with the Spark implementation, so tests can compare the two. A ``{{name}}`` placeholder
expands to the common table expressions in ``models/sql/name.sql``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql(name: str) -> str:
    """Load the SQL statement or fragment called ``name``, recursively expanding its placeholders."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"\n{load_sql(match[1])}",
        path.read_text(encoding="utf-8"),
    )

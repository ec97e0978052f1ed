"""Reference SQL specifications of the query results, in DuckDB's dialect.

Each deterministic query has a ``.sql`` file with the same name next to its code. The file defines the expected
result as simply as possible, ignoring performance, and the tests validate the Spark job against it. ``{{name}}``
is a placeholder for the contents of another spec file.
"""

import re
from pathlib import Path

_SPEC_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_spec(name: str) -> bool:
    """Return whether a SQL spec exists for ``name``."""
    return name in _SPEC_FILES


def build_spec_sql(name: str) -> str:
    """Return the SQL for ``name`` with placeholders expanded. It expects views named after the standard tables."""
    template = _SPEC_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: build_spec_sql(match[1]), template)

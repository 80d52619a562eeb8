"""Reference SQL statements for the jobs' results.

Each package keeps them in its ``sql`` folder, written in DuckDB's dialect against the input tables.
They are an independent implementation that tests compare the Spark jobs against; no job runs them.
A statement is named after its job, or prefixed with ``exact_`` if it computes what a job estimates.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Return the paths of all SQL statements in the library, keyed by name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def load_statement(name: str) -> str:
    """Load a SQL statement, inlining each ``{{other}}`` reference as a parenthesised subquery."""
    text = statement_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"({load_statement(match[1])})", text)

"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each `.sql` file is located next to the job of the same name and queries an extract's tables by name. It defines the
expected result without optimizing for scale, and the tests compare it with the job's output. A `$name` placeholder
expands to the contents of another file, in parentheses.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_statement(name: str) -> bool:
    """Return whether the job has a reference SQL statement."""
    return name in _load_sql_files()


def render_statement(name: str) -> str:
    """Return the statement's SQL with `$name` placeholders expanded recursively."""
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: f"(\n{render_statement(match[1])}\n)",
        _load_sql_files()[name],
    )

"""Reference DuckDB SQL for independently verifying query results.

Each query's SQL is stored in ``NAME.sql`` next to its code. Shared steps are stored in ``steps/``
and read from a table named ``input``. For example, ``{posts | latest | split}`` expands to a
subquery that applies the ``latest`` and ``split`` steps to the ``posts`` table.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_CHAIN = re.compile(r"\{(\w+(?: \| \w+)+)\}")


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the named statement as a self-contained SELECT over the standard tables."""
    return expand_chains(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_chains(sql: str) -> str:
    """Expand each chain of steps in the SQL into a subquery."""
    return _CHAIN.sub(_as_subquery, sql)


def _as_subquery(chain: re.Match) -> str:
    source, *steps = chain[1].split(" | ")
    for step in steps:
        source = f"(WITH input AS (SELECT * FROM {source}) SELECT * FROM (\n{load_statement(step)}))"
    return source

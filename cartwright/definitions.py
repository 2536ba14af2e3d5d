"""Reference SQL that defines each job's expected result.

Most jobs have a ``<job>.sql`` file next to their module: the simplest query for what the job
returns with its default options, written in DuckDB's dialect against the tables' export names.
Tests compare the job's output with it. ``${name}`` expands to the contents of ``name.sql``.
"""

from collections.abc import Callable
from functools import cache
from pathlib import Path
from string import Template


def sql_definition(job: Callable) -> str | None:
    """Return the job's reference SQL, or None if it is specified by invariants or an algorithm."""
    return _expand_sql_template(job.__name__) if job.__name__ in _files() else None


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _expand_sql_template(name: str) -> str:
    template = Template(_files()[name].read_text(encoding="utf-8").strip())
    return template.substitute(
        {ref: _expand_sql_template(ref) for ref in template.get_identifiers()}
    )

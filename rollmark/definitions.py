"""Reference SQL definitions of the queries, used as documentation and in tests.

Each definition is a DuckDB `.sql` file named after its query and stored next to the query's code. Definitions favour
readability over performance and can reference one another with `$name` placeholders.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_find_sql_files())


def expand_references(sql: str) -> str:
    """Inline each `$name` reference as a subquery."""
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{load_definition(name)})" for name in template.get_identifiers()}
    )


def load_definition(name: str) -> str:
    """Load a definition as a self-contained SQL statement over the input tables."""
    return expand_references(_find_sql_files()[name].read_text(encoding="utf-8"))

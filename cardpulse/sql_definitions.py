"""DuckDB reference queries, stored alongside the reports and jobs to verify their output independently.

Each ``sql/<name>.sql`` file is a single SELECT over the input tables, a one-row ``settings`` table and the
results of other queries. A ``{name}`` placeholder inlines that query as a subquery evaluated under the
enclosing ``WITH``, which lets a file override its settings or inputs.
"""

import re
from functools import cache
from pathlib import Path

from cardpulse.rules import DEFAULT_AS_OF


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by name."""
    return {
        path.stem: path.read_text("utf-8").strip()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_runnable_sql(query: str) -> str:
    """Make a query runnable by adding CTEs for the default settings and its dependencies."""
    return f"WITH settings AS (SELECT DATE '{DEFAULT_AS_OF}' AS as_of)\nFROM ({_with_ctes(query)})"


def get_sql(name: str) -> str:
    """Return the runnable SQL for a report or job."""
    return build_runnable_sql(definitions()[name])


def _with_ctes(query: str) -> str:
    ctes = ",\n".join(
        f"{name} AS (\n{_expand_placeholders(definitions()[name])}\n)"
        for name in _resolve_dependencies(query)
    )
    return (
        f"WITH {ctes}\nFROM (\n{_expand_placeholders(query)}\n)"
        if ctes
        else f"\n{_expand_placeholders(query)}\n"
    )


def _resolve_dependencies(query: str) -> list[str]:
    """Return a query's transitive dependencies in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", query)
        if name in definitions()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(definitions()[name]), name)
        )
    )


def _expand_placeholders(query: str) -> str:
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"({_with_ctes(definitions()[match[1]])})",
        query,
    )

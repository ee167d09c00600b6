"""Looking up the ready-made queries by name, and the DuckDB SQL that restates them.

The files in ``sql/`` compute the same results independently of Spark, and the tests compare the
two. A file may select from another by its name. A line ``-- with A in place of B`` makes
everything that the file builds on read A where it would read B.
"""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from moundline.queries import (
    batters,
    jobs,
    league,
    matchups,
    models,
    pitchers,
    pitches,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (jobs, pitches, pitchers, batters, league, matchups, streams, models)
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")
_SUBSTITUTION_PATTERN = re.compile(r"^-- with (\w+) in place of (\w+)$", re.MULTILINE)


def all_queries() -> dict[str, Query]:
    """Every query under its function's name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_sql_file(name: str) -> str | None:
    file = resources.files(__package__) / "sql" / f"{name}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None


def get_equivalent_sql(query: Query) -> str | None:
    """One statement over the input tables, or ``None`` if SQL cannot state the query's result."""
    text = _read_sql_file(query.__name__)
    if text is None:
        return None
    substitutes = {old: new for new, old in _SUBSTITUTION_PATTERN.findall(text)}
    steps: dict[str, str] = {}

    def add(name: str) -> None:
        if name not in steps and (body := _read_sql_file(substitutes.get(name, name))):
            for needed in _TABLE_NAME_PATTERN.findall(body):
                add(needed)
            steps[name] = body

    add(query.__name__)
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in steps.items())
    return f"WITH {definitions}\nSELECT * FROM {query.__name__}"

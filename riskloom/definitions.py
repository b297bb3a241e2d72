"""Reference SQL (DuckDB dialect) defining each job's expected output. Not optimised for scale.

The queries live in the ``sql`` folders next to the jobs, and the tests compare each job against
its query. A ``${name}`` placeholder expands to the query with that name.
"""

import re
from importlib import resources
from importlib.resources.abc import Traversable

from riskloom.registry import JOB_PACKAGES


def _find_sql_files() -> dict[str, Traversable]:
    return {
        file.name.removesuffix(".sql"): file
        for package in JOB_PACKAGES
        for file in resources.files(package).joinpath("sql").iterdir()
    }


def has_sql_definition(name: str) -> bool:
    """Return whether a reference query exists. Estimates, random samples and models have none."""
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Load a query and expand its placeholders. It reads views named after the input tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )

"""Reference SQL definitions of job results, used as documentation and in tests.

Each definition is stored in ``sql/<job>.sql`` next to the job's code. It can reference the shared
queries in ``sql/terms`` as tables; those it references are prepended as CTEs.
"""

import re
from importlib.resources import files

from tidemart.catalog import JOB_PACKAGES


def load_sql_definitions() -> dict[str, str]:
    """Map each job with an exact result to one DuckDB statement that computes it from the input tables."""
    shared_queries = _load_statements("sql/terms")
    return {
        name: _prepend_ctes(sql, shared_queries)
        for name, sql in sorted(_load_statements("sql").items())
    }


def _load_statements(directory: str) -> dict[str, str]:
    locations = (files(package) / directory for package in JOB_PACKAGES)
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8").strip()
        for location in locations
        if location.is_dir()
        for entry in location.iterdir()
        if entry.name.endswith(".sql")
    }


def _prepend_ctes(statement: str, shared_queries: dict[str, str]) -> str:
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in shared_queries and name not in ctes:
                collect_dependencies(shared_queries[name])
                ctes[name] = f"{name} AS (\n{shared_queries[name]}\n)"

    collect_dependencies(statement)
    cte_sql = ",\n".join(ctes.values())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement}\n)" if ctes else statement

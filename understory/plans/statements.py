"""Registry of the DuckDB reference queries used to cross-check job output."""

from __future__ import annotations

from understory.plans import (
    canopies_sql,
    distances_sql,
    features_sql,
    files_sql,
    get_jobs,
    places_sql,
    reports_sql,
    steps_sql,
    streams_sql,
)

SQL_MODULES = (
    steps_sql,
    canopies_sql,
    places_sql,
    distances_sql,
    features_sql,
    files_sql,
    reports_sql,
    streams_sql,
)


def get_sql_statements() -> dict[str, str]:
    """Map each job to its DuckDB query, if a constant with the uppercased job name exists."""
    constants = {
        name: value for module in SQL_MODULES for name, value in vars(module).items()
    }
    return {
        name: constants[name.upper()]
        for name in get_jobs()
        if name.upper() in constants
    }

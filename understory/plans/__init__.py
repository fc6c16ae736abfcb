"""Predefined jobs that run on a directory of tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also accept an
``output`` directory, which defaults to a new one under the shared checkpoint directory. Where a
job's result can be expressed in DuckDB, the matching ``*_sql`` module holds a reference query that
the tests compare it against. Jobs never import those modules.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from understory.plans import (
    canopies,
    distances,
    features,
    files,
    places,
    reports,
    steps,
    streams,
    training,
    tuning,
    variants,
)

JOB_MODULES = (
    training,
    variants,
    tuning,
    steps,
    canopies,
    places,
    distances,
    features,
    files,
    reports,
    streams,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }

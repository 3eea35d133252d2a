"""Look up plans by name, along with their equivalent DuckDB SQL where available."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from changeloom.plans import (
    capacity,
    feeds,
    histories,
    loads,
    monitoring,
    quality,
    schemas,
    streams,
    syncs,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    loads,
    syncs,
    streams,
    upkeep,
    feeds,
    schemas,
    histories,
    quality,
    monitoring,
    capacity,
)


def all_plans() -> dict[str, Plan]:
    """Return every function in the plan modules with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: member
        for module in _PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }


def duckdb_sql(plan_name: str) -> str | None:
    """Return a plan's equivalent DuckDB query, if it has one. The query reads views named after the tables."""
    sql_file = resources.files(__package__) / f"{plan_name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None

"""Changeloom loads raw JSON change data capture (CDC) logs into typed, current-state tables on Spark."""

from changeloom.jobs.apply import LoadOptions
from changeloom.jobs.load import (
    catch_up,
    load_groups,
    load_table,
    load_tables,
    load_whole_log,
    sync_and_load,
)
from changeloom.jobs.results import Status
from changeloom.jobs.sync import sync_groups, sync_table, sync_tables
from changeloom.session import build_session
from changeloom.sources.lakehouse import Lakehouse
from changeloom.tables import TableSpec

__all__ = [
    "Lakehouse",
    "LoadOptions",
    "Status",
    "TableSpec",
    "build_session",
    "catch_up",
    "load_groups",
    "load_table",
    "load_tables",
    "load_whole_log",
    "sync_and_load",
    "sync_groups",
    "sync_table",
    "sync_tables",
]

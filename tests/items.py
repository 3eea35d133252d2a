"""A two-column table for the job tests."""

from changeloom import Lakehouse, TableSpec
from changeloom.operators.run_events import with_attributes
from tests.builders import AUDIT_COLUMNS, make_record

ITEM_COLUMNS = {"id": "BIGINT", "size": "BIGINT"}
ITEM_LAYOUT = ITEM_COLUMNS | AUDIT_COLUMNS
ITEM = TableSpec.of("item", ["id"], ITEM_COLUMNS)


def upsert(landing_key, key, size, **envelope):
    return make_record(
        landing_key, "u", {"id": key}, {"id": key, "size": size}, **envelope
    )


def get_live_sizes(lake: Lakehouse, table: str = "item") -> dict:
    """Return ``{id: size}`` for rows that are not soft-deleted."""
    return dict(
        lake.target(table).read().where("NOT is_deleted").select("id", "size").collect()
    )


def get_logged_events(lake: Lakehouse) -> list:
    """Return the run log events written by jobs, with their attributes."""
    return with_attributes(lake.run_log.read_own()).collect()

"""Tests for the state and events that schema syncs persist, verified by reopening the lakehouse."""

import pytest

from changeloom import (
    Status,
    load_table,
    sync_and_load,
    sync_groups,
    sync_table,
    sync_tables,
)
from changeloom.jobs.sync import sync_from_records
from tests.builders import (
    OLD_TIMESTAMP,
    add_rows,
    make_control_row,
    make_record,
    make_target_row,
)
from tests.items import ITEM_COLUMNS, ITEM_LAYOUT, get_logged_events, upsert
from tests.naive.world import AUDIT_COLUMNS, NOW


@pytest.fixture
def known_item(data):
    add_rows(
        data,
        "ddl_control",
        [make_control_row("item", "id", list(ITEM_COLUMNS.items()))],
    )
    add_rows(data, "import_item", [make_target_row(id=1, size=0)], ITEM_LAYOUT)


def test_first_sync_creates_control_row_and_empty_target(spark, data, open_lake):
    add_rows(
        data,
        "landing_item",
        [make_record(1, "c", {" zone ": "n", "id": 1}, {"id": 1, "size": 0.5})],
    )
    assert sync_table(open_lake(), "item").first_time

    row = open_lake().control.row("item")
    assert (row["primary_keys"], row["created_at"]) == ("id, zone", str(NOW))
    assert row["created_by"] == spark.sparkContext.sparkUser()
    target_df = open_lake().target("item").read()
    assert target_df.dtypes[:3] == [
        ("id", "bigint"),
        ("size", "double"),
        ("zone", "string"),
    ]
    assert target_df.columns[3:] == AUDIT_COLUMNS and target_df.isEmpty()
    assert [
        (e.operation, e.new_columns, e.target_schema)
        for e in get_logged_events(open_lake())
    ] == [("DDL_SYNC", 3, None)]


@pytest.mark.usefixtures("known_item")
def test_sync_only_adds_columns_without_rewriting_data(data, open_lake):
    add_rows(
        data,
        "landing_item",
        [make_record(1, "u", {"other": 1}, {"SIZE": "text", "tax.rate": 0.5})],
    )
    folders = open_lake().target("item").snapshot.folders
    assert [column.name for column in sync_table(open_lake(), "item").new_columns] == [
        "tax.rate"
    ]
    assert sync_table(open_lake(), "item").status is Status.UNCHANGED

    row = open_lake().control.row("item")
    assert (row["primary_keys"], row["created_by"], row["updated_at"]) == (
        "id",
        "tester",
        str(NOW),
    )
    assert open_lake().target("item").snapshot.folders == folders
    assert open_lake().target("item").read().first()[:4] == (1, 0, None, OLD_TIMESTAMP)


@pytest.mark.usefixtures("known_item")
def test_sync_mode_determines_scan_window_and_control_row_timestamp_update(
    data, open_lake
):
    add_rows(data, "landing_item", [upsert(1, 1, 5, loaded=OLD_TIMESTAMP)])
    assert (
        sync_table(open_lake(), "item", mode="unheard of").status is Status.NO_COLUMNS
    )
    assert open_lake().control.row("item")["updated_at"] is None
    assert sync_table(open_lake(), "item", mode="full").status is Status.UNCHANGED
    assert open_lake().control.row("item")["updated_at"] == str(NOW)


def test_sync_groups_syncs_only_tables_in_selected_groups(data, open_lake):
    add_rows(
        data,
        "landing_minor",
        [upsert(1, 1, 5, table="chosen"), upsert(2, 1, 5, table="other")],
    )
    add_rows(
        data,
        "table_groups",
        [{"group_name": name, "table_name": name} for name in ("chosen", "other")],
    )
    assert [
        result.table_name for result in sync_groups(open_lake(), " chosen, nonesuch")
    ] == ["chosen"]
    assert [spec.name for spec in open_lake().control.specs()] == ["chosen"]
    with pytest.raises(ValueError, match="no tables"):
        sync_groups(open_lake(), "nonesuch")


def test_unreadable_landing_log_fails_only_its_own_table(data, open_lake):
    add_rows(data, "landing_item", [upsert(1, 1, 5)])
    # A deliberately corrupted file, made up for the test.
    (data / "landing_broken.parquet").write_text("not parquet")
    report = sync_tables(open_lake(), ["broken", "item"])
    assert [result.status for result in report] == [Status.FAILED, Status.CHANGED]


def test_many_wide_tables_sync_in_one_scan(spark, data, open_lake):
    tables = [f"table_{n}" for n in range(250)]
    fields = {f"field_{n}": n for n in range(100)}
    rows = [
        make_record(n, "c", {"field_0": 0}, fields, table=name)
        for n, name in enumerate(tables)
    ]
    add_rows(data, "landing_minor", rows)
    lake, scans = open_lake(), []
    report = sync_from_records(
        lake,
        tables,
        lambda names: scans.append(names) or lake.landing.read(names),
        lake.landing.read,
    )
    assert [len(result.new_columns) for result in report] == [100] * 250 and len(
        scans
    ) == 1


def test_load_is_skipped_after_failed_sync(data, open_lake):
    add_rows(data, "landing_item", [upsert(1, 1, 5)])
    add_rows(
        data, "landing_twins", [make_record(1, "c", {"id": 1}, {"code": 1, "Code": 2})]
    )
    sync_report, load_report = sync_and_load(open_lake(), ["item", "twins"])
    assert (sync_report.failed_tables, load_report.results) == (["twins"], ())
    assert open_lake().control.lookup("twins").columns == ()
    assert open_lake().target("item").read().isEmpty()


def test_source_field_colliding_with_audit_column_is_prefixed(data, open_lake):
    add_rows(
        data,
        "landing_item",
        [make_record(1, "c", {"id": 1}, {"id": 1, "is_deleted": True})],
    )
    load_table(open_lake(), "item").raise_if_failed()
    assert open_lake().target("item").read().select(
        "source_is_deleted", "is_deleted"
    ).first() == (True, False)

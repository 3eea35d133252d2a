"""Tests for target table maintenance jobs, verified by reopening the lakehouse."""

from datetime import timedelta

import pytest

from changeloom import LoadOptions, TableSpec, load_table
from changeloom.jobs.checkpoints import Checkpoints
from changeloom.jobs.joined_view import JoinedView, ViewSource
from changeloom.jobs.purge import purge_deleted
from changeloom.jobs.upkeep import rebucket, restore_integrity
from changeloom.operators.delivery import find_tombstones_without_delete
from changeloom.sources.targets import TargetTable
from tests.builders import (
    OLD_TIMESTAMP,
    RECENT_TIMESTAMP,
    add_rows,
    make_event,
    make_record,
    make_target_row,
)
from tests.items import ITEM, ITEM_LAYOUT, get_logged_events, get_live_sizes, upsert
from tests.naive.world import NOW


def test_interrupted_purge_resumes_idempotently_without_renewing_checkpoint(
    spark, data, open_lake, monkeypatch
):
    add_rows(
        data,
        "import_item",
        [make_target_row(deleted=key < 3, id=key, size=key) for key in (1, 2, 3)],
        ITEM_LAYOUT,
    )
    records_to_purge = [
        upsert(1, "1", 1),
        make_record(2, "d", {"id": 1}, {}),
        make_record(3, None, {"id": 1}, None),
    ]
    add_rows(
        data, "landing_item", [*records_to_purge, upsert(4, 3, 3), upsert(5, 2, 20)]
    )
    add_rows(
        data, "run_events", [make_event(RECENT_TIMESTAMP, "item", last_landing_key=4)]
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(TargetTable, "publish")
        purge_deleted(open_lake(), [ITEM], retention_days=7)
    assert open_lake().target("item").read().count() == 3

    for _ in range(2):
        result = purge_deleted(open_lake(), [ITEM], retention_days=7)["item"]
        assert result.ledger.collect() == [(1, OLD_TIMESTAMP, 1, 3, 3)]
    assert sorted(
        row.landing_key for row in spark.read.parquet(result.log_path).collect()
    ) == [4, 5]
    assert sorted(row.id for row in open_lake().target("item").read().collect()) == [
        2,
        3,
    ]
    assert len(get_logged_events(open_lake())) == 1
    checkpoints = (
        Checkpoints(open_lake(NOW + timedelta(hours=hours)), ["item"]).as_dict()
        for hours in (0, 5.5)
    )
    assert list(checkpoints) == [{"item": 4}, {"item": 0}]


def test_restore_integrity_is_idempotent_and_load_succeeds_after_rebucket(
    data, open_lake
):
    rows = [
        make_target_row(id=key, size=size)
        for key, size in [(1, 5), (1, 4), (1, 4), (None, 0), (2, 2)]
    ]
    add_rows(
        data,
        "import_item",
        [*rows, make_target_row(id=3, size=3, is_deleted=None)],
        ITEM_LAYOUT,
    )
    first, second = (restore_integrity(open_lake(), ITEM) for _ in range(2))
    quarantined_rows = first.quarantine.select("outcome", "size").collect()
    assert sorted(quarantined_rows) == [("NULL_KEY", 0), ("SURPLUS", 4), ("SURPLUS", 5)]
    assert (
        first.repaired_keys.collect() == [(3,)]
        and second.quarantine.isEmpty()
        and second.repaired_keys.isEmpty()
    )

    rebucket(open_lake(), ITEM, 101)
    add_rows(data, "landing_item", [upsert(1, 2, 20)])
    assert load_table(open_lake(), ITEM).counts.update_count == 1
    assert (
        get_live_sizes(open_lake()) == {1: 4, 2: 20, 3: 3}
        and open_lake().target("item").snapshot.buckets == 101
    )


def test_joined_view_reflects_parent_changes_with_or_without_change_feed(
    data, open_lake
):
    order_spec = TableSpec.of("order", ["number"], {"number": "BIGINT", "id": "BIGINT"})
    add_rows(
        data,
        "landing_order",
        [
            make_record(n, "c", {"number": n}, {"id": id_})
            for n, id_ in enumerate([1, 1, 2], 1)
        ],
    )
    add_rows(data, "landing_item", [upsert(1, 1, 5)])

    def refresh_and_collect():
        view = JoinedView(
            open_lake(),
            "orders",
            [ViewSource(order_spec, ["number", "id"]), ViewSource(ITEM, ["size"])],
        )
        view.refresh()
        return [row[2:] for row in sorted(view.read().collect())]

    for spec in (order_spec, ITEM):
        load_table(open_lake(), spec)
    assert refresh_and_collect() == [(5, False), (5, False), (None, False)]
    add_rows(data, "landing_item", [upsert(2, 1, 6)])
    load_table(open_lake(), ITEM, LoadOptions(change_feed=True))
    assert (
        refresh_and_collect()
        == refresh_and_collect()
        == [(6, True), (6, True), (None, False)]
    )
    add_rows(data, "landing_item", [upsert(3, 2, 7)])
    load_table(open_lake(), ITEM)
    assert refresh_and_collect() == [(6, False), (6, False), (7, True)]


def test_detects_missing_delete_for_live_row_with_only_a_tombstone(data, open_lake):
    add_rows(
        data, "import_item", [make_target_row(id=1), make_target_row(id=2)], ITEM_LAYOUT
    )
    tombstones = [make_record(key + 1, None, {"id": key}, None) for key in (1, 2)]
    add_rows(data, "landing_item", [make_record(1, "d", {"id": 2}, {}), *tombstones])
    lake = open_lake()
    missing_deletes_df = find_tombstones_without_delete(
        [(ITEM, lake.landing.read(["item"]))], [(ITEM, lake.target("item").read())]
    )
    assert missing_deletes_df.select(
        "row_key", "last_operation", "live_rows"
    ).collect() == [("1", None, 1)]

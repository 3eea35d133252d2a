"""Test the data and run events that load jobs persist, as read from a newly opened lakehouse."""

import json
import os
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from changeloom import (
    LoadOptions,
    Status,
    TableSpec,
    load_groups,
    load_table,
    load_tables,
)
from changeloom.jobs.backfill import backfill_columns
from changeloom.jobs.checkpoints import Checkpoints
from changeloom.jobs.repair import apply_missed
from changeloom.jobs.totals import LiveTotals
from changeloom.operators.run_events import get_checkpoints
from changeloom.sources.frames import create_local_df
from changeloom.sources.landing import KEY_COLUMN_SETTING, LANDING_SCHEMA
from changeloom.sources.snapshots import BUCKETS_SETTING
from changeloom.sources.stored import VersionedTable
from tests.builders import (
    LANDING,
    OLD_TIMESTAMP,
    RECENT_TIMESTAMP,
    add_rows,
    make_event,
    make_record,
    make_target_row,
)
from tests.items import ITEM, ITEM_LAYOUT, get_logged_events, get_live_sizes, upsert
from tests.naive.world import NOW


def test_load_logs_counts_and_max_landing_key(data, open_lake):
    add_rows(
        data,
        "import_item",
        [make_target_row(id=1, size=0), make_target_row(id=2, size=0)],
        ITEM_LAYOUT,
    )
    tombstone = make_record(9, None, {"id": 2}, None)
    add_rows(
        data,
        "landing_item",
        [
            upsert(1, 1, 5),
            make_record(2, "d", {"id": 2}, {}),
            upsert(3, 3, 6),
            tombstone,
        ],
    )
    assert load_table(open_lake(), ITEM).status is Status.SUCCESS

    (event,) = get_logged_events(open_lake())
    assert (event.record_type, event.run_status, event.target_schema) == (
        "INFO",
        "SUCCESS",
        "IMPORT",
    )
    assert (
        event.insert_count,
        event.update_count,
        event.delete_count,
        event.record_processed,
    ) == (1, 1, 1, 3)
    assert event.last_landing_key == 9 and event.duration_seconds > 0
    assert (
        get_checkpoints(open_lake().run_log.read(), RECENT_TIMESTAMP)
        .first()
        .last_landing_key
        == 9
    )
    assert get_live_sizes(open_lake()) == {1: 5, 3: 6}


def test_incremental_load_reads_only_new_records(data, open_lake):
    # The superseded record has the highest landing key and must not be reprocessed on its own.
    add_rows(data, "landing_item", [upsert(1, 1, 5, at=100), upsert(2, 1, 4, at=50)])
    load_table(open_lake(), ITEM)
    add_rows(data, "landing_item", [upsert(3, 2, 7)])
    assert load_table(open_lake(), ITEM).records_read == 1
    assert get_live_sizes(open_lake()) == {1: 5, 2: 7}
    assert load_table(open_lake(), ITEM, LoadOptions(bypass_key=0)).records_read == 3


def test_heartbeat_renews_checkpoint_of_idle_table(data, open_lake):
    add_rows(data, "landing_item", [upsert(5, 1, 5)])
    add_rows(
        data,
        "run_events",
        [make_event(NOW - timedelta(hours=6), "item", last_landing_key=5)],
    )
    assert load_table(open_lake(), ITEM).status is Status.IDLE
    assert [
        (event.record_processed, event.last_landing_key)
        for event in get_logged_events(open_lake())
    ] == [(0, 5)]

    lake_after_expiry = open_lake(NOW + timedelta(hours=6, microseconds=1))
    assert Checkpoints(open_lake(NOW + timedelta(hours=6)), ["item"]).as_dict() == {
        "item": 5
    }
    assert Checkpoints(lake_after_expiry, ["item"]).as_dict() == {"item": 0}
    assert Checkpoints(lake_after_expiry, ["item"], lifetime=None).as_dict() == {
        "item": 5
    }


def test_long_running_load_writes_unexpired_checkpoint(data, open_lake):
    add_rows(data, "landing_item", [upsert(5, 1, 5)])
    lake = open_lake()
    clock_times = [NOW - timedelta(days=1)]
    lake.now = lambda: clock_times[-1]
    load_table(lake, ITEM, LoadOptions(before_commit=lambda _: clock_times.append(NOW)))
    assert Checkpoints(open_lake(), ["item"]).as_dict() == {"item": 5}


def test_stale_changes_are_dropped_in_incremental_loads_but_not_in_replay(
    data, open_lake
):
    options = LoadOptions(ignore_stale=True)
    for landing_key, source_time, expected_size in [
        (1, 50, 1),
        (2, 10, 1),
        (3, 20, 1),
        (4, 60, 4),
        (5, 60, 4),
    ]:
        add_rows(
            data, "landing_item", [upsert(landing_key, 1, landing_key, at=source_time)]
        )
        assert load_table(open_lake(), ITEM, options).last_landing_key == landing_key
        assert get_live_sizes(open_lake()) == {1: expected_size}
    load_table(open_lake(), ITEM, LoadOptions(ignore_stale=True, bypass_key=3))
    assert get_live_sizes(open_lake()) == {1: 5}


def test_late_arriving_record_below_checkpoint_makes_older_changes_stale(
    data, open_lake
):
    options = LoadOptions(ignore_stale=True)
    late_record = upsert(3, 1, 3, at=100, loaded=NOW)
    for rows in (
        [upsert(5, 1, 1, at=10)],
        [upsert(6, 2, 2)],
        [late_record, upsert(7, 1, 4, at=50)],
    ):
        add_rows(data, "landing_item", rows)
        load_table(open_lake(), ITEM, options).raise_if_failed()
    assert get_live_sizes(open_lake()) == {1: 1, 2: 2}
    assert (
        VersionedTable(open_lake().target("item").folder / "source_positions")
        .read()
        .count()
        == 2
    )


def test_idle_table_without_checkpoint_logs_no_events(open_lake):
    assert load_table(open_lake(), ITEM).status is Status.IDLE
    assert get_logged_events(open_lake()) == []


def test_failed_load_commits_no_changes_and_logs_no_checkpoint(data, open_lake):
    add_rows(data, "import_item", [make_target_row(id=1, size=0)], ITEM_LAYOUT)
    add_rows(data, "landing_item", [upsert(1, 1, 5)])

    def fail_validation(pending_commit):
        raise ValueError(
            f"size {pending_commit.snapshot.read().first().size} is too large"
        )

    result = load_table(open_lake(), ITEM, LoadOptions(before_commit=fail_validation))
    with pytest.raises(RuntimeError, match="too large"):
        result.raise_if_failed()
    (event,) = get_logged_events(open_lake())
    assert (event.record_type, event.run_status, event.error_text) == (
        "ERROR",
        "FAILED",
        "size 5 is too large",
    )
    assert event.last_landing_key is None
    assert get_live_sizes(open_lake()) == {1: 0}
    assert open_lake().target("item").superseded_folders()


def test_load_fails_instead_of_overwriting_concurrent_commit(data, open_lake):
    add_rows(data, "landing_item", [upsert(1, 1, 5)])

    def run_concurrent_load(_):
        add_rows(data, "landing_item", [upsert(2, 1, 6)])
        load_table(open_lake(), ITEM).raise_if_failed()

    assert isinstance(
        load_table(
            open_lake(), ITEM, LoadOptions(before_commit=run_concurrent_load)
        ).error,
        FileExistsError,
    )
    assert get_live_sizes(open_lake()) == {1: 6}


def test_corrupt_landing_log_fails_only_its_own_tables(data, open_lake):
    add_rows(data, "landing_item", [upsert(1, 1, 5)])
    # Simulate a corrupt Parquet file.
    (data / "landing_minor.parquet").write_text("not parquet")
    report = load_tables(open_lake(), ["first", "item", "item", "second"])
    assert [result.status for result in report] == [
        Status.FAILED,
        Status.SUCCESS,
        Status.FAILED,
    ]
    assert report.failed_tables == ["first", "second"]


def test_custom_landing_key_column_requires_configuration(data, open_lake, set_conf):
    schema = {
        name.replace("landing_key", "ITEM_SERIAL"): data_type
        for name, data_type in LANDING.items()
    }
    add_rows(data, "landing_item", [upsert(7, 1, 5) | {"ITEM_SERIAL": 7}], schema)
    assert "no landing key" in str(load_table(open_lake(), ITEM).error)
    set_conf(KEY_COLUMN_SETTING, "{table}_serial")
    assert load_table(open_lake(), ITEM).last_landing_key == 7


def test_syncs_and_loads_log_with_variant_columns_and_table_prefixed_key(
    spark, data, open_lake
):
    rows = [
        upsert(1, 1, 5),
        upsert(2, 2, None),
        make_record(3, "u", {"id": 3}, json.dumps('{"id":3,"size":7}')),
    ]
    create_local_df(spark, rows, LANDING_SCHEMA).selectExpr(
        "landing_key AS ITEM_LANDING_KEY",
        "parse_json(record_metadata) AS RECORD_METADATA",
        "parse_json(record_content) AS Record_Content",
        "dw_created_date AS DW_CREATED_DATE",
    ).write.parquet(str(data / "landing_item.parquet"))
    assert load_table(open_lake(), "item").last_landing_key == 3
    assert get_live_sizes(open_lake()) == {1: 5, 2: None}


def test_rejects_empty_table_list(open_lake):
    with pytest.raises(ValueError, match="no tables"):
        load_groups(open_lake(), "nonesuch")


def test_targets_and_checkpoints_are_isolated_per_schema(data, open_lake):
    add_rows(data, "landing_item", [upsert(1, 1, 5)])
    load_table(open_lake(), ITEM, LoadOptions(schema="TRIAL"))
    assert open_lake().target("item").snapshot is None
    assert load_table(open_lake(), ITEM).counts.insert_count == 1


def test_preexisting_target_is_copied_into_buckets_without_modifying_input(
    data, open_lake
):
    for key in (1, 2, 3):
        add_rows(
            data,
            "import_item",
            [make_target_row(id=key, size=0)],
            ITEM_LAYOUT,
            file=f"ü+ {key}%",
        )
    add_rows(data, "landing_item", [upsert(1, 2, 5), upsert(2, 4, 6)])
    input_paths = sorted(data.rglob("*"))
    load_table(open_lake(), ITEM).raise_if_failed()

    assert None not in open_lake().target("item").snapshot.folders.values()
    assert open_lake().target("item").read().count() == 4
    assert get_live_sizes(open_lake()) == {1: 0, 2: 5, 3: 0, 4: 6}
    assert sorted(data.rglob("*")) == input_paths


def test_single_key_batch_reads_and_rewrites_one_bucket_after_ten_loads(
    data, open_lake, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf(BUCKETS_SETTING, "6")
    for batch in range(10):
        add_rows(
            data,
            "landing_item",
            [
                upsert(100 * batch + key, 10 * batch + key, batch)
                for key in range(1, 31)
            ],
        )
        load_table(open_lake(), ITEM).raise_if_failed()
    old_folders = open_lake().target("item").snapshot.folders
    expected = get_live_sizes(open_lake()) | {7: 70}
    assert sorted(old_folders.values()) == list(range(6))

    # Temporarily corrupt the other buckets so that the load fails if it reads any of them.
    files = [file for folder in old_folders for file in Path(folder).glob("*.parquet")]
    backups = {
        file: file.read_bytes()
        for file in files
        if 7 not in pq.ParquetFile(file).read()["id"].to_pylist()
    }
    for file in backups:
        file.write_text("not parquet")
    add_rows(data, "landing_item", [upsert(1000, 7, 70)])
    assert load_table(open_lake(), ITEM).counts.update_count == 1
    for file, content in backups.items():
        file.write_bytes(content)
    assert (
        len(backups)
        == len(old_folders.keys() & open_lake().target("item").snapshot.folders.keys())
        == 5
    )
    assert get_live_sizes(open_lake()) == expected


def test_batch_with_no_output_rows_advances_checkpoint(data, open_lake):
    for record in (
        make_record(1, None, None, None),
        make_record(2, "d", {"id": 1}, {}),
    ):
        add_rows(data, "landing_item", [record])
        result = load_table(open_lake(), ITEM)
        assert (result.error, result.last_landing_key, get_live_sizes(open_lake())) == (
            None,
            record["landing_key"],
            {},
        )


def test_load_preserves_target_types_and_unmapped_columns(spark, data, open_lake):
    target_df = spark.sql(
        "SELECT 1 AS ID, 0 AS size, 'kept' AS extra, 'north' AS region, false AS is_deleted"
    )
    target_df.write.partitionBy("region").parquet(str(data / "import_item.parquet"))
    add_rows(data, "landing_item", [upsert(1, "1", 5)])
    load_table(
        open_lake(), TableSpec.of("item", ["id"], {"size": "STRING"})
    ).raise_if_failed()
    assert open_lake().target("item").read().select(
        "ID", "size", "extra", "region"
    ).collect() == [(1, 5, "kept", "north")]


def test_repair_applies_missed_records_in_source_order(data, open_lake):
    on_time_records = [
        upsert(3, 1, 30, loaded=OLD_TIMESTAMP),
        upsert(4, 3, 40, loaded=OLD_TIMESTAMP),
    ]
    add_rows(data, "landing_item", on_time_records)
    load_table(open_lake(RECENT_TIMESTAMP), ITEM)
    add_rows(
        data,
        "landing_item",
        [upsert(1, 1, 10, loaded=NOW), upsert(2, 2, 20, loaded=NOW)],
    )
    assert load_table(open_lake(), ITEM).status is Status.IDLE

    assert apply_missed(open_lake(), ITEM).records_read == 3
    assert get_live_sizes(open_lake()) == {1: 30, 2: 20, 3: 40}
    assert Checkpoints(open_lake(), ["item"]).as_dict() == {"item": 4}


def test_repair_applies_records_once_without_renewing_expired_checkpoint(
    data, open_lake
):
    add_rows(data, "landing_item", [upsert(3, 1, 30, loaded=OLD_TIMESTAMP)])
    load_table(open_lake(NOW - timedelta(hours=7)), ITEM)
    add_rows(data, "landing_item", [upsert(2, 2, 20)])
    assert apply_missed(open_lake(), ITEM).counts.insert_count == 1
    assert Checkpoints(open_lake(), ["item"]).as_dict() == {"item": 0}
    assert get_checkpoints(open_lake().run_log.read(), RECENT_TIMESTAMP).first()[
        2:
    ] == (0, None, 3)
    assert apply_missed(open_lake(), ITEM).status is Status.IDLE
    assert (
        get_live_sizes(open_lake()) == {1: 30, 2: 20}
        and len(get_logged_events(open_lake())) == 2
    )


def test_change_feed_includes_only_committed_loads_and_raises_on_gap(data, open_lake):
    def fail_commit(_):
        raise OSError("disk full")

    for landing_key, before_commit in [(1, None), (2, fail_commit), (3, None)]:
        add_rows(data, "landing_item", [upsert(landing_key, 1, landing_key)])
        load_table(
            open_lake(),
            ITEM,
            LoadOptions(change_feed=True, before_commit=before_commit),
        )
    changes_df = (
        open_lake()
        .target("item")
        .changes_since(0)
        .select("commit_number", "change_type", "size")
    )
    assert sorted(changes_df.collect()) == [
        (1, "INSERT", 1),
        (2, "BEFORE", 1),
        (2, "UPDATE", 3),
    ]
    assert open_lake().target("item").changes_since(2).isEmpty()

    load_table(open_lake(), ITEM, LoadOptions(bypass_key=0))
    with pytest.raises(LookupError, match="commit 3"):
        open_lake().target("item").changes_since(2)


def test_backfill_adds_typed_columns_and_preserves_existing_data(data, open_lake):
    payload = {"size": 5, "tax.rate": 0.5, "code": "a", "Code": "b"}
    add_rows(
        data, "landing_item", [make_record(1, "c", {"id": 1}, payload), upsert(2, 2, 6)]
    )
    load_table(open_lake(), ITEM)
    before_df = open_lake().target("item").read()

    backfill_columns(open_lake(), ITEM)
    after_df = open_lake().target("item").read().orderBy("id")
    assert (
        after_df.select(*before_df.columns).collect()
        == before_df.orderBy("id").collect()
    )
    assert after_df.select("`tax.rate`", "Code", "code_").collect() == [
        (0.5, "b", "a"),
        (None, None, None),
    ]
    assert load_table(open_lake(), ITEM).status is Status.IDLE


def test_live_totals_stay_in_sync_even_when_a_load_bypasses_them(data, open_lake):
    def load_and_get_totals():
        totals_df = LiveTotals(open_lake(), ITEM, group="size", measure="id").load()
        return {
            row.group_value: (row.rows_before, row.rows_after, row.total_after)
            for row in totals_df.collect()
        }

    add_rows(data, "landing_item", [upsert(1, 1, 5), upsert(2, 2, 5)])
    assert load_and_get_totals() == {5: (0, 2, 3)}
    add_rows(data, "landing_item", [upsert(3, 2, None)])
    assert load_and_get_totals() == {5: (2, 1, 1), None: (0, 1, 2)}
    add_rows(data, "landing_item", [make_record(4, "d", {"id": 1}, {})])
    load_table(open_lake(), ITEM)
    assert load_and_get_totals() == {None: (1, 1, 2)}


def test_run_log_compaction_does_not_drop_or_duplicate_events(
    data, open_lake, tmp_path
):
    for landing_key, age_hours in [(1, 3), (2, 2), (3, 0)]:
        add_rows(data, "landing_item", [upsert(landing_key, 1, 5)])
        load_table(open_lake(), ITEM)
        mtime = time.time() - age_hours * 3600
        os.utime(max(tmp_path.glob("state/run_events/**/entry-*")), (mtime, mtime))
        open_lake().run_log.pack(settled=timedelta(hours=max(age_hours - 0.5, 1)))
    assert sorted(
        event.last_landing_key for event in get_logged_events(open_lake())
    ) == [1, 2, 3]

    # A compacted event is no longer read from its original file.
    min(tmp_path.glob("state/run_events/**/entry-*")).unlink()
    assert sorted(
        event.last_landing_key for event in get_logged_events(open_lake())
    ) == [1, 2, 3]


def test_load_supports_arbitrary_field_names_as_columns(data, open_lake):
    names = [
        "",
        " ",
        "*",
        "_metadata",
        "a,b;(c)=",
        "a`b",
        "before",
        "Bucket",
        "key_0",
        "old_0",
        "straße",
        "x\ny",
    ]
    for landing_key in (1, 2):
        add_rows(
            data,
            "landing_item",
            [
                make_record(
                    landing_key, "u", {"a.${b}": 1}, dict.fromkeys(names, landing_key)
                )
            ],
        )
        load_table(open_lake(), "item").raise_if_failed()
    (row,) = open_lake().target("item").read().collect()
    assert [row[name] for name in names] == [2] * len(names)

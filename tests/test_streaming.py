"""Tests for streaming jobs with incremental, out-of-order input and restarts between batches."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from changeloom import LoadOptions, load_table
from changeloom.jobs.checkpoints import Checkpoints
from changeloom.plans import streams
from changeloom.sources.stored import VersionedTable
from changeloom.streaming.apply import TableStream
from changeloom.streaming.service import MultiTableStream
from changeloom.streaming.views import RunHealthView
from tests.builders import LAYOUTS, RECENT_TIMESTAMP, add_rows, make_event, make_record
from tests.comparing import check_plan
from tests.items import ITEM, get_logged_events, get_live_sizes, upsert
from tests.naive.world import NOW, World


@pytest.mark.usefixtures("lasting_state")
@pytest.mark.parametrize(
    "plan",
    [
        streams.stream_current_state,
        streams.stream_deduplicate,
        streams.stream_schema_drift,
        streams.stream_change_rates,
        streams.stream_route_tables,
        streams.stream_run_health,
    ],
)
def test_results_are_independent_of_arrival_order_and_restarts(
    spark, messy, data, plan
):
    tables = {name: messy.read(name) for name in LAYOUTS}
    for name in ("ddl_control", "table_groups"):
        add_rows(data, name, tables.pop(name))
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    for offset in range(2):
        for name, rows in tables.items():
            add_rows(data, name, rows[offset::2])
        check_plan(spark, plan, World(data))


def drain(lake, options=LoadOptions()):
    job = TableStream(lake, ITEM, options)
    job.drain(job.landing_stream(["item"]))


def test_stream_resumes_from_batch_checkpoint_and_keeps_late_records(data, open_lake):
    add_rows(data, "landing_item", [upsert(1, 1, 1)])
    load_table(open_lake(), ITEM)
    for landing_key in (9, 5):
        add_rows(data, "landing_item", [upsert(landing_key, landing_key, 0)])
        drain(open_lake())
    assert get_live_sizes(open_lake()) == {1: 1, 5: 0, 9: 0}
    assert sorted(
        (e.last_landing_key, e.record_processed) for e in get_logged_events(open_lake())
    ) == [(1, 1), (9, 1), (9, 1)]


def test_empty_first_batch_logs_inherited_checkpoint(data, open_lake):
    add_rows(data, "landing_item", [upsert(7, 1, 1)])
    add_rows(
        data, "run_events", [make_event(RECENT_TIMESTAMP, "item", last_landing_key=7)]
    )
    drain(open_lake())
    assert [
        (event.last_landing_key, event.record_processed)
        for event in get_logged_events(open_lake())
    ] == [(7, 0)]


def test_failed_batch_is_retried_and_duplicate_batch_is_skipped(data, open_lake):
    def crash(_):
        raise OSError("disk full")

    add_rows(data, "landing_item", [upsert(1, 1, 5)])
    with pytest.raises(StreamingQueryException, match="disk full"):
        drain(open_lake(), LoadOptions(before_commit=crash))
    assert open_lake().target("item").snapshot is None

    drain(open_lake())
    TableStream(open_lake(), ITEM).apply(open_lake().landing.read(["item"]), batch_id=0)
    assert get_live_sizes(open_lake()) == {1: 5}
    # The restarted query retries the failed batch, then its own trigger logs a heartbeat.
    runs = sorted(
        (event.run_status, event.record_processed)
        for event in get_logged_events(open_lake())
    )
    assert runs == [("FAILED", 1), ("SUCCESS", 0), ("SUCCESS", 1)]


def run_loader_service(lake, options=LoadOptions(), tables=("item", "other")):
    job = MultiTableStream(lake, tables, options)
    job.drain(job.landing_stream(tables))
    return job


def test_failed_table_records_are_parked_then_retried_and_cleared_without_new_input(
    data, open_lake
):
    open_lake().control.save(ITEM, open_lake().now())
    add_rows(
        data,
        "landing_minor",
        [upsert(1, 1, "many", table="item"), upsert(2, 1, 5, table="other")],
    )
    job = run_loader_service(open_lake(), LoadOptions(strict_types=True))
    job.apply(open_lake().landing.read(), batch_id=0)
    assert job.waiting() == {"item": 1} and get_live_sizes(open_lake(), "other") == {
        1: 5
    }
    add_rows(data, "landing_minor", [upsert(3, 2, 6, table="item")])
    assert run_loader_service(
        open_lake(), LoadOptions(strict_types=True)
    ).waiting() == {"item": 2}
    assert run_loader_service(open_lake(), tables=["other"]).waiting() == {"item": 2}

    assert run_loader_service(open_lake()).waiting() == {}
    assert get_live_sizes(open_lake()) == {1: None, 2: 6}
    assert VersionedTable(job.folder / "progress/parked/item").read().isEmpty()
    assert (
        sum(
            event.record_processed or 0
            for event in get_logged_events(open_lake())
            if event.table_name == "other"
        )
        == 1
    )


def test_idle_table_keeps_checkpoint_and_gains_columns_from_daily_sync(data, open_lake):
    add_rows(data, "landing_minor", [upsert(1, 1, 5, table="item")])
    for hours in (-8, -4, -1):
        run_loader_service(open_lake(NOW + timedelta(hours=hours)))
    assert Checkpoints(open_lake(), ["item", "other"]).as_dict() == {
        "item": 1,
        "other": 0,
    }

    add_rows(
        data,
        "landing_minor",
        [make_record(2, "u", {"id": 1}, {"id": 1, "colour": "red"}, table="item")],
    )
    run_loader_service(open_lake())
    assert open_lake().target("item").read().first().colour == "red"


@pytest.mark.parametrize(
    ("plan", "job", "batches"),
    [
        (streams.stream_apply, TableStream, 6),
        (streams.stream_sync_then_apply, TableStream, 3),
        (streams.stream_apply_all_tables, MultiTableStream, 2),
        (streams.stream_loader_service, MultiTableStream, 4),
    ],
)
def test_replay_with_crash_after_every_batch_matches_uninterrupted_run(
    spark, messy, data, lasting_state, monkeypatch, plan, job, batches
):
    for name in LAYOUTS:
        add_rows(data, name, messy.read(name))
    early, late = (
        (10**15 - n, NOW - timedelta(minutes=minutes))
        for n, minutes in enumerate((55, 5))
    )
    rows = [
        make_record(key, "c", {"subscription_id": key}, {}, loaded=loaded_at)
        for key, loaded_at in (early, late)
    ]
    add_rows(data, "landing_subscription", rows)
    crashed_batch_ids = set()

    def apply_then_crash(self, records, batch_id, original_apply=job.apply):
        original_apply(self, records, batch_id)
        if batch_id not in crashed_batch_ids:
            crashed_batch_ids.add(batch_id)
            raise OSError("power cut")

    monkeypatch.setattr(job, "apply", apply_then_crash)
    for _ in range(batches):
        with pytest.raises(StreamingQueryException, match="power cut"):
            plan(spark, str(data))
    check_plan(spark, plan, World(data))
    event_files = sorted(lasting_state.glob("run_events/**/*.json"))
    check_plan(spark, plan, World(data))
    assert sorted(lasting_state.glob("run_events/**/*.json")) == event_files


def test_crash_between_commit_and_outcome_write_reports_load_once(data, open_lake):
    def crash(*_):
        raise OSError("power cut")

    add_rows(data, "landing_minor", [upsert(1, 1, 5, table="item")])
    job = MultiTableStream(open_lake(), ["item", "other"], measure=crash)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.drain(job.landing_stream(["item", "other"]))
    outcome = run_loader_service(open_lake()).outcomes()[0]
    assert (outcome["status"], outcome["insert_count"], outcome["update_count"]) == (
        "SUCCESS",
        1,
        0,
    )


def test_run_health_view_reflects_logged_events(data, open_lake):
    add_rows(data, "landing_item", [upsert(1, 1, "many")])
    health_rows = []
    for options in (LoadOptions(strict_types=True), LoadOptions()):
        load_table(open_lake(), ITEM, options)
        view = RunHealthView(open_lake())
        view.drain(open_lake().run_log.stream())
        health_rows += view.read().select("open_failures", "health").collect()
    assert health_rows == [(1, "EXPIRED"), (0, "OK")]
    assert (
        RunHealthView(open_lake(NOW + timedelta(hours=7))).read().first().health
        == "EXPIRED"
    )

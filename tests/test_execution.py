"""Tests for the physical plan and scratch storage properties that affect job scalability."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from changeloom.jobs.checkpoints import Checkpoints
from changeloom.operators.merge import reduce_batch
from changeloom.plans import (
    capacity,
    feeds,
    histories,
    loads,
    monitoring,
    quality,
    schemas,
    upkeep,
)
from changeloom.plans.business import SUBSCRIPTION, open_lakehouse
from changeloom.sources.files import Folder, Journal
from changeloom.sources.scratch import (
    scratch_scope,
    get_checkpoint_folder,
    materialize,
    staged,
)
from tests.comparing import check_plan


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_reduce_batch_pushes_down_filter_parses_once_and_preaggregates_before_single_shuffle(
    spark, messy, explain
):
    pending_df = Checkpoints(
        open_lakehouse(spark, messy.folder), ["subscription"]
    ).pending()
    plan = explain(reduce_batch(pending_df, SUBSCRIPTION, {"notes"}).rows)
    assert f"GreaterThan(landing_key,{messy.checkpoint('subscription')})" in plan
    assert plan.count("parseJson") == 2
    assert (
        plan.count(") Exchange") == 1
        and "partial_max_by" in plan
        and "Window" not in plan
    )


def test_schema_discovery_prunes_columns_and_pushes_down_date_filter(
    spark, messy, explain
):
    assert "record_content" not in explain(schemas.discover_keys(spark, messy.folder))
    diff_plan = explain(schemas.schema_diff(spark, messy.folder))
    assert (
        "record_metadata" not in diff_plan
        and "GreaterThanOrEqual(dw_created_date" in diff_plan
    )


@pytest.mark.parametrize(
    "plan",
    [
        capacity.hot_keys,
        feeds.compact_changes,
        histories.daily_live_rows,
        histories.point_in_time_join,
        monitoring.apply_latency,
        monitoring.missed_by_checkpoint,
        monitoring.run_landing_audit,
        quality.out_of_order_changes,
        schemas.cast_failures,
    ],
)
def test_plan_avoids_nested_loop_joins_python_udfs_and_single_partition(
    spark, messy, explain, plan
):
    physical_plan = explain(plan(spark, messy.folder))
    for node in ("CartesianProduct", "NestedLoopJoin", "Python", "SinglePartition"):
        assert node not in physical_plan


def test_staged_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert (
            staged_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and staged_df.count() == 3
        )
    assert not staged_file.exists()


def test_scratch_scope_removes_only_its_own_tables_even_on_error(spark):
    def create_staged_file():
        return Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))

    with scratch_scope():
        outer_file_before = create_staged_file()
        with pytest.raises(InterruptedError), scratch_scope():
            inner_file = create_staged_file()
            raise InterruptedError
        outer_file_after = create_staged_file()
        assert (
            outer_file_before.exists()
            and outer_file_after.exists()
            and not inner_file.exists()
        )
    assert (
        create_staged_file().exists()
        and not outer_file_before.exists()
        and not outer_file_after.exists()
    )


@pytest.mark.parametrize(
    "plan",
    [
        histories.change_history,
        loads.apply_ignoring_stale_changes,
        loads.repair_missed_records,
        upkeep.maintain_joined_view,
        upkeep.purge_deleted_rows,
    ],
)
def test_job_cleans_up_scratch_tables_after_writing_output(spark, messy, plan):
    checkpoint_dir = Path(get_checkpoint_folder(spark).path)
    tables_before = set(checkpoint_dir.glob("stage-*"))
    check_plan(spark, plan, messy)
    assert set(checkpoint_dir.glob("stage-*")) == tables_before


def test_journal_finds_latest_entry_without_listing_when_hint_is_stale(
    spark, tmp_path, monkeypatch
):
    folder = Folder(spark, str(tmp_path))
    for version in range(5):
        Journal(folder).append(version, {"step": version})
    (tmp_path / "_latest.json").write_text("")
    assert Journal(folder).latest() == (5, {"step": 4})
    folder.write_json("_latest.json", 3)
    monkeypatch.delattr(Folder, "_glob")
    assert Journal(folder).latest() == (5, {"step": 4})


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))

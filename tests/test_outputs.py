"""Test the output tables that plans write to the state directory."""

import pyarrow.parquet as pq
import pytest

from changeloom.plans import capacity, feeds, histories, streams
from changeloom.sources.inputs import BATCH_BYTES_SETTING
from tests.builders import LANDING, add_rows, make_record
from tests.comparing import assert_same_rows, check_plan


def test_quarantine_is_partitioned_by_table_and_reason(spark, messy, lasting_state):
    feeds.quarantine_rejects(spark, messy.folder)
    partition_dirs = lasting_state.glob(
        "outputs/quarantine-*/table_name=member/reason=*"
    )
    assert {path.name for path in partition_dirs} == {
        "reason=BAD_PAYLOAD",
        "reason=NULL_KEY",
    }


def test_log_compaction_writes_valid_landing_table_and_is_idempotent(
    spark, messy, lasting_state, data
):
    compacted_rows = feeds.compact_landing_log(spark, messy.folder).collect()
    (output_dir,) = lasting_state.glob("outputs/landing_subscription-*")
    assert spark.read.parquet(str(output_dir)).columns == list(LANDING)
    (data / "landing_subscription.parquet").symlink_to(output_dir)
    add_rows(data, "run_events", messy.read("run_events"))
    assert 0 < len(compacted_rows) < len(messy.logs["subscription"])
    assert_same_rows(
        feeds.compact_landing_log(spark, str(data)).collect(), compacted_rows
    )
    add_rows(
        data,
        "landing_subscription",
        [make_record(10**15, "u", {"subscription_id": 1}, {})],
    )
    assert (
        feeds.compact_landing_log(spark, str(data)).count() == len(compacted_rows) + 1
    )


@pytest.mark.parametrize(
    ("plan", "output", "column"),
    [
        (histories.change_history, "subscription_history", "valid_to"),
        (capacity.run_duration_model, "duration_lines", "slope"),
        (capacity.change_volume_forecast, "volume_model", "weekday_records"),
    ],
)
def test_histories_and_models_are_persisted(
    spark, messy, lasting_state, plan, output, column
):
    plan(spark, messy.folder)
    (output_dir,) = lasting_state.glob(f"outputs/{output}-*")
    assert len(pq.read_table(output_dir)[column]) > 0


def test_routing_partitions_by_table_with_shared_partition_for_unconfigured_tables(
    spark, messy, lasting_state
):
    streams.stream_route_tables(spark, messy.folder)
    output_dir = lasting_state / "streams/route_tables/records"
    assert list(
        output_dir.glob(
            "destination=LANDING/source=device/load_date=2025-03-14/*.parquet"
        )
    )
    assert [path.name for path in output_dir.glob("destination=UNCONFIGURED/*")] == [
        "source=holding"
    ]


def test_backlog_is_processed_in_bounded_micro_batches(
    spark, messy, lasting_state, set_conf
):
    set_conf(BATCH_BYTES_SETTING, "1")
    check_plan(spark, streams.stream_current_state, messy)
    assert len(list(lasting_state.glob("streams/*/progress/commits/[0-9]"))) == 3

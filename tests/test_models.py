"""Test the models on synthetic logs with known ground truth."""

import random
from datetime import datetime, timedelta

import pytest

from changeloom.models.failure_causes import NO_TEXT
from changeloom.operators.profiling import estimate_field_frequencies
from changeloom.plans import capacity
from tests.builders import add_rows, make_event, millis, make_record
from tests.naive.world import NOW

HOURS = [datetime(2025, 3, 1) + timedelta(hours=offset) for offset in range(336)]

MASS_DELETE, NULL_SURGE, GARBAGE, LAGGING, BURST = (
    datetime(2025, 3, day, 12) for day in range(3, 8)
)
OUTAGE = [datetime(2025, 3, 11, hour) for hour in range(9, 15)]


def make_office_hours_log(hours):
    """Generate records with higher daytime and weekday volume, injecting one anomaly of each type."""
    rng, rows = random.Random(0), []
    for hour in hours:
        rate = (40 if 8 <= hour.hour < 18 else 8) * (0.6 if hour.weekday() >= 5 else 1)
        count = (
            0
            if hour in OUTAGE
            else 600 if hour == BURST else rng.binomialvariate(1000, rate / 1000)
        )
        for _ in range(count):
            source_time = hour + timedelta(minutes=rng.randrange(50))
            op = "d" if hour == MASS_DELETE or rng.random() < 0.05 else "u"
            payload = {
                name: None if hour == NULL_SURGE or rng.random() < 0.1 else 1
                for name in "abc"
            }
            load_time = source_time + timedelta(
                seconds=rng.randrange(1, 9), days=hour == LAGGING
            )
            rows.append(
                make_record(
                    len(rows),
                    op,
                    None,
                    "{cut" if hour == GARBAGE else payload,
                    at=millis(source_time),
                    loaded=load_time,
                )
            )
    return rows


def test_flags_exactly_the_injected_anomalies(spark, data):
    add_rows(data, "landing_item", make_office_hours_log(HOURS))
    anomalies = (
        capacity.change_pattern_anomalies(spark, str(data))
        .select("hour_start", "finding", "hours")
        .collect()
    )
    assert set(anomalies) == {
        (MASS_DELETE, "MASS_DELETE", 1),
        (NULL_SURGE, "NULL_SURGE", 1),
        (GARBAGE, "UNREADABLE_RECORDS", 1),
        (LAGGING, "HIGH_LAG", 1),
        (BURST, "VOLUME_SPIKE", 1),
        (OUTAGE[0], "SILENT_FEED", len(OUTAGE)),
    }


def test_multi_month_outage_is_reported_as_one_untruncated_anomaly(spark, data):
    hours = [hour - timedelta(days=100) for hour in HOURS[:60]]
    add_rows(data, "landing_item", make_office_hours_log(hours))
    (outage,) = capacity.change_pattern_anomalies(spark, str(data)).collect()
    assert (outage.finding, outage.hour_start) == (
        "SILENT_FEED",
        hours[-1] + timedelta(hours=1),
    )
    assert outage.hour_start + timedelta(hours=outage.hours) == NOW


def test_forecast_outperforms_hourly_mean_without_holdout_leakage(spark, tmp_path):
    def run_forecast(hours):
        add_rows(
            tmp_path / str(len(hours)), "landing_item", make_office_hours_log(hours)
        )
        return sorted(
            capacity.change_volume_forecast(
                spark, str(tmp_path / str(len(hours)))
            ).collect()
        )

    rows = run_forecast(HOURS)
    forecast_error, baseline_error = (
        sum(abs(row[name] - row.actual_records) for row in rows)
        for name in ("forecast_records", "baseline_records")
    )
    assert forecast_error < 0.8 * baseline_error
    assert [row.forecast_records for row in run_forecast(HOURS[:288])] == [
        row.forecast_records for row in rows
    ]


def test_clusters_error_messages_by_cause(spark, data):
    # Synthetic error messages.
    errors = [("item", None), ("item", "access denied"), ("item", "quota exceeded")]
    errors.append(("item", "item is locked by session beef"))
    for i, word in enumerate(["alpha", "beta", "gamma", "delta", "omega"]):
        table = ["item", "order"][i % 2]
        errors += [
            (table, f"{table} is locked by session {i}"),
            (
                "item",
                f"cannot read 'a {word}' as a number in column {word.upper()} of {word}",
            ),
            ("order", "worker crashed" + f"\n  in {word}.run:{i}" * (i + 1)),
        ]
    rows = [
        make_event(NOW - timedelta(minutes=n), table, "FAILED", error=error)
        for n, (table, error) in enumerate(errors)
    ]
    add_rows(data, "run_events", rows + rows[:5])
    clusters = capacity.failure_message_clusters(spark, str(data)).collect()
    assert {
        cluster.template: (cluster.failures, cluster.affected_tables)
        for cluster in clusters
    } == {
        "<*> is locked by session <*>": (6, "item, order"),
        "cannot read <*> as a number in column <*> of <*>": (5, "item"),
        "worker crashed in <*>": (5, "order"),
        "access denied": (1, "item"),
        "quota exceeded": (1, "item"),
        NO_TEXT: (1, "item"),
    }


def test_field_frequency_estimate_resamples_tombstone_heavy_log(spark):
    records_df = spark.range(120_000).selectExpr(
        "IF(id < 60000, 'dense', 'sparse') AS table_name",
        "id AS landing_key",
        """CASE WHEN id >= 60000 AND id % 600 > 0 THEN NULL
            WHEN id % 60000 < 15000 THEN '{"id":1,"early":1}' ELSE '{"id":1}' END AS record_content""",
    )
    frequencies = {
        row[:2]: row.approx_share
        for row in estimate_field_frequencies(records_df).collect()
    }
    assert frequencies == {
        ("dense", "id"): 1,
        ("dense", "early"): pytest.approx(0.25, abs=0.03),
        ("sparse", "id"): 1,
        ("sparse", "early"): 0.25,
    }
    assert frequencies == {
        row[:2]: row.approx_share
        for row in estimate_field_frequencies(records_df.repartition(3)).collect()
    }

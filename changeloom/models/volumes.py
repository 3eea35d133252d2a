"""Forecast each table's hourly change volume.

The expected volume is a daily level (one for weekdays, one for weekends)
multiplied by the hour's share of the day. Both are robust to one-off spikes such
as a snapshot: the level is a median, and each hour's share excludes its peak day.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from changeloom.functions.sql import literal
from changeloom.functions.times import period_start
from changeloom.operators.grouping import aggregate_by
from changeloom.operators.traffic import get_timestamped_records

IS_WEEKEND = "weekday(hour_start) >= 5"

# A table is considered stopped if its daily level is at least this high but it had no records on the last day.
STOPPED_LEVEL = 10


def hourly_volumes(records: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count records per table and hour of source time in ``[start, end)``, including empty hours."""
    in_range = get_timestamped_records(records).where(
        f"source_time >= {literal(start)} AND source_time < {literal(end)}"
    )
    active_hours = aggregate_by(
        in_range,
        ["table_name", f"{period_start('source_ts_ms', 60)} AS hour_start"],
        records="count(*)",
    )
    # The collected map is bounded: at most one entry per hour in the range.
    series = aggregate_by(
        active_hours,
        ["table_name"],
        hours="map_from_entries(collect_list(struct(hour_start, records)))",
    )
    hour_sequence = f"sequence({literal(start)}, {literal(end - timedelta(hours=1))}, INTERVAL 1 HOUR)"
    return series.selectExpr("*", f"explode({hour_sequence}) AS hour_start").selectExpr(
        "table_name", "hour_start", "coalesce(hours[hour_start], 0) AS records"
    )


def fit(volumes: DataFrame) -> DataFrame:
    """Fit the mean and the expected weekday and weekend volumes per hour of day, for each table with records."""
    daily_volumes = aggregate_by(
        volumes,
        ["table_name", "CAST(hour_start AS DATE) AS day", f"{IS_WEEKEND} AS weekend"],
        records="sum(records)",
    )
    levels = aggregate_by(
        daily_volumes,
        ["table_name"],
        weekday_level="coalesce(median(IF(weekend, NULL, records)), median(records))",
        weekend_level="coalesce(median(IF(weekend, records, NULL)), median(records))",
        last_day="max_by(struct(records, weekend), day)",
        total="sum(records)",
    )
    hourly_profile = aggregate_by(
        volumes,
        ["table_name", "hour(hour_start) AS hour_of_day"],
        mean_records="avg(records)",
        weight="sum(records) - max(records) + 1",
    )
    # Smooth over adjacent hours, capped at one Poisson standard deviation to preserve peaks from scheduled jobs.
    kernel = "array(struct(-1, 0.25D), struct(0, 0.5D), struct(1, 0.25D))"
    raw_weight = "max(IF(shift = 0, weight, NULL))"
    moving_avg = "sum(weight * factor)"
    smoothed = aggregate_by(
        hourly_profile.selectExpr("*", f"inline({kernel}) AS (shift, factor)"),
        ["table_name", "pmod(hour_of_day + shift, 24) AS hour_of_day"],
        mean_records="max(IF(shift = 0, mean_records, NULL))",
        weight=f"least(greatest({moving_avg}, {raw_weight} - sqrt({raw_weight})), {raw_weight} + sqrt({raw_weight}))",
    ).selectExpr("*", "weight / sum(weight) OVER (PARTITION BY table_name) AS share")
    is_stopped = f"last_day.records = 0 AND IF(last_day.weekend, weekend_level, weekday_level) >= {STOPPED_LEVEL}"
    return smoothed.join(levels.where("total > 0"), "table_name").selectExpr(
        "table_name",
        "hour_of_day",
        "mean_records",
        f"IF({is_stopped}, 0, weekday_level * share) AS weekday_records",
        f"IF({is_stopped}, 0, weekend_level * share) AS weekend_records",
    )


def forecast(hours: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``baseline_records`` (the hour-of-day mean) and ``forecast_records`` to each (table, hour) row.

    The forecast is the median of a Poisson distribution with the expected volume
    as its mean, because the median minimizes absolute error.
    """
    expected_volume = f"IF({IS_WEEKEND}, weekend_records, weekday_records)"
    with_hour_of_day = hours.selectExpr("*", "hour(hour_start) AS hour_of_day")
    return with_hour_of_day.join(model, ["table_name", "hour_of_day"]).selectExpr(
        *hours.columns,
        "mean_records AS baseline_records",
        f"CAST(floor({expected_volume} + 1 / 3) AS DOUBLE) AS forecast_records",
    )

"""Fit an hourly baseline per table and flag anomalies that suggest a mass delete or a broken feed.

Each signal is converted to a residual with a standard deviation of about 1 under
random noise, so a low-volume hour needs a much higher delete ratio to be flagged
than a high-volume one. The residual is then divided by the table's own robust
standard deviation, if that exceeds 1. Every step after the first aggregation
operates on one row per table and hour.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from changeloom.functions.documents import evaluate_once, get_object_fields
from changeloom.functions.sql import literal
from changeloom.functions.times import period_start, to_millis
from changeloom.operators.decode import IS_DELETE, IS_TOMBSTONE, IS_UPSERT, decode
from changeloom.operators.grouping import aggregate_by
from changeloom.operators.traffic import LAG_MS, PERCENTILE_ACCURACY

SCORE_THRESHOLD = 5.0

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826

# Maps each ratio-based finding to its hourly (numerator, denominator) count columns.
_RATIO_SIGNALS = {
    "MASS_DELETE": ("deletes", "records"),
    "UNREADABLE_RECORDS": ("unreadable", "records"),
    "NULL_SURGE": ("null_rows", "upserts"),
}


def hourly_features(records: DataFrame, until: datetime) -> DataFrame:
    """Compute volume, operation mix, nulls and median lag per table and hour, including empty hours before ``until``.

    Records are bucketed by source time, falling back to load time.
    """
    load_ms = to_millis("dw_created_date")
    event_time_ms = f"coalesce(source_ts_ms, {load_ms})"
    decoded = evaluate_once(
        decode(records.where(f"NOT {IS_TOMBSTONE}")),
        cells=f"IF({IS_UPSERT}, map_values({get_object_fields('payload')}), NULL)",
    )
    active_hours = aggregate_by(
        decoded,
        ["table_name", f"{period_start(event_time_ms, 60)} AS hour_start"],
        records="count(*)",
        deletes=f"count_if({IS_DELETE})",
        unreadable="count_if(payload IS NULL OR operation IS NULL)",
        upserts="count_if(array_size(cells) > 0)",
        null_rows="sum(try_divide(array_size(filter(cells, cell -> is_variant_null(cell))), array_size(cells)))",
        log_lag=f"log1p(abs(percentile_approx({LAG_MS}, 0.5, {PERCENTILE_ACCURACY})) / 1000)",
        first_load=f"min({period_start(load_ms, 60)})",
    )
    return _fill_empty_hours(active_hours, until)


def _fill_empty_hours(active_hours: DataFrame, until: datetime) -> DataFrame:
    """Fill the gap after each active hour with zero counts. Only hours since a table's first load are ``watched``."""
    table_partition = "PARTITION BY table_name"
    spans = active_hours.selectExpr(
        "*",
        f"hour_start >= min(first_load) OVER ({table_partition}) AS watched",
        f"lead(hour_start) OVER ({table_partition} ORDER BY hour_start) AS next_busy",
    )
    last_hour = (
        f"greatest(hour_start, least(next_busy, {literal(until)}) - INTERVAL 1 HOUR)"
    )
    hour_sequence = (
        f"sequence(hour_start, IF(watched, {last_hour}, hour_start), INTERVAL 1 HOUR)"
    )
    count_columns = ("records", "deletes", "unreadable", "upserts", "null_rows")
    return spans.selectExpr(
        "*", f"posexplode({hour_sequence}) AS (silent_hours, moment)"
    ).selectExpr(
        "table_name",
        "moment AS hour_start",
        "watched",
        "silent_hours",
        f"silent_hours > 0 AND (next_busy < {literal(until)}) IS NOT TRUE AS unended",
        *(f"IF(silent_hours = 0, {name}, 0) AS {name}" for name in count_columns),
        "IF(silent_hours = 0, log_lag, NULL) AS log_lag",
    )


def learn(features: DataFrame) -> DataFrame:
    """Compute the baseline volume per table and hour of day, plus each table's baseline ratios and lag.

    Ongoing outages are excluded so that a feed that stays down does not pull its own baseline to zero.
    """
    volume_baselines = aggregate_by(
        features,
        ["table_name", "hour(hour_start) AS hour_of_day"],
        usual_records="median(records) FILTER (WHERE watched AND NOT unended)",
    )
    table_baselines = aggregate_by(
        features,
        ["table_name"],
        usual_log_lag="median(log_lag)",
        **{
            f"usual_{numerator}": f"try_divide(sum({numerator}), sum({denominator}))"
            for numerator, denominator in _RATIO_SIGNALS.values()
        },
    )
    return volume_baselines.join(table_baselines, "table_name")


def flag_anomalies(
    features: DataFrame, baselines: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Return one row per table, hour and ``finding`` whose ``score`` is at or above the threshold.

    An outage yields a single row with its duration in ``hours``; other findings span one hour.
    ``observed`` and ``usual`` are ratios, records per hour, or seconds for HIGH_LAG.
    """
    hourly_stats = features.selectExpr("*", "hour(hour_start) AS hour_of_day").join(
        baselines, ["table_name", "hour_of_day"]
    )
    outage_partition = "PARTITION BY table_name, hour_start - silent_hours * INTERVAL 1 HOUR, silent_hours > 0"
    hourly_stats = hourly_stats.selectExpr(
        "*",
        f"count(*) OVER ({outage_partition}) AS hours",
        f"sum(IF(silent_hours > 0, usual_records, NULL)) OVER ({outage_partition}) AS missed",
    ).where("silent_hours <= 1")

    volume_residual = (
        "IF(watched, 2 * (sqrt(records + 0.375) - sqrt(usual_records + 0.375)), NULL)"
    )
    lag_residual = "(log_lag - usual_log_lag) * least(sqrt(records), 4) / 4"
    volume_finding = "IF(records > usual_records, 'VOLUME_SPIKE', 'VOLUME_DROP')"
    signals = [
        _build_signal(
            volume_finding,
            "records",
            "usual_records",
            f"IF(records > 0, abs({volume_residual}), NULL)",
        ),
        _build_signal("'SILENT_FEED'", "records", "missed / hours", "sqrt(2 * missed)"),
        _build_signal(
            "'HIGH_LAG'", "expm1(log_lag)", "expm1(usual_log_lag)", lag_residual
        ),
        *(
            _build_ratio_signal(finding, *count_columns)
            for finding, count_columns in _RATIO_SIGNALS.items()
        ),
    ]
    residuals = hourly_stats.selectExpr(
        "table_name",
        "hour_start",
        "records",
        "hours",
        f"inline(array({', '.join(signals)}))",
    )
    # SILENT_FEED residuals are not rescaled, or a long outage would inflate the spread and mask itself.
    spreads = aggregate_by(
        residuals,
        ["table_name", "finding"],
        spread=f"greatest({_MAD_TO_SIGMA} * median(IF(finding = 'SILENT_FEED', NULL, abs(residual))), 1)",
    )
    scored = residuals.join(spreads, ["table_name", "finding"]).selectExpr(
        "table_name",
        "hour_start",
        "finding",
        "hours",
        "records",
        "round(observed, 4) AS observed",
        "round(usual, 4) AS usual",
        "round(residual / spread, 2) AS score",
    )
    return scored.where(f"score >= {threshold}")


def _build_signal(finding: str, observed: str, baseline: str, residual: str) -> str:
    return (
        f"struct({finding} AS finding, DOUBLE({observed}) AS observed,"
        f" DOUBLE({baseline}) AS usual, DOUBLE({residual}) AS residual)"
    )


def _build_ratio_signal(finding: str, numerator: str, denominator: str) -> str:
    """Build a ratio signal, using the arcsine square root transform to make its variance independent of the baseline."""
    ratio = f"try_divide({numerator}, {denominator})"
    residual = f"2 * sqrt({denominator}) * (asin(sqrt({ratio})) - asin(sqrt(usual_{numerator})))"
    return _build_signal(f"'{finding}'", ratio, f"usual_{numerator}", residual)

"""Capacity planning and anomaly detection, based on traffic estimates and fitted models."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from changeloom.functions.sql import literal
from changeloom.models import durations, failure_causes, patterns, volumes
from changeloom.operators import traffic
from changeloom.operators.run_events import filter_logged_since
from changeloom.plans.business import read_main_logs, open_lakehouse
from changeloom.sources.scratch import materialize, write_and_read_parquet


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 keys with the most changes in each main table."""
    return traffic.find_hot_keys(read_main_logs(open_lakehouse(spark, data_dir)))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys changed per day and overall, for sizing merges."""
    return traffic.estimate_distinct_keys(
        read_main_logs(open_lakehouse(spark, data_dir))
    )


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag from source commit to landing, per table and day."""
    return traffic.estimate_lag_percentiles(
        open_lakehouse(spark, data_dir).landing.read()
    )


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a per-table model of run duration by volume, then flag the last day's unusually slow runs."""
    lakehouse = open_lakehouse(spark, data_dir)
    events_df = lakehouse.run_log.read()
    split_time = lakehouse.now() - timedelta(days=1)
    training_df = durations.timed_runs(
        events_df.where(f"logged_at < {literal(split_time)}")
    )
    model_df = write_and_read_parquet(
        durations.fit(training_df), lakehouse.new_output("duration_lines")
    )
    return durations.score(
        durations.timed_runs(filter_logged_since(events_df, split_time)), model_df
    )


def change_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an hourly volume model on twelve days of data, then backtest it on the next two days."""
    lakehouse = open_lakehouse(spark, data_dir)
    end_time = datetime.combine(lakehouse.now(), time.min)
    split_time = end_time - timedelta(days=2)
    hourly_df = materialize(
        volumes.hourly_volumes(
            lakehouse.landing.read(), split_time - timedelta(days=12), end_time
        )
    )
    model_df = write_and_read_parquet(
        volumes.fit(hourly_df.where(f"hour_start < {literal(split_time)}")),
        lakehouse.new_output("volume_model"),
    )
    holdout_df = hourly_df.where(
        f"hour_start >= {literal(split_time)}"
    ).withColumnRenamed("records", "actual_records")
    return volumes.forecast(holdout_df, model_df)


def failure_message_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recurring causes of failed runs, each with a message template, a count and the affected tables."""
    return failure_causes.summarize_failure_causes(
        open_lakehouse(spark, data_dir).run_log.read()
    )


def change_pattern_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each table's hourly baseline, then flag hours that suggest a mass delete or a broken feed."""
    lakehouse = open_lakehouse(spark, data_dir)
    features_df = materialize(
        patterns.hourly_features(lakehouse.landing.read(), lakehouse.now())
    )
    return patterns.flag_anomalies(
        features_df,
        write_and_read_parquet(
            patterns.learn(features_df), lakehouse.new_output("usual_patterns")
        ),
    )

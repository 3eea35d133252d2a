"""Read-only reports on the keys, fields and types in the change logs."""

from pyspark.sql import DataFrame, SparkSession

from changeloom.operators import discovery, history, profiling
from changeloom.plans.business import read_main_logs, open_lakehouse
from changeloom.sources.control import mapped_columns


def discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each table's key columns from its latest keyed record and count the older records that match."""
    return discovery.discover_message_keys(
        open_lakehouse(spark, data_dir).landing.read()
    )


def discover_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and inferred types that each sync mode would discover for each table."""
    lake = open_lakehouse(spark, data_dir)
    return discovery.infer_field_types_by_mode(lake.landing.read(), lake.now())


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields in recent records with the mapped columns."""
    lake = open_lakehouse(spark, data_dir)
    recent_df = discovery.window(
        lake.landing.read(), discovery.RunMode.DEFAULT, lake.now()
    )
    fields_df = discovery.infer_field_types(discovery.extract_field_values(recent_df))
    return discovery.compare_with_mapping(
        fields_df, mapped_columns(spark, lake.control.specs())
    )


def resolve_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields with conflicting JSON types and resolve each to a common column type."""
    return profiling.find_type_conflicts(open_lakehouse(spark, data_dir).landing.read())


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payload values that would load as null because they cannot be cast to their column's type."""
    lake = open_lakehouse(spark, data_dir)
    specs = lake.control.specs()
    return profiling.find_type_mismatches(
        lake.landing.read([spec.name for spec in specs]), specs
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field's presence, nulls, placeholders, distinct values, length and range."""
    return profiling.profile_fields(open_lakehouse(spark, data_dir).landing.read())


def schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's schema versions (distinct field sets) with their first and last occurrence."""
    return profiling.find_schema_versions(
        open_lakehouse(spark, data_dir).landing.read()
    )


def detect_column_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renamed source columns, which an additive schema sync would silently split into two columns."""
    return history.detect_renamed_fields(
        read_main_logs(open_lakehouse(spark, data_dir))
    )


def approx_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's uniqueness among inserted rows to suggest candidate keys for tables without a key."""
    return profiling.estimate_key_candidates(
        open_lakehouse(spark, data_dir).landing.read()
    )


def sampled_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover each table's common fields by sampling its full log, as a cheaper alternative to a full sync."""
    return profiling.estimate_field_frequencies(
        open_lakehouse(spark, data_dir).landing.read()
    )

"""Profile the payload fields of landing logs, for any number of tables in one scan."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame

from changeloom.functions.documents import evaluate_once, get_object_fields
from changeloom.functions.sql import literal, lookup
from changeloom.functions.values import (
    JsonKind,
    has_kind,
    is_placeholder_variant,
    is_type_mismatch,
)
from changeloom.operators.batches import MAY_HOLD_PLACEHOLDER
from changeloom.operators.decode import (
    IS_UPSERT,
    decode,
    parse_records_for_operation,
    parse_payload,
)
from changeloom.operators.discovery import FIELD_KEY_COLUMNS, extract_field_values
from changeloom.operators.fields import (
    FIELD_NAMES,
    IS_DATA_FIELD,
    explode_fields,
    with_value_kind,
)
from changeloom.operators.grouping import hll_sketch_expr, aggregate_by
from changeloom.operators.sequence import KeyedSequence, count_before
from changeloom.sources.control import mapped_columns
from changeloom.sources.scratch import materialize
from changeloom.tables import TableSpec

# At this sample size, the probability that an estimated share is off by 0.03 is below 1e-7.
SAMPLE_PAYLOADS = 8000

_SAMPLE_SLOTS = 2**40

_CONFLICT_KINDS = {
    "whole": JsonKind.ANY_WHOLE,
    "fraction": JsonKind.FRACTION,
    "string": JsonKind.STRING,
    "boolean": JsonKind.BOOLEAN,
    "nested": JsonKind.NESTED,
}


def profile_fields(records_df: DataFrame) -> DataFrame:
    """Compute presence, null, placeholder and exact distinct counts, max length and numeric range per field."""
    number_expr = (
        f"IF({has_kind('kind', JsonKind.NUMBER)}, try_cast(text AS DOUBLE), NULL)"
    )
    profile_df = _aggregate_per_field(
        parse_payload(records_df),
        null_count=f"count_if(kind = {JsonKind.NULL:d})",
        placeholder_count=f"count_if(kind = {JsonKind.PLACEHOLDER:d})",
        # Hash long strings to reduce shuffle size.
        distinct_count="count(DISTINCT IF(octet_length(text) < 64, text, sha2(text, 256)))",
        max_length="CAST(max(length(text)) AS BIGINT)",
        min_number=f"min({number_expr})",
        max_number=f"max({number_expr})",
    )
    return profile_df.selectExpr(
        *FIELD_KEY_COLUMNS,
        "present AS present_count",
        "payloads - present AS absent_count",
        "* EXCEPT (table_name, column_name, present, payloads)",
    )


def estimate_key_candidates(records_df: DataFrame) -> DataFrame:
    """Estimate each field's uniqueness among newly created rows, using an HLL sketch per field."""
    fields_df = _aggregate_per_field(
        parse_records_for_operation(records_df, "c"),
        filled_records="count(text)",
        approx_distinct=f"least(hll_sketch_estimate({hll_sketch_expr('text')}), count(text))",
    )
    return fields_df.selectExpr(
        *FIELD_KEY_COLUMNS,
        "payloads AS created_records",
        "filled_records",
        "approx_distinct",
        "approx_distinct / payloads AS uniqueness",
    )


def estimate_field_frequencies(
    records_df: DataFrame, min_payloads: int = SAMPLE_PAYLOADS
) -> DataFrame:
    """Estimate the share of payloads that contain each field, parsing only a sample.

    Sampling uses a hash of the landing key, so it spans the whole log and is
    deterministic. A table that yields fewer than ``min_payloads`` parseable
    payloads is resampled at a higher rate, up to all its records.
    """
    row_counts = dict(records_df.groupBy("table_name").count().collect())
    sample_size, result_dfs = min_payloads * 3 // 2, []
    while True:
        thresholds = {
            table: _SAMPLE_SLOTS * sample_size // max(count, sample_size)
            for table, count in row_counts.items()
        }
        sample_df = records_df.where(
            f"pmod(xxhash64(landing_key), {_SAMPLE_SLOTS}) < {lookup('table_name', thresholds)}"
        )
        fields_df = _aggregate_per_field(parse_payload(sample_df))
        row_counts = {
            table: count for table, count in row_counts.items() if count > sample_size
        }
        if row_counts:
            payload_counts = dict(
                aggregate_by(
                    fields_df, ["table_name"], payloads="max(payloads)"
                ).collect()
            )
            row_counts = {
                table: count
                for table, count in row_counts.items()
                if payload_counts.get(table, 0) < min_payloads
            }
        result_dfs.append(fields_df.where(~fields_df.table_name.isin(list(row_counts))))
        if not row_counts:
            return reduce(DataFrame.union, result_dfs).selectExpr(
                *FIELD_KEY_COLUMNS, "present / payloads AS approx_share"
            )
        sample_size *= 32


def find_type_conflicts(records_df: DataFrame) -> DataFrame:
    """Find fields with mixed JSON types, and resolve a column type that fits all their values."""
    conditions = {
        name: has_kind("kind", kind) for name, kind in _CONFLICT_KINDS.items()
    }
    first_key_exprs = ", ".join(
        f"min(landing_key) FILTER (WHERE {condition})"
        for condition in conditions.values()
    )
    fields_df = aggregate_by(
        extract_field_values(records_df),
        FIELD_KEY_COLUMNS,
        **{
            f"{name}_count": f"count_if({condition})"
            for name, condition in conditions.items()
        },
        first_of_each_kind=f"sort_array(array_compact(array({first_key_exprs})))",
    )
    return fields_df.where("size(first_of_each_kind) > 1").selectExpr(
        "* EXCEPT (first_of_each_kind)",
        "IF(string_count + boolean_count + nested_count = 0, 'DOUBLE', 'STRING') AS resolved_type",
        "first_of_each_kind[1] AS first_conflict_key",
    )


def find_type_mismatches(
    records_df: DataFrame, specs: Collection[TableSpec]
) -> DataFrame:
    """Find every payload value that does not match its column's mapped type."""
    sql_types = sorted(
        {column.sql_type for spec in specs for column in spec.columns} - {"STRING"}
    )
    conditions = (
        f"(sql_type = {literal(name)} AND {is_type_mismatch('value_text', name)})"
        for name in sql_types
    )
    mappings_df = mapped_columns(records_df.sparkSession, specs).where(
        "sql_type <> 'STRING'"
    )
    values_df = explode_fields(
        parse_payload(records_df), "table_name", "landing_key"
    ).join(mappings_df, list(FIELD_KEY_COLUMNS))
    mismatches_df = evaluate_once(values_df, value_text="CAST(value AS STRING)").where(
        " OR ".join(conditions) or "false"
    )
    return mismatches_df.select(
        "table_name", "landing_key", "column_name", "data_type", "value_text"
    )


def find_placeholder_fields(records_df: DataFrame) -> DataFrame:
    """Find fields whose value the source replaced with a placeholder in at least one record."""
    values_df = explode_fields(
        parse_payload(records_df.where(MAY_HOLD_PLACEHOLDER)),
        "table_name",
        "landing_key",
    )
    return aggregate_by(
        values_df.where(is_placeholder_variant("value")),
        FIELD_KEY_COLUMNS,
        placeholder_records="count(*)",
        first_landing_key="min(landing_key)",
    )


def find_schema_versions(records_df: DataFrame) -> DataFrame:
    """Find the distinct field sets in each table's upserts, numbered by first appearance.

    A sparse table has about as many schemas as records, so a plain window would be skewed.
    """
    schemas_df = aggregate_by(
        decode(records_df).where(f"payload IS NOT NULL AND {IS_UPSERT}"),
        ["table_name", f"array_join(sort_array({FIELD_NAMES}), ',') AS field_names"],
        records="count(*)",
        first_seen="min(dw_created_date)",
        last_seen="max(dw_created_date)",
        position="array(min(landing_key))",
    )
    numbered = KeyedSequence.of(schemas_df, ["table_name"]).scan(
        older=count_before("true")
    )
    return numbered.rows.selectExpr(
        "table_name",
        "field_names",
        "older + 1 AS version_no",
        "records",
        "first_seen",
        "last_seen",
    )


def _aggregate_per_field(parsed_df: DataFrame, **aggregates: str) -> DataFrame:
    """Aggregate each field's ``kind`` and ``text``, adding the ``present`` and per-table ``payloads`` counts.

    Each payload is counted at its first field to avoid parsing the log twice.
    """
    entries_df = parsed_df.where("payload IS NOT NULL").selectExpr(
        "table_name",
        f"posexplode_outer({get_object_fields('payload')}) AS (place, column_name, value)",
    )
    values_df = with_value_kind(entries_df).selectExpr(
        "*",
        f"IF({has_kind('kind', JsonKind.VALUE)} AND {IS_DATA_FIELD}, CAST(value AS STRING), NULL) AS text",
    )
    fields_df = aggregate_by(
        values_df,
        FIELD_KEY_COLUMNS,
        opened="count_if(coalesce(place, 0) = 0)",
        present="count(*)",
        **aggregates,
    )
    fields_df = materialize(fields_df)
    totals_df = aggregate_by(fields_df, ["table_name"], payloads="sum(opened)")
    return fields_df.where(IS_DATA_FIELD).drop("opened").join(totals_df, "table_name")

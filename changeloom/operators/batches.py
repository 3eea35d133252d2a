"""Select and validate a batch of raw records before it is merged."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from changeloom.functions.documents import get_object_fields, text, with_parsed_json
from changeloom.functions.sql import literal, lookup
from changeloom.functions.values import PLACEHOLDER, is_type_mismatch, is_placeholder
from changeloom.operators.decode import SOURCE_POSITION, decode_change_records
from changeloom.operators.grouping import aggregate_by
from changeloom.operators.joining import salted_lookup_join
from changeloom.sources.scratch import materialize
from changeloom.tables import TableSpec

# A payload can only contain the placeholder if its raw text does, either verbatim or with Unicode escapes.
MAY_HOLD_PLACEHOLDER = rf"""(contains(record_content, '{PLACEHOLDER}')
    OR (contains(record_content, '\\u00') AND record_content RLIKE 'u00[5-7]'))"""

# Extracts the field name before each placeholder from JSON without escapes. May also match nested fields.
_NAMES_BEFORE_PLACEHOLDERS = f"""transform(split(record_content, '"{PLACEHOLDER}"'),
    piece -> substring_index(substring_index(piece, '"', -2), '"', 1))"""


@dataclass(frozen=True)
class BatchStats:
    """A batch's record count, highest landing key, and the columns that contain the placeholder in any payload."""

    records: int
    last_landing_key: int | None
    flagged: frozenset[str]


def is_pending(checkpoints: Mapping[str, int]) -> str:
    """Return a predicate matching records of the given tables that are above their table's checkpoint."""
    # The constant lower bound is logically redundant, but it can be pushed down to the scan of the shared log.
    min_checkpoint = literal(min(checkpoints.values(), default=0))
    return f"(landing_key > {min_checkpoint} AND landing_key > {lookup('table_name', checkpoints)})"


def compute_batch_stats(records: DataFrame, spec: TableSpec) -> BatchStats:
    """Compute batch statistics in a single scan, using the raw text to prefilter the payloads and fields to check."""
    column_names = f"array({', '.join(literal(column.name) for column in spec.value_columns) or 'STRING(NULL)'})"
    candidate_columns = f"""CASE
        WHEN {MAY_HOLD_PLACEHOLDER} IS NOT TRUE THEN NULL
        WHEN contains(record_content, '\\\\') THEN {column_names}
        ELSE array_intersect({_NAMES_BEFORE_PLACEHOLDERS}, {column_names}) END"""
    with_candidates = records.selectExpr(
        "landing_key", "record_content", f"{candidate_columns} AS suspects"
    )
    parsed = with_parsed_json(
        with_candidates, payload="IF(size(suspects) > 0, record_content, NULL)"
    )
    exploded = parsed.selectExpr(
        "landing_key", "suspects", f"{get_object_fields('payload')} AS members"
    ).selectExpr("*", "posexplode_outer(suspects) AS (place, name)")
    ((record_count, last_landing_key, placeholder_columns),) = exploded.selectExpr(
        "count_if(coalesce(place, 0) = 0)",
        "max(coalesce(landing_key, raise_error('a record has no landing key')))",
        f"collect_set(IF({is_placeholder('CAST(members[name] AS STRING)')}, name, NULL))",
    ).collect()
    return BatchStats(record_count, last_landing_key, frozenset(placeholder_columns))


def find_type_mismatches(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the changes with a payload value that does not match its column's type."""
    mismatch_conditions = [
        is_type_mismatch(text("payload", column.name), column.sql_type)
        for column in spec.columns
        if column.sql_type != "STRING"
    ]
    return decode_change_records(records, spec).where(
        " OR ".join(mismatch_conditions) or "false"
    )


def source_positions(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each key's highest source position (source time and LSN) as ``reached``."""
    return aggregate_by(
        decode_change_records(records, spec),
        spec.key_aliases,
        reached=f"max({SOURCE_POSITION})",
    )


def drop_stale_changes(
    pending: DataFrame, positions: DataFrame, spec: TableSpec
) -> DataFrame:
    """Drop pending changes at or below their key's high-water mark in ``positions``."""
    key_positions = materialize(
        decode_change_records(pending, spec).select(
            *spec.key_aliases, "landing_key", "position"
        )
    )
    stale = salted_lookup_join(
        key_positions, positions, spec.key_aliases, ["landing_key"]
    ).where(f"{SOURCE_POSITION} <= reached")
    return pending.join(
        materialize(stale.select("landing_key")), "landing_key", "left_anti"
    ).select(*pending.columns)


def filter_by_matching_keys(
    records: DataFrame, other_records: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the raw changes in ``records`` whose key also has a change in ``other_records``."""
    lookup_keys = materialize(
        decode_change_records(other_records, spec).select(*spec.key_aliases).distinct()
    )
    record_keys = materialize(
        decode_change_records(records, spec).select(*spec.key_aliases, "landing_key")
    )
    matched = salted_lookup_join(
        record_keys, lookup_keys, spec.key_aliases, ["landing_key"]
    )
    return records.join(
        materialize(matched.select("landing_key")), "landing_key", "left_semi"
    ).select(*records.columns)

"""Reconstruct a table's history from its change log, in source order rather than load order.

A key's *timeline* is the sequence of its changes that have an operation and a source time.
Changes with the same source time and LSN, such as redeliveries, are deduplicated, keeping the last one loaded.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from changeloom.functions.documents import get_field, get_object_fields, text
from changeloom.functions.sql import literal, quoted
from changeloom.functions.values import (
    is_placeholder_variant,
    is_placeholder,
    try_cast_text,
)
from changeloom.operators.decode import (
    IS_DELETE,
    IS_UPSERT,
    SOURCE_POSITION,
    decode_change_records,
    is_field_available,
    payload_value,
)
from changeloom.operators.fields import FIELD_NAMES, IS_DATA_FIELD, explode_fields
from changeloom.operators.grouping import latest_value_expr, aggregate_by
from changeloom.operators.logs import TableLogs, decode_all_changes
from changeloom.operators.naming import select_with_target_names
from changeloom.operators.sequence import (
    KeyedSequence,
    count_before,
    next_non_null,
    previous_non_null,
)
from changeloom.sources.frames import create_local_df
from changeloom.tables import MappedColumn, TableSpec

_IS_TIMELINE_ENTRY = "operation IS NOT NULL AND source_ts_ms IS NOT NULL"
_ROW_KEY_COLUMNS = ("row_id", "table_name")


def build_timeline(
    changes: DataFrame, keys: Sequence[str], *passthrough: str, parts: str = "1"
) -> KeyedSequence:
    """Build each key's timeline from decoded changes, including the ``passthrough`` expressions in each entry.

    ``parts`` is a SQL expression for the number of rows that an entry will be split into.
    """
    entries = changes.where(_IS_TIMELINE_ENTRY).selectExpr(
        *keys, "position", "landing_key", "operation", "source_time", *passthrough
    )
    scanned = KeyedSequence.of(entries, keys, parts=parts).scan(
        next_position=next_non_null(SOURCE_POSITION)
    )
    return scanned.where(f"next_position IS DISTINCT FROM {SOURCE_POSITION}")


def build_version_history(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Build an SCD Type 2 history: one row per upsert, valid from its source time until the key's next change."""
    return select_with_target_names(
        _versions(decode_change_records(records, spec), spec),
        spec,
        *_forward_filled_columns(spec),
        "older + 1 AS version_no",
        "landing_key",
        "source_time AS valid_from",
        "successor.source_time AS valid_to",
        "successor.operation <=> 'd' AS ended_by_delete",
    )


def get_rows_as_of(records: DataFrame, spec: TableSpec, as_of: datetime) -> DataFrame:
    """Return a snapshot of the source table at ``as_of``, regardless of when its changes were loaded."""
    entries = decode_change_records(records, spec).where(
        f"{_IS_TIMELINE_ENTRY} AND source_time <= {literal(as_of)}"
    )
    # The first aggregation deduplicates changes by source position; the second keeps the latest entry per key.
    deduplicated = aggregate_by(
        entries,
        [*spec.key_aliases, f"{SOURCE_POSITION} AS source_position"],
        entry=latest_value_expr(
            "struct(position, landing_key, operation, source_time, payload)"
        ),
    ).select(*spec.key_aliases, "entry.*")
    last_available = {
        f"sent_{index}": latest_value_expr(
            get_field("payload", column.name),
            f"{IS_UPSERT} AND {is_field_available(column)}",
        )
        for index, column in enumerate(spec.value_columns)
    }
    latest_entry = latest_value_expr(
        "struct(landing_key, operation, source_time, payload)"
    )
    states = aggregate_by(
        deduplicated, spec.key_aliases, entry=latest_entry, **last_available
    ).select("*", "entry.*")
    text_exprs = (
        f"IF({get_field('payload', column.name)} IS NULL, NULL, CAST({alias} AS STRING))"
        for column, alias in zip(spec.value_columns, last_available)
    )
    values = (
        (column, try_cast_text(value, column.sql_type))
        for column, value in zip(spec.value_columns, text_exprs)
    )
    return select_with_target_names(
        states.where(IS_UPSERT),
        spec,
        *spec.key_aliases,
        *values,
        "source_time AS changed_at",
        "landing_key",
    )


def compute_net_changes(
    records: DataFrame,
    spec: TableSpec,
    start: datetime,
    end: datetime,
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return keys that APPEARED, were REMOVED, or were UPDATED in ``compare_columns`` between ``start`` and ``end``."""
    columns = [spec.column(name) for name in compare_columns]
    cutoffs = {"old": start, "new": end}
    entries = decode_change_records(records, spec).where(
        f"{_IS_TIMELINE_ENTRY} AND source_time <= {literal(max(start, end))}"
    )
    values_sql = ", ".join(
        f"{payload_value(column)} AS value_{index}"
        for index, column in enumerate(columns)
    )
    states = aggregate_by(
        entries.selectExpr(
            "*", f"IF({IS_UPSERT}, struct({values_sql}), NULL) AS image"
        ),
        spec.key_aliases,
        **{
            side: latest_value_expr("image", f"source_time <= {literal(cutoff)}")
            for side, cutoff in cutoffs.items()
        },
    )
    return select_with_target_names(
        states.where("old IS DISTINCT FROM new"),
        spec,
        *spec.key_aliases,
        "CASE WHEN old IS NULL THEN 'APPEARED' WHEN new IS NULL THEN 'REMOVED' ELSE 'UPDATED' END AS change_type",
        *(
            f"{side}.value_{index} AS {quoted(f'{side}_{column.name}')}"
            for index, column in enumerate(columns)
            for side in cutoffs
        ),
    )


def find_field_changes(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row each time a non-key field's string value differs from its previous available value."""
    field_count = f"size({get_object_fields('payload')})"
    upserts = build_timeline(
        decode_change_records(records, spec),
        spec.key_aliases,
        "payload",
        parts=field_count,
    ).where(IS_UPSERT)
    fields = explode_fields(
        upserts.rows, *upserts.partition, "position", "landing_key", "source_time"
    )
    available = fields.where(~fields.column_name.isin(*spec.keys)).where(
        f"NOT {is_placeholder_variant('value')}"
    )
    text_values = available.selectExpr(
        "* EXCEPT (value)", "CAST(value AS STRING) AS text"
    )
    scanned = upserts.subdivided(text_values, "column_name").scan(
        earlier=previous_non_null("struct(text)")
    )
    return select_with_target_names(
        scanned.rows.where(
            "earlier IS NOT NULL AND earlier.text IS DISTINCT FROM text"
        ),
        spec,
        "landing_key",
        *spec.key_aliases,
        "column_name",
        "earlier.text AS old_text",
        "text AS new_text",
        "source_time AS changed_at",
    )


def detect_renamed_fields(logs: TableLogs) -> DataFrame:
    """Detect likely renames: one field replaces another, with the same value at least half the time.

    For consecutive upserts of a key, each removed field is compared with each added field.
    """
    upserts = build_timeline(
        decode_all_changes(logs), _ROW_KEY_COLUMNS, "payload", f"{FIELD_NAMES} AS names"
    ).where(IS_UPSERT)
    schema_changes = upserts.scan(
        earlier=previous_non_null("struct(payload, names)")
    ).rows.where("earlier.names <> names")

    def diff_expr(prefix: str, other_prefix: str) -> str:
        predicate = f"(column_name, value) -> {IS_DATA_FIELD} AND NOT array_contains({other_prefix}names, column_name)"
        return f"CAST(map_filter({get_object_fields(f'{prefix}payload')}, {predicate}) AS MAP<STRING, STRING>)"

    candidates = schema_changes.selectExpr(
        "table_name",
        "source_time",
        f"{diff_expr('earlier.', '')} AS gone",
        f"{diff_expr('', 'earlier.')} AS come",
    )
    candidates = candidates.selectExpr(
        "* EXCEPT (gone)", "explode(gone) AS (old_name, old_text)"
    )
    candidates = candidates.selectExpr(
        "* EXCEPT (come)", "explode(come) AS (new_name, new_text)"
    )
    values_match = f"{try_cast_text('old_text', 'STRING')} = new_text"
    counts = aggregate_by(
        candidates,
        ["table_name", "old_name", "new_name"],
        swaps="count(*)",
        matching_swaps=f"count_if({values_match})",
        first_swap_time="min(source_time)",
    )
    return counts.where("matching_swaps * 2 >= swaps")


def compute_daily_key_counts(
    logs: TableLogs, start_date: date, end_date: date
) -> DataFrame:
    """Count new, restored, deleted and live keys per table and source date."""
    scanned = build_timeline(decode_all_changes(logs), _ROW_KEY_COLUMNS).scan(
        was_live=previous_non_null(IS_UPSERT), older=count_before(IS_UPSERT)
    )
    # Clamp earlier dates to the day before start_date, which is only used to seed the running total.
    transitions = scanned.rows.selectExpr(
        "table_name",
        f"greatest(CAST(source_time AS DATE), date_sub({literal(start_date)}, 1)) AS source_date",
        f"{IS_UPSERT} AND older = 0 AS arrival",
        f"{IS_UPSERT} AND older > 0 AND NOT was_live AS revival",
        f"{IS_DELETE} AND was_live AS removal",
    ).where(f"source_date <= {literal(end_date)}")
    tables = create_local_df(
        transitions.sparkSession,
        ({"table_name": spec.name} for spec, _ in logs),
        "table_name STRING",
    )
    calendar = tables.selectExpr(
        "*",
        f"explode(sequence({literal(start_date)}, {literal(end_date)})) AS source_date",
    )
    daily_counts = aggregate_by(
        transitions.unionByName(calendar, allowMissingColumns=True),
        ["table_name", "source_date"],
        arrivals="count_if(arrival)",
        revivals="count_if(revival)",
        removals="count_if(removal)",
    )
    return daily_counts.selectExpr(
        "*",
        "sum(arrivals + revivals - removals) OVER (PARTITION BY table_name ORDER BY source_date) AS live_keys",
    ).where(f"source_date >= {literal(start_date)}")


def join_parent_as_of(
    child: tuple[TableSpec, DataFrame],
    parent: tuple[TableSpec, DataFrame],
    foreign_key: Sequence[str],
    wanted: Sequence[str],
) -> DataFrame:
    """Enrich each child upsert with the ``wanted`` columns of its parent row as of the upsert's source time.

    ``parent_state`` is LIVE, DELETED or UNKNOWN. Child rows are unioned into the parent's
    timeline and read the preceding parent entry, so each matches at most one version.
    """
    (child_spec, child_records), (parent_spec, parent_records) = child, parent
    aliases = (f"parent_{alias}" for alias in parent_spec.key_aliases)
    join_keys = dict(zip(aliases, map(child_spec.column, foreign_key), strict=True))
    parent_columns = [parent_spec.column(name) for name in wanted]

    upserts = build_timeline(
        decode_change_records(child_records, child_spec),
        child_spec.key_aliases,
        *(f"{payload_value(column)} AS {name}" for name, column in join_keys.items()),
    ).where(IS_UPSERT)
    # Order by source time only, with parents first on ties: log positions are not comparable across tables.
    children = upserts.rows.selectExpr(
        *join_keys,
        "array(position[0], 1L, 0L, 0L, landing_key) AS position",
        *child_spec.key_aliases,
        "landing_key",
        "source_time",
    )
    parents = _build_parent_timeline(parent_records, parent_spec, parent_columns)
    # Child rows with a null foreign key form a group with no parent rows, so they stay unmatched.
    combined = children.unionByName(parents, allowMissingColumns=True)
    scanned = KeyedSequence.of(combined, list(join_keys)).scan(
        parent=previous_non_null("entry")
    )
    return select_with_target_names(
        scanned.rows.where("entry IS NULL"),
        child_spec,
        "landing_key",
        *child_spec.key_aliases,
        *((column, name) for name, column in join_keys.items()),
        "source_time AS changed_at",
        "IF(parent IS NULL, 'UNKNOWN', IF(parent.operation = 'd', 'DELETED', 'LIVE')) AS parent_state",
        "parent.landing_key AS parent_landing_key",
        *(
            (column, f"parent.value_{index}")
            for index, column in enumerate(parent_columns)
        ),
    )


def _build_parent_timeline(
    records: DataFrame, spec: TableSpec, columns: Sequence[MappedColumn]
) -> DataFrame:
    """Build the parent timeline for an as-of join. Ties need no deduplication because only the last is read."""
    value_exprs = (
        f"IF({IS_UPSERT}, {payload_value(column)}, NULL) AS value_{n}"
        for n, column in enumerate(columns)
    )
    entries = decode_change_records(records, spec).where(_IS_TIMELINE_ENTRY)
    return entries.selectExpr(
        *(f"{alias} AS parent_{alias}" for alias in spec.key_aliases),
        "array_insert(position, 2, 0L) AS position",
        f"struct({', '.join(['landing_key', 'operation', *value_exprs])}) AS entry",
    )


def _versions(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each timeline's upserts with their ``successor`` and the inputs for :func:`_forward_filled_columns`."""
    indexed_columns = list(enumerate(spec.value_columns))
    timeline = build_timeline(
        changes,
        spec.key_aliases,
        *(
            f"{text('payload', column.name)} AS text_{index}"
            for index, column in indexed_columns
        ),
        *(
            f"{get_field('payload', column.name)} IS NOT NULL AS present_{index}"
            for index, column in indexed_columns
        ),
    )
    last_available = {
        f"sent_{index}": previous_non_null(
            f"IF({IS_UPSERT} AND present_{index} AND NOT {is_placeholder(f'text_{index}')},"
            f" struct(text_{index} AS text), NULL)"
        )
        for index, _ in indexed_columns
    }
    scanned = timeline.scan(
        older=count_before(IS_UPSERT),
        successor=next_non_null("struct(source_time, operation)"),
        **last_available,
    )
    return scanned.rows.where(IS_UPSERT)


def _forward_filled_columns(spec: TableSpec) -> list:
    """Return the key aliases, then the value columns with placeholders replaced by the last available value."""
    fill_exprs = (
        f"IF({is_placeholder(f'text_{index}')}, sent_{index}.text, text_{index})"
        for index in range(len(spec.value_columns))
    )
    values = (
        (column, try_cast_text(value, column.sql_type))
        for column, value in zip(spec.value_columns, fill_exprs)
    )
    return [*spec.key_aliases, *values]

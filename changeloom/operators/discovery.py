"""Discovering keys, columns and types from raw records, for any number of tables in one scan."""

from __future__ import annotations

from datetime import datetime, time, timedelta
from enum import StrEnum

from pyspark.sql import DataFrame

from changeloom.functions.documents import get_object_fields
from changeloom.functions.sql import literal, lookup
from changeloom.functions.values import infer_sql_type
from changeloom.operators.decode import parse_metadata, parse_payload
from changeloom.operators.fields import explode_fields, with_value_kind
from changeloom.operators.grouping import aggregate_by

RECENT_DAYS = 5

FIELD_KEY_COLUMNS = ("table_name", "column_name")
LOAD_DATE = "CAST(dw_created_date AS DATE)"


class RunMode(StrEnum):
    """Which records a sync looks at: the last days, all, or each table's latest load date."""

    DEFAULT = "DEFAULT"
    FULL = "FULL"
    TEST = "TEST"

    @classmethod
    def parse(cls, name: str | None) -> RunMode:
        """Read a mode in any case. An unknown one means DEFAULT."""
        return cls.__members__.get((name or "").upper(), cls.DEFAULT)


def window(records: DataFrame, mode: RunMode, now: datetime) -> DataFrame:
    """The records that a mode looks at. The bound is a literal, so old files are skipped."""
    if mode is RunMode.FULL:
        return records
    if mode is RunMode.DEFAULT:
        return records.where(f"dw_created_date >= {literal(_recent_window_start(now))}")
    starts = {
        table: datetime.combine(day, time.min)
        for table, day in _get_latest_load_dates(records).collect()
    }
    earliest = literal(min(starts.values(), default=now))
    return records.where(
        f"dw_created_date >= {earliest} AND dw_created_date >= {lookup('table_name', starts)}"
    )


def discover_message_keys(records: DataFrame) -> DataFrame:
    """Each table's key names on its last keyed record, and how many keyed records agree."""
    trimmed = f"transform(map_keys({get_object_fields('metadata', 'key')}), name -> trim(name))"
    named = parse_metadata(records).selectExpr("*", f"sort_array({trimmed}) AS names")
    shapes = aggregate_by(
        named,
        ["table_name", "IF(size(names) > 0, array_join(names, ', '), NULL) AS names"],
        records="count(*)",
        last_seen="max(struct(dw_created_date, landing_key))",
    )
    tables = aggregate_by(
        shapes,
        ["table_name"],
        keyed_records="sum(IF(names IS NULL, 0, records))",
        latest="max(struct(last_seen, names, records)) FILTER (WHERE names IS NOT NULL)",
    )
    return tables.selectExpr(
        "table_name",
        "keyed_records",
        "latest.names AS primary_keys",
        "latest.last_seen.landing_key AS from_landing_key",
        "coalesce(latest.records, 0) AS agreeing_records",
    )


def extract_field_values(records: DataFrame) -> DataFrame:
    """One row per record and payload field, with the value's kind."""
    return with_value_kind(
        explode_fields(
            parse_payload(records), "table_name", "landing_key", "dw_created_date"
        )
    )


def infer_field_types(values: DataFrame) -> DataFrame:
    """Each field's inferred type, frequency and first sighting, from :func:`field_values`.

    It is a plain aggregation, so it also runs on a stream.
    """
    fields = aggregate_by(
        values,
        FIELD_KEY_COLUMNS,
        kinds="bit_or(kind)",
        records="count(*)",
        first_landing_key="min(landing_key)",
        first_seen="min(dw_created_date)",
    )
    return fields.selectExpr(
        *FIELD_KEY_COLUMNS,
        f"{infer_sql_type('kinds')} AS data_type",
        "records",
        "first_landing_key",
        "first_seen",
    )


def infer_field_types_by_mode(records: DataFrame, now: datetime) -> DataFrame:
    """What each mode's window shows. All windows are unions of days, so one parse serves them."""
    daily = aggregate_by(
        extract_field_values(records),
        [*FIELD_KEY_COLUMNS, f"{LOAD_DATE} AS load_date"],
        kinds="bit_or(kind)",
        records="count(*)",
    )
    modes = (
        f"'{RunMode.FULL}',"
        f" IF(load_date >= {literal(_recent_window_start(now).date())}, '{RunMode.DEFAULT}', NULL),"
        f" IF(load_date = last_date, '{RunMode.TEST}', NULL)"
    )
    windows = daily.join(_get_latest_load_dates(records), "table_name").selectExpr(
        "*", f"explode(array_compact(array({modes}))) AS run_mode"
    )
    return aggregate_by(
        windows,
        ["table_name", "run_mode", "column_name"],
        data_type=infer_sql_type("bit_or(kinds)"),
        records="sum(records)",
    )


def compare_with_mapping(fields: DataFrame, mapped: DataFrame) -> DataFrame:
    """Match discovered fields to mapped columns, ignoring case. A mapped type always wins.

    ``status`` is MAPPED, OTHER_CASE, NEW, COLLISION (new, but another field differs
    from it only in case) or UNSEEN (mapped, but matched by no field).
    """
    found = fields.selectExpr(
        *FIELD_KEY_COLUMNS,
        "data_type",
        "upper(column_name) AS folded",
        "count(*) OVER (PARTITION BY table_name, upper(column_name)) AS spellings",
    )
    known = mapped.selectExpr(
        "table_name",
        "upper(column_name) AS folded",
        "column_name AS mapped_name",
        "data_type AS mapped_type",
    )
    return found.join(known, ["table_name", "folded"], "full").selectExpr(
        "table_name",
        "coalesce(column_name, mapped_name) AS column_name",
        "IF(spellings IS NULL, NULL, coalesce(mapped_type, data_type)) AS landing_data_type",
        "mapped_type AS target_data_type",
        """CASE
            WHEN spellings IS NULL THEN 'UNSEEN'
            WHEN column_name = mapped_name THEN 'MAPPED'
            WHEN mapped_name IS NOT NULL THEN 'OTHER_CASE'
            WHEN spellings > 1 THEN 'COLLISION'
            ELSE 'NEW' END AS status""",
    )


def find_unmapped_fields(fields: DataFrame, mapped: DataFrame) -> DataFrame:
    """The fields that match no mapped column, ignoring case. One row without a name stands for a table's others."""
    known = mapped.selectExpr(
        "table_name", "upper(column_name) AS folded", "true AS known"
    )
    matched = fields.selectExpr("*", "upper(column_name) AS folded").join(
        known, ["table_name", "folded"], "left"
    )
    blanked = (
        f"IF(known, NULL, {name}) AS {name}" for name in ("column_name", "data_type")
    )
    return matched.selectExpr("table_name", *blanked).distinct()


def _recent_window_start(now: datetime) -> datetime:
    return datetime.combine(now.date() - timedelta(days=RECENT_DAYS), time.min)


def _get_latest_load_dates(records: DataFrame) -> DataFrame:
    return aggregate_by(records, ["table_name"], last_date=f"max({LOAD_DATE})")

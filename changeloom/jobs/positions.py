"""The latest source position per key, stored alongside the target for loads that ignore stale changes."""

from datetime import datetime

from pyspark.sql import DataFrame

from changeloom.functions.sql import literal
from changeloom.operators.batches import source_positions
from changeloom.operators.grouping import aggregate_by
from changeloom.sources.stored import VersionedTable
from changeloom.sources.targets import TargetTable
from changeloom.tables import TableSpec


def get_consumed_positions(
    target: TargetTable, log_df: DataFrame, spec: TableSpec, max_landing_key: int
) -> DataFrame:
    """Return the :func:`source_positions` of the log up to and including ``max_landing_key``.

    Each call parses only the records that the stored table does not cover yet: those above its landing key watermark,
    and late arrivals below it since its last load time. A replay from before the watermark reads the log instead.
    """
    consumed_df = log_df.where(f"landing_key <= {literal(max_landing_key)}")
    log_positions_df = source_positions(consumed_df, spec)
    positions_table = VersionedTable(target.folder / "source_positions")
    positions_table.create(log_positions_df.schema)
    watermark_time = datetime.min
    if watermark := positions_table.last_mark():
        if watermark["landing_key"] > max_landing_key:
            return log_positions_df
        watermark_time = datetime.fromisoformat(watermark["load_time"])
        incremental_filter = f"landing_key > {literal(watermark['landing_key'])} OR dw_created_date >= {literal(watermark_time)}"
        consumed_df = consumed_df.where(incremental_filter)
    ((load_time,),) = consumed_df.selectExpr("max(dw_created_date)").collect()
    positions_table.update(
        source_positions(consumed_df, spec),
        spec.key_aliases,
        lambda old, new: aggregate_by(
            old.union(new), spec.key_aliases, reached="max(reached)"
        ),
        mark={
            "landing_key": max_landing_key,
            "load_time": (load_time or watermark_time).isoformat(),
        },
    )
    return positions_table.read()

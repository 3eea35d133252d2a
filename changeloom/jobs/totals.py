"""An aggregate of a target's live (non-deleted) rows, updated incrementally on each load to avoid a full scan."""

import hashlib
import json
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.sql import quoted
from changeloom.jobs.apply import StagedLoad, LoadOptions
from changeloom.jobs.load import load_table
from changeloom.operators.grouping import aggregate_by
from changeloom.operators.merge import changed_rows
from changeloom.sources.lakehouse import Lakehouse
from changeloom.sources.snapshots import Snapshot
from changeloom.tables import TableSpec


class LiveTotals:
    """The count of live rows and the sum of ``measure`` for each value of ``group``.

    Each summary is keyed by the target snapshot it describes and is written
    before that snapshot is committed, so the two stay consistent. After a load by
    another writer, the new snapshot has no summary yet and it is fully recomputed.
    """

    def __init__(self, lake: Lakehouse, spec: TableSpec, group: str, measure: str):
        self._lake = lake
        self._spec = spec
        self._group = quoted(group)
        self._measure = quoted(measure)
        self._folder = (
            (lake.state / "totals").named(spec.name).named(group).named(measure)
        )

    def load(self, options: LoadOptions = LoadOptions()) -> DataFrame:
        """Load the table and update the summary.

        Returns each ``group_value`` with its row counts (before, in, out and after), and
        its ``total_before`` and ``total_after``.
        """
        previous_summary_df = self._summary_of(
            self._lake.target(self._spec.name, options.schema).widened(self._spec)
        )
        summary_df = _summarize_deltas(previous_summary_df)

        def update_summary(staged_load: StagedLoad) -> None:
            nonlocal summary_df
            if staged_load.effects is not None:
                summary_df = self._save(
                    staged_load.snapshot,
                    _summarize_deltas(
                        previous_summary_df, self._moves(staged_load.effects)
                    ),
                )
            if options.before_commit:
                options.before_commit(staged_load)

        load_table(
            self._lake, self._spec, replace(options, before_commit=update_summary)
        ).raise_if_failed()
        return summary_df

    def _summary_of(self, snapshot: Snapshot) -> DataFrame:
        name = _summary_name(snapshot)
        if (self._folder / name).exists():
            return Snapshot.from_json(
                self._lake.spark, self._folder.read_json(name)
            ).read()
        live_groups = (
            snapshot.read()
            .where("NOT is_deleted")
            .groupBy(F.col(self._group).alias("group_value"))
        )
        total = F.sum(F.zeroifnull(self._measure)).alias("total_after")
        return self._save(
            snapshot, live_groups.agg(F.expr("count(*) AS rows_after"), total)
        )

    def _save(self, snapshot: Snapshot, summary_df: DataFrame) -> DataFrame:
        summary_snapshot = Snapshot(self._lake.spark, summary_df.schema).plus(
            summary_df, self._folder
        )
        self._folder.publish_json(_summary_name(snapshot), summary_snapshot.to_json())
        return summary_snapshot.read()

    def _moves(self, effects_df: DataFrame) -> DataFrame:
        """Return deltas that subtract each live before image from its group and add each live after image to its group."""
        changes_df = changed_rows(effects_df).selectExpr(
            "before.is_deleted IS FALSE AS was_live",
            "after.is_deleted IS FALSE AS is_live",
            f"before.{self._group} AS old_group",
            f"after.{self._group} AS new_group",
            f"before.{self._measure} AS old_amount",
            f"after.{self._measure} AS new_amount",
        )
        count_delta = "IF(was_live AND is_live AND old_group <=> new_group, 0L, 1L)"
        deltas_df = changes_df.selectExpr(f"""stack(2,
                was_live, old_group, 0L, {count_delta}, -old_amount,
                is_live, new_group, {count_delta}, 0L, new_amount
            ) AS (live, group_value, rows_in, rows_out, difference)""")
        return deltas_df.where("live").drop("live")


def _summarize_deltas(
    previous_summary_df: DataFrame, deltas_df: DataFrame | None = None
) -> DataFrame:
    total_type = previous_summary_df.schema["total_after"].dataType.simpleString()
    combined_df = previous_summary_df.where("rows_after > 0").selectExpr(
        "group_value",
        "rows_after AS rows_before",
        "total_after AS total_before",
        "0L AS rows_in",
        "0L AS rows_out",
        "0 AS difference",
    )
    if deltas_df is not None:
        combined_df = combined_df.unionByName(deltas_df, allowMissingColumns=True)
    return aggregate_by(
        combined_df,
        ["group_value"],
        rows_before="zeroifnull(sum(rows_before))",
        rows_in="sum(rows_in)",
        rows_out="sum(rows_out)",
        rows_after="zeroifnull(sum(rows_before)) + sum(rows_in) - sum(rows_out)",
        total_before=f"CAST(zeroifnull(sum(total_before)) AS {total_type})",
        total_after=f"CAST(zeroifnull(sum(total_before)) + zeroifnull(sum(difference)) AS {total_type})",
    )


def _summary_name(snapshot: Snapshot) -> str:
    digest = hashlib.sha256(
        json.dumps(snapshot.folders, sort_keys=True).encode()
    ).hexdigest()
    return f"summary-{digest}.json"

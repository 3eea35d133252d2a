"""Streaming materialized views. Results are independent of arrival order, batch boundaries and restarts."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from changeloom.functions.documents import get_field, text
from changeloom.functions.sql import literal
from changeloom.functions.values import is_placeholder, try_cast_text
from changeloom.jobs.checkpoints import CHECKPOINT_TTL
from changeloom.operators import discovery
from changeloom.operators.decode import IS_UPSERT, decode_change_records
from changeloom.operators.grouping import latest_value_expr, aggregate_by
from changeloom.operators.logs import TableLogs
from changeloom.operators.naming import select_with_target_names
from changeloom.operators.run_events import (
    IS_FAILURE,
    IS_SUCCESS,
    TARGET,
    get_apply_events,
)
from changeloom.operators.traffic import compute_change_rates
from changeloom.sources.control import mapped_columns
from changeloom.sources.lakehouse import Lakehouse
from changeloom.sources.scratch import staged
from changeloom.sources.stored import VersionedTable
from changeloom.streaming.runner import StreamJob
from changeloom.tables import TableSpec


class StreamView(StreamJob):
    """A streaming job that materializes its result as a table."""

    def __init__(self, lake: Lakehouse, name: str):
        super().__init__(lake, name)
        self._table = VersionedTable(self.folder / "table")

    def read(self) -> DataFrame:
        """Return the table as of the last micro-batch."""
        return self._table.read()

    def _upserting(
        self, aggregated_df: DataFrame, keys: Sequence[str]
    ) -> DataStreamWriter:
        """Return a writer that upserts only the groups each batch changed. Spark's state store holds the aggregates."""
        self._table.create(aggregated_df.schema)
        writer = aggregated_df.writeStream.outputMode("update")
        return writer.foreachBatch(
            lambda batch_df, _: self._table.upsert(batch_df, keys)
        )


class CurrentStateView(StreamView):
    """The latest state of each key in a table's landing stream.

    Each column takes its value from the latest upsert that included it. The latest change
    determines ``is_deleted``; the delete guard is not applied.
    """

    def __init__(self, lake: Lakehouse, spec: TableSpec):
        super().__init__(lake, f"current_state_{spec.name}")
        self._spec = spec

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        spec = self._spec
        columns_by_alias = {
            f"text_{index}": column for index, column in enumerate(spec.value_columns)
        }
        changes_df = (
            decode_change_records(source, spec)
            .where("operation IS NOT NULL")
            .selectExpr(
                "*",
                *(
                    f"{text('payload', column.name)} AS {alias}"
                    for alias, column in columns_by_alias.items()
                ),
            )
        )
        value_exprs = {
            alias: latest_value_expr(
                alias,
                f"{IS_UPSERT} AND {get_field('payload', column.name)} IS NOT NULL AND NOT {is_placeholder(alias)}",
            )
            for alias, column in columns_by_alias.items()
        }
        state_df = select_with_target_names(
            aggregate_by(
                changes_df,
                spec.key_aliases,
                latest=latest_value_expr("struct(landing_key, operation)"),
                **value_exprs,
            ),
            spec,
            *spec.key_aliases,
            *(
                (column, try_cast_text(alias, column.sql_type))
                for alias, column in columns_by_alias.items()
            ),
            "latest.operation = 'd' AS is_deleted",
            "latest.operation AS last_operation",
            "latest.landing_key AS last_landing_key",
        )
        return self._upserting(
            state_df, [column.stored.name for column in spec.key_columns]
        )


class SchemaDriftView(StreamView):
    """The unmapped fields in a landing stream, with their inferred types."""

    def __init__(self, lake: Lakehouse, specs: Collection[TableSpec]):
        super().__init__(lake, "schema_drift")
        self._mapped = mapped_columns(lake.spark, specs).selectExpr(
            "table_name", "upper(column_name) AS folded"
        )

    def read(self) -> DataFrame:
        """Return the unmapped fields, excluding any that have been mapped since they were stored."""
        return self._unmapped(super().read())

    def _unmapped(self, fields_df: DataFrame) -> DataFrame:
        normalized_df = fields_df.selectExpr("*", "upper(column_name) AS folded")
        return normalized_df.join(
            self._mapped, ["table_name", "folded"], "left_anti"
        ).drop("folded")

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        drift_df = discovery.infer_field_types(
            self._unmapped(discovery.extract_field_values(source))
        )
        return self._upserting(drift_df, discovery.FIELD_KEY_COLUMNS)


class ChangeRatesView(StreamView):
    """Change counts by operation per table and source-time window. Late records update earlier windows."""

    def __init__(self, lake: Lakehouse, minutes: int = 10):
        super().__init__(lake, f"change_rates_{minutes}")
        self._minutes = minutes

    def _writer(self, source: TableLogs) -> DataStreamWriter:
        return self._upserting(
            compute_change_rates(source, self._minutes), ["table_name", "window_start"]
        )


class RunHealthView(StreamView):
    """Each target's health status (EXPIRED, FAILING or OK), derived from the stream of run events.

    A late-arriving success resolves only the failures logged at or before it, so a failure
    count is not enough state. Open failures are stored as rows in a second table, which
    also makes reprocessing an event or batch idempotent.
    """

    def __init__(self, lake: Lakehouse):
        super().__init__(lake, "run_health")
        self._open = VersionedTable(self.folder / "open_failures")

    def read(self) -> DataFrame:
        """Return the table with health recomputed at read time, since a crashed loader triggers no new batches."""
        return self._judged(super().read().drop("health"))

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        outcomes_df = get_apply_events(source).selectExpr(
            *TARGET,
            f"IF({IS_SUCCESS}, logged_at, NULL) AS last_success_at",
            f"IF({IS_FAILURE}, logged_at, NULL) AS last_failure_at",
            f"IF({IS_FAILURE}, concat(sha2(record_attributes, 256), record_type), NULL) AS failure",
        )
        self._open.create(outcomes_df.schema)
        self._table.create(self._health(outcomes_df).schema)
        return outcomes_df.writeStream.foreachBatch(self._update)

    def _update(self, outcomes_df: DataFrame, _batch_id: int) -> None:
        existing_df = self._table.read().selectExpr(
            *TARGET, "last_success_at", "last_failure_at", "NULL AS failure"
        )
        combined_df = aggregate_by(
            existing_df.unionByName(self._open.read()).unionByName(outcomes_df),
            [*TARGET, "last_failure_at", "failure"],
            last_success_at="max(last_success_at)",
        )
        with (
            staged(combined_df) as combined_df,
            staged(
                aggregate_by(combined_df, TARGET, recovered_at="max(last_success_at)")
            ) as recoveries_df,
        ):
            failures_df = combined_df.where("failure IS NOT NULL").join(
                recoveries_df, list(TARGET)
            )
            open_failures_df = failures_df.where(
                "recovered_at IS NULL OR last_failure_at > recovered_at"
            )
            self._open.rewrite(open_failures_df.select(*outcomes_df.columns))
            timestamps_df = combined_df.selectExpr(
                "* EXCEPT (failure)", "NULL AS failure"
            )
            self._table.rewrite(
                self._health(timestamps_df.unionByName(self._open.read()))
            )

    def _health(self, outcomes_df: DataFrame) -> DataFrame:
        targets_df = aggregate_by(
            outcomes_df,
            TARGET,
            last_success_at="max(last_success_at)",
            last_failure_at="max(last_failure_at)",
            open_failures="count(failure)",
        )
        return self._judged(targets_df)

    def _judged(self, targets_df: DataFrame) -> DataFrame:
        within_ttl = f"last_success_at >= {literal(self.lake.now() - CHECKPOINT_TTL)}"
        return targets_df.selectExpr(
            "*",
            f"IF({within_ttl}, IF(open_failures > 0, 'FAILING', 'OK'), 'EXPIRED') AS health",
        )

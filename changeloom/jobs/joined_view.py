"""A denormalized view of a table and its parent tables, refreshed incrementally from their change feeds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.sql import quoted
from changeloom.functions.times import to_micros
from changeloom.operators.grouping import aggregate_by
from changeloom.operators.joining import salted_lookup_join
from changeloom.sources.lakehouse import Lakehouse
from changeloom.sources.scratch import scratch_scope, materialize
from changeloom.sources.stored import VersionedTable
from changeloom.tables import DEFAULT_SCHEMA, TableSpec

# Column holding the number of the refresh that last changed a stored row.
_CHANGED_IN = "changed_in_refresh"


@dataclass(frozen=True)
class ViewSource:
    """A source table and the columns it contributes to the view."""

    spec: TableSpec
    columns: Sequence[str]

    @property
    def key(self) -> str:
        """The join key of a parent table, which must have exactly one key column."""
        (name,) = self.spec.stored_keys
        return name


class JoinedView:
    """A materialized view with one row per non-deleted row of the first source in ``parts``.

    Each later source's key must be among the columns of the preceding source. Non-deleted parent rows are
    deduplicated by keeping the most recently updated, with ties broken by ascending column values, nulls last.
    The view is bucketed by the first parent's key. A refresh rebuilds only the rows whose value of that key is
    affected by the change feeds, or all rows if a target was modified without a change feed.
    """

    def __init__(
        self,
        lake: Lakehouse,
        name: str,
        parts: Sequence[ViewSource],
        schema: str = DEFAULT_SCHEMA,
    ):
        self._lake = lake
        self._parts = parts
        self._schema = schema
        self._link = parts[1].key
        self._table = VersionedTable((lake.state / "views").named(schema).named(name))

    def read(self) -> DataFrame:
        """Return the view's rows. ``is_changed`` flags those with no identical row before the last refresh."""
        is_changed = F.col(_CHANGED_IN) == self._table.last_mark()["refresh"]
        return self._table.read().withColumn("is_changed", is_changed).drop(_CHANGED_IN)

    @scratch_scope()
    def refresh(self) -> None:
        """Update the view to the targets' latest commits. A no-op if there are no new commits."""
        targets = [
            self._lake.target(source.spec.name, self._schema) for source in self._parts
        ]
        snapshots = (
            target.widened(source.spec) for source, target in zip(self._parts, targets)
        )
        tables = [snapshot.read().where("NOT is_deleted") for snapshot in snapshots]
        last_metadata = self._table.last_mark()
        commits = [target.commit.number for target in targets]
        if last_metadata is None:
            joined_df = self._joined(tables).withColumn(_CHANGED_IN, F.lit(0))
            self._table.create(joined_df.schema)
            self._table.rewrite(
                joined_df, [self._link], {"commits": commits, "refresh": 1}
            )
        elif last_metadata["commits"] != commits:
            metadata = {"commits": commits, "refresh": last_metadata["refresh"] + 1}
            try:
                feeds = [
                    target.changes_since(version)
                    for target, version in zip(targets, last_metadata["commits"])
                ]
            except LookupError:
                self._table.rewrite(
                    _mark_changed_rows(
                        self._joined(tables), self._table.read(), metadata["refresh"]
                    ),
                    mark=metadata,
                )
            else:
                self._follow(tables, feeds, metadata)

    def _follow(
        self, tables: list[DataFrame], feeds: list[DataFrame], metadata: dict
    ) -> None:
        join_condition = F.expr(f"{quoted(self._link)} <=> reached_link")

        def rebuild_affected_rows(old_df: DataFrame, keys_df: DataFrame) -> DataFrame:
            keys_df = keys_df.toDF("reached_link")
            new_df = self._joined(
                [tables[0].join(keys_df, join_condition, "left_semi"), *tables[1:]]
            )
            marked_df = _mark_changed_rows(
                new_df,
                old_df.join(keys_df, join_condition, "left_semi"),
                metadata["refresh"],
            )
            return old_df.join(keys_df, join_condition, "left_anti").union(marked_df)

        self._table.update(
            self._reached_links(tables, feeds),
            [self._link],
            rebuild_affected_rows,
            metadata,
        )

    def _reached_links(
        self, tables: list[DataFrame], feeds: list[DataFrame]
    ) -> DataFrame:
        """Return the affected join keys by propagating changed keys from the last parent back to the first."""
        keys_df = None
        for source, parent_df, feed_df in reversed(
            list(zip(self._parts, tables, feeds))[1:]
        ):
            changed_df = feed_df.select(quoted(source.key))
            if keys_df is not None:
                changed_df = changed_df.union(
                    parent_df.join(keys_df, keys_df.columns, "left_semi").select(
                        quoted(source.key)
                    )
                )
            keys_df = materialize(changed_df.distinct())
        return keys_df.union(feeds[0].select(quoted(self._link))).distinct()

    def _joined(self, tables: list[DataFrame]) -> DataFrame:
        """Left join each parent, first deduplicating it to one row per referenced key to avoid join fan-out."""
        joined_df = child_df = tables[0].select(*map(quoted, self._parts[0].columns))
        for source, parent_df in zip(self._parts[1:], tables[1:]):
            columns = list(map(quoted, source.columns))
            order = ", ".join(
                f"{value} IS NULL, {value}"
                for value in [f"-{to_micros('dw_updated_date')}", *columns]
            )
            latest_df = aggregate_by(
                parent_df,
                [quoted(source.key)],
                best=f"min_by(struct({', '.join(columns)}), struct({order}))",
            )
            referenced_df = latest_df.join(
                child_df.select(quoted(source.key)).distinct(), source.key
            )
            child_df = materialize(referenced_df.select(quoted(source.key), "best.*"))
            joined_df = salted_lookup_join(
                joined_df, child_df, [source.key], self._parts[0].columns, "left"
            )
        return joined_df.select(
            *(quoted(name) for source in self._parts for name in source.columns)
        )


def _mark_changed_rows(
    new_df: DataFrame, old_df: DataFrame, refresh_number: int
) -> DataFrame:
    """Tag rows that have no null-safe match in ``old_df`` with ``refresh_number``, and all others with 0."""
    known_df = (
        old_df.drop(_CHANGED_IN)
        .selectExpr("struct(*) AS row", "true AS known")
        .distinct()
    )
    joined_df = new_df.selectExpr("struct(*) AS row").join(known_df, "row", "left")
    return joined_df.selectExpr(
        "row.*", f"IF(known, 0, {refresh_number}) AS {_CHANGED_IN}"
    )

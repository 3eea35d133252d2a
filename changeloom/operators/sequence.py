"""Ordered, per-key window computations that stay parallel under data skew.

``Window.partitionBy(key)`` sends all rows of a key to one task. This module
detects hot keys by sampling and splits them into segments of similar size.
Windows run per segment; each segment is then joined to a one-row aggregate of
the segments before or after it. The result is exact for any choice of split
points, and without a hot key the computation is a plain window.

Spark sizes shuffle tasks by compressed bytes and caps their number at
``spark.sql.shuffle.partitions``, so each sort would grow with the table. This
module derives the number of tasks from the rows' in-memory size instead.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from changeloom.functions.sql import quoted
from changeloom.operators.grouping import aggregate_by
from changeloom.sources.scratch import materialize

# Target number of uncompressed bytes sorted per task.
SORT_BYTES_SETTING = "spark.changeloom.sortBytes"

_DEFAULT_SORT_BYTES = 64 * 2**20
# Per-row sort overhead: length, null bits, pointer and prefix.
_ROW_OVERHEAD_BYTES = 40
# Sample row sizes: measuring a document costs about as much as parsing it, and the task count only needs an estimate.
_SIZE_SAMPLE_INTERVAL = 8
_SEGMENTS_PER_TASK = 2
_SEGMENTS_PER_PARTITION = 32
_MAX_SEGMENTS = 8192
_SAMPLES_PER_SEGMENT = 32
_UNSPLIT_SEGMENT = -1


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows of a key strictly before, or strictly after, each row."""

    function: str
    value: str
    ahead: bool = False

    def over(self, expr: str, partition_by: str, order_by: str) -> str:
        """Build the window expression that applies this aggregate to ``expr``."""
        if self.function == "nearest":
            offset_func = "lead" if self.ahead else "lag"
            return f"{offset_func}({expr}) IGNORE NULLS OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
        window_expr = (
            f"{self.function}({expr}) OVER (PARTITION BY {partition_by}"
            f" ORDER BY {order_by} {'DESC' if self.ahead else 'ASC'}"
            " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        return f"coalesce({window_expr}, 0)" if self.function == "sum" else window_expr

    def digest(self, order_by: str) -> str:
        """Build the partial aggregate that summarizes a whole segment for use by other segments."""
        if self.function == "nearest":
            agg_func = "min_by" if self.ahead else "max_by"
            return (
                f"{agg_func}({self.value}, IF({self.value} IS NULL, NULL, {order_by}))"
            )
        return f"{self.function}({self.value})"

    def combine(self, local_expr: str, carry_expr: str) -> str:
        """Merge the segment-local result with the value carried over from other segments."""
        if self.function == "sum":
            return f"{local_expr} + coalesce({carry_expr}, 0)"
        merge_func = {"nearest": "coalesce", "max": "greatest", "min": "least"}[
            self.function
        ]
        return f"{merge_func}({local_expr}, {carry_expr})"


def previous_non_null(expr: str) -> RunningAggregate:
    """Build an aggregate for the nearest non-null value in the preceding rows."""
    return RunningAggregate("nearest", expr)


def next_non_null(expr: str) -> RunningAggregate:
    """Build an aggregate for the nearest non-null value in the following rows."""
    return RunningAggregate("nearest", expr, ahead=True)


def sum_before(expr: str) -> RunningAggregate:
    """Build a running sum over the preceding rows, which is 0 if there are none."""
    return RunningAggregate("sum", expr)


def count_before(condition: str) -> RunningAggregate:
    """Build a running count of the preceding rows that match the condition."""
    return sum_before(f"IF({condition}, 1L, 0L)")


def count_after(condition: str) -> RunningAggregate:
    """Build a running count of the following rows that match the condition."""
    return replace(count_before(condition), ahead=True)


def max_before(expr: str) -> RunningAggregate:
    """Build a running maximum over the preceding rows."""
    return RunningAggregate("max", expr)


def max_after(expr: str) -> RunningAggregate:
    """Build a running maximum over the following rows."""
    return RunningAggregate("max", expr, ahead=True)


def min_after(expr: str) -> RunningAggregate:
    """Build a running minimum over the following rows."""
    return RunningAggregate("min", expr, ahead=True)


@dataclass(frozen=True)
class KeyedSequence:
    """Rows ordered within each key. Successive scans share one shuffle."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: str
    segmented: bool = False
    subkeys: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: str = "position",
        parts: str = "1",
    ) -> KeyedSequence:
        """Create a sequence partitioned by non-null ``keys`` and ordered by the ``order_by`` column.

        ``order_by`` must be an array of non-null BIGINTs that is unique within each
        key. The DataFrame is materialized first, so pass only the columns needed.
        ``parts`` is a SQL expression for how many rows each input row expands to in :meth:`subdivided`.
        """
        spark = df.sparkSession
        observation = Observation()
        key_hash = f"xxhash64({', '.join(keys)})"
        is_sampled = f"xxhash64({key_hash}, {order_by}) % {_SIZE_SAMPLE_INTERVAL} = 0"
        row_bytes = _row_bytes_expr(df.schema, [*keys, order_by], parts)
        size_expr = f"{_SIZE_SAMPLE_INTERVAL} * coalesce(sum(IF({is_sampled}, {row_bytes}, 0)), 0) AS bytes"
        df = materialize(
            df.observe(observation, F.expr("count(*) AS rows"), F.expr(size_expr))
        )
        num_tasks = ceil(
            observation.get["bytes"]
            / int(spark.conf.get(SORT_BYTES_SETTING, str(_DEFAULT_SORT_BYTES)))
        )
        split_points = _find_split_points(
            df, observation.get["rows"], num_tasks, key_hash, order_by
        )
        if split_points:
            df = df.selectExpr(
                "*", f"{_segment_id_expr(split_points, key_hash, order_by)} AS segment"
            )
        sequence = cls(df, tuple(keys), order_by, bool(split_points))
        if num_tasks <= 1:
            return sequence
        num_tasks = max(num_tasks, spark.sparkContext.defaultParallelism)
        return replace(
            sequence, rows=df.repartition(num_tasks, *map(F.expr, sequence.partition))
        )

    @property
    def partition(self) -> list[str]:
        """The columns that the rows are shuffled by."""
        return [*self.keys, "segment"] if self.segmented else list(self.keys)

    def subdivided(self, df: DataFrame, subkey: str) -> KeyedSequence:
        """Continue with a derived DataFrame that keeps the ``partition`` and ``order`` columns and adds a subkey."""
        return replace(self, rows=df, subkeys=(*self.subkeys, subkey))

    def where(self, condition: str) -> KeyedSequence:
        """Filter the rows used by subsequent scans."""
        return replace(self, rows=self.rows.where(condition))

    def scan(self, **aggregates: RunningAggregate) -> KeyedSequence:
        """Add one running aggregate column per keyword argument."""
        partition_by = ", ".join([*self.partition, *self.subkeys])
        local_df = self.rows.selectExpr(
            "*",
            *(
                f"{agg.over(agg.value, partition_by, self.order)} AS {name}"
                for name, agg in aggregates.items()
            ),
        )
        if not self.segmented:
            return replace(self, rows=local_df)
        carry_df, carry_exprs = self._other_segments(aggregates), {
            name: f"outside_{name}" for name in aggregates
        }
        if self.subkeys:
            # Adding the subkeys to the join key would reshuffle all rows, so build a map by subkey for each segment.
            subkey = f"struct({', '.join(self.subkeys)})"
            map_exprs = {
                name: f"map_from_entries(collect_list(struct({subkey}, {name})))"
                for name in carry_exprs.values()
            }
            carry_df = aggregate_by(carry_df, self.partition, **map_exprs)
            carry_exprs = {
                name: f"try_element_at({column}, {subkey})"
                for name, column in carry_exprs.items()
            }
        combined_df = local_df.join(
            materialize(carry_df), self.partition, "left"
        ).selectExpr(
            *self.rows.columns,
            *(
                f"{agg.combine(name, carry_exprs[name])} AS {name}"
                for name, agg in aggregates.items()
            ),
        )
        return replace(self, rows=combined_df)

    def _other_segments(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Aggregate over a hot key's preceding or following segments, returning one row per segment and subkey."""
        keys = [*self.keys, *self.subkeys]
        partials_df = aggregate_by(
            self.rows.where(f"segment <> {_UNSPLIT_SEGMENT}"),
            [*keys, "segment"],
            **{name: agg.digest(self.order) for name, agg in aggregates.items()},
        )
        return partials_df.selectExpr(
            *keys,
            "segment",
            *(
                f"{agg.over(name, ', '.join(keys), 'segment')} AS outside_{name}"
                for name, agg in aggregates.items()
            ),
        )


def _row_bytes_expr(
    schema: StructType, repeated_columns: Sequence[str], parts: str
) -> str:
    """Estimate a row's sort size in bytes once it expands to ``parts`` rows that each contain ``repeated_columns``."""
    per_part_terms = [f"{_ROW_OVERHEAD_BYTES + 8 * len(schema)}L"]
    per_row_terms = ["0L"]
    for field in schema:
        (per_part_terms if field.name in repeated_columns else per_row_terms).extend(
            _variable_bytes_exprs(quoted(field.name), field.dataType)
        )
    return f"greatest({parts}, 1) * ({' + '.join(per_part_terms)}) + {' + '.join(per_row_terms)}"


def _variable_bytes_exprs(expr: str, data_type: DataType) -> list[str]:
    """Build SQL terms whose sum estimates the bytes a value uses beyond its fixed-width slot in the row."""
    match data_type:
        case StructType():
            field_terms = (
                _variable_bytes_exprs(f"{expr}.{quoted(field.name)}", field.dataType)
                for field in data_type
            )
            return [
                f"{8 + 8 * len(data_type)}L",
                *(term for terms in field_terms for term in terms),
            ]
        case ArrayType(elementType=NumericType()):
            return [f"coalesce(16 + 8L * array_size({expr}), 0)"]
        case StringType() | BinaryType() | VariantType() | ArrayType() | MapType():
            return [f"coalesce(octet_length(CAST({expr} AS STRING)), 0)"]
    return []


def _find_split_points(
    df: DataFrame, row_count: int, num_tasks: int, key_hash: str, order_by: str
) -> list[list[int]]:
    """Return sorted ``[key_hash, *order_by]`` split points for hot keys, up to about ``_MAX_SEGMENTS``."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_segments = min(num_tasks * _SEGMENTS_PER_TASK, _MAX_SEGMENTS)
    sample_size = (
        max(min(num_partitions * _SEGMENTS_PER_PARTITION, _MAX_SEGMENTS), min_segments)
        * _SAMPLES_PER_SEGMENT
    )
    # When a few large rows fill a task, reduce the step so that segments stay smaller than a task.
    step = (
        min(_SAMPLES_PER_SEGMENT, ceil(row_count / min_segments))
        if num_tasks > 1
        else _SAMPLES_PER_SEGMENT
    )
    points_df = df.selectExpr(f"{key_hash} AS key_hash", f"{order_by} AS point")
    ranked_df = points_df.sample(
        sample_size / max(row_count, sample_size), seed=0
    ).selectExpr(
        "*", "row_number() OVER (PARTITION BY key_hash ORDER BY point) AS place"
    )
    split_rows = ranked_df.where(f"place % {step} = 0").collect()
    return sorted([row.key_hash, *row.point] for row in split_rows)


def _segment_id_expr(
    split_points: list[list[int]], key_hash: str, order_by: str
) -> str:
    """Build the segment ID: for a hot key's row, a binary search counts the split points at or below it."""
    hot_keys = ", ".join(
        f"{hash_value}L" for hash_value in sorted({point[0] for point in split_points})
    )
    steps = ", ".join(
        str(2**bit) for bit in reversed(range(len(split_points).bit_length()))
    )
    splits_expr = f"from_json('{json.dumps(split_points)}', 'ARRAY<ARRAY<BIGINT>>')"
    advance_expr = (
        f"IF(get({splits_expr}, found + step - 1) <= point, found + step, found)"
    )
    search_lambda = (
        f"point -> aggregate(array({steps}), 0, (found, step) -> {advance_expr})"
    )
    point_expr = f"concat(array({key_hash}), {order_by})"
    return f"IF({key_hash} IN ({hot_keys}), transform(array({point_expr}), {search_lambda})[0], {_UNSPLIT_SEGMENT})"

"""Trace primary key changes from each retired key to the row's final key."""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from changeloom.functions.documents import text
from changeloom.functions.sql import quoted
from changeloom.functions.values import try_cast_text
from changeloom.operators.decode import IS_DELETE, decode_change_records
from changeloom.operators.grouping import latest_value_expr, aggregate_by
from changeloom.operators.joining import salted_lookup_join
from changeloom.sources.scratch import materialize
from changeloom.tables import TableSpec

# Header on the connector's delete event that holds the row's new key.
NEW_KEY_HEADER = "__debezium.newkey"


def build_key_lineage(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per retired key, with its ``next_`` and ``final_`` keys and the ``hops`` to the final key.

    A key is retired if its latest change is a delete that specifies a new key.
    A chain that leads into a cycle is marked ``endless`` and has no final key.
    """
    keys = list(zip(spec.key_aliases, spec.key_columns))
    new_key = ", ".join(
        f"{try_cast_text(text('metadata', 'headers', NEW_KEY_HEADER, column.name), column.sql_type)} AS {alias}"
        for alias, column in keys
    )
    latest = aggregate_by(
        decode_change_records(records, spec),
        spec.key_aliases,
        successor=latest_value_expr(f"IF({IS_DELETE}, struct({new_key}), NULL)"),
    )
    links = latest.where(
        " AND ".join(f"successor.{alias} IS NOT NULL" for alias in spec.key_aliases)
    ).selectExpr(f"struct({', '.join(spec.key_aliases)}) AS origin", "successor")
    prefixes = {"origin": "", "successor": "next_", "final": "final_"}
    return resolve_link_chains(links).selectExpr(
        *(
            f"{struct_name}.{alias} AS {quoted(prefix + column.stored.name)}"
            for struct_name, prefix in prefixes.items()
            for alias, column in keys
        ),
        "hops",
        "final IS NULL AS endless",
    )


def resolve_link_chains(links: DataFrame) -> DataFrame:
    """Follow ``origin`` to ``successor`` links, one per origin, to the ``final`` node and count the ``hops``.

    Uses pointer jumping: each iteration extends every unresolved path by the path of its end node,
    doubling its length, so a chain of n links takes log n iterations. If an iteration resolves
    no paths, the remaining ones lead into cycles and get null ``final`` and ``hops``.
    """
    paths = materialize(
        links.selectExpr(
            "origin", "successor", "successor AS final", "1L AS hops", "false AS closed"
        )
    )
    resolved = []
    while True:
        next_paths = reduce(DataFrame.union, resolved, paths).selectExpr(
            "origin AS final", "struct(final, hops, closed) AS onward"
        )
        extended = salted_lookup_join(
            paths.where("NOT closed"), next_paths, ["final"], ["origin"], "left"
        ).selectExpr(
            "origin",
            "successor",
            "coalesce(onward.final, final) AS final",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.closed, true) AS closed",
        )
        resolved.append(paths.where("closed"))
        progress = Observation()
        should_continue = F.expr(
            "bool_or(closed) AND NOT bool_and(closed) AS unfinished"
        )
        paths = materialize(extended.observe(progress, should_continue))
        if not progress.get["unfinished"]:
            break
    return reduce(DataFrame.union, resolved, paths).selectExpr(
        "origin",
        "successor",
        "IF(closed, final, NULL) AS final",
        "IF(closed, hops, NULL) AS hops",
    )

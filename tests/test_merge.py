"""Test each merge rule with a hand-written case."""

import pytest

from changeloom.functions.values import PLACEHOLDER
from changeloom.operators.batches import compute_batch_stats
from changeloom.operators.merge import compute_merge_effects, reduce_batch, rows_after
from changeloom.sources.frames import create_local_df
from changeloom.sources.landing import LANDING_SCHEMA
from changeloom.tables import TableSpec
from tests.builders import OLD_TIMESTAMP, RECENT_TIMESTAMP, make_record, make_target_row
from tests.naive.world import NOW

SPEC = TableSpec.of(
    "item", ["id"], {"id": "STRING", "size": "BIGINT", "chgts": "TIMESTAMP_NTZ"}
)

LIVE = {"size": 0, "chgts": OLD_TIMESTAMP}
DELETED = LIVE | {"deleted": True}

# The size column, followed by the five audit columns.
UNCHANGED_ROW = (0, OLD_TIMESTAMP, None, None, False, "c")


def make_updated_row(size):
    return (size, OLD_TIMESTAMP, NOW, None, False, "u")


def change(op, size=None, chgts=OLD_TIMESTAMP, **envelope):
    return op, {"size": size, "chgts": chgts.isoformat()}, envelope


# Case name -> (existing target rows, changes in load order, expected rows).
CASES = {
    "create": ([], [change("c", 1)], [(1, NOW, None, None, False, "c")]),
    "update of a missing row inserts it": (
        [],
        [change("u", 1)],
        [(1, NOW, NOW, None, False, "u")],
    ),
    "delete alone creates nothing": ([], [change("d")], []),
    "insert then delete": (
        [],
        [change("c", 1), change("d", PLACEHOLDER)],
        [(1, NOW, None, RECENT_TIMESTAMP, True, "d")],
    ),
    "guard sees the inserted values": (
        [],
        [change("c", 1, NOW), change("d", 1)],
        [(1, NOW, None, None, False, "c")],
    ),
    "update": ([LIVE], [change("u", 1)], [make_updated_row(1)]),
    "update revives": ([DELETED], [change("u", 1)], [make_updated_row(1)]),
    "repeated rows all change": (
        [LIVE, DELETED],
        [change("u", 1)],
        [make_updated_row(1)] * 2,
    ),
    "delete discards the update": (
        [LIVE],
        [change("u", 1), change("d")],
        [(0, OLD_TIMESTAMP, None, RECENT_TIMESTAMP, True, "d")],
    ),
    "guard blocks on equal times": (
        [LIVE | {"chgts": RECENT_TIMESTAMP}],
        [change("u", 1), change("d")],
        [UNCHANGED_ROW],
    ),
    "null guard value blocks": (
        [LIVE | {"chgts": None}],
        [change("d")],
        [UNCHANGED_ROW],
    ),
    "null record time blocks": ([LIVE], [change("d", created=None)], [UNCHANGED_ROW]),
    "first delete time stays": (
        [DELETED],
        [change("d")],
        [(0, OLD_TIMESTAMP, None, OLD_TIMESTAMP, True, "d")],
    ),
    "null operation wins and does nothing": (
        [LIVE],
        [change("u", 1), change(None, 2)],
        [UNCHANGED_ROW],
    ),
    "source time beats load order": (
        [LIVE],
        [change("u", 1, at=9), change("u", 2, at=8, lsn=9)],
        [make_updated_row(1)],
    ),
    "lsn settles equal times": (
        [LIVE],
        [change("u", 1, at=5, lsn=2), change("u", 2, at=5)],
        [make_updated_row(1)],
    ),
    "landing key settles full ties": (
        [LIVE],
        [change("u", 1, at=5), change("u", 2, at=5)],
        [make_updated_row(2)],
    ),
    "null lsn is newest": (
        [LIVE],
        [change("u", 1, at=5, lsn=None), change("u", 2, at=5, lsn=2**63 - 1)],
        [make_updated_row(1)],
    ),
    "placeholder filled from the batch": (
        [LIVE],
        [change("u", 1), change("u", PLACEHOLDER)],
        [make_updated_row(1)],
    ),
    "placeholder keeps the stored value": (
        [LIVE],
        [change("u", PLACEHOLDER)],
        [make_updated_row(0)],
    ),
    "json null is a value": (
        [LIVE],
        [change("u", 1), change("u", None), change("u", PLACEHOLDER)],
        [make_updated_row(None)],
    ),
    "misfit becomes null": ([LIVE], [change("u", "many")], [make_updated_row(None)]),
    None: ([LIVE], [change("u", 1)], [UNCHANGED_ROW]),
}


def run_merge(spark, target_rows):
    changes = [
        (name, *entry) for name, (_, entries, _) in CASES.items() for entry in entries
    ]
    rows = [
        make_record(i, op, {"id": name}, payload, **envelope)
        for i, (name, op, payload, envelope) in enumerate(changes)
    ]
    records_df = create_local_df(spark, reversed(rows), LANDING_SCHEMA).repartition(3)
    batch = reduce_batch(
        records_df, SPEC, compute_batch_stats(records_df, SPEC).flagged
    )
    return rows_after(
        compute_merge_effects(
            create_local_df(spark, target_rows, SPEC.target_schema()), batch, NOW
        )
    ).collect()


@pytest.fixture(scope="module")
def after(spark):
    return run_merge(
        spark,
        [
            make_target_row(id=name, **row)
            for name, (rows, _, _) in CASES.items()
            for row in rows
        ],
    )


@pytest.mark.parametrize("name", CASES, ids=lambda name: name or "null key")
def test_merge_rule(after, name):
    assert [(row.size, *row[3:]) for row in after if row.id == name] == CASES[name][2]


def test_merge_is_idempotent_for_data_columns(spark, after):
    replayed_rows = run_merge(spark, [row.asDict() for row in after])
    assert sorted(str(row[:3]) for row in replayed_rows) == sorted(
        str(row[:3]) for row in after
    )

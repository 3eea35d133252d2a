"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "rank",
    "salt",
    "count",
    "start",
    "end",
    "length",
    "digest",
    "root",
    "spans",
    "a.b",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds are very unlikely to share a phrase."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdgklmnprst", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, "Ünï çödé 😀 ß İ 中文 ▁ \x00 end"),
    (6, generate_text(6, 70)),
    (6, generate_text(6, 70)),
    (6, generate_text(7, 70)),
    (None, generate_text(6, 70)),
    (None, generate_text(8, 70)),
    (None, None),
    (-(2**63), "123 456 !!!"),
    (2**63 - 1, "x" * 5000),
    (9, generate_text(9, 30_000)),
]


def make_documents(spark, rows, **extra_columns):
    """Build a DataFrame from ``(doc_id, text)`` tuples or texts numbered from 0, plus any extra string columns."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_columns}.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": pa.array(ids, pa.int64()), **string_columns})
    )


def make_edge_case_documents(spark, rows=EDGE_CASE_ROWS):
    """Build edge-case documents with null ``lang`` and ``source``, plus every column in ``CONFLICTING_COLUMNS``."""
    docs = make_documents(
        spark, rows, lang=[None] * len(rows), source=[None] * len(rows)
    )
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def collect_multiset(df, *columns) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))

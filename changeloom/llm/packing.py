"""Pack tokenized documents into as few fixed-length training sequences as possible, without unnecessary splits.

Spark builds a histogram of piece lengths, the bin-packing plan is computed from it, and each piece is assigned a slot
by its rank among pieces of the same length. Packing is global, but no single process ever holds the whole corpus.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeloom.llm.batches import (
    binary_array,
    enumerate_rows,
    lengths_to_offsets,
    slice_batches,
)
from changeloom.llm.bin_plan import Pattern, plan_bins
from changeloom.llm.bpe import BytePairEncoder, read_vocabulary, get_tokenizer_path
from changeloom.llm.frames import doc_id, with_salt, text_or_empty, row_struct
from changeloom.sources.frames import create_local_df
from changeloom.sources.scratch import materialize

SEQUENCE_TOKENS = 1024

_SLICE_BYTES = 8 * 2**20
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOTS_SCHEMA = "length long, slots array<struct<first_rank long, per_sequence long, first_sequence long, first_offset long>>"


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id, piece, start, length, ids``, with ids encoded as little-endian 32-bit integers. Only a document's
    first piece may be shorter than ``capacity``. Null or empty text yields only the EOS token. Rows are split
    independently, so duplicate rows produce duplicate pieces and a null ``doc_id`` stays null.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    path = tokenizer_path or get_tokenizer_path("byte_bpe_50k.json")
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(*vocabulary.value)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            ids, offsets = encoder.encode_texts(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
            token_counts = np.diff(offsets) + 1
            row_indices, piece_indices = enumerate_rows(-(-token_counts // capacity))
            ends = (
                (token_counts[row_indices] - 1) % capacity
                + 1
                + piece_indices * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": binary_array(ids, lengths_to_offsets(ends - starts)),
                }
            )

    return docs.select(doc_id(), text_or_empty().alias("text")).mapInArrow(
        tokenize_and_split, _PIECES_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``doc_id``, a ``piece`` number and a ``length``.

    Provably optimal groups of up to three pieces are assigned first, and the rest are packed by best fit; see
    :mod:`changeloom.llm.bin_plan`. Sequences are numbered from 0 and have no gaps. Duplicate pieces each get their own
    slot, and empty input returns no rows. Raises ``ValueError`` if a length is not between 1 and ``capacity``.
    """
    rows = materialize(
        pieces.select("length", "doc_id", "piece", row_struct(pieces).alias("row"))
    )
    length_counts = dict(rows.groupBy("length").count().limit(capacity + 1).collect())
    if not length_counts.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    # Small enough to broadcast: one row per length, and the number of slots depends only on the capacity.
    slots = F.broadcast(
        _build_slot_table(pieces.sparkSession, plan_bins(length_counts, capacity))
    )
    slot = F.element_at(
        F.filter("slots", lambda slot: slot.first_rank <= F.col("rank")), -1
    )
    assigned = (
        _rank_within_length(rows)
        .join(slots, "length")
        .select("row", "length", "rank", slot.alias("slot"))
    )
    sequence_id = F.expr(
        "slot.first_sequence + (rank - slot.first_rank) DIV slot.per_sequence"
    )
    offset = F.expr(
        "slot.first_offset + (rank - slot.first_rank) % slot.per_sequence * length"
    )
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with ``sequence_id, length, ids`` and its ``pieces`` ordered by offset."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per length. To avoid skew, each salt bucket is ranked separately and then offset."""
    salted = with_salt(pieces, "doc_id", "piece")
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    base_ranks = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("base"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    )
    return salted.join(base_ranks, ["length", "salt"]).withColumn(
        "rank", F.col("base") + local_rank - 1
    )


def _build_slot_table(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Build a lookup table that maps each length's rank ranges to sequence ranges and offsets."""
    slots = defaultdict(list)
    next_rank = Counter()
    first_sequence = 0
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, run in groupby(pattern):
            num_pieces = len(list(run))
            slot = {
                "per_sequence": num_pieces,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            slots[length].append({"first_rank": next_rank[length], **slot})
            next_rank[length] += num_pieces * num_sequences
            offset += num_pieces * length
        first_sequence += num_sequences
    return create_local_df(
        spark,
        ({"length": length, "slots": runs} for length, runs in slots.items()),
        _SLOTS_SCHEMA,
    )

"""Hash-based deduplication of lines, paragraphs and long passages.

Text units are normalised, hashed and grouped by digest across the corpus. The first occurrence is kept, and the
others are removed at their original offsets.

Line-level matching would miss a passage pasted into the middle of a line, so every long word sequence is also a unit.
To avoid emitting one row per word, adjacent passages are merged into runs. A run that equals an earlier one is removed
whole, and only partially matching runs are expanded into passages for a second pass. The result is the same as
grouping every passage.

Each batch is deduplicated locally and emits one representative per digest. This limits skew: a unit found in every
document adds only one row per batch to its group. Short units emit up to ``min_count`` representatives, just enough
to check the frequency threshold.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeloom.functions.sql import LONG_MAX
from changeloom.llm.batches import slice_batches
from changeloom.llm.frames import doc_id, text_or_empty, row_struct
from changeloom.llm.text_units import HashedTexts, TextUnits

_LINE_BREAKS = {"line": 1, "paragraph": 2}
_SLICE_BYTES = 4 * 2**20

# Occurrence states:
#   _UNIFORM: representative of a digest whose units in the batch are all equal
#   _MIXED: representative of a digest whose units in the batch differ
#   _SHORT: representative of a short unit
#   _PARTIAL: unit that shares its digest with a different unit
#   _REPEATED: duplicate of an earlier unit
_UNIFORM, _MIXED, _SHORT, _PARTIAL, _REPEATED = range(5)

_OCCURRENCES_SCHEMA = (
    "key long, rank long, start int, end int, digest long, check int, state byte"
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_RESULT_SCHEMA = (
    "text string, removed array<struct<start int, end int>>, removed_passages int"
)


@dataclass(frozen=True)
class DedupOptions:
    """Options for deduplicating each non-blank ``unit`` (line or paragraph) and sequence of ``passage_words`` words.

    A duplicate unit is kept as a coincidental match only if it is both short and rare: it has fewer than ``min_words``
    words, these total fewer than ``min_bytes`` of normalised UTF-8, and it occurs fewer than ``min_count`` times in
    the corpus. The byte threshold accounts for scripts written with dense characters and no spaces. Set
    ``min_words=1`` to remove all duplicates.
    """

    unit: str = "line"
    min_words: int = 5
    passage_words: int = 50
    min_bytes: int = 20
    min_count: int = 3

    def __post_init__(self):
        if self.unit not in _LINE_BREAKS or self.passage_words < 2:
            raise ValueError(
                "the unit must be line or paragraph, and a passage at least two words long"
            )


def deduplicate_substrings(
    docs: DataFrame, repeats: DedupOptions = DedupOptions(), rank_by: str = "doc_id"
) -> DataFrame:
    """Remove duplicate substrings from ``text`` and add columns describing what was removed.

    ``removed`` lists the spans as ``start`` and exclusive ``end`` in code points of the original text,
    ``removed_chars`` is their total length, and ``removed_passages`` counts spans of at least ``passage_words`` words.

    The occurrence with the lowest integer ``rank_by`` (nulls last) is kept, with ties broken by a hash of id and text
    and then by offset. Rows with the same id, rank and text are treated as one document and get the same result.
    No row is dropped, even if all its text is removed, and null and empty texts are unchanged.
    """
    removed_chars = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("removed", F.col("removed"))
    )
    row = row.withField("removed_chars", removed_chars).withField(
        "removed_passages", F.col("removed_passages")
    )
    return _deduplicate(docs, repeats, rank_by).select(row.alias("row")).select("row.*")


def remove_duplicate_substrings(
    docs: DataFrame, repeats: DedupOptions = DedupOptions(), rank_by: str = "doc_id"
) -> DataFrame:
    """Like :func:`deduplicate_substrings`, but return only the columns of ``docs``."""
    row = F.col("row").withField("text", F.col("text"))
    return _deduplicate(docs, repeats, rank_by).select(row.alias("row")).select("row.*")


def _deduplicate(docs: DataFrame, repeats: DedupOptions, rank_by: str) -> DataFrame:
    rank = F.coalesce(F.col(rank_by).cast("long"), F.lit(LONG_MAX))
    rows = docs.select(
        F.xxhash64(doc_id(), rank, text_or_empty()).alias("key"),
        rank.alias("rank"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
        row_struct(docs).withField("text", F.lit("")).alias("row"),
    )
    units = _find_duplicate_units(rows.drop("row"), _extract_lines_and_runs, repeats)
    # Both joins read the same columns of the rows, so Spark shuffles the texts only once.
    partial_matches = _with_spans(rows, units, _PARTIAL).where(F.size("spans") > 0)
    passages = _find_duplicate_units(partial_matches, _extract_passages, repeats)
    schema = StructType([rows.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)])
    return _with_spans(rows, units.union(passages), _REPEATED).mapInArrow(
        partial(_remove_spans, repeats=repeats), schema
    )


def _find_duplicate_units(
    rows: DataFrame, extractor: Callable, repeats: DedupOptions
) -> DataFrame:
    """Return the partial matches and duplicates among the units that ``extractor`` yields.

    Representatives are classified across batches using the same rules as :func:`_classify_occurrences`.
    """
    # Sort so that a retried task forms the same batches and picks the same representatives.
    occurrences = rows.sortWithinPartitions("key", "rank").mapInArrow(
        partial(extractor, repeats=repeats), _OCCURRENCES_SCHEMA
    )
    digest_window = Window.partitionBy("digest").orderBy("rank", "key", "start")
    unbounded = digest_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def equals_first(column: str) -> Column:
        return F.col(column) == F.first(column).over(unbounded)

    is_mixed = F.max(F.col("state") == _MIXED).over(unbounded) | (
        F.min("check").over(unbounded) < F.max("check").over(unbounded)
    )
    # Duplicate rows in different batches emit the same position; dense_rank counts it once.
    occurrences = occurrences.withColumn("place", F.dense_rank().over(digest_window))
    state = (
        F.when(F.col("state") >= _PARTIAL, F.col("state"))
        .when(
            (F.col("state") == _SHORT)
            & (F.max("place").over(unbounded) < repeats.min_count),
            None,
        )
        .when(equals_first("key") & equals_first("start"), F.when(is_mixed, _PARTIAL))
        .when(equals_first("check"), _REPEATED)
        .otherwise(_PARTIAL)
    )
    return occurrences.select(
        "key", "rank", "start", "end", state.alias("state")
    ).where("state IS NOT NULL")


def _with_spans(rows: DataFrame, units: DataFrame, state: int) -> DataFrame:
    """Add a ``spans`` array of each row's units in the given state. Its size is bounded by the text length."""
    # Pack start and length into one long. Packing the end instead would make adjacent spans collide in the hash set.
    spans = F.collect_set(
        F.shiftleft(F.col("start").cast("long"), 32) + (F.col("end") - F.col("start"))
    ).alias("spans")
    return rows.join(
        units.where(F.col("state") == state).groupBy("key", "rank").agg(spans),
        ["key", "rank"],
        "left",
    )


def _merge_spans(spans: pa.ListScalar) -> list[tuple[int, int]]:
    """Merge packed spans into sorted, disjoint ``(start, end)`` ranges."""
    if not spans.is_valid:
        return []
    packed = np.sort(spans.values.to_numpy())
    starts = packed >> 32
    ends = np.maximum.accumulate(starts + (packed & 0xFFFFFFFF))
    gaps = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
        )
    )


def _extract_lines_and_runs(
    batches: Iterator[pa.RecordBatch], repeats: DedupOptions
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        occurrences = []
        for chunk in slice_batches([batch], "text", _SLICE_BYTES):
            texts = HashedTexts(chunk["text"].fill_null(""))
            blocks = texts.blocks(
                _LINE_BREAKS[repeats.unit], repeats.min_words, repeats.min_bytes
            )
            occurrences.append(_build_occurrences(chunk, blocks))
            occurrences.append(
                _build_occurrences(chunk, texts.runs(repeats.passage_words))
            )
        yield from _classify_occurrences(occurrences, repeats.min_count)


def _extract_passages(
    batches: Iterator[pa.RecordBatch], repeats: DedupOptions
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        occurrences = []
        for chunk in slice_batches([batch], "text", _SLICE_BYTES):
            texts = chunk["text"].to_pylist()
            spans = [
                (row, start, end)
                for row, spans in enumerate(chunk["spans"])
                for start, end in _merge_spans(spans)
            ]
            excerpts = HashedTexts(
                pa.array([texts[row][start:end] for row, start, end in spans])
            )
            units = excerpts.passages(repeats.passage_words)
            rows, span_starts, _ = np.array(spans, np.int32)[units.row].T
            units = units._replace(
                row=rows, start=units.start + span_starts, end=units.end + span_starts
            )
            occurrences.append(_build_occurrences(chunk, units))
        yield from _classify_occurrences(occurrences, repeats.min_count)


def _build_occurrences(
    batch: pa.RecordBatch, units: TextUnits
) -> tuple[np.ndarray, ...]:
    return (
        batch["key"].to_numpy()[units.row],
        batch["rank"].to_numpy()[units.row],
        *units[1:],
    )


def _classify_occurrences(
    occurrences: list[tuple[np.ndarray, ...]], min_count: int
) -> Iterator[pa.RecordBatch]:
    """Assign a state to each occurrence in a batch.

    The first unit per digest is the representative. Later units are duplicates if they equal it, and partial matches
    otherwise. For a short unit, the first ``min_count`` occurrences are representatives; if there are more, it
    already meets the frequency threshold.
    """
    if not any(len(chunk[0]) for chunk in occurrences):
        return
    key, rank, start, end, digest, checksum, is_short = columns = [
        np.concatenate(column) for column in zip(*occurrences)
    ]
    order = np.lexsort((start, key, rank, digest))
    # Duplicate rows emit the same position more than once; keep only one.
    order = order[
        _is_run_start(digest[order])
        | _is_run_start(key[order])
        | _is_run_start(start[order])
    ]
    key, rank, start, end, digest, checksum, is_short = (
        column[order] for column in columns
    )
    is_first = _is_run_start(digest)
    first_idx = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
    is_mismatch = checksum != checksum[first_idx]
    state = np.where(is_mismatch, _PARTIAL, _REPEATED).astype(np.int8)
    state[is_first] = np.where(
        np.logical_or.reduceat(is_mismatch, np.flatnonzero(is_first)), _MIXED, _UNIFORM
    )
    state[is_short & (np.arange(len(state)) - first_idx < min_count)] = _SHORT
    # Units resolved within the batch need no further comparison, so partition them by document key instead.
    digest = np.where(state < _PARTIAL, digest, key)
    yield pa.record_batch(
        {
            "key": key,
            "rank": rank,
            "start": start,
            "end": end,
            "digest": digest,
            "check": checksum,
            "state": state,
        }
    )


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _remove_spans(
    batches: Iterator[pa.RecordBatch], repeats: DedupOptions
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        texts = batch["text"].to_pylist()
        removed = list(map(_merge_spans, batch["spans"]))
        passage_counts = np.zeros(len(batch), np.int32)
        for row, (text, spans) in enumerate(zip(texts, removed)):
            if spans:
                boundaries = [
                    0,
                    *(boundary for span in spans for boundary in span),
                    len(text),
                ]
                texts[row] = "".join(
                    text[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                )
                span_words = (
                    text[start:end].encode().split(None, repeats.passage_words)
                    for start, end in spans
                )
                passage_counts[row] = sum(
                    len(words) >= repeats.passage_words for words in span_words
                )
        yield pa.record_batch(
            {
                "row": batch["row"],
                "text": pa.array(texts, pa.string()),
                "removed": pa.array(removed, _SPANS_TYPE),
                "removed_passages": passage_counts,
            }
        )

"""Conversions between Arrow batches and flat numpy arrays inside a task.

A ragged array is a flat array of values plus the ``offsets`` at which its rows start, with the total length last.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")


class Words(NamedTuple):
    """Texts split into dictionary-encoded words, so that expensive work runs once per distinct word."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of whole rows with about ``target_bytes`` of ``column``, to bound memory."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        slice_starts = np.flatnonzero(
            np.diff(cumulative_bytes // target_bytes, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def raw(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array without copying its values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_ragged(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list array without nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_rows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's row index and position within that row, given the row lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(lengths)[row_indices],
    )


def dictionary_encode_words(
    data: np.ndarray, starts: np.ndarray, offsets: np.ndarray
) -> Words:
    """Split ragged bytes at ``starts`` and dictionary-encode the words. Each word extends to the next start."""
    encoded = binary_array(data, np.append(starts, len(data))).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def split_before_spaces(texts: pa.Array, may_end_word: np.ndarray) -> Words:
    """Split texts losslessly before every space that follows a byte marked in ``may_end_word``."""
    data, offsets = raw(texts)
    is_word_start = np.zeros(len(data) + 1, bool)
    before_space = np.flatnonzero(data[1:] == SPACE)
    is_word_start[before_space + 1] = may_end_word[data[before_space]]
    is_word_start[offsets] = True
    return dictionary_encode_words(data, np.flatnonzero(is_word_start[:-1]), offsets)

"""Split a batch of texts into normalised, hashed units, preserving their original offsets."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from changeloom.llm.batches import dictionary_encode_words, lengths_to_offsets, raw

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BASE = 0x9E3779B97F4A7C15
_LOW_32_BITS = np.uint64(2**32 - 1)


class TextUnits(NamedTuple):
    """Text spans with code point offsets. Spans with equal content have the same ``digest``, ``check`` and ``short``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    digest: np.ndarray
    check: np.ndarray
    short: np.ndarray


class HashedTexts:
    """Texts as sequences of word hashes, normalised for case, Unicode form and whitespace between words."""

    def __init__(self, texts: pa.Array):
        self._data, self._offsets = raw(texts)
        in_word = ~_IS_SPACE[self._data]
        is_boundary = np.diff(in_word, prepend=False, append=False)
        is_boundary[self._offsets] = True
        self._starts = np.flatnonzero(is_boundary[:-1] & in_word)
        self._ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        words = dictionary_encode_words(self._data, self._starts, self._offsets)
        vocab = words.distinct.cast(pa.string()).to_numpy(zero_copy_only=False)
        normalised = [
            unicodedata.normalize("NFKC", word).casefold().rstrip().encode()
            for word in vocab
        ]
        self._words = np.fromiter(
            map(xxhash.xxh64_intdigest, normalised), np.uint64, len(vocab)
        )[words.index]
        self._bytes_before = lengths_to_offsets(
            np.fromiter(map(len, normalised), np.int32, len(vocab))[words.index]
        )
        self._rows = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
        self._continuations = np.flatnonzero(self._data & 0xC0 == 0x80)

    def blocks(self, line_breaks: int, min_words: int, min_bytes: int) -> TextUnits:
        """Return the non-blank lines or paragraphs, delimited by at least ``line_breaks`` newlines.

        Each block includes its trailing newline. A block is ``short`` if it has fewer than ``min_words`` words and
        they total fewer than ``min_bytes`` bytes after normalisation.
        """
        newlines = np.concatenate(
            [[-1], np.flatnonzero(self._data == ord("\n")), [len(self._data)]]
        )
        line_idx = np.searchsorted(newlines, self._starts)
        first = np.flatnonzero(
            (np.diff(line_idx, prepend=0) >= line_breaks)
            | (np.diff(self._rows, prepend=-1) > 0)
        )
        stop = np.append(first, len(line_idx))[1:]
        sizes = self._bytes_before[stop] - self._bytes_before[first]
        first, stop, sizes = first[sizes > 0], stop[sizes > 0], sizes[sizes > 0]
        digests = b"".join(
            xxhash.xxh3_128_digest(self._words[a:b])
            for a, b in zip(first.tolist(), stop.tolist())
        )
        digest_halves = np.frombuffer(digests, np.uint64)
        rows = self._rows[first]
        starts = np.maximum(newlines[line_idx[first] - 1] + 1, self._offsets[rows])
        ends = np.minimum(newlines[line_idx[stop - 1]] + 1, self._offsets[rows + 1])
        is_short = (stop - first < min_words) & (sizes < min_bytes)
        return self._units(
            rows, starts, ends, digest_halves[::2], digest_halves[1::2]
        )._replace(short=is_short)

    def passages(self, length: int) -> TextUnits:
        """Return every sliding window of ``length`` words."""
        first = self._window_starts(length)
        digest, checksum = self._hashes(
            (first, first + length), (first, first + length - 1)
        )
        return self._units(
            self._rows[first],
            self._starts[first],
            self._ends[first + length - 1],
            digest,
            checksum,
        )

    def runs(self, length: int) -> TextUnits:
        """Merge consecutive passages of ``length`` words that share an anchor into runs.

        Anchors are selected by winnowing (Schleimer, Wilkerson and Aiken, 2003): a passage's anchor is its n-gram
        with the minimum hash, where n is a third of its length. A run's ``digest`` is the anchor's hash and its
        ``check`` hashes the whole run, so equal passages always fall in runs with the same digest.
        """
        first = self._window_starts(length)
        ngram_size = max(length // 3, 1)
        positions = np.arange(max(len(self._words) - ngram_size + 1, 0))
        (ngram_hashes,) = self._hashes((positions, positions + ngram_size))
        minima = _sliding_minimum(
            ngram_hashes & ~_LOW_32_BITS | positions.astype(np.uint64),
            length - ngram_size + 1,
        )
        anchors = (minima[first] & _LOW_32_BITS).astype(np.int64)
        is_start = np.diff(anchors, prepend=-1) != 0
        is_end = np.diff(anchors, append=-1) != 0
        first, stop = first[is_start], first[is_end] + length
        (checksum,) = self._hashes((first, stop))
        return self._units(
            self._rows[first],
            self._starts[first],
            self._ends[stop - 1],
            ngram_hashes[anchors[is_start]],
            checksum,
        )

    def _window_starts(self, length: int) -> np.ndarray:
        last_rows = self._rows[length - 1 :]
        return np.flatnonzero(self._rows[: len(last_rows)] == last_rows)

    def _hashes(self, *ranges: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        """Compute polynomial hashes of word ranges, modulo 2 ** 64."""
        powers, inverses = (
            np.full(len(self._words), pow(_BASE, sign, 2**64), np.uint64).cumprod()
            for sign in (1, -1)
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), (self._words * powers).cumsum()]
        )
        return [
            (prefix_sums[stop] - prefix_sums[first]) * inverses[first]
            for first, stop in ranges
        ]

    def _units(
        self,
        rows: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        digest: np.ndarray,
        checksum: np.ndarray,
    ):
        row_starts = self._code_points(self._offsets)[rows]
        start, end = (
            (self._code_points(byte_offsets) - row_starts).astype(np.int32)
            for byte_offsets in (starts, ends)
        )
        checksum = (checksum >> np.uint64(32)).astype(np.int32)
        return TextUnits(
            rows,
            start,
            end,
            digest.astype(np.int64),
            checksum,
            np.zeros(len(rows), bool),
        )

    def _code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._continuations, byte_offsets)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values

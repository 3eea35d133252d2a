"""The piece lattice of a SentencePiece vocabulary, with forward Viterbi scores and backward A* search.

Pieces are represented as UTF-8 with a plain space as the word marker. Pieces never cross word boundaries, so a
text's lattice is the concatenation of its word lattices, which are built for all distinct words at once.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa

from changeloom.llm.batches import list_array, raw

# This byte never occurs in valid UTF-8, so no piece can match across it.
_SEPARATOR = 0xFF
_CHARACTER_BYTES = np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), "right") + 1


def build_trie_edges(pieces: dict[bytes, int], no_piece: int) -> np.ndarray:
    """Return the parent, incoming byte and piece id of each trie node except the root (node 0)."""
    nodes = {b"": 0}
    for piece in pieces:
        for length in range(1, len(piece) + 1):
            nodes.setdefault(piece[:length], len(nodes))
    return np.array(
        [
            (nodes[path[:-1]], path[-1], pieces.get(path, no_piece))
            for path in nodes
            if path
        ],
        np.int32,
    ).T


class PieceMatcher:
    """Matches pieces in byte arrays. The id after the last piece is the no-match sentinel and scores ``-inf``."""

    def __init__(self, edges: np.ndarray, scores: np.ndarray, byte_pieces: np.ndarray):
        parents, labels, pieces = edges
        self.scores = np.append(scores, -np.inf)
        self.no_piece = len(scores)
        self._byte_pieces = byte_pieces
        self._piece_at = np.append(self.no_piece, pieces).astype(
            np.min_scalar_type(self.no_piece)
        )
        self._children = np.zeros(
            (len(parents) + 1, 256), np.min_scalar_type(len(parents))
        )
        self._children[parents, labels] = np.arange(1, len(parents) + 1)

    def match(self, data: np.ndarray) -> np.ndarray:
        """Return piece ids indexed by (length - 1, exclusive end offset). ``data`` must end in a separator.

        Characters without a piece of their own fall back to byte pieces.
        """
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.intp)
        rows = []
        while len(starts) or len(rows) < _CHARACTER_BYTES.max():
            nodes = self._children[nodes, data[starts + len(rows)]]
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            rows.append(np.full(len(data), self.no_piece, self._piece_at.dtype))
            rows[-1][starts + len(rows)] = self._piece_at[nodes]
        pieces = np.stack(rows)
        char_starts = np.flatnonzero((data & 0xC0 != 0x80) & (data != _SEPARATOR))
        char_lengths = _CHARACTER_BYTES[data[char_starts]]
        is_unknown = (
            pieces[char_lengths - 1, char_starts + char_lengths] == self.no_piece
        )
        for byte_offset in range(_CHARACTER_BYTES.max()):
            positions = (
                char_starts[is_unknown & (char_lengths > byte_offset)] + byte_offset
            )
            pieces[0, positions + 1] = self._byte_pieces[data[positions]]
        return pieces


class Lattice:
    """The lattices for a batch of non-empty words. Nodes are byte boundaries and edges are pieces."""

    def __init__(self, matcher: PieceMatcher, words: pa.Array):
        data, offsets = raw(words)
        self._matcher = matcher
        self._pieces = matcher.match(np.insert(data, offsets[1:], _SEPARATOR))
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = self._first + np.diff(offsets)
        self._forward, self._back, regrets = self._viterbi()
        #: Each word's best score and its margin over the second-best segmentation.
        self.scores, self.regrets = self._forward[self._last], regrets[self._last]

    def best_paths(self) -> pa.ListArray:
        """Return the piece ids of each word's best segmentation."""
        on_path = np.zeros(len(self._back), bool)
        nodes = self._last
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - self._back[nodes]
            nodes = nodes[self._back[nodes] > 0]
        ends = np.flatnonzero(on_path)
        ids = self._pieces[self._back[ends] - 1, ends].astype(np.int32)
        return list_array(ids, np.append(np.searchsorted(ends, self._first), len(ends)))

    def search(
        self, words: Sequence[int], n_best: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield the n-best segmentations of a word sequence in order, as (loss relative to the best, ids per word).

        A* extends paths backward from the end of the sequence. The forward score is an exact heuristic, so paths
        complete in score order and the queue can be pruned to the top ``n_best`` entries.
        """
        tiebreaker = count()
        # Ties on loss go to the path closest to the start.
        queue = [(0.0, len(words), 0, next(tiebreaker), None)]
        while queue and n_best:
            if len(queue) > 8 * n_best:
                queue = sorted(queue)[:n_best]
            loss, word_pos, node, _, path = heapq.heappop(queue)
            if word_pos < len(words) and self._back[node]:
                for length, piece in enumerate(self._pieces[:, node].tolist(), 1):
                    if piece != self._matcher.no_piece:
                        path_score = self._forward.item(
                            node - length
                        ) + self._matcher.scores.item(piece)
                        extended = (
                            loss + (self._forward.item(node) - path_score),
                            word_pos,
                            node - length,
                        )
                        heapq.heappush(
                            queue,
                            (*extended, next(tiebreaker), (word_pos, piece, path)),
                        )
            elif word_pos:
                heapq.heappush(
                    queue,
                    (
                        loss,
                        word_pos - 1,
                        self._last.item(words[word_pos - 1]),
                        next(tiebreaker),
                        path,
                    ),
                )
            else:
                ids = [[] for _ in words]
                while path:
                    word_pos, piece, path = path
                    ids[word_pos].append(piece)
                n_best -= 1
                yield loss, ids

    def _viterbi(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best score from its word's start, last piece length and margin over the second best."""
        max_length, num_nodes = self._pieces.shape
        forward = np.zeros(num_nodes)
        back = np.zeros(num_nodes, np.uint8)
        regrets = np.full(num_nodes, np.inf)
        nodes, last, depth = self._first, self._last, 0
        while len(nodes):
            nodes = nodes + 1
            depth = min(depth + 1, max_length)
            prev_nodes = nodes - np.arange(1, depth + 1)[:, None]
            path_scores = (
                forward[prev_nodes]
                + self._matcher.scores[self._pieces[:depth].take(nodes, axis=1)]
            )
            best = (path_scores.argmax(axis=0), np.arange(len(nodes)))
            forward[nodes], back[nodes] = path_scores[best], best[0] + 1
            path_scores[best] = -np.inf
            # A node inside a character is unreachable, and its NaN regret is never read.
            with np.errstate(invalid="ignore"):
                regrets[nodes] = np.minimum(
                    forward[nodes] - path_scores.max(axis=0), regrets[prev_nodes[best]]
                )
            nodes, last = nodes[nodes < last], last[nodes < last]
        return forward, back, regrets

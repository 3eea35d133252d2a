"""SentencePiece n-best encoding of whole texts, and decoding back to text.

A segmentation's score is the sum of the model's piece scores: log probabilities in a unigram model, negated merge
ranks in a BPE model. With BPE, the best segmentation may differ from the result of greedy merging. Encoding and
decoding both run per row, so no shuffle is needed.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from changeloom.llm.batches import (
    SPACE,
    list_array,
    lengths_to_offsets,
    to_ragged,
    slice_batches,
    split_before_spaces,
)
from changeloom.llm.bpe import get_tokenizer_path
from changeloom.llm.frames import doc_id, text_or_empty
from changeloom.llm.lattice import Lattice, PieceMatcher, build_trie_edges

N_BEST = 3

_DEFAULT_MODEL = "piece_bpe_32k.model"
_WORD_MARKER = "▁"
_FALLBACK_PENALTY = 10
_SLICE_BYTES = 4 * 2**20
_DECODE_ROWS = 256
_MAY_END_WORD = np.arange(256) != SPACE
_SEGMENTATIONS_SCHEMA = "doc_id long, rank int, score double, ids array<int>"


def encode_n_best(
    docs: DataFrame,
    n_best: int = N_BEST,
    model_path: str | None = None,
    verify: bool = False,
) -> DataFrame:
    """Return ``doc_id, rank, score, ids`` for the top ``n_best`` segmentations of each text, or all if it has fewer.

    Out-of-vocabulary characters and the word marker itself use byte fallback, so decoding is lossless. If ``verify``
    is set, each segmentation is also decoded and checked in a ``round_trip`` column. Null or empty text has one
    segmentation with no ids. Tie-breaking depends only on the text, so duplicate rows produce
    identical results.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    model = docs.sparkSession.sparkContext.broadcast(
        read_model(model_path or get_tokenizer_path(_DEFAULT_MODEL))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surfaces, *matcher_args = model.value
        matcher = PieceMatcher(*matcher_args)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            row_indices, ranks, scores, paths = zip(
                *_n_best_segmentations(matcher, batch["text"], n_best)
            )
            ids = list_array(
                np.concatenate(paths), lengths_to_offsets(list(map(len, paths)))
            )
            input_rows = batch.take(list(row_indices))
            result = {
                "doc_id": input_rows["doc_id"],
                "rank": np.int32(ranks),
                "score": np.float64(scores),
                "ids": ids,
            }
            if verify:
                result["round_trip"] = pc.equal(
                    _decode(surfaces, ids), input_rows["text"].cast(pa.binary())
                )
            yield pa.record_batch(result)

    schema = _SEGMENTATIONS_SCHEMA + (", round_trip boolean" if verify else "")
    return docs.select(doc_id(), text_or_empty().alias("text")).mapInArrow(
        encode, schema
    )


def decode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column.

    A null ``ids`` array decodes to null. Control pieces, null elements and out-of-range ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    surfaces = read_model(model_path or get_tokenizer_path(_DEFAULT_MODEL))[0]

    def decode(ids: pa.Array) -> pa.Array:
        return _decode(surfaces, ids)

    decoded = F.arrow_udf(decode, BinaryType())(F.coalesce("ids", F.array()))
    return df.withColumn(
        "text",
        F.when(F.col("ids").isNotNull(), F.make_valid_utf8(decoded.cast("string"))),
    )


def read_model(path: str) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Load a model and return each id's surface form as bytes, followed by the :class:`PieceMatcher` arguments."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if (
        not all(map(model.is_byte, byte_ids))
        or model.normalize("ﬁ  a").replace(_WORD_MARKER, " ") != " ﬁ  a"
    ):
        raise ValueError(
            f"{path} must have byte fallback, add a dummy prefix and leave text unnormalised"
        )
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = [
        id_ for id_ in ids if not any(check(id_) for check in reserved_checks)
    ]
    piece_to_id = {
        model.id_to_piece(id_).replace(_WORD_MARKER, " ").encode(): id_
        for id_ in normal_ids
    }
    if any(b" " in piece.lstrip(b" ") for piece in piece_to_id):
        raise ValueError(f"{path} has pieces that span words")
    scores = np.array([model.get_score(id_) for id_ in ids])
    scores[byte_ids] = scores.min() - _FALLBACK_PENALTY
    id_to_surface = {id_: piece for piece, id_ in piece_to_id.items()}
    id_to_surface |= {id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)}
    surfaces = pa.array([*(id_to_surface.get(id_, b"") for id_ in ids), b""])
    return surfaces, build_trie_edges(piece_to_id, len(ids)), scores, np.array(byte_ids)


def _n_best_segmentations(
    matcher: PieceMatcher, texts: pa.Array, n_best: int
) -> Iterator[tuple[int, int, float, np.ndarray]]:
    """Yield the row index, rank, score and ids of each text's best segmentations.

    Only the ``n_best - 1`` words with the lowest regret are searched; the rest keep their best path. Resegmenting those
    words one at a time already gives that many alternatives, none worse than a path that resegments any other word.
    """
    prefixed_texts = pa.array(
        [text and f" {text}" for text in texts.to_pylist()], pa.string()
    )
    words = split_before_spaces(prefixed_texts, _MAY_END_WORD)
    lattice = Lattice(matcher, words.distinct)
    best_ids, offsets = to_ragged(lattice.best_paths().take(words.index))
    for row, (start, end) in enumerate(pairwise(words.offsets)):
        word_ids = words.index[start:end]
        search_positions = start + np.sort(
            np.argsort(lattice.regrets[word_ids], kind="stable")[: n_best - 1]
        )
        best_score = lattice.scores[word_ids].sum()
        for rank, (loss, replacements) in enumerate(
            lattice.search(words.index[search_positions], n_best), 1
        ):
            parts, cursor = [], offsets[start]
            for position, ids in zip(search_positions, replacements):
                parts += [best_ids[cursor : offsets[position]], np.int32(ids)]
                cursor = offsets[position + 1]
            yield row, rank, best_score - loss, np.concatenate(
                [*parts, best_ids[cursor : offsets[end]]]
            )


def _decode(surfaces: pa.Array, ids: pa.ListArray) -> pa.Array:
    """Decode each id list to bytes and strip the dummy prefix. Invalid ids map to the last entry of ``surfaces``."""
    texts = [pa.array([], pa.binary())]
    for start in range(0, len(ids), _DECODE_ROWS):
        batch = ids.slice(start, _DECODE_ROWS)
        flat_ids = batch.flatten().fill_null(-1).to_numpy()
        pieces = surfaces.take(
            np.where(
                (flat_ids >= 0) & (flat_ids < len(surfaces)),
                flat_ids,
                len(surfaces) - 1,
            )
        )
        texts.append(
            pc.binary_join(
                list_array(
                    pieces, lengths_to_offsets(batch.value_lengths().to_numpy())
                ),
                b"",
            )
        )
    texts = pa.concat_arrays(texts)
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )

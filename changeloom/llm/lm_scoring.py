"""Text scoring with a causal self-attention language model and a word-unigram baseline.

Each text is encoded as the subword ids of its lowercased words, followed by an end token. Every subword has its own
embedding, and the network predicts the next subword over the full vocabulary. Corpus counts are only used to build
its hierarchical softmax and initialize the output probabilities.

Training uses all training texts, without sampling. Spark counts the words, and the network trains for one epoch:
the texts are partitioned into bounded-size shards, each task trains a replica on one shard, and the replicas are
averaged after each of a few phases (McDonald, Hall and Mann, 2010).

Only the most frequent words are broadcast, up to a fixed limit. Counts for the rest are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from changeloom.llm.adam import Weights
from changeloom.llm.attention import (
    AttentionNetwork,
    AttentionShape,
    split_into_windows,
    init_weights,
)
from changeloom.llm.batches import (
    SPACE,
    binary_array,
    list_array,
    lengths_to_offsets,
    raw,
    slice_batches,
)
from changeloom.llm.bpe import BytePairEncoder, read_vocabulary, get_tokenizer_path
from changeloom.llm.frames import doc_id, text_or_empty, deterministic_uniform
from changeloom.sources.scratch import materialize

# Cumulative fraction of the training texts at the end of each phase. Short early phases keep the replicas aligned.
_PHASE_ENDS = (1 / 64, 1 / 8, 1)
_LEARNING_RATE = 0.03
_SLICE_BYTES = 4 * 2**20

# Weight deltas are packed into rows with these columns for averaging in Spark.
_DELTA_COLUMNS = [f"move_{column}" for column in range(16)]

# Words include their leading space. They never contain a newline, so a newline can serve as the end token.
_END_WORD = b" \n"
_BYTE_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)

_IDS_TYPE = pa.list_(pa.uint16())
_ENCODED_SCHEMA = (
    "doc_id long, trained_on boolean, draw double, n_tokens long, n_common long, common_logs double,"
    " rare_words array<binary>, ids binary"
)


@dataclass(frozen=True)
class ScoringOptions:
    """Options for the network ``shape``, the words per training shard and the maximum number of broadcast words.

    The shape's ``symbols`` is always derived from the tokenizer.
    """

    shape: AttentionShape = AttentionShape()
    shard_words: int = 2_000_000
    broadcast_words: int = 2**19
    tokenizer_path: str | None = None


@dataclass(frozen=True)
class Subwords:
    """Maps subword ids to symbols, symbols to classes and smoothed counts, and classes to relative frequencies."""

    symbol: np.ndarray
    symbol_class: np.ndarray
    symbol_count: np.ndarray
    class_share: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, order: np.ndarray, shape: AttentionShape
    ) -> "Subwords":
        """Number the subwords in ``order``, after padding, and split them into classes of similar total frequency.

        The classes only structure the softmax: regardless of their number, the network uses the full vocabulary.
        """
        smoothed = counts[order] + 0.01
        classes = (
            (np.cumsum(smoothed) - smoothed / 2) / smoothed.sum() * shape.classes
        ).astype(np.intp)
        classes = classes.clip(max=shape.classes - 1)
        symbol = np.empty(len(counts), np.min_scalar_type(len(counts)))
        symbol[order] = 1 + np.arange(len(counts))
        class_share = (
            np.bincount(classes, smoothed, shape.classes) / smoothed.sum() + 1e-9
        )
        return cls(symbol, np.append(0, classes), np.append(0, smoothed), class_share)

    def network(self, shape: AttentionShape, weights: Weights) -> AttentionNetwork:
        """Build the attention network for this subword vocabulary."""
        return AttentionNetwork(shape, weights, self.symbol_class, self.symbol_count)


def score_documents(
    docs: DataFrame, train_on: Column, options: ScoringOptions = ScoringOptions()
) -> DataFrame:
    """Train on the rows where ``train_on`` is true, then score the full text of every row.

    ASCII letters are lowercased. The baseline splits on ASCII whitespace and appends an end token. Returns
    ``doc_id``, ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability under add-one unigrams), ``score`` (log10 probability under the model) and ``n_subwords``.

    A null or empty text yields only the end token. Duplicate rows are kept in both training and output. Without
    training rows the baseline is 0 and the model is roughly uniform. Scores are independent of partitioning, and
    non-training rows do not affect the scores of other rows.
    """
    bpe_vocab, _ = read_vocabulary(
        options.tokenizer_path or get_tokenizer_path("byte_bpe_50k.json")
    )
    if max(bpe_vocab.values()) >= min(len(bpe_vocab), 2**16 - 1):
        raise ValueError(
            "the tokenizer's ordinary ids must be gapless and, with the end token, fit 16 bits"
        )
    # One symbol per ordinary subword, plus the end and padding tokens.
    options = replace(options, shape=replace(options.shape, symbols=len(bpe_vocab) + 2))
    tokenizer = docs.sparkSession.sparkContext.broadcast(bpe_vocab)
    prepared = docs.select(
        doc_id(),
        F.coalesce(train_on, F.lit(False)).alias("trained_on"),
        deterministic_uniform(doc_id(), text_or_empty()).alias("draw"),
        text_or_empty().cast("binary").alias("text"),
    )
    vocabulary = materialize(_count_words(prepared.where("trained_on"), tokenizer))
    train_tokens, vocab_size, min_common_count = _summarize_vocabulary(
        vocabulary, options.broadcast_words
    )
    is_common = F.col("count") >= min_common_count
    encoded = _encode(prepared, vocabulary.where(is_common), tokenizer)
    # Materialize the row ids so that task retries cannot change them.
    encoded = materialize(encoded.withColumn("row", F.monotonically_increasing_id()))
    subwords = _count_subwords(vocabulary, bpe_vocab, options.shape)
    weights = _train(encoded.where("trained_on"), train_tokens, subwords, options)

    rare_words = encoded.select("row", F.explode("rare_words").alias("word"))
    rare_stats = rare_words.join(vocabulary.where(~is_common), "word").groupBy("row")
    rare_stats = rare_stats.agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
    )
    log_count_sum = F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0))
    scored = _score(
        encoded.drop("rare_words", "draw"), weights, subwords, options.shape
    )
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "trained_on",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            log_count_sum - F.col("n_tokens") * log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
        "score",
        "n_subwords",
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, including end tokens, and return it with per-text offsets."""
    normalized = [
        b" " + text.translate(_BYTE_NORMALIZATION_TABLE) + _END_WORD
        for text in texts.to_pylist()
    ]
    data = np.frombuffer(b"".join(normalized), np.uint8)
    is_space = data == SPACE
    data = np.delete(data, np.flatnonzero(is_space[:-1] & is_space[1:]))
    starts = np.flatnonzero(data == SPACE)
    text_ends = np.searchsorted(starts, np.flatnonzero(data == _END_WORD[-1]))
    return binary_array(data, np.append(starts, len(data))), np.append(0, text_ends)


def _build_encoder(bpe_vocab: dict[bytes, int]) -> BytePairEncoder:
    """Build a BPE encoder that assigns the end token the first id after the ordinary tokens."""
    return BytePairEncoder(bpe_vocab, {_END_WORD.decode(): len(bpe_vocab)})


def _count_words(docs: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return ``word, count, ids`` for every distinct token."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [
                _words(chunk["text"])[0]
                for chunk in slice_batches([batch], "text", _SLICE_BYTES)
            ]
            counts = pa.chunked_array(words, pa.binary()).value_counts()
            yield pa.record_batch(
                {"word": counts.field("values"), "count": counts.field("counts")}
            )

    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_build_encoder(tokenizer.value).encode_words, batches)

    partial_counts = docs.select("text").mapInArrow(
        count_batches, "word binary, count long"
    )
    ids = F.arrow_udf(encode_words, ArrayType(IntegerType()))("word")
    return (
        partial_counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .withColumn("ids", ids)
    )


def _summarize_vocabulary(
    vocabulary: DataFrame, broadcast_words: int
) -> tuple[int, int, int]:
    """Return the token count, the vocabulary size and a count threshold met by at most ``broadcast_words`` words."""
    log2_buckets = vocabulary.groupBy(F.length(F.bin("count")).alias("octave"))
    num_tokens = 0
    vocab_size = 0
    min_common_count = 2**62
    for bit_length, num_words, total in sorted(
        log2_buckets.agg(F.count("*"), F.sum("count")).collect(), reverse=True
    ):
        num_tokens = num_tokens + total
        vocab_size = vocab_size + num_words
        if vocab_size <= broadcast_words:
            min_common_count = 2 ** (bit_length - 1)
    return num_tokens, vocab_size, min_common_count


def _count_subwords(
    vocabulary: DataFrame, bpe_vocab: dict[bytes, int], shape: AttentionShape
) -> Subwords:
    totals = (
        vocabulary.select(F.explode("ids").alias("id"), "count")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(len(bpe_vocab) + 1)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    # Sort lexicographically so each class holds subwords with similar prefixes, which context predicts best.
    return Subwords.from_counts(
        counts,
        np.array([len(bpe_vocab), *map(bpe_vocab.get, sorted(bpe_vocab))]),
        shape,
    )


def _encode(
    docs: DataFrame, common_words: DataFrame, tokenizer: Broadcast
) -> DataFrame:
    """Encode each text as 16-bit subword ids, with baseline sums over its common words and a list of its rare words."""
    common_words_bc = docs.sparkSession.sparkContext.broadcast(
        common_words.toArrow().combine_chunks()
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _build_encoder(tokenizer.value)
        words, counts, common_ids = (
            column.combine_chunks() for column in common_words_bc.value.columns
        )
        log_counts = np.append(np.log10(counts.to_numpy() + 1), 0)
        common_ids = common_ids.cast(_IDS_TYPE)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            yield _encode_batch(batch, encoder, words, log_counts, common_ids)

    return docs.mapInArrow(encode_batches, _ENCODED_SCHEMA)


def _encode_batch(
    batch: pa.RecordBatch,
    encoder: BytePairEncoder,
    common_words: pa.Array,
    log_counts: np.ndarray,
    common_ids: pa.Array,
) -> pa.RecordBatch:
    indices, offsets, rare_words = _look_up_tokens(batch["text"], common_words)
    ids_by_word = pa.concat_arrays(
        [common_ids, encoder.encode_words(rare_words.values).cast(_IDS_TYPE)]
    )
    common_logs = np.add.reduceat(log_counts.take(indices, mode="clip"), offsets[:-1])
    ids = ids_by_word.take(indices)
    return pa.record_batch(
        {
            **{name: batch[name] for name in ("doc_id", "trained_on", "draw")},
            "n_tokens": np.diff(offsets),
            "n_common": np.diff(offsets) - rare_words.value_lengths().to_numpy(),
            "common_logs": common_logs,
            "rare_words": rare_words,
            "ids": binary_array(ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]),
        }
    )


def _look_up_tokens(
    texts: pa.Array, common_words: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Return token indices into the concatenated common and rare words, text offsets and each text's rare words."""
    words, offsets = _words(texts)
    dict_encoded = words.dictionary_encode()
    # Build the hash table on the batch's few distinct words and probe with the common words to keep the table small.
    matches = (
        pc.index_in(common_words, dict_encoded.dictionary).fill_null(-1).to_numpy()
    )
    dict_to_common = np.full(
        len(dict_encoded.dictionary) + 1, len(common_words), np.int32
    )
    dict_to_common[matches] = np.arange(len(common_words))
    indices = dict_to_common[dict_encoded.indices.to_numpy()]
    rare_positions = np.flatnonzero(indices == len(common_words))
    indices[rare_positions] += np.arange(len(rare_positions), dtype=indices.dtype)
    return (
        indices,
        offsets,
        list_array(
            words.take(rare_positions), np.searchsorted(rare_positions, offsets)
        ),
    )


def _unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = raw(packed)
    return data.view("<u2"), offsets // 2


def _train(
    encoded: DataFrame, num_words: int, subwords: Subwords, options: ScoringOptions
) -> Weights:
    """Train for one epoch in phases, averaging the shards' parameters weighted by window count after each phase."""
    shape = options.shape
    weights = init_weights(shape, subwords.class_share)

    def train_shard(shard: pa.Table) -> pa.Table:
        ids, offsets = _unpack_ids(shard.sort_by("draw")["ids"].combine_chunks())
        windows, _ = split_into_windows(subwords.symbol[ids], offsets, shape)
        local_weights = {name: value.copy() for name, value in weights.items()}
        subwords.network(shape, local_weights).learn(windows, _LEARNING_RATE)
        return _moves(weights, local_weights, len(windows))

    for start, end in zip((0, *_PHASE_ENDS), _PHASE_ENDS):
        num_shards = max(1, ceil(num_words * (end - start) / options.shard_words))
        texts = encoded.where((F.col("draw") >= start) & (F.col("draw") < end)).select(
            "draw", "ids"
        )
        shards = texts.withColumn(
            "shard", F.floor((F.col("draw") - start) / (end - start) * num_shards)
        ).groupBy("shard")
        schema = ", ".join(
            ["place long, seen long", *(f"{name} float" for name in _DELTA_COLUMNS)]
        )
        weights = _apply_mean_delta(weights, shards.applyInArrow(train_shard, schema))
    return weights


def _moves(before: Weights, after: Weights, num_windows: int) -> pa.Table:
    """Return a shard's weight deltas. All-zero rows are omitted, except row 0, which is needed to count all shards."""
    deltas = np.concatenate(
        [(after[name] - value).ravel() for name, value in before.items()]
    )
    rows = np.pad(deltas, (0, -len(deltas) % len(_DELTA_COLUMNS))).reshape(
        -1, len(_DELTA_COLUMNS)
    )
    indices = np.union1d(0, np.flatnonzero(rows.any(axis=1)))
    return pa.table(
        {
            "place": indices,
            "seen": np.full(len(indices), num_windows),
            **dict(zip(_DELTA_COLUMNS, rows[indices].T)),
        }
    )


def _apply_mean_delta(weights: Weights, deltas: DataFrame) -> Weights:
    """Return the weights plus the weighted mean of the shard deltas from :func:`_moves`."""
    weighted = (
        F.sum(F.col(name).cast("double") * F.col("seen")) for name in _DELTA_COLUMNS
    )
    indices, counts, *sums = (
        col.to_numpy()
        for col in deltas.groupBy("place").agg(F.sum("seen"), *weighted).toArrow()
    )
    offsets = lengths_to_offsets([value.size for value in weights.values()])
    means = np.zeros(
        (ceil(offsets[-1] / len(_DELTA_COLUMNS)), len(_DELTA_COLUMNS)), np.float32
    )
    means[indices] = np.column_stack(sums) / counts.max(initial=1)
    mean_deltas = np.split(means.ravel(), offsets[1:])
    return {
        name: value + delta.reshape(value.shape)
        for (name, value), delta in zip(weights.items(), mean_deltas)
    }


def _score(
    encoded: DataFrame, weights: Weights, subwords: Subwords, shape: AttentionShape
) -> DataFrame:
    """Replace ``ids`` with their log10 probability (``score``) and count (``n_subwords``)."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = subwords.network(shape, weights)
        for batch in slice_batches(batches, "ids", _SLICE_BYTES):
            ids, offsets = _unpack_ids(batch["ids"])
            windows, window_offsets = split_into_windows(
                subwords.symbol[ids], offsets, shape
            )
            log_probs = np.add.reduceat(
                network.log_probabilities(windows).sum(axis=1, dtype=np.float64),
                window_offsets[:-1],
            )
            batch = batch.drop_columns("ids").append_column(
                "score", pa.array(log_probs / log(10))
            )
            yield batch.append_column("n_subwords", pa.array(np.diff(offsets)))

    score_fields = StructType.fromDDL("score double, n_subwords long")
    return encoded.mapInArrow(
        score_batches, StructType([*encoded.drop("ids").schema, *score_fields])
    )

"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample. It then classifies every byte of every text, window by window, and the
probabilities are mean-pooled per document. Inference requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.llm import gru
from changeloom.llm.adam import Weights
from changeloom.llm.batches import raw, slice_batches
from changeloom.llm.frames import doc_id, text_or_empty, deterministic_uniform
from changeloom.sources.frames import create_local_df

UNDETERMINED = "und"

_EXCERPT_CHARACTERS = 1024
_SLICE_BYTES = 4 * 2**20
_BATCH_WINDOWS = 512
_RESULT_SCHEMA = "doc_id long, lang_pred string, score double, byte_share double"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: its languages in label order and its network weights."""

    languages: tuple[str, ...]
    weights: Weights


def fit_language_model(
    docs: DataFrame, max_rows: int = 4096, units: int = 8, steps: int = 300
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on at most ``max_rows`` rows, sampled evenly by language.

    Each sampled row contributes one excerpt at a hash-derived offset. Rows with a null ``lang`` or no letters are
    ignored; if no rows remain, the model has no languages. Training is deterministic for the same input rows.
    """
    sample = _sample_excerpts(
        docs.select(
            doc_id(), F.col("lang").cast("string"), text_or_empty().alias("text")
        ),
        max_rows,
    )
    if not len(sample):
        return LanguageModel((), {})
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, text_indices = _texts_to_windows(sample["text"].combine_chunks())
    return LanguageModel(
        tuple(languages), gru.fit(windows, labels[text_indices], units, steps)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score, byte_share`` for each row, based only on that row's full text.

    ``score`` is the pooled probability of the most likely language, with ties broken alphabetically. ``byte_share``
    is the fraction of positions assigned that language, which is low for mixed-language texts. The result is ``und``
    with zeros if the text is null or has no letters, or if the model has no languages. Duplicate rows and null ids
    are preserved.
    """
    label_names = pa.array([*model.languages, UNDETERMINED])

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            probabilities, shares = _pool_predictions(model, batch["text"])
            rows = np.arange(len(batch))
            best = probabilities.argmax(axis=1)
            score = probabilities[rows, best]
            predicted = label_names.take(
                np.where(score > 0, best, len(model.languages))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": predicted,
                    "score": score,
                    "byte_share": shares[rows, best],
                }
            )

    text = F.when(
        _has_letter(text_or_empty()) & F.lit(bool(model.languages)), text_or_empty()
    ).otherwise("")
    return docs.select(doc_id(), text.alias("text")).mapInArrow(
        predict_batches, _RESULT_SCHEMA
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_excerpts(docs: DataFrame, max_rows: int) -> pa.Table:
    """Sample excerpts in a deterministic order. A hash filter runs first, so only about ``max_rows`` are sorted."""
    docs = docs.where(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    counts = (
        docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_rows)
        .collect()
    )
    counts_df = F.broadcast(
        create_local_df(
            docs.sparkSession,
            (row.asDict() for row in counts),
            "lang string, count long",
        )
    )
    ranked = docs.join(counts_df, "lang").withColumn(
        "rank", deterministic_uniform("doc_id", "text") * F.col("count")
    )
    start = deterministic_uniform("text") * F.greatest(
        F.length("text") - _EXCERPT_CHARACTERS, F.lit(0)
    )
    excerpt = F.substring("text", start.cast("int") + 1, _EXCERPT_CHARACTERS)
    sampled = ranked.where(F.col("rank") * len(counts) < max_rows).select(
        "rank", "lang", excerpt.alias("text")
    )
    return sampled.orderBy("rank", "lang", "text").limit(max_rows).toArrow()


def _texts_to_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return gru.split_into_windows(*raw(pc.utf8_lower(texts)))


def _pool_predictions(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, each language's mean probability and the fraction of positions where it ranks first."""
    windows, text_indices = _texts_to_windows(texts)
    prob_sums, votes = np.zeros((2, len(texts), max(len(model.languages), 1)))
    for start in range(0, len(windows), _BATCH_WINDOWS):
        batch_slice = slice(start, start + _BATCH_WINDOWS)
        probabilities = gru.predict_position_probabilities(
            model.weights, windows[batch_slice]
        )
        is_top_label = (probabilities == probabilities.max(axis=1, keepdims=True)) & (
            probabilities > 0
        )
        np.add.at(prob_sums, text_indices[batch_slice], probabilities.sum(axis=0).T)
        np.add.at(
            votes, text_indices[batch_slice], is_top_label.sum(axis=0, dtype=np.uint8).T
        )
    return tuple(
        sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)
        for sums in (prob_sums, votes)
    )

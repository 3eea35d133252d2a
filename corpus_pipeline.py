"""Turn raw documents into packed training sequences: filter, deduplicate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and ``labels``
Parquet tables. Every stage except the last preserves its input columns. See each stage's operator for how it handles
nulls, empty texts and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.packing import split_into_pieces, pack_pieces
from changeloom.llm.quality import filter_quality
from changeloom.llm.queries import train_quality_model, read_table
from changeloom.llm.secret_scan import redact_secrets
from changeloom.llm.simhash import drop_near_duplicates
from changeloom.llm.substring_dedup import remove_duplicate_substrings
from changeloom.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality filter."""
    return filter_quality(docs, train_quality_model(spark, docs, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and passages, keeping the first occurrence."""
    return _recompute_char_counts(remove_duplicate_substrings(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker, unless they are widely copied examples."""
    return _recompute_char_counts(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each document piece with its token IDs, sequence and offset."""
    return pack_pieces(split_into_pieces(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeats),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir))
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )

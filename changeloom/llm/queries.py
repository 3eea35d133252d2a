"""Predefined queries that run the corpus operators. Each takes ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.language import fit_language_model, identify_language
from changeloom.llm.lm_scoring import score_documents
from changeloom.llm.packing import split_into_pieces, pack_pieces
from changeloom.llm.quality import QualityModel, fit_quality_model, score_quality
from changeloom.llm.secret_scan import DETECTORS, scan_secrets
from changeloom.llm.sentence_pieces import encode_n_best
from changeloom.llm.simhash import find_near_duplicates
from changeloom.llm.substring_dedup import deduplicate_substrings
from changeloom.llm.top_k import quantize, top_k

# DuckDB SQL equivalent of nearest_vectors.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           CAST(coalesce(list_sum(list_transform(q.vector, lambda x, i: x * c.vector[i])), 0) AS BIGINT) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Flag rows in the one fold out of ``num_folds`` that is excluded from training. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the quality model on the labels of a 75% training split of ``docs``."""
    return fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out(4))
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with previously seen lines and passages removed, plus the offsets of the removed spans."""
    return deduplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it is at least 0.7."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(spark, docs, data_dir)).select(
        "doc_id", held_out(4), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 1,024-token sequences, with a checksum of its ids."""
    pieces = split_into_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on a 75% training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(docs, fit_language_model(docs.where(~held_out(4))))
    return predictions.select("doc_id", held_out(4), "lang_pred", "score", "byte_share")


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best segmentations of each text, with a round-trip check for each."""
    return encode_n_best(read_table(spark, data_dir, "documents"), verify=True)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under word unigram and attention models trained on a 6/7 split."""
    scores = score_documents(read_table(spark, data_dir, "documents"), ~held_out(7))
    return scores.select(
        "doc_id", held_out(7), *scores.drop("doc_id", "trained_on").columns
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts by kind and a digest of ``certain`` findings, all spans, and live/example counts."""
    kinds = [detector.kind for detector in DETECTORS if detector.certain]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_findings("kind", *kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        *(
            F.size(filter_findings("verdict", verdict))
            .cast("long")
            .alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, return the top five other vectors by quantized inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)

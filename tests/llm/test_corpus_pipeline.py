"""Pipeline tests using a synthetic corpus with one test case per stage."""

import hashlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from changeloom.llm.bpe import get_tokenizer_path
from changeloom.sources.scratch import materialize
from tests.llm.corpora import make_documents, make_edge_case_documents, generate_text


def write_tables(spark, data_dir, docs, labels):
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_applies_every_stage_and_leaves_clean_documents_unchanged(spark, tmp_path):
    # The low-quality texts and the credential are synthetic.
    clean = {n: generate_text(n, 200) for n in range(40)}
    low_quality = {n: generate_text(n, 200).replace(" ", "$$$ ") for n in range(40, 70)}
    prefix = generate_text(100, 80)
    suffix = generate_text(101, 80)
    secret = hashlib.sha1(b"made up").hexdigest()
    duplicates = {
        70: clean[3].replace(" ", "\t", 3),
        71: f"{prefix} {generate_text(5, 60)} {suffix}",
    }
    texts = (
        clean | low_quality | duplicates | {72: f"{generate_text(102, 300)} {secret}"}
    )
    docs = make_documents(spark, list(texts.items()), source=["site"] * len(texts))
    data_dir = write_tables(
        spark, tmp_path, docs, [(n, int(n in clean)) for n in range(10, 65)]
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    decoded_texts = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
        for row in pieces
    }
    assert decoded_texts == clean | {
        71: f"{prefix}  {suffix}",
        72: f"{generate_text(102, 300)} <SECRET>",
    }


def test_removes_duplicate_lines_under_twenty_words_without_dropping_documents(
    spark, tmp_path
):
    shared_lines = "".join(
        f"{generate_text(num_words, num_words)}\n" for num_words in (5, 9, 19)
    )
    texts = [
        shared_lines + generate_text(0, 30),
        shared_lines + generate_text(1, 30),
        shared_lines,
    ]
    docs = make_documents(spark, texts).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    rows = (
        corpus_pipeline.cut_repeats(spark, docs, str(tmp_path))
        .orderBy("doc_id")
        .collect()
    )
    assert rows == [
        (n, text, len(text))
        for n, text in enumerate([texts[0], generate_text(1, 30), ""])
    ]


def test_stages_preserve_schema_for_edge_case_rows(spark, tmp_path):
    data_dir = write_tables(
        spark, tmp_path, make_edge_case_documents(spark), [(None, None)]
    )
    docs = input_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage_fn(spark, docs, data_dir))
        assert (
            docs.dtypes == input_docs.dtypes
            and docs.where("n_chars IS DISTINCT FROM length(text)").isEmpty()
        )
    assert (
        corpus_pipeline.pack_sequences(spark, docs, data_dir).where("piece = 0").count()
        == 9
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark,
            write_tables(spark, tmp_path, make_edge_case_documents(spark, []), []),
        ).collect()
        == []
    )

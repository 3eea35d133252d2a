"""Tests comparing substring deduplication with a reference that tracks every line and passage in a set."""

import random
import re
import unicodedata
from collections import Counter

import pytest

from changeloom.llm.queries import deduplicated_texts
from changeloom.llm.substring_dedup import (
    DedupOptions,
    deduplicate_substrings,
    remove_duplicate_substrings,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def brute_force_dedup(texts: dict, repeats: DedupOptions = DedupOptions()) -> dict:
    seen_lines = set()
    seen_passages = set()
    result = {}

    def normalize(text):
        return tuple(
            unicodedata.normalize("NFKC", word).casefold()
            for word in re.findall(r"\S+", text, re.ASCII)
        )

    line_counts = Counter(
        normalize(line) for text in texts.values() for line in text.split("\n")
    )

    def is_dedup_candidate(line):
        num_bytes = len("".join(line).strip().encode())
        is_short = len(line) < repeats.min_words and num_bytes < repeats.min_bytes
        return num_bytes > 0 and not (
            is_short and line_counts[line] < repeats.min_count
        )

    for doc_id, text in sorted(texts.items()):
        lines = [
            (normalize(line[0]), *line.span(), seen_lines)
            for line in re.finditer(r"[^\n]*\n?", text)
        ]
        units = [line for line in lines if is_dedup_candidate(line[0])]
        word_matches = list(re.finditer(r"\S+", text, re.ASCII))
        words = normalize(text)
        window_size = repeats.passage_words
        for i in range(len(words) - window_size + 1):
            units.append(
                (
                    words[i : i + window_size],
                    word_matches[i].start(),
                    word_matches[i + window_size - 1].end(),
                    seen_passages,
                )
            )
        removal_mask = bytearray(len(text))
        for unit, start, end, seen in units:
            if unit in seen:
                removal_mask[start:end] = b"x" * (end - start)
            seen.add(unit)
        deduplicated_text = "".join(
            character
            for character, is_removed in zip(text, removal_mask)
            if not is_removed
        )
        result[doc_id] = (
            deduplicated_text,
            [match.span() for match in re.finditer(b"x+", removal_mask)],
        )
    return result


def collect_results(df) -> dict:
    return {
        row.doc_id: (row.text, list(map(tuple, row.removed))) for row in df.collect()
    }


def test_matches_brute_force_on_sample(spark, sample_dir, sample_texts):
    assert collect_results(deduplicated_texts(spark, sample_dir)) == brute_force_dedup(
        sample_texts
    )


@pytest.mark.parametrize("batch_rows", ["1", "7", "10000"])
def test_overlapping_and_periodic_duplicates_match_brute_force_across_batch_sizes(
    spark, set_conf, batch_rows
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(0)
    source_words = (
        generate_text(0, 150) + " é É" * 12 + " la" * 20 + " " + generate_text(1, 150)
    ).split()
    texts = {}
    for doc_id in range(60):
        starts = rng.choices(range(len(source_words)), k=rng.randint(0, 3))
        words = [
            word
            for start in starts
            for word in source_words[start : start + rng.randint(1, 30)]
        ]
        texts[doc_id] = "".join(
            word + rng.choice([" "] * 9 + ["\n", " \n\n\t"]) for word in words
        ).rstrip(" ")
    options = DedupOptions(min_words=3, passage_words=9)
    docs = make_documents(spark, list(texts.items())).repartition(3)
    assert collect_results(deduplicate_substrings(docs, options)) == brute_force_dedup(
        texts, options
    )


def test_removes_inline_duplicate_passages_of_at_least_fifty_words(spark):
    passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    texts = [
        f"{passage} and {short_passage}",
        f"😀 {passage.upper()} tail",
        f"head {short_passage} tail",
    ]
    rows = (
        deduplicate_substrings(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.text for row in rows] == [texts[0], "😀  tail", texts[2]]
    assert rows[1].removed == [(2, 2 + len(passage))]
    assert [(row.removed_chars, row.removed_passages) for row in rows] == [
        (0, 0),
        (len(passage), 1),
        (0, 0),
    ]


@pytest.mark.parametrize("batch_rows", ["1", "2", "10000"])
def test_deduplicates_short_lines_with_high_corpus_frequency(
    spark, set_conf, batch_rows
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    # The copyright notice and menu line are synthetic test data.
    bodies = [
        f"{generate_text(n, 8)}\n\n\u00a0\n" + "Yes.\n" * (n < 2) for n in range(6)
    ]
    texts = [
        text + "Home\n" * (n % 2 == 0) + "All rights reserved."
        for n, text in enumerate(bodies)
    ]
    deduplicated_df = remove_duplicate_substrings(
        make_documents(spark, texts).coalesce(1)
    )
    assert dict(deduplicated_df.collect()) == dict(enumerate([texts[0], *bodies[1:]]))


def test_deduplicates_long_lines_without_spaces(spark):
    # The sentence is synthetic test data.
    line = "这句话是为测试而编写的。\n"
    deduplicated_df = remove_duplicate_substrings(
        make_documents(spark, [f"{line}是。", f"{line}是。"])
    )
    assert dict(deduplicated_df.collect()) == {0: f"{line}是。", 1: "是。"}


def test_duplicate_rows_do_not_inflate_short_line_frequency(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    docs = make_documents(spark, [(0, "Yes.")] * 4 + [(1, "Yes.")])
    assert collect_multiset(remove_duplicate_substrings(docs)) == collect_multiset(docs)
    assert collect_multiset(
        remove_duplicate_substrings(docs, DedupOptions(min_words=1))
    ) == {(0, "Yes."): 4, (1, ""): 1}


def test_collapses_long_run_of_repeated_word_to_one_occurrence(spark):
    assert (
        remove_duplicate_substrings(make_documents(spark, ["ab " * 300_000]))
        .first()
        .text
        == "ab  "
    )


def test_deduplicates_paragraphs_with_custom_rank_column(spark):
    texts = ["a b c\nd e\n\nown words", "other\n\nA b\nc d e", "a b c\nd e\nmore"]
    docs = make_documents(spark, texts, priority=["2", "1", None])
    deduplicated_df = remove_duplicate_substrings(
        docs, DedupOptions(unit="paragraph"), rank_by="priority"
    )
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == {
        0: "\nown words",
        1: texts[1],
        2: texts[2],
    }


def test_shuffles_texts_once(spark, sample_dir, set_conf, capsys):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduplicated_df = deduplicated_texts(spark, sample_dir)
    deduplicated_df.collect()
    deduplicated_df.explain()
    assert re.search(
        r"ReusedExchange \[key#\w+, rank#\w+, text#", capsys.readouterr().out
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    expected = [
        (None, "") if row == (None, generate_text(6, 70)) else row
        for row in EDGE_CASE_ROWS
    ]
    assert collect_multiset(remove_duplicate_substrings(docs)) == collect_multiset(
        make_edge_case_documents(spark, expected)
    )
    assert (
        deduplicate_substrings(docs.withColumnRenamed("key", "removed")).columns.count(
            "removed"
        )
        == 1
    )
    assert deduplicate_substrings(docs.limit(0)).collect() == []

"""Cluster the error messages of failed runs into templates to identify recurring causes.

Known variable tokens are masked first: quoted values, words with digits and
the run's own table name. Other variables are inferred following Vaarandi's
"A Data Clustering Algorithm for Mining Patterns from Event Logs" (2003): a word is a variable
if its support (frequency at its position) is much lower than that of the message's other words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.operators.grouping import aggregate_by
from changeloom.operators.run_events import IS_FAILURE, with_attributes
from changeloom.sources.scratch import materialize

WILDCARD = "<*>"
NO_TEXT = "(no error text)"

# A word is treated as a variable if its support is below this fraction of its message's median support.
VARIABLE_SUPPORT = 0.34

_QUOTED = r"""(?<!\w)('[^'\n]*'|"[^"\n]*")"""
_WORD_WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*+"
_REPEATED_LINE = r"(?m)^(.*+)\n(?=\1$)"


def summarize_failure_causes(events: DataFrame) -> DataFrame:
    """Return one row per template, with its failure count, affected tables, time range and an example.

    Duplicate log rows count once. Failures without error text are grouped as one cause.
    """
    failures = with_attributes(events.where(IS_FAILURE).distinct())
    messages = materialize(
        aggregate_by(
            failures.withColumn("words", _masked_words()),
            ["words", "table_name"],
            failures="count(*)",
            variants="count(DISTINCT xxhash64(error_text))",
            first_failed_at="min(logged_at)",
            last_failed_at="max(logged_at)",
            example="min(error_text)",
        ).selectExpr("*", "sha2(array_join(words, ' '), 256) AS message_id")
    )
    return aggregate_by(
        messages.join(_extract_templates(messages), "message_id"),
        ["template"],
        failures="sum(failures)",
        table_count="size(collect_set(table_name))",
        affected_tables="array_join(sort_array(collect_set(table_name)), ', ')",
        first_failed_at="min(first_failed_at)",
        last_failed_at="max(last_failed_at)",
        example="min(example)",
    ).orderBy(F.desc("failures"), "template")


def _masked_words() -> Column:
    """Mask variable tokens in the full error text and split it into words.

    Consecutive lines that are identical after masking, such as stack frames, are collapsed into one.
    """
    text = F.coalesce(
        F.nullif(F.btrim("error_text", F.lit(" \t\r\n")), F.lit("")), F.lit(NO_TEXT)
    )
    for pattern, replacement in (
        (_QUOTED, WILDCARD),
        (_WORD_WITH_DIGIT, WILDCARD),
        (_REPEATED_LINE, ""),
    ):
        text = F.regexp_replace(text, pattern, replacement)
    words = F.split(text, r"\s+")
    return F.transform(
        words,
        lambda word: F.when(word == F.col("table_name"), WILDCARD).otherwise(word),
    )


def _extract_templates(messages: DataFrame) -> DataFrame:
    """Return the template for each masked message.

    Support counts distinct texts, so one message that repeats for days does not turn its words into constants.
    """
    word_key = ["length", "place", "word"]
    words = aggregate_by(
        messages, ["message_id", "words"], variants="sum(variants)"
    ).selectExpr(
        "message_id",
        "variants",
        "size(words) AS length",
        "posexplode(words) AS (place, word)",
    )
    words_with_support = words.join(
        materialize(aggregate_by(words, word_key, support="sum(variants)")), word_key
    )
    # This collect_list is bounded by the number of words in a single message.
    message_words = aggregate_by(
        words_with_support,
        ["message_id"],
        words="sort_array(collect_list(struct(place, word, support)))",
        typical=f"median(support) FILTER (WHERE word <> '{WILDCARD}')",
    )
    template_words = f"transform(words, entry -> IF(entry.support < {VARIABLE_SUPPORT} * typical, '{WILDCARD}', entry.word))"
    return message_words.selectExpr(
        "message_id", f"array_join({template_words}, ' ') AS template"
    )

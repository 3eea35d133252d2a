"""A quality classifier built from a small set of interpretable rules over text statistics.

The rules are fitted on a bounded sample and compiled into one column expression, so scoring is a single pass of
built-in functions with no Python UDFs and no shuffle.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.llm.frames import (
    WORD,
    doc_id,
    let,
    text_or_empty,
    deterministic_uniform,
    row_struct,
)
from changeloom.llm.rule_fit import Ensemble, Rule, fit_rules

THRESHOLD = 0.7

# Default log odds for a model fitted without labels, which has no basis for rejecting a document.
_UNINFORMED = 2.0


@dataclass(frozen=True)
class QualityModel:
    """A rule ensemble and the names of the statistics that its feature indices refer to."""

    statistics: tuple[str, ...]
    ensemble: Ensemble

    def score(self, statistics: Column) -> Column:
        """Return the probability of label 1 as an expression over the :func:`text_statistics` struct."""

        def compile_rule(rule: Rule) -> Column:
            conditions = (
                (statistics[self.statistics[i]] > threshold) == above
                for i, above, threshold in rule
            )
            return reduce(operator.and_, conditions)

        terms = [
            F.when(compile_rule(rule), weight).otherwise(0.0)
            for rule, weight in self.ensemble.weights.items()
        ]
        terms = F.array(F.lit(self.ensemble.intercept), *terms)
        log_odds = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        return 1 / (1 + F.exp(-log_odds))

    def describe(self) -> list[str]:
        """Format each rule with its weight, in descending order of absolute weight."""

        def format_rule(rule: Rule) -> str:
            return " and ".join(
                f"{self.statistics[i]} {'>' if above else '<='} {threshold:.4g}"
                for i, above, threshold in rule
            )

        rules = sorted(self.ensemble.weights.items(), key=lambda entry: -abs(entry[1]))
        return [f"{weight:+.2f} if {format_rule(rule)}" for rule, weight in rules]


def text_statistics(text: Column) -> Column:
    """Compute statistics over a whole non-null text as a struct of doubles. Ratios with a zero denominator are 0."""

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def compute_statistics(parsed: Column) -> Column:
        text = parsed.text
        words = parsed.words
        lines = parsed.lines
        length = parsed.characters

        def char_ratio(pattern: str) -> Column:
            return safe_divide(
                length - F.length(F.regexp_replace(text, pattern, "")), length
            )

        def word_ratio(predicate) -> Column:
            return safe_divide(F.size(F.filter(words, predicate)), F.size(words))

        def distinct_ratio(items: Column) -> Column:
            return safe_divide(F.size(F.array_distinct(items)), F.size(items))

        trigrams = F.transform(
            words,
            lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
        )
        statistics = {
            "words": F.size(words).cast("double"),
            "characters_per_word": safe_divide(length, F.size(words)),
            "words_per_line": safe_divide(F.size(words), F.size(lines)),
            "upper_case_share": char_ratio(r"\p{Lu}+"),
            "digit_share": char_ratio(r"\d+"),
            "symbol_share": char_ratio(r"[^\p{L}\p{M}\d\s.,]+"),
            "stops_per_word": safe_divide(
                F.regexp_count(text, F.lit("[.?]")), F.size(words)
            ),
            "short_word_share": word_ratio(lambda word: F.length(word) <= 3),
            "stutter_share": word_ratio(lambda word, i: word == F.get(words, i - 1)),
            "distinct_word_share": distinct_ratio(words),
            "distinct_triple_share": let(trigrams, distinct_ratio),
            "distinct_line_share": distinct_ratio(lines),
        }
        return F.struct(*(value.alias(name) for name, value in statistics.items()))

    words, lines = (
        F.regexp_extract_all(text, F.lit(pattern), 0) for pattern in (WORD, r"[^\n]+")
    )
    parsed = F.struct(
        text.alias("text"),
        words.alias("words"),
        lines.alias("lines"),
        F.length(text).alias("characters"),
    )
    return let(parsed, compute_statistics)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 16_000,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 1.0,
) -> QualityModel:
    """Fit a model of ``labels.quality`` (0 or 1, joined on ``doc_id``) on at most ``max_rows`` labelled texts.

    Sampling is hash-based, so the same rows always produce the same model. Null and unmatched labels are ignored,
    and conflicting labels resolve to the minimum. With only one class, every text scores the smoothed class prior.
    With no labels, every text passes.
    """
    labelled = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.min("quality").alias("label"))
    )
    labelled = labelled.join(docs.select(doc_id()), "doc_id", "left_semi").withColumn(
        "draw", deterministic_uniform("doc_id")
    )
    sampled_labels = (
        labelled.where(F.col("draw") * labelled.count() < max_rows)
        .orderBy("draw")
        .limit(max_rows)
    )
    train_df = docs.select(doc_id(), text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    features_df = train_df.select(
        "doc_id", "label", text_statistics(F.col("text")).alias("statistics")
    ).distinct()
    sample = (
        features_df.orderBy("doc_id", "statistics")
        .limit(max_rows)
        .select("label", "statistics.*")
        .toArrow()
    )
    names = tuple(sample.column_names[1:])
    if not len(sample):
        return QualityModel(names, Ensemble(_UNINFORMED, {}))
    features = np.column_stack([sample[name].to_numpy() for name in names])
    return QualityModel(
        names,
        fit_rules(
            features, sample["label"].to_numpy().astype(float), trees, depth, penalty
        ),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the text, with null treated as empty, so identical texts and duplicate rows score the same.
    """
    scored = _score_rows(docs, model)
    predicted = (F.col("score") >= threshold).cast("int")
    row = (
        F.col("row")
        .withField("score", F.col("score"))
        .withField("predicted", predicted)
    )
    return scored.select(row.alias("row")).select("row.*")


def filter_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_quality` predicts as 1, with their columns unchanged."""
    return _score_rows(docs, model).where(F.col("score") >= threshold).select("row.*")


def _score_rows(docs: DataFrame, model: QualityModel) -> DataFrame:
    # The explode blocks predicate pushdown, which would otherwise recompute the statistics for every rule.
    statistics = F.explode(F.array(text_statistics(text_or_empty())))
    features_df = docs.select(
        row_struct(docs).alias("row"), statistics.alias("statistics")
    )
    return features_df.select("row", model.score(F.col("statistics")).alias("score"))

"""Detect credentials and infer from their ownership whether they are live, using only built-in functions.

Regex patterns find candidates, then distinct repositories and owners are counted per candidate hash across the corpus.
A value shared by many owners is a copied example, whereas a random-looking value with few owners is likely to be live.
Only hashes and offsets are shuffled or stored, never the raw values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeloom.llm.frames import (
    doc_id,
    let,
    row_key,
    with_salt,
    text_or_empty,
    row_struct,
)
from changeloom.sources.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A regex whose ``value_group`` must capture at least ``min_length`` characters. The span is the whole match.

    Matches from a detector that is not ``certain`` are low-confidence and are only reported if classified as live.
    """

    kind: str
    pattern: str
    min_length: int
    value_group: int = 0
    certain: bool = True


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}", 16),
    Detector("hex", r"[0-9a-f]{32,}", 32),
    Detector(
        "owned",
        r"(?<![\w+/-])(?=[\w+/-]{20})(?=[\w+/-]*\d)[\w+/-]+={0,2}",
        20,
        certain=False,
    ),
)

# Words and character sequences commonly used as placeholders for a real value.
_PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|your|password|redacted|abcdefg|12345678|(.)\1{5}"
_MIN_DISTINCT_CHARACTERS = 7
_MIN_TRANSITION_RATIO = 0.25


@dataclass(frozen=True)
class Ownership:
    """A document's owner and repository columns, and the thresholds for classifying a value as a copied example.

    An example has at least ``example_owners`` owners, or at least two owners and ``example_repositories`` repositories.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 10


def scan_secrets(
    docs: DataFrame,
    ownership: Ownership = Ownership(),
    detectors: tuple[Detector, ...] = DETECTORS,
) -> DataFrame:
    """Return ``doc_id, findings`` for each row, with findings sorted by start offset and then by detector.

    A finding has ``start`` and exclusive ``end`` in code points, ``kind``, counts of the ``owners`` and ``repositories``
    sharing its value, and a ``verdict``: ``example`` if widely copied, else ``live`` if it looks random, else ``weak``.
    Each detector's matches are leftmost and non-overlapping. Null and empty texts have no findings. Null counts as
    one distinct owner or repository. Duplicate rows are all returned but counted only once.
    """
    return _with_findings(docs, doc_id(), ownership, detectors).select(
        "doc_id", "findings"
    )


def redact_secrets(
    docs: DataFrame,
    ownership: Ownership = Ownership(),
    detectors: tuple[Detector, ...] = DETECTORS,
    marker: str = "<SECRET>",
) -> DataFrame:
    """Replace every :func:`scan_secrets` finding with ``marker``, except those classified as examples.

    Overlapping findings are merged into one marker. All other text, including null, and all other columns are unchanged.
    """
    text = F.make_valid_utf8("row.text")

    def merge(acc: Column, finding: Column) -> Column:
        gap = F.substring(text, acc.end + 1, finding.start - acc.end)
        parts = F.when(
            finding.start >= acc.end, F.array_append(acc.parts, gap)
        ).otherwise(acc.parts)
        return F.struct(
            parts.alias("parts"), F.greatest(acc.end, finding.end).alias("end")
        )

    def finish(acc: Column) -> Column:
        return F.array_join(
            F.array_append(acc.parts, F.substr(text, acc.end + 1)), marker
        )

    secrets = F.filter("findings", lambda finding: finding.verdict != "example")
    initial = F.struct(
        F.array().cast("array<string>").alias("parts"), F.lit(0).alias("end")
    )
    redacted = F.when(
        F.size(secrets) > 0, F.aggregate(secrets, initial, merge, finish)
    ).otherwise(F.col("row.text"))
    rows = _with_findings(docs, row_struct(docs).alias("row"), ownership, detectors)
    return rows.select(F.col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def _with_findings(
    docs: DataFrame,
    payload: Column,
    ownership: Ownership,
    detectors: tuple[Detector, ...],
) -> DataFrame:
    """Return each row's findings, passing the ``payload`` column through."""
    owner_cols = (
        F.xxhash64(ownership.owner).alias("owner"),
        F.xxhash64(ownership.repository).alias("repository"),
    )
    matches = materialize(
        _find_matches(
            docs.select(row_key(), *owner_cols, text_or_empty().alias("text")),
            detectors,
        )
    )
    candidates = with_salt(_with_match_offsets(matches), "key")
    # To avoid skew from widely copied values, look up the counts once per salt, then join them to each occurrence.
    digest_counts = (
        candidates.select("digest", "salt")
        .distinct()
        .join(_count_owners_and_repos(matches), "digest")
    )
    owners = F.col("owners")
    repositories = F.col("repositories")
    is_example = (owners >= ownership.example_owners) | (owners > 1) & (
        repositories >= ownership.example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_random"), "live")
        .otherwise("weak")
    )
    classified = candidates.join(digest_counts, ["digest", "salt"]).withColumn(
        "verdict", verdict
    )
    finding = F.struct(
        "start", "detector", "end", "kind", "owners", "repositories", "verdict"
    )
    sorted_findings = F.transform(
        F.sort_array(F.collect_list(finding)), lambda x: x.dropFields("detector")
    )
    findings = (
        classified.where("certain OR verdict = 'live'")
        .groupBy("key")
        .agg(sorted_findings.alias("findings"))
    )
    rows = docs.select(row_key(), payload).join(findings, "key", "left")
    return rows.withColumn("findings", F.coalesce("findings", F.array()))


def _find_matches(docs: DataFrame, detectors: tuple[Detector, ...]) -> DataFrame:
    """Return one row per match, with the gap length since the previous match. Too-short values get a null digest."""
    matches = docs.select(
        "key",
        "owner",
        "repository",
        F.inline(
            F.concat(*(_detector_matches(*entry) for entry in enumerate(detectors)))
        ),
    )
    value = F.col("value")
    derived_cols = {
        "digest": F.unhex(F.sha2(value, 256)),
        "looks_random": _looks_random(value),
    }
    return matches.withColumns(derived_cols).drop("value")


def _detector_matches(detector_index: int, detector: Detector) -> Column:
    def build_match_structs(matches: Column, gaps: Column) -> Column:
        def to_struct(match: Column, match_index: Column) -> Column:
            value = (
                F.regexp_extract(match, detector.pattern, detector.value_group)
                if detector.value_group
                else match
            )
            return F.struct(
                F.lit(detector_index).alias("detector"),
                F.lit(detector.kind).alias("kind"),
                F.lit(detector.certain).alias("certain"),
                match_index.alias("place"),
                F.length(F.get(gaps, match_index)).alias("gap"),
                F.length(match).alias("length"),
                F.when(F.length(value) >= detector.min_length, value).alias("value"),
            )

        return F.transform(matches, to_struct)

    # Spark does not return match positions, so split to get the gaps. Only texts with a match are scanned twice.
    def with_gaps(matches: Column) -> Column:
        gaps_expr = F.when(F.size(matches) > 0, F.split("text", detector.pattern))
        return let(gaps_expr, lambda gaps: build_match_structs(matches, gaps))

    return let(F.regexp_extract_all("text", F.lit(detector.pattern), 0), with_gaps)


def _looks_random(value: Column) -> Column:
    """Check for a non-placeholder with enough distinct characters and more digit/case transitions than normal words."""
    transitions = F.regexp_count(value, F.lit(r"\d+|[A-Z]+[a-z]*|[a-z]+")) - 1
    has_enough_distinct = (
        F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        ~value.rlike(_PLACEHOLDER)
        & has_enough_distinct
        & (transitions >= _MIN_TRANSITION_RATIO * F.length(value))
    )


def _with_match_offsets(matches: DataFrame) -> DataFrame:
    """Deduplicate matches from duplicate rows, add ``start`` and ``end`` offsets, and drop those without a digest."""
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("key", "detector").orderBy("place")
    )
    spans = (
        matches.drop("owner", "repository")
        .distinct()
        .withColumn("end", end.cast("int"))
    )
    return spans.where("digest IS NOT NULL").withColumn(
        "start", F.col("end") - F.col("length")
    )


def _count_owners_and_repos(matches: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per digest. Partial aggregation before each shuffle avoids hot keys."""
    owner_repos = (
        matches.where("digest IS NOT NULL")
        .select("digest", "owner", "repository")
        .distinct()
    )
    per_owner = owner_repos.groupBy("digest", "owner").count()
    return per_owner.groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )

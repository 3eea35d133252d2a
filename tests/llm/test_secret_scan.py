"""Tests comparing secret scanning with a Python regex reference. All credentials here are fake test data."""

import hashlib
import random
import re

from changeloom.llm.queries import secret_findings
from changeloom.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents,
    make_edge_case_documents,
)

PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}

# Fake credentials that grant no access.
HEX_SECRET = hashlib.sha1(b"made up").hexdigest()
OPAQUE_TOKEN = "zq_7Gk2Xw9Lm4Rt8Vb1Nc6Hs3"


def high_confidence_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_matches_brute_force_on_sample_without_python_udfs(
    spark, sample_dir, sample_texts, capsys
):
    findings_df = secret_findings(spark, sample_dir)
    rows = findings_df.collect()
    assert len(rows) == len(sample_texts) and any(row.spans for row in rows)
    for row in rows:
        spans = high_confidence_spans(sample_texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
    findings_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_overlapping_and_partial_matches_agree_with_brute_force(spark):
    fragments = ["token=", "PassWd' : \"", "api_key", "secret", "ſecret", ":", "="]
    fragments += ["AKIA", "Q7" * 5, "AB", HEX_SECRET[:16], "😀", " "]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(300)]
    texts += ["token=secret: longenough1", f"{HEX_SECRET} " * 3000]
    for row in scan_secrets(
        make_documents(spark, texts, source=["one"] * len(texts))
    ).collect():
        actual = [
            (finding.kind, finding.start, finding.end)
            for finding in row.findings
            if finding.kind != "owned"
        ]
        assert actual == high_confidence_spans(texts[row.doc_id])


def test_source_count_distinguishes_copied_examples_from_live_credentials(spark):
    example_text = f"{HEX_SECRET[::-1]} {OPAQUE_TOKEN[::-1]}"
    texts = (
        [example_text] * 3
        + [f'é token = "{HEX_SECRET}" and {OPAQUE_TOKEN}.'] * 2
        + ["password: changeme123 Internationalization2025"]
    )
    docs = make_documents(spark, texts, source=["a", "b", "c", "d", "d", "e"])
    findings = {
        row.doc_id: [finding[2:] for finding in row.findings]
        for row in scan_secrets(docs).collect()
    }
    assert findings[0] == [("hex", 3, 3, "example")]
    assert findings[3] == [
        (kind, 1, 2, "live") for kind in ("assign", "hex", "owned", "owned")
    ]
    assert findings[5] == [("assign", 1, 1, "weak")]

    redacted = [row.text for row in redact_secrets(docs).orderBy("doc_id").collect()]
    assert redacted == [example_text] * 3 + ['é <SECRET>" and <SECRET>.'] * 2 + [
        "<SECRET> Internationalization2025"
    ]


def test_handles_edge_case_rows(spark):
    doc_ids = [7, 7, None, None]
    docs = make_edge_case_documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *((doc_id, f"see {HEX_SECRET}") for doc_id in doc_ids),
            (7, HEX_SECRET),
        ],
    )
    findings = [
        finding for row in scan_secrets(docs).collect() for finding in row.findings[:1]
    ]
    assert (
        sorted(findings)
        == [(0, 40, "hex", 1, 2, "live")] + [(4, 44, "hex", 1, 2, "live")] * 4
    )

    expected = [
        *EDGE_CASE_ROWS,
        *((doc_id, "see <SECRET>") for doc_id in doc_ids),
        (7, "<SECRET>"),
    ]
    assert collect_multiset(redact_secrets(docs)) == collect_multiset(
        make_edge_case_documents(spark, expected)
    )
    assert scan_secrets(docs.limit(0)).collect() == []

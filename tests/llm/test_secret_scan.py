"""Tests for secret detection and redaction. All keys, tokens and passwords are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col, length, lit

from plantledger.llm.secret_scan import (
    find_secrets,
    redact_secrets,
    collect_secrets_per_document,
)
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, table

OWNED_DOCUMENT_SCHEMA = "doc_id long, text string, repo string, user string"
BASELINE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def baseline_spans(text):
    spans = [
        (match.start(group), kind_order, kind, match.end(group))
        for kind_order, (kind, pattern, group, min_length) in enumerate(BASELINE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(spans))


def scan(docs):
    return find_secrets(docs, col("doc_id"), lit(None).cast("string"))


def test_baseline_spans_match_reference_regexes(scattered):
    fragments = [
        "Token",
        "API_key",
        "passwd",
        "ſecret",
        "AKIA",
        "QWERTY12",
        "0123abcd" * 2,
    ]
    fragments += ["beef0123", *"=:\"' \né\U0001fae0", " = ", "token=", "secret:"]
    choose = random.Random(13).choices
    rows = [
        (n, "".join(choose(fragments, k=20_000 if n == 0 else 40))) for n in range(300)
    ]
    rows += [*EDGE_CASE_ROWS, rows[1], (None, rows[2][1]), (3, rows[4][1])]
    docs = table(scattered, rows)
    result = collect_secrets_per_document(
        docs, scan(docs).filter("kind_order < 3")
    ).collect()
    spans = [
        (n, tuple((s.kind, s.start, s.end) for s in secrets)) for n, secrets in result
    ]
    assert Counter(spans) == Counter((n, baseline_spans(text)) for n, text in rows)


def test_ownership_distinguishes_examples_from_live_credentials(spark):
    occurrences = {
        "token=q8Zr2LmX0vTb": [("a", "ann"), ("b", "bo"), ("c", None)],
        "token=Hk3mW9sYp1Dc": [(f"r{n}", "ann") for n in range(12)],
        "token=Vn5tB7gJx4Qe": [("a", "ann"), ("a", "ann"), ("a", "bo")],
        "token=Uf6cR1zKo8Na": [(f"r{n}", ["ann", "bo"][n % 2]) for n in range(10)],
        "token=aaaaaab": [("a", "ann"), ("b", "ann"), ("c", "ann")],
        "token=YOUR_KEY_GOES_HERE_123": [("a", "ann")],
        "use zq_7Gh2Kp9Lm4Xc8Vb1Nd5Rt3Wy": [("a", "ann")],
        "use zq_1Aa2Bb3Cc4Dd5Ee6Ff7Gg8Hh": [("a", "ann"), ("b", "bo"), ("c", "cy")],
        "db://me:n4!Tq8$wLz2k@db.test": [("a", "bo")],
    }
    rows = [
        (text, *location)
        for text, locations in occurrences.items()
        for location in locations
    ]
    docs = table(
        spark, [(n, *row) for n, row in enumerate(rows)], OWNED_DOCUMENT_SCHEMA
    )
    secrets = find_secrets(docs, col("repo"), col("user"))
    assert collect_multiset(secrets, "kind", "repositories", "owners", "verdict") == {
        ("assign", 3, 3, "example"): 3,
        ("assign", 12, 1, "live"): 12,
        ("assign", 2, 2, "live"): 3,
        ("assign", 10, 2, "example"): 10,
        ("assign", 3, 1, "weak"): 3,
        ("assign", 1, 1, "example"): 1,
        ("opaque", 1, 1, "live"): 1,
        ("url", 1, 1, "live"): 1,
    }


def test_redaction_replaces_overlapping_secrets_once_and_keeps_other_rows(spark):
    text = f"é\U0001fae0 token='X{'0123abcd' * 3}Y' and AKIA{'Q7' * 8}{'f0' * 12} ñ"
    redacted = "é\U0001fae0 token='[REDACTED]' and [REDACTED] ñ"
    schema = "doc_id long, text string, n_chars long"
    clean_rows = [(*row, 7) for row in EDGE_CASE_ROWS]
    docs = table(spark, [*clean_rows, *[(None, text, 7)] * 2], schema)
    result = redact_secrets(docs, scan(docs), derived={"n_chars": length})
    expected = table(
        spark, [*clean_rows, *[(None, redacted, len(redacted))] * 2], schema
    )
    assert result.dtypes == docs.dtypes and collect_multiset(
        result, "*"
    ) == collect_multiset(expected, "*")


def test_redacts_url_passwords_of_any_length_except_examples(spark):
    passwords = ["k7Q", "Xk3v9p", "Xk3v9pQz", "Xk3v9pQz1", "Xk3v9pQz1X", "aaaaaaaaaaaa"]
    examples = ["changeme", "pass", "%s", "${DB_PW}", "****", *["Tq8wLz2k"] * 3]
    values = enumerate([*passwords, *examples])
    rows = [
        (n, f"postgres://app:{value}@db", "repo", f"user{n}") for n, value in values
    ]
    docs = table(spark, rows, OWNED_DOCUMENT_SCHEMA)
    secrets = find_secrets(docs, col("repo"), col("user"))
    assert collect_multiset(secrets, "kind", "verdict") == {
        ("url", "weak"): len(passwords)
    }
    expected = [(n, "postgres://app:[REDACTED]@db") for n in range(len(passwords))]
    expected += [row[:2] for row in rows[len(passwords) :]]
    assert collect_multiset(redact_secrets(docs, secrets), "doc_id", "text") == Counter(
        expected
    )


def test_empty_table(spark):
    docs = table(spark, [])
    assert collect_secrets_per_document(docs, scan(docs)).collect() == []

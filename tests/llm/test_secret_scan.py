"""Tests for secret detection with regex patterns and Markov chains. All credentials here are fake."""

import base64
import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from riskloom.llm.secret_scan import (
    fit_secret_model,
    generate_labelled_tokens,
    redact_secrets,
    scan_secrets,
)
from riskloom.session import create_small_dataframe
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, random_text, words
from tests.support import physical_plan, collect_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]

# Random characters for testing, not a real credential.
RANDOM_KEY = "q8ZxV2mJ7pLw0KfT5hYc9BnR3dGs"


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    docs = documents(
        spark,
        enumerate([*EDGE_CASE_TEXTS, *(random_text(rng, 300) for _ in range(20))]),
    )
    return fit_secret_model(generate_labelled_tokens(docs))


def test_pattern_spans_are_leftmost_matches_with_code_point_offsets(spark, model):
    # Fragments of fake credentials, combined at random to produce adjacent and overlapping matches.
    fragments = [
        "Token",
        "API_KEY",
        "passwd",
        "ſecret",
        " = ",
        ":",
        '"',
        "AKIA",
        "😀é",
        " ",
        "\n",
    ]
    fragments += ["ABCDEFG", "ABCDEF", "0123abcd", "0123abc", "x.y/z"]
    rng = random.Random(10)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("".join(rng.choices(fragments, k=60)) for _ in range(300)),
    ]
    texts += ["".join(rng.choices(fragments, k=200_000))]
    texts += ["token=token: 123456789012", "token=12345678901"]
    scanned_df = scan_secrets(documents(spark, ((None, text) for text in texts)), model)
    assert not re.search("Python|Arrow|Exchange", physical_plan(scanned_df))
    rows, seen_kinds = collect_rows(scanned_df), set()
    assert len(rows) == len(texts)
    for row in rows:
        spans = [
            tuple(span.values()) for span in row["secrets"] if span["kind"] != "random"
        ]
        assert spans == find_pattern_spans(row["text"])
        seen_kinds.update(span[0] for span in spans)
    assert len(seen_kinds) == 3


def test_markov_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(11)
    encoders = (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    )
    keys = [encode(rng.randbytes(30)).decode() for encode in encoders * 50]
    naming_styles = (
        "_".join,
        "-".join,
        "".join,
        lambda parts: "".join(map(str.title, parts)),
    )
    identifiers = [style(words(rng, 10)) for style in naming_styles * 50] + [
        "-" * 60,
        "A" * 40,
    ]
    docs = documents(
        spark, enumerate(f"see {token}, then" for token in keys + identifiers)
    )
    flagged_ids = {
        row["doc_id"]
        for row in collect_rows(scan_secrets(docs, model))
        if {"kind": "random", "start": 4, "end": len(row["text"]) - 6} in row["secrets"]
    }
    assert len(flagged_ids & set(range(len(keys)))) >= 0.97 * len(keys)
    assert max(flagged_ids) < len(keys)


@pytest.mark.parametrize("length", [12, 16, 19])
def test_redacts_short_standalone_keys_but_not_identifiers(spark, model, length):
    rng = random.Random(length)
    alphabet = string.ascii_letters + string.digits
    # Random alphanumeric strings for testing, not real credentials.
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(200)]
    identifiers = [
        separator.join(words(rng, 10))[:length] for separator in ("", "_", "-") * 100
    ]
    docs = documents(
        spark, enumerate(f"see {token}, then" for token in keys + identifiers)
    )
    texts = [
        row["text"]
        for row in collect_rows(redact_secrets(docs, model).orderBy("doc_id"))
    ]
    assert texts[: len(keys)].count("see [SECRET], then") >= 0.97 * len(keys)
    assert texts[len(keys) :] == [
        f"see {identifier}, then" for identifier in identifiers
    ]


def test_log_likelihood_ratio_matches_smoothed_transition_counts(spark):
    samples = [
        ("ab", True),
        ("ab", True),
        ("ac", False),
        (None, True),
        ("ab", None),
        ("", False),
    ]
    model = fit_secret_model(
        create_small_dataframe(spark, samples, "token string, is_secret boolean")
    )
    [log2_ratio] = spark.range(1).select(model.log_likelihood_ratio(lit("ab"))).first()
    assert 2**log2_ratio == pytest.approx((2.5 / (2 + 33.5)) / (0.5 / (1 + 33.5)))


def test_redaction_merges_overlapping_spans(spark, model):
    expected = {
        f"😀 token = {'0a' * 10} and {RANDOM_KEY}.": "😀 [SECRET] and [SECRET].",
        f"{'f' * 16} " * 700: "[SECRET] " * 700,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    redacted_df = redact_secrets(documents(spark, enumerate(expected)), model).orderBy(
        "doc_id"
    )
    assert [row["text"] for row in collect_rows(redacted_df)] == list(expected.values())


def test_untrained_model_reports_only_pattern_matches(spark):
    empty_df = documents(spark, [])
    untrained_model = fit_secret_model(generate_labelled_tokens(empty_df))
    assert collect_rows(scan_secrets(empty_df, untrained_model)) == []
    [row] = collect_rows(
        scan_secrets(
            documents(spark, [(1, f"{RANDOM_KEY} {'1' * 20}")]), untrained_model
        )
    )
    assert row["secrets"] == [{"kind": "hex", "start": 29, "end": 49}]

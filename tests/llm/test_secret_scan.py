"""Tests for secret scanning. All keys and passwords are synthetic."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from mealmill.llm import queries, secret_scan
from mealmill.session import create_small_df
from tests.llm.support import (
    assert_no_python_udfs,
    collect_by_id,
    make_corpus,
    make_documents,
)

FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "secret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "😀",
        "\n",
    ],
    *["AKIA", "ABCDEF123456", "0123456789abcdef", "abc", "x.y/z+1", "toKen"],
]
IDENTIFIERS = [
    "AbstractSingletonProxyFactoryBean",
    "calculate_monthly_interest_rate",
    "MAXIMUM_NUMBER_OF_RETRIES",
    "usr/share/applications/defaults",
    "internationalization-and-localization",
    "getElementsByTagNameRecursively",
    "12345678901234567890123456",
]


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = ("assign", f"(?ai){assignment_pattern}", 2, 8), (
        "access",
        "AKIA[A-Z0-9]+",
        0,
        16,
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in (*rules, ("hex", "[0-9a-f]+", 0, 32))
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, snapshot):
    docs_df = queries.read(spark, snapshot, "documents")
    return secret_scan.train_model(secret_scan.bootstrap_samples(docs_df, 100, 1000))


def test_pattern_spans_match_reference_scan(spark, model):
    rng = random.Random(1)
    sizes = [*[40] * 300, 60_000]
    texts = ["".join(rng.choices(FRAGMENTS, k=size)) for size in sizes]
    texts += [
        "token=token: abcdefghij",
        "token=1234567",
        "token=12345678",
        "f" * 31,
        "f" * 32,
    ]
    actual = collect_by_id(
        secret_scan.with_secrets(make_corpus(spark, texts), model), "secrets"
    )
    for doc_id, text in enumerate(texts):
        assert [
            span for span in actual[doc_id] if span.kind != "random"
        ] == reference_spans(text)


def test_detects_unseen_random_tokens_but_not_identifiers(spark, model):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(200)
    ]
    texts = [f"é {token}." for token in IDENTIFIERS + keys]
    actual = collect_by_id(
        secret_scan.with_secrets(make_corpus(spark, texts), model), "secrets"
    )
    assert not any(actual[doc_id] for doc_id in range(len(IDENTIFIERS)))
    assert sum(spans == [("random", 2, 34)] for spans in actual.values()) >= 196


def test_model_learns_from_supplied_labels(spark):
    samples = [
        *[("xy" * 20, True), ("xxyy" * 10, False)] * 20,
        (None, True),
        ("xy", None),
    ]
    model = secret_scan.train_model(
        create_small_df(spark, samples, "token string, is_secret boolean")
    )
    result_df = secret_scan.with_secrets(
        make_corpus(spark, ["yx" * 15, "x" * 30]), model
    )
    assert collect_by_id(result_df, "secrets") == {0: [("random", 0, 30)], 1: []}


def test_edge_case_rows_have_no_secrets(spark):
    model = secret_scan.train_model(
        secret_scan.bootstrap_samples(make_corpus(spark, []))
    )
    docs_df = make_documents(spark, [(1, None), (None, ""), (2, "plain"), (2, "plain")])
    result_df = secret_scan.with_secrets(docs_df.withColumn("secrets", F.lit(0)), model)
    assert result_df.collect() == [(*row, []) for row in docs_df.collect()]
    assert_no_python_udfs(result_df)
    assert secret_scan.with_secrets(make_corpus(spark, []), model).collect() == []

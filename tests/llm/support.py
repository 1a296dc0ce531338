"""Helpers for building and checking small test corpora."""

import random
import re

from pyspark.sql import functions as F

from mealmill.session import create_small_df

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "document",
    "hash",
    "spans",
    "position",
    "digest",
    "_0",
    "with.dot",
)


def make_corpus(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents(spark, enumerate(texts))


def make_documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows and add ``CONFLICTING_COLUMNS``."""
    extra_cols = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return (
        create_small_df(spark, rows, "doc_id long, text string")
        .select("*", *extra_cols)
        .coalesce(3)
    )


def collect_by_id(df, *columns):
    """Map each ``doc_id`` to its column value or tuple of values, asserting that IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def random_words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|InPandas|InArrow", plan)

"""Test the shared tokenization and column helpers against pure Python references."""

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mealmill.llm import tasks
from mealmill.llm.arrays import merge_spans, regex_matches, running_totals
from mealmill.llm.bit_filter import BitFilter
from mealmill.llm.documents import bounded_sample
from mealmill.llm.words import ALPHANUMERIC_WORDS, NON_SPACE_WORDS, TokenizedTexts
from tests.llm.support import alphanumeric_words, lower_ascii
from tests.support import evaluate, collect_values

TEXTS = st.lists(
    st.none() | st.text("aAbZ09 \t\n\x0b\x00\x1f_-.éÉ 😀", max_size=30), max_size=6
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokenization_matches_reference_for_each_rule(texts):
    reference_tokenizers = {
        ALPHANUMERIC_WORDS: alphanumeric_words,
        NON_SPACE_WORDS: lambda text: re.findall(
            r"[^\x20\x09-\x0D]+", lower_ascii(text)
        ),
    }
    for rule, tokenize in reference_tokenizers.items():
        words = TokenizedTexts(
            pa.array(["skipped", *texts], pa.string()).slice(1), rule
        )
        assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
        actual = words.at(np.arange(len(words.codes))).to_pylist()
        assert actual == [word.encode() for text in texts for word in tokenize(text)]


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_hashes_and_codes_uniquely_identify_ngrams(texts, size):
    words = TokenizedTexts(pa.array(texts, pa.string()), ALPHANUMERIC_WORDS)
    token_lists = map(alphanumeric_words, texts)
    ngrams = [
        tuple(tokens[i : i + size])
        for tokens in token_lists
        for i in range(len(tokens))
    ]
    for ngram_ids in words.gram_hashes(size).tolist(), words.gram_codes(size).tolist():
        assert (
            len(set(zip(ngrams, ngram_ids))) == len(set(ngrams)) == len(set(ngram_ids))
        )


def test_batch_slices_are_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 10)
    texts = ["abcd", None, "efghij", "x" * 50, "", "k", "l"]
    slices = list(tasks.slice_batches([pa.record_batch({"text": texts})], "text"))
    assert [batch["text"].to_pylist() for batch in slices] == [
        texts[:3],
        texts[3:4],
        texts[4:],
    ]


def test_running_totals(spark):
    arrays = [list(range(3, 3 + size)) for size in (1, 2, 3, 4, 7, 8, 9, 100)]
    assert evaluate(spark, running_totals, arrays, "array<int>") == [
        [*accumulate(x)] for x in arrays
    ]


def test_regex_match_offsets_are_in_code_points(spark):
    texts = ["12 😀 é3", "", "x45", "7"]
    actual = evaluate(spark, lambda text: regex_matches(text, "[0-9]+"), [*texts, None])
    expected = [
        [(*m.span(), m[0]) for m in re.finditer("[0-9]+", text)] for text in texts
    ]
    assert actual == [*expected, []]


def test_merges_overlapping_and_adjacent_spans(spark):
    spans = [
        {"start": start, "end": end} for start, end in [(9, 10), (0, 3), (1, 2), (3, 5)]
    ]
    merged = evaluate(
        spark, merge_spans, [spans, []], "array<struct<start: long, end: long>>"
    )
    assert merged == [[(0, 5), (9, 10)], []]


def test_bit_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(3000).select("id", F.xxhash64("id").alias("hash"))
    hashes = hashes_df.orderBy("id").toArrow()["hash"].to_numpy()
    hits = BitFilter(hashes_df.filter("id < 1000"), "hash").may_hold(hashes)
    assert hits[:1000].all() and hits[1000:].sum() < 20


def test_bounded_sample_has_requested_size_and_ignores_partitioning(spark):
    single_partition_df, multi_partition_df = (
        bounded_sample(spark.range(0, 500, 1, n), "id", 40) for n in (1, 7)
    )
    assert len(collect_values(single_partition_df, "id")) == 40 and collect_values(
        single_partition_df, "id"
    ) == collect_values(multi_partition_df, "id")

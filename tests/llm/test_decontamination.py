"""Test winnowing-based decontamination against a brute-force sliding window search."""

import random

import pyarrow as pa
import pytest

from mealmill.llm.decontamination import drop_contaminated, find_contamination, winnow
from mealmill.llm.words import ALPHANUMERIC_WORDS, TokenizedTexts
from mealmill.session import create_small_df
from tests.llm.support import (
    alphanumeric_words,
    collect_by_id,
    make_corpus,
    make_documents,
    random_words,
)
from tests.support import collect_rows


def make_benchmark(spark, rows):
    return create_small_df(spark, rows, "item_id long, text string")


def brute_force_contamination(text, items, window):
    words = alphanumeric_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in enumerate(map(alphanumeric_words, items)):
        size = min(window, len(item))
        windows = {
            tuple(item[i : i + size]) for i in range(len(item) - size + 1) if size
        }
        for i in range(len(words)):
            if tuple(words[i : i + size]) in windows:
                hit_positions.update(range(i, i + size))
                item_ids.add(item_id)
    return len(words), len(hit_positions), sorted(item_ids)


@pytest.mark.parametrize("vocabulary, window", [(2, 10), (40, 10), (3, 13)])
def test_contamination_matches_brute_force(spark, vocabulary, window):
    rng = random.Random(vocabulary)
    items = [
        random_words(rng, size, vocabulary) for size in [7, 8, 9, 10, 11, 25, 25, 60]
    ]
    items += [["rare"], ["two", "words"], ["same"] * 14, []]
    texts = []
    for _ in range(150):
        item = rng.choice(items)
        excerpt = item[rng.choice([0, 0, 1, 5]) :][: rng.randint(8, 30)]
        padding = [
            random_words(rng, rng.choice([0, 1, 30]), vocabulary) for _ in range(2)
        ]
        texts.append(", ".join(padding[0] + excerpt + padding[1]).upper())
    texts.append(" ".join(random_words(rng, 20_000, 500) + items[7]))
    items = [" ".join(item) for item in items]
    result_df = find_contamination(
        make_corpus(spark, texts), make_benchmark(spark, enumerate(items)), window
    )
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids") == {
        doc_id: brute_force_contamination(text, items, window)
        for doc_id, text in enumerate(texts)
    }


def test_winnowing_subsamples_ngrams_and_covers_every_window():
    words = TokenizedTexts(
        pa.array([" ".join(random_words(random.Random(1), 5000))]), ALPHANUMERIC_WORDS
    )
    positions, _ = winnow(words, 10)
    assert len(positions) < 2200 and max(positions[1:] - positions[:-1]) <= 4


def test_handles_null_empty_and_duplicate_rows(spark, as_if_huge):
    benchmark_df = make_benchmark(
        spark, [(1, "a b"), (1, "a b"), (None, "c d"), (2, None), (3, "?")]
    )
    df = make_documents(
        spark, [(1, None), (2, ""), (None, "x a b"), *[(3, "c d a b")] * 2, (3, "ok")]
    )
    assert collect_rows(find_contamination(df, benchmark_df)) == [
        (None, 3, 2, [(1, 3)], [1]),
        (1, 0, 0, [], []),
        (2, 0, 0, [], []),
        (3, 1, 0, [], []),
        (3, 4, 4, [(0, 4)], [1]),
    ]
    clean_df = drop_contaminated(df, benchmark_df)
    assert clean_df.columns == df.columns
    assert collect_rows(clean_df, "doc_id", "text") == [(1, None), (2, ""), (3, "ok")]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            make_corpus(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_corpus(spark, ["a b"]), make_benchmark(spark, [])
    )
    assert result_df.collect() == [(0, 2, 0, [], [])]

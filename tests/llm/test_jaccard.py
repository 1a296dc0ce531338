"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from mealmill.llm import jaccard
from mealmill.llm.segments import SimilarityScheme
from mealmill.llm.verification import spanning_links
from tests.llm.support import collect_by_id, make_corpus, make_documents, random_words
from tests.support import collect_rows


def shingles(text, size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, min(len(words), 1)))
    return frozenset(tuple(words[i : i + size]) for i in starts)


def brute_force_clusters(texts, shingle_size, threshold_pct):
    sets = [shingles(text, shingle_size) for text in texts]
    edges = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    labels = list(range(len(sets)))
    for a, b, _ in edges:
        min_label, max_label = sorted([labels[a], labels[b]])
        labels = [min_label if label == max_label else label for label in labels]
    return sets, edges, labels


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        i = rng.randrange(len(words) + 1)
        words[i : i + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1), 30)
    return words


def generate_near_duplicates(seed):
    """Generate near-threshold clusters, a transitive chain, and texts that share a passage."""
    rng = random.Random(seed)
    texts = []
    for size in [1, 2, 4, 7, 12, 20, 29, 45, 64, 97, 150, 400]:
        base = random_words(rng, size)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + size // 25))
            for _ in range(10)
        ]
    base, chain, passage = (
        random_words(rng, 120),
        random_words(rng, 300),
        random_words(rng, 30),
    )
    texts += [apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(120)]
    texts += [chain[i : i + 80] for i in range(0, 200, 3)]
    texts += [passage + random_words(rng, rng.randint(0, 8), 3) for _ in range(50)]
    rng.shuffle(texts)
    return [rng.choice([" ", "\t\n"]).join(words) for words in texts]


@pytest.mark.parametrize(
    "size, percent, block_sets, loses_executors",
    [(3, 90, 1024, True), (3, 90, 16, False), (5, 80, 16, False)],
)
def test_groups_match_brute_force(
    spark, request, monkeypatch, size, percent, block_sets, loses_executors
):
    if loses_executors:
        request.getfixturevalue("losing_shuffle_output")
    monkeypatch.setattr(jaccard, "BLOCK_SETS", block_sets)
    monkeypatch.setattr(jaccard, "LOT_SETS", block_sets // 4)
    texts = generate_near_duplicates(seed=size + block_sets)
    sets, _, labels = brute_force_clusters(texts, size, percent)
    groups_df = jaccard.near_duplicate_groups(
        make_corpus(spark, texts), size, percent / 100
    )
    assert collect_by_id(groups_df, "n_shingles", "class_id", "component_id") == {
        doc_id: (
            len(shingle_set),
            sets.index(shingle_set) if shingle_set else doc_id,
            labels[doc_id],
        )
        for doc_id, shingle_set in enumerate(sets)
    }


def test_finds_all_similar_pairs_of_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 32)
    texts = generate_near_duplicates(seed=1)
    sets, edges, _ = brute_force_clusters(texts, 5, 80)
    expected = {
        (*sorted([sets.index(sets[a]), sets.index(sets[b])]), s) for a, b, s in edges
    }
    actual = collect_rows(jaccard.similar_pairs(make_corpus(spark, texts)))
    assert actual == sorted(edge for edge in expected if edge[2] < 1)


@pytest.mark.parametrize(
    "size, percent, start, n_words, ending",
    [(5, 80, 128, 9, []), (5, 80, 30675, 13, ["end"]), (3, 90, 61419, 12, [])],
)
def test_groups_similar_sets_sharing_only_empty_segments(
    spark, size, percent, start, n_words, ending
):
    words = [str(start + i) for i in range(n_words)]
    texts = [" ".join(words), " ".join(words[:-1] + ending)]
    scheme = SimilarityScheme(size, Fraction(percent, 100))
    partitions = map(scheme.partitions, scheme.shingle_sets(pa.array(texts)))
    signatures = [
        np.concatenate([part.filled_signatures() for part in bands])
        for bands in partitions
    ]
    assert not np.isin(*signatures).any()
    groups_df = jaccard.near_duplicate_groups(
        make_corpus(spark, texts), size, percent / 100
    )
    assert collect_by_id(groups_df, "component_id") == {0: 0, 1: 0}


def test_finds_all_similar_pairs_of_short_texts(spark):
    texts, expected = [], []
    # Pairs have disjoint vocabularies, so matches can only occur within a pair.
    for pair_id in range(4200):
        words = [f"p{pair_id}w{i}" for i in range(8 + pair_id % 7)]
        pair = [
            " ".join(words),
            " ".join(words[:-1] + [f"p{pair_id}end"] * (pair_id % 2)),
        ]
        _, edges, _ = brute_force_clusters(pair, 5, 80)
        expected += [(len(texts) + a, len(texts) + b, s) for a, b, s in edges]
        texts += pair
    df = make_corpus(spark, texts)
    assert collect_rows(jaccard.similar_pairs(df)) == expected
    deduped = collect_by_id(jaccard.drop_near_duplicates(df), "text")
    assert set(deduped) == set(range(len(texts))) - {b for _, b, _ in expected}


@pytest.mark.parametrize("similarity", ["1/2", "4/5", "9/10", "1"])
def test_probe_allocation_has_no_false_negatives(similarity):
    scheme = SimilarityScheme(1, Fraction(similarity))
    rng = np.random.default_rng(1)
    for size in range(1, 300):
        larger = rng.integers(-(2**63), 2**63, size)
        n_dropped = rng.integers(0, int(size * (1 - scheme.similarity)) + 1)
        n_added = min(
            int((size - int(n_dropped)) / scheme.similarity) - size, n_dropped
        )
        smaller = np.append(larger[n_dropped:], rng.integers(0, 2**62, n_added))
        partition = scheme.partitions(larger)[0]
        candidate_counts = rng.choice([1, 1000], len(partition.signatures))
        probes = partition.probe_keys(
            candidate_counts, scheme.most_differences(size, size)
        )
        index_keys = np.concatenate(
            [part.index_keys() for part in scheme.partitions(smaller)]
        )
        assert np.isin(probes, index_keys).any()


def test_probe_allocation_avoids_hot_segments():
    scheme = SimilarityScheme(1, Fraction(9, 10))
    partition = scheme.partitions(np.random.default_rng(2).integers(0, 2**62, 200))[0]
    is_hot = np.arange(len(partition.signatures)) % 3 == 0
    probes = partition.probe_keys(
        np.where(is_hot, 10**6, 1), scheme.most_differences(200, 200)
    )
    assert not np.isin(partition.signatures[is_hot], probes).any()


def test_probes_from_large_cluster_do_not_match_unrelated_sets():
    scheme = SimilarityScheme(1, Fraction(4, 5))
    rng = np.random.default_rng(3)
    partition, *unrelated = (
        scheme.partitions(rng.integers(0, 2**62, 220))[0] for _ in range(50)
    )
    candidate_counts = np.where(partition.sizes > 0, 10**6, 0)
    probes = partition.probe_keys(candidate_counts, scheme.most_differences(220, 220))
    assert not any(np.isin(probes, other.index_keys()).any() for other in unrelated)


def test_near_duplicate_block_yields_only_spanning_tree_edges():
    base = " ".join(random_words(random.Random(3), 100))
    keys = [[7]] * 500
    texts = [f"{base} end{i}" for i in range(500)]
    block = pa.table(
        {"component": range(500), "text": texts, "probes": keys, "entries": keys}
    )
    assert len(spanning_links(SimilarityScheme(5, Fraction(4, 5)), block)) == 499


def test_handles_edge_case_rows_and_exact_threshold(spark, as_if_huge):
    long_text = " ".join(random_words(random.Random(4), 60_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a B"),
        (5, "A\tb"),
        (None, "a b"),
        (None, "solo"),
    ]
    rows += [(6, "1 2 3 4 5 6 7 8 9"), (7, "1 2 3 4 5 6 7 8"), (8, "1 2 3 4 5 6 7")]
    rows += [
        (9, long_text),
        (10, f"{long_text} more"),
        (11, "twice"),
        (11, "twice"),
        (11, "other"),
    ]
    df = make_documents(spark, rows)
    deduped_df = jaccard.drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    dropped = {
        (5, "A\tb"),
        (None, "a b"),
        (7, "1 2 3 4 5 6 7 8"),
        (10, f"{long_text} more"),
    }
    actual = collect_rows(deduped_df, "doc_id", "text")
    assert len(actual) == len(set(actual)) and set(actual) == set(rows) - dropped


def test_empty_corpus_returns_no_groups(spark):
    assert jaccard.near_duplicate_groups(make_corpus(spark, [])).collect() == []

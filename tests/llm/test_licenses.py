"""Test license detection against a brute-force phrase search and on edited notices."""

import random

from mealmill.llm.license_templates import BASE_PHRASES, NOTICES
from mealmill.llm.licenses import scan_licenses
from mealmill.session import create_small_df
from tests.llm.support import (
    alphanumeric_words,
    collect_by_id,
    make_corpus,
    make_documents,
    random_words,
)
from tests.support import collect_rows


def test_finds_every_exact_phrase_occurrence(spark):
    rng = random.Random(1)
    fragments = [
        "CC",
        "by",
        "nc",
        "CC BY-NC",
        "under the",
        "MIT license",
        "Apache License",
    ]
    fragments += ["version", "2", "20", "é", "the"]
    texts = [" ,".join(rng.choices(fragments, k=size)) for size in [*range(60), 30_000]]
    actual = collect_by_id(
        scan_licenses(make_corpus(spark, texts)), "n_words", "licenses"
    )
    phrases = {name: alphanumeric_words(name) for name in BASE_PHRASES.values()}
    for doc_id, words in enumerate(map(alphanumeric_words, texts)):
        expected = [
            (i, i + len(phrase), name)
            for i in range(len(words))
            for name, phrase in phrases.items()
            if words[i : i + len(phrase)] == phrase
        ]
        n_words, matches = actual[doc_id]
        assert n_words == len(words)
        assert [
            (m.start, m.end, m.name) for m in matches if m.name in phrases
        ] == expected


def test_matches_edited_but_not_truncated_or_reordered_notices(spark):
    mit = alphanumeric_words(NOTICES["mit"])
    filler = random_words(random.Random(2), 50)
    edited = [*mit[:15], "two", "more", *mit[15:40], *mit[43:60], "changed", *mit[61:]]
    reordered = mit[50:] + mit[25:50] + mit[:25]
    texts = [filler + edited + filler, mit + mit, mit[:30] + filler, reordered, filler]
    actual = collect_by_id(
        scan_licenses(make_corpus(spark, map(" ".join, texts))), "licenses"
    )
    assert actual[0] == [
        (50, 50 + len(edited), "mit", "mit notice", (len(mit) - 4) / len(mit))
    ]
    assert [(match.start, match.score) for match in actual[1]] == [
        (0, 1.0),
        (len(mit), 1.0),
    ]
    assert actual[2] == actual[3] == actual[4] == []


def test_selects_best_match_among_similar_notices(spark):
    actual = collect_by_id(
        scan_licenses(make_corpus(spark, NOTICES.values())), "licenses"
    )
    for doc_id, label in enumerate(NOTICES):
        assert {(match.label, match.score) for match in actual[doc_id]} == {
            (label, 1.0)
        }


def test_handles_edge_case_rows_and_custom_templates(spark, as_if_huge):
    templates_df = create_small_df(
        spark,
        [
            *[("own", "own", "a a a", True)] * 2,
            ("short", "s", "a a", True),
            (None,) * 4,
        ],
        "name string, label string, text string, exact boolean",
    )
    rows = [(1, None), (2, ""), (3, "a a"), (None, "A a-a"), *[(4, "a a a a")] * 2]
    first_match = (0, 3, "own", "own", 1.0)
    second_match = (1, 4, "own", "own", 1.0)
    assert collect_rows(scan_licenses(make_documents(spark, rows), templates_df)) == [
        (None, 3, [first_match]),
        (1, 0, []),
        (2, 0, []),
        (3, 2, []),
        (4, 4, [first_match, second_match]),
    ]
    assert scan_licenses(make_corpus(spark, [])).collect() == []

"""Test line deduplication against a sequential in-memory reference implementation."""

import random

from mealmill.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    assert_no_python_udfs,
    collect_by_id,
    make_corpus,
    make_documents,
)
from tests.support import collect_rows


def reference_line_dedup(texts):
    seen, cleaned = set(), []
    for lines in (text.split("\n") for text in texts):
        drop_indices = set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i : i + 3])
            if window in seen and "".join(window).strip():
                drop_indices.update(range(i, i + 3))
            seen.add(window)
        cleaned.append(
            "\n".join(line for i, line in enumerate(lines) if i not in drop_indices)
        )
    return cleaned


def test_removes_duplicate_windows_within_and_across_documents(spark):
    rng = random.Random(1)
    lines = ["", " ", "a", "ab", "b", "é", "c\r", *map(str, range(6))]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(15))) for _ in range(300)]
    texts += ["hot\nhot\npassage\n" + str(i) for i in range(150)]
    texts.append("\n".join(str(rng.randrange(40)) for _ in range(50_000)))
    actual = collect_by_id(remove_repeated_lines(make_corpus(spark, texts)), "text")
    assert actual == dict(enumerate(reference_line_dedup(texts)))


def test_handles_edge_case_rows_and_merges_spans(spark, as_if_huge):
    passage = "a\nb\nc\nd"
    with_repeats = "x\na\nb\nc\nd\ny\na\nb\nc"
    rows = [
        (1, None),
        (2, ""),
        (3, "a\nb"),
        (None, passage),
        (None, passage),
        (4, with_repeats),
        (5, passage),
    ]
    df = make_documents(spark, [*rows, (6, "\n\n\n\n")])
    result_df = remove_repeated_lines(df.withColumn("removed_lines", df.text))
    assert result_df.columns == [*df.columns, "removed_lines"]
    assert collect_rows(result_df, "doc_id", "text", "removed_lines") == [
        *[(None, passage, [])] * 2,
        (1, None, []),
        (2, "", []),
        (3, "a\nb", []),
        (4, "x\ny", [(1, 5), (6, 9)]),
        (5, "", [(0, 4)]),
        (6, "\n\n\n\n", []),
    ]
    assert_no_python_udfs(result_df)


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_lines(make_corpus(spark, [])).collect() == []

"""Test the pipeline on a corpus seeded with cases for every stage. The toxic term is made up."""

import random

import pytest

import corpus_pipeline
from mealmill.session import create_small_df
from mealmill.sources.scratch import materialise
from tests.llm.support import collect_by_id, make_corpus, make_documents, random_words
from tests.support import collect_values


def random_line(rng, n_words=60):
    return " ".join(random_words(rng, n_words))


def write_tables(spark, data_dir, docs_df, labels, items):
    docs_df.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    items = create_small_df(spark, items, "item_id long, text string")
    items.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture
def planted(spark, tmp_path):
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(260)]
    rows = [
        (doc_id, random_line(rng) + " grubsnarl" * 3 * toxic)
        for doc_id, toxic in labels
    ]
    passage = "\n".join(random_line(rng) for _ in range(3))
    long_text = random_line(rng, 200)
    item = random_line(rng)
    rows += [(300, passage), (301, f"{passage}\nown line"), (302, passage)]
    rows += [
        (310, long_text),
        (311, f"{long_text} again"),
        (320, f"{random_line(rng)} {item}"),
    ]
    rows += [(330, None), (331, ""), (332, "twice"), (332, "twice"), (None, "no id")]
    return write_tables(
        spark, tmp_path, make_documents(spark, rows), labels, [(1, item)]
    )


def test_each_stage_removes_only_expected_documents(spark, planted):
    docs_df = original_df = spark.read.parquet(f"{planted}/documents.parquet")
    *filters, (_, tokenise) = corpus_pipeline.PIPELINE_STAGES
    for (_, stage), removed_ids in zip(
        filters, [range(200, 260), [302], [311], [320]], strict=True
    ):
        ids_before = set(collect_values(docs_df, "doc_id"))
        docs_df = materialise(stage(spark, docs_df, planted))
        assert docs_df.dtypes == original_df.dtypes
        assert ids_before - set(collect_values(docs_df, "doc_id")) == set(removed_ids)
    assert collect_by_id(docs_df, "text", "n_chars")[301] == ("own line", 8)

    token_stats = collect_by_id(
        tokenise(spark, docs_df, planted), "n_tokens", "is_lossless"
    )
    assert len(token_stats) == 207 and all(
        is_lossless for _, is_lossless in token_stats.values()
    )
    assert [token_stats[doc_id][0] for doc_id in (301, 330, 331, None)] == [2, 0, 0, 2]


def test_empty_input_returns_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, make_corpus(spark, []), [], [])
    )
    assert result_df.columns == ["doc_id", "n_tokens", "token_ids", "is_lossless"]
    assert result_df.collect() == []

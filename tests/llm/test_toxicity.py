"""Tests for toxicity classification on held-out texts. The insults are synthetic."""

import random

import pytest

from mealmill.llm import queries
from mealmill.llm.toxicity import train_model, with_toxicity
from mealmill.session import create_small_df
from tests.llm.support import collect_by_id, make_corpus, make_documents, random_words

INSULTS = [f"{stem}snarl" for stem in ("grub", "blig", "frop", "zank", "morg", "plob")]


def generate_text(rng, is_toxic):
    words = random_words(rng, rng.randint(40, 300))
    for _ in range(is_toxic * (2 + len(words) // 50)):
        words[rng.randrange(len(words))] = rng.choice(INSULTS)
    return " ".join(words)


def make_labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = [int(i % 5 == 0) for i in range(600)]
    texts = [*(generate_text(rng, label) for label in labels), None, "", "unlabelled"]
    labels_df = make_labels(
        spark, [*enumerate([*labels, 0, 0, None]), (None, 1), (0, 1)]
    )
    return train_model(make_corpus(spark, texts), labels_df)


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(2)
    texts = [generate_text(rng, doc_id % 2) for doc_id in range(200)]
    scores = collect_by_id(with_toxicity(make_corpus(spark, texts), model), "toxicity")
    assert sum((score >= 0.5) == doc_id % 2 for doc_id, score in scores.items()) >= 196


def test_detects_toxicity_at_end_of_long_text(spark, model):
    rng = random.Random(3)
    long_text = " ".join(random_words(rng, 100_000))
    toxic_suffix = " ".join(rng.choices(INSULTS, k=2000)).upper()
    scores = collect_by_id(
        with_toxicity(
            make_corpus(spark, [long_text, f"{long_text} {toxic_suffix}"]), model
        ),
        "toxicity",
    )
    assert scores[0] < 0.5 <= scores[1]


def test_scores_edge_case_rows_and_preserves_other_columns(spark, model):
    docs_df = make_documents(
        spark, [(1, None), (2, ""), (None, "?!"), (4, "w1 w2"), (4, "w1 w2")]
    )
    scored_df = with_toxicity(docs_df.withColumn("TOXICITY", docs_df.text), model)
    assert scored_df.columns == [*docs_df.columns, "toxicity"]
    scores = [row.toxicity for row in scored_df.collect()]
    assert len(scores) == 5 and len(set(scores)) == 1 and 0 < scores[0] < 0.5
    assert with_toxicity(make_corpus(spark, []), model).count() == 0


def test_predicts_non_toxic_without_training_data(spark):
    model = train_model(make_corpus(spark, []), make_labels(spark, []))
    assert (
        collect_by_id(
            with_toxicity(make_corpus(spark, [INSULTS[0]]), model), "toxicity"
        )[0]
        < 0.5
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_snapshot):
    scores_df = queries.toxicity_scores(spark, large_snapshot).filter("held_out")
    labelled_df = scores_df.join(
        queries.read(spark, large_snapshot, "labels"), "doc_id"
    )
    positive_rates = dict(labelled_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01

"""Test sequence packing against a linear-scan best-fit reference and via Parquet round trips."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mealmill.llm import packing
from tests.llm.support import make_corpus, make_documents, random_words
from tests.support import collect_rows

EOS_TOKEN_ID = 50256


@given(
    st.integers(1, 70).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
@settings(deadline=None, database=None)
def test_best_fit_decreasing_matches_linear_scan(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        if candidates := [load for load in loads if load + size <= capacity]:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + size)
    bins = packing.best_fit_decreasing(sizes, capacity)
    assert sorted(np.bincount(bins, sizes)) == sorted(loads)


@pytest.mark.parametrize("length", [64, 70_000])
def test_packed_documents_round_trip_through_parquet(
    spark, vocabulary, tmp_path, length
):
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, rng.randrange(40))) for _ in range(600)]
    texts += [
        None,
        "",
        " a" * 63,
        " a" * 64,
        " a" * 127,
        " ".join(random_words(rng, 50_000)),
    ]
    packed_df = packing.pack_documents(make_corpus(spark, texts), vocabulary, length)
    stored_df = packing.write_packed(packed_df, str(tmp_path / "packed"))

    chunks = defaultdict(list)
    for doc_id, offset, ids in collect_rows(packing.unpack(stored_df)):
        assert offset == length * len(chunks[doc_id])
        chunks[doc_id].append(ids)
    expected = vocabulary.encode(pa.array(texts)).to_pylist()
    assert {
        doc_id: np.concatenate(parts).tolist() for doc_id, parts in chunks.items()
    } == {doc_id: [*ids, EOS_TOKEN_ID] for doc_id, ids in enumerate(expected)}

    [batch] = pq.read_table(tmp_path / "packed").combine_chunks().to_batches()
    ids, positions = packing.as_matrix(batch), packing.as_matrix(batch, "position_ids")
    assert ids.shape == positions.shape == (len(batch), length)
    assert len(set(collect_rows(stored_df, "shard", "sequence"))) == len(batch)
    assert len(batch) <= 1.01 * sum(batch["n_tokens"].to_pylist()) / length + 4
    for row, bounds in enumerate(batch["cu_seqlens"].to_pylist()):
        expected_positions = [
            i for start, end in pairwise(bounds) for i in range(end - start)
        ]
        assert positions[row].tolist() == expected_positions + [0] * (
            length - bounds[-1]
        )
        assert set(ids[row, bounds[-1] :]) <= {EOS_TOKEN_ID}


def test_single_task_packs_multiple_pools(spark, vocabulary):
    df = make_corpus(spark, [" long" * 100_000] * 10).coalesce(1)
    packed_df = packing.pack_documents(df, vocabulary, 4096, pool_tokens=1)
    rows = packed_df.select("sequence", "n_tokens").collect()
    assert [row.sequence for row in rows] == list(range(len(rows)))
    assert sum(row.n_tokens for row in rows) == 10 * 100_001


def test_packs_duplicate_rows_and_null_ids(spark, vocabulary):
    df = make_documents(spark, [(1, "a"), (1, "a"), (None, "b")])
    segments = packing.unpack(packing.pack_documents(df, vocabulary, 8)).collect()
    assert Counter(segment.doc_id for segment in segments) == {1: 2, None: 1}


def test_empty_corpus_writes_no_sequences(spark, vocabulary, tmp_path):
    packed_df = packing.pack_documents(make_corpus(spark, []), vocabulary)
    assert packing.write_packed(packed_df, str(tmp_path / "packed")).collect() == []

"""Test the BPE encoder against the tokenizers library and a naive pairwise merge."""

import os
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mealmill.llm import backtracking
from mealmill.llm.backtracking import BacktrackingEncoder
from mealmill.llm.bpe import Vocabulary, with_decoded_text, with_token_ids
from mealmill.llm.ragged import as_lists, from_binary
from mealmill.session import create_small_df
from tests.llm.support import collect_by_id, make_corpus, make_documents

FRAGMENTS = [
    *"'strevmld aZ1!.<\n\t\r\x00\x1c\x85  　é²٣中😀́՘",
    *["  ", "'s", "'re", "'ll", "the", "ing", "<|endoftext|>", "<|endof", "text|>"],
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))


def encode_with(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_bpe_merge(merges, piece):
    tokens = list(piece)
    merged_ids = {pair: 256 + rank for rank, pair in enumerate(merges)}
    while candidates := [
        (merged_ids[pair], i)
        for i, pair in enumerate(pairwise(tokens))
        if pair in merged_ids
    ]:
        token, i = min(candidates)
        tokens[i : i + 2] = [token]
    return tokens


@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
@settings(deadline=None, database=None, max_examples=300)
def test_encoding_matches_reference_for_arbitrary_text(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == encode_with(library, texts)
    assert vocabulary.decode(ids).to_pylist() == [
        (text or "").encode() for text in texts
    ]


def test_encoding_matches_reference_for_edge_case_fragments(vocabulary, library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == encode_with(library, texts)


@pytest.mark.parametrize("stretch_bytes", [1, 7, backtracking.STRETCH_BYTES])
@pytest.mark.parametrize("seed", range(8))
def test_backtracking_matches_naive_bpe_for_random_merges(
    seed, stretch_bytes, monkeypatch
):
    monkeypatch.setattr(backtracking, "STRETCH_BYTES", stretch_bytes)
    rng = random.Random(seed)
    token_bytes, merges = {97: b"a", 98: b"b"}, []
    while len(merges) < 25:
        left, right = rng.choices(list(token_bytes), k=2)
        merged = token_bytes[left] + token_bytes[right]
        if len(merged) < 8 and merged not in token_bytes.values():
            token_bytes[256 + len(merges)] = merged
            merges.append((left, right))
    pieces = [bytes(rng.choices(b"aab", k=rng.randrange(40))) for _ in range(500)]
    actual = as_lists(
        *BacktrackingEncoder(merges).encode(*from_binary(pa.array(pieces)))
    )
    assert actual.to_pylist() == [
        reference_bpe_merge(merges, piece) for piece in pieces
    ]


def test_encodes_very_long_texts_and_pieces(vocabulary, library):
    letters = "".join(np.random.default_rng(2).choice(list("acgt"), 20_000))
    texts = [
        letters,
        "a" * 20_001,
        " " * 9_000 + "x",
        "-" * 30_001,
        "so it's 2024. " * 80_000,
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == encode_with(library, texts)


def test_token_boundary_shift_propagates_through_long_runs(vocabulary, library):
    texts = [
        " " + "a" * 5_000,
        "x" + "ha" * 3_000,
        " " + "=" * 40_001,
        "1" + "0" * 9_999,
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == encode_with(library, texts)


def test_step_count_is_bounded_for_text_without_separators(
    vocabulary, library, monkeypatch
):
    steps = []
    original_compatible = backtracking.TokenPairCache.compatible

    def compatible_spy(cache, left, right):
        steps.append(len(left))
        return original_compatible(cache, left, right)

    monkeypatch.setattr(backtracking.TokenPairCache, "compatible", compatible_spy)
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(alphabet, k=200_000))
        for alphabet in ("acgt", "0123456789", "中文字")
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == encode_with(library, texts)
    assert len(steps) < 5_000


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    df = make_documents(
        spark, [(1, None), (None, ""), (2, "é <|endoftext|>"), (2, "é <|endoftext|>")]
    )
    encoded_df = with_token_ids(df.withColumn("token_ids", F.lit("clash")), vocabulary)
    result_df = with_decoded_text(encoded_df, vocabulary)
    assert result_df.columns == [*df.columns, "token_ids", "decoded"]
    assert result_df.collect() == [
        (*row, *encode_with(library, [row.text]), row.text or "")
        for row in df.collect()
    ]
    assert with_token_ids(make_corpus(spark, []), vocabulary).collect() == []


def test_decoding_matches_reference_for_arbitrary_ids(spark, vocabulary, library):
    rng = random.Random(3)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(9)] for _ in range(200)
    ]
    edge_cases = [None, [None, -1, 64]]
    df = create_small_df(
        spark, enumerate(id_lists + edge_cases), "doc_id int, token_ids array<int>"
    )
    decoded_df = with_decoded_text(df, vocabulary)
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert collect_by_id(decoded_df, "decoded") == dict(enumerate([*expected, "", "a"]))


def test_invalid_utf8_becomes_replacement_characters(spark, vocabulary, library):
    # Deliberately corrupted: a lone continuation byte between two letters.
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("618062")).cast("string").alias("text")
    )
    ids = with_token_ids(invalid_df, vocabulary).select("token_ids").first()[0]
    assert [ids] == encode_with(library, ["a�b"])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(tokenizer_path("word_bpe_49k.json"))

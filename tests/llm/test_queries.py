"""Test queries on a full snapshot against reference SQL or the tokenizers library."""

import hashlib
import os

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from mealmill.llm import queries, queries_sql
from mealmill.sources.snapshot import table_path
from tests.llm.support import collect_by_id
from tests.llm.test_secret_scan import reference_spans
from tests.support import collect_rows

REFERENCE_SQL = {
    queries.license_findings: queries_sql.LICENSE_PHRASES,
    queries.nearest_embeddings: queries_sql.TOP_INNER_PRODUCTS,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.near_duplicates: queries_sql.SHINGLE_COMPONENTS,
    queries.deduplicated_lines: queries_sql.DEDUPLICATED_LINES,
}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(snapshot):
    table = pq.read_table(table_path(snapshot, "documents")).to_pydict()
    return {doc_id: text or "" for doc_id, text in zip(table["doc_id"], table["text"])}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, snapshot, query):
    with duckdb.connect() as connection:
        for name in "documents", "benchmark", "embeddings":
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(snapshot, name)}'"
            )
        expected = connection.sql(REFERENCE_SQL[query])
        assert collect_rows(query(spark, snapshot), *expected.columns) == sorted(
            expected.fetchall()
        )


def test_token_digests_and_packed_totals_match_reference_tokenizer(
    spark, snapshot, texts
):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    ids_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    assert collect_rows(queries.token_round_trip(spark, snapshot)) == [
        (
            doc_id,
            len(token_ids),
            digest(",".join(map(str, token_ids))),
            digest(texts[doc_id]),
        )
        for doc_id, token_ids in sorted(ids_by_doc.items())
    ]
    total_tokens = (
        queries.packed_sequences(spark, snapshot).groupBy().sum("n_tokens").first()[0]
    )
    assert total_tokens == sum(len(token_ids) + 1 for token_ids in ids_by_doc.values())


def test_secret_digests_match_reference_scan(spark, snapshot, texts):
    actual = collect_by_id(
        queries.secret_spans(spark, snapshot), "n_hex", "base_sha256", "n_random"
    )
    for doc_id, text in texts.items():
        spans = reference_spans(text)
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        assert actual[doc_id][:2] == (
            sum(kind == "hex" for kind, *_ in spans),
            digest(serialised),
        )
        assert spans or not actual[doc_id][2]


def test_pseudonymisation_changes_only_reported_spans(spark, snapshot, texts):
    actual = collect_by_id(
        queries.pseudonymised_texts(spark, snapshot), "text", "spans"
    )
    assert any(spans for _, spans in actual.values())
    for doc_id, (text, spans) in actual.items():
        bounds = [map(int, span.split(":")[1:]) for span in spans.split(",") if span]
        char_pairs = enumerate(zip(texts[doc_id], text, strict=True))
        changed_offsets = {i for i, (old, new) in char_pairs if old != new}
        assert changed_offsets <= {
            i for start, end in bounds for i in range(start, end)
        }
        assert bool(changed_offsets) == bool(spans)

"""Queries that run each corpus operator on the full tables of a snapshot directory.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and
``embeddings``. The ``TOKENIZER_DIR`` environment variable points to the vocabulary directory.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmill.llm import (
    bpe,
    decontamination,
    jaccard,
    licenses,
    line_dedup,
    packing,
    pseudonyms,
    secret_scan,
    toxicity,
)
from mealmill.llm.arrays import total_length
from mealmill.llm.license_templates import BASE_PHRASES
from mealmill.llm.vector_search import VectorIndex, quantise
from mealmill.sources.scratch import scratch_path
from mealmill.sources.snapshot import table_path

# Spark redacts config values whose key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.mealmill.pseudonyms.secret"
DRY_RUN_KEY = "a public key for rehearsals, which protects nothing"
TOXICITY_THRESHOLD = 0.5


def read(spark: SparkSession, snapshot: str, table_name: str) -> DataFrame:
    """Read a table from the snapshot."""
    return spark.read.parquet(table_path(snapshot, table_name))


def standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,257-token byte-level BPE vocabulary."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.load(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))


def toxicity_model(spark: SparkSession, snapshot: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the snapshot's labels, excluding the 20% holdout set."""
    train_labels = read(spark, snapshot, "labels").filter(~_is_held_out())
    return toxicity.train_model(read(spark, snapshot, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = toxicity.with_toxicity(
        _read_texts(spark, snapshot), toxicity_model(spark, snapshot), "score"
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def pseudonymised_texts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each pseudonymised text with the count, kinds and offsets of its replacements."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DRY_RUN_KEY)
    pseudonymised = pseudonyms.pseudonymise(_read_texts(spark, snapshot), key)
    return pseudonymised.select(
        "doc_id",
        "text",
        _count(F.col("pseudonyms")).alias("n_pseudonyms"),
        _listed(F.col("pseudonyms")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    id_strings = F.col("token_ids").cast("array<string>")
    return bpe.with_round_trip(
        _read_texts(spark, snapshot), standard_vocabulary()
    ).select(
        "doc_id",
        _count(F.col("token_ids")).alias("n_tokens"),
        F.sha2(F.array_join(id_strings, ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of pattern matches, and all spans."""
    documents = _read_texts(spark, snapshot)
    model = secret_scan.train_model(secret_scan.bootstrap_samples(documents))

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return secret_scan.with_secrets(documents, model).select(
        "doc_id",
        *[
            _count(filter_secrets(kind)).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ],
        F.sha2(_listed(filter_secrets("assign", "access", "hex")), 256).alias(
            "base_sha256"
        ),
        _listed(F.col("secrets")).alias("spans"),
        _count(filter_secrets("random")).alias("n_random"),
    )


def license_findings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's base phrase match positions, license labels and highest score."""
    all_matches = F.col("licenses")
    base_matches = F.col("base")

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return (
        licenses.scan_licenses(_read_texts(spark, snapshot))
        .withColumn(
            "base",
            F.filter(
                all_matches, lambda match: match["name"].isin(*BASE_PHRASES.values())
            ),
        )
        .select(
            "doc_id",
            "n_words",
            _count(base_matches).alias("n_base"),
            F.array_min(base_matches["start"]).alias("first_word"),
            F.array_max(base_matches["start"]).alias("last_word"),
            format_labels(base_matches).alias("base_labels"),
            format_labels(all_matches).alias("labels"),
            F.coalesce(F.array_max(all_matches["score"]), F.lit(0.0)).alias("score"),
        )
    )


def nearest_embeddings(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the top 20 other vectors by quantised inner product for every twentieth embedding."""
    embeddings = read(spark, snapshot, "embeddings")
    vectors = embeddings.select("vec_id", quantise(F.col("embedding")).alias("vector"))
    return VectorIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def benchmark_overlap(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    benchmark = read(spark, snapshot, "benchmark")
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return decontamination.find_contamination(
        _read_texts(spark, snapshot), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(item_ids).alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    groups = jaccard.near_duplicate_groups(
        _read_texts(spark, snapshot), shingle_words=3, similarity=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def deduplicated_lines(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus, keeping the first occurrence."""
    deduplicated = line_dedup.remove_repeated_lines(_read_texts(spark, snapshot))
    n_removed = total_length(F.col("removed_lines")).alias("n_removed_lines")
    return deduplicated.select("doc_id", "text", n_removed)


def packed_sequences(spark: SparkSession, snapshot: str) -> DataFrame:
    """Pack the corpus into 2,048-token training sequences, write them and read them back."""
    sequences = packing.pack_documents(
        _read_texts(spark, snapshot), standard_vocabulary()
    )
    return packing.write_packed(sequences, scratch_path(spark))


def _read_texts(spark: SparkSession, snapshot: str) -> DataFrame:
    return read(spark, snapshot, "documents").select(
        "doc_id", F.col("text").cast("string")
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _count(items: Column) -> Column:
    return F.size(items).cast("long")


def _listed(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")

"""Pipeline that cleans raw documents and tokenises them into a training corpus.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the toxicity labels and the
benchmark. All stages except the last preserve the input columns. Null and empty texts pass through
every stage and produce no tokens; duplicate rows are reduced to one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmill.llm import bpe, decontamination, jaccard, line_dedup, queries, toxicity
from mealmill.llm.documents import unique_column_name
from mealmill.sources.scratch import materialise_in_parent_scope, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold."""
    score_col = unique_column_name(docs, "toxicity")
    scored = toxicity.with_toxicity(
        docs, queries.toxicity_model(spark, sf_dir), score_col
    )
    return scored.filter(F.col(score_col) < queries.TOXICITY_THRESHOLD).drop(score_col)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and drop documents that become blank as a result."""
    removed_col = unique_column_name(docs, "removed_lines")
    is_modified = F.size(removed_col) > 0
    cleaned = line_dedup.remove_repeated_lines(docs, name=removed_col)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", F.when(is_modified, length).otherwise(F.col("n_chars"))
        )
    return cleaned.filter(~is_modified | F.col("text").rlike(r"\S")).drop(removed_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and flag whether the round trip is lossless."""
    texts = docs.select("doc_id", "text")
    return bpe.with_round_trip(texts, queries.standard_vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("is_lossless"),
    )


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising the output of each stage."""
    docs = queries.read(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = PIPELINE_STAGES
    with scratch_scope(spark):
        for _, stage in filter_stages:
            with scratch_scope(spark):
                docs = materialise_in_parent_scope(stage(spark, docs, sf_dir))
        return materialise_in_parent_scope(final_stage(spark, docs, sf_dir))

"""Detect license texts by diagonal voting.

Every word trigram in the corpus is joined on its hash to its occurrences in the templates. All hits
from a copy of a template fall on one diagonal, meaning they have the same difference between
document position and template offset. An inserted or deleted word shifts the rest of the copy to a
neighbouring diagonal. Only hits are shuffled, never the full texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mealmill.llm.documents import keyed_texts
from mealmill.llm.license_templates import standard_templates
from mealmill.llm.ragged import concat_ranges
from mealmill.llm.tasks import map_batches, slice_batches
from mealmill.llm.words import ALPHANUMERIC_WORDS, TokenizedTexts
from mealmill.operators.skew import Lookup
from mealmill.session import as_schema
from mealmill.sources.scratch import materialise

GRAM_WORDS = 3
# Minimum hits per diagonal for a fuzzy template, since one shared trigram may be a coincidence.
MIN_VOTES = 2


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame | None = None,
    min_coverage: float = 0.75,
    max_drift: int = 8,
) -> DataFrame:
    """Return ``n_words`` and the detected ``licenses`` for each document.

    ``licenses`` is a sorted array of ``(start, end, label, name, score)``. Positions are word
    offsets, ignoring case and punctuation, and the score is the fraction of the template's words
    matched in order.

    ``templates`` has the columns ``name``, ``label``, ``text`` and ``exact``. An exact template
    must match in full, and every occurrence is reported. A fuzzy template must reach
    ``min_coverage`` and tolerates up to ``max_drift`` inserted or deleted words at a time. Among
    overlapping fuzzy matches only the highest score is kept, with ties broken by ascending name.
    Texts and templates that are null or have fewer than three words never match.
    """
    if templates is None:
        templates = standard_templates(documents.sparkSession)
    template_key = F.struct(
        "name",
        "label",
        F.col("exact").eqNullSafe(True).alias("exact"),
        F.xxhash64("text"),
    )
    index = _extract_trigrams(
        templates.select(template_key.alias("template"), "text")
    ).toDF("template", "template_words", "offset", "hash", "template_gram")
    joined = Lookup(index.filter("hash IS NOT NULL"), ["hash"]).attach(
        _extract_trigrams(keyed_texts(documents)), "left"
    )
    hit = F.struct(
        "position", "offset", (F.col("gram") == F.col("template_gram")).alias("is_real")
    )
    # Keep each document's first row even without a hit, to preserve its word count.
    diagonals = materialise(
        joined.filter(F.col("template").isNotNull() | (F.col("position") == 0))
        .withColumn("diagonal", F.col("position") - F.col("offset"))
        .groupBy("document", "n_words", "template", "template_words", "diagonal")
        .agg(F.collect_set(hit).alias("hits"))
    )
    spans = _verify_alignments(
        _merge_nearby_diagonals(diagonals, max_drift), min_coverage
    )
    license_match = F.struct("start", "end", "template.label", "template.name", "score")
    licenses = (
        _resolve_overlaps(spans)
        .groupBy("document")
        .agg(F.sort_array(F.collect_list(license_match)).alias("licenses"))
    )
    return (
        diagonals.select("document", "n_words")
        .dropDuplicates(["document"])
        .join(licenses, "document", "left")
        .select(
            "document.doc_id",
            "n_words",
            F.coalesce("licenses", F.array()).alias("licenses"),
        )
    )


def _extract_trigrams(texts: DataFrame) -> DataFrame:
    """Explode ``(key, text)`` into one row per trigram, or one null-hash row if there are none."""

    def explode_trigrams(batches: Iterator[pa.RecordBatch]):
        for batch in slice_batches(batches, "text"):
            words = TokenizedTexts(batch["text"], ALPHANUMERIC_WORDS)
            n_rows = np.maximum(words.counts - GRAM_WORDS + 1, 1)
            row_indices = np.repeat(np.arange(len(batch)), n_rows)
            word_indices = concat_ranges(words.offsets[:-1], n_rows)
            is_gram = words.counts[row_indices] >= GRAM_WORDS
            starts = word_indices[is_gram]
            gram_parts = [words.at(starts + shift) for shift in range(GRAM_WORDS)]
            gram_indices = pa.array(is_gram.cumsum() - 1, mask=~is_gram)
            yield [
                batch[0].take(row_indices),
                words.counts[row_indices],
                word_indices - words.offsets[row_indices],
                pa.array(words.gram_hashes(GRAM_WORDS)[starts]).take(gram_indices),
                pc.binary_join_element_wise(*gram_parts, b" ").take(gram_indices),
            ]

    added_schema = as_schema("n_words long, position long, hash long, gram binary")
    return map_batches(
        texts, explode_trigrams, StructType([texts.schema[0], *added_schema])
    )


def _merge_nearby_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge the hits of nearby diagonals into bands, ignoring diagonals with too few votes."""
    is_exact = F.col("template.exact")
    n_grams = F.col("template_words") - GRAM_WORDS + 1
    required_votes = F.when(is_exact, n_grams).otherwise(
        F.least(n_grams, F.lit(MIN_VOTES))
    )
    diagonal_window = Window.partitionBy("document", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    return (
        diagonals.filter(
            F.col("template").isNotNull() & (F.size("hits") >= required_votes)
        )
        .repartition("document")
        .withColumn("opens", F.when(~is_exact & (gap <= max_drift), 0).otherwise(1))
        .withColumn("band", F.sum("opens").over(diagonal_window))
        .groupBy("document", "template", "template_words", "band")
        .agg(F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"))
    )


def _verify_alignments(bands: DataFrame, min_coverage: float) -> DataFrame:
    """Align each band with its template and keep those that cover enough words.

    A hit counts only if it is not a hash collision and advances in both document and template.
    """

    def make_alignment(
        start: Column, position: Column, offset: Column, covered: Column
    ) -> Column:
        fields = {
            "start": start,
            "position": position,
            "offset": offset,
            "covered": covered,
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in fields.items()]
        )

    def extend_alignment(acc: Column, hit: Column) -> Column:
        position, offset = hit["position"], hit["offset"]
        new_words = F.least(
            position - acc["position"], offset - acc["offset"], F.lit(GRAM_WORDS)
        )
        start = F.coalesce(acc["start"], position)
        extended = make_alignment(start, position, offset, acc["covered"] + new_words)
        return F.when(hit["is_real"] & (new_words > 0), extended).otherwise(acc)

    initial = make_alignment(
        F.lit(None), F.lit(-GRAM_WORDS), F.lit(-GRAM_WORDS), F.lit(0)
    )
    return (
        bands.withColumn("aligned", F.aggregate("hits", initial, extend_alignment))
        .select(
            "document",
            "template",
            "aligned.start",
            (F.col("aligned.position") + GRAM_WORDS).alias("end"),
            (F.col("aligned.covered") / F.col("template_words")).alias("score"),
        )
        .filter(
            F.col("score")
            >= F.when(F.col("template.exact"), 1.0).otherwise(min_coverage)
        )
    )


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    """Keep all exact matches and the best match in each group of overlapping fuzzy matches.

    Related licenses differ by only a word or two, so one passage can match several of them.
    """
    keys = "document", "template.exact"
    span_window = Window.partitionBy(*keys).orderBy("start", "end", "template")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_window = Window.partitionBy(*keys, "passage").orderBy(
        F.desc("score"), "template", "start"
    )
    return (
        spans.withColumn("opens", F.when(F.col("start") < prev_max_end, 0).otherwise(1))
        .withColumn("passage", F.sum("opens").over(span_window))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("template.exact") | (F.col("place") == 1))
    )

"""Score toxicity using compression distance.

One Zstandard dictionary is trained on toxic texts and one on ordinary texts. A text window counts
as toxic if it compresses better with the toxic dictionary by at least a calibrated margin.

Only a few words in a toxic text are toxic, so two design choices reduce noise. First, words and
their stems are encoded as 8-byte hashes, so accidental substring matches save no bytes. Second,
each dictionary holds the frequent terms common to both classes plus the discriminative terms for
its own class. Zstandard's built-in trainer would select by frequency alone and miss the latter.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmill.llm.documents import bounded_sample
from mealmill.llm.tasks import with_computed_columns
from mealmill.llm.words import (
    ALPHANUMERIC_WORDS,
    TokenizedTexts,
    distinct,
    hash_each,
    mix64,
)
from mealmill.sources.scratch import materialise, scratch_scope

WINDOW_WORDS = 32
STEM_BYTES = 6
COMMON_TERMS, TELLING_TERMS = 1_000, 7_000
# Candidate thresholds for bytes saved per window by the toxic dictionary; calibration selects one.
MARGINS = (1, 3, 5, 8, 12)
# G-test cutoff for discriminative terms (p < 0.0001), strict because so many terms are tested.
_MIN_G_STATISTIC = 15.14
_MIN_TOXIC_RATIO = 16
_BYTES_PER_WORD = 16
# Zero padding makes every window compressible; a window stored raw would hide its savings.
_PADDING = bytes(40)
_COMPRESSION = {
    "strategy": zstandard.STRATEGY_FAST,
    "min_match": 6,
    "target_length": 1,
    "window_log": 17,
    "hash_log": 17,
}


@dataclass(frozen=True)
class Dictionaries:
    """Raw contents of the two Zstandard dictionaries, at most 64 kB each."""

    toxic: bytes
    ordinary: bytes

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and, per margin, bytes saved in windows that meet it."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_ordinary = _build_compressor(self.ordinary).compress
        words = TokenizedTexts(texts, ALPHANUMERIC_WORDS)
        encoded = _encode_terms(words).tobytes()
        window_bytes = WINDOW_WORDS * _BYTES_PER_WORD
        windows = (
            _PADDING + encoded[offset : min(offset + window_bytes, end)] + _PADDING
            for start, end in pairwise((words.offsets * _BYTES_PER_WORD).tolist())
            for offset in range(start, end, window_bytes)
        )
        savings = np.fromiter(
            (len(compress_ordinary(w)) - len(compress_toxic(w)) for w in windows),
            np.int64,
        )
        text_indices = np.repeat(
            np.arange(len(texts)), -(-words.counts // WINDOW_WORDS)
        )
        totals = [
            np.bincount(text_indices, savings * (savings >= margin), len(texts))
            for margin in MARGINS
        ]
        return words.counts, np.column_stack(totals).astype(float)


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, per-window margin and logistic regression weights."""

    dictionaries: Dictionaries
    margin: int
    weights: tuple[float, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        n_words, savings = self.dictionaries.savings(texts)
        weighted_features = (
            _build_features(n_words, savings[:, MARGINS.index(self.margin)])
            * self.weights
        )
        return _sigmoid(weighted_features.sum(axis=1))


def train_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents labelled by ``labels.toxic``.

    Null labels are ignored. Exact duplicates and most near-duplicates are removed first, so they
    cannot leak across the split into dictionary training (two thirds) and calibration (one third).
    With no toxic examples, the model classifies every text as ordinary.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    sampled_labels = bounded_sample(valid_labels, "doc_id", max_examples).distinct()
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with scratch_scope(documents.sparkSession):
        examples = materialise(
            with_computed_columns(examples, _compute_minhashes, "family long")
            .groupBy("family")
            .agg(F.min(F.struct("doc_id", "toxic", "text")).alias("first"))
            .select(
                "first.toxic",
                "first.text",
                (F.col("family") % 3 == 0).alias("calibrates"),
            )
        )
        dictionaries = _train_dictionaries(examples.filter("NOT calibrates"))
        return _calibrate(dictionaries, examples.filter("calibrates"), max_examples)


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add a column with each text's toxicity probability, computed over all its windows.

    Null or empty text scores the same as text with no toxic windows. Identical texts score equally.
    """
    return with_computed_columns(
        documents, lambda texts: [model.probabilities(texts)], f"{output_col} double"
    )


def _encode_terms(words: TokenizedTexts) -> np.ndarray:
    """Return one ``(word hash, stem hash)`` row per word."""
    stem_hashes = mix64(hash_each(pc.binary_slice(words.vocabulary, 0, STEM_BYTES)))
    return np.column_stack([words.hashes, stem_hashes[words.codes]])


def _distinct_terms(texts: pa.Array) -> list:
    words = TokenizedTexts(texts, ALPHANUMERIC_WORDS)
    terms = _encode_terms(words)
    return [
        [distinct(terms[start:end].ravel()) for start, end in pairwise(words.offsets)]
    ]


def _compute_minhashes(texts: pa.Array) -> list:
    """Return the MinHash of each text's five-word shingles, which near-duplicates usually share."""
    words = TokenizedTexts(texts, ALPHANUMERIC_WORDS)
    return [
        [shingles[:1].sum() for shingles in words.gram_sets(words.gram_hashes(5), 5)]
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Pad to a fixed length so both dictionaries index their common terms identically.
    # Both ends need padding because they are not indexed.
    padded = content.rjust(8 * (COMMON_TERMS + TELLING_TERMS + 1), b"\1") + b"\1" * 16
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT),
        compression_params=zstandard.ZstdCompressionParameters(**_COMPRESSION),
    )


def _train_dictionaries(examples: DataFrame) -> Dictionaries:
    counts = materialise(
        with_computed_columns(
            examples, _distinct_terms, "terms array<long>", drop_inputs=True
        )
        .select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("ordinary"),
        )
    )
    n_toxic, n_ordinary = counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    if not n_toxic or not n_ordinary:
        return Dictionaries(b"", b"")
    toxic_fraction = n_toxic / (n_toxic + n_ordinary)
    toxic_freq = F.col("toxic") / toxic_fraction
    ordinary_freq = F.col("ordinary") / (1 - toxic_fraction)

    def g_test_term(count_col: str, scaled_count: Column) -> Column:
        ratio = scaled_count / (F.col("toxic") + F.col("ordinary"))
        return F.when(F.col(count_col) > 0, F.col(count_col) * F.log(ratio)).otherwise(
            0
        )

    g_stat = 2 * (
        g_test_term("toxic", toxic_freq) + g_test_term("ordinary", ordinary_freq)
    )
    neutral_terms = counts.filter(
        (toxic_freq < 2 * ordinary_freq) & (ordinary_freq < 2 * toxic_freq)
    )
    common_bytes = _serialise_top_terms(
        neutral_terms, F.least(toxic_freq, ordinary_freq), COMMON_TERMS
    )

    def build_dictionary(is_class_term: Column) -> bytes:
        return (
            _serialise_top_terms(
                counts.filter(is_class_term & (g_stat >= _MIN_G_STATISTIC)),
                g_stat,
                TELLING_TERMS,
            )
            + common_bytes
        )

    return Dictionaries(
        build_dictionary(toxic_freq >= _MIN_TOXIC_RATIO * ordinary_freq),
        build_dictionary(ordinary_freq >= 2 * toxic_freq),
    )


def _serialise_top_terms(terms: DataFrame, score: Column, max_terms: int) -> bytes:
    """Serialise the top term hashes, highest score last, where back-references are cheapest."""
    top_terms = terms.orderBy(score.desc(), "term").limit(max_terms).collect()
    return np.array([row.term for row in reversed(top_terms)], np.int64).tobytes()


def _measure_compression_savings(dictionaries: Dictionaries, texts: pa.Array) -> list:
    n_words, savings = dictionaries.savings(texts)
    return [n_words, list(savings)]


def _calibrate(
    dictionaries: Dictionaries, examples: DataFrame, max_examples: int
) -> ToxicityModel:
    """Fit a logistic regression for each margin and return the model with the lowest loss."""
    savings_df = with_computed_columns(
        examples,
        partial(_measure_compression_savings, dictionaries),
        "n_words long, savings array<double>",
        drop_inputs=True,
    )
    rows = (
        savings_df.orderBy(F.xxhash64("n_words", "savings", "toxic"))
        .limit(max_examples)
        .collect()
    )
    ordinary_empty_text = [0, 0, *[0] * len(MARGINS)]
    table = np.array(
        [ordinary_empty_text, *([r.toxic, r.n_words, *r.savings] for r in rows)]
    )
    labels, n_words, *savings = table.T
    fits = [
        _fit_logistic(_build_features(n_words, bytes_saved), labels)
        for bytes_saved in savings
    ]
    (_, weights), margin = min(zip(fits, MARGINS))
    return ToxicityModel(dictionaries, margin, weights)


def _build_features(n_words: np.ndarray, bytes_saved: np.ndarray) -> np.ndarray:
    """Build features from total and per-100-word savings; length alone is not a toxicity signal."""
    density = 100 * bytes_saved / (n_words + WINDOW_WORDS)
    return np.column_stack(
        [np.ones(len(bytes_saved)), np.log1p(bytes_saved), np.log1p(density)]
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.05
) -> tuple[float, tuple[float, ...]]:
    """Fit a logistic regression with Newton's method and return its loss and weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + l2_penalty * weights
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(hessian, gradient)
    loss = np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum()
    return float(loss), tuple(weights.tolist())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))

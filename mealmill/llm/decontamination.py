"""Detect benchmark contamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The k-gram with the minimum hash in each window of words is selected as a fingerprint, so two texts
that share a window also share its fingerprint. Documents and benchmark items are joined on
fingerprints and each match is extended word by word, which finds every shared window with no false
positives.

Each fingerprint includes the few context words needed to extend a match, so the corpus is read
once and full texts are never shuffled.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmill.llm.arrays import merge_spans, span, total_length
from mealmill.llm.bit_filter import BitFilter
from mealmill.llm.documents import join_findings, keyed_texts
from mealmill.llm.ragged import as_lists, lengths_to_offsets, concat_ranges
from mealmill.llm.tasks import with_computed_columns
from mealmill.llm.words import ALPHANUMERIC_WORDS, TokenizedTexts
from mealmill.operators.skew import Lookup
from mealmill.sources.scratch import (
    materialise_in_parent_scope,
    materialise,
    scratch_scope,
)

GRAM_WORDS = 7
# ``before`` holds the preceding words, nearest first; ``onward`` starts with the k-gram itself.
_FINGERPRINT_SCHEMA = """
    n_words long,
    fingerprints array<struct<
        fingerprint: long, window: int, position: int, before: array<binary>, onward: array<binary>
    >>
"""


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, merged matching word ``spans`` and ``item_ids`` per document.

    ``benchmark`` has the columns ``item_id`` and ``text``. A window is ``window_words`` consecutive
    words of an item, or the whole item if it is shorter. Case and punctuation are ignored. Texts
    and items with no words never match. An item with a null id can match, but is omitted from
    ``item_ids``.
    """
    contamination = _compute_contamination(documents, benchmark, window_words)
    return contamination.select(
        "document.doc_id", "n_words", "n_hit", "spans", "item_ids"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows whose text contains a benchmark window, leaving all other rows unchanged."""
    contaminated = _compute_contamination(documents, benchmark, window_words).filter(
        "n_hit > 0"
    )
    return join_findings(documents, contaminated.select("document"), "left_anti")


def winnow(words: TokenizedTexts, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and hashes of the k-grams that are the rightmost minimum of a window."""
    gram_size = min(window, GRAM_WORDS)
    hashes = words.gram_hashes(gram_size)
    min_hashes = hashes
    min_offsets = np.zeros(len(hashes), np.int32)
    for shift in range(1, window - gram_size + 1):
        shifted = np.roll(hashes, -shift)
        min_offsets = np.maximum(min_offsets, (shifted <= min_hashes) * np.int32(shift))
        min_hashes = np.minimum(min_hashes, shifted)
    starts = np.flatnonzero(words.remaining >= window)
    is_selected = np.zeros(len(hashes), bool)
    is_selected[starts + min_offsets[starts]] = True
    indices = np.flatnonzero(is_selected)
    return indices, hashes[indices]


def _compute_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    with scratch_scope(documents.sparkSession):
        fingerprint = partial(_fingerprint_items, window_words)
        items = Lookup(
            with_computed_columns(
                benchmark.select("item_id", "text"), fingerprint, _FINGERPRINT_SCHEMA
            )
            .select("item_id", F.inline("fingerprints"))
            .drop("position")
            .withColumnsRenamed({"before": "item_before", "onward": "item_onward"})
            .distinct(),
            ["fingerprint", "window"],
        )
        windows = [
            row.window for row in items.rows.select("window").distinct().collect()
        ]
        fingerprint = partial(
            _fingerprint_documents,
            windows or [window_words],
            BitFilter(items.rows, "fingerprint"),
        )
        fingerprinted = materialise(
            with_computed_columns(
                keyed_texts(documents),
                fingerprint,
                _FINGERPRINT_SCHEMA,
                drop_inputs=True,
            )
        )
        matches = _extend_matches(
            items.attach(fingerprinted.select("document", F.inline("fingerprints")))
        )
        spans = merge_spans(F.coalesce("spans", F.array()))
        return materialise_in_parent_scope(
            fingerprinted.select("document", "n_words")
            .dropDuplicates(["document"])
            .join(matches, "document", "left")
            .withColumns(
                {"spans": spans, "item_ids": F.coalesce("item_ids", F.array())}
            )
            .withColumn("n_hit", total_length(F.col("spans")))
        )


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Extend matches in both directions and collect those at least a window long per document."""
    start = F.col("position") - _common_prefix_length("before", "item_before")
    end = F.col("position") + _common_prefix_length("onward", "item_onward")
    return (
        matches.withColumn("span", span(start, end))
        .filter(F.col("span.end") - F.col("span.start") >= F.col("window"))
        .groupBy("document")
        .agg(
            F.collect_set("span").alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    is_equal = F.zip_with(left_col, right_col, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")


def _fingerprint_items(window_words: int, texts: pa.Array) -> list:
    words = TokenizedTexts(texts, ALPHANUMERIC_WORDS)
    item_windows = np.repeat(np.minimum(words.counts, window_words), words.counts)
    windows = np.union1d(item_windows, [window_words]).tolist()
    return _compute_fingerprints(
        words, windows, lambda window, indices, _: item_windows[indices] == window
    )


def _fingerprint_documents(
    windows: Sequence[int], wanted: BitFilter, texts: pa.Array
) -> list:
    words = TokenizedTexts(texts, ALPHANUMERIC_WORDS)
    return _compute_fingerprints(
        words, windows, lambda window, indices, hashes: wanted.may_hold(hashes)
    )


def _compute_fingerprints(
    words: TokenizedTexts, windows: Sequence[int], predicate
) -> list:
    """Build ``_FINGERPRINT_SCHEMA`` columns over all window lengths, filtered by ``predicate``."""
    fingerprints = []
    for window in windows:
        indices, hashes = winnow(words, window)
        mask = predicate(window, indices, hashes)
        fingerprints.append(
            np.stack([indices[mask], hashes[mask], np.full(mask.sum(), window)])
        )
    fingerprints = np.concatenate(fingerprints, axis=1)
    indices, hashes, window = np.ascontiguousarray(
        fingerprints[:, np.argsort(fingerprints[0])]
    )

    position = (
        indices - words.offsets[np.searchsorted(words.offsets, indices, "right") - 1]
    )
    n_before = np.minimum(position, np.maximum(window - GRAM_WORDS, 0))
    n_onward = np.minimum(words.remaining[indices], window)
    fields = {
        "fingerprint": hashes,
        "window": window.astype(np.int32),
        "position": position.astype(np.int32),
        "before": as_lists(
            lengths_to_offsets(n_before),
            words.at(-concat_ranges(1 - indices, n_before)),
        ),
        "onward": as_lists(
            lengths_to_offsets(n_onward), words.at(concat_ranges(indices, n_onward))
        ),
    }
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return [words.counts, as_lists(np.searchsorted(indices, words.offsets), structs)]

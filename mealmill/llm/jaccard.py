"""Exact similarity self-join of documents by the Jaccard index of their word shingles.

1. Filter. A shingle set cannot have a match if its number of unshared segments exceeds the number
   of differences allowed. A single count of signatures prunes most of the corpus this way, and
   identical sets are deduplicated.
2. Match. The remaining sets are indexed by their segments and one-deletion neighbourhoods, and
   each set probes the index with its lowest-cost keys (see ``segments``).
3. Verify. Sets that share a key are assigned to one cell (a group of candidates). The keys of a
   group of near-duplicates map to the same cell, so a text is shuffled once regardless of how many
   candidates it has. Candidate pairs are never materialised.

A large cell is split into hash buckets (``lots``). Linking sets within each bucket connects nearly
all of a group at linear cost. Only the sets left outside the main component are then compared with
the whole cell, block by block. Many sets whose pairwise similarities are all just below the
threshold therefore take quadratic time, but task size stays bounded.

Aggregates are materialised before they are joined back to their rows. Both sides of the join then
come directly from a shuffle, which lets adaptive query execution (AQE) split skewed keys.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mealmill.llm.bit_filter import BitFilter
from mealmill.llm.documents import (
    document_key,
    join_findings,
    keyed_texts,
    unique_column_name,
)
from mealmill.llm.segments import SimilarityScheme
from mealmill.llm.tasks import map_batches, slice_batches, with_computed_columns
from mealmill.llm.verification import all_links, spanning_links
from mealmill.operators.components import with_component
from mealmill.operators.skew import Lookup
from mealmill.session import as_schema
from mealmill.sources.scratch import (
    materialise_in_parent_scope,
    materialise,
    scratch_scope,
)

BLOCK_BYTES = 4 * 1024 * 1024
BLOCK_SETS = 1024
# The first pass replicates only the anchor set, so it can afford smaller buckets.
LOT_SETS = 128


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return ``n_shingles``, ``class_id`` and ``component_id`` for each document.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle
    counts as one shingle; a text that is null or has no words has none and never matches.
    Documents are linked if their Jaccard index is at least ``similarity``. ``class_id`` is the
    smallest ``doc_id`` with the same shingle set, and ``component_id`` is the smallest in the
    connected component. Null ids sort last.
    """
    groups = _compute_groups(documents, _scheme(shingle_words, similarity))
    return groups.select(
        "document.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("class_id"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``near_duplicate_groups`` group.

    Rows with no words are kept, but are still deduplicated on id and text.
    """
    groups = _compute_groups(documents, _scheme(shingle_words, similarity))
    is_duplicate = F.col("document") != F.col("leader")
    is_repeated = F.col("n_rows") > 1
    unique_docs = join_findings(
        documents, groups.filter(is_duplicate | is_repeated)[["document"]], "anti"
    )
    repeated_keys = groups.filter(~is_duplicate & is_repeated)[["document"]]
    if repeated_keys.isEmpty():
        return unique_docs
    key = unique_column_name(documents, "document")
    repeated_docs = join_findings(documents, repeated_keys, "semi").withColumn(
        key, document_key()
    )
    return unique_docs.union(repeated_docs.dropDuplicates([key]).drop(key))


def similar_pairs(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return ``(class_a, class_b, similarity)`` for all linked ``near_duplicate_groups`` classes.

    Intended for evaluating a threshold: n near-duplicates produce up to n(n - 1)/2 pairs.
    """
    scheme = _scheme(shingle_words, similarity)
    with scratch_scope(documents.sparkSession):
        _, sets = _find_candidate_sets(documents, scheme)
        members = _match(sets, scheme).withColumn("rows", F.col("blocks"))
        pairs = (
            _group_by_block_pair(members, members)
            .applyInArrow(
                lambda table: all_links(scheme, table),
                "a long, b long, similarity double",
            )
            .distinct()
        )
        for side in "ab":
            pairs = pairs.join(
                sets.select("set_id", "first.doc_id").toDF(side, f"id_{side}"), side
            )
        class_cols = F.least("id_a", "id_b").alias("class_a"), F.greatest(
            "id_a", "id_b"
        ).alias("class_b")
        return materialise_in_parent_scope(pairs.select(*class_cols, "similarity"))


def _scheme(shingle_words: int, similarity: float) -> SimilarityScheme:
    return SimilarityScheme(
        shingle_words, Fraction(similarity).limit_denominator(1_000_000)
    )


def _compute_groups(documents: DataFrame, scheme: SimilarityScheme) -> DataFrame:
    """Map documents to the representatives of their set (``first``) and component (``leader``)."""
    with scratch_scope(documents.sparkSession):
        doc_stats, sets = _find_candidate_sets(documents, scheme)
        labelled = _assign_components(
            sets.select("set_id", "digest", "first"), _match(sets, scheme), scheme
        )
        leaders = labelled.groupBy("component").agg(_least("first").alias("leader"))
        set_leaders = (
            Lookup(leaders, ["component"])
            .attach(labelled)
            .select("digest", "first", "leader")
        )
        return materialise_in_parent_scope(
            Lookup(set_leaders, ["digest"])
            .attach(doc_stats, "left")
            .withColumns(
                {name: F.coalesce(name, "document") for name in ("first", "leader")}
            )
            .drop("digest")
        )


def _least(key_col: str) -> Column:
    return F.min_by(key_col, F.struct(F.col(key_col)["doc_id"].isNull(), key_col))


def _find_candidate_sets(
    documents: DataFrame, scheme: SimilarityScheme
) -> tuple[DataFrame, DataFrame]:
    """Return each document's shingle set size and digest, and the distinct sets that may match."""
    texts = keyed_texts(documents)
    added_schema = as_schema(
        "n_shingles long, digest binary, is_own boolean, tolerance long, signatures array<long>"
    )
    with scratch_scope(documents.sparkSession):
        partitions = materialise(
            map_batches(
                texts,
                partial(_partition_by_band, scheme),
                StructType([texts.schema[0], *added_schema]),
            ).withColumn("owner", F.monotonically_increasing_id())
        )
        unshared_counts = (
            partitions.select("owner", F.explode("signatures").alias("signature"))
            .groupBy("signature")
            .agg(F.count("*").alias("holders"), F.min("owner").alias("owner"))
            .filter("holders = 1")
            .groupBy("owner")
            .agg(F.count("*").alias("unshared"))
        )
        is_candidate = F.coalesce("unshared", F.lit(0)) <= F.col("tolerance")
        doc_stats = materialise_in_parent_scope(
            partitions.join(unshared_counts, "owner", "left")
            .groupBy("document", "n_shingles", "digest")
            .agg(
                F.count_if("is_own").alias("n_rows"),
                F.bool_or(is_candidate).alias("may_link"),
            )
        )
    first_docs = (
        doc_stats.filter("may_link AND n_shingles > 0")
        .groupBy("digest")
        .agg(_least("document"))
    )
    sets = (
        Lookup(first_docs.toDF("digest", "document"), ["document"])
        .attach(texts)
        .dropDuplicates(["digest"])
        .withColumnRenamed("document", "first")
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    sets = with_computed_columns(
        sets, partial(_compute_signatures, scheme), "signatures array<long>"
    )
    return doc_stats.drop("may_link"), materialise(sets)


def _partition_by_band(
    scheme: SimilarityScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Emit one row per document and band, with the signatures of its non-empty segments."""
    for batch in slice_batches(batches, "text"):
        rows = []
        for row_idx, shingles in enumerate(scheme.shingle_sets(batch["text"])):
            digest = xxhash.xxh3_128_digest(shingles)
            for band_idx, partition in enumerate(scheme.partitions(shingles)):
                signatures = partition.filled_signatures()
                rows.append(
                    (
                        row_idx,
                        len(shingles),
                        digest,
                        band_idx == 0,
                        partition.tolerance,
                        signatures,
                    )
                )
        row_indices, *columns = map(list, zip(*rows))
        yield [batch["document"].take(row_indices), *columns]


def _compute_signatures(scheme: SimilarityScheme, texts: pa.Array) -> list:
    partitions = map(scheme.partitions, scheme.shingle_sets(texts))
    return [
        [
            np.concatenate([band.filled_signatures() for band in bands])
            for bands in partitions
        ]
    ]


def _probe_keys(scheme: SimilarityScheme, texts: pa.Array, rivals: pa.MapArray) -> list:
    keys = []
    for shingles, shared_counts in zip(scheme.shingle_sets(texts), rivals.to_pylist()):
        partition, counts = scheme.partitions(shingles)[0], dict(shared_counts or ())
        costs = np.array(
            [counts.get(signature, 0) for signature in partition.signatures.tolist()]
        )
        keys.append(
            partition.probe_keys(
                costs, scheme.most_differences(len(shingles), len(shingles))
            )
        )
    return [keys]


def _index_keys(scheme: SimilarityScheme, probed: BitFilter, texts: pa.Array) -> list:
    partitions = map(scheme.partitions, scheme.shingle_sets(texts))
    entries = (
        np.concatenate([band.index_keys() for band in bands]) for bands in partitions
    )
    return [[keys[probed.may_hold(keys)] for keys in entries]]


def _match(sets: DataFrame, scheme: SimilarityScheme) -> DataFrame:
    """Return one row per cell and set, with the set's text, its matched keys and the cell size."""
    probes = _assign_probes_and_cells(sets, scheme)
    index_fn = partial(_index_keys, scheme, BitFilter(probes, "key"))
    entries = with_computed_columns(
        sets[["set_id", "text"]], index_fn, "keys array<long>", drop_inputs=True
    )
    all_keys = probes.unionByName(
        materialise(entries.select("set_id", F.explode("keys").alias("key"))),
        allowMissingColumns=True,
    )
    is_entry = F.col("home").isNull()
    has_pair = F.bool_or(is_entry) & (F.min("set_id") < F.max("set_id"))
    cells = (
        all_keys.groupBy("key")
        .agg(F.when(has_pair, F.min("home")).alias("cell"))
        .dropna()
    )
    block_fraction = F.least(F.octet_length("text") / BLOCK_BYTES, F.lit(0.5))
    members = materialise(
        all_keys.join(materialise(cells), "key")
        .groupBy("cell", "set_id")
        .agg(
            F.collect_list(F.when(~is_entry, F.col("key"))).alias("probes"),
            F.collect_list(F.when(is_entry, F.col("key"))).alias("entries"),
        )
        .join(sets[["set_id", "text"]], "set_id")
        .withColumn("weight", F.ceil(block_fraction * BLOCK_SETS))
    )
    cell_sizes = members.groupBy("cell").agg(
        F.ceil(F.sum("weight") / BLOCK_SETS).alias("blocks"),
        F.ceil(F.sum("weight") / LOT_SETS).alias("lots"),
        F.max_by("set_id", F.struct(F.size("entries"), "set_id")).alias("anchor"),
    )
    return (
        Lookup(cell_sizes, ["cell"])
        .attach(members)
        .withColumn("component", F.col("set_id"))
    )


def _assign_probes_and_cells(sets: DataFrame, scheme: SimilarityScheme) -> DataFrame:
    """Return each set's probe keys and ``home``, the mode of its shared segments' minimum set ids.

    A set that shares no non-empty segment uses its own id as ``home``. It must still probe, since
    a similar set may differ in each of those segments. If it has too many segments for that to be
    possible, it gets no keys.
    """
    set_signatures = sets.select("set_id", F.explode("signatures").alias("signature"))
    shared_signatures = (
        set_signatures.groupBy("signature")
        .agg((F.count("*") - 1).alias("rivals"), F.min("set_id").alias("home"))
        .filter("rivals > 0")
    )
    costs = (
        set_signatures.join(materialise(shared_signatures), "signature")
        .groupBy("set_id")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("signature", "rivals"))).alias(
                "rivals"
            ),
            F.mode("home", deterministic=True).alias("home"),
        )
    )
    home_cell = F.coalesce("home", "set_id")
    probes = with_computed_columns(
        sets[["set_id", "text"]]
        .join(costs, "set_id", "left")
        .withColumn("home", home_cell),
        partial(_probe_keys, scheme),
        "keys array<long>",
        inputs=["text", "rivals"],
        drop_inputs=True,
    )
    return materialise(probes.select("set_id", "home", F.explode("keys").alias("key")))


def _assign_components(
    sets: DataFrame, members: DataFrame, scheme: SimilarityScheme
) -> DataFrame:
    """Add a ``component`` column that labels each set's connected component."""

    def find_edges(blocks: GroupedData) -> DataFrame:
        return blocks.applyInArrow(
            lambda table: spanning_links(scheme, table), "a long, b long"
        )

    edges = find_edges(_group_by_cell_block(members))
    labelled = materialise(with_component(sets, "set_id", edges))

    large_cell_members = (
        members.filter("lots > 1")
        .drop("component")
        .join(labelled.select("set_id", "component"), "set_id")
    )
    unresolved_cells = Lookup(
        large_cell_members.groupBy("cell", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("cell")
        .agg(
            F.max_by("component", "weight").alias("main"),
            F.ceil((F.sum("weight") - F.max("weight")) / BLOCK_SETS).alias("rows"),
        )
        .filter("rows > 0"),
        ["cell"],
    )
    if unresolved_cells.rows.isEmpty():
        return labelled
    large_cell_members = unresolved_cells.attach(large_cell_members)
    edges = find_edges(
        _group_by_block_pair(
            large_cell_members.filter("component != main"), large_cell_members
        )
    )
    partial_components = labelled.withColumnRenamed("component", "part")
    return materialise(with_component(partial_components, "part", edges).drop("part"))


def _group_by_cell_block(members: DataFrame) -> GroupedData:
    """Group by cell and bucket, replicating the cell's anchor to each bucket to connect results.

    The anchor is replicated in two stages so that no single task makes every copy for a huge cell.
    """
    bucket = F.col("lot")
    n_buckets = F.col("lots")
    stride = F.ceil(F.sqrt("lots"))
    anchors = (
        members.filter("set_id = anchor AND lots > 1")
        .withColumn("lot", F.explode(F.sequence(F.lit(0), n_buckets - 1, stride)))
        .repartition("cell", "lot")
        .withColumn(
            "lot",
            F.explode(F.sequence(bucket, F.least(bucket + stride, n_buckets) - 1)),
        )
    )
    return (
        members.withColumn("lot", _hash_bucket("lots"))
        .unionByName(anchors)
        .groupBy("cell", "lot")
    )


def _group_by_block_pair(subset: DataFrame, members: DataFrame) -> GroupedData:
    """Split ``subset`` into ``rows`` blocks and group each one with every block of its cell."""
    left = subset.withColumns(
        {"row": _hash_bucket("rows"), "block": F.explode(_all_buckets("blocks"))}
    )
    right = members.withColumns(
        {"row": F.explode(_all_buckets("rows")), "block": _hash_bucket("blocks")}
    )
    return left.unionByName(right).groupBy("cell", "row", "block")


def _hash_bucket(count: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col(count))


def _all_buckets(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)

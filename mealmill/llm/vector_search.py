"""Exact top-k inner product search over sharded M-trees.

Each vector is assigned to the region of its nearest pivot. Regions are hash-partitioned by id into
shards of bounded size, so no task is overloaded even if a third of all vectors are identical. Each
shard is one tree, stored as one row per page. A query first searches one shard in its own region.
It is then routed only to regions whose covering radius allows a score at least as high as the k-th
best from that initial search.

When the radii prune little, as with random vectors, every query must search every tree. Each task
therefore processes a group of trees (a ``grove``) and a large block of queries, which replicates
both as little as task memory allows.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealmill.llm.arrays import covered_positions
from mealmill.llm.documents import bounded_sample
from mealmill.llm.mtree import (
    NO_ID,
    NO_SCORE,
    TOLERANCE,
    BestFirstSearch,
    MTree,
    Page,
    merge_top_k,
    squared_norms,
)
from mealmill.llm.ragged import as_lists, from_lists, lengths_to_offsets
from mealmill.llm.tasks import with_computed_columns
from mealmill.operators.skew import Lookup
from mealmill.session import core_count
from mealmill.sources.scratch import (
    materialise_in_parent_scope,
    materialise,
    scratch_scope,
)

SHARD_VECTORS = 8192
MAX_PIVOTS = 1024
# Per-task limits for vectors of up to 64 dimensions; scaled down for higher dimensions.
TREES_PER_GROUP = 16
BLOCK_QUERIES = 32_768
_TYPICAL_DIMENSIONS = 64
_TASKS_PER_CORE = 4
_NO_SHARD = -1
_ENTRY_COLUMNS = {
    "targets": "long",
    "vectors": "long",
    "radii": "double",
    "to_parent": "double",
}
_PAGE_SCHEMA = "shard long, page long, sphere double, is_leaf boolean, " + ", ".join(
    f"{name} array<{dtype}>" for name, dtype in _ENTRY_COLUMNS.items()
)
_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantise(embedding: Column, scale: int = 64) -> Column:
    """Quantise components to ``floor(scale * x)``, or null if null, non-finite or out of range."""
    return F.transform(
        embedding.cast("array<double>"),
        lambda x: F.when(F.abs(scale * x) < 2.0**62, F.floor(scale * x)),
    )


@dataclass(frozen=True)
class Regions:
    """Up to ``MAX_PIVOTS`` pivots, with the first shard and covering radius of each region."""

    pivots: np.ndarray
    first_shards: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, shard_vectors: int) -> "Regions":
        """Sample the pivots, then compute each region's size and radius over all vectors."""
        n_pivots = min(vectors.count() // shard_vectors + 1, MAX_PIVOTS)
        sample = bounded_sample(vectors, "vec_id", n_pivots).orderBy("vec_id").collect()
        sampled_vectors = pa.array(
            [row.vector for row in sample] or [[]], pa.list_(pa.int64())
        )
        pivots = _to_matrix(sampled_vectors).astype(float)

        sizes = np.ones(len(pivots), np.int64)
        radii = np.zeros(len(pivots))
        assignments = cls(pivots, lengths_to_offsets(sizes), radii).with_shard(vectors)
        region_stats = assignments.groupBy("shard").agg(F.count("*"), F.max("to_pivot"))
        for region, size, radius in region_stats.collect():
            sizes[region], radii[region] = size, radius
        return cls(pivots, lengths_to_offsets(-(-sizes // shard_vectors)), radii)

    def with_shard(self, vectors: DataFrame) -> DataFrame:
        """Add ``shard`` (by ``vec_id`` hash in the nearest pivot's region) and ``to_pivot``."""
        broadcast_regions = vectors.sparkSession.sparkContext.broadcast(self)
        return with_computed_columns(
            vectors.withColumn("shard", F.xxhash64("vec_id")),
            lambda batch, hashes: broadcast_regions.value._place(
                batch, hashes.to_numpy()
            ),
            "shard long, to_pivot double",
            inputs=["vector", "shard"],
        )

    def with_groves(self, queries: DataFrame, grove_trees: int) -> DataFrame:
        """Add ``groves``, the ranges of tree groups that may score at least the query's ``floor``."""
        broadcast_regions = queries.sparkSession.sparkContext.broadcast(self)
        return with_computed_columns(
            queries,
            lambda batch, min_scores: [
                broadcast_regions.value._reach(
                    batch, min_scores.to_numpy(), grove_trees
                )
            ],
            "groves array<struct<start: long, end: long>>",
            inputs=["vector", "floor"],
        )

    def _place(self, vectors: pa.ListArray, hashes: np.ndarray) -> list[np.ndarray]:
        partial_sq_dists = squared_norms(self.pivots) - 2 * self._products(vectors)
        regions = partial_sq_dists.argmin(axis=1)
        return [
            self.first_shards[regions] + hashes % np.diff(self.first_shards)[regions],
            np.sqrt(
                np.maximum(
                    squared_norms(_to_matrix(vectors)) + partial_sq_dists.min(axis=1), 0
                )
            ),
        ]

    def _reach(
        self, queries: pa.ListArray, min_scores: np.ndarray, grove_trees: int
    ) -> pa.ListArray:
        """Return each query's candidate tree group ranges, pruning regions by their score bound.

        No vector within radius ``r`` of pivot ``p`` scores more than ``dot(q, p) + |q| * r``.
        """
        radii = self.radii + TOLERANCE * (
            self.radii + np.sqrt(squared_norms(self.pivots))
        )
        query_norms = np.sqrt(squared_norms(_to_matrix(queries)))
        is_candidate = (
            self._products(queries) + np.outer(query_norms, radii)
            >= min_scores[:, None]
        )
        rows, boundaries = np.nonzero(
            np.diff(is_candidate, axis=1, prepend=False, append=False)
        )
        starts, ends = self.first_shards[boundaries].reshape(-1, 2).T
        spans = [starts // grove_trees, -(-ends // grove_trees)]
        offsets = np.searchsorted(rows[::2], np.arange(len(queries) + 1))
        return as_lists(offsets, pa.StructArray.from_arrays(spans, ["start", "end"]))

    def _products(self, vectors: pa.ListArray) -> np.ndarray:
        return _to_matrix(vectors, self.pivots.shape[1]).astype(float) @ self.pivots.T


@dataclass(frozen=True)
class VectorIndex:
    """Materialised pages of all trees, and the regions used to assign vectors to shards."""

    pages: DataFrame
    regions: Regions

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_vectors: int = SHARD_VECTORS
    ) -> "VectorIndex":
        """Build an index from ``(vec_id, vector)`` rows with integer components.

        Rows are dropped if the id, the vector or any component is null, or if the norm is large
        enough to overflow a score. For duplicate ids, the lexicographically smallest vector is
        kept. Vectors may differ in length; missing components are treated as zero.
        """
        with scratch_scope(vectors.sparkSession):
            vectors = materialise(_prepare_vectors(vectors))
            regions = Regions.of(vectors, shard_vectors)
            pages = (
                regions.with_shard(vectors)
                .groupBy("shard")
                .applyInArrow(_bulk_load_tree, _PAGE_SCHEMA)
            )
            return cls(materialise_in_parent_scope(pages), regions)

    def search(
        self,
        queries: DataFrame,
        k: int,
        exclude_self: bool = True,
        block_queries: int | None = None,
        grove_trees: int | None = None,
    ) -> DataFrame:
        """Return up to ``k`` top-scoring ``(query_id, rank, vec_id, score)`` rows per query.

        ``queries`` has the same schema and validation rules as the indexed rows. Ties are broken
        by ascending ``vec_id``. ``block_queries`` and ``grove_trees`` control task size and never
        affect the result; their defaults depend on the vector dimensions and the cluster size.
        """
        n_dims = max(self.regions.pivots.shape[1], _TYPICAL_DIMENSIONS)
        block_queries = block_queries or max(
            BLOCK_QUERIES * _TYPICAL_DIMENSIONS // n_dims, 1
        )
        search_groups = partial(self._visit, k, exclude_self, block_queries)
        with scratch_scope(queries.sparkSession):
            queries = materialise(self.regions.with_shard(_prepare_vectors(queries)))
            initial_state = {"floor": F.lit(NO_SCORE), "searched": F.lit(_NO_SHARD)}
            initial_queries = queries.withColumnRenamed("shard", "grove").withColumns(
                initial_state
            )
            initial_hits = materialise(search_groups(initial_queries, grove_trees=1))

            grove_trees = grove_trees or self._grove_trees(
                queries.count() // block_queries + 1
            )
            remaining_hits = search_groups(
                self._travels(queries, initial_hits, k, grove_trees), grove_trees
            )

            rank_window = Window.partitionBy("query_id").orderBy(
                F.desc("score"), "vec_id"
            )
            ranked = initial_hits.union(remaining_hits).withColumn(
                "rank", F.row_number().over(rank_window)
            )
            return materialise_in_parent_scope(
                ranked.filter(f"rank <= {k}").select(
                    "query_id", "rank", "vec_id", "score"
                )
            )

    def _grove_trees(self, n_blocks: int) -> int:
        """Return the largest tree group size that fits in a task without leaving cores idle."""
        max_trees = (
            TREES_PER_GROUP
            * _TYPICAL_DIMENSIONS
            // max(self.regions.pivots.shape[1], _TYPICAL_DIMENSIONS)
        )
        n_tasks = _TASKS_PER_CORE * core_count(self.pages.sparkSession)
        return max(
            min(int(self.regions.first_shards[-1]) * n_blocks // n_tasks, max_trees), 1
        )

    def _travels(
        self, queries: DataFrame, initial_hits: DataFrame, k: int, grove_trees: int
    ) -> DataFrame:
        """Return one row per query and tree group that could improve on ``initial_hits``."""
        kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
        min_scores = initial_hits.groupBy(F.col("query_id").alias("vec_id")).agg(
            kth_score
        )
        bounded_queries = (
            queries.withColumnRenamed("shard", "searched")
            .join(min_scores, "vec_id", "left")
            .withColumn("floor", F.coalesce("floor", F.lit(NO_SCORE)))
        )
        routed_queries = materialise(
            self.regions.with_groves(bounded_queries, grove_trees)
        )
        return routed_queries.withColumn(
            "grove", F.explode(covered_positions(F.col("groves")))
        )

    def _visit(
        self,
        k: int,
        exclude_self: bool,
        block_queries: int,
        queries: DataFrame,
        grove_trees: int,
    ) -> DataFrame:
        """Search each query's tree group, in blocks of about ``block_queries`` queries."""
        queries = queries.select("grove", "vec_id", "vector", "floor", "searched")
        n_blocks = F.ceil(F.count("*") / block_queries).alias("block")
        block_counts = Lookup(queries.groupBy("grove").agg(n_blocks), ["grove"])
        block_ids = F.explode(F.sequence(F.lit(0), F.col("block") - 1))
        pages = self.pages.withColumn("grove", F.floor(F.col("shard") / grove_trees))
        pages = block_counts.attach(pages).withColumn("block", block_ids)
        salted_queries = block_counts.attach(queries).withColumn(
            "block", F.pmod(F.hash("vec_id"), "block")
        )
        cogrouped = pages.groupBy("grove", "block").cogroup(
            salted_queries.groupBy("grove", "block")
        )
        return cogrouped.applyInArrow(
            lambda tree_pages, block: _search_tree_group(
                k, exclude_self, tree_pages, block
            ),
            _RESULT_SCHEMA,
        )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("vector").cast("array<long>")
    squared_norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        vectors.filter(F.col("vec_id").isNotNull() & (squared_norm < 2.0**62))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
    )


def _to_matrix(vectors: pa.ListArray, n_dims: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``n_dims`` (default: the longest)."""
    offsets, values = from_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), lengths.max(initial=n_dims or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :n_dims]


def _bulk_load_tree(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("vec_id")
    tree = MTree.bulk_load(
        shard["vec_id"].to_numpy(), _to_matrix(shard["vector"].combine_chunks())
    )
    return pa.table(
        {
            "shard": [shard["shard"][0].as_py()] * len(tree.pages),
            "page": range(len(tree.pages)),
            "sphere": [tree.sphere] * len(tree.pages),
            "is_leaf": [page.is_leaf for page in tree.pages],
            "targets": [page.targets for page in tree.pages],
            "vectors": [page.vectors.ravel() for page in tree.pages],
            "radii": [page.radii for page in tree.pages],
            "to_parent": [page.parent_distances for page in tree.pages],
        }
    )


def _read_tree(rows: pa.Table) -> MTree:
    rows = rows.sort_by("page")
    pages = []
    for is_leaf, *entry_fields in zip(
        rows["is_leaf"], *[rows[name] for name in _ENTRY_COLUMNS]
    ):
        targets, vectors, radii, parent_distances = (
            field.values.to_numpy() for field in entry_fields
        )
        vectors = vectors.reshape(len(targets), len(vectors) // len(targets))
        pages.append(Page(is_leaf.as_py(), targets, vectors, radii, parent_distances))
    return MTree(pages, rows["sphere"][0].as_py())


def _search_tree_group(
    k: int, exclude_self: bool, pages: pa.Table, queries: pa.Table
) -> pa.Table:
    """Search trees sequentially, using each query's k-th best score so far to prune the next."""
    query_ids = queries["vec_id"].to_numpy()
    min_scores = queries["floor"].to_numpy()
    ids = np.full((len(queries), k), NO_ID)
    scores = np.full((len(queries), k), NO_SCORE)
    shards = pages["shard"].to_numpy()
    for shard in np.unique(shards):
        rows = np.flatnonzero(queries["searched"].to_numpy() != shard)
        if not len(rows):
            continue
        tree = _read_tree(pages.filter(shards == shard))
        query_vectors = queries["vector"].take(rows).combine_chunks()
        query_matrix = _to_matrix(query_vectors, tree.pages[0].vectors.shape[1])
        thresholds = np.maximum(min_scores[rows], scores[rows, -1])
        hits = BestFirstSearch(tree, query_ids[rows], query_matrix, thresholds, k).run(
            exclude_self
        )
        ids[rows], scores[rows] = merge_top_k(
            [ids[rows], hits.ids], [scores[rows], hits.scores], k
        )
    rows, ranks = np.nonzero(scores != NO_SCORE)
    columns = [query_ids[rows], ids[rows, ranks], scores[rows, ranks]]
    return pa.table(columns, names=["query_id", "vec_id", "score"])

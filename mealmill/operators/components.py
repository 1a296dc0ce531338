"""Connected components of nodes linked transitively by shared keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmill.operators.skew import Lookup
from mealmill.sources.scratch import materialise


def build_edges_by_key(df: DataFrame, node_col: str, key: str) -> DataFrame:
    """Build edges ``(a, b)`` that connect all nodes sharing a non-null key.

    Each node is linked to the minimum node for its key, so n nodes with one key give n - 1 edges.
    """
    shared_keys = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(node_col).alias("a"), F.count("*").alias("_nodes"))
        .filter(F.col("_nodes") > 1)
        .drop("_nodes")
    )
    return (
        Lookup(shared_keys, [key])
        .attach(df)
        .select("a", F.col(node_col).alias("b"))
        .filter("a != b")
    )


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, the representative node of each node's connected component.

    Applies randomised graph contraction until no edges remain (Łącki, Mirrokni and Włodarczyk,
    2018): each node is relabelled to the node with the minimum hash within two hops. This collapses
    a star in one iteration and removes a constant fraction of any graph, so the iteration count is
    logarithmic even for a single long path. Each iteration is materialised.
    """
    mappings = []
    edges = materialise(edges.filter("a != b"))
    while not edges.isEmpty():
        mapping = _two_hop_min_hash_labels(edges, seed=len(mappings))
        mappings.append(mapping)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping), "b", mapping
        ).filter("a != b")
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        edges = materialise(contracted.select(*endpoints).distinct())

    labelled = nodes.withColumn("component", F.col(node_col))
    if not mappings:
        return labelled
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = Lookup(_relabel_nodes(mapping.rows, "label", labels), ["node"])
    return _relabel_nodes(labelled, "component", labels)


def _two_hop_min_hash_labels(edges: DataFrame, seed: int) -> Lookup:
    candidates = [
        F.struct(F.col(node_col).alias("node"), F.col(label_col).alias("label"))
        for node_col in "ab"
        for label_col in "ab"
    ]
    candidates = edges.select(F.inline(F.array(*candidates)))
    min_label = F.min_by("label", F.xxhash64(F.lit(seed), "label")).alias("label")
    one_hop = Lookup(candidates.groupBy("node").agg(min_label), ["node"])
    return Lookup(
        _relabel_nodes(candidates, "label", one_hop).groupBy("node").agg(min_label),
        ["node"],
    )


def _relabel_nodes(df: DataFrame, column: str, labels: Lookup) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.with_rows(
        labels.rows.select("node", "label").toDF(column, "_to"), [column]
    )
    relabelled = lookup.attach(df, "left").withColumn(column, F.coalesce("_to", column))
    return relabelled.select(df.columns)

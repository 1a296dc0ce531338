"""Exact top-k set similarity join, based on shared members.

Counting shared members requires enumerating, for each member, the pairs of sets that contain it.
That is cheap for a rare member but prohibitive for a hub: a member of very many sets, such as a
guest account's token. So only non-hub members are self-joined, and each set stores its hubs in a
bitmask, from which shared hubs are counted.

Neighbours that share only hubs are then found with a prefix filter (Xiao et al., 2009). The
neighbours found so far give each set a similarity threshold. Its hubs are ordered rarest first, and
it is joined only on those from which enough hubs remain to reach the threshold. As with any exact
method, the worst case is still quadratic: many sets with unrelated masks and no close neighbour.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmill.operators.ranking import top_n_per_group
from mealmill.operators.skew import Lookup
from mealmill.session import create_small_df
from mealmill.sources.scratch import materialise

HUB_SET_THRESHOLD = 200
MOST_HUBS = 1024
# Number of sets with adjacent masks that are compared to seed the similarity threshold.
_SEED_SET_COUNT = 64
_SET_COLUMNS = ("id", "size", "hubs")


def find_most_similar(
    memberships: DataFrame,
    limit: int,
    min_shared: int,
    hub_sets: int = HUB_SET_THRESHOLD,
) -> DataFrame:
    """Return each set's top ``limit`` neighbours by Jaccard similarity, breaking ties by name.

    ``memberships`` has the columns ``name`` and ``member``. Neighbours share at least
    ``min_shared`` members. The result has ``name``, ``position``, ``neighbour``, ``shared`` and
    ``similarity``. The most frequent members that occur in more than ``hub_sets`` sets are treated
    as hubs; this affects performance only, never the result.
    """
    memberships = materialise(memberships.dropna().distinct())
    frequent_members = (
        memberships.groupBy("member").count().filter(F.col("count") > hub_sets)
    )
    hubs = [
        row.member
        for row in frequent_members.orderBy(F.desc("count"), "member").take(MOST_HUBS)
    ]
    hub_index = create_small_df(
        frequent_members.sparkSession, enumerate(hubs[::-1]), "hub int, member string"
    )
    memberships = memberships.join(F.broadcast(hub_index), "member", "left")
    masks = _HubBitmasks(len(hubs))

    # Ids increase in name order, so ties can be broken before the names are joined back.
    sets = Lookup(
        memberships.groupBy("name")
        .agg(F.count("*").alias("size"), masks.of_all(F.col("hub")).alias("hubs"))
        .filter(F.col("size") >= min_shared)
        .orderBy("name")
        .withColumn("id", F.monotonically_increasing_id()),
        ["name"],
    )
    non_hubs = sets.attach(memberships.filter(F.isnull("hub"))).select(
        "member", *_SET_COLUMNS
    )
    if len(hubs) < MOST_HUBS:
        matches = non_hubs.join(_with_other_prefix(non_hubs), "member")
    else:
        # The bitmasks are full, so some frequent members remain as non-hubs and skew the join.
        matches = meet_in_blocks(
            non_hubs, _with_other_prefix(non_hubs), "member", hub_sets
        )
    pairs = _find_pairs_by_members(matches, masks, min_shared)
    if len(hubs) >= min_shared:
        eligible = sets.rows.select(*_SET_COLUMNS).filter(
            masks.count(F.col("hubs")) >= min_shared
        )
        top_pairs = _top_neighbours(
            _merged(pairs, _find_seed_pairs(eligible, masks, min_shared)), limit
        )
        pairs = _merged(
            top_pairs,
            _find_pairs_by_hubs(
                eligible, top_pairs, masks, limit, min_shared, hub_sets
            ),
        )

    names = sets.rows.select("id", "name")
    return (
        sets.with_rows(names.toDF("other_id", "neighbour"), ["other_id"])
        .attach(_top_neighbours(pairs, limit))
        .join(names, "id")
        .select("name", "position", "neighbour", "shared", "similarity")
    )


def meet_in_blocks(
    rows: DataFrame, others: DataFrame, key: str, block_rows: int
) -> DataFrame:
    """Join two DataFrames on a key, salting hot keys into blocks of about ``block_rows`` rows."""
    block_counts = Lookup(
        rows.groupBy(key).agg(F.ceil(F.count("*") / block_rows).alias("_block")), [key]
    )
    salt = F.pmod(F.xxhash64(*rows.columns), "_block")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_block") - 1))
    salted = block_counts.attach(rows).withColumn("_block", salt)
    return salted.join(
        block_counts.attach(others).withColumn("_block", all_salts), [key, "_block"]
    )


class _HubBitmasks:
    """Expressions on hub bitmasks, stored as arrays of 64-bit words; hub 0 is the highest bit."""

    def __init__(self, n_hubs: int):
        self._n_hubs = n_hubs
        self._words = range(max(-(-n_hubs // 64), 1))

    def of_all(self, hub: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), 63 - hub % 64)
        word_bits = [
            F.when(F.shiftright(hub, 6) == word, bit).otherwise(0)
            for word in self._words
        ]
        return F.array(*map(F.bit_or, word_bits))

    def count(self, mask: Column) -> Column:
        return reduce(add, [F.bit_count(mask[word]) for word in self._words])

    def shared(self) -> Column:
        common = [
            F.col("hubs")[word].bitwiseAND(F.col("other_hubs")[word])
            for word in self._words
        ]
        return reduce(add, map(F.bit_count, common))

    def by_hub(self, sets: DataFrame, remaining_col: str) -> DataFrame:
        """Explode to one row per set and ``hub``, counting the set's hubs from that one onwards."""
        hubs = F.filter(
            F.sequence(F.lit(self._n_hubs - 1), F.lit(0)),
            lambda hub: F.bit_get(F.col("hubs")[F.shiftright(hub, 6)], 63 - hub % 64)
            == 1,
        )
        exploded = sets.select("*", F.posexplode(hubs).alias(remaining_col, "hub"))
        return exploded.withColumn(remaining_col, F.col(remaining_col) + 1)


def _with_other_prefix(sets: DataFrame) -> DataFrame:
    return sets.withColumnsRenamed({name: f"other_{name}" for name in _SET_COLUMNS})


def _sizes() -> Column:
    return (F.col("size") + F.col("other_size")).alias("sizes")


def _jaccard_similarity(shared: Column, size_sum: Column) -> Column:
    return shared / (size_sum - shared)


def _merged(pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Union and deduplicate pairs, keeping the highest count, which includes non-hub members."""
    all_pairs = pairs.select(new_pairs.columns).union(new_pairs)
    return all_pairs.groupBy("id", "other_id", "sizes").agg(
        F.max("shared").alias("shared")
    )


def _top_neighbours(pairs: DataFrame, limit: int) -> DataFrame:
    scored = pairs.withColumn(
        "similarity", _jaccard_similarity(F.col("shared"), F.col("sizes"))
    )
    return materialise(
        top_n_per_group(scored, ["id"], [F.desc("similarity"), "other_id"], limit)
    )


def _find_pairs_by_members(
    matches: DataFrame, masks: _HubBitmasks, min_shared: int
) -> DataFrame:
    """Return the neighbour pairs that share at least one non-hub member, in both directions."""
    pairs = (
        matches.filter(F.col("id") < F.col("other_id"))
        .groupBy("id", "other_id", _sizes())
        .agg((F.count("*") + F.max(masks.shared())).alias("shared"))
        .filter(F.col("shared") >= min_shared)
    )
    swapped = F.struct(F.col("other_id").alias("id"), F.col("id").alias("other_id"))
    return pairs.select(
        F.inline(F.array(F.struct("id", "other_id"), swapped)), "shared", "sizes"
    )


def _find_seed_pairs(
    sets: DataFrame, masks: _HubBitmasks, min_shared: int
) -> DataFrame:
    """Find initial neighbours at linear cost: sets with adjacent masks share their rare hubs."""
    group_id = F.floor(F.monotonically_increasing_id() / _SEED_SET_COUNT)
    grouped = materialise(
        sets.orderBy("hubs", "size", "id").withColumn("group", group_id)
    )
    return (
        grouped.join(_with_other_prefix(grouped), "group")
        .select("id", "other_id", masks.shared().alias("shared"), _sizes())
        .filter((F.col("id") != F.col("other_id")) & (F.col("shared") >= min_shared))
    )


def _find_pairs_by_hubs(
    sets: DataFrame,
    top_pairs: DataFrame,
    masks: _HubBitmasks,
    limit: int,
    min_shared: int,
    block_rows: int,
) -> DataFrame:
    """Find the pairs that could still reach the top ``limit`` on shared hubs alone.

    Among sets with the same mask, smaller sets are more similar to any other set. So only the
    smallest ``limit`` are candidates, plus one in case the probing set is among them. Sets with
    the same mask and size share one query.
    """
    thresholds = top_pairs.filter(F.col("position") == limit).select("id", "similarity")
    queries = (
        sets.join(thresholds, "id", "left")
        .groupBy("hubs", "size")
        .agg(F.min(F.zeroifnull("similarity")).alias("to_beat"))
    )
    remaining = F.col("left")
    other_remaining = F.col("other_left")
    threshold = F.col("to_beat")
    probes = masks.by_hub(queries, "left")
    probes = materialise(
        probes.filter(
            (remaining >= min_shared) & (remaining / F.col("size") >= threshold)
        )
    )
    smallest_sets = top_n_per_group(sets, ["hubs"], ["size", "id"], limit + 1).drop(
        "position"
    )
    inverted_index = _with_other_prefix(
        masks.by_hub(smallest_sets, "other_left").filter(other_remaining >= min_shared)
    )

    # At a pair's rarest shared hub, the remaining hubs on both sides include every shared hub.
    shared = masks.shared()
    similarity = _jaccard_similarity(shared, F.col("size") + F.col("other_size"))
    candidates = (
        meet_in_blocks(probes, inverted_index, "hub", block_rows)
        .filter(
            shared.between(min_shared, F.least(remaining, other_remaining))
            & (similarity >= threshold)
        )
        .select("hubs", "size", "other_id", shared.alias("shared"), _sizes())
        .distinct()
    )
    order_by = [_jaccard_similarity(F.col("shared"), F.col("sizes")).desc(), "other_id"]
    return (
        Lookup(
            top_n_per_group(candidates, ["hubs", "size"], order_by, limit + 1),
            ["hubs", "size"],
        )
        .attach(sets)
        .filter(F.col("id") != F.col("other_id"))
        .select("id", "other_id", "shared", "sizes")
    )

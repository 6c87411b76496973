"""Compute exact item co-occurrence counts without expanding the largest baskets into pairs.

A basket self-join is quadratic in basket size, so a single wholesale order can dominate the cost. Instead, each
item's two largest wide baskets are its *anchors*, and candidate pairs are generated only from its other baskets.
A pair that shares three baskets must share a non-anchor basket, so no frequent pair is missed (prefix filtering;
Chaudhuri, Ganti and Kaushik, 2006). An equi-join then checks whether the anchors also contain each candidate
partner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import all_not_null
from tierhouse.operators.joins import lookup, matching
from tierhouse.operators.key_filter import KeyBloomFilter
from tierhouse.operators.ordered import top_n_per_group
from tierhouse.session import materialize

# Baskets with more items than this are "wide" and are split into slices of about this size.
MAX_ITEMS_PER_SLICE = 32
ANCHOR_COLUMNS = ("first_anchor", "second_anchor")


def build_memberships(
    frame: DataFrame, basket_column: str, item_column: str
) -> DataFrame:
    """Materialize the distinct non-null (`basket`, `item`) pairs, each with its basket's `size`."""
    pairs = (
        frame.filter(all_not_null(basket_column, item_column))
        .select(basket_column, item_column)
        .toDF("basket", "item")
        .distinct()
    )
    sizes = pairs.groupBy("basket").agg(F.count("*").alias("size"))
    return materialize(lookup(pairs, sizes, ["basket"]))


def count_baskets(memberships: DataFrame) -> int:
    """Count baskets without shuffling by basket, using the fact that a basket of size n has n rows."""
    counts_by_size = memberships.groupBy("size").count()
    return counts_by_size.agg(F.sum(F.expr("count div size"))).first()[0] or 0


def item_counts(memberships: DataFrame) -> DataFrame:
    """Count the baskets containing each item, as `item_baskets`."""
    return memberships.groupBy("item").agg(F.count("*").alias("item_baskets"))


def find_frequent_pairs(memberships: DataFrame, min_support: int) -> DataFrame:
    """Return the pairs (`item` < `partner`) that share at least `min_support` baskets, which must be 3 or more.

    `baskets` is the pair's support count; `item_baskets` and `partner_baskets` are the counts for each item.
    """
    if min_support <= len(ANCHOR_COLUMNS):
        raise ValueError(
            f"pairs must share more than {len(ANCHOR_COLUMNS)} baskets to be found exactly"
        )
    counts = materialize(
        item_counts(memberships).filter(F.col("item_baskets") >= min_support)
    )
    candidates = matching(memberships.filter("size > 1"), counts, ["item"])
    pairs = (
        _find_partners(
            candidates,
            _select_anchor_baskets(memberships),
            F.col("item") < F.col("partner"),
            min_support - len(ANCHOR_COLUMNS),
        )
        .select(
            "item", "partner", (F.col("searched") + F.col("anchored")).alias("baskets")
        )
        .filter(F.col("baskets") >= min_support)
    )
    return lookup(
        lookup(pairs, counts, ["item"]),
        counts.toDF("partner", "partner_baskets"),
        ["partner"],
    )


def neighbour_counts(memberships: DataFrame) -> DataFrame:
    """Count the distinct items that share a basket with each item, as `neighbours`.

    Items in exactly the same wide baskets are grouped under one representative. Wide baskets are expanded only
    into pairs of groups, so their cost depends on the number of distinct overlaps rather than on basket size.
    """
    groups = _group_equivalent_items(_filter_wide_baskets(memberships))
    representatives = groups.filter("item = group")
    group_memberships = build_memberships(
        matching(_filter_wide_baskets(memberships), representatives, ["item"]),
        "basket",
        "item",
    )
    group_pairs = materialize(
        _cooccurring_pairs(group_memberships).toDF("group", "partner_group")
    )
    # Each group pair contributes one neighbour; only multi-item groups need a join to count their remaining items.
    extra_sizes = representatives.filter("group_size > 1").selectExpr(
        "group AS partner_group", "group_size - 1 AS count"
    )
    multi_item_candidates = KeyBloomFilter.of(
        extra_sizes.select("partner_group")
    ).candidates(group_pairs, ["partner_group"])
    extra_counts = lookup(
        multi_item_candidates, extra_sizes, ["partner_group"], "inner"
    ).select("group", "count")
    partial_counts = extra_counts.union(group_pairs.select("group", F.lit(1)))
    group_counts = partial_counts.groupBy("group").agg(
        (F.sum("count") - 1).alias("count")
    )
    wide_counts = lookup(groups, group_counts, ["group"]).select("item", "count")

    # Process each unordered pair once. It can have been counted above only if both items appear in wide baskets.
    pairs = materialize(
        _cooccurring_pairs(
            memberships.filter(F.col("size").between(2, MAX_ITEMS_PER_SLICE))
        ).filter("item < partner")
    )
    wide_item_filter = KeyBloomFilter.of(groups.select("item"))
    candidate_pairs = wide_item_filter.candidates(pairs, ["item"])
    narrow_only_pairs = wide_item_filter.others(pairs, ["item"]).union(
        wide_item_filter.others(candidate_pairs, ["partner"])
    )
    pairs = lookup(
        wide_item_filter.candidates(candidate_pairs, ["partner"]),
        groups.select("item", "group"),
        ["item"],
    )
    pairs = lookup(
        pairs,
        groups.selectExpr("item AS partner", "group AS partner_group"),
        ["partner"],
    )
    sorted_groups = F.array_sort(F.array(*group_pairs.columns))
    pairs = pairs.withColumns(
        {"group": sorted_groups[0], "partner_group": sorted_groups[1]}
    )
    unmatched_pairs = lookup(
        pairs,
        group_pairs.filter("group <= partner_group"),
        group_pairs.columns,
        "left_anti",
    )
    both_items = F.explode(F.array("item", "partner")).alias("item")
    narrow_counts = (
        narrow_only_pairs.select(both_items)
        .union(unmatched_pairs.select(both_items))
        .groupBy("item")
        .count()
    )
    return (
        narrow_counts.union(wide_counts)
        .groupBy("item")
        .agg(F.sum("count").alias("neighbours"))
    )


def find_frequent_itemsets(
    memberships: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Return itemsets of size 2 to `max_size` found in at least `min_support` baskets, with their support counts.

    Itemsets grow level by level (Apriori), and only candidates whose subsets are all frequent are counted. During
    the search, items are ordered by ascending frequency, so joins start from the rarest item and very frequent
    items have few possible extensions.
    """
    rarer_first = "if(item_baskets <= partner_baskets, array(item, partner), array(partner, item)) AS items"
    itemsets = level = materialize(
        find_frequent_pairs(memberships, min_support).selectExpr(rarer_first, "baskets")
    )
    for size in range(3, max_size + 1):
        matches = _holders(
            memberships.filter(F.col("size") >= size),
            materialize(_generate_candidate_itemsets(level, size)),
            size,
        )
        support_counts = matches.groupBy("items").agg(F.count("*").alias("baskets"))
        level = materialize(support_counts.filter(F.col("baskets") >= min_support))
        itemsets = itemsets.union(level)
    return itemsets.withColumn("items", F.array_sort("items"))


def _filter_wide_baskets(memberships: DataFrame) -> DataFrame:
    return memberships.filter(F.col("size") > MAX_ITEMS_PER_SLICE)


def _group_equivalent_items(memberships: DataFrame) -> DataFrame:
    """Return each `item` with its `group` (the smallest item with the same set of baskets) and `group_size`."""
    # Use a 128-bit hash of the basket set, which is too large to collect for very frequent items.
    digest = F.array(
        [F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in range(2)]
    )
    items = memberships.groupBy("item").agg(digest.alias("baskets"))
    groups = items.groupBy("baskets").agg(
        F.min("item").alias("group"), F.count("*").alias("group_size")
    )
    return materialize(lookup(items, groups, ["baskets"]).drop("baskets"))


def _cooccurring_pairs(memberships: DataFrame) -> DataFrame:
    """Return the distinct (`item`, `partner`) pairs that share a basket, including self-pairs."""
    return (
        _slices_to_search(memberships, _filter_wide_baskets(memberships))
        .select("item", F.explode("partners").alias("partner"))
        .distinct()
    )


def _select_anchor_baskets(memberships: DataFrame) -> DataFrame:
    """Return the anchor baskets of each item that appears in a wide basket. The second anchor may be null."""
    largest = top_n_per_group(
        _filter_wide_baskets(memberships),
        ["item"],
        [F.desc("size"), F.asc("basket")],
        len(ANCHOR_COLUMNS),
    )
    anchors = [
        F.max(F.when(F.col("place") == rank, F.col("basket"))).alias(name)
        for rank, name in enumerate(ANCHOR_COLUMNS, start=1)
    ]
    return materialize(largest.groupBy("item").agg(*anchors))


def _find_partners(
    memberships: DataFrame,
    anchors: DataFrame,
    predicate: Column,
    min_non_anchor_support: int = 1,
) -> DataFrame:
    """Find the pairs that satisfy `predicate` in each item's non-anchor baskets.

    `searched` counts the shared non-anchor baskets, and `anchored` counts the item's anchors containing the partner.
    """
    is_anchor = F.col("basket").isin(*map(F.col, ANCHOR_COLUMNS)).eqNullSafe(True)
    pairs = (
        _slices_to_search(
            memberships,
            lookup(_filter_wide_baskets(memberships), anchors, ["item"]).filter(
                ~is_anchor
            ),
        )
        .select("item", F.explode("partners").alias("partner"))
        .filter(predicate)
        .groupBy("item", "partner")
        .agg(F.count("*").alias("searched"), F.lit(0).alias("anchored"))
        .filter(F.col("searched") >= min_non_anchor_support)
    )
    pairs = lookup(pairs, anchors, ["item"])
    for anchor in ANCHOR_COLUMNS:
        anchor_items = _filter_wide_baskets(memberships).selectExpr(
            f"basket AS {anchor}", "item AS partner", "1 AS holds"
        )
        joined = lookup(pairs, anchor_items, [anchor, "partner"])
        pairs = joined.withColumn(
            "anchored", F.col("anchored") + F.zeroifnull("holds")
        ).drop("holds")
    return pairs.select("item", "partner", "searched", "anchored")


def _slices_to_search(memberships: DataFrame, probes: DataFrame) -> DataFrame:
    """Return short `partners` arrays per `item`, from its narrow baskets and the wide baskets listed in `probes`."""
    narrow_baskets = (
        memberships.filter(F.col("size") <= MAX_ITEMS_PER_SLICE)
        .groupBy("basket")
        .agg(F.collect_list("item").alias("partners"))
    )
    narrow_partners = narrow_baskets.select(
        F.explode("partners").alias("item"), "partners"
    )

    slice_count = F.ceil(F.col("size") / MAX_ITEMS_PER_SLICE)
    slices = (
        _filter_wide_baskets(memberships)
        .groupBy("basket", F.pmod(F.hash("item"), slice_count).alias("slice"))
        .agg(F.collect_list("item").alias("partners"))
    )
    slice_ids = F.explode(F.sequence(F.lit(0), slice_count - 1)).alias("slice")
    slice_probes = probes.repartition("basket", "item").select(
        "basket", "item", slice_ids
    )
    return narrow_partners.union(
        lookup(slice_probes, slices, ["basket", "slice"], "inner").select(
            "item", "partners"
        )
    )


def _generate_candidate_itemsets(previous_level: DataFrame, size: int) -> DataFrame:
    """Generate the itemsets of `size` items whose subsets of `size - 1` items are all in `previous_level`."""
    heads = previous_level.select(
        F.col("items")[0].alias("head"), F.slice("items", 2, size - 2).alias("overlap")
    )
    tails = previous_level.select(
        F.slice("items", 1, size - 2).alias("overlap"), "items"
    )
    candidates = heads.join(tails, "overlap").select(
        F.array_prepend("items", F.col("head")).alias("items")
    )
    for omitted_index in range(1, size - 1):
        subset = F.array(
            *[F.col("items")[index] for index in range(size) if index != omitted_index]
        )
        candidates = candidates.join(
            previous_level.select(F.col("items").alias("subset")),
            subset == F.col("subset"),
            "left_semi",
        )
    return candidates


def _holders(memberships: DataFrame, itemsets: DataFrame, size: int) -> DataFrame:
    """Return one row per itemset and basket containing it. Prefixes shared by several itemsets are joined once."""
    item_columns = [f"item_{index}" for index in range(size)]
    candidates = itemsets.select(
        *[F.col("items")[index].alias(name) for index, name in enumerate(item_columns)]
    )
    matches = memberships.select("basket", F.col("item").alias(item_columns[0]))
    for depth, next_column in enumerate(item_columns[1:], start=1):
        extended = lookup(
            matches,
            candidates.select(item_columns[: depth + 1]).distinct(),
            item_columns[:depth],
            "inner",
        )
        basket_items = memberships.select("basket", F.col("item").alias(next_column))
        matches = lookup(extended, basket_items, ["basket", next_column], "left_semi")
    return matches.select("basket", F.array(item_columns).alias("items"))

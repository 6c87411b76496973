"""Compare the members of candidate groups and cluster linked items without materializing all pairs.

Each group is split into blocks of bounded size, and each pair of blocks forms a *tile* that any task can process.
This spreads even a skewed group with a third of all rows across the executors. A tile emits one row per linked
member, with its link count and one member it is connected to. That is enough to compute total link counts and
connected components.

Items so close to a common centre that every pair must link form a *core*. Links within a core are counted without
pairwise comparison, so a very large group of near-duplicates takes linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.arrays import rebatch_by_key
from tierhouse.operators.graphs import connected_components
from tierhouse.operators.joins import lookup
from tierhouse.operators.normalize import stack
from tierhouse.session import materialize

BLOCK_ROWS = 512
BLOCK_BYTES = 2 << 20

_TILE = ("group", "low", "high")
# Up to this many `loose` blocks, comparing all of a group's tiles is cheaper than trying to prune them.
_CROWDED_BLOCKS = 8


class Tile(NamedTuple):
    """A pair of blocks: their `members`, `left` and `right` row indices, and an `undecided` mask of pairs to compare."""

    group: int
    members: pa.RecordBatch
    left: np.ndarray
    right: np.ndarray
    undecided: np.ndarray


# Returns a mask of the tile's undecided pairs that link. Each pair must be reported by at most one group.
Comparison = Callable[[Tile], np.ndarray]
# Either `find_links` or `find_connections`.
Search = Callable[[DataFrame, Comparison, int], DataFrame]


def find_links(items: DataFrame, compare: Comparison, block_rows: int) -> DataFrame:
    """Return rows with a `key`, a partial count of its `links` and a `root` key that it is connected to.

    `items` must be materialized and have one row per key, with its `copies`, its size in `bytes`, the distinct
    `groups` it belongs to, a nullable `core`, and any columns that `compare` reads.
    """
    return _find_tile_links(_places_in_tiles(items, block_rows), items, compare)


def find_connections(
    items: DataFrame, compare: Comparison, block_rows: int
) -> DataFrame:
    """Like `find_links`, but for connectivity only: the components are the same, but `links` counts are not exact.

    Each block of a large group is first compared with itself and the group's *hub*, the item with the highest
    `centrality`. This takes linear time and connects most near-duplicates. The resulting components then serve as
    cores, so only the remaining items are compared with all other members.
    """
    large_groups = materialize(
        _count_blocks_per_group(_group_memberships(items, block_rows)).filter(
            F.col("loose") > _CROWDED_BLOCKS
        )
    )
    if not large_groups.isEmpty():
        links = _find_tile_links(_assign_hub_tiles(items, large_groups), items, compare)
        cores = connected_components(links.select("key", "root")).toDF("key", "core")
        items = materialize(lookup(items.drop("core"), cores, ["key"]))
    return find_links(items, compare, block_rows)


def find_link_components(items: DataFrame, links: DataFrame) -> DataFrame:
    """Return `class_id`, `n_links` and the representative flag `leads` for each linked or duplicated key.

    `items` has each `key` with its `copies` and their minimum id as `first_id`. A component's `class_id` is its
    minimum id, and the key with that id is its representative. Ties are broken by the smallest key.
    """
    components = connected_components(links.select("key", "root")).withColumnRenamed(
        "node", "key"
    )
    members = materialize(
        stack(
            [
                items.selectExpr("key", "first_id", "copies - 1 AS links"),
                links.drop("root"),
                components,
            ]
        )
        .groupBy("key")
        .agg(
            F.min("first_id").alias("first_id"),
            F.sum("links").alias("n_links"),
            F.coalesce(F.min("component"), "key").alias("component"),
        )
        .filter("n_links > 0")
    )
    representatives = members.groupBy("component").agg(
        F.min(F.struct(F.isnull("first_id"), "first_id", "key")).alias("top")
    )
    return lookup(members, representatives, ["component"]).selectExpr(
        "key", "top.first_id AS class_id", "n_links", "key = top.key AS leads"
    )


def _find_tile_links(
    assignments: DataFrame, items: DataFrame, compare: Comparison
) -> DataFrame:
    """Return the links within the tiles defined by `assignments`, plus the links within cores."""
    members = assignments.join(items.drop("groups", "bytes"), "key")
    # Partition by range, since hash partitioning would often put several large tiles in one task.
    tiles = members.repartitionByRange(*_TILE).sortWithinPartitions(*_TILE, "key")
    tile_links = tiles.mapInArrow(
        partial(_summarise_tiles, compare=compare),
        "key binary, root binary, links long",
    )

    core_members = items.filter("core IS NOT NULL").select("key", "core", "copies")
    cores = core_members.groupBy("core").agg(
        F.min("key").alias("root"), F.sum("copies").alias("total")
    )
    core_links = lookup(core_members, cores, ["core"], "inner").selectExpr(
        "key", "root", "total - copies AS links"
    )
    return materialize(tile_links.union(core_links.filter("links > 0")))


def _group_memberships(items: DataFrame, block_rows: int) -> DataFrame:
    """Return one row per `key` and `group`, with the `weight` that the item adds to a block."""
    weight = F.least(
        F.greatest("bytes", F.lit(BLOCK_BYTES // block_rows)), F.lit(BLOCK_BYTES)
    )
    return items.select(
        "key", "core", weight.alias("weight"), F.explode("groups").alias("group")
    )


def _count_blocks_per_group(memberships: DataFrame) -> DataFrame:
    """Return the block counts for each `group` with more than one member.

    If the largest core exceeds half a block, it becomes the `main` core and gets its own `tight` blocks, which are
    compared only with the remaining `loose` blocks. They need not be larger than those, which keeps their tiles small.
    """
    is_large_core = F.col("core").isNotNull() & (F.col("weight") > BLOCK_BYTES // 2)
    loose_weight = F.col("weight") - F.zeroifnull("main.weight")
    core_block_bytes = F.least(
        F.greatest(loose_weight, F.lit(BLOCK_BYTES // 8)), F.lit(BLOCK_BYTES)
    )
    return (
        memberships.groupBy("group", "core")
        .agg(F.count("*").alias("members"), F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.sum("members").alias("members"),
            F.max(F.when(is_large_core, F.struct("weight", "core"))).alias("main"),
            F.sum("weight").alias("weight"),
        )
        .filter("members > 1")
        .select(
            "group",
            F.col("main.core").alias("main"),
            F.ceil(loose_weight / BLOCK_BYTES).alias("loose"),
            F.ceil(F.zeroifnull("main.weight") / core_block_bytes).alias("tight"),
        )
    )


def _places_in_tiles(items: DataFrame, block_rows: int) -> DataFrame:
    """Assign each `key` to a `block` per group and return one row for every tile that includes that block."""
    memberships = _group_memberships(items, block_rows)
    in_main_core = F.col("core") == F.col("main")
    member_hash = F.xxhash64("group", "key")
    num_loose = F.col("loose")
    num_tight = F.col("tight")
    return (
        lookup(
            memberships.drop("weight"),
            _count_blocks_per_group(memberships).filter("loose > 0"),
            ["group"],
            "inner",
        )
        .withColumn(
            "block",
            F.when(in_main_core, num_loose + F.pmod(member_hash, num_tight)).otherwise(
                F.pmod(member_hash, num_loose)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_main_core, num_loose).otherwise(num_loose + num_tight)
                    - 1,
                )
            ),
        )
        .selectExpr(
            "key",
            "group",
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
    )


def _assign_hub_tiles(items: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign each member of `groups` to one block and the hub to all. Each block is compared only with itself."""
    memberships = items.select("key", "centrality", F.explode("groups").alias("group"))
    memberships = lookup(
        memberships,
        groups.selectExpr("group", "loose + tight AS blocks"),
        ["group"],
        "inner",
    )
    hubs = memberships.groupBy("group").agg(
        F.max(F.struct("centrality", "key"))["key"].alias("hub")
    )
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    hashed_block = F.array(F.pmod(F.xxhash64("group", "key"), "blocks"))
    return (
        lookup(memberships, hubs, ["group"], "inner")
        .withColumn(
            "block",
            F.explode(
                F.when(F.col("key") == F.col("hub"), all_blocks).otherwise(hashed_block)
            ),
        )
        .selectExpr("key", "group", "block", "block AS low", "block AS high")
    )


def _summarise_tiles(
    batches: Iterator[pa.RecordBatch], compare: Comparison
) -> Iterator[pa.RecordBatch]:
    for members in rebatch_by_key(batches, _TILE):
        tile = _build_tile(members)
        if not tile.undecided.any():
            continue
        left, right = np.nonzero(compare(tile))
        left = tile.left[left]
        right = tile.right[right]
        copies = members["copies"].to_numpy()
        link_counts = np.bincount(left, copies[right], len(copies)) + np.bincount(
            right, copies[left], len(copies)
        )
        if len(rows := np.flatnonzero(link_counts)):
            keys = members["key"]
            roots = _find_component_roots(len(copies), left, right)
            yield pa.record_batch(
                {
                    "key": keys.take(rows),
                    "root": keys.take(roots[rows]),
                    "links": link_counts[rows].astype(np.int64),
                }
            )


def _build_tile(members: pa.RecordBatch) -> Tile:
    group, low, high = (members[name][0].as_py() for name in _TILE)
    blocks = members["block"].to_numpy()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    cores = members["core"].dictionary_encode().indices.fill_null(-1).to_numpy()
    undecided = (cores[left, None] != cores[right]) | (cores[right] < 0)
    return Tile(
        group, members, left, right, np.triu(undecided, 1) if low == high else undecided
    )


def _find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest index in each member's connected component within the tile, using union-find."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots

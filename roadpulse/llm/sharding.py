"""Shards of near equal size that never split a group of equal texts.

Groups are put in an order (by hash of their text) and cut into contiguous
shards. The smallest shard capacity that suffices is found by binary search,
each capacity being checked by filling shards greedily.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The order has 2 ** PLACE_BITS places. Equal texts always share one. What the driver
# holds is one number per place, and one per group in the few places where cuts may fall.
PLACE_BITS = 16


def shard_by_size(docs: DataFrame, n_shards: int, overhead: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's shard and its slot there: (doc_id, size, text_crc32, shard, slot).

    A row's size is its text's UTF-8 bytes plus `overhead`; a null text counts as
    empty. Equal texts land in one shard, so a group of copies larger than an even
    share makes one shard that large and the others share the rest. Slots count
    from 0 without gaps in each shard. Repeated rows and null ids each get a slot.
    An empty table gives no rows. Other columns are not read.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = (
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(content) + F.lit(overhead)).cast("long").alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.xxhash64(content).alias("group"),
        )
        .sortWithinPartitions("group")
        .checkpoint()
    )
    starts, sizes = _units(rows, n_shards)
    cuts = F.lit(np.array([starts[cut] for cut in minimax_cuts(sizes, n_shards) if cut < len(starts)], dtype=np.int64))
    placed = rows.select(
        "doc_id",
        "size",
        "text_crc32",
        F.size(F.filter(cuts, lambda cut: cut <= F.col("group"))).alias("shard"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("part", F.shiftright("row", 33))
    # Rows of a shard stand together in each partition, so a slot is the shard's
    # rows in earlier partitions plus the distance from its first row in this one.
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        placed.groupBy("part", "shard")
        .agg(F.min("row").alias("first"), F.count("*").alias("n"))
        .select("part", "shard", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    return placed.join(runs, ["part", "shard"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first") + F.col("before")).alias("slot")
    )


def _units(rows: DataFrame, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of the order start that cuts may separate, and their sizes.

    These are whole places, but single groups wherever that lets the largest shard be smaller.
    """
    place = F.shiftright("group", 64 - PLACE_BITS)
    table = rows.groupBy(place.alias("place")).agg(F.sum("size").alias("size")).toArrow().sort_by("place")
    starts, sizes = table["place"].to_numpy() << 64 - PLACE_BITS, table["size"].to_numpy()
    whole = np.ones(len(starts), dtype=bool)
    while len(starts):
        # A smaller capacity fails only because of the units that don't fit in where a shard ends.
        split = [i for i in shard_ends(sizes, n_shards, smallest_capacity(sizes, n_shards) - 1) if i < len(starts) and whole[i]]
        if not split:
            break
        places = (starts[split] >> 64 - PLACE_BITS).tolist()
        groups = rows.where(place.isin(places)).groupBy("group").agg(F.sum("size").alias("size")).toArrow()
        starts = np.concatenate([np.delete(starts, split), groups["group"].to_numpy()])
        sizes = np.concatenate([np.delete(sizes, split), groups["size"].to_numpy()])
        whole = np.concatenate([np.delete(whole, split), np.zeros(len(groups), dtype=bool)])
        order = np.argsort(starts)
        starts, sizes, whole = starts[order], sizes[order], whole[order]
    return starts, sizes


def shard_ends(sizes: np.ndarray, n_shards: int, capacity: int) -> list[int]:
    """Where shards end that are filled one after the other; each end once."""
    prefix, ends = np.concatenate([[0], np.cumsum(sizes)]), [0]
    for _ in range(n_shards):
        ends.append(int(np.searchsorted(prefix, prefix[ends[-1]] + capacity, "right")) - 1)
    return sorted(set(ends[1:]))


def smallest_capacity(sizes: np.ndarray, n_shards: int) -> int:
    low, high = int(sizes.max(initial=0)), int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if shard_ends(sizes, n_shards, middle)[-1] == len(sizes) else (middle + 1, high)
    return low


def minimax_cuts(sizes: np.ndarray, n_shards: int) -> list[int]:
    """Where shards 1, 2, ... begin so that the largest shard is as small as can be.

    Cuts that reach this optimum are many; the ones taken keep each shard near an
    even share of what is left.
    """
    prefix = np.concatenate([[0], np.cumsum(sizes)])
    end = len(sizes)

    def reach(start: int, capacity: int) -> int:
        return int(np.searchsorted(prefix, prefix[start] + capacity, "right")) - 1

    low = smallest_capacity(sizes, n_shards)

    # earliest[k]: the first start from which k shards can hold the rest.
    earliest = [end]
    for _ in range(n_shards):
        earliest.append(int(np.searchsorted(prefix, prefix[earliest[-1]] - low, "left")))
    cuts, at = [], 0
    for left in range(n_shards - 1, 0, -1):
        aim = prefix[at] + even_share(sizes[at:], left + 1)
        near = int(np.searchsorted(prefix, aim))
        if near > end or (near > 0 and aim - prefix[near - 1] < prefix[near] - aim):
            near -= 1
        at = min(max(near, at, earliest[left]), reach(at, low))
        cuts.append(at)
    return cuts


def even_share(sizes: np.ndarray, shards: int) -> float:
    """The size of a shard when groups larger than that have shards of their own."""
    rest, left = float(sizes.sum()), shards
    for size in np.sort(sizes)[::-1][: shards - 1]:
        if size <= rest / left:
            break
        rest, left = rest - size, left - 1
    return rest / left

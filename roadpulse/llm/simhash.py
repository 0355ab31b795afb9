"""Near-duplicate texts by SimHash fingerprints, compared bit plane by bit plane.

Two fingerprints that differ in at most r of 64 bits agree on all of at least
p - r of p equal pieces, so they meet in the bucket of one such choice of
pieces. In a bucket the fingerprints are stored as 64 bit planes. Shifting the
planes by k compares every fingerprint with its k-th neighbour, 64 pairs per
machine word: a bitwise counter adds up the planes' differences, and a
comparison ends as soon as all its pairs have exceeded the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.components import connected_components

SEED = 42
# Larger buckets are split into blocks of about this many, and each pair of blocks is a bucket of its own.
BLOCK = 4096


def fingerprint_of(text: str | None, size: int) -> bytes:
    """The 64 bits that most hashes of a text's shingles have set, first bit first."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - size + 1)
    starts = np.concatenate([[0], ends[: n - 1] + 1]).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends[len(words) - n :].tolist())])
    set_in = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        run = np.frombuffer(hashes, np.uint8)[8 * at : 8 * (at + (1 << 16))]
        set_in += np.unpackbits(run.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * set_in > n).tobytes()


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """A text's 64-bit SimHash over its shingles of so many words, repeats included.

    Words are what white space separates, with A-Z lower-cased. A text of fewer
    words is one shingle; null, empty and blank texts have the fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        prints = b"".join(fingerprint_of(t.as_py(), shingle_words) for t in texts)
        return pa.array(np.frombuffer(prints, ">i8").astype(np.int64), pa.int64())

    return fingerprints(text)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (doc_id, fingerprint, component_id).

    Documents are linked when their fingerprints differ in at most `radius`
    bits; component_id is the smallest doc_id that links lead to. Repeated rows
    stay repeated, null ids only get a component through other documents, and
    an empty table gives no rows. Other columns are not read.

    Equal fingerprints are compared once, however many documents have them.
    """
    prints = docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle_words).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(link_fingerprints(distinct.select("fingerprint"), radius))
    named = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    found = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within the radius of each other.

    `prints` has one column of distinct fingerprints. Each bucket gives at most one link per
    fingerprint in it, never all its pairs.
    """
    pieces = radius + 2
    edges = [64 * i // pieces for i in range(pieces + 1)]
    piece_masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(piece_masks, pieces - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    own = F.col(prints.columns[0])
    meeting = F.explode(F.array(*[F.xxhash64(F.lit(i), own.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)]))
    rows = prints.select(own.alias("print"), meeting.alias("bucket"))
    large = rows.groupBy("bucket").count().where(F.col("count") > BLOCK).select("bucket", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("print"), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.xxhash64("bucket", F.least(other, block), F.greatest(other, block)))
    dealt = rows.join(large, "bucket", "left").select("print", F.explode(pairs).alias("bucket")).repartition("bucket")
    return dealt.mapInArrow(lambda batches: _links(batches, radius), "a long, b long").distinct()


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
    if table is None:
        return
    prints, buckets = (table[name].to_numpy() for name in ("print", "bucket"))
    order = np.argsort(buckets, kind="stable")
    prints, buckets = prints[order], buckets[order]
    lead = np.arange(len(prints))  # of each fingerprint, one that it is linked with, or itself
    for left, right in close_pairs(prints, buckets, radius):
        for a, b in zip(left.tolist(), right.tolist()):
            while lead[a] != a:
                lead[a] = a = lead[lead[a]]
            while lead[b] != b:
                lead[b] = b = lead[lead[b]]
            lead[max(a, b)] = min(a, b)
    linked = np.flatnonzero(lead != np.arange(len(prints)))
    yield pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[lead[linked]])], ["a", "b"])


def close_pairs(prints: np.ndarray, buckets: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs within the radius in one bucket; `buckets` is sorted."""
    at = np.arange(len(prints))
    shift = 1
    while len(at):
        if shift & (shift - 1) == 0:  # at 1, 2, 4, ...: go on with the buckets that are larger than that
            _, inverse, sizes = np.unique(buckets[at], return_inverse=True, return_counts=True)
            at = at[sizes[inverse] > shift]
            planes = bit_planes(prints[at])
        if len(at) <= shift:
            return
        same = buckets[at[:-shift]] == buckets[at[shift:]]
        near = np.flatnonzero(within_radius(planes, shift, same, radius))
        yield at[near], at[near + shift]
        shift += 1


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row b holds bit b of all fingerprints, 64 to a word, with a spare word at the end."""
    words = len(prints) // 64 + 2
    bits = np.zeros((64, 64 * words), dtype=np.uint8)
    bits[:, : len(prints)] = np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def within_radius(planes: np.ndarray, shift: int, wanted: np.ndarray, radius: int) -> np.ndarray:
    """Which wanted pairs (i, i + shift) differ in at most `radius` planes."""
    skip, bits = divmod(shift, 64)
    words = len(wanted) // 64 + 1
    padded = np.zeros(64 * words, dtype=bool)
    padded[: len(wanted)] = wanted
    far = ~np.packbits(padded, bitorder="little").view(np.uint64)
    # The counters start so high that difference number radius + 1 carries out of the top one.
    width = radius.bit_length()
    start = (1 << width) - 1 - radius
    counters = [np.full(words, -(start >> i & 1), dtype=np.int64).view(np.uint64) for i in range(width)]
    room = np.zeros(words + 1, dtype=np.uint64)
    for b, plane in enumerate(planes):
        moved = plane[skip : skip + words + 1]
        room[: len(moved)], room[len(moved) :] = moved, 0
        other = room[:-1] >> np.uint64(bits) | room[1:] << np.uint64(64 - bits) if bits else room[:-1]
        carry = plane[:words] ^ other
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        far |= carry
        if b % 8 == 7 and not np.any(~far):
            break
    return np.unpackbits((~far).view(np.uint8), bitorder="little")[: len(wanted)].astype(bool)

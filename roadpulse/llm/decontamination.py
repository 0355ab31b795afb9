"""Finding benchmark passages in documents by a prefix-filtered set join.

An item occurs in a document when a window of its consecutive words does. A
window can only occur where all its shingles do, so it is enough to look for
one of them: the one that is rarest in the whole corpus. Each place where such
a shingle stands is checked for room (the window must fit into the document
around it), then word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.columns import packed, unpacked
from roadpulse.llm.texts import WORD_CHARACTERS, Hasher, Texts, Words, find_words, mix, text_slices

SHINGLE_WORDS = 3
# Items are sent to the tasks in blocks of about this many bytes of text, one block at a time.
BLOCK_BYTES = 4 << 20
# Pairs of a place and a window that are checked at once.
PAIRS = 1 << 20


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each `size` consecutive word hashes."""
    out = words
    for i in range(1, size):
        out = mix(out[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[i:])
    return out


class Lookup:
    """Positions in a sorted array of distinct hashes; a bitmap turns most other hashes away first."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._hashes = hashes
        self._likely = np.zeros(1 << 20, dtype=bool)
        self._likely[hashes & np.uint64(0xFFFFF)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where known hashes stand in `hashes`, and which ones they are."""
        at = np.flatnonzero(self._likely[hashes & np.uint64(0xFFFFF)])
        which = np.minimum(np.searchsorted(self._hashes, hashes[at]), max(0, len(self._hashes) - 1))
        known = self._hashes[which] == hashes[at] if len(self._hashes) else np.zeros(0, dtype=bool)
        return at[known], which[known]


class Windows:
    """All windows of some items: consecutive words as hashes, padded with zeros."""

    def __init__(self, items: list[tuple[str, str]], size: int) -> None:
        rows, owners = [], []
        at = 0
        for texts in text_slices(pa.array([text for _, text in items], pa.string())):
            words = find_words(texts, WORD_CHARACTERS)
            hashes = Hasher().words(texts, words)
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:]), at):
                for start in range(a, max(a + 1, b - size + 1)) if b > a else ():
                    window = np.zeros(size, dtype=np.uint64)
                    window[: min(size, b - a)] = hashes[start : min(start + size, b)]
                    rows.append(window)
                    owners.append(i)
            at += len(texts.offsets) - 1
        every = np.array(rows, dtype=np.uint64).reshape(-1, size)
        self.words, which = np.unique(every, axis=0, return_inverse=True)
        self.lengths = (self.words != 0).sum(axis=1)
        # Window w occurs in the items named by owners[first[w]:first[w + 1]].
        order = np.argsort(which.ravel(), kind="stable")
        self.first = np.searchsorted(which.ravel()[order], np.arange(len(self.words) + 1))
        self.owners = [items[owners[i]][0] for i in order]

    def shingles(self) -> dict[int, np.ndarray]:
        """By shingle size: one row of shingle hashes for each window that has this size."""
        out = {}
        for size in range(1, SHINGLE_WORDS + 1):
            mine = np.minimum(self.lengths, SHINGLE_WORDS) == size
            if mine.any():
                rows = np.array([shingles(row, size) for row in self.words[mine]])
                places = np.arange(rows.shape[1])[None, :] <= (self.lengths[mine] - size)[:, None]
                out[size] = np.flatnonzero(mine), rows, places
        return out


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """`docs` with `n_words`, `n_hit` and `found_items` (ids as sorted strings).

    Words are runs of digits, letters and characters beyond ASCII, with A-Z
    lower-cased. An item's windows are its `window` consecutive words, or all of
    them if it has fewer; n_hit counts the document's words inside any occurrence.

    Null and empty texts have no words and hit nothing. Items without an id or
    without words are left out; repeated ones count once. Repeated documents are
    each judged. Columns of `docs` with the names of new ones are replaced.
    """
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).dropna()
    blocks = max(1, ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES))
    found = docs.select(packed(docs), F.lit(0).cast("long").alias("n_words"), F.array().cast("array<struct<start:int,end:int>>").alias("runs"), F.array().cast("array<string>").alias("ids"))
    content = F.col("row").getField(text)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        windows = Windows(sorted(tuple(row) for row in part.collect()), window)
        prefixes = _rarest_shingles(docs.select(text), windows)
        found = found.withColumn("hits", _matcher(windows, prefixes)(content)).select(
            "row",
            F.col("hits.n_words").alias("n_words"),
            F.concat("runs", "hits.runs").alias("runs"),
            F.array_union("ids", "hits.ids").alias("ids"),
        )
        found = found.checkpoint() if blocks > 1 else found
    # Runs of different blocks may overlap: count each word once, from left to right.
    hit = F.expr(
        "aggregate(array_sort(runs), named_struct('end', 0, 'n', 0L),"
        " (a, r) -> named_struct('end', greatest(a.end, r.end), 'n', a.n + greatest(0, r.end - greatest(a.end, r.start))), a -> a.n)"
    )
    return found.select(*unpacked(docs, {"n_words": F.col("n_words"), "n_hit": hit, "found_items": F.array_sort("ids")}))


def _rarest_shingles(texts: DataFrame, windows: Windows) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By shingle size: the window numbers and, for each, the place of its rarest shingle.

    Shingles are counted over all texts, by task first; what comes back is one
    count per shingle of the windows.
    """
    by_size = windows.shingles()
    known = {size: np.unique(rows[places]) for size, (_, rows, places) in by_size.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = {size: Lookup(hashes) for size, hashes in known.items()}
        totals = {size: np.zeros(len(hashes), dtype=np.int64) for size, hashes in known.items()}
        for batch in batches:
            for _, _, hashes in _word_hashes(batch.column(0)):
                for size in known:
                    _, which = lookups[size].find(shingles(hashes, size))
                    totals[size] += np.bincount(which, minlength=len(totals[size]))
        for size, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), size)), pa.array(seen), pa.array(total[seen])], ["size", "which", "n"])

    counted = texts.mapInArrow(count, "size long, which long, n long").groupBy("size", "which").agg(F.sum("n")).collect() if known else []
    totals = {size: np.zeros(len(hashes), dtype=np.int64) for size, hashes in known.items()}
    for size, which, n in counted:
        totals[size][which] = n
    out = {}
    for size, (numbers, rows, places) in by_size.items():
        frequency = totals[size][np.minimum(np.searchsorted(known[size], rows), len(known[size]) - 1)]
        place = np.where(places, frequency, np.iinfo(np.int64).max).argmin(axis=1)
        out[size] = rows[np.arange(len(rows)), place], numbers, place
    return out


def _word_hashes(column: pa.Array) -> Iterator[tuple[Texts, Words, np.ndarray]]:
    hasher = Hasher()
    for texts in text_slices(column):
        words = find_words(texts, WORD_CHARACTERS)
        yield texts, words, hasher.words(texts, words)


def _matcher(windows: Windows, prefixes: dict):
    """The column function that finds the windows in a column of texts."""

    @F.arrow_udf("struct<n_words: long, runs: array<struct<start: int, end: int>>, ids: array<string>>")
    def match(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = []
        for size, (hashes, numbers, places) in prefixes.items():
            order = np.argsort(hashes, kind="stable")
            distinct, first = np.unique(hashes[order], return_index=True)
            tables.append((size, Lookup(distinct), np.append(first, len(order)), numbers[order], places[order]))
        for column in columns:
            parts = []
            for _, words, hashes in _word_hashes(column):
                owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
                hit, pairs = np.zeros(len(hashes) + 1, dtype=np.int64), set()
                for size, lookup, first, numbers, places in tables:
                    at, which = lookup.find(shingles(hashes, size))
                    for start, window in _joined(at, which, first, numbers, places):
                        _check(start, window, windows, words.first, owner, hashes, hit, pairs)
                parts.append(_hits(words.first, np.cumsum(hit[:-1]) > 0, pairs, windows))
            yield pa.concat_arrays(parts) if parts else pa.array([], HITS)

    return match


HITS = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("ids", pa.list_(pa.string()))])


def _joined(at, which, first, numbers, places) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where each window would start whose rarest shingle stands at one of the places `at`, in bounded runs."""
    matches = first[which + 1] - first[which]
    ends = np.cumsum(matches)
    begin = 0
    while begin < len(at):
        stop = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + PAIRS, "right")))
        n = matches[begin:stop]
        entry = np.arange(n.sum()) + np.repeat(first[which[begin:stop]] - np.cumsum(n) + n, n)
        yield np.repeat(at[begin:stop], n) - places[entry], numbers[entry]
        begin = stop


def _check(start, window, windows: Windows, first, owner, hashes, hit, pairs: set) -> None:
    """Mark the words of the windows that really stand at their starts."""
    length = windows.lengths[window]
    fits = (start >= 0) & (start + length <= len(hashes))
    start, window, length = start[fits], window[fits], length[fits]
    text = owner[start]
    inside = start + length <= first[text + 1]
    for i in range(windows.words.shape[1]):
        start, window, length, text = start[inside], window[inside], length[inside], text[inside]
        if not len(start):
            return
        inside = (i >= length) | (hashes[np.minimum(start + i, len(hashes) - 1)] == windows.words[window, i])
    start, window, length, text = start[inside], window[inside], length[inside], text[inside]
    np.add.at(hit, start, 1)
    np.add.at(hit, start + length, -1)
    pairs.update(np.unique(text * len(windows.lengths) + window).tolist())


def _hits(first: np.ndarray, covered: np.ndarray, pairs: set, windows: Windows) -> pa.Array:
    """One value for each text: its words, the runs of words that are hit, and the items found."""
    runs = find_words(Texts(covered.astype(np.uint8), first), np.arange(256) == 1)
    base = np.repeat(first[:-1], np.diff(runs.first))
    spans = pa.StructArray.from_arrays([pa.array((x - base).astype(np.int32)) for x in (runs.starts, runs.ends)], ["start", "end"])
    ids: list[set] = [set() for _ in first[:-1]]
    for pair in pairs:
        text, window = divmod(pair, len(windows.lengths))
        ids[text].update(windows.owners[windows.first[window] : windows.first[window + 1]])
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(first).astype(np.int64)),
            pa.ListArray.from_arrays(pa.array(runs.first.astype(np.int32)), spans),
            pa.array([sorted(found) for found in ids], pa.list_(pa.string())),
        ],
        ["n_words", "runs", "ids"],
    )

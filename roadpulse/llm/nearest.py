"""Exact top-k inner products by three-phase uniform thresholds.

The dimensions are split into slices, each with its own partial scores. First
every slice names its best vectors for a query; the k-th best full score among
those is a safe cutoff. A vector that reaches the cutoff must reach an equal
share of it in at least one slice, so in the second phase only such entries are
gathered, and in the third their full scores are worked out and ranked.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 2
QUERY_BLOCK, VECTOR_BLOCK = 512, 4096
# Scores of vectors with squared lengths below this never leave 64 bits. Longer ones are compared with Python's integers.
LARGEST_SQUARE = float(1 << 62)


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's k best other vectors: (query_id, rank, vec_id, score).

    Components become floor(scale * x); the score is their integer inner
    product, ties go to the smaller id. Every query meets every vector, in
    blocks of both; a block pair returns at most k rows per query.

    Vectors take no part if they are null, hold null or non-finite components, or
    have a null id. A score among the k best that leaves 64 bits is an error;
    vectors longer than two million are slower to compare, as theirs might.
    Vectors of different dimensions never meet. A query does not
    find rows with its own id; repeated other rows are ranked each. With fewer
    candidates than k, all are returned; without any, the query has no rows.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("is_query")).dropna(subset=["id", "vector"])
    packed = rows.select("id", "vector", F.lit(None).cast("long").alias("cutoff")).mapInArrow(_packer(scale, VECTOR_BLOCK), BLOCK).checkpoint()
    queries = rows.where("is_query").select("id", "vector")

    def compared(asked: DataFrame, work: Callable) -> DataFrame:
        blocks = asked.mapInArrow(_packer(scale, QUERY_BLOCK), BLOCK).select(*[F.col(c).alias(f"q_{c}") for c in BLOCK_COLUMNS])
        best = packed.crossJoin(blocks).mapInArrow(_block_pairs(work, k, scale), "query_id long, vec_id long, score long")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    listed = compared(queries.withColumn("cutoff", F.lit(None).cast("long")), local_lists)
    cutoffs = listed.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("cutoff"))
    ranked = compared(queries.join(cutoffs.distinct(), "id", "left"), sufficient_entries)
    score = F.when(F.col("score") == NO_CUTOFF, F.raise_error(F.lit(TOO_LARGE)).cast("long")).otherwise(F.col("score"))
    return ranked.select("query_id", "rank", "vec_id", score.alias("score"))


BLOCK = "ids binary, numbers binary, cutoffs binary, width int, long boolean"
BLOCK_COLUMNS = ("ids", "numbers", "cutoffs", "width", "long")
# Also stands for scores below 64 bits, which are an error only if they are among the best.
NO_CUTOFF = np.iinfo(np.int64).min
TOO_LARGE = "the score of two vectors doesn't fit into 64 bits"


def _packer(scale: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs usable vectors (id, vector, cutoff) into blocks of at most `size` with equal dimensions.

    Blocks of long vectors hold them as they are, other blocks hold the scaled integers.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            widths = np.diff(offsets)
            ids = batch.column("id").to_numpy()
            cutoffs = batch.column("cutoff").fill_null(NO_CUTOFF).to_numpy()
            for width in np.unique(widths):
                mine = np.flatnonzero(widths == width)
                vectors = values[offsets[mine][:, None] + np.arange(width)]
                with np.errstate(over="ignore", invalid="ignore"):
                    numbers = np.floor(scale * vectors)
                    short = (numbers**2).sum(axis=1) < LARGEST_SQUARE
                long = np.isfinite(vectors).all(axis=1) & ~short
                for is_long, chosen, kept in ((False, mine[short], numbers[short].astype(np.int64)), (True, mine[long], vectors[long])):
                    for at in range(0, len(chosen), size):
                        part = slice(at, at + size)
                        row = [ids[chosen[part]].tobytes(), kept[part].tobytes(), cutoffs[chosen[part]].tobytes()]
                        columns = [*(pa.array([x]) for x in row), pa.array([width], pa.int32()), pa.array([is_long])]
                        yield pa.RecordBatch.from_arrays(columns, list(BLOCK_COLUMNS))

    return pack


def _numbers(data: bytes, width: int, long: bool, scale: int) -> np.ndarray:
    """A block's scaled vectors; those of long ones as Python's integers, which have no largest."""
    if not long:
        return np.frombuffer(data, np.int64).reshape(-1, width)
    # A float whose multiple is beyond all floats is a whole number.
    whole = [math.floor(scale * x) if math.isfinite(scale * x) else scale * int(x) for x in np.frombuffer(data, np.float64).tolist()]
    return np.array(whole, dtype=object).reshape(-1, width)


def _in_64_bits(score: np.ndarray) -> np.ndarray:
    if score.dtype == object:
        if max(score, default=0) > np.iinfo(np.int64).max:
            raise OverflowError(TOO_LARGE)
        score = np.array([max(x, NO_CUTOFF) for x in score], dtype=np.int64)
    return score


def _block_pairs(work: Callable, k: int, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pair = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if pair["width"] != pair["q_width"]:
                    continue
                ids, query_ids, cutoffs = (np.frombuffer(pair[name], np.int64) for name in ("ids", "q_ids", "q_cutoffs"))
                numbers, queries = (_numbers(pair[f"{side}numbers"], pair["width"], pair[f"{side}long"], scale) for side in ("", "q_"))
                query, found, score = work(partial_scores(queries, numbers), cutoffs, k)
                other = query_ids[query] != ids[found]
                query, found, score = query[other], ids[found][other], _in_64_bits(score[other])
                order = np.lexsort((found, ~score, query))
                query, found, score = query[order], found[order], score[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < k
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[query[best]]), pa.array(found[best]), pa.array(score[best])], ["query_id", "vec_id", "score"])

    return compare


def partial_scores(queries: np.ndarray, numbers: np.ndarray) -> list[np.ndarray]:
    """One array of exact inner products (query, vector) for each slice of the dimensions."""
    edges = [queries.shape[1] * i // SLICES for i in range(SLICES + 1)]
    if object in (queries.dtype, numbers.dtype):
        return [queries[:, a:b].astype(object) @ numbers[:, a:b].T.astype(object) for a, b in zip(edges, edges[1:])]
    longest = [np.sqrt((side.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for side in (queries, numbers)]
    # No partial sum exceeds the product of the lengths; below 2 ** 53 floating point is exact, and much faster.
    exact = np.float64 if longest[0] * longest[1] < 1 << 52 else np.int64
    return [(queries[:, a:b].astype(exact) @ numbers[:, a:b].T.astype(exact)).astype(np.int64) for a, b in zip(edges, edges[1:])]


def local_lists(slices: list[np.ndarray], cutoffs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Full scores of each slice's own best vectors; one more than k, as a query may find itself."""
    n = min(k + 1, slices[0].shape[1])
    best = np.concatenate([np.argpartition(-part, n - 1, axis=1)[:, :n] for part in slices], axis=1)
    pairs = np.unique(np.arange(len(best))[:, None] * slices[0].shape[1] + best)
    query, found = np.divmod(pairs, slices[0].shape[1])
    return query, found, sum(part[query, found] for part in slices)


def sufficient_entries(slices: list[np.ndarray], cutoffs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Full scores, where they reach the cutoff, of all entries with an equal share of it in some slice."""
    every = cutoffs == NO_CUTOFF
    share = (cutoffs // len(slices))[:, None]
    enough = np.repeat(every[:, None], slices[0].shape[1], axis=1)
    for part in slices:
        enough |= (part >= share).astype(bool)
    query, found = np.nonzero(enough)
    score = sum(part[query, found] for part in slices)
    reached = (score >= cutoffs[query]).astype(bool) | every[query]
    return query[reached], found[reached], score[reached]

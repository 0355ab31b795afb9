"""How probable whole texts are: by the context tree, and by word frequencies for comparison.

The vocabulary of a corpus has no bound, nor has its context tree, so neither
ever travels as a whole. Each block of texts asks for the counts of its own
words: hashes go to the task that adds up their bucket, which answers each
block. A word found in many blocks is asked for once by each, however often it
occurs there. In the same way each block asks for the probabilities of its own
runs of bytes.

Requests and answers name neither side's words again: a block works out from its
texts, when the answers are there, which of them belongs to which word and run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from roadpulse.llm import context_tree
from roadpulse.llm.context_tree import Mixture
from roadpulse.llm.texts import NOT_SPACE, Hasher, Texts, find_words, text_slices

# Texts that share one request for word counts: so many bytes together, where each text counts for some more.
BLOCK_BYTES = 1 << 25
TEXT_BYTES = 1 << 12
# Bytes of text for each bucket of words or runs, once there are more than the session has shuffle partitions.
BUCKET_BYTES = 1 << 26
# Added to every word's count, and once more for all words never seen.
SMOOTHING = 0.1

BLOCKS = (
    "block long, learnt long, others binary, texts binary,"
    " words array<struct<bucket: int, hashes: binary, counts: binary>>, runs array<struct<bucket: int, runs: binary, counts: binary>>"
)


def score_texts(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """`docs` without its text but with `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

    `learn` marks the rows whose texts both models learn from. `score` is the
    context tree's log10 probability of the text with its end, A-Z lower-cased;
    `base_score` is that of its words and one end, each taken by itself, with
    `n_known` of them seen in `train_tokens` training words and ends.

    Null texts count as empty: an end and nothing else. Rows where `learn` is
    null are scored only. Repeated rows count and are scored each; an empty table
    gives no rows. Other columns pass through; those with the names of new ones
    are replaced. Words are told apart by 64-bit hashes.
    """
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    others = [name for name in docs.columns if name not in (text, *new)]
    rows = docs.select(*others, F.coalesce(learn, F.lit(False)).alias(" learn"), F.col(text).alias(" text"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    blocks = rows.mapInArrow(_summarise(buckets), BLOCKS).checkpoint()
    asked = blocks.select("block", F.explode("words").alias("word")).select("block", "word.*")
    answers = asked.groupBy("bucket").applyInArrow(_add_up, "block long, bucket int, counts binary, tokens long, words long").checkpoint()
    tokens, words = answers.agg(F.sum("tokens"), F.sum("words")).first()
    ends = blocks.agg(F.sum("learnt")).first()[0] or 0
    train_tokens, vocabulary = (tokens or 0) + ends, (words or 0) + (ends > 0)
    runs = blocks.select("block", F.explode("runs").alias("run")).select("block", "run.*")
    likely = runs.groupBy("bucket").applyInArrow(_look_up(_shared_contexts(runs)), "block long, bucket int, log10 binary")
    likely = likely.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "log10"))).alias("likely"))
    answered = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "counts"))).alias("answers"))
    schema = StructType(docs.select(*others).schema.fields)
    for name, kind in zip(new, (LongType(), LongType(), LongType(), DoubleType(), DoubleType())):
        schema = schema.add(name, kind)
    finish = _finish(train_tokens, vocabulary, ends, buckets)
    return blocks.drop("words", "runs").join(answered, "block", "left").join(likely, "block").mapInArrow(finish, schema)


def _summarise(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row for each block of texts, with its words and its runs of bytes once each, by bucket."""
    edges = np.array([(i << 64) // buckets for i in range(buckets)], dtype=np.uint64)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, block = Hasher(), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in _blocks(batch):
                learn = part.column(" learn").to_numpy(zero_copy_only=False).astype(bool)
                hashes, lengths = _hash_words(hasher, part.column(" text"))
                distinct = np.unique(hashes)
                counts = np.bincount(context_tree.finder(distinct)(hashes[np.repeat(learn, lengths)]), minlength=len(distinct))
                cuts = [*np.searchsorted(distinct, edges).tolist(), len(distinct)]
                runs, seen = context_tree.count_runs(_with_flags(part.column(" text"), learn))
                order, ends = _by_bucket(runs, buckets)
                runs, seen = runs[order], seen[order]
                row = {
                    "block": block,
                    "learnt": int(learn.sum()),
                    "others": _pack_table(part.drop_columns([" learn", " text"])),
                    "texts": _squeeze(np.frombuffer(_pack_table(part.select([" text"])), np.uint8)),
                    "words": [
                        {"bucket": i, "hashes": distinct[a:b].tobytes(), "counts": _squeeze(counts[a:b])}
                        for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
                        if b > a
                    ],
                    "runs": [
                        {"bucket": i, "runs": _squeeze(np.diff(runs[a:b], prepend=np.uint64(0))), "counts": _squeeze(seen[a:b])}
                        for i, (a, b) in enumerate(zip(ends, ends[1:]))
                        if b > a
                    ],
                }
                yield pa.RecordBatch.from_pylist([row], BLOCK_SCHEMA)
                block += 1

    return summarise


BLOCK_SCHEMA = pa.schema(
    [
        ("block", pa.int64()),
        ("learnt", pa.int64()),
        ("others", pa.binary()),
        ("texts", pa.binary()),
        ("words", pa.list_(pa.struct([("bucket", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())]))),
        ("runs", pa.list_(pa.struct([("bucket", pa.int32()), ("runs", pa.binary()), ("counts", pa.binary())]))),
    ]
)


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = pc.fill_null(pc.binary_length(batch.column(" text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    block = np.cumsum(sizes + TEXT_BYTES) // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def _hash_words(hasher: Hasher, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, text after text, and how many each text has."""
    hashes, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for texts in text_slices(column):
        words = find_words(texts, NOT_SPACE)
        hashes.append(hasher.words(texts, words))
        lengths.append(np.diff(words.first))
    return np.concatenate(hashes), np.concatenate(lengths)


def _by_bucket(runs: np.ndarray, buckets: int) -> tuple[np.ndarray, list[int]]:
    """The order of runs by bucket, and where each bucket starts in it."""
    bucket = context_tree.bucket_of(runs, buckets)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()


def _with_flags(column: pa.Array, flags: np.ndarray) -> Iterator[tuple[Texts, np.ndarray]]:
    at = 0
    for texts in text_slices(column):
        n = len(texts.offsets) - 1
        yield texts, flags[at : at + n]
        at += n


def _runs(data: bytes) -> np.ndarray:
    return np.cumsum(_unsqueeze(data, np.uint64), dtype=np.uint64)


def _all_runs(asked: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The runs each block asks for, and all of them once with their counts."""
    runs = [_runs(x.as_py()) for x in asked["runs"]]
    return runs, *context_tree.add_counts(runs, [_unsqueeze(x.as_py(), np.int64) for x in asked["counts"]])


def _shared_contexts(runs: DataFrame) -> Mixture:
    """What the shortest contexts say, which runs of many buckets have in common."""

    def sums(asked: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("name", "made", "ones", "code"), context_tree.shared_sums(*_all_runs(asked)[1:]))))

    parts = runs.groupBy("bucket").applyInArrow(sums, "name long, made double, ones double, code double")
    # A context has at most 256 longer ones. Adding them up in order gives the same sum every time.
    code = F.aggregate(F.sort_array(F.collect_list("code")), F.lit(0.0), lambda total, x: total + x)
    table = parts.groupBy("name").agg(F.sum("made").alias("made"), F.sum("ones").alias("ones"), code.alias("code")).toArrow().sort_by("name")
    return context_tree.mix_shared(*(table[name].to_numpy() for name in ("name", "made", "ones", "code")))


def _look_up(shared: Mixture) -> Callable[[pa.Table], pa.Table]:
    """Work out the probabilities of one bucket's runs, and answer each block."""

    def look_up(asked: pa.Table) -> pa.Table:
        runs, known, counts = _all_runs(asked)
        log10 = context_tree.log10_of_runs(known, counts, shared).astype(np.float32)
        find = context_tree.finder(known)
        return pa.table({"block": asked["block"], "bucket": asked["bucket"], "log10": pa.array([_squeeze(log10[find(x)]) for x in runs], pa.binary())})

    return look_up


def _add_up(asked: pa.Table) -> pa.Table:
    """Sum the counts of one bucket's words over all blocks, and answer each block in its own order."""
    hashes = [np.frombuffer(x.as_py(), np.uint64) for x in asked["hashes"]]
    counts = np.concatenate([_unsqueeze(x.as_py(), np.int64) for x in asked["counts"]])
    distinct, which = np.unique(np.concatenate(hashes), return_inverse=True)
    total = np.bincount(which, counts, len(distinct)).astype(np.int64)
    answers = np.split(total[which], np.cumsum([len(x) for x in hashes])[:-1])
    once = np.zeros(len(hashes), dtype=np.int64)
    tokens, words = once.copy(), once.copy()
    tokens[0], words[0] = total.sum(), np.count_nonzero(total)
    return pa.table({"block": asked["block"], "bucket": asked["bucket"], "counts": [_squeeze(x) for x in answers], "tokens": tokens, "words": words})


def _finish(train_tokens: int, vocabulary: int, ends: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def log10(counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + SMOOTHING) / (train_tokens + SMOOTHING * (vocabulary + 1)))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for row in batch.to_pylist():
                column = pa.ipc.open_stream(_unsqueeze(row["texts"], np.uint8)).read_all()[" text"].combine_chunks()
                hashes, lengths = _hash_words(hasher, column)
                counts = np.concatenate([np.zeros(0, np.int64), *(_unsqueeze(x["counts"], np.int64) for x in row["answers"] or ())])
                counts = counts[context_tree.finder(np.unique(hashes))(hashes)]
                owner = np.repeat(np.arange(len(lengths)), lengths)
                known = np.bincount(owner, counts > 0, len(lengths)).astype(np.int64) + (ends > 0)
                base = np.bincount(owner, log10(counts), len(lengths)) + log10(np.array(ends))
                others = pa.ipc.open_stream(row["others"]).read_all()
                runs = context_tree.count_runs((texts, np.zeros(len(texts.offsets) - 1, bool)) for texts in text_slices(column))[0]
                likely = np.empty(len(runs), np.float32)
                likely[_by_bucket(runs, buckets)[0]] = np.concatenate([_unsqueeze(x["log10"], np.float32) for x in row["likely"]])
                find = context_tree.finder(runs)
                new = {
                    "n_tokens": lengths + 1,
                    "n_known": known,
                    "train_tokens": np.full(len(lengths), train_tokens),
                    "base_score": base,
                    "score": np.concatenate([context_tree.log10_probabilities(texts, find, likely) for texts in text_slices(column)]),
                }
                for name, values in new.items():
                    others = others.append_column(name, pa.array(values))
                yield from others.combine_chunks().to_batches()

    return finish


def _pack_table(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _squeeze(values: np.ndarray) -> bytes:
    """The array, compressed, behind its length in bytes."""
    return len(values.tobytes()).to_bytes(8, "little") + pa.compress(values.tobytes(), "zstd", asbytes=True)


def _unsqueeze(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), kind)

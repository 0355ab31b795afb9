"""The corpus pipeline stage by stage, and the columns that jobs derive from the operators, on small folders of tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from roadpulse.llm import jobs, toxicity
from roadpulse.session import run_dir

PASSAGE = "the quick sensor counts nine red lorries before the old bridge closes"
SHARED = "All rights reserved by the road office"
RUDE = "awful vile words"

# Made-up documents: copies, a shared line, a benchmark passage, null and empty texts, a repeated row, one without an id.
TEXTS = [
    (0, f"First page about tunnels and their lamps\n{SHARED}"),
    (1, f"Second page about ferries and harbour tides\n  {SHARED.upper()} \nwith one more line"),
    (2, f"Someone copied this: {PASSAGE}, word for word"),
    (3, "An unrelated note on snow ploughs in March"),
    (4, "An unrelated note on snow ploughs in March"),
    (5, None),
    (6, ""),
    (3, "An unrelated note on snow ploughs in March"),
    (7, f"{RUDE} about every driver in town, {RUDE}"),
    (None, "A page that nobody gave a number to"),
]
# Names that the operators give to columns of their own.
CLASHES = ["n_words", "n_hit", "found_items", "n_lines", "n_dropped", "fingerprint", "component_id", "row", "document"]


@pytest.fixture(scope="module")
def folder(spark):
    path = run_dir(spark, "small-corpus")
    docs = [(i, t, "en", "web", len(t or ""), *["own"] * len(CLASHES)) for i, t in TEXTS]
    columns = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{name} string" for name in CLASHES)
    spark.createDataFrame(docs, columns).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("b1", PASSAGE), ("b2", "never seen anywhere at all"), (None, "x")], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    # Labels of made-up texts that are not among the documents to judge.
    labels = [(i, int(i % 5 == 0)) for i in range(100, 700)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def kept(frame, docs):
    """(id, text) of the rows that stay, once their other columns are seen to be those that came in."""
    assert frame.schema.names == docs.columns
    rows = frame.collect()
    assert all(row[name] == "own" for row in rows for name in CLASHES)
    return sorted(((row.doc_id, row.text) for row in rows), key=str)


def without(*ids):
    return sorted((row for row in TEXTS if row[0] not in ids), key=str)


def test_toxic_documents_go(spark, folder, docs):
    learnt = spark.createDataFrame(
        [(i, f"{f'news{i % 97} road{i % 89}' if i % 5 else RUDE} town{i % 83}") for i in range(100, 700)], "doc_id long, text string"
    )
    both = docs.unionByName(learnt, allowMissingColumns=True)
    stays = corpus_pipeline.without_toxic(spark, both, folder).where("doc_id < 100 OR doc_id IS NULL")
    assert kept(stays, docs) == without(7)


def test_shared_lines_go(spark, folder, docs):
    got = kept(corpus_pipeline.without_shared_lines(spark, docs, folder), docs)
    # The note is one line that two documents share.
    new = {1: "Second page about ferries and harbour tides\nwith one more line", 4: "", 5: ""}
    assert got == sorted(((i, new.get(i, t)) for i, t in TEXTS), key=str)


def test_one_of_each_group_stays(spark, folder, docs):
    assert kept(corpus_pipeline.without_near_duplicates(spark, docs, folder), docs) == without(4, 6)


def test_benchmark_passages_go(spark, folder, docs):
    assert kept(corpus_pipeline.without_benchmark_passages(spark, docs, folder), docs) == without(2)


def test_every_row_is_encoded(spark, folder, docs):
    tokenizer = Tokenizer.from_str(jobs.tokenizer_definition())
    got = sorted((str(row.doc_id), row.n_tokens, list(row.token_ids)) for row in corpus_pipeline.as_tokens(spark, docs, folder).collect())
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in TEXTS]
    assert got == sorted((str(i), len(x), x) for (i, _), x in zip(TEXTS, ids))


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def result(frame):
    """The rows of documents that have an id, by it."""
    return {row[0]: tuple(row)[1:] for row in frame.collect() if row[0] is not None}


def test_digests_of_tokens(spark, folder):
    tokenizer = Tokenizer.from_str(jobs.tokenizer_definition())
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in TEXTS if i is not None}
    want = {i: (len(x), sha(",".join(map(str, x))), sha(tokenizer.decode(x, skip_special_tokens=False))) for i, x in ids.items()}
    assert result(jobs.token_round_trip(spark, folder)) == want


def test_columns_of_shards(spark, folder):
    rows = jobs.document_shards(spark, folder).collect()
    sizes = sorted((len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for _, t in TEXTS)
    assert sorted((row["size"], row.text_crc32 or 0) for row in rows) == sizes
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    for shard in {row.shard for row in rows}:
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert 0 <= shard < 24 and slots == list(range(len(slots)))


def test_digests_of_benchmark_items(spark, folder):
    got = result(jobs.benchmark_leaks(spark, folder))
    words = {i: len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())) for i, t in TEXTS}
    for i, row in got.items():
        found = ["b1"] if i == 2 else []
        assert row == (words[i], len(PASSAGE.split()) if found else 0, len(found), sha(",".join(found)), bool(found))


def test_fingerprints_in_hex(spark, folder):
    def fingerprint(text: str | None) -> str:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"

    groups = {4: 3, 6: 5}
    assert result(jobs.fingerprint_groups(spark, folder)) == {i: (fingerprint(t), groups.get(i, i)) for i, t in TEXTS if i is not None}


def test_digests_of_kept_text(spark, folder):
    lines = result(jobs.shared_line_removal(spark, folder))
    assert lines[1] == (3, 1, sha("Second page about ferries and harbour tides\nwith one more line"))
    assert lines[4] == (1, 1, sha("")) and lines[5] == lines[6] == (1, 0, sha("")) and lines[3] == (1, 0, sha(TEXTS[3][1]))
    passages = result(jobs.repeated_passage_removal(spark, folder))
    # No text here repeats a hundred bytes.
    assert passages == {i: (len((t or "").encode()), 0, 0, sha(t or "")) for i, t in TEXTS if i is not None}


def test_fit_equals_plain_updates():
    """The fit against the update rule written out for one coordinate at a time."""
    rng = np.random.default_rng(3)
    rows = [np.unique(rng.integers(0, 40, rng.integers(1, 12))) for _ in range(150)]
    labels = np.array([int(3 in row or 17 in row) for row in rows])
    z, n = {}, {}

    def weight(i: int) -> float:
        if abs(z.get(i, 0.0)) <= toxicity.L1:
            return 0.0
        rate = (toxicity.BETA + math.sqrt(n[i])) / toxicity.ALPHA + toxicity.L2
        return -(z[i] - math.copysign(toxicity.L1, z[i])) / rate

    for _ in range(toxicity.PASSES):
        for row, label in zip(rows, labels):
            active = [*row.tolist(), "bias"]
            w = {i: weight(i) for i in active}
            g = 1 / (1 + math.exp(-sum(w.values()))) - label
            for i in active:
                before = n.get(i, 0.0)
                n[i] = before + g * g
                z[i] = z.get(i, 0.0) + g - (math.sqrt(n[i]) - math.sqrt(before)) / toxicity.ALPHA * w[i]
    model = toxicity.fit_ftrl(rows, labels)
    want = {i: weight(i) for i in z if i != "bias" and weight(i)}
    assert want and dict(zip(model.features.tolist(), model.values.tolist())) == pytest.approx(want, rel=1e-5)
    assert model.bias == pytest.approx(weight("bias"))

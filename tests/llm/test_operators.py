"""Each operator against a plain version of its rule, on small rows with nulls, repeats, ties and empty texts."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.llm import bpe, context_tree, decontamination, jobs, line_dedup, nearest, scoring, sharding, simhash, texts, toxicity, url_filter
from roadpulse.llm.components import connected_components

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Columns whose names clash with what operators add or use inside.
DOCS = "doc_id long, text string, row string, n_words long, id int, hash string, n_dropped string"
SPACE = " \t\n\v\f\r"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: odd texts, then random words with shared lines, copies and near copies."""
    rng = random.Random(5)
    words = ["the", "Road", "sensor", "ÉCOLE", "straße", "x1", "and", "light", "counts", "a"]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [line(12) for _ in range(3)]
    out = ["", None, " \n\t", "one", "one two", "\n\n", "K" * 3000, "日本語 " * 50]
    for _ in range(30):
        out.append("\n".join(rng.choice([line(rng.randint(1, 25)), rng.choice(shared).upper() + "  "]) for _ in range(4)))
    out += out[10:14] + [out[15] + " end"]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "r", 7, 1, "h", None) for i, t in rows], DOCS).repartition(3).cache()


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def split_words(text, pattern):
    return re.findall(pattern, (text or "").translate(LOWER))


def test_words_and_hashes():
    column = pa.array(["Ab c", None, "", "c  ab", "ab"])
    parts = list(texts.text_slices(column, max_bytes=4))
    assert [len(p.offsets) - 1 for p in parts] != [5] and sum(len(p.offsets) - 1 for p in parts) == 5
    whole = next(texts.text_slices(column))
    words = texts.find_words(whole, texts.NOT_SPACE)
    a, b, c, d, e = texts.Hasher().words(whole, words)
    assert words.first.tolist() == [0, 2, 2, 2, 4, 5] and a == d == e and b == c != a


@pytest.mark.parametrize("max_keys", [1000, 2])
def test_urls(spark, max_keys):
    urls = ["http://a.com/x/1?q", "HTTPS://WWW.A.com/x/", "http://a.com", "ftp://b.a.com/y#z", "no scheme", None, "", "x://a.com/x/1?q", "http://com/", "http://ba.com/x/"]
    rules = [("a.com", "/x/", "block"), ("www.a.com", "/x/", "allow"), ("com", "/", "allow"), ("a.com", "/y", "block"), (None, "/", "block")]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), max_keys=max_keys).collect()}
    for i, url in enumerate(urls):
        host = path = ""
        if url and "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
            host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in rules if h and f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert got[i] == (host, path, *max(fits, default=(0, None, "allow"))[1:])
    assert url_filter.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string")).where("verdict != 'allow'").isEmpty()


def test_cascade_is_exact_where_filters_err(spark):
    keys = spark.range(20000).select(F.col("id").cast("string").alias("key"))
    listed = keys.where("cast(key as long) % 7 = 0")
    levels = url_filter.build_cascade(listed, keys, 20000)
    assert len(levels) > 2
    assert keys.where(url_filter.member(levels, F.col("key")) != (F.col("key").cast("long") % 7 == 0)).isEmpty()


def test_later_filters_do_not_grow_with_the_corpus(spark):
    keys = spark.range(1_000_000).select(F.col("id").cast("string").alias("key"))
    listed = keys.where("cast(key as long) % 1000 = 0")
    levels = url_filter.build_cascade(listed, keys, 1_000_000)
    held = [sum(int(word).bit_count() for word in level.words.view(np.uint64)) / level.hashes for level in levels]
    assert all(n <= 1500 for n in held)
    assert keys.where(url_filter.member(levels, F.col("key"))).count() == 1000


def test_tokens_and_round_trip(spark, docs, rows):
    definition = jobs.tokenizer_definition()
    library = Tokenizer.from_str(definition)
    extra = [(1000, "a<|endoftext|>b  \n c"), (1001, "\u00a0\u3000x\u0085'll 12½")]
    frame = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    got = by_id(bpe.with_tokens(frame, definition))
    for i, text in [*rows, *extra]:
        assert got[i].token_ids == library.encode(text or "", add_special_tokens=False).ids and got[i].n_tokens == len(got[i].token_ids)
    decoded = by_id(bpe.with_decoded_text(bpe.with_tokens(frame, definition), definition))
    assert all(decoded[i].text == (text or "") for i, text in [*rows, *extra])
    digests = by_id(bpe.with_token_digests(docs, definition))
    assert all(digests[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest() and digests[i].hash == "h" for i, t in rows)


def test_shards(docs, rows):
    got = sharding.shard_by_size(docs, n_shards=5).collect()
    slots, home, content = collections.defaultdict(list), {}, dict(rows)
    for r in got:
        slots[r.shard].append(r.slot)
        assert home.setdefault(content[r.doc_id] or "", r.shard) == r.shard
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_by_size(docs.limit(0), n_shards=5).isEmpty()


def test_cuts_are_minimax():
    rng = np.random.default_rng(3)
    for _ in range(60):
        sizes, shards = rng.integers(0, 30, rng.integers(1, 14)), int(rng.integers(1, 6))
        best = {(0, 0): 0}  # the smallest largest shard for so many groups in so many shards
        for k in range(1, shards + 1):
            for end in range(len(sizes) + 1):
                best[end, k] = min(max(best[a, k - 1], int(sizes[a:end].sum())) for a in range(end + 1) if (a, k - 1) in best)
        cuts = [0, *sharding.minimax_cuts(sizes, shards), len(sizes)]
        assert cuts == sorted(cuts) and max(int(sizes[a:b].sum()) for a, b in zip(cuts, cuts[1:])) == best[len(sizes), shards]


@pytest.mark.parametrize("min_docs", [2, 4])
def test_shared_lines(docs, rows, min_docs):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = collections.defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    got = by_id(line_dedup.drop_shared_lines(docs, min_docs=min_docs))
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < min_docs or min(holders[key(x)]) == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.drop_shared_lines(docs.union(docs)).count() == 2 * len(rows)


@pytest.mark.parametrize("block_bytes", [1 << 22, 60])
def test_benchmark_windows(spark, docs, rows, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    passages = [" ".join(split_words(rows[i][1], pattern)[3:]) for i in (9, 12, 20)]
    items = [*enumerate(passages, 8), (2, "ÉCOLE and"), (3, "x1"), (4, ""), (5, None), (None, "a"), (3, "x1"), (6, "not there at all")]
    windows = collections.defaultdict(set)
    for item, text in items:
        words = split_words(text, pattern)
        for at in range(max(1, len(words) - 3)) if words and item is not None else ():
            windows[tuple(words[at : at + 4])].add(str(item))
    got = by_id(decontamination.find_items(docs, spark.createDataFrame(items, "item_id long, text string"), window=4))
    for i, text in rows:
        words, hit, ids = split_words(text, pattern), set(), set()
        for window, owners in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    ids |= owners
        assert (got[i].n_words, got[i].n_hit, got[i].found_items) == (len(words), len(hit), sorted(ids))


def test_fingerprints_and_groups(docs, rows):
    def fingerprint(text):
        words = (text or "").translate(LOWER).encode().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(text) for i, text in rows}
    got = by_id(simhash.near_duplicates(docs, radius=9))
    assert all(got[i].fingerprint % (1 << 64) == prints[i] for i in prints)
    assert {i: got[i].component_id for i in prints} == components(prints, 9)


def components(prints: dict, radius: int) -> dict:
    group = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("block", [4096, 8])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(200):
        values.append(rng.choice(values) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (rng.randrange(3) == 0) << rng.randrange(64))
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "p long"), radius=2)
    found = {r.node: r.component for r in connected_components(links).collect()}
    want = components({v: v % (1 << 64) for v in signed}, 2)
    assert {v: found.get(v, v) for v in signed} == want


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert connected_components(chain).where("component != 0").isEmpty()


def test_top_k(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.normal(size=5)]) for i in range(40)]
    vectors += [(40 + i, vectors[0][1]) for i in range(5)] + [(60, None), (61, [1.0, None, 1.0, 1.0, 1.0]), (62, [float("nan")] * 5), (63, [float("inf")] * 5), (64, [1.0, 2.0])]
    got = collections.defaultdict(dict)
    for r in nearest.top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(3), F.col("vec_id") % 4 == 0, k=6).collect():
        got[r.query_id][r["rank"]] = (r.vec_id, r.score)
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors[:45]}
    for q in (i for i in whole if i % 4 == 0):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:6]
        assert got[q] == {n: (i, -s) for n, (s, i) in enumerate(best, 1)}
    assert not {60, 61, 62, 63, 64} & got.keys()


def test_top_k_of_long_vectors(spark):
    vectors = [(0, [3e6, 1.0, 0.0]), (1, [1.0, -2.0, 5.0]), (2, [-4e6, 0.5, 0.0]), (3, [0.0, 7.0, 1e300]), (4, [2.5, 1e9, 0.0]), (5, [2.0, 0.0, 0.0])]
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(2)
    got = [(r["rank"], r.vec_id, r.score) for r in nearest.top_k(frame(vectors), F.col("vec_id") == 0, k=4).sort("rank").collect()]
    whole = {i: [int(1024 * x) for x in v] for i, v in vectors}
    best = sorted((-sum(a * b for a, b in zip(whole[0], whole[i])), i) for i in whole if i)[:4]
    assert got == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    for far in (1e30, -1e30):
        with pytest.raises(Exception, match="fit into 64 bits"):
            nearest.top_k(frame([(0, [1.0] * 3), (1, [far] * 3)]), F.col("vec_id") == 0).collect()


def test_shards_are_cut_between_texts(spark, monkeypatch):
    """With few places, as if each held many texts."""
    monkeypatch.setattr(sharding, "PLACE_BITS", 2)
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.expr("repeat(string(id % 200), int(1 + id % 7))").alias("text"))
    rows = sharding.shard_by_size(docs, 5).collect()
    groups = docs.groupBy(F.xxhash64("text").alias("h")).agg(F.sum(F.octet_length("text") + 8).alias("size")).sort("h").collect()
    totals = collections.Counter()
    for r in rows:
        totals[r.shard] += r.size
    assert len(rows) == 300 and max(totals.values()) == sharding.smallest_capacity(np.array([g["size"] for g in groups]), 5)


def test_language_model(docs, rows):
    scored = by_id(scoring.score_texts(docs, learn=F.col("doc_id") % 3 != 0))
    counts = collections.Counter(w for i, t in rows if i % 3 for w in [*(t or "").translate(LOWER).encode().split(), None])
    total = sum(counts.values())
    for i, text in rows:
        words = [*(text or "").translate(LOWER).encode().split(), None]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        r = scored[i]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.hash) == (len(words), sum(w in counts for w in words), total, "h")
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert scored[1].score == scored[0].score


def test_context_tree_is_a_distribution():
    column = pa.array(["abracadabra", "abrac", "", "cad abra"] * 20)
    runs, n = context_tree.count_runs((part, np.ones(len(part.offsets) - 1, bool)) for part in texts.text_slices(column))
    assert n.sum() == 20 * (11 + 5 + 8 + 4)
    contexts = np.unique(runs & np.uint64((1 << 40) - 1))
    every = (np.arange(256, dtype=np.uint64)[:, None] << np.uint64(40) | contexts).ravel()
    runs, n = context_tree.add_counts([runs, every], [n, np.zeros(len(every), np.int64)])
    log10 = context_tree.log10_of_runs(runs, n, context_tree.mix_shared(*context_tree.shared_sums(runs, n)))
    assert (10.0 ** log10.reshape(256, -1)).sum(axis=0) == pytest.approx(1, abs=1e-5)


def test_context_tree_keeps_every_context(spark, docs, rows):
    """Against the rule written out: a tree for each decision, with all contexts and all 256 bytes."""
    depth, made = 5, collections.defaultdict(lambda: [0, 0])

    def decisions(text):
        data = b"\xff" * depth + (text or "").translate(LOWER).encode() + b"\xff"
        for at in range(depth, len(data)):
            for bit in range(8):
                yield (1 << bit | data[at] >> 8 - bit), data[at - depth : at], data[at] >> 7 - bit & 1

    for i, text in rows:
        if i % 3:
            for node, context, outcome in decisions(text):
                for d in range(depth + 1):
                    made[node, context[depth - d :]][outcome] += 1
    own = {k: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi) for k, (a, b) in made.items()}
    longer, code = collections.defaultdict(float), {}
    for key in sorted(made, key=lambda k: -len(k[1])):
        node, context = key
        code[key] = own[key] if len(context) == depth else np.logaddexp(own[key], longer[key]) - math.log(2)
        if context:
            longer[node, context[1:]] += code[key]

    def one(node, context, d=0, estimate=0.5):
        key = node, context[depth - d :]
        if key not in made:
            return estimate
        zeros, ones = made[key]
        estimate = (ones + 0.5) / (zeros + ones + 1)
        trust = 1 if d == depth else math.exp(own[key] - math.log(2) - code[key])
        return estimate if d == depth else trust * estimate + (1 - trust) * one(node, context, d + 1, estimate)

    scored = by_id(scoring.score_texts(docs, learn=F.col("doc_id") % 3 != 0))
    for i, text in rows:
        expected = sum(math.log10(p if outcome else 1 - p) for node, context, outcome in decisions(text) for p in [one(node, context)])
        assert scored[i].score == pytest.approx(expected, rel=1e-5)


def test_context_tree_prefers_usual_texts(spark):
    made = [(i, text, True) for i, text in enumerate(["abracadabra", "abrac", "", "cad abra"] * 20)]
    docs = spark.createDataFrame([*made, (100, "abracad", False), (101, "dcarbaa", False)], "doc_id long, text string, learn boolean")
    scored = by_id(scoring.score_texts(docs, learn=F.col("learn")))
    assert scored[100].score > scored[101].score + 3


def test_toxicity_on_unseen_texts(spark):
    """Made-up texts in which some words mark the label."""
    rng = random.Random(4)
    calm, rude = [f"w{i}" for i in range(60)], ["awful", "nasty", "vile"]
    made = []
    for i in range(700):
        words = [rng.choice(calm) for _ in range(rng.randint(5, 60))]
        if i % 4 == 0:
            words[rng.randrange(5)] = rng.choice(rude)
        made.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([*made, (None, None, None), (900, "", None)], "doc_id long, text string, toxic int").repartition(4)
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").where("doc_id < 500"))
    scores = docs.select("doc_id", "toxic", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()
    unseen = [(r.s >= 0.5) == (r.toxic == 1) for r in scores if r.doc_id and 500 <= r.doc_id < 900]
    assert np.mean(unseen) > 0.95 and all(0 <= r.s <= 1 for r in scores)
    nothing = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").limit(0))
    assert docs.where(toxicity.toxicity_score(F.col("text"), nothing) >= 0.5).isEmpty()


def test_pipeline_on_a_folder(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "lang", "source", "n_tokens", "token_ids"]
    assert 100 < tokens.count() == tokens.select("doc_id").distinct().count() < 200

"""Judging URLs by host and path rules through cascades of Bloom filters.

A Bloom filter never misses a listed key but lets some others pass. Since all
keys that will ever be asked for are known (those of the corpus's own URLs),
a second filter can hold exactly the keys that pass the first one wrongly, a
third the listed keys that pass the second wrongly, and so on until nothing
passes wrongly. Asking the levels in turn is then exact for the whole corpus,
with no join: each task carries a few bits per rule. The first filter gets more
bits per rule the more keys are asked for, so that it lets no more pass wrongly
than are listed: later levels don't grow with the corpus.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log, log2, sqrt
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.columns import ascii_lower, packed, unpacked

BITS_PER_KEY = 10
VERDICTS = ("allow", "block")


class Level(NamedTuple):
    """One Bloom filter: its bits in 64-bit words, and the seed and number of its hashes."""

    words: np.ndarray
    seed: int
    hashes: int

    def positions(self, key: Column) -> list[Column]:
        """The bits that stand for a key, from the two halves of one hash."""
        hashed = F.xxhash64(F.lit(self.seed), key)
        start, step = F.shiftrightunsigned(hashed, 32), hashed.bitwiseAND(F.lit(0xFFFFFFFF))
        return [(start + step * F.lit(i)) % F.lit(64 * len(self.words)) for i in range(self.hashes)]

    def passes(self, key: Column) -> Column:
        words = F.lit(self.words)
        bits = [F.getbit(F.get(words, F.shiftright(at, 6).cast("int")), (at % 64).cast("int")) == 1 for at in self.positions(key)]
        return reduce(lambda a, b: a & b, bits)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty when it is null or has no '://'."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url", max_keys: int = 20_000_000) -> DataFrame:
    """`pages` with each URL's `host`, `path`, the `rule` that decides it and its `verdict`.

    `rules` has the columns host, path and verdict (allow or block). A rule fits
    its host and all subdomains when the URL's path starts with the rule's; the
    longest fitting rule decides, and between equal rules block does. Without
    one, `rule` is null and the verdict is `default`: the URL's keys are in
    neither list. Rules with a null are left out. Null URLs, and ones without
    '://', have an empty host and path. Repeated rows each get their verdict; an
    empty `rules` leaves everything to the default. Columns of `pages` with the
    names of new ones are replaced.

    One pass carries the filters of at most `max_keys` rules (25 MB of bits for
    their first level, 1.8 MB more each time the corpus doubles beyond a hundred keys a rule). Longer lists are judged in several passes, each written
    before the next, so a task's memory doesn't grow with the list.
    """
    host, path = url_parts(F.col("row").getField(url))
    judged = pages.select(packed(pages)).withColumns({"host": host, "path": path, "rule": F.lit(None).cast("string"), "listed": F.lit(None).cast("string")})
    rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        ascii_lower(F.col("host")).alias("host"), "path", "verdict", F.concat(ascii_lower(F.col("host")), "path").alias("key")
    )
    passes = max(1, ceil(rules.count() / max_keys))
    for i in range(passes):
        part = rules.where(F.pmod(F.xxhash64("key"), F.lit(passes)) == i) if passes > 1 else rules
        judged = _judge(judged, part)
        judged = judged.checkpoint() if passes > 1 else judged
    new = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("rule"), "verdict": F.coalesce("listed", F.lit(default))}
    return judged.select(*unpacked(pages, new))


def _judge(judged: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace `rule` and `listed` wherever these rules hold a longer match."""
    shapes = rules.select(F.size(F.split("host", r"\.")), F.char_length("path")).distinct().collect()
    if not shapes:
        return judged
    # Only these cuts of a URL can equal a rule: so many host labels with so many characters of path.
    keys = F.array_distinct(
        F.array_compact(
            F.array(*[F.when(F.char_length("path") >= n, F.concat(F.substring_index("host", ".", -labels), F.left("path", F.lit(n)))) for labels, n in shapes])
        )
    )
    asked = judged.count() * len(shapes)
    universe = judged.select("host", "path").distinct().select(F.explode(keys).alias("key")).distinct()
    lists = {verdict: build_cascade(rules.where(F.col("verdict") == verdict).select("key").distinct(), universe, asked) for verdict in VERDICTS}

    def found(key: Column) -> Column:
        """The key's length, verdict and text if it is listed, else null; the greatest of these decides."""
        verdict = F.when(member(lists["block"], key), "block").when(member(lists["allow"], key), "allow")
        return F.when(verdict.isNotNull(), F.struct(F.char_length(key).alias("length"), verdict.alias("listed"), key.alias("rule")))

    best = F.array_max(F.transform(keys, found))
    longer = F.col("best").isNotNull() & (F.col("rule").isNull() | (F.col("best.length") > F.char_length("rule")))
    return judged.withColumn("best", best).select(
        "row", "host", "path", *[F.when(longer, F.col("best")[name]).otherwise(F.col(name)).alias(name) for name in ("rule", "listed")]
    )


def build_cascade(listed: DataFrame, universe: DataFrame, asked: int) -> list[Level]:
    """Filters that together hold exactly the listed keys among those of `universe` (one column, `key`, each; at most `asked` rows)."""
    levels = [_bloom(listed, 0, asked)]
    # What passes the first filter without being listed; sides are told apart by grouping, not joining.
    passed = universe.where(levels[0].passes(F.col("key"))).select("key", F.lit(0).alias("listed"))
    wrong = passed.unionByName(listed.select("key", F.lit(1).alias("listed"))).groupBy("key").agg(F.max("listed").alias("listed"))
    wrong, held = wrong.where("listed = 0").select("key").checkpoint(), listed
    while not wrong.isEmpty():
        levels.append(_bloom(wrong, len(levels)))
        wrong, held = held.where(levels[-1].passes(F.col("key"))).checkpoint(), wrong
    return levels


def member(levels: list[Level], key: Column) -> Column:
    """Whether a key of the universe is listed: the first level that stops it tells."""
    answer = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        answer = F.when(levels[i].passes(key), answer).otherwise(i % 2 == 1)
    return answer


def _bloom(keys: DataFrame, seed: int, asked: int = 0) -> Level:
    """A filter that lets about as many of `asked` other keys pass wrongly as it holds, or fewer."""
    n = max(1, keys.count())
    bits_per_key = max(BITS_PER_KEY, log2(max(1, asked / n)) / log(2))
    # A key's bits follow from two numbers below the filter's size, whose pairs must outnumber the keys.
    size = max(n * bits_per_key, 4 * sqrt(asked))
    level = Level(np.zeros(ceil(size / 64), dtype=np.int64), seed, round(bits_per_key * log(2)))
    bits = keys.select(F.explode(F.array(*level.positions(F.col("key")))).alias("at"))
    words = bits.groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits"))
    for word, value in words.collect():
        level.words[word] = value
    return level

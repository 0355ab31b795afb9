"""Byte-level BPE encoding and decoding, exact and in linear time.

A piece of text is encoded by taking the longest token at each position, as an
Aho-Corasick automaton finds them all in one pass, and keeping it only if the
merge rules would never join it differently with its left neighbour. Where no
token fits, the encoder steps back one token. Two tokens are compatible when
undoing their merges, last one first, never reveals a pair across their border
that would have merged earlier; that is worked out once per pair and kept.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.columns import packed, unpacked

# How the vocabulary's tokenizer splits text before merging; white space is Unicode's White_Space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"

# Encoded pieces, and checked pairs, that one Python worker remembers.
REMEMBERED = 400_000
# Decoding and digests work through a text's tokens in runs of this many.
RUN = 1 << 16


def byte_characters() -> str:
    """The character that stands for each byte in byte-level vocabulary files.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(spare)) for b in range(256))


class Remembered(dict):
    """Results of a function by argument; when full, it starts afresh."""

    def __init__(self, function: Callable) -> None:
        super().__init__()
        self._function = function

    def __missing__(self, argument):
        if len(self) >= REMEMBERED:
            self.clear()
        result = self[argument] = self._function(argument)
        return result


class OffsetTable:
    """Byte strings by number, end to end in one buffer."""

    def __init__(self, strings: list[bytes]) -> None:
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(s) for s in strings])])

    def join(self, numbers: np.ndarray) -> bytes:
        """The strings of these numbers, concatenated."""
        starts = self.offsets[numbers]
        lengths = self.offsets[numbers + 1] - starts
        ends = np.cumsum(lengths)
        return self.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)].tobytes()


class Bpe:
    """A byte-level BPE vocabulary, read from a tokenizer's JSON text."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        to_byte = {c: chr(b) for b, c in enumerate(byte_characters())}
        vocabulary = {"".join(map(to_byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()}
        merges = [["".join(map(to_byte.__getitem__, side)) for side in pair] for pair in merges]
        # Inside, tokens are numbered by age: the bytes, then each merge in turn.
        tokens = [chr(b) for b in range(256)] + [a + b for a, b in merges]
        number = {token: i for i, token in enumerate(tokens)}
        self._joined = {(number[a], number[b]): 256 + i for i, (a, b) in enumerate(merges)}
        self._halves = [(i, i) for i in range(256)] + list(self._joined)
        self._length = [len(token) for token in tokens]
        self._ids = [vocabulary[token] for token in tokens]
        self._fits = Remembered(self._stay_apart)
        self._matcher = ahocorasick.Automaton()
        for i, token in enumerate(tokens):
            self._matcher.add_word(token, i)
        self._matcher.make_automaton()
        # The longest token that begins each token, for when the token itself doesn't fit.
        self._shorter = [next((number[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in number), -1) for t in tokens]
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._split = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        self._pieces = regex.compile(PIECES)
        self._known = Remembered(self._piece)
        strings = {i: token.encode("latin-1") for token, i in vocabulary.items()} | {i: t.encode() for t, i in self._special.items()}
        listed = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self._bytes = OffsetTable(listed)
        self._decimals = OffsetTable([b"%d," % i for i in range(len(listed))])

    def encode(self, text: str) -> np.ndarray:
        """The text's token ids; special tokens written out in it become their ids."""
        parts = self._split.split(text) if self._split else [text]
        codes = []
        for part in parts:
            if part in self._special:
                codes.append(np.int32(self._special[part]).tobytes())
            else:
                codes.extend(map(self._known.__getitem__, self._pieces.findall(part)))
        return np.frombuffer(b"".join(codes), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of these ids, special tokens included."""
        return b"".join(self._bytes.join(ids[at : at + RUN]) for at in range(0, len(ids), RUN)).decode("utf-8", "replace")

    def digest(self, ids: np.ndarray) -> str:
        """SHA-256 of the decimal ids joined by commas."""
        out = hashlib.sha256()
        for at in range(0, len(ids), RUN):
            run = self._decimals.join(ids[at : at + RUN])
            out.update(run if at + RUN < len(ids) else run[:-1])
        return out.hexdigest()

    def _piece(self, piece: str) -> bytes:
        """The ids of one piece, as the bytes of 32-bit integers."""
        tokens = self._merge(piece.encode("utf-8", "surrogatepass").decode("latin-1"))
        return array("i", map(self._ids.__getitem__, tokens)).tobytes()

    def _merge(self, data: str) -> list[int]:
        """The tokens that merging gives, for bytes written as characters."""
        length, shorter, fits = self._length, self._shorter, self._fits
        longest = [0] * len(data)
        # Matches come by their end, so the last one from a start is its longest.
        for end, token in self._matcher.iter(data):
            longest[end + 1 - length[token]] = token
        reachable = bytearray(b"\1") * (len(data) + 1)
        tokens: list[int] = []
        at, token = 0, longest[0]
        while at < len(data):
            end = at + length[token]
            if reachable[end] and (not tokens or fits[tokens[-1], token]):
                tokens.append(token)
                at = end
                token = longest[at] if at < len(data) else 0
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                reachable[at] = 0
                token = tokens.pop()
                at -= length[token]
        return tokens

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether merging the joint bytes of two tokens gives just these two.

        Merges are undone from the youngest on. `limit` is the age of the merge
        undone last: a pair across the border that merges before it would have won.
        """
        left, right = pair
        limit = len(self._ids)
        while True:
            if self._joined.get((left, right), limit) < limit:
                return False
            # Of two equally old tokens the left one was merged first, so the right one is undone first.
            if left > right:
                if left < 256:
                    return True
                limit, left = left, self._halves[left][1]
            elif right >= 256:
                limit, right = right + 1, self._halves[right][0]
            elif left >= 256:
                limit, left = left, self._halves[left][1]
            else:
                return True


@lru_cache(maxsize=2)
def _loaded(definition: str) -> Bpe:
    """The vocabulary, built once in each Python worker."""
    return Bpe(definition)


def with_tokens(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """`docs` with `n_tokens` and `token_ids` of each whole text; null texts count as empty.

    `definition` is the JSON text of a byte-level BPE tokenizer. Every row is
    encoded on its own, so repeated rows get equal ids and an empty table stays
    empty. Columns of `docs` with the names of new ones are replaced.
    """

    @F.arrow_udf("array<int>")
    def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _loaded(definition)
        for batch in texts:
            yield pa.array([bpe.encode(t or "") for t in batch.to_pylist()], pa.list_(pa.int32()))

    tokens = docs.withColumn("token_ids", encoded(F.col(text)))
    return tokens.withColumn("n_tokens", F.size("token_ids").cast("long"))


def with_decoded_text(tokens: DataFrame, definition: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """`tokens` with the text that its ids stand for; null ids give a null text."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _loaded(definition)
        for batch in batches:
            yield pa.array([None if i is None else bpe.decode(np.array(i, dtype=np.int32)) for i in batch.to_pylist()], pa.string())

    return tokens.withColumn(text, decoded(F.col(ids)))


def with_token_digests(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """`docs` with `n_tokens`, `ids_sha256` and `decoded_sha256` instead of the ids themselves.

    The digests (of the decimal ids joined by commas, and of the text decoded
    from them) let two encodings of a corpus be compared without storing either.
    Nulls, repeated rows and clashing names are treated as in `with_tokens`.
    """

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _loaded(definition)
        for batch in texts:
            rows = []
            for text in batch:
                ids = bpe.encode(text.as_py() or "")
                rows.append((len(ids), bpe.digest(ids), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
            counts, encoded, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"],
            )

    judged = docs.select(packed(docs), digests(F.col(text)).alias("digest"))
    new = {name: F.col("digest").getField(name) for name in ("n_tokens", "ids_sha256", "decoded_sha256")}
    return judged.select(*unpacked(docs, new))

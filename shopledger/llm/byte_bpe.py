"""Byte-level BPE by prefix dynamic programming.

The encoding of a piece of text is unique, and so is the last token of each of
its prefixes. A table of these last tokens holds the encodings of all prefixes
at once: following it backwards from any position gives that prefix's tokens.
Appending bytes only extends the table. After an edit it is computed anew from
the edit on, until it runs like the old one.

A token can follow another one exactly if merging their bytes never joins
across the boundary between them. That makes the last token unique.

Defined cases: null and empty texts have no tokens; repeated rows are encoded
alike; ids that are not in the vocabulary cannot be decoded and raise KeyError;
all input columns pass through.
"""

from __future__ import annotations

import base64
import gc
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from shopledger.llm.texts import annotate

# The pattern by which texts are cut into pieces that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES, NO_RANK = regex.compile(SPLIT), 1 << 62

# Distinct words and token pairs remembered by a task; beyond that it forgets them and starts again.
REMEMBERED = 400_000

# Bytes of text whose new words are encoded together. The more words, the more of each is known from the one before.
LEARNT_AT_ONCE = 16 << 20


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A rank file of lines ``base64 rank``, through Spark's readers. Its size is that of a vocabulary."""
    lines = spark.read.text(path).where("value != ''").toLocalIterator()
    return {base64.b64decode(token): int(rank) for token, rank in (line.value.split() for line in lines)}


class Remembered(dict):
    """Results of a function by argument, up to a bounded number."""

    def __init__(self, function, most: int = REMEMBERED):
        self.function, self.most = function, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.function(key)
        return value


class BytePairs:
    """A vocabulary of byte strings with their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.follows = Remembered(self._follows)
        self.whole = Remembered(lambda token: len(self.merge(self.tokens[token])) == 1)
        self.ends = Remembered(lambda token: self._edge(token, -1))
        self.starts = Remembered(lambda token: self._edge(token, 0))
        self.pieces = Remembered(lambda piece: self.encode_piece(piece.encode()))
        self.words = Remembered(lambda word: self._join(" " + word.decode()))
        self.table = PrefixTable(self)

    def merge(self, piece: bytes, parts_left: int = 1) -> list[bytes]:
        """Plain merging: join the neighbours of lowest rank until none can be joined. Used for single tokens only."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > parts_left:
            rank, i = min((self.ranks.get(a + b, NO_RANK), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NO_RANK:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """The parts that stand at one edge of a token while it is merged, each with the rank that ends it."""
        found, part, ended = [], self.tokens[token], NO_RANK
        while True:
            found.append((part, ended))
            if len(part) == 1:
                return found
            ended, part = self.ranks[part], self.merge(part, 2)[side]

    def _follows(self, pair: tuple[int, int]) -> bool:
        """Whether no part at the end of the first token is joined with one at the start of the second.

        Of equal ranks the one further left is joined first.
        """
        for left, left_ends in self.ends[pair[0]]:
            for right, right_ends in self.starts[pair[1]]:
                joined = self.ranks.get(left + right, NO_RANK)
                if joined < left_ends and joined <= right_ends and joined < NO_RANK:
                    return False
        return True

    def last_token(self, piece: bytes, last: list[int], end: int) -> int:
        """The last token of ``piece[:end]``, given those of all shorter prefixes."""
        for start in range(end - 1, max(0, end - self.longest) - 1, -1):
            token = self.ranks.get(piece[start:end])
            if token is not None and (self.follows[last[start], token] if start else self.whole[token]):
                return token
        raise ValueError("the vocabulary lacks single bytes")

    def encode_piece(self, piece: bytes) -> bytes:
        """The tokens of one piece; a piece that is a token stays whole."""
        if piece in self.ranks:
            return array("I", [self.ranks[piece]]).tobytes()
        self.table.become(piece)
        return array("I", self.table.tokens()).tobytes()

    def _join(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))

    def learn(self, texts: list[bytes]) -> None:
        """Encode the new pieces of some texts in their own order, in which each shares its beginning with the one before."""
        words = {word for text in texts for word in text.split(b" ")[1:]}.difference(self.words)
        if len(self.words) + len(words) > self.words.most:
            self.words.clear()
            self.pieces.clear()
        for piece in sorted({piece for word in words for piece in PIECES.findall(" " + word.decode())}.difference(self.pieces)):
            self.pieces[piece]

    def encode(self, text: bytes) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers.

        A piece ends before any single space, so words between single spaces are
        encoded once and remembered.
        """
        if b"  " in text:
            return self._join(text.decode())
        first, *rest = text.split(b" ")
        return self._join(first.decode()) + b"".join(map(self.words.__getitem__, rest))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class PrefixTable:
    """The last token of every prefix of one piece, kept right under appends and edits."""

    def __init__(self, pairs: BytePairs, piece: bytes = b""):
        self.pairs, self.piece, self.last = pairs, b"", [-1]
        self.append(piece)

    def append(self, more: bytes) -> None:
        self.piece += more
        for end in range(len(self.last), len(self.piece) + 1):
            self.last.append(self.pairs.last_token(self.piece, self.last, end))

    def become(self, piece: bytes) -> None:
        """Hold another piece, keeping what the two have in common at their beginning."""
        same = next((i for i, (a, b) in enumerate(zip(self.piece, piece)) if a != b), min(len(self.piece), len(piece)))
        self.piece = self.piece[:same]
        del self.last[same + 1 :]
        self.append(piece[same:])

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of ``piece[start:end]``; returns how many prefixes were computed anew.

        A last token depends only on those of the ``longest`` prefixes before it, so
        the old table holds again once that many in a row have not changed.
        """
        old, shift = self.last, len(new) - (end - start)
        self.piece = self.piece[:start] + new + self.piece[end:]
        self.last, same = old[: start + 1], 0
        for at in range(start + 1, len(self.piece) + 1):
            self.last.append(self.pairs.last_token(self.piece, self.last, at))
            same = same + 1 if at - shift > end and self.last[at] == old[at - shift] else 0
            if same >= self.pairs.longest:
                self.last += old[at - shift + 1 :]
                return at - start
        return len(self.piece) - start

    def tokens(self, end: int | None = None) -> list[int]:
        """The encoding of the first ``end`` bytes."""
        at, found = len(self.piece) if end is None else end, []
        while at:
            found.append(self.last[at])
            at -= len(self.pairs.tokens[self.last[at]])
        return found[::-1]


def add_tokens(docs: DataFrame, ranks: dict[bytes, int], column: str = "encoded", text: str = "text") -> DataFrame:
    """Add ``column.ids``: the text's token ids, packed as little-endian unsigned 32-bit integers."""
    def start():
        gc.collect()  # frees what an earlier task of this worker remembered, which refers to itself
        pairs = BytePairs(ranks)

        def encode(texts: list[bytes]):
            pairs.learn(texts)
            return [pa.array([pairs.encode(t) for t in texts], pa.binary())]
        return encode
    return annotate(docs, column, "ids binary", start, text, LEARNT_AT_ONCE)


def add_bytes(docs: DataFrame, ranks: dict[bytes, int], ids: str = "ids", column: str = "decoded") -> DataFrame:
    """Add ``column.bytes``: what packed token ids stand for."""
    def start():
        pairs = BytePairs(ranks)
        return lambda packed: [pa.array([pairs.decode(p) for p in packed], pa.binary())]
    return annotate(docs, column, "bytes binary", start, ids)

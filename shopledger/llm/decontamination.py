"""Benchmark texts that stand verbatim in training documents.

Training documents are cut into shards as they are read. Each shard gets a
suffix array of its words, in which every suffix of the benchmark texts is
looked up by binary search. That gives all places where a window of benchmark
words stands in a document, and how far each match goes on.

Most training words cannot be part of a match. The suffix array is therefore
built over the stretches in which every three words (or fewer, if the shortest
window is shorter) also follow one another in a benchmark text; a stretch ends
in a separator that matches nothing.

The benchmark is stored in blocks of bounded size in the shared folder. Each task
reads one block at a time for the documents that it holds, so neither the driver
nor a task ever has the whole benchmark, and no document leaves its task.

Defined cases: null and empty texts have no words and are never contaminated; a
null item matches nothing; items with equal words are all reported; repeated
documents are judged alike; with no benchmark every document is clean; very long
and very repetitive texts are searched whole; all input columns pass through.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.texts import BYTES_AT_ONCE, annotate, free_name, letter_words, located
from shopledger.session import scratch_location

WINDOW_WORDS = 13

# Bytes of benchmark text searched for in one pass. An item longer than this is a block of its own.
BLOCK_BYTES = 16 << 20
BYTES_PER_BLOCK = 32 << 20  # of documents, for each of several blocks

MATCHES = "n_words long, matches array<struct<item_id:string,word:int,words:int>>"


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the ``depth`` words or more that follow them, by doubling the compared length."""
    rank = np.unique(words, return_inverse=True)[1].astype("i8")
    order, length, n = np.argsort(rank, kind="stable"), 1, len(words)
    while length < min(depth, n) and rank[order[-1]] < n - 1:
        after = np.zeros(n, "i8")
        after[: n - length] = rank[length:] + 1
        pair = rank * (n + 1) + after
        order = np.argsort(pair, kind="stable")
        rank[order] = np.cumsum(np.r_[0, pair[order][1:] != pair[order][:-1]])
        length *= 2
    return order


class Benchmark:
    """The windows of one block of benchmark texts, ready to be looked up."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        texts: dict[tuple[bytes, ...], list[str]] = defaultdict(list)
        for item, text in items:
            if words := tuple(letter_words(text)):
                texts[words].append(item)
        self.ids: dict[bytes, int] = {}
        number = lambda w: self.ids.setdefault(w, len(self.ids) + 1)
        stream, starts, sizes, self.items = [], [], [], []
        for words, names in texts.items():
            size = min(window, len(words))
            for i in range(len(words) - size + 1):
                starts.append(len(stream) + i)
                sizes.append(size)
                self.items.append(names)
            stream += [*map(number, words), 0]
        self.stream = np.array([*stream, *[0] * window], "i8")
        self.starts, self.sizes = np.array(starts, "i8"), np.array(sizes, "i8")
        self.longest = max(map(len, texts), default=0)
        self.shortest = min(sizes, default=window)
        self.seed = min(3, self.shortest)
        self.seeds = np.zeros(1 << 20, bool)
        at = np.arange(max(0, len(stream) - self.seed + 1))
        self.seeds[self._seed_hash(self.stream, at)] = True
        # One entry per distinct window, and the places in the benchmark where it stands.
        rows = np.where(np.arange(window) < self.sizes[:, None], self.stream[self.starts[:, None] + np.arange(window)], 0)
        self.windows, self.window_of = np.unique(rows, axis=0, return_inverse=True) if len(rows) else (rows, self.starts)
        self.window_of = self.window_of.reshape(-1)
        self.window_sizes = (self.windows > 0).sum(axis=1)
        self.places = np.split(np.argsort(self.window_of, kind="stable"), np.cumsum(np.bincount(self.window_of))[:-1]) if len(rows) else []

    def _seed_hash(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        h = np.zeros(len(at), "u8")
        for i in range(self.seed):
            h = (h + words[at + i].astype("u8")) * np.uint64(0x9E3779B97F4A7C15)
        return (h >> np.uint64(44)).astype("i8")

    def stretches(self, words: np.ndarray) -> np.ndarray:
        """Positions of ``words`` that some match may cover."""
        known = words > 0
        whole = known[: len(words) - self.seed + 1].copy()
        for i in range(1, self.seed):
            whole &= known[i : len(words) - self.seed + 1 + i]
        at = np.flatnonzero(whole)
        at = at[self.seeds[self._seed_hash(words, at)]]
        covered = np.zeros(len(words) + 1, "i8")
        np.add.at(covered, at, 1)
        np.add.at(covered, at + self.seed, -1)
        inside = np.flatnonzero(np.cumsum(covered[:-1]))
        run = np.cumsum(np.r_[0, np.diff(inside) > 1]) if len(inside) else inside
        return inside[np.bincount(run)[run] >= self.shortest] if len(inside) else inside

    def search(self, words: np.ndarray, suffixes: np.ndarray, after: bool) -> np.ndarray:
        """Per window, the first suffix that is not below it, or the first one above all that begin with it."""
        span = np.arange(self.windows.shape[1])
        low, high = np.zeros(len(self.windows), "i8"), np.full(len(self.windows), len(suffixes))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            found = words[suffixes[np.minimum(middle, len(suffixes) - 1)][:, None] + span]
            differ = (found != self.windows) & (span < self.window_sizes[:, None])
            first = differ.argmax(axis=1)
            row = np.arange(len(first))
            equal, below = ~differ[row, first], found[row, first] < self.windows[row, first]
            right = open_ & (below & ~equal | equal & after)
            low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
        return low

    def matches(self, words: np.ndarray) -> list[tuple[int, int, int]]:
        """Longest verbatim matches in a shard: position, number of words, index of the benchmark window it begins with."""
        if len(words) < self.seed or not len(self.windows):
            return []
        inside = self.stretches(words)
        if not len(inside):
            return []
        # The stretches side by side, each ended by a zero, and each word's place in the shard.
        gaps = np.flatnonzero(np.diff(inside) > 1) + 1
        origin = np.insert(inside, gaps, -1)
        near = np.r_[np.where(origin < 0, 0, words[origin]), np.zeros(self.windows.shape[1], "i8")]
        suffixes = suffix_array(near[: len(origin)], self.longest)
        low, high = self.search(near, suffixes, False), self.search(near, suffixes, True)
        at, place = self._left_ends(near, suffixes, low, high)
        there, size = self.starts[place], self.sizes[place].copy()
        going = np.arange(len(at))
        while len(going):
            a, b = near[at[going] + size[going]], self.stream[there[going] + size[going]]
            going = going[(a == b) & (a > 0)]
            size[going] += 1
        return list(zip(origin[at].tolist(), size.tolist(), place.tolist()))

    def _left_ends(self, near: np.ndarray, suffixes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the text and windows of the benchmark where equal words begin, but don't go on to the left.

        The places of a window are paired by the word before them, so places inside a longer match are never paired.
        """
        pairs = [(np.zeros(0, "i8"), np.zeros(0, "i8"))]
        for window in np.flatnonzero(high > low):
            places, at = self.places[window], suffixes[low[window] : high[window]]
            before = np.where(self.starts[places] > 0, self.stream[self.starts[places] - 1], 0)
            left = np.where(at > 0, near[at - 1], 0)
            for word in np.unique(left):
                fresh, here = places[(before != word) | (word == 0)], at[left == word]
                pairs.append((np.repeat(here, len(fresh)), np.tile(fresh, len(here))))
        return tuple(map(np.concatenate, zip(*pairs)))


def _store_blocks(benchmark: DataFrame, item: str, text: str, block_bytes: int) -> list[str]:
    """Write the benchmark's items in blocks of about ``block_bytes``; returns their folders."""
    items = benchmark.where(F.col(text).isNotNull()).select(
        F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(text).cast("binary").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(total // block_bytes) + 1
    folder = scratch_location(benchmark.sparkSession, "benchmark")
    block = F.pmod(F.xxhash64("item", "text"), F.lit(n)).cast("int").alias("block")
    items.select("*", block).repartition(n, "block").write.partitionBy("block").parquet(folder)
    return [f"{folder}/block={k}" for k in range(n)]


def _read_block(folder: str) -> list[tuple[str, bytes]]:
    store, path = located(folder)
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return []  # no item fell into this block
    rows = pq.read_table(path, filesystem=store, columns=["item", "text"], partitioning=None)
    return list(zip(rows["item"].to_pylist(), rows["text"].to_pylist()))


def _finder(blocks: list[str], window: int):
    def start():
        read = lru_cache(1)(lambda folder: Benchmark(_read_block(folder), window))

        def find(texts: list[bytes]):
            split = [letter_words(t) for t in texts]
            ends = np.cumsum([len(w) + 1 for w in split])
            matches: list[list[dict]] = [[] for _ in texts]
            for folder in blocks:
                benchmark = read(folder)
                shard = np.concatenate([np.fromiter(map(benchmark.ids.get, [*w, b""], repeat(0)), "i8", len(w) + 1) for w in split])
                for at, size, place in sorted(benchmark.matches(shard)):
                    doc = int(np.searchsorted(ends, at, side="right"))
                    word = at - int(ends[doc - 1] if doc else 0)
                    matches[doc] += [{"item_id": i, "word": word, "words": size} for i in benchmark.items[place]]
            kind = pa.list_(pa.struct([("item_id", pa.string()), ("word", pa.int32()), ("words", pa.int32())]))
            return [pa.array([len(w) for w in split], pa.int64()), pa.array(matches, kind)]
        return find
    return start


def covered_words(matches: Column) -> Column:
    """Number of distinct words inside the matches of one document."""
    reached = F.aggregate(
        F.array_sort(F.transform(matches, lambda m: F.struct(m["word"].alias("word"), (m["word"] + m["words"]).alias("end")))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, m: F.struct((s["n"] + F.greatest(m["end"] - F.greatest(m["word"], s["end"]), F.lit(0))).alias("n"),
                              F.greatest(s["end"], m["end"]).alias("end")))
    return reached["n"].cast("long")


def add_contamination(docs: DataFrame, benchmark: DataFrame, column: str = "contamination", text: str = "text",
                      item: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``column``: n_words, n_hit, items, longest, contaminated and matches.

    A document word is hit if it stands inside ``window`` consecutive words of an
    item, or inside all words of a shorter item. A document is contaminated if a
    twentieth of its words or more are hit. ``matches`` holds each longest
    verbatim match with its item, first document word and length.
    """
    blocks, matched = _store_blocks(benchmark, item, item_text, block_bytes), free_name(docs, "matched")
    # With several blocks, each is read once for as many documents as a task can hold.
    found = annotate(docs, matched, MATCHES, _finder(blocks, window), text, at_once=BYTES_AT_ONCE if len(blocks) == 1 else BYTES_PER_BLOCK)
    n_words, m = F.col(f"{matched}.n_words"), F.col(f"{matched}.matches")
    hit = free_name(found, "hit")
    found = found.withColumn(hit, covered_words(m))
    return found.select(*[found[f"`{c}`"] for c in docs.columns], F.struct(
        n_words.alias("n_words"), F.col(hit).alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform(m, lambda x: x["item_id"]))).alias("items"),
        F.coalesce(F.array_max(F.transform(m, lambda x: x["words"])), F.lit(0)).alias("longest"),
        ((F.col(hit) > 0) & (20 * F.col(hit) >= n_words)).alias("contaminated"), m.alias("matches")).alias(column))

"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints of 64 bits that differ in at most three bits differ in at most
three of their eight bytes, so they share five bytes or more at equal positions.
The inverted index is keyed on positional bytes. Five shared bytes put three of
them into one half of the fingerprint, so every such pair meets under one of the
eight keys made of three bytes of one half. Within a posting list the shared
bytes of a pair are tallied, pairs with fewer than five are dropped, and the
rest are verified by their distance in bits.

Only distinct fingerprints are indexed: a million copies are one entry. From a
posting list comes a spanning forest of its links, never all pairs, so a group
of near copies costs as many links as it has fingerprints.

A list is read by one task. Texts made from one template can crowd under one key,
so a long list is split by two more bytes: the pairs in it that share five bytes
share two of the other five, so each meets again in one of ten finer lists. What
shares five bytes differs in three, which bounds the finer lists.

Defined cases: a null or empty text has fingerprint zero, and such documents are
linked like any others; repeated rows get the same component; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.texts import annotate
from shopledger.session import shared_dir

SHINGLE_WORDS, MAX_BITS = 3, 3
MIN_SHARED_BYTES = 8 - MAX_BITS

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

# Posting lists with more fingerprints than this are split by two more bytes.
LONG_LIST = 10_000


def _mask(places: tuple[int, ...]) -> int:
    """The bytes at these places as a mask, a signed 64-bit integer."""
    return int.from_bytes(bytes(255 if i in places else 0 for i in range(8)), "little", signed=True)


# Three bytes of the lower half or three of the upper half; for each, the same with two of the other five.
KEYS = [three for half in (range(4), range(4, 8)) for three in combinations(half, 3)]
FINER_KEYS = [[three + two for two in combinations(sorted({*range(8)} - {*three}), 2)] for three in KEYS]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if it is set in over half the XXH64 values of the text's shingles."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", len(words) - n + 1)
    ones = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1).sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > len(hashes)).view("<u8")[0])


def add_fingerprint(docs: DataFrame, column: str, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``column.bits``, the fingerprint as a signed 64-bit integer."""
    def start():
        return lambda texts: [pa.array(np.array([fingerprint(t, shingle_words) for t in texts], "u8").view("i8"))]
    return annotate(docs, column, "bits long", start, text)


def spanning_links(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked pairs that connect whatever links of ``values`` connect.

    A search from each value takes its neighbours out of the values not yet
    reached, so every value is reached by one link.
    """
    left, found, queue = np.arange(len(values)), [], []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        at = queue.pop()
        apart = values[left] ^ values[at]
        shared = (apart.view("u1").reshape(-1, 8) == 0).sum(axis=1)
        near = (shared >= MIN_SHARED_BYTES) & (np.bitwise_count(apart) <= MAX_BITS)
        if near.any():
            found += [(at, x) for x in left[near]]
            queue += list(left[near])
            left = left[~near]
    pairs = np.array(found, dtype="i8").reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each run of equal keys; rows come sorted by key."""
    def linked(key, bits, doc):
        edges = np.flatnonzero(key[1:] != key[:-1]) + 1
        starts, ends = np.r_[0, edges], np.r_[edges, len(key)]
        a, b = [], []
        for lo, hi in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
            x, y = spanning_links(bits[lo:hi])
            a.append(doc[lo:hi][x])
            b.append(doc[lo:hi][y])
        if a:
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

    held: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held and held[0][0][0] == new[0][-1]:
            held.append(new)
            continue
        key, bits, doc = (np.concatenate(c) for c in zip(*held, new))
        cut = np.searchsorted(key, key[-1])
        yield from linked(key[:cut], bits[:cut].view("u8"), doc[:cut]) if cut else ()
        held = [[key[cut:], bits[cut:], doc[cut:]]]
    if held:
        key, bits, doc = (np.concatenate(c) for c in zip(*held))
        yield from linked(key, bits.view("u8"), doc)


def near_links(fingerprints: DataFrame, long_list: int = LONG_LIST) -> DataFrame:
    """Links ``a`` > ``b`` between the ids ``doc`` of distinct fingerprints ``bits``."""
    parts = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.xxhash64("mask", F.col("bits").bitwiseAND(F.col("mask"))).alias("key")
    posted = fingerprints.select("bits", "doc", F.posexplode(F.lit([_mask(k) for k in KEYS])).alias("i", "mask")).select("*", key)
    long = posted.groupBy("key").count().where(F.col("count") > long_list).select("key", F.lit(True).alias("long"))
    finer = F.get(F.lit([[_mask(k) for k in keys] for keys in FINER_KEYS]), F.col("i"))
    masks = F.when(F.col("long"), finer).otherwise(F.array("mask"))
    lists = posted.join(long, "key", "left").select("bits", "doc", F.explode(masks).alias("mask")).select(key, "bits", "doc")
    return lists.repartition(parts, "key").sortWithinPartitions("key").mapInArrow(_links, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked ``doc`` can reach, as ``component``.

    Every node's neighbours are joined to its smallest one, first the larger
    neighbours, then the others, until nothing changes. The links of a round are
    checkpointed to the shared folder.
    """
    def smallest(pairs: DataFrame, own: bool) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m") if own else F.col("m"))

    def state(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = links.where("a > b").checkpoint()
    now = state(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(smallest(both, own=True), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a > b").distinct()
        least = smallest(larger, own=False)
        rest = larger.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = rest.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        before, now = now, state(links)
        if now == before:
            return links.groupBy(F.col("a").alias("doc")).agg(F.min("b").alias("component"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", also: tuple[str, ...] = ()) -> DataFrame:
    """Per document its ``fingerprint`` (signed 64 bits) and ``component_id``, the smallest id of its group.

    The columns named in ``also`` are passed through.
    """
    shared_dir(docs.sparkSession)
    marked = add_fingerprint(docs.select(id_col, *also, text), "simhash", text).select(id_col, *also, F.col("simhash.bits").alias("bits")).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min(id_col).alias("doc"))
    grouped = distinct.join(components(near_links(distinct)), "doc", "left").select(
        "bits", F.coalesce("component", "doc").alias("component_id"))
    return marked.join(grouped, "bits").select(id_col, *also, F.col("bits").alias("fingerprint"), "component_id")

"""Shards of equal row counts along a Hilbert curve through the metadata.

Several metadata columns are quantised into cells of about equal share. The
Hilbert curve visits the cells so that neighbours on the curve are neighbours in
all dimensions. Rows sorted by their place on the curve are cut into equal runs;
each run covers a small range of every dimension, so a filter on any of them
skips most files.

Strings are quantised in their own order by the six characters behind the prefix
that all of them share, so that file statistics of a string column are narrow.

Defined cases: null values come first in their dimension; ties on the curve are
ordered by id, then by text checksum; repeated rows are separate rows; with fewer
rows than shards some shards are empty.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.texts import free_name
from shopledger.operators.scans import append_index
from shopledger.session import shared_dir

BITS = 5  # cells per dimension: two to this number


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of cells given as one column per dimension.

    From the highest bit down, each cell's remaining coordinates are reflected
    and swapped into the orientation of the sub-cube that the curve enters; the
    Gray code of the resulting bits is the place on the curve.
    """
    x = cells.astype("i8").T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            inside = (x[i] >> bit) & 1 == 1
            swapped = np.where(inside, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inside, low, swapped)
            if i:
                x[i] ^= swapped
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[n - 1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            place = place << 1 | (x[i] >> bit) & 1
    return place


def _numbers(rows: DataFrame, columns: list[str]) -> list[Column]:
    """Each column as a number in the column's own order."""
    strings = [c for c in columns if dict(rows.dtypes)[c] == "string"]
    ends = rows.agg(*[f(F.col(c)).alias(f"{n}_{c}") for c in strings for n, f in (("low", F.min), ("high", F.max))]).first() if strings else {}
    numbers = []
    for c in columns:
        if c not in strings:
            numbers.append(F.col(c).cast("double"))
            continue
        low, high = (ends[f"{n}_{c}"] or "" for n in ("low", "high"))
        shared = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
        tail = F.rpad(F.hex(F.substr(c, F.lit(shared + 1), F.lit(6)).cast("binary")), 12, "0")
        numbers.append(F.conv(F.substr(tail, F.lit(1), F.lit(12)), 16, 10).cast("double"))
    return numbers


def add_curve(rows: DataFrame, columns: list[str], column: str = "curve", bits: int = BITS) -> DataFrame:
    """Add ``column``, which must be new: each row's place on the Hilbert curve through ``columns``."""
    numbers = _numbers(rows, columns)
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    edges = rows.agg(*[F.percentile_approx(n, shares, 10_000).alias(str(i)) for i, n in enumerate(numbers)]).first()
    edges = [np.unique(e or []) for e in edges]

    @F.pandas_udf("long")
    def place(*values: pd.Series) -> pd.Series:
        cells = [np.where(v.isna(), 0, np.searchsorted(e, v.to_numpy("f8"), side="left")) for e, v in zip(edges, values)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), bits))
    return rows.withColumn(column, place(*numbers))


def add_shards(rows: DataFrame, columns: list[str], order: list[str], n_shards: int) -> DataFrame:
    """Add ``curve``, ``shard`` and ``slot``; shards differ by one row at most, slots count from 0 within a shard.

    ``order`` breaks ties on the curve. The rows should hold metadata only: they
    are sorted and checkpointed. A name that the rows have already gets underscores behind it.
    """
    shared_dir(rows.sparkSession)
    curve, at, shard_name, slot_name = (free_name(rows, name) for name in ("curve", "place", "shard", "slot"))
    placed = append_index(add_curve(rows, columns, curve), [curve, *order], at, 0)
    total = placed.count()
    # The first total % n_shards shards have one row more than the others.
    size, longer = total // n_shards, total % n_shards
    place, split = F.col(at), longer * (size + 1)
    shard = F.when(place < split, F.floor(place / (size + 1))).otherwise(longer + F.floor((place - split) / max(1, size)))
    slot = F.when(place < split, place % (size + 1)).otherwise((place - split) % max(1, size))
    return placed.select(*rows.columns, curve, shard.cast("int").alias(shard_name), slot.cast("long").alias(slot_name))


def write_shards(docs: DataFrame, sharded: DataFrame, keys: list[str], folder: str, rows_per_file: int = 100_000) -> None:
    """Write the documents with their shard and slot, each shard as a folder of files that hold consecutive slots.

    ``sharded`` is a result of :func:`add_shards`; ``keys`` tell its rows, and those of ``docs``, apart. Every file covers
    a short piece of the curve, so a filter on any of its dimensions skips most files by their statistics.
    """
    placed = docs.join(sharded.select(*keys, "shard", "slot"), keys)
    file = F.floor(F.col("slot") / rows_per_file)
    placed.repartition("shard", file).sortWithinPartitions("shard", "slot").write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard").parquet(folder)

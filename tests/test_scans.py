"""Ordered scans: fresh ids, running sums per key and prefix maxima, also inside unions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shopledger.operators.scans import append_index, prefix_max_before, prefix_sums_by_key


def _rows(spark, n=500, keys=5, seed=7):
    rnd = random.Random(seed)
    # Skewed keys on purpose: key 0 holds about half of the rows.
    data = [(i, 0 if rnd.random() < 0.5 else rnd.randrange(1, keys), rnd.randrange(0, 50), rnd.random() < 0.2)
            for i in range(n)]
    return data, spark.createDataFrame(data, "id long, key long, t long, flag boolean")


def test_append_index_is_dense_and_ordered_inside_a_union(spark):
    data, df = _rows(spark)
    numbered = append_index(df, ["t", "id"], "seq", start=101)
    other = spark.range(3).select(F.col("id").alias("id"), F.lit(-1).cast("long").alias("seq"))
    got = dict((r["id"], r["seq"]) for r in other.unionByName(numbered.select("id", "seq")).collect() if r["seq"] >= 0)
    expected = {row[0]: 101 + i for i, row in enumerate(sorted(data, key=lambda r: (r[2], r[0])))}
    assert got == expected


@pytest.mark.parametrize("inclusive", [False, True])
def test_running_sums_per_key_go_on_from_hour_to_hour(spark, inclusive):
    data, df = _rows(spark)
    timed = df.select("id", "key", F.timestamp_seconds(F.col("t") * 600).cast("timestamp_ntz").alias("ts"), (F.col("id") % 7).alias("v"))
    summed = prefix_sums_by_key(timed, "key", ["ts", "id"], ["v"], ["n"], inclusive)
    expected, running = {}, {}
    for i, key, _, _ in sorted(data, key=lambda r: (r[1], r[2], r[0])):
        before = running.get(key, 0)
        running[key] = before + i % 7
        expected[i] = running[key] if inclusive else before
    assert {r["id"]: r["n"] for r in summed.collect()} == expected


def test_prefix_max_before_counts_strictly_earlier(spark):
    data, df = _rows(spark)
    got = {r["id"]: r["m"] for r in prefix_max_before(df, "t", "id", "m").collect()}
    for row in data:
        earlier = [r[0] for r in data if r[2] < row[2]]
        assert got[row[0]] == (max(earlier) if earlier else None)

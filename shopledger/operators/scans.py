"""Order-dependent scans over a whole table without a single global window.

The rows are range-partitioned on their order (so a hot key or a busy time
range is split across tasks), sorted within partitions and checkpointed so the
partitioning is fixed. A vectorised pass tags every row with its index inside
its partition and with the partition's first order key, which identifies the
partition by its data (task numbers differ when a plan unions inputs). A table
with one row per partition (or per partition and key) then supplies what the
earlier partitions contribute, and is joined back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.session import shared_dir


def _run_cols(n: int) -> list[str]:
    return [f"_r{i}" for i in range(n)]


def _tagger(order_cols: list[str]):
    runs = _run_cols(len(order_cols))

    def tag(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = None
        seen = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            if first is None:
                first = [pdf[c].iloc[0] for c in order_cols]
            out = pdf.assign(_idx=np.arange(seen, seen + len(pdf), dtype="int64"))
            for name, value in zip(runs, first):
                out[name] = value
            seen += len(pdf)
            yield out
    return tag


def ordered_partitions(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Range-partitioned, sorted, checkpointed rows tagged with ``_idx`` and the run columns ``_r*``."""
    spark = df.sparkSession
    shared_dir(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols).checkpoint(eager=True)
    types = {f.name: f.dataType for f in ordered.schema.fields}
    schema = T.StructType(
        list(ordered.schema.fields)
        + [T.StructField("_idx", T.LongType())]
        + [T.StructField(r, types[c]) for r, c in zip(_run_cols(len(order_cols)), order_cols)]
    )
    return ordered.mapInPandas(_tagger(order_cols), schema)


def append_index(df: DataFrame, order_cols: list[str], out_col: str, start: int = 1) -> DataFrame:
    """Add ``out_col`` = start + rank - 1 in ``order_cols`` order (the order must be unique).

    Rows are range-partitioned and sorted, and their places inside their
    partitions are checkpointed. The places of a partition's rows follow on those
    of all partitions before it, whose sizes are a table of one row per partition.
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
    placed = ordered.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), part == F.col("_part"))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.withColumn(out_col, F.lit(start) + F.col("_offset") + place).drop("_at", "_part", "_offset")


def prefix_sums_by_key(df: DataFrame, key_col: str, order_cols: list[str], value_cols: list[str],
                       out_cols: list[str], inclusive: bool = False) -> DataFrame:
    """Add running sums of integer ``value_cols`` per key in order, as ``out_cols``.

    Exclusive sums (rows strictly before) unless ``inclusive``. The first order
    column is a time; neither it nor the key is NULL. The rows of a key are
    summed hour by hour, so those of a key with very many rows are spread over
    the tasks. A table with one row per key and hour supplies what the hours
    before contribute.
    """
    hourly = df.withColumn("_hour", F.date_trunc("hour", F.col(order_cols[0]).cast("timestamp_ntz")))
    earlier = Window.partitionBy(key_col).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hourly.groupBy(key_col, "_hour").agg(*[F.sum(c).alias(f"_total_{c}") for c in value_cols]).select(
        key_col, "_hour", *[F.coalesce(F.sum(f"_total_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in value_cols])
    inside = Window.partitionBy(key_col, "_hour").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    sums = {out: F.col(f"_before_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0)) for c, out in zip(value_cols, out_cols)}
    return hourly.join(before, [key_col, "_hour"]).withColumns(sums).drop("_hour", *[f"_before_{c}" for c in value_cols])


def _running_max(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    best = -np.inf
    for pdf in batches:
        m = pdf["_m"].to_numpy(dtype="float64")
        prior = np.empty(len(m), dtype="float64")
        if len(m):
            cum = np.maximum.accumulate(m)
            prior[0] = best
            prior[1:] = np.maximum(cum[:-1], best)
            best = max(best, cum[-1])
        out = pdf.assign(_prior_in_part=prior)
        out.loc[np.isinf(out["_prior_in_part"]), "_prior_in_part"] = np.nan
        yield out


def _epoch_ntz():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows with a smaller ``order_col`` (NULL if none).

    Both columns must be timestamps or integers; timestamps are compared as
    microseconds.
    """
    as_long = {
        "timestamp_ntz": lambda c: F.timestamp_diff("MICROSECOND", _epoch_ntz(), F.col(c)),
        "timestamp": lambda c: F.unix_micros(F.col(c)),
    }
    kinds = dict(df.dtypes)
    key = as_long.get(kinds[order_col], lambda c: F.col(c).cast("bigint"))(order_col)
    val = as_long.get(kinds[value_col], lambda c: F.col(c).cast("bigint"))(value_col)
    keyed = df.withColumn("_k", key).withColumn("_v", val)
    per_key = keyed.groupBy("_k").agg(F.max("_v").alias("_m"))
    tagged = ordered_partitions(per_key, ["_k"])
    schema = T.StructType(list(tagged.schema.fields) + [T.StructField("_prior_in_part", T.DoubleType())])
    scanned = tagged.mapInPandas(_running_max, schema).persist()
    part_max = scanned.groupBy("_r0").agg(F.max("_m").alias("_pm"))
    offsets = part_max.select(
        "_r0", F.max("_pm").over(Window.orderBy("_r0").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    prior = scanned.join(F.broadcast(offsets), "_r0").select(
        "_k", F.greatest(F.col("_prior_in_part").cast("bigint"), F.col("_before")).alias("_prior"))
    result = keyed.join(prior, "_k", "left").drop("_k", "_v")
    if kinds[value_col] == "timestamp_ntz":
        return result.withColumn(out_col, F.timestamp_add("MICROSECOND", F.col("_prior"), _epoch_ntz())).drop("_prior")
    if kinds[value_col] == "timestamp":
        return result.withColumn(out_col, F.timestamp_micros(F.col("_prior"))).drop("_prior")
    return result.withColumnRenamed("_prior", out_col)

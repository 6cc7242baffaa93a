"""Shared pieces of the streams: feed readers, per-batch sinks and progress records.

Every run of a micro-batch writes into a fresh attempt folder,
``<root>/<name>/batch_id=<n>/attempt=<id>``, and then records the attempt in
``<root>/_progress``. Readers use only recorded attempts (the latest one per
batch), so a batch that runs again after a failure never double-counts and
nothing written earlier is replaced or removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopledger.schemas import TABLES
from shopledger.sources.publish import new_attempt, read_if_present

__all__ = [
    "new_attempt", "read_feed", "batch_path", "write_batch", "read_batches", "commit_batch",
    "committed_attempts", "last_value", "run_available", "stored_table", "keyed_state", "new_rows",
    "write_changes", "read_latest", "batches_with",
]


def stored_table(location: str, table: str) -> str:
    """The feed of a table that is stored as one file or as a folder of files.

    The stream's reader takes a plain path for a folder; a pattern, here one that
    matches the table alone, may also name a file.
    """
    return f"{location.rstrip('/')}/[{table[0]}]{table[1:]}.parquet"


def read_feed(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a feed with its fixed schema; ``path`` is a folder of Parquet files or a pattern."""
    reader = spark.readStream.schema(TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def batch_path(root: str, name: str, batch_id: int, attempt: str) -> str:
    return f"{root.rstrip('/')}/{name}/batch_id={batch_id}/attempt={attempt}"


def write_batch(df: DataFrame, root: str, name: str, batch_id: int, attempt: str) -> None:
    """Write one micro-batch attempt's rows of an output into a new folder."""
    df.write.mode("errorifexists").parquet(batch_path(root, name, batch_id, attempt))


PROGRESS_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.StringType()),
])


def commit_batch(spark: SparkSession, root: str, batch_id: int, attempt: str, values: dict[str, int | None]) -> None:
    """Record that an attempt's outputs are complete, with counters the next batch continues from."""
    rows = [(k, None if v is None else int(v)) for k, v in values.items()] or [("done", None)]
    spark.createDataFrame(rows, "name string, value long").coalesce(1).write.mode("errorifexists").parquet(
        batch_path(root, "_progress", batch_id, attempt))


def _progress(spark: SparkSession, root: str) -> DataFrame:
    found = read_if_present(lambda: spark.read.schema(PROGRESS_SCHEMA).parquet(f"{root.rstrip('/')}/_progress"))
    return spark.createDataFrame([], PROGRESS_SCHEMA) if found is None else found


def committed_attempts(spark: SparkSession, root: str) -> DataFrame:
    """(batch_id, attempt) of the attempt readers use for every committed batch."""
    return _progress(spark, root).groupBy("batch_id").agg(F.max("attempt").alias("attempt"))


def read_batches(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 upto: int | None = None) -> DataFrame:
    """Rows of an output from the committed attempts (with a ``batch_id`` column), optionally up to a batch."""
    full = T.StructType(list(schema.fields) + [
        T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())])
    df = read_if_present(lambda: spark.read.schema(full).parquet(f"{root.rstrip('/')}/{name}"))
    if df is None:
        return spark.createDataFrame([], full).drop("attempt")
    df = df.join(committed_attempts(spark, root), ["batch_id", "attempt"], "left_semi")
    if upto is not None:
        df = df.filter(F.col("batch_id") <= upto)
    return df.drop("attempt")


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB and write only its changes to their checkpoint.

    So the state may outgrow an executor's memory. Its rows are not counted, which would look up every key once more.
    A stream keeps the settings that it was started with.
    """
    settings = {
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def new_rows(batch: DataFrame) -> DataFrame | None:
    """The persisted rows of a micro-batch, or None without any. Counting reads the state of every partition once."""
    batch = batch.persist()
    if batch.count():
        return batch
    batch.unpersist()
    return None


def write_changes(changes: DataFrame, root: str, name: str, key: str, schema: T.StructType, batch_id: int, attempt: str,
                  compact_every: int = 50) -> dict[str, int]:
    """Store the rows of a keyed table that a batch has changed. Returns what to commit with the batch.

    Once the last compaction is ``compact_every`` batches old, the whole table is written as well, and readers start
    from there. An attempt that stops meanwhile is not committed, so its compaction is never read.
    """
    write_batch(changes, root, name, batch_id, attempt)
    session = changes.sparkSession
    if batch_id - last_value(session, root, f"{name}_base", batch_id, -1) < compact_every:
        return {}
    before = read_latest(session, root, name, key, schema, upto=batch_id - 1)
    write_batch(before.join(changes, key, "left_anti").unionByName(changes), root, f"{name}_base", batch_id, attempt)
    return {f"{name}_base": batch_id}


def read_latest(spark: SparkSession, root: str, name: str, key: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
    """A table kept with :func:`write_changes`, as of a batch: the newest row of each key."""
    last = 1 << 62 if upto is None else upto
    base = last_value(spark, root, f"{name}_base", last + 1, -1)
    changes = read_batches(spark, root, name, schema, upto=last).where(F.col("batch_id") > base)
    if base >= 0:
        changes = changes.unionByName(read_batches(spark, root, f"{name}_base", schema).where(F.col("batch_id") == base))
    values = [c for c in schema.fieldNames() if c != key]
    newest = changes.groupBy(key).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("row"))
    return newest.select(key, *[F.col(f"row.{c}").alias(c) for c in values])


def batches_with(spark: SparkSession, root: str, name: str, least: int) -> list[int]:
    """The committed batches that recorded a counter of ``least`` or more. Few, if old batches fall below it."""
    recorded = _progress(spark, root).join(committed_attempts(spark, root), ["batch_id", "attempt"], "left_semi")
    return [r.batch_id for r in recorded.where((F.col("name") == name) & (F.col("value") >= least)).select("batch_id").collect()]


def last_value(spark: SparkSession, root: str, name: str, before_batch: int, default: int | None) -> int | None:
    """The counter recorded by the latest committed batch before ``before_batch``."""
    rows = (
        _progress(spark, root).join(committed_attempts(spark, root), ["batch_id", "attempt"], "left_semi")
        .filter((F.col("name") == name) & (F.col("batch_id") < before_batch))
        .orderBy(F.desc("batch_id")).select("value").first()
    )
    return default if rows is None or rows[0] is None else int(rows[0])


def run_available(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its error, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {exc}")

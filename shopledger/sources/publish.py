"""Publishing several outputs as one set, without overwriting or deleting anything.

Parquet folders have no transactions, so a job that must publish several
tables together writes each of them below a fresh attempt folder,
``<root>/<version>/attempt=<id>/<name>.parquet``, and then writes a commit
marker ``<root>/_commits/version=<version>/attempt=<id>``. Readers take the
newest committed attempt only. A stopped run
leaves an uncommitted attempt that no reader sees; a rerun writes a new attempt
and commits it, so readers move to the rerun's result. Because every attempt
folder is new, no existing file is ever replaced or removed.

A committed attempt folder holds ``<name>.parquet`` for each output, so it can be
handed to any job as its table location. An output may also continue an earlier
one: then the folder holds only the added rows, and the commit marker lists all
folders that make up the table, so appending to a large table writes little.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("outputs", T.ArrayType(T.StringType())),
    T.StructField("parts", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
])


def new_attempt() -> str:
    """A sortable, unique attempt id: UTC time then random digits."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def attempt_location(root: str, version: str, attempt: str) -> str:
    return f"{root.rstrip('/')}/{version}/attempt={attempt}"


def publish(spark: SparkSession, root: str, version: str, outputs: dict[str, DataFrame],
            partition_by: dict[str, list[str]] | None = None, continues: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write every output into a fresh attempt folder, then commit it. Returns the output paths.

    ``continues`` names the folders (see :func:`published_parts`) whose rows come before those of an output.
    """
    attempt = new_attempt()
    folder = attempt_location(root, version, attempt)
    paths = {}
    for name, df in outputs.items():
        path = f"{folder}/{name}.parquet"
        writer = df.write.mode("errorifexists")
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(path)
        paths[name] = path
    parts = {name: [*(continues or {}).get(name, []), path] for name, path in paths.items()}
    marker = spark.createDataFrame([(version, attempt, sorted(outputs), parts)], COMMIT_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").json(
        f"{root.rstrip('/')}/_commits/version={version}/attempt={attempt}")
    return paths


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path does not exist. Any other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _commits(spark: SparkSession, root: str) -> list:
    """All commits, oldest first. The list is small: one entry per run."""
    commits = read_if_present(lambda: spark.read.schema(COMMIT_SCHEMA).json(f"{root.rstrip('/')}/_commits/*/*"))
    return [] if commits is None else sorted(commits.collect(), key=lambda c: c.attempt)


def committed(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """Committed (version, attempt) pairs, oldest first."""
    return [(c.version, c.attempt) for c in _commits(spark, root)]


def _newest(spark: SparkSession, root: str, version: str | None):
    """The newest commit, of the given version if there is one. Versions are names and have no order."""
    commits = [c for c in _commits(spark, root) if version in (None, c.version)]
    if not commits:
        raise FileNotFoundError(f"no committed output below {root}")
    return commits[-1]


def published_location(spark: SparkSession, root: str, version: str | None = None) -> str:
    """The folder of the newest committed attempt (of the given version)."""
    commit = _newest(spark, root, version)
    return attempt_location(root, commit.version, commit.attempt)


def published_parts(spark: SparkSession, root: str, version: str | None = None) -> dict[str, list[str]]:
    """The folders that make up each output of the newest committed attempt (of the given version)."""
    return _newest(spark, root, version).parts


def read_published(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """Read one output of the newest committed attempt (of the given version), with all that it continues."""
    return spark.read.parquet(*published_parts(spark, root, version)[name])

"""Reading shop tables with their fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shopledger.schemas import DELIVERY_KEYS, TABLES


def read_table(
    spark: SparkSession, location: str, table: str, fmt: str = "parquet", suffix: str | None = None
) -> DataFrame:
    """Scan one shop table with its fixed schema.

    ``location`` is the folder holding the tables; each table lives at
    ``location/<table><suffix>`` (suffix defaults to ``.parquet`` for parquet).
    Column pruning and filters on the returned frame reach the scan.
    """
    if table not in TABLES:
        raise KeyError(f"unknown table {table!r}")
    if suffix is None:
        suffix = f".{fmt}" if fmt == "parquet" else ""
    path = f"{location.rstrip('/')}/{table}{suffix}"
    return spark.read.schema(TABLES[table]).format(fmt).load(path)


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, partition_column: str | None = None,
    lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Scan one shop table from the shop's relational database and cast it to the fixed schema.

    With ``partition_column`` (normally the table's integer key) and its bounds,
    the read is split into ``num_partitions`` range queries run in parallel by
    the executors instead of one cursor.
    """
    if table not in TABLES:
        raise KeyError(f"unknown table {table!r}")
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    raw = reader.load()
    by_lower = {c.lower(): c for c in raw.columns}
    return raw.select(*[raw[by_lower[f.name.lower()]].cast(f.dataType).alias(f.name) for f in TABLES[table].fields])


def dedupe_deliveries(df: DataFrame, table: str) -> DataFrame:
    """Keep one row per delivery key of a feed whose repeats are exact copies."""
    key = DELIVERY_KEYS.get(table)
    return df if key is None else df.dropDuplicates([key])


@dataclass(frozen=True)
class TableStore:
    """A folder of shop tables, read on demand with their schemas."""

    spark: SparkSession
    location: str
    fmt: str = "parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location, name, self.fmt)

    def feed(self, name: str) -> DataFrame:
        """A feed with repeated deliveries dropped."""
        return dedupe_deliveries(self.table(name), name)


@dataclass(frozen=True)
class PublishedTables:
    """Shop tables that may each be spread over several folders, as :func:`~shopledger.sources.publish.published_parts` lists them."""

    spark: SparkSession
    parts: dict[str, list[str]]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(*self.parts[name])

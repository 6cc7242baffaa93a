"""Data-quality jobs: rule checks, reference seeding and the clean order-line load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopledger.operators import quality as Q
from shopledger.schemas import ORDER_LINES
from shopledger.session import scratch_location
from shopledger.sources.publish import publish
from shopledger.sources.tables import TableStore


def run_constraint_violations(spark: SparkSession, location: str) -> DataFrame:
    t = TableStore(spark, location)
    return Q.constraint_violations({name: t.table(name) for name in Q.KEYS})


def seed_reference_rows_job(spark: SparkSession, location: str, output: str, version: str = "v1") -> DataFrame:
    """Publish users and categories with the missing defaults added; return the added rows.

    The published folder (``published_location(spark, output)``) is a table
    location: running the job again on it finds the defaults and adds nothing.
    """
    t = TableStore(spark, location)
    users, categories = t.table("pos_users"), t.table("pos_categories")
    added = Q.seed_missing(users, categories)
    listing = Q.seeded_rows(added).cache()
    listing.count()
    publish(spark, output, version, {
        "pos_users": users.unionByName(added["pos_users"]),
        "pos_categories": categories.unionByName(added["pos_categories"]),
    })
    return listing


def run_seed_reference_rows(spark: SparkSession, location: str) -> DataFrame:
    return seed_reference_rows_job(spark, location, scratch_location(spark, "seeded"))


def load_clean_order_lines_job(spark: SparkSession, location: str, output: str, version: str = "v1") -> dict[str, str]:
    """Publish the clean lines partitioned by order month, with the quarantine.

    A rerun publishes a new attempt that readers then see in place of the old
    one, so lines are never appended twice.
    """
    t = TableStore(spark, location)
    parts = Q.clean_order_lines(t.table("order_lines"), t.table("pos_orders"), t.table("pos_products"))
    clean = parts["order_lines"].sortWithinPartitions("order_month")
    return publish(spark, output, version, {"order_lines": clean, "quarantine": parts["quarantine"]},
                   partition_by={"order_lines": ["order_month"]})


def run_load_clean_order_lines(spark: SparkSession, location: str) -> DataFrame:
    paths = load_clean_order_lines_job(spark, location, scratch_location(spark, "clean-lines"))
    schema = T.StructType([*ORDER_LINES.fields, T.StructField("order_month", T.DateType())])
    return spark.read.schema(schema).parquet(paths["order_lines"])  # no file tells the schema when no line is clean

"""Rule checks, seeding and the clean line load."""

from __future__ import annotations

import pytest

from shopledger.operators import quality as Q
from shopledger.operators.orders import parse_order_requests
from shopledger.plans import quality as PQ
from shopledger.session import scratch_location
from shopledger.sources.publish import publish, published_location, read_published
from tests.conftest import duck_rows, spark_rows


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
    (PQ.run_constraint_violations, Q.CONSTRAINT_VIOLATIONS_SQL),
    (PQ.run_load_clean_order_lines, Q.LOAD_CLEAN_ORDER_LINES_SQL),
    (PQ.run_seed_reference_rows, Q.SEED_REFERENCE_ROWS_SQL),
], ids=["constraint_violations", "load_clean_order_lines", "seed_reference_rows"])
def test_matches_duckdb_statement(spark, request, which, job, sql):
    location = request.getfixturevalue(which)
    assert spark_rows(job(spark, location)) == duck_rows(location, sql)


def test_seeding_twice_adds_nothing(spark, sf_dir):
    out = scratch_location(spark, "seed-test")
    first = PQ.seed_reference_rows_job(spark, sf_dir, out)
    assert first.count() >= 0
    again = PQ.seed_reference_rows_job(spark, published_location(spark, out), scratch_location(spark, "seed-test-2"))
    assert again.count() == 0


def test_clean_load_rerun_replaces(spark, sf_dir):
    out = scratch_location(spark, "clean-test")
    PQ.load_clean_order_lines_job(spark, sf_dir, out)
    n1 = read_published(spark, out, "order_lines").count()
    PQ.load_clean_order_lines_job(spark, sf_dir, out)
    assert read_published(spark, out, "order_lines").count() == n1
    q = read_published(spark, out, "quarantine")
    assert set(r[0] for r in q.select("reason").distinct().collect()) <= {"unknown order", "unknown product"}


def test_clean_lines_of_an_empty_table(spark, sf_dir):
    """With no clean line there is no file whose schema could be read."""
    empty = scratch_location(spark, "no-lines")
    for name in ("order_lines", "pos_orders", "pos_products"):
        spark.read.parquet(f"{sf_dir}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    found = PQ.run_load_clean_order_lines(spark, empty)
    assert found.schema == PQ.run_load_clean_order_lines(spark, sf_dir).schema and found.count() == 0


def test_readers_take_the_newest_attempt_whatever_its_version_is_called(spark):
    root = scratch_location(spark, "versions")
    for version in ("9", "10"):
        publish(spark, root, version, {"t": spark.createDataFrame([(version,)], "v string")})
    assert read_published(spark, root, "t").first().v == "10"
    assert read_published(spark, root, "t", "9").first().v == "9"


def test_bodies_that_go_on_behind_their_object_are_malformed(spark):
    """Made-up request bodies: one object, and texts that only begin or end like one."""
    good = ['{"OrderItems":[]}', ' {"OrderItems":[]}\n', '{"a":{"b":[1,"}"]},"OrderItems":[]}']
    bad = ['{"OrderItems":[]},"x":1', '{"OrderItems":[]},{"OrderItems":[]}', '{"OrderItems":[]}]', '{"OrderItems":[]} x', '[{"OrderItems":[]}]',
           '{"OrderItems":[]', "", " ", "null", '"{}"', '{"OrderItems":[]}}', '{"OrderItems":[]},"end":1', '{"OrderItems":[]},']
    rows = spark.createDataFrame(list(enumerate(good + bad)), "event_id long, body string").selectExpr("*", "timestamp_ntz'2024-01-01' ts")
    reasons = dict(parse_order_requests(rows).select("event_id", "reason").collect())
    assert [reasons[i] for i in range(len(good + bad))] == [None] * len(good) + ["malformed"] * len(bad)

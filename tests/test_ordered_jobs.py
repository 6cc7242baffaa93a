"""Ordered and parsing jobs compared with serial Python models over whole tables."""

from __future__ import annotations

import pytest
from shopledger.plans import orders as PO
from tests import models
from tests.conftest import normalize_rows, spark_rows


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_parse_order_requests_equals_binder_model(spark, request, which):
    location = request.getfixturevalue(which)
    got = spark_rows(PO.run_parse_order_requests(spark, location))
    assert got == normalize_rows(models.parse_requests(location))

"""Tests that every query handles empty input feeds."""

from __future__ import annotations

import pytest

from clicktide.cli import named_queries
from tests.shop import make_shop_dataset

# These queries return one row per candidate or hour, regardless of the input.
FIXED_ROW_COUNTS = {
    "disorder_loss_sweep": 6,
    "reconcile_wait_sweep": 12,
    "traffic_forecast": 72,
}


@pytest.fixture(scope="module")
def empty_shop(tmp_path_factory):
    return make_shop_dataset(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", sorted(named_queries()))
def test_empty_feeds(side_by_side, empty_shop, name):
    def check(spark, name):
        rows = named_queries()[name](spark, str(empty_shop)).collect()
        assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)

    side_by_side(check)

"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clicktide.operators.slices import MIN_SLICE_ROWS_KEY
from clicktide.session import LOCAL_CHECKPOINT_CONF, build_session, scoped_settings
from tests.shop import TINY_SLICE_ROWS, ShopDataset, make_edge_case_dataset


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = LOCAL_CHECKPOINT_CONF | {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("clicktide-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the stored datasets at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def stored_shop(data_root: Path) -> ShopDataset:
    return ShopDataset(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> ShopDataset:
    return make_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold to a few dozen rows."""
    with scoped_settings(spark, {MIN_SLICE_ROWS_KEY: TINY_SLICE_ROWS}):
        yield


@pytest.fixture(params=["stored", "awkward"])
def shop(request: pytest.FixtureRequest) -> ShopDataset:
    """Return the stored dataset as is, or the edge-case dataset with its hot keys sliced."""
    if request.param == "stored":
        return request.getfixturevalue("stored_shop")
    request.getfixturevalue("tiny_slices")
    return request.getfixturevalue("awkward")


@pytest.fixture(scope="session")
def _background() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    pool = ThreadPoolExecutor(max_workers=4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest, spark: SparkSession, _background
) -> Callable:
    """Run ``check(session, **params)`` for all of a test's cases concurrently and await this case.

    Small Spark jobs leave most cores idle, so this is much faster than running cases sequentially.
    Each case gets its own session, which isolates its settings.
    """
    pool, futures = _background

    def run_concurrently(check: Callable) -> None:
        for case in request.session.items:
            if case.function is request.function and case.nodeid not in futures:
                params = case.callspec.params
                futures[case.nodeid] = pool.submit(check, spark.newSession(), **params)
        futures[request.node.nodeid].result()

    return run_concurrently

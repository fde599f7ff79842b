from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Use a single class loader so each generated class is compiled once instead of twice.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset and daylight saving time to expose time zone dependencies.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def at_scale(monkeypatch, settings):
    """Lower the size thresholds so small tables exercise the large-table code paths."""
    monkeypatch.setattr("claimcast.operators.joins.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("claimcast.operators.joins.ROWS_PER_SALT", 10)
    monkeypatch.setattr("claimcast.operators.ordering.MAX_WINDOW_ROWS", 0)
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write synthetic tables with missing values, duplicates, hot keys, ties and edge-case text."""
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def gappy_dir(tmp_path_factory) -> str:
    """Write the edge-case tables with ``cat9`` set to null, so every claim is incomplete."""
    tables = {
        name: made_up.nullify_column(table, "cat9")
        for name, table in made_up.make_edge_case_tables().items()
    }
    return made_up.write_data_dir(tmp_path_factory.mktemp("gappy"), tables)

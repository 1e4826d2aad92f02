"""Shared fixtures: a Spark session, the sample tables, and small tables of edge-case rows."""

import os

import pytest

from hoptrail.operators.hot_keys import MIN_BUCKET_ROWS_CONF
from hoptrail.session import build_session, overridden
from hoptrail.streaming.runtime import TRACK_STATE_ROWS_CONF, Pipeline
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.master": "local[8]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Disable unneeded features that add per-job overhead, since the tests run thousands of tiny jobs.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        # On a local filesystem, the default manager spawns a process for every file rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("hoptrail tests", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    """Return the root directory of the sample tables for all scale factors."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR doesn't name the sample tables"
    )


@pytest.fixture(scope="session")
def sample_tables(samples) -> str:
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture
def tiny_pieces(spark):
    """Treat keys with a few dozen rows as hot keys, so that small tables exercise the skew-handling code paths."""
    with overridden(spark, {MIN_BUCKET_ROWS_CONF: "5"}):
        yield


@pytest.fixture
def state_rows(spark, monkeypatch):
    """Yield a function that returns the latest state row count of each stateful operator in the named stages."""
    queries, original_start = {}, Pipeline.start

    def start_and_record(pipeline, stage, **trigger):
        queries[stage.name] = original_start(pipeline, stage, **trigger)
        return queries[stage.name]

    def count_state_rows(*stages):
        return [
            operator.numRowsTotal
            for name in stages
            for operator in queries[name].lastProgress.stateOperators
        ]

    monkeypatch.setattr(Pipeline, "start", start_and_record)
    with overridden(spark, {TRACK_STATE_ROWS_CONF: "true"}):
        yield count_state_rows

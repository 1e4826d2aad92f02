"""Spark session setup and the shared checkpoint directory, where intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Services checkpoint in every micro-batch, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One batch of all stages overflows the default codegen cache (100 classes), forcing recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    name: str = "hoptrail", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the library defaults, overridden by ``options``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_DEFAULTS, **(options or {})})
        .getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        checkpoint_dir = Path(tempfile.mkdtemp(prefix="hoptrail-")).as_uri()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to avoid recomputing it in a plan that reads it multiple times."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()

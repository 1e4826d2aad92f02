"""Atomic writes of Parquet folders."""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

_WRITER_MARKER_PREFIX = "_writer-"


class TableOwnershipError(RuntimeError):
    """Raised when a table was claimed by another job, or by this job before its checkpoint was reset."""


def _resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files in a folder."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_folders(spark: SparkSession, parent: str, prefix: str) -> list[str]:
    """Return the sorted names of the folders in ``parent`` that start with ``prefix``, which may be a glob."""
    file_system, pattern = _resolve_filesystem(spark, f"{parent}/{prefix}*")
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(pattern) or []
    )


def claim_folder(spark: SparkSession, path: str, writer_id: str) -> None:
    """Mark ``writer_id`` as the owner of the numbered folders in ``path``, or raise if another writer owns them."""
    owners = {
        name.removeprefix(_WRITER_MARKER_PREFIX)
        for name in list_folders(spark, path, _WRITER_MARKER_PREFIX)
    }
    if other_owners := owners - {writer_id}:
        raise TableOwnershipError(
            f"{path} is written by {min(other_owners)}, so {writer_id} needs another output folder"
        )
    file_system, marker_path = _resolve_filesystem(
        spark, f"{path}/{_WRITER_MARKER_PREFIX}{writer_id}"
    )
    file_system.mkdirs(marker_path)


def publish_folder(
    df: DataFrame, parent: str, name: str, partition_by: Sequence[str] = ()
) -> Callable[[], object] | None:
    """Atomically write ``df`` to the folder ``name``, unless an earlier attempt already created it.

    Rows are written to a hidden staging folder that is then renamed, so readers never see partial output.
    ``df`` is evaluated even on a retry, because a stateful stream must process every batch.
    Returns a callback that deletes the folder if this call created it, and ``None`` otherwise.
    """
    staging_folder = f"{parent}/_attempt-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(staging_folder)
    file_system, staging_path = _resolve_filesystem(df.sparkSession, staging_folder)
    _, target_path = _resolve_filesystem(df.sparkSession, f"{parent}/{name}")
    if file_system.exists(target_path):
        file_system.delete(staging_path, True)
        return None
    if not file_system.rename(staging_path, target_path):
        raise OSError(f"Could not rename {staging_folder} to {name}")
    return partial(file_system.delete, target_path, True)

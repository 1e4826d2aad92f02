"""Readers for the standard tables, each stored at ``<folder>/<name>.parquet`` as a single file or a folder.

A service's output folder can be read the same way: its two indexes are exposed as ``trace_index`` and ``traces``.
"""

from pyspark.sql import DataFrame, SparkSession

from hoptrail.model import (
    DOCUMENT_SCHEMA,
    LOG_SCHEMA,
    MESSAGE_LOG_SCHEMA,
    MESSAGE_SCHEMA,
    SEARCH_REQUEST_SCHEMA,
    TRACE_SCHEMA,
)
from hoptrail.sinks.folders import exists
from hoptrail.sinks.indexes import raw_index, search_index
from hoptrail.sources.files import stream_files

SCHEMAS = {
    "traces": TRACE_SCHEMA,
    "messages": MESSAGE_SCHEMA,
    "message_log": MESSAGE_LOG_SCHEMA,
    "trace_log": LOG_SCHEMA,
    "aggregated_log": LOG_SCHEMA,
    "trace_index": DOCUMENT_SCHEMA,
    "search_requests": SEARCH_REQUEST_SCHEMA,
}
_LIVE_INDEXES = {"trace_index": search_index, "traces": raw_index}


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    path = table_path(folder, name)
    schema = SCHEMAS[name]
    if name in _LIVE_INDEXES and not exists(spark, path):
        index = _LIVE_INDEXES[name](spark, folder)
        if exists(spark, index.path):
            return index.read().select(*schema.fieldNames())
    return spark.read.schema(schema).parquet(path)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read each of the named tables."""
    return [read_table(spark, folder, name) for name in names]


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table as a stream, starting with its existing files and picking up new ones as they arrive."""
    return stream_files(spark, table_path(folder, name), SCHEMAS[name])


def stream_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read each of the named tables as a stream."""
    return [stream_table(spark, folder, name) for name in names]

"""Streaming source for topics that are delivered as files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default Spark silently skips a file that is a week older than the newest, such as one restored from an archive.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "365000d"}


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a file, folder or glob as a stream with an explicit schema. ``options`` go to Spark's file source.

    If the options limit the batch size, files are processed in modification time order, which must
    then match the arrival order of their rows.
    """
    reader = (
        spark.readStream.schema(schema)
        .format(file_format)
        .options(**{**NO_FILE_AGE_LIMIT_OPTIONS, **(options or {})})
    )
    # The file source requires a folder or a glob, so wrap a single file name in a glob.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.load(f"{parent}{separator}{{{name}}}" if "." in name else path)

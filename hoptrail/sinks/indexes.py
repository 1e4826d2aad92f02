"""The two search indexes that the services maintain under their output folder."""

from pyspark.sql import SparkSession
from pyspark.sql.types import LongType, TimestampType

from hoptrail.model import DOCUMENT_SCHEMA, TRACE_SCHEMA, extend_schema
from hoptrail.operators.enrich import VERSION_ORDER
from hoptrail.sinks.tables import AppendTable, KeyedTable

_INDEX_SCHEMA = extend_schema(
    DOCUMENT_SCHEMA, seq=LongType(), pair_ts=TimestampType(), partner_seq=LongType()
)


def search_index(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the enriched index under ``folder``: one document per trace ID, plus its version ordering columns."""
    return KeyedTable(
        spark, f"{folder}/index", _INDEX_SCHEMA, ["trace_id"], VERSION_ORDER
    )


def raw_index(spark: SparkSession, folder: str) -> AppendTable:
    """Return the raw index under ``folder``: one document per decodable record."""
    return AppendTable(spark, f"{folder}/raw_index", TRACE_SCHEMA)

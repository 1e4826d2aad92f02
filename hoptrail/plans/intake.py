"""Queries that decode, split, encode and route trace topic records."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hoptrail.jobs import backfill
from hoptrail.model import OFFSET_KEYS
from hoptrail.operators.messages import get_correlated_messages
from hoptrail.operators.traces import (
    select_accepted_traces,
    decode_and_validate_records,
    select_rejected_records,
)
from hoptrail.rules import DEFAULT_RULES, Rules
from hoptrail.session import new_checkpoint_path
from hoptrail.sinks.routing import AGGREGATED_ROUTE, RAW_ROUTE
from hoptrail.sinks.tables import write_snapshot
from hoptrail.sinks.topic import read_versions, with_record_key_value
from hoptrail.sources.tables import read_table


def trace_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Decode valid records from the JSON trace topic into typed traces with parsed dates.

    A type mismatch in any field rejects the entire record. Malformed records never fail the job.
    """
    return select_accepted_traces(
        decode_and_validate_records(read_table(spark, tables, "trace_log"))
    )


def trace_decode_bad_rows(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed trace topic records with their rejection reason.

    The raw payload is preserved so that records can be inspected, fixed and replayed.
    """
    rejected_df = select_rejected_records(
        decode_and_validate_records(read_table(spark, tables, "trace_log"))
    )
    return write_snapshot(
        rejected_df, output or new_checkpoint_path(spark, "quarantine")
    )


def message_correlation(
    spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Map correlation ids from the configured message header to topic, partition and offset."""
    return get_correlated_messages(read_table(spark, tables, "messages"), rules)


def split_by_type(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write raw sends, acks and reads to separate directories so that readers can load a single trace type."""
    branches_df = backfill.split(
        read_table(spark, tables, "traces"),
        output or new_checkpoint_path(spark, "split"),
    )
    return branches_df.select(
        "seq", "branch", "trace_id", *OFFSET_KEYS, "correlation_id", "trace_date"
    )


def aggregated_topic_write(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export indexed documents as JSON records keyed by topic, partition and offset, for rebuilding an index."""
    records_df = with_record_key_value(read_table(spark, tables, "trace_index")).select(
        "trace_id", "record_key", "record_value"
    )
    return write_snapshot(records_df, output or new_checkpoint_path(spark, "replay"))


def aggregated_topic_read(spark: SparkSession, tables: str) -> DataFrame:
    """Read the aggregated topic as a subscriber would, numbering the versions of each trace."""
    return read_versions(read_table(spark, tables, "aggregated_log"))


def route_by_topic(
    spark: SparkSession,
    tables: str,
    raw_pattern: str = RAW_ROUTE.pattern,
    raw_replacement: str = RAW_ROUTE.replacement,
    aggregated_pattern: str = AGGREGATED_ROUTE.pattern,
    aggregated_replacement: str = AGGREGATED_ROUTE.replacement,
    output: str | None = None,
) -> DataFrame:
    """Route records from both trace topics to their index directories and return the assigned document ids.

    The index name defaults to the topic name. The replacement applies if the route's pattern matches the full name.
    """
    raw_route = replace(RAW_ROUTE, pattern=raw_pattern, replacement=raw_replacement)
    aggregated_route = replace(
        AGGREGATED_ROUTE, pattern=aggregated_pattern, replacement=aggregated_replacement
    )
    sources = [
        (read_table(spark, tables, "trace_log"), raw_route),
        (read_table(spark, tables, "aggregated_log"), aggregated_route),
    ]
    routed_df = backfill.route_to_indexes(
        sources, output or new_checkpoint_path(spark, "routed")
    )
    return routed_df.select("source_topic", "seq", "index_name", "document_id")

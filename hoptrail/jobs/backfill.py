"""Batch jobs that process a full table. Rerunning a job overwrites its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from hoptrail.analytics.index_care import find_missing_latencies
from hoptrail.model import (
    DOCUMENT_FIELDS,
    DOCUMENT_SCHEMA,
    MESSAGE_SCHEMA,
    TRACE_SCHEMA,
    enforce_schema,
)
from hoptrail.operators.enrich import enrich
from hoptrail.operators.joins import union_all
from hoptrail.operators.traces import UNKNOWN_BRANCH, with_branch, ill_formed
from hoptrail.rules import DEFAULT_RULES, Rules
from hoptrail.sinks.routing import Route, route
from hoptrail.sinks.tables import write_snapshot


def backfill(
    traces: DataFrame, messages: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Enrich historical raw traces, write them to the ``aggregated`` table under ``folder`` and return that table.

    Inputs with missing or mistyped columns are rejected. Invalid traces are written to the ``quarantine`` table.
    """
    traces = enforce_schema(traces, TRACE_SCHEMA, "traces")
    messages = enforce_schema(messages, MESSAGE_SCHEMA, "messages")
    write_snapshot(ill_formed(traces), f"{folder}/quarantine")
    return write_snapshot(
        enrich(traces, messages, rules).select("seq", *DOCUMENT_FIELDS),
        f"{folder}/aggregated",
    )


def split(traces: DataFrame, folder: str) -> DataFrame:
    """Write sends, acks and consumes to separate partitions and return them. Unknown types go to a fourth partition."""
    written = write_snapshot(
        with_branch(traces), f"{folder}/branches", partition_by=["branch"]
    )
    return written.filter(col("branch") != UNKNOWN_BRANCH)


def route_to_indexes(
    topic_routes: Sequence[tuple[DataFrame, Route]], folder: str
) -> DataFrame:
    """Route the documents in each topic's records to their target index and write them partitioned by index name."""
    routed = union_all(*[route(records, rule) for records, rule in topic_routes])
    return write_snapshot(routed, f"{folder}/indexes", partition_by=["index_name"])


def repair_missing_latencies(index: DataFrame, folder: str) -> DataFrame:
    """Write a copy of the index, filling each missing read latency with the time since the matching indexed send."""
    index = enforce_schema(index, DOCUMENT_SCHEMA, "the index")
    repairs = find_missing_latencies(index).select(
        "trace_id", col("duration_ms").alias("repaired_ms")
    )
    merged = index.join(repairs, "trace_id", "left").withColumn(
        "duration_ms", coalesce("repaired_ms", "duration_ms")
    )
    return write_snapshot(merged.select(*DOCUMENT_FIELDS), f"{folder}/index")

"""Batch queries that enrich archived raw traces, as individual stages or end to end."""

from pyspark.sql import DataFrame, SparkSession

from hoptrail.analytics import delivery
from hoptrail.functions.trace_json import encode_key
from hoptrail.jobs.backfill import backfill
from hoptrail.jobs.catch_up import IncrementalIndexer, split_into_batches
from hoptrail.model import ACK, CONSUME
from hoptrail.operators.enrich import (
    enrich,
    join_sends_to_messages,
    match_commits,
    match_reports,
)
from hoptrail.operators.joins import union_all
from hoptrail.operators.traces import filter_valid_traces
from hoptrail.plans.columns import SEND_COLUMNS, matched_columns
from hoptrail.rules import DEFAULT_RULES, Rules
from hoptrail.session import new_checkpoint_path, materialize
from hoptrail.sources.tables import read_table, read_tables, table_path


def enrich_send(
    spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Enrich each send with the topic, partition and offset of every matching message."""
    return join_sends_to_messages(
        *read_tables(spark, tables, "traces", "messages"), rules
    ).select(*SEND_COLUMNS)


def enrich_ack(
    spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Enrich each acknowledgement with its send's correlation id and the send-to-ack latency."""
    traces_df, messages_df = read_tables(spark, tables, "traces", "messages")
    acks_df = match_reports(
        traces_df,
        [ACK],
        materialize(join_sends_to_messages(traces_df, messages_df, rules)),
        rules,
    )
    return matched_columns(acks_df, "send_seq", "client_id", "trace_date")


def enrich_consume(
    spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Enrich each read with its produce-to-consume latency, which is null if no send matches."""
    traces_df, messages_df = read_tables(spark, tables, "traces", "messages")
    reads_df = match_reports(
        traces_df,
        [CONSUME],
        materialize(join_sends_to_messages(traces_df, messages_df, rules)),
        rules,
    )
    return matched_columns(reads_df, "send_seq", "client_id", "group_id", "trace_date")


def enrich_commit(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich each commit with the matching read's correlation id and the consume-to-commit latency."""
    commits_df = match_commits(read_table(spark, tables, "traces"))
    return matched_columns(
        commits_df, "consume_seq", "client_id", "group_id", "trace_date"
    )


def rekey_by_place(
    spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rekey enriched sends and raw reads by their join key: topic, partition and offset, without the group."""
    traces_df, messages_df = read_tables(spark, tables, "traces", "messages")
    combined_df = union_all(
        join_sends_to_messages(traces_df, messages_df, rules),
        filter_valid_traces(traces_df, CONSUME),
    )
    return combined_df.select(
        encode_key().alias("record_key"), "seq", "trace_id", "trace_type"
    )


def step_latencies(
    spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each measured latency as an edge between two traces: send to ack, send to read, or read to commit."""
    steps_df = enrich(*read_tables(spark, tables, "traces", "messages"), rules).filter(
        "duration_ms IS NOT NULL"
    )
    return steps_df.selectExpr(
        "partner_seq AS from_seq", "seq AS to_seq", "trace_type", "topic", "duration_ms"
    )


def aggregated_trace(
    spark: SparkSession,
    tables: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Backfill by enriching the full archive in one batch and writing all four trace types to one table."""
    # Read with the Parquet files' own schemas, which the job validates.
    traces_df, messages_df = (
        spark.read.parquet(table_path(tables, name)) for name in ("traces", "messages")
    )
    return backfill(
        traces_df, messages_df, output or new_checkpoint_path(spark, "backfill"), rules
    )


def aggregated_trace_incremental(
    spark: SparkSession, tables: str, runs: int = 3, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Process the archive in incremental batches and return the final documents.

    Each run enriches only its own batch and updates any earlier documents that the batch affects.
    """
    indexer = IncrementalIndexer(spark, new_checkpoint_path(spark, "catch-up"), rules)
    for batch_id, (traces_df, messages_df) in enumerate(
        split_into_batches(*read_tables(spark, tables, "traces", "messages"), runs)
    ):
        indexer.run(batch_id, traces_df, messages_df)
    return indexer.documents()


def consume_latency(
    spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one produce-to-consume latency per read, with the producer and consumer.

    Redeliveries are excluded. If multiple sends match, the latest send-message pair is used.
    """
    return delivery.resolve_consume_latencies(
        *read_tables(spark, tables, "traces", "messages"), rules
    )

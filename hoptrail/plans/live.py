"""Queries that run a streaming job over all available input and return its output table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hoptrail.analytics import search
from hoptrail.functions.time import DAY, MINUTE
from hoptrail.jobs.enrichment import build_full_pipeline, build_enrichment_service
from hoptrail.jobs.indexing import build_archiving_service, build_indexing_service
from hoptrail.operators.traces import (
    select_accepted_traces,
    decode_and_validate_records,
    filter_valid_traces,
)
from hoptrail.plans.columns import SEND_COLUMNS, matched_columns
from hoptrail.rules import DEFAULT_RULES, Rules
from hoptrail.session import new_checkpoint_path
from hoptrail.sources.tables import read_table, read_tables, stream_table, stream_tables
from hoptrail.streaming import (
    commits,
    consumers,
    dedup,
    hot_records,
    latencies,
    partitions,
    retention,
    sessions,
    windows,
)


def trace_enrichment_job(
    spark: SparkSession,
    tables: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Run the main service: enrich the trace topic from the message topics and publish all four trace types.

    The CLI runs the same service continuously as the ``enrich`` job.
    """
    records_df, messages_df = stream_tables(spark, tables, "trace_log", "messages")
    return build_enrichment_service(
        records_df, messages_df, output or new_checkpoint_path(spark, "enrich"), rules
    ).drain()


def trace_index_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the indexing service: upsert the aggregated topic into a copy of the existing index, keyed by trace id."""
    records_df = stream_table(spark, tables, "aggregated_log")
    index_df = read_table(spark, tables, "trace_index")
    return build_indexing_service(
        records_df, output or new_checkpoint_path(spark, "index"), index_df
    ).drain()


def raw_trace_index(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the archiving service: copy the trace topic into the raw index, one document per record."""
    records_df = stream_table(spark, tables, "trace_log")
    return build_archiving_service(
        records_df, output or new_checkpoint_path(spark, "archive")
    ).drain()


def traces_to_index_job(
    spark: SparkSession,
    tables: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Run the full pipeline from the trace and message topics through enrichment to the search index."""
    records_df, messages_df = stream_tables(spark, tables, "trace_log", "messages")
    index_df = read_table(spark, tables, "trace_index")
    return build_full_pipeline(
        records_df,
        messages_df,
        output or new_checkpoint_path(spark, "deploy"),
        rules,
        stored=index_df,
    ).drain()


def live_index_search(
    spark: SparkSession,
    tables: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Run the full pipeline, then search both output indexes for every trace type and client."""
    output_dir = output or new_checkpoint_path(spark, "live-search")
    build_full_pipeline(
        *stream_tables(spark, tables, "trace_log", "messages"), output_dir, rules
    ).drain()
    enriched_df, raw_df = read_tables(spark, output_dir, "trace_index", "traces")
    return search.run_client_searches(
        {search.ENRICHED_INDEX: enriched_df, search.RAW_INDEX: raw_df}
    )


def message_source(
    spark: SparkSession,
    tables: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Track read progress and missing offset counts for each partition of the subscribed topics."""
    messages_df = stream_table(spark, tables, "messages")
    return partitions.build_read_progress_pipeline(
        messages_df, output or new_checkpoint_path(spark, "partitions"), rules
    ).drain()


def stream_enrich_send(
    spark: SparkSession,
    tables: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Join streaming sends to their messages and write a table that downstream stages can stream from."""
    traces_df, messages_df = stream_tables(spark, tables, "traces", "messages")
    pipeline = latencies.located_sends(
        traces_df, messages_df, output or new_checkpoint_path(spark, "sends"), rules
    )
    return pipeline.drain().select(*SEND_COLUMNS)


def stream_enrich_ack(
    spark: SparkSession,
    tables: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Compute ack latency in a stream, regardless of the order in which the send, message and ack arrive."""
    traces_df, messages_df = stream_tables(spark, tables, "traces", "messages")
    pipeline = latencies.ack_latencies(
        traces_df, messages_df, output or new_checkpoint_path(spark, "acks"), rules
    )
    return matched_columns(pipeline.drain(), "send_seq", "client_id")


def stream_enrich_consume(
    spark: SparkSession,
    tables: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Emit one final latency result per read in a stream, even if its send arrives late or never arrives."""
    traces_df, messages_df = stream_tables(spark, tables, "traces", "messages")
    pipeline = latencies.settled_reads(
        traces_df, messages_df, output or new_checkpoint_path(spark, "reads"), rules
    )
    return matched_columns(pipeline.drain(), "send_seq", "group_id")


def stream_consume_early_results(
    spark: SparkSession,
    tables: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Emit each read without waiting for its send, then emit an update when the send arrives.

    ``publication`` is ``early`` (no latency yet), ``complete`` (matched immediately) or ``revision`` (late send).
    """
    traces_df, messages_df = stream_tables(spark, tables, "traces", "messages")
    pipeline = latencies.early_reads(
        traces_df,
        messages_df,
        output or new_checkpoint_path(spark, "early-reads"),
        rules,
    )
    published_df = matched_columns(
        pipeline.drain(), "send_seq", "client_id", "group_id", "publication"
    )
    return published_df.select(*published_df.drop("publication").columns, "publication")


def stream_enrich_with_retention(
    spark: SparkSession,
    tables: str,
    send_retention: timedelta = DAY,
    ack_retention: timedelta = DAY,
    consume_retention: timedelta = 2 * DAY,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Enrich sends, acks and reads with bounded state, evicting rows still unmatched after their retention period."""
    traces_df, messages_df = stream_tables(spark, tables, "traces", "message_log")
    retention_config = retention.Retention(
        send_retention, ack_retention, consume_retention
    )
    output_dir = output or new_checkpoint_path(spark, "retention")
    return retention.build_bounded_enrichment_pipeline(
        traces_df, messages_df, output_dir, rules, retention_config
    ).drain()


def stream_commit_with_expiry(
    spark: SparkSession,
    tables: str,
    expiry: timedelta = 30 * MINUTE,
    output: str | None = None,
) -> DataFrame:
    """Match streaming commits to reads, evicting reads from state after ``expiry``. Zero disables eviction."""
    traces_df = stream_table(spark, tables, "traces")
    pipeline = commits.build_commit_matching_pipeline(
        traces_df, output or new_checkpoint_path(spark, "commits"), expiry
    )
    return matched_columns(pipeline.drain(), "consume_seq", "group_id")


def stream_send_timeouts(
    spark: SparkSession,
    tables: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Emit alerts for sends that never reached the broker or were never acknowledged."""
    traces_df, messages_df = stream_tables(spark, tables, "traces", "messages")
    pipeline = latencies.send_alerts(
        traces_df,
        messages_df,
        output or new_checkpoint_path(spark, "send-alerts"),
        rules,
    )
    return pipeline.drain().drop("due_ts")


def stream_trace_dedup(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the trace topic, keeping the first valid record for each trace id."""
    deduped_df = dedup.clean_stream(
        _stream_valid_traces(spark, tables),
        output or new_checkpoint_path(spark, "dedup"),
    ).drain()
    return deduped_df.select(
        "trace_id", *deduped_df.drop("trace_id", "trace_ts").columns
    )


def stream_over_consumption(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Emit an alert each time a consumer group rereads a record."""
    return consumers.build_reread_alerts_pipeline(
        _stream_valid_traces(spark, tables),
        output or new_checkpoint_path(spark, "rereads"),
    ).drain()


def stream_consumer_positions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Track the current position and committed offset per consumer group and partition."""
    return consumers.build_positions_pipeline(
        _stream_valid_traces(spark, tables),
        output or new_checkpoint_path(spark, "positions"),
    ).drain()


def stream_latency_windows(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Aggregate latency per trace type and topic in 15-minute sliding windows, updated when a trace is revised."""
    records_df = stream_table(spark, tables, "aggregated_log")
    return windows.build_latency_windows_pipeline(
        records_df, output or new_checkpoint_path(spark, "windows")
    ).drain()


def stream_client_sessions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Sessionize each client's activity on gaps of over 30 minutes to show restarts and idle periods."""
    traces_df = filter_valid_traces(stream_table(spark, tables, "traces"))
    return sessions.build_client_sessions_pipeline(
        traces_df, output or new_checkpoint_path(spark, "sessions")
    ).drain()


def hot_records_approx(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Detect poison records that account for over 1% of their topic's reads, using bounded state per topic."""
    traces_df = filter_valid_traces(stream_table(spark, tables, "traces"))
    return hot_records.build_hot_records_pipeline(
        traces_df, output or new_checkpoint_path(spark, "hot-records")
    ).drain()


def _stream_valid_traces(spark: SparkSession, tables: str) -> DataFrame:
    return select_accepted_traces(
        decode_and_validate_records(stream_table(spark, tables, "trace_log"))
    )

"""Message delivery reports covering the lifecycle from send to commit."""

from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    timestamp_micros,
    when,
)

from hoptrail.functions.time import HOUR, micros, millis_between, period_start, utc_day
from hoptrail.model import (
    ACK,
    COMMIT,
    CONSUME,
    FLOW_KEYS,
    GROUP_PARTITION_KEYS,
    GROUP_OFFSET_KEYS,
    OFFSET_KEYS,
    SEND,
)
from hoptrail.operators.joins import lookup_join, union_all
from hoptrail.operators.messages import get_correlated_messages, select_message_metadata
from hoptrail.operators.nearest import timed, with_latest_send
from hoptrail.operators.ordered import aggregate_in_range
from hoptrail.operators.traces import deduplicate_traces, has_offset_keys, is_type
from hoptrail.rules import DEFAULT_RULES, Rules
from hoptrail.session import materialize

_COUNT_COLUMNS = ["consumes", "reading_groups", "committed_groups"]


def resolve_consume_latencies(
    traces: DataFrame, messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return exactly one produce-to-consume latency per read, or null if it has no matching send."""
    deduplicated = materialize(
        deduplicate_traces(traces, SEND, CONSUME).drop("trace_date")
    )
    reads = deduplicated.filter(is_type(CONSUME))
    return with_latest_send(
        reads,
        deduplicated.filter(is_type(SEND)),
        materialize(get_correlated_messages(messages, rules)),
        rules,
    ).select(
        "trace_id",
        *GROUP_OFFSET_KEYS,
        col("client_id").alias("consumer_id"),
        col("send.client_id").alias("producer_id"),
        col("send.trace_ts").alias("sent_at"),
        col("trace_ts").alias("consumed_at"),
        millis_between("send.trace_ts", "trace_ts").alias("duration_ms"),
    )


def build_message_lifecycles(
    traces: DataFrame, messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per message with its send, store, ACK and first-read times, and how many groups committed it."""
    deduplicated = materialize(
        deduplicate_traces(traces).select(
            "trace_type", *GROUP_OFFSET_KEYS, "correlation_id", "record_ts", "trace_ts"
        )
    )
    sends = timed(
        deduplicated.filter(is_type(SEND) & isnotnull("correlation_id")),
        "correlation_id",
        "trace_ts",
    )
    stored_messages = timed(
        select_message_metadata(messages, rules).distinct(),
        *OFFSET_KEYS,
        "correlation_id",
    )
    tolerance_us = micros(rules.send_limit)
    return (
        aggregate_in_range(
            stored_messages,
            sends,
            FLOW_KEYS,
            "at",
            tolerance_us,
            tolerance_us,
            sent_at=(F.min, "trace_ts"),
        )
        .withColumn("stored_at", timestamp_micros("at"))
        .join(
            _aggregate_traces_by_position(deduplicated.filter(has_offset_keys())),
            OFFSET_KEYS,
            "left",
        )
        .select(
            *OFFSET_KEYS,
            "correlation_id",
            "sent_at",
            "stored_at",
            "acked_at",
            "first_consumed_at",
            *_COUNT_COLUMNS,
        )
        .fillna(0, _COUNT_COLUMNS)
    )


def _aggregate_traces_by_position(keyed_traces: DataFrame) -> DataFrame:
    committed_offsets = (
        keyed_traces.filter(is_type(COMMIT))
        .groupBy(*GROUP_PARTITION_KEYS)
        .agg(F.max("record_offset").alias("committed"))
    )
    deliveries = (
        keyed_traces.filter(is_type(CONSUME))
        .groupBy(*GROUP_OFFSET_KEYS)
        .agg(F.min("trace_ts").alias("read_at"), count("*").alias("reads"))
    )
    deliveries_with_commits = lookup_join(
        deliveries,
        materialize(committed_offsets),
        GROUP_PARTITION_KEYS,
        "left",
        by=["record_offset"],
        nulls_equal=True,
    )
    acks = keyed_traces.filter(is_type(ACK)).selectExpr(
        *OFFSET_KEYS, "trace_ts AS acked_at"
    )
    return (
        union_all(deliveries_with_commits, acks)
        .groupBy(*OFFSET_KEYS)
        .agg(
            F.min("acked_at").alias("acked_at"),
            F.min("read_at").alias("first_consumed_at"),
            F.sum("reads").alias("consumes"),
            count("reads").alias("reading_groups"),
            expr("count_if(committed >= record_offset)").alias("committed_groups"),
        )
    )


def compute_delivery_funnel(lifecycles: DataFrame) -> DataFrame:
    """Count the messages that reached each stage and all earlier stages, per topic and day.

    Takes the output of ``build_message_lifecycles``.
    """
    stages = {
        "messages": lit(True),
        "tagged": isnotnull("correlation_id"),
        "sent": isnotnull("sent_at"),
        "acked": isnotnull("acked_at"),
        "consumed": col("consumes") > 0,
        "committed": col("committed_groups") > 0,
    }
    counts = [
        count_if(reached).alias(name)
        for name, reached in zip(stages, accumulate(stages.values(), and_))
    ]
    return lifecycles.groupBy("topic", utc_day("stored_at").alias("stored_day")).agg(
        *counts
    )


def compute_hourly_failures(traces: DataFrame) -> DataFrame:
    """Compute send failure rates per producer and topic for each hour with a failure.

    An ACK with a negative offset indicates a failed send.
    """
    has_failed = col("record_offset") < 0
    return (
        deduplicate_traces(traces, ACK)
        .groupBy(
            "client_id", "topic", period_start("trace_ts", HOUR).alias("hour_start")
        )
        .agg(
            count("*").alias("acks"),
            count_if(has_failed).alias("failed"),
            F.min(when(has_failed, col("trace_ts"))).alias("first_failed_at"),
        )
        .filter("failed > 0")
        .withColumn("failure_rate", col("failed") / col("acks"))
    )

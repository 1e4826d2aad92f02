"""Reconciliation of raw traces with messages, to find what enrichment drops, duplicates or mismatches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    unix_micros,
    when,
)

from hoptrail.functions.time import micros, millis_between
from hoptrail.model import ACK, CONSUME, FLOW_KEYS, OFFSET_KEYS, SEND
from hoptrail.operators.joins import salted_join, union_all
from hoptrail.operators.messages import get_correlated_messages
from hoptrail.operators.nearest import (
    has_neighbour,
    timed,
    with_message,
    with_neighbours,
)
from hoptrail.operators.ordered import aggregate_in_range
from hoptrail.operators.quantiles import percentile, rank_values
from hoptrail.operators.traces import (
    DEFECTS,
    with_trace_ts,
    defect_reason,
    deduplicate_traces,
    ill_formed,
    filter_valid_traces,
)
from hoptrail.rules import DEFAULT_RULES, Rules
from hoptrail.session import materialize


def find_dropped_traces(
    traces: DataFrame, messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every raw trace dropped by enrichment, with the ``reason``."""
    trace_columns = ["seq", "trace_id", "trace_type", "client_id"]
    correlated_messages = materialize(get_correlated_messages(messages, rules))
    sends = timed(filter_valid_traces(traces, SEND), *trace_columns, "correlation_id")
    acks = filter_valid_traces(traces, ACK).select(
        *trace_columns, *OFFSET_KEYS, "record_ts"
    )
    classified = union_all(
        ill_formed(traces).withColumn("reason", lit("ill_formed")),
        _with_send_drop_reason(sends, correlated_messages, rules),
        _with_ack_drop_reason(acks, sends, correlated_messages, rules),
    )
    return classified.filter("reason IS NOT NULL").select(*trace_columns, "reason")


def _with_send_drop_reason(
    sends: DataFrame, correlated_messages: DataFrame, rules: Rules
) -> DataFrame:
    reason = (
        when(isnull("correlation_id"), "no_correlation_id")
        .when(isnull("last_at") & isnull("next_at"), "no_message")
        .when(~has_neighbour("at", rules.send_limit), "message_too_far")
    )
    return with_neighbours(
        sends, timed(correlated_messages, "correlation_id")
    ).withColumn("reason", reason)


def _with_ack_drop_reason(
    acks: DataFrame, sends: DataFrame, correlated_messages: DataFrame, rules: Rules
) -> DataFrame:
    send_limit_us = micros(rules.send_limit)
    ack_limit_us = micros(rules.ack_limit)
    stored_at = col("stored_at")
    acked_at = unix_micros("record_ts")
    # For each ACK, look up the latest send that matches its message and isn't too late for the ACK itself.
    upper_bound = greatest(
        stored_at, least(stored_at + send_limit_us, acked_at + ack_limit_us)
    )
    probes = (
        with_message(acks, correlated_messages)
        .drop(*OFFSET_KEYS)
        .withColumn("at", upper_bound)
    )

    within_send_limit = col("last_at") >= stored_at - send_limit_us
    within_ack_limit = F.abs(greatest("last_at", stored_at) - acked_at) <= ack_limit_us
    is_matched = coalesce(within_send_limit & within_ack_limit, lit(False))
    reason = when(~has_neighbour("stored_at", rules.send_limit), "no_send").when(
        ~is_matched, "send_too_far"
    )
    return with_neighbours(probes, sends).withColumn("reason", reason)


def find_ambiguous_ids(
    traces: DataFrame, messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find correlation ids with more than one send-message pair. Pairs are counted without being materialized."""
    sends = materialize(
        timed(
            deduplicate_traces(traces, SEND).filter("correlation_id IS NOT NULL"),
            "correlation_id",
            "topic",
        )
    )
    correlated_messages = materialize(
        timed(get_correlated_messages(messages, rules), "correlation_id", "topic")
    )

    # Count the messages in range of each send twice: across all topics (null scope), and within the send's topic.
    scope = explode(array_distinct(array(lit(None), "topic")))
    scoped_sends = sends.withColumn("scope", scope)
    scoped_messages = correlated_messages.withColumn("scope", scope)
    send_limit_us = micros(rules.send_limit)
    cross_topic_delta = expr(
        "CASE WHEN topic IS NULL THEN 0 WHEN scope IS NULL THEN near ELSE -near END"
    )
    send_stats = (
        aggregate_in_range(
            scoped_sends,
            scoped_messages,
            [*FLOW_KEYS, "scope"],
            "at",
            send_limit_us,
            send_limit_us,
            near=(F.sum, lit(1)),
        )
        .filter("near > 0")
        .groupBy(*FLOW_KEYS)
        .agg(
            expr("sum(near) FILTER (WHERE scope IS NULL)").alias("pairs"),
            expr("count_if(scope IS NULL)").alias("sends"),
            F.sum(cross_topic_delta).alias("cross_topic_pairs"),
        )
        .filter("pairs > 1")
    )
    message_stats = (
        with_neighbours(correlated_messages, sends)
        .filter(has_neighbour("at", rules.send_limit))
        .groupBy(*FLOW_KEYS)
        .agg(count("*").alias("messages"), count_distinct("topic").alias("topics"))
    )
    return send_stats.join(message_stats, FLOW_KEYS).select(
        *FLOW_KEYS, "pairs", "sends", "messages", "topics", "cross_topic_pairs"
    )


def find_correlation_conflicts(
    traces: DataFrame, messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find reads whose correlation id is missing or differs from that of the message at the same offset."""
    reads = deduplicate_traces(traces, CONSUME).withColumnRenamed(
        "correlation_id", "reported_id"
    )
    reads = materialize(
        reads.select("trace_id", *OFFSET_KEYS, "client_id", "reported_id")
    )
    message_ids = get_correlated_messages(messages, rules.for_all_topics()).selectExpr(
        *OFFSET_KEYS, "correlation_id AS message_id"
    )
    return (
        salted_join(reads, message_ids, OFFSET_KEYS, "inner", by=["trace_id"])
        .filter("NOT reported_id <=> message_id")
        .withColumn(
            "conflict_kind", expr("IF(reported_id IS NULL, 'missing', 'different')")
        )
    )


def estimate_clock_skew(traces: DataFrame, messages: DataFrame) -> DataFrame:
    """Estimate how far each client's clock leads the broker's by comparing trace and message timestamps.

    A message is stored before it is acknowledged or read, so a negative lead proves clock skew.
    """
    client_traces = deduplicate_traces(traces, ACK, CONSUME).filter(
        "client_id IS NOT NULL"
    )
    client_traces = materialize(
        client_traces.select("seq", *OFFSET_KEYS, "client_id", "trace_ts")
    )
    samples = salted_join(
        client_traces,
        messages.select(*OFFSET_KEYS, "record_ts").distinct(),
        OFFSET_KEYS,
        "inner",
        by=["seq"],
    )
    clock_deltas = samples.select(
        "client_id", millis_between("record_ts", "trace_ts").alias("lead_ms")
    )
    return (
        rank_values(clock_deltas, ["client_id"], "lead_ms")
        .groupBy("client_id")
        .agg(
            F.sum("copies").alias("samples"),
            expr("sum(IF(lead_ms < 0, copies, 0))").alias("impossible"),
            F.min("lead_ms").alias("min_lead_ms"),
            percentile("lead_ms", 50).alias("p50_lead_ms"),
        )
    )


def summarize_trace_quality(traces: DataFrame) -> DataFrame:
    """Count the traces per client that have each defect, duplicate an earlier id, or are ``usable``."""
    defect_counts = (
        with_trace_ts(traces)
        .groupBy("client_id")
        .agg(
            count("*").alias("traces"),
            *[count_if(defect_reason() == name).alias(name) for name in DEFECTS]
        )
    )
    usable_counts = (
        deduplicate_traces(traces).groupBy("client_id").agg(count("*").alias("usable"))
    )
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("traces", *DEFECTS, "usable")
    ]
    duplicate_count = col("traces") - sum(map(col, DEFECTS)) - col("usable")
    return (
        union_all(defect_counts, usable_counts)
        .groupBy("client_id")
        .agg(*totals)
        .select(
            "client_id", "traces", *DEFECTS, duplicate_count.alias("repeated"), "usable"
        )
    )

"""Metrics for tuning the time limits in ``Rules`` by evaluating candidate values against historical traces."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
)

from hoptrail.functions.time import (
    DAY,
    MINUTE,
    SECOND,
    interval,
    micros,
    millis_between,
)
from hoptrail.model import FLOW_KEYS, SEND
from hoptrail.operators.enrich import with_confirmed_read
from hoptrail.operators.joins import prefilter_by_keys, salted_join, union_all
from hoptrail.operators.messages import get_correlated_messages
from hoptrail.operators.nearest import timed
from hoptrail.operators.ordered import aggregate_in_range
from hoptrail.operators.ranking import top_per_key
from hoptrail.operators.stream_time import lookup_stream_time, with_stream_time
from hoptrail.operators.traces import deduplicate_traces, filter_valid_traces
from hoptrail.rules import DEFAULT_RULES, Rules
from hoptrail.session import materialize

# Candidate values, in seconds, for the send-to-message time limit, the allowed lateness and the commit expiry.
SEND_LIMITS_S = (1, 10, 60, 120, 300, 600, 3600, 86400)
LATENESS_THRESHOLDS_S = (60, 300, 3600, 21600, 86400, 172800)
EXPIRIES_S = (10, 60, 300, 1800, 21600, 86400)
# Correlation ids with up to this many messages are counted from an array. Hot keys use a range aggregation.
MAX_COLLECTED_MESSAGES = 100


def find_late_arrivals(
    traces: DataFrame, tolerance: timedelta = 5 * MINUTE, retention: timedelta = DAY
) -> DataFrame:
    """Return the traces, valid or not, that arrived more than ``tolerance`` behind stream time.

    ``expired`` flags the traces that a stream with a state retention of ``retention`` would drop.
    """
    return (
        with_stream_time(traces.select("seq", "trace_id", "trace_type", "record_ts"))
        .filter(_is_late("record_ts", tolerance))
        .withColumn("behind_ms", millis_between("record_ts", "stream_time"))
        .withColumn("expired", _is_late("record_ts", retention))
    )


def evaluate_lateness_thresholds(
    traces: DataFrame, thresholds_s: Sequence[int] = LATENESS_THRESHOLDS_S
) -> DataFrame:
    """Count the valid traces that exceed each candidate lateness threshold, per trace type.

    This is an upper bound on what a stream would drop, since its watermark only advances between batches.
    """
    timed_traces = with_stream_time(
        filter_valid_traces(traces).select("seq", "trace_type", "record_ts")
    )
    late_counts = timed_traces.groupBy("trace_type").agg(
        count("*").alias("traces"),
        _count_late("record_ts", thresholds_s).alias("counts"),
    )
    return late_counts.select(
        "trace_type", "traces", explode("counts").alias("lateness_s", "too_late")
    ).selectExpr(
        "trace_type",
        "lateness_s",
        "traces",
        "too_late",
        "too_late / traces AS lost_share",
    )


def evaluate_expiries(
    traces: DataFrame, expiries_s: Sequence[int] = EXPIRIES_S
) -> DataFrame:
    """Count the commits whose matching read would have expired, per consumer group and candidate expiry."""
    matches = with_confirmed_read(traces).filter("read IS NOT NULL")
    timed_matches = lookup_stream_time(
        matches.selectExpr("seq", "group_id", "read.record_ts AS read_ts"), traces
    )
    expired_counts = timed_matches.groupBy("group_id").agg(
        count("*").alias("matched"), _count_late("read_ts", expiries_s).alias("counts")
    )
    return expired_counts.select(
        "group_id", "matched", explode("counts").alias("expiry_s", "expired")
    ).selectExpr(
        "group_id", "expiry_s", "matched", "expired", "expired / matched AS lost_share"
    )


def evaluate_send_limits(
    traces: DataFrame,
    messages: DataFrame,
    rules: Rules = DEFAULT_RULES,
    limits_s: Sequence[int] = SEND_LIMITS_S,
    max_collected: int = MAX_COLLECTED_MESSAGES,
) -> DataFrame:
    """Count the matched and ambiguously matched sends for each candidate send-to-message time limit."""
    limits = explode(lit(list(limits_s))).alias("limit_s")
    sends = materialize(
        timed(
            deduplicate_traces(traces, SEND).filter("correlation_id IS NOT NULL"),
            "correlation_id",
            "seq",
        )
    )
    timed_messages = materialize(
        timed(get_correlated_messages(messages, rules), "correlation_id")
    )
    # Ensure every limit gets an output row, even if there are no sends.
    all_limits = traces.sparkSession.range(1, numPartitions=1).select(limits)
    return (
        union_all(
            _count_near_messages(sends, timed_messages, limits, max_collected),
            all_limits,
        )
        .groupBy("limit_s")
        .agg(
            count("seq").alias("sends"),
            expr("count_if(near >= 1)").alias("matched"),
            expr("count_if(near >= 2)").alias("ambiguous"),
            expr("coalesce(sum(near), 0)").alias("pairs"),
        )
    )


def _count_near_messages(
    sends: DataFrame, messages: DataFrame, limits: Column, max_collected: int
) -> DataFrame:
    """For each send and ``limit_s``, count the messages with the same correlation id within that limit as ``near``."""
    limit_us = col("limit_s").cast("long") * micros(SECOND)
    earliest_messages = top_per_key(
        messages, FLOW_KEYS, ["at"], max_collected + 1, "rank"
    )
    message_times = earliest_messages.groupBy(*FLOW_KEYS).agg(
        collect_list("at").alias("times")
    )
    sends = materialize(
        salted_join(sends, message_times, FLOW_KEYS, "left", by=["seq"])
    )

    is_hot_key = coalesce(array_size("times") > max_collected, lit(False))
    match_count = array_size(
        F.filter("times", lambda time: F.abs(time - col("at")) <= limit_us)
    )
    regular_counts = (
        sends.filter(~is_hot_key).select("*", limits).withColumn("near", match_count)
    )
    hot_key_sends = sends.filter(is_hot_key).drop("times")
    if hot_key_sends.isEmpty():
        return regular_counts
    probes = hot_key_sends.select("*", limits)
    candidates = prefilter_by_keys(messages, hot_key_sends, FLOW_KEYS).select(
        "*", limits
    )
    return union_all(
        regular_counts,
        aggregate_in_range(
            probes,
            candidates,
            [*FLOW_KEYS, "limit_s"],
            "at",
            limit_us,
            limit_us,
            near=(F.sum, lit(1)),
        ),
    )


def _is_late(timestamp_col: str, threshold: timedelta) -> Column:
    return col(timestamp_col) < col("stream_time") - interval(threshold)


def _count_late(timestamp_col: str, thresholds_s: Sequence[int]) -> Column:
    """Build an aggregate that maps each threshold to the number of rows lagging stream time by more than that."""
    counts = [
        count_if(_is_late(timestamp_col, seconds * SECOND)) for seconds in thresholds_s
    ]
    return map_from_arrays(lit(list(thresholds_s)), array(*counts))

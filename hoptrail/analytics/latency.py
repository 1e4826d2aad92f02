"""Latency and traffic metrics computed from the enriched documents in the search index."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    dense_rank,
    desc,
    explode,
    expr,
    grouping,
    isnotnull,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_date,
    weekday,
    when,
)

from hoptrail.functions.time import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    micros,
    period_no,
    period_start,
    utc_day,
)
from hoptrail.model import ACK, COMMIT, CONSUME, GROUP_OFFSET_KEYS, OFFSET_KEYS, SEND
from hoptrail.operators.joins import salted_join
from hoptrail.operators.ordered import with_running_aggregates, agg_cumulative
from hoptrail.operators.quantiles import percentile, rank_values
from hoptrail.operators.ranking import top_per_key
from hoptrail.operators.traces import (
    TYPE_COUNT_COLUMNS,
    weighted_count_if,
    has_offset_keys,
    is_type,
    with_copy_count,
    filter_valid_traces,
)
from hoptrail.session import materialize


def get_documents_with_latency(index: DataFrame, *trace_types: str) -> DataFrame:
    """Return valid documents with a non-null latency."""
    return filter_valid_traces(index, *trace_types).filter("duration_ms IS NOT NULL")


def hourly_summary(index: DataFrame) -> DataFrame:
    """Summarize produce-to-consume latency per hour, topic and consumer group, with exact p50 and p95."""
    keys = ["hour_start", "topic", "group_id"]
    reads = filter_valid_traces(index, CONSUME).withColumn(
        "hour_start", period_start("trace_ts", HOUR)
    )
    return (
        rank_values(with_copy_count(reads), keys, "duration_ms", weight="copies")
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("consumes"),
            coalesce(F.max("ranked"), lit(0)).alias("timed"),
            (
                F.sum(col("duration_ms").cast("double") * col("copies"))
                / F.max("ranked")
            ).alias("avg_ms"),
            percentile("duration_ms", 50).alias("p50_ms"),
            percentile("duration_ms", 95).alias("p95_ms"),
            F.max("duration_ms").alias("max_ms"),
        )
    )


def histogram(index: DataFrame) -> DataFrame:
    """Build a latency histogram per trace type and topic, using power-of-two buckets.

    Zero has its own bucket, and all negative values share one.
    """
    bucket = expr(
        "IF(duration_ms > 0, shiftleft(1L, length(bin(duration_ms)) - 1), greatest(duration_ms, -1))"
    )
    counts = (
        get_documents_with_latency(with_copy_count(index))
        .groupBy("trace_type", "topic", bucket.alias("from_ms"))
        .agg(weighted_count_if().alias("documents"))
    )
    window = Window.partitionBy("trace_type", "topic")
    cumulative_share = F.sum("documents").over(window.orderBy("from_ms")) / F.sum(
        "documents"
    ).over(window)
    return counts.withColumn("cumulative_share", cumulative_share)


def rollup(index: DataFrame) -> DataFrame:
    """Roll up latency and coverage (the share of documents with a latency) by trace type, topic and partition."""
    keys = ["trace_type", "topic", "partition_no"]
    spans_topics = grouping("topic") == 1
    spans_partitions = grouping("partition_no") == 1
    level = (
        when(spans_topics, "type")
        .when(spans_partitions, "topic")
        .otherwise("partition")
    )
    latency_count = weighted_count_if(isnotnull("duration_ms"))
    return (
        filter_valid_traces(with_copy_count(index), ACK, CONSUME, COMMIT)
        .groupingSets([keys[:1], keys[:2], keys], *keys)
        .agg(
            level.alias("level_name"),
            weighted_count_if().alias("documents"),
            latency_count.alias("timed"),
            (latency_count / weighted_count_if()).alias("coverage"),
            F.min("duration_ms").alias("min_ms"),
            try_divide(
                F.sum(col("duration_ms").cast("double") * col("copies")), latency_count
            ).alias("avg_ms"),
            F.max("duration_ms").alias("max_ms"),
        )
        .select(
            "level_name",
            *keys,
            "documents",
            "timed",
            "coverage",
            "min_ms",
            "avg_ms",
            "max_ms",
        )
    )


def compute_latency_breakdown(index: DataFrame) -> DataFrame:
    """Break latency down into ack, wait and commit stages for each record and consumer group that read it."""

    def min_latency(trace_type: str) -> Column:
        return F.min(when(is_type(trace_type), col("duration_ms"))).alias(
            f"{trace_type.lower()}_ms"
        )

    keyed_documents = index.filter(has_offset_keys())
    acks = (
        get_documents_with_latency(keyed_documents, ACK)
        .groupBy(*OFFSET_KEYS)
        .agg(min_latency(ACK))
    )
    deliveries = materialize(
        filter_valid_traces(keyed_documents, CONSUME, COMMIT)
        .groupBy(*GROUP_OFFSET_KEYS)
        .agg(
            min_latency(CONSUME),
            min_latency(COMMIT),
            bool_or(is_type(CONSUME)).alias("was_read"),
        )
        .filter("was_read")
    )
    return salted_join(
        deliveries, acks, OFFSET_KEYS, "left", by=["group_id"]
    ).selectExpr(
        *GROUP_OFFSET_KEYS,
        "ack_ms",
        "consume_ms",
        "commit_ms",
        "try_subtract(consume_ms, ack_ms) AS wait_ms",
        "try_add(consume_ms, commit_ms) AS total_ms",
    )


def hourly_traffic(index: DataFrame) -> DataFrame:
    """Count traces per topic, hour and type, for all 24 hours of every day on which the topic was active."""
    counts = (
        filter_valid_traces(with_copy_count(index))
        .filter("topic IS NOT NULL")
        .groupBy("topic", period_no("trace_ts", HOUR).alias("hour"))
        .agg(
            *(
                weighted_count_if(is_type(trace_type)).alias(name)
                for trace_type, name in TYPE_COUNT_COLUMNS.items()
            )
        )
    )
    count_columns = list(TYPE_COUNT_COLUMNS.values())
    # Explode each active hour to all 24 hours of its day, so hours without traffic are zero-filled.
    day_start = col("hour") - pmod("hour", 24)
    is_source_hour = col("hour") == col("clock_hour")
    zero_filled = (
        counts.withColumn("clock_hour", explode(sequence(day_start, day_start + 23)))
        .groupBy("topic", "clock_hour")
        .agg(
            *[
                F.sum(when(is_source_hour, col(name)).otherwise(0)).alias(name)
                for name in count_columns
            ]
        )
    )
    rolling_24h_window = (
        Window.partitionBy("topic").orderBy("clock_hour").rangeBetween(-23, 0)
    )
    return zero_filled.select(
        "topic",
        timestamp_micros(col("clock_hour") * micros(HOUR)).alias("hour_start"),
        *count_columns,
        F.sum(TYPE_COUNT_COLUMNS[SEND]).over(rolling_24h_window).alias("sends_24h"),
    )


def slowest(index: DataFrame, size: int = 10) -> DataFrame:
    """Return the ``size`` highest-latency documents per trace type and topic."""
    keys = ["trace_type", "topic"]
    top = top_per_key(
        get_documents_with_latency(index),
        keys,
        [desc("duration_ms"), "trace_id"],
        size,
        "rank_no",
    )
    return top.select(
        *keys,
        "rank_no",
        "trace_id",
        "partition_no",
        "record_offset",
        "correlation_id",
        "client_id",
        "duration_ms",
    )


def incidents(index: DataFrame, slow_after: timedelta = MINUTE) -> DataFrame:
    """Find runs of consecutive slow hours per consumer group.

    An hour is slow when more than half of its known read latencies exceed ``slow_after``.
    """
    is_slow = col("duration_ms") > slow_after / MILLISECOND
    hourly_stats = (
        get_documents_with_latency(with_copy_count(index), CONSUME)
        .groupBy("group_id", period_no("trace_ts", HOUR).alias("hour"), "topic")
        .agg(
            weighted_count_if().alias("consumes"),
            weighted_count_if(is_slow).alias("slow"),
            F.max("duration_ms").alias("max_ms"),
        )
    )
    hour_window = Window.partitionBy("group_id", "hour")
    slow_hours = hourly_stats.withColumn(
        "bad", 2 * F.sum("slow").over(hour_window) > F.sum("consumes").over(hour_window)
    ).filter("bad")
    # Gaps and islands: the hour minus its dense rank is constant across consecutive slow hours.
    run_id = col("hour") - dense_rank().over(
        Window.partitionBy("group_id").orderBy("hour")
    )
    return (
        slow_hours.withColumn("run", run_id)
        .groupBy("group_id", "run")
        .agg(
            timestamp_micros(F.min("hour") * micros(HOUR)).alias("start_hour"),
            (F.max("hour") - F.min("hour") + 1).alias("hours"),
            F.sum("consumes").alias("consumes"),
            F.sum("slow").alias("slow"),
            count_distinct("topic").alias("topics"),
            F.max("max_ms").alias("max_ms"),
        )
        .drop("run")
    )


def compare_weekly_latency(index: DataFrame) -> DataFrame:
    """Compare median latency week over week for each topic and consumer group."""
    keys = ["week_start", "topic", "group_id"]
    day = utc_day("trace_ts")
    reads = get_documents_with_latency(index, CONSUME).withColumn(
        "week_start", date_sub(day, weekday(day))
    )
    weekly_stats = (
        rank_values(reads, keys, "duration_ms")
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("timed"),
            percentile("duration_ms", 50).alias("p50_ms"),
        )
    )
    previous_week_window = (
        Window.partitionBy("topic", "group_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_stats.withColumn(
        "previous_p50_ms", F.max("p50_ms").over(previous_week_window)
    ).withColumn(
        "ratio", expr("IF(previous_p50_ms > 0, p50_ms / previous_p50_ms, NULL)")
    )


def compute_peak_inflight(index: DataFrame, max_latency: timedelta = DAY) -> DataFrame:
    """Compute each producer's peak number of in-flight (unacknowledged) messages and when it was first reached."""
    has_valid_latency = col("duration_ms").between(1, max_latency // MILLISECOND)
    acks = filter_valid_traces(index, ACK).filter(
        has_valid_latency & isnotnull("client_id")
    )
    boundary_events = acks.selectExpr(
        "client_id",
        "stack(2, unix_micros(trace_ts) - 1000 * duration_ms, 1, duration_ms, unix_micros(trace_ts), -1, NULL)"
        " AS (at, change, duration_ms)",
    )
    # Sum the changes per timestamp so that a message ending exactly when another starts doesn't overlap it.
    net_changes = boundary_events.groupBy("client_id", "at").agg(
        F.sum("change").alias("change"),
        count("duration_ms").alias("acks"),
        F.sum("duration_ms").alias("total_ms"),
        F.max("duration_ms").alias("max_ms"),
    )
    inflight_counts = with_running_aggregates(
        materialize(net_changes),
        ["client_id"],
        ["at"],
        level=agg_cumulative(F.sum, "change"),
    )
    return inflight_counts.groupBy("client_id").agg(
        F.sum("acks").alias("acks"),
        (F.sum("total_ms") / F.sum("acks")).alias("avg_ms"),
        F.max("max_ms").alias("max_ms"),
        F.max("level").alias("peak"),
        timestamp_micros(min_by("at", struct(-col("level"), "at"))).alias("peak_at"),
    )

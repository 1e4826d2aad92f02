"""Duplicate consumption: records that a consumer group read more than once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, when

from hoptrail.analytics.commits import with_covering_commit
from hoptrail.functions.time import millis_between, utc_day
from hoptrail.model import (
    EVENT_TIME_ORDER,
    COMMIT,
    CONSUME,
    GROUP_PARTITION_KEYS,
    GROUP_OFFSET_KEYS,
    OFFSET_KEYS,
)
from hoptrail.operators.joins import union_all
from hoptrail.operators.ordered import with_previous_row
from hoptrail.operators.traces import (
    has_offset_keys,
    is_type,
    get_traces_with_offset_keys,
    filter_valid_traces,
)
from hoptrail.session import materialize


def find_reread_records(traces: DataFrame) -> DataFrame:
    """Find records that a consumer group read more than once. A redelivered trace doesn't count as a reread."""
    return (
        get_traces_with_offset_keys(traces, CONSUME)
        .groupBy(*GROUP_OFFSET_KEYS)
        .agg(
            count("*").alias("consumes"),
            count_distinct("client_id").alias("clients"),
            F.min("trace_ts").alias("first_at"),
            F.max("trace_ts").alias("last_at"),
        )
        .filter("consumes > 1")
    )


def daily_rate(index: DataFrame) -> DataFrame:
    """Compute the daily reread rate per topic and consumer group, including records first read on earlier days."""
    daily_counts = (
        filter_valid_traces(index, CONSUME)
        .filter(has_offset_keys())
        .groupBy(*GROUP_OFFSET_KEYS, utc_day("trace_ts").alias("trace_day"))
        .agg(count("*").alias("consumes"))
    )
    # After aggregation, a record has one row per day regardless of how often it was read.
    is_first_day = col("trace_day") == F.min("trace_day").over(
        Window.partitionBy(*GROUP_OFFSET_KEYS)
    )
    return (
        daily_counts.withColumn("repeats", col("consumes") - is_first_day.cast("int"))
        .groupBy("trace_day", "topic", "group_id")
        .agg(
            F.sum("consumes").alias("consumes"),
            F.sum("repeats").alias("repeats"),
            expr("count_if(repeats > 0)").alias("repeated_records"),
        )
        .withColumn("rate", col("repeats") / col("consumes"))
    )


def find_rewinds(traces: DataFrame) -> DataFrame:
    """Find reads that didn't advance their consumer group's offset in the partition, with the rewind depth."""
    reads = materialize(
        get_traces_with_offset_keys(traces, CONSUME).select(
            "trace_id", *GROUP_OFFSET_KEYS, *EVENT_TIME_ORDER, "client_id"
        )
    )
    with_previous = with_previous_row(
        reads,
        GROUP_PARTITION_KEYS,
        EVENT_TIME_ORDER,
        "trace_ts",
        "record_offset",
        "client_id",
    )
    return with_previous.filter("record_offset <= previous.record_offset").select(
        "trace_id",
        *GROUP_PARTITION_KEYS,
        col("trace_ts").alias("rewound_at"),
        col("previous.record_offset").alias("from_offset"),
        col("record_offset").alias("to_offset"),
        expr("try_add(try_subtract(previous.record_offset, record_offset), 1)").alias(
            "depth"
        ),
        millis_between("previous.trace_ts", "trace_ts").alias("pause_ms"),
        expr("NOT client_id <=> previous.client_id").alias("client_changed"),
    )


def summarize_reread_causes(traces: DataFrame) -> DataFrame:
    """Count rereads per consumer group, topic and cause.

    The cause is ``handover`` if a different client reread the record, ``replay`` if the record was
    committed since the previous read, and ``retry`` otherwise.
    """
    columns = ["trace_type", *GROUP_OFFSET_KEYS, "seq"]
    consumer_traces = materialize(
        get_traces_with_offset_keys(traces, CONSUME, COMMIT).select(
            *columns, "trace_ts", "client_id"
        )
    )
    # Give each reread the previous read's timestamp, so the lookup finds the commit that covered that read.
    rereads = (
        with_previous_row(
            consumer_traces.filter(is_type(CONSUME)),
            GROUP_OFFSET_KEYS,
            EVENT_TIME_ORDER,
            "trace_ts",
            "client_id",
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            *columns,
            "previous.trace_ts",
            "trace_ts AS repeated_ts",
            "NOT client_id <=> previous.client_id AS handed_over",
        )
    )
    commits = consumer_traces.filter(is_type(COMMIT)).drop("client_id")
    cause = (
        when(col("handed_over"), "handover")
        .when(col("commit.trace_ts") < col("repeated_ts"), "replay")
        .otherwise("retry")
    )
    return (
        with_covering_commit(union_all(rereads, commits))
        .groupBy("group_id", "topic", cause.alias("cause"))
        .agg(count("*").alias("repeats"), count_distinct(*OFFSET_KEYS).alias("records"))
    )

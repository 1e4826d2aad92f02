"""Approximate metrics from mergeable sketches, for when exact results would require shuffling the whole index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from hoptrail.analytics.latency import get_documents_with_latency
from hoptrail.functions.time import utc_day
from hoptrail.model import CONSUME, OFFSET_KEYS
from hoptrail.operators.traces import has_offset_keys, filter_valid_traces

# 2^14 registers: 8 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _hll_sketch(*columns: str) -> Column:
    # Hash the input because the sketch skips empty strings, which are valid ids.
    return hll_sketch_agg(when(isnotnull(columns[0]), xxhash64(*columns)), SKETCH_BITS)


def _estimate_cardinality(sketch_column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column))


def estimate_latency_percentiles(
    index: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate p50, p95 and p99 latency per trace type and topic, each within a rank error of ``1 / accuracy``."""
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        "duration_ms", [p / 100 for p in percentiles], accuracy
    )
    return (
        get_documents_with_latency(index)
        .groupBy("trace_type", "topic")
        .agg(
            count("*").alias("timed"),
            F.min("duration_ms").alias("min_ms"),
            *[estimates[i].alias(f"p{p}_ms") for i, p in enumerate(percentiles)],
            F.max("duration_ms").alias("max_ms"),
        )
    )


def estimate_distinct_flows(index: DataFrame) -> DataFrame:
    """Estimate distinct flows and clients per topic and day. Rows with a null ``trace_day`` cover all days."""
    daily_sketches = (
        filter_valid_traces(index)
        .filter("topic IS NOT NULL")
        .groupBy("topic", utc_day("trace_ts").alias("day"))
        .agg(
            count("*").alias("documents"),
            _hll_sketch("correlation_id").alias("flows"),
            _hll_sketch("client_id").alias("clients"),
        )
    )
    return (
        daily_sketches.withColumn("trace_day", explode(array("day", lit(None))))
        .groupBy("topic", "trace_day")
        .agg(
            F.sum("documents").alias("documents"),
            _estimate_cardinality("flows").alias("flows"),
            _estimate_cardinality("clients").alias("clients"),
        )
    )


def summarize_daily_reads(index: DataFrame) -> DataFrame:
    """Compute the read count and an HLL sketch of the records read, per consumer group and day."""
    return (
        filter_valid_traces(index, CONSUME)
        .filter(has_offset_keys())
        .groupBy("group_id", utc_day("trace_ts").alias("trace_day"))
        .agg(count("*").alias("consumes"), _hll_sketch(*OFFSET_KEYS).alias("records"))
    )


def estimate_rolling_reads(summaries: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate reads per record over the trailing ``window_days``, using only ``summarize_daily_reads`` output."""
    rolling_totals = (
        summaries.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy("group_id", date_add("trace_day", "age").alias("trace_day"))
        .agg(
            F.sum("consumes").alias("consumes"),
            _estimate_cardinality("records").alias("records"),
            F.min("age").alias("newest"),
        )
    )
    return (
        rolling_totals.filter("newest = 0")
        .selectExpr(
            "group_id",
            "trace_day",
            "consumes",
            "greatest(least(records, consumes), 1) AS records",
        )
        .withColumn("reads_per_record", col("consumes") / col("records"))
    )

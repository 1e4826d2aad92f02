"""Exact and approximate dashboard queries over the enriched index."""

from pyspark.sql import DataFrame, SparkSession

from hoptrail.analytics import dashboard, latency, rereads, sketches
from hoptrail.session import new_checkpoint_path
from hoptrail.sinks.tables import write_snapshot
from hoptrail.sources.tables import read_table


def latency_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute hourly mean, median, p95 and maximum produce-to-consume latency per topic and consumer group."""
    return latency.hourly_summary(read_table(spark, tables, "trace_index"))


def latency_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Build a latency histogram per trace type and topic, using base-2 exponential buckets."""
    return latency.histogram(read_table(spark, tables, "trace_index"))


def latency_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up latency and enrichment coverage by trace type, topic and partition."""
    return latency.rollup(read_table(spark, tables, "trace_index"))


def latency_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Break down latency per record and consumer group into acknowledgement, broker and commit time."""
    return latency.compute_latency_breakdown(read_table(spark, tables, "trace_index"))


def traffic_over_time(spark: SparkSession, tables: str) -> DataFrame:
    """Compute hourly traffic per topic and trace type, including empty hours, with a rolling 24-hour send count."""
    return latency.hourly_traffic(read_table(spark, tables, "trace_index"))


def slowest_traces(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten highest-latency documents per trace type and topic."""
    return latency.slowest(read_table(spark, tables, "trace_index"))


def latency_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Find periods in which a consumer group's latency mostly exceeded one minute."""
    return latency.incidents(read_table(spark, tables, "trace_index"))


def latency_week_over_week(spark: SparkSession, tables: str) -> DataFrame:
    """Compare median latency week over week per topic and consumer group to detect regressions."""
    return latency.compare_weekly_latency(read_table(spark, tables, "trace_index"))


def producer_inflight_peak(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the peak number of in-flight (unacknowledged) messages per producer."""
    return latency.compute_peak_inflight(read_table(spark, tables, "trace_index"))


def over_consumption_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the daily reread rate per topic and consumer group."""
    return rereads.daily_rate(read_table(spark, tables, "trace_index"))


def dashboard_refresh(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write all dashboard data points as one snapshot partitioned by panel, so the panels update together."""
    points_df = dashboard.build_dashboard_points(
        read_table(spark, tables, "trace_index")
    )
    return write_snapshot(
        points_df,
        output or new_checkpoint_path(spark, "dashboard"),
        partition_by=["panel"],
    )


def latency_percentiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate median and tail latency per trace type and topic."""
    return sketches.estimate_latency_percentiles(
        read_table(spark, tables, "trace_index")
    )


def distinct_flows_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct flow and client counts per topic, daily and overall."""
    return sketches.estimate_distinct_flows(read_table(spark, tables, "trace_index"))


def rolling_records_read_approx(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches per consumer group and use them to estimate rolling seven-day reads per record."""
    sketches_df = sketches.summarize_daily_reads(
        read_table(spark, tables, "trace_index")
    )
    return sketches.estimate_rolling_reads(
        write_snapshot(
            sketches_df, output or new_checkpoint_path(spark, "read-summaries")
        )
    )

"""Queries for checking the data quality of enriched traces and tuning enrichment thresholds."""

from pyspark.sql import DataFrame, SparkSession

from hoptrail.analytics import commits, reconciliation, tuning
from hoptrail.rules import DEFAULT_RULES, Rules
from hoptrail.sources.tables import read_table, read_tables


def dropped_traces(
    spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List raw traces dropped by enrichment, with the reason, to reconcile the raw and enriched indexes."""
    return reconciliation.find_dropped_traces(
        *read_tables(spark, tables, "traces", "messages"), rules
    )


def ambiguous_correlation_ids(
    spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find correlation ids that match multiple sends and messages, causing join fan-out in the enriched traces."""
    return reconciliation.find_ambiguous_ids(
        *read_tables(spark, tables, "traces", "messages"), rules
    )


def correlation_conflicts(
    spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find reads that break a flow because their correlation id is missing or differs from the message's."""
    return reconciliation.find_correlation_conflicts(
        *read_tables(spark, tables, "traces", "messages"), rules
    )


def clock_skew(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each client's clock skew relative to the broker, to identify clients that distort latencies."""
    return reconciliation.estimate_clock_skew(
        *read_tables(spark, tables, "traces", "messages")
    )


def client_trace_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Count traces per client and data quality issue to identify applications with faulty instrumentation."""
    return reconciliation.summarize_trace_quality(read_table(spark, tables, "traces"))


def commit_pairing(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-check commit latencies by pairing each record's nth commit with its nth read."""
    return commits.pair_commits_by_rank(read_table(spark, tables, "traces"))


def late_traces(spark: SparkSession, tables: str) -> DataFrame:
    """Find traces that arrived over five minutes behind stream time, flagging those lost with one-day retention."""
    return tuning.find_late_arrivals(read_table(spark, tables, "traces"))


def join_window_fit(
    spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count matched and ambiguously matched sends for each candidate ``send.limit``."""
    return tuning.evaluate_send_limits(
        *read_tables(spark, tables, "traces", "messages"), rules
    )


def lateness_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Count traces per type that each candidate ``lateness`` could drop in exchange for bounded state."""
    return tuning.evaluate_lateness_thresholds(read_table(spark, tables, "traces"))


def commit_expiry_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Count commits per consumer group that would lose their latency under each candidate ``commit.expiry``."""
    return tuning.evaluate_expiries(read_table(spark, tables, "traces"))

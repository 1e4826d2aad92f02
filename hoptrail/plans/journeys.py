"""Queries that trace messages through the broker and flows across services."""

from pyspark.sql import DataFrame, SparkSession

from hoptrail.analytics import delivery, flows, topics
from hoptrail.rules import DEFAULT_RULES, Rules
from hoptrail.sources.tables import read_table, read_tables


def message_lifecycle(
    spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each message's send, ack and first read times, and the number of groups that committed it."""
    return delivery.build_message_lifecycles(
        *read_tables(spark, tables, "traces", "messages"), rules
    ).drop("stored_at")


def delivery_funnel(
    spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the daily stored-to-committed funnel per topic, showing where tracing or delivery drops off."""
    return delivery.compute_delivery_funnel(
        delivery.build_message_lifecycles(
            *read_tables(spark, tables, "traces", "messages"), rules
        )
    )


def failed_sends(spark: SparkSession, tables: str) -> DataFrame:
    """Report sends rejected by the broker per producer and hour. Enrichment silently drops these sends."""
    return delivery.compute_hourly_failures(read_table(spark, tables, "traces"))


def duplicate_messages(
    spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate messages caused by producer retries."""
    return topics.find_retry_duplicates(read_table(spark, tables, "messages"), rules)


def partition_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Measure partition skew per topic and identify hot keys."""
    return topics.compute_partition_skew(read_table(spark, tables, "messages"))


def scattered_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Check each topic for record keys that span multiple partitions and so have no ordering guarantee."""
    return topics.summarize_multi_partition_keys(read_table(spark, tables, "messages"))


def service_map(spark: SparkSession, tables: str) -> DataFrame:
    """Build a service map of traffic by producer, topic and consumer group."""
    return flows.build_service_map(read_table(spark, tables, "traces"))


def flow_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Compute end-to-end latency across services, from a flow's first send to its last read, excluding redeliveries."""
    return flows.compute_end_to_end_latency(read_table(spark, tables, "traces"))


def flow_paths(
    spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the frequency and duration of each route that flows take through the topics."""
    return flows.summarize_routes(read_table(spark, tables, "messages"), rules)


def message_lineage(
    spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Trace each message's lineage, hop by hop, back to its root message."""
    return flows.build_lineage(*read_tables(spark, tables, "traces", "messages"), rules)


def topic_reachability(spark: SparkSession, tables: str) -> DataFrame:
    """Find all topics downstream of each topic, flagging those that form a retry cycle with it."""
    return flows.compute_topic_reachability(read_table(spark, tables, "traces"))


def correlation_stitching(
    spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge flows that were split because a record has multiple correlation ids."""
    return flows.stitch_flows(*read_tables(spark, tables, "traces", "messages"), rules)

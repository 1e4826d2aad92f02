"""Queries on consumer group read and commit behavior."""

from pyspark.sql import DataFrame, SparkSession

from hoptrail.analytics import commits, consumers, rereads
from hoptrail.sources.tables import read_table, read_tables


def over_consumption(spark: SparkSession, tables: str) -> DataFrame:
    """Find records that a consumer group read more than once."""
    return rereads.find_reread_records(read_table(spark, tables, "traces"))


def over_consumption_causes(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize rereads by cause: reassignment between clients, replay of committed records, or retry."""
    return rereads.summarize_reread_causes(read_table(spark, tables, "traces"))


def consumer_rewinds(spark: SparkSession, tables: str) -> DataFrame:
    """Find when and how far each consumer group rewound its offset in a partition."""
    return rereads.find_rewinds(read_table(spark, tables, "traces"))


def consumer_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Compute lag per consumer group and partition as the number of messages past the committed offset."""
    return consumers.compute_consumer_lag(
        *read_tables(spark, tables, "traces", "messages")
    )


def consumer_lag_over_time(spark: SparkSession, tables: str) -> DataFrame:
    """Compute hourly lag per consumer group and partition."""
    return consumers.compute_hourly_lag(
        *read_tables(spark, tables, "traces", "messages")
    )


def skipped_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Find offset ranges that a consumer group skipped, which may indicate message loss."""
    return consumers.find_skipped_ranges(
        *read_tables(spark, tables, "traces", "messages")
    )


def partition_ownership(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each group's partition assignment history and how long each rebalance paused consumption."""
    return consumers.compute_partition_assignments(read_table(spark, tables, "traces"))


def commit_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Match each read to the commit that covers it, with nulls for uncommitted reads."""
    return commits.compute_commit_coverage(read_table(spark, tables, "traces"))


def commit_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each consumer group's commit frequency, batch size, and no-op or backward commits."""
    return commits.summarize_commit_patterns(read_table(spark, tables, "traces"))

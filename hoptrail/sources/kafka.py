"""Kafka sources. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, shiftleft, struct

from hoptrail.functions.headers import last_header
from hoptrail.model import VERSION_HEADERS
from hoptrail.rules import Rules

# ``seq`` packs the offset into its high bits and the partition into its low bits.
_PARTITION_BITS = 16


def to_trace_log(kafka_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert rows from Spark's Kafka source to trace log records.

    ``seq`` is unique and preserves order within each partition. Per-partition ordering is sufficient,
    since the reads and commits of a record have the same key and so share a partition.
    """
    return kafka_df.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("seq"),
        col("timestamp").alias("record_ts"),
        make_valid_utf8(col("key").cast("string")).alias("record_key"),
        make_valid_utf8(col("value").cast("string")).alias("record_value"),
        *extra_cols,
    )


def partition_from_seq() -> Column:
    """Extract the Kafka partition from the ``seq`` column produced by ``to_trace_log``."""
    return col("seq").bitwiseAND((1 << _PARTITION_BITS) - 1)


def to_aggregated_log(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka rows to aggregated log records. Version order comes from headers, falling back to the offset."""
    version_cols = [
        last_header(header).try_cast("long").alias(column)
        for column, header in VERSION_HEADERS.items()
    ]
    return to_trace_log(kafka_df, struct(*version_cols).alias("ranks")).selectExpr(
        "coalesce(ranks.seq, seq) AS seq",
        "record_ts",
        "record_key",
        "record_value",
        "timestamp_micros(ranks.pair_ts) AS pair_ts",
        "ranks.partner_seq",
    )


def to_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to messages."""
    return kafka_df.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS record_offset",
        "timestamp AS record_ts",
        "key AS record_key",
        "value AS record_value",
        "headers",
    )


def get_subscription_options(rules: Rules) -> dict[str, str]:
    """Return the Kafka source option that subscribes to the message topics in ``rules``."""
    return (
        {"subscribePattern": rules.topic_pattern}
        if rules.topic is None
        else {"subscribe": rules.topic}
    )


def stream_log(
    spark: SparkSession, topic: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a trace topic as a stream. ``options`` are passed to the Kafka source."""
    return to_trace_log(_load(spark, {**options, "subscribe": topic}))


def stream_aggregated_log(
    spark: SparkSession, topic: str, options: Mapping[str, str]
) -> DataFrame:
    """Read the aggregated topic as a stream."""
    return to_aggregated_log(
        _load(spark, {**options, "subscribe": topic, "includeHeaders": "true"})
    )


def stream_messages(
    spark: SparkSession, rules: Rules, options: Mapping[str, str]
) -> DataFrame:
    """Read the message topics in ``rules`` as a stream, including headers."""
    return to_messages(
        _load(
            spark,
            {**options, **get_subscription_options(rules), "includeHeaders": "true"},
        )
    )


def _load(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    return (
        spark.readStream.format("kafka")
        .options(**{"startingOffsets": "earliest", **options})
        .load()
    )

"""Application topic metrics computed from messages alone. Duplicate rows count as one message."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from hoptrail.functions.time import millis_between
from hoptrail.model import PARTITION_KEYS, OFFSET_KEYS
from hoptrail.operators.messages import value_bytes, with_correlation_id
from hoptrail.operators.ordered import (
    agg_row_number,
    with_running_aggregates,
    agg_cumulative,
)
from hoptrail.rules import DEFAULT_RULES, Rules
from hoptrail.session import materialize


def find_retry_duplicates(
    messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find messages in any topic that duplicate the correlation id, key and value of an earlier one in their partition.

    Keys and values are compared by their SHA-256 digests, so no payload is shuffled.
    """
    correlated_messages = with_correlation_id(messages, rules.for_all_topics()).filter(
        "correlation_id IS NOT NULL"
    )
    fingerprints = correlated_messages.select(
        *OFFSET_KEYS,
        "record_ts",
        "correlation_id",
        unhex(sha2("record_key", 256)).alias("key_digest"),
        unhex(sha2("record_value", 256)).alias("value_digest"),
    )
    ranked = with_running_aggregates(
        materialize(fingerprints.distinct()),
        [*PARTITION_KEYS, "correlation_id", "key_digest", "value_digest"],
        ["record_offset"],
        number=agg_row_number(),
        original=agg_cumulative(F.min, struct("record_offset", "record_ts")),
    )
    return ranked.filter("number > 1").select(
        *OFFSET_KEYS,
        "correlation_id",
        col("original.record_offset").alias("original_offset"),
        (col("number") - 1).alias("copy_no"),
        millis_between("original.record_ts", "record_ts").alias("delay_ms"),
    )


def compute_partition_skew(messages: DataFrame) -> DataFrame:
    """Compute each partition's message count relative to its topic's mean, and its most frequent record key."""
    key_stats = (
        messages.select(*OFFSET_KEYS, "record_key", value_bytes().alias("value_bytes"))
        .distinct()
        .groupBy(*PARTITION_KEYS, "record_key")
        .agg(count("*").alias("messages"), F.sum("value_bytes").alias("value_bytes"))
    )
    partition_stats = key_stats.groupBy(*PARTITION_KEYS).agg(
        F.sum("messages").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
        _top_key("messages", isnotnull("record_key")).alias("top"),
    )
    return partition_stats.select(
        *PARTITION_KEYS,
        "messages",
        "value_bytes",
        (col("messages") / avg("messages").over(Window.partitionBy("topic"))).alias(
            "skew"
        ),
        col("top.key").alias("top_key_hex"),
        coalesce(-col("top.negated"), lit(0)).alias("top_key_messages"),
    )


def summarize_multi_partition_keys(messages: DataFrame) -> DataFrame:
    """Count the record keys per topic that span multiple partitions and may therefore be consumed out of order.

    ``stray_messages`` counts messages outside their key's most frequent partition, and ``worst_key_hex``
    is the key with the most such messages.
    """
    key_stats = (
        messages.filter("record_key IS NOT NULL")
        .groupBy("record_key", *PARTITION_KEYS)
        .agg(count_distinct("record_offset").alias("messages"))
        .groupBy("record_key", "topic")
        .agg(
            F.sum("messages").alias("messages"),
            (F.sum("messages") - F.max("messages")).alias("strays"),
        )
    )
    is_multi_partition = col("strays") > 0
    return key_stats.groupBy("topic").agg(
        count("*").alias("keys"),
        F.sum("messages").alias("keyed_messages"),
        count_if(is_multi_partition).alias("scattered_keys"),
        F.sum("strays").alias("stray_messages"),
        _top_key("strays", is_multi_partition)["key"].alias("worst_key_hex"),
    )


def _top_key(count_column: str, condition: Column) -> Column:
    """Build an aggregate that selects the record key with the highest count among rows matching ``condition``.

    The result is a struct of the ``negated`` count and the hex-encoded ``key``. Ties resolve to the smallest key.
    """
    return F.min(
        when(
            condition,
            struct(
                (-col(count_column)).alias("negated"), F.hex("record_key").alias("key")
            ),
        )
    )

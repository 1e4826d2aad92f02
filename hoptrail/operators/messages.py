"""Filter messages from application topics and extract their metadata. All functions also support streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit

from hoptrail.functions.columns import evaluate_once
from hoptrail.functions.headers import last_header
from hoptrail.model import MESSAGE_METADATA_SCHEMA
from hoptrail.rules import DEFAULT_RULES, Rules


def filter_subscribed(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the messages that match the topic or topic pattern in the rules."""
    if rules.topic is not None:
        return messages.filter(col("topic") == rules.topic)
    return messages.filter(col("topic").rlike(rf"(?s)\A(?:{rules.topic_pattern})\z"))


def with_correlation_id(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the subscribed messages with a nullable ``correlation_id`` extracted from their headers."""
    return filter_subscribed(messages, rules).withColumn(
        "correlation_id", evaluate_once(last_header(rules.header))
    )


def select_message_metadata(
    messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Select the location, timestamp and correlation id of subscribed messages. The payload is never read."""
    return with_correlation_id(messages, rules).select(
        *MESSAGE_METADATA_SCHEMA.fieldNames()
    )


def get_correlated_messages(
    messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the metadata of messages that have a correlation id, deduplicating redeliveries."""
    return (
        select_message_metadata(messages, rules)
        .filter("correlation_id IS NOT NULL")
        .distinct()
    )


def value_bytes() -> Column:
    """Return the size of a message's value, or 0 if it is null."""
    return coalesce(length("record_value"), lit(0)).cast("long")

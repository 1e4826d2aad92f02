"""Routing of topic records to a target index and document ID."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, lower, regexp_replace

from hoptrail.functions.trace_json import decode
from hoptrail.model import DOCUMENT_FIELDS

TRACE_TOPIC = "_tracing"
AGGREGATED_TOPIC = "_aggregatedTrace"


@dataclass(frozen=True)
class Route:
    """The index routing rule for one topic.

    Attributes:
        topic: The source topic name.
        replacement: The index name template, where ``$1`` and so on refer to the pattern's capture groups.
        pattern: A regex that must match the entire topic name; otherwise the name is not replaced.
        by_trace_id: Whether to use the trace ID as the document ID, so that later versions overwrite
            earlier ones. If false, each record becomes a separate document.
    """

    topic: str
    replacement: str
    pattern: str = ".*"
    by_trace_id: bool = False


RAW_ROUTE = Route(TRACE_TOPIC, "rawTrace")
AGGREGATED_ROUTE = Route(AGGREGATED_TOPIC, "trace", by_trace_id=True)


def index_name(topic: Column, pattern: str, replacement: str) -> Column:
    """Apply the regex replacement to a topic name and lowercase the result, since index names are lowercase."""
    return lower(regexp_replace(topic, rf"\A(?:{pattern})\z", replacement))


def route(records: DataFrame, rule: Route) -> DataFrame:
    """Decode a topic's records into documents with an ``index_name`` and a ``document_id``."""
    record_id = concat(lit(f"{rule.topic}+"), col("seq").cast("string"))
    document_id = col("trace_id") if rule.by_trace_id else record_id
    return (
        decode(records)
        .filter(col("decoded") & document_id.isNotNull())
        .select(
            lit(rule.topic).alias("source_topic"),
            "seq",
            index_name(lit(rule.topic), rule.pattern, rule.replacement).alias(
                "index_name"
            ),
            document_id.alias("document_id"),
            *DOCUMENT_FIELDS,
        )
    )

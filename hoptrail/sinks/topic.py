"""The aggregated topic, which delivers enriched traces to the index and other subscribers."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    encode,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import LongType, TimestampType

from hoptrail.functions.trace_json import decode, encode_key, encode_value
from hoptrail.model import DOCUMENT_FIELDS, LOG_SCHEMA, VERSION_HEADERS, extend_schema
from hoptrail.operators.ordered import (
    agg_overall,
    agg_row_number,
    with_running_aggregates,
)
from hoptrail.session import materialize

log = logging.getLogger(__name__)

# Each record carries match metadata alongside its key and value, so an index can rank the versions
# of a trace regardless of arrival order. These columns are null for records from other producers.
AGGREGATED_SCHEMA = extend_schema(
    LOG_SCHEMA, pair_ts=TimestampType(), partner_seq=LongType()
)


def with_record_key_value(documents: DataFrame) -> DataFrame:
    """Add the serialized ``record_key`` and ``record_value`` columns to each document."""
    return documents.withColumns(
        {"record_key": encode_key(), "record_value": encode_value()}
    )


def to_topic_records(enriched_df: DataFrame) -> DataFrame:
    """Convert enriched traces to topic records. Each record gets the latest timestamp of its source rows."""
    records = with_record_key_value(enriched_df).withColumn(
        "record_ts", greatest("record_ts", "pair_ts")
    )
    return records.select(*AGGREGATED_SCHEMA.fieldNames())


def get_final_traces(records: DataFrame) -> DataFrame:
    """Decode the enrichment service's records, dropping the unmatched version of any read that was matched later."""
    is_unmatched = isnull("pair_ts") & isnull("partner_seq")
    matched_seqs_df = (
        records.filter("pair_ts IS NOT NULL AND partner_seq IS NOT NULL")
        .select("seq")
        .distinct()
    )
    never_matched_df = records.filter(is_unmatched).join(
        matched_seqs_df, "seq", "left_anti"
    )
    return decode(records.filter(~is_unmatched).unionByName(never_matched_df)).select(
        "seq", *DOCUMENT_FIELDS
    )


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Format records for Spark's Kafka sink, with each trace's versions in ascending order of precedence.

    Offsets aren't comparable across partitions, so the version ordering columns are sent as headers.
    """
    sorted_df = records.repartition("seq").sortWithinPartitions(*VERSION_HEADERS)
    headers = [
        struct(
            lit(header).alias("key"),
            encode(col(column).cast("string"), "UTF-8").alias("value"),
        )
        for column, header in VERSION_HEADERS.items()
    ]
    with_headers_df = sorted_df.withColumn(
        "pair_ts", unix_micros("pair_ts")
    ).withColumn("headers", array(*headers))
    return with_headers_df.selectExpr(
        "record_key AS key", "record_value AS value", "headers"
    )


def send_to_kafka(records: DataFrame, topic: str, options: Mapping[str, str]) -> None:
    """Write records to a Kafka topic with at-least-once delivery."""
    to_kafka_rows(records).write.format("kafka").options(**options, topic=topic).save()


def read_versions(records: DataFrame) -> DataFrame:
    """Decode topic records into traces, adding ``version_no`` and an ``is_latest`` flag per trace ID.

    Records that fail to decode are logged and skipped.
    """
    decoded_df = materialize(decode(records).select("seq", "decoded", *DOCUMENT_FIELDS))
    skipped_count, min_seq, max_seq = (
        decoded_df.filter("NOT decoded")
        .agg(count("*"), F.min("seq"), F.max("seq"))
        .first()
    )
    if skipped_count:
        log.warning(
            "Skipped %d undecodable records between seq %d and %d",
            skipped_count,
            min_seq,
            max_seq,
        )

    traces = decoded_df.filter("decoded").drop("decoded")
    versions_df = with_running_aggregates(
        traces,
        ["trace_id"],
        ["seq"],
        version_no=agg_row_number(),
        last_seq=agg_overall(F.max, "seq"),
    )
    has_id = isnotnull("trace_id")
    return versions_df.select(
        *traces.columns,
        when(has_id, col("version_no")).alias("version_no"),
        when(has_id, col("seq") == col("last_seq")).alias("is_latest"),
    )

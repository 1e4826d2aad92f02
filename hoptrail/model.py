"""Columns and schemas of the data that the library reads and writes.

Message broker clients emit a *trace* when they send a message (SEND), receive an
acknowledgement (ACK), consume a message (CONSUME) or commit an offset (COMMIT). A trace has two timestamps:
``record_ts``, set by the broker, is used for match windows, and ``trace_date``, set
by the client, is used to measure latency. ``seq`` is the arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SEND, ACK, CONSUME, COMMIT = TRACE_TYPES = ("SEND", "ACK", "CONSUME", "COMMIT")

PARTITION_KEYS = ["topic", "partition_no"]
# Identifies a message by topic, partition and offset.
OFFSET_KEYS = [*PARTITION_KEYS, "record_offset"]
# Partition and offset keys scoped to a consumer group. Consumers without a group are treated as one group.
GROUP_PARTITION_KEYS = ["group_id", *PARTITION_KEYS]
GROUP_OFFSET_KEYS = [*OFFSET_KEYS, "group_id"]
# Identifies a flow of causally related messages and their traces.
FLOW_KEYS = ["correlation_id"]
# Sort order by client event time, with ties broken by arrival order.
EVENT_TIME_ORDER = ["trace_ts", "seq"]
# Maps the columns that rank a trace's versions to the Kafka headers that carry them as decimal numbers.
VERSION_HEADERS = {
    "seq": "trace_seq",
    "pair_ts": "pair_micros",
    "partner_seq": "partner_seq",
}


def build_schema(**field_types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def extend_schema(schema: StructType, **field_types: DataType) -> StructType:
    """Return ``schema`` with additional nullable columns appended."""
    return StructType([*schema, *build_schema(**field_types)])


_ARRIVAL_FIELD_TYPES = {"seq": LongType(), "record_ts": TimestampType()}
_OFFSET_FIELD_TYPES = {
    "topic": StringType(),
    "partition_no": IntegerType(),
    "record_offset": LongType(),
}
_TRACE_FIELD_TYPES = {
    "trace_id": StringType(),
    "trace_type": StringType(),
    **_OFFSET_FIELD_TYPES,
    "correlation_id": StringType(),
    "client_id": StringType(),
    "group_id": StringType(),
    "trace_date": StringType(),
}

# A raw trace, as reported by a client.
TRACE_SCHEMA = build_schema(**_ARRIVAL_FIELD_TYPES, **_TRACE_FIELD_TYPES)
# A trace with trace_date parsed into a timestamp.
TIMESTAMPED_TRACE_SCHEMA = extend_schema(TRACE_SCHEMA, trace_ts=TimestampType())
# An enriched trace, as stored in the search index.
DOCUMENT_SCHEMA = build_schema(**_TRACE_FIELD_TYPES, duration_ms=LongType())
# A record from a topic of JSON-encoded traces.
LOG_SCHEMA = build_schema(
    **_ARRIVAL_FIELD_TYPES, record_key=StringType(), record_value=StringType()
)
# A quarantined trace record with its original payload.
QUARANTINE_SCHEMA = build_schema(
    **_ARRIVAL_FIELD_TYPES, reason=StringType(), record_value=StringType()
)
# A record from an application topic. Its key and value are never deserialized.
MESSAGE_SCHEMA = build_schema(
    **_OFFSET_FIELD_TYPES,
    record_ts=TimestampType(),
    record_key=BinaryType(),
    record_value=BinaryType(),
    headers=ArrayType(build_schema(key=StringType(), value=BinaryType())),
)
# A message with its arrival order at the subscriber, comparable with the seq of traces.
MESSAGE_LOG_SCHEMA = StructType([*build_schema(seq=LongType()), *MESSAGE_SCHEMA])
# The message metadata required for enrichment.
MESSAGE_METADATA_SCHEMA = build_schema(
    **_OFFSET_FIELD_TYPES, record_ts=TimestampType(), correlation_id=StringType()
)
# A search request on one or two fields of an index.
SEARCH_REQUEST_SCHEMA = build_schema(
    request_id=LongType(),
    index_name=StringType(),
    field1=StringType(),
    value1=StringType(),
    field2=StringType(),
    value2=StringType(),
)

DOCUMENT_FIELDS = DOCUMENT_SCHEMA.fieldNames()


def enforce_schema(df: DataFrame, schema: StructType, dataset_name: str) -> DataFrame:
    """Select the columns of ``schema``, failing fast if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError(f"Unexpected schema of {dataset_name}: {'; '.join(errors)}")
    return df.select(*schema.fieldNames())

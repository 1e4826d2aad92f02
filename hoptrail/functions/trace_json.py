"""JSON serialization and deserialization of traces for Kafka topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, VariantType

from hoptrail.functions.columns import evaluate_once
from hoptrail.model import (
    COMMIT,
    DOCUMENT_FIELDS,
    DOCUMENT_SCHEMA,
    OFFSET_KEYS,
    build_schema,
)

# Maps column names to JSON field names, in serialization order.
JSON_NAMES = {
    "trace_id": "id",
    "trace_type": "type",
    "topic": "topic",
    "partition_no": "partition",
    "record_offset": "offset",
    "correlation_id": "correlationId",
    "client_id": "clientId",
    "group_id": "groupId",
    "trace_date": "date",
    "duration_ms": "durationMs",
}

_FIELD_TYPES = {JSON_NAMES[field.name]: field.dataType for field in DOCUMENT_SCHEMA}
_TEXT_FIELDS = [
    name for name, data_type in _FIELD_TYPES.items() if data_type == StringType()
]

# Strict validation parses string fields as VARIANT, because a STRING field also accepts numbers and objects.
_STRICT_OBJECT = build_schema(
    **(_FIELD_TYPES | dict.fromkeys(_TEXT_FIELDS, VariantType()))
)
_STRICT_SCHEMA = build_schema(objects=ArrayType(_STRICT_OBJECT), corrupt=StringType())
_STRICT_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_WRITE_OPTIONS = {"ignoreNullFields": "true"}


def decode(records: DataFrame) -> DataFrame:
    """Parse ``record_value`` into trace columns and add a ``decoded`` flag.

    A record decodes if its value is exactly one JSON object whose known fields are absent, null or
    of the expected type. Malformed records get null in every trace column and never fail the job.
    """
    parsed = records.withColumn(
        "_trace", evaluate_once(from_json("record_value", build_schema(**_FIELD_TYPES)))
    )
    # Spark's parser is lenient, but a record that round-trips unchanged is known to be valid. That covers
    # nearly every record, so the expensive strict validation only runs on the rest.
    is_canonical = to_json("_trace", _WRITE_OPTIONS) == col("record_value")
    is_valid = when(is_canonical, True).otherwise(
        _is_valid_json_object(col("record_value"))
    )
    fields = [
        when(col("decoded"), col("_trace")[name]).alias(column)
        for column, name in JSON_NAMES.items()
    ]
    return parsed.withColumn("decoded", evaluate_once(is_valid)).select(
        *records.columns, *fields, "decoded"
    )


def _is_valid_json_object(raw_json: Column) -> Column:
    # The parser ignores trailing content after the first object. Wrapping the input in an array that must
    # end with a sentinel object containing the input's hash turns any trailing content into an error.
    checksum = xxhash64(raw_json)
    wrapped = concat(
        lit('{"objects":['),
        raw_json,
        lit(',{"offset":'),
        checksum.cast("string"),
        lit("}]}"),
    )

    def is_well_formed(parsed: Column) -> Column:
        trace = get(parsed["objects"], 0)
        sentinel = get(parsed["objects"], 1)
        is_valid = (
            parsed["corrupt"].isNull()
            & trace.isNotNull()
            & sentinel["offset"].eqNullSafe(checksum)
        )
        for name in _TEXT_FIELDS:
            is_valid &= trace[name].isNull() | schema_of_variant(trace[name]).isin(
                "STRING", "VOID"
            )
        return is_valid

    return forall(
        array(from_json(wrapped, _STRICT_SCHEMA, _STRICT_OPTIONS)), is_well_formed
    )


def encode_key() -> Column:
    """Serialize a document's record key: topic, partition and offset, plus the consumer group for a COMMIT."""
    group_id = when(col("trace_type") == COMMIT, col("group_id"))
    return _to_json(
        {column: col(column) for column in OFFSET_KEYS} | {"group_id": group_id}
    )


def encode_value() -> Column:
    """Serialize a document's record value, omitting null fields."""
    return _to_json({column: col(column) for column in DOCUMENT_FIELDS})


def _to_json(fields: dict[str, Column]) -> Column:
    json_fields = [value.alias(JSON_NAMES[column]) for column, value in fields.items()]
    return to_json(struct(*json_fields), _WRITE_OPTIONS)

"""Validate, filter and deduplicate traces. Everything except deduplication also supports streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, lower, when

from hoptrail.functions.columns import evaluate_once
from hoptrail.functions.time import parse_instant
from hoptrail.functions.trace_json import decode
from hoptrail.model import (
    ACK,
    CONSUME,
    TIMESTAMPED_TRACE_SCHEMA,
    QUARANTINE_SCHEMA,
    SEND,
    TRACE_TYPES,
)
from hoptrail.operators.ranking import first_per_key

BRANCHES = (SEND, ACK, CONSUME)
UNKNOWN_BRANCH = "unknown"
NO_ID, BAD_TYPE, BAD_DATE = DEFECTS = ("no_id", "bad_type", "bad_date")
# The name of the count column for each trace type in reports.
TYPE_COUNT_COLUMNS = {
    trace_type: f"{trace_type.lower()}s" for trace_type in TRACE_TYPES
}


def is_type(*types: str) -> Column:
    """Check whether a trace has one of the given ``types``."""
    return col("trace_type").isin(*types)


def has_offset_keys() -> Column:
    """Check whether topic, partition and offset are all non-null."""
    return expr(
        "topic IS NOT NULL AND partition_no IS NOT NULL AND record_offset IS NOT NULL"
    )


def count_by_type() -> list[Column]:
    """Return aggregates that count sends, acks, consumes and commits."""
    return [
        count_if(is_type(trace_type)).alias(name)
        for trace_type, name in TYPE_COUNT_COLUMNS.items()
    ]


def with_trace_ts(traces: DataFrame) -> DataFrame:
    """Add ``trace_ts``, the client's date parsed as a timestamp, unless the column already exists."""
    if "trace_ts" in traces.columns:
        return traces
    return traces.withColumn("trace_ts", evaluate_once(parse_instant("trace_date")))


def with_copy_count(documents: DataFrame) -> DataFrame:
    """Default ``copies``, the number of equivalent documents a row represents, to 1 if the column is missing."""
    return (
        documents
        if "copies" in documents.columns
        else documents.withColumn("copies", lit(1).cast("long"))
    )


def weighted_count_if(condition: Column | bool = True) -> Column:
    """Count the documents that meet a condition, weighting rows by ``copies`` (see ``with_copy_count``)."""
    return coalesce(F.sum(when(lit(condition), col("copies"))), lit(0))


def defect_reason() -> Column:
    """Return the first of the ``DEFECTS`` that applies to a timestamped trace, or null if it is valid."""
    return (
        when(col("trace_id").isNull(), NO_ID)
        .when(_has_unknown_type(), BAD_TYPE)
        .when(col("trace_ts").isNull(), BAD_DATE)
    )


def filter_valid_traces(traces: DataFrame, *types: str) -> DataFrame:
    """Keep traces with an id, a valid date and one of the ``types`` (default: all four), adding ``trace_ts``."""
    candidates = traces.filter(
        col("trace_id").isNotNull() & is_type(*(types or TRACE_TYPES))
    )
    return with_trace_ts(candidates).filter("trace_ts IS NOT NULL")


def ill_formed(traces: DataFrame) -> DataFrame:
    """Return the traces that ``filter_valid_traces`` rejects, with the ``reason``."""
    return (
        with_trace_ts(traces)
        .select(*traces.columns, defect_reason().alias("reason"))
        .filter("reason IS NOT NULL")
    )


def deduplicate_traces(traces: DataFrame, *types: str) -> DataFrame:
    """Deduplicate valid traces by id, keeping the first to arrive, and return those of the given ``types``.

    An id may have been reused for a trace of another type, so deduplication runs across all types.
    Rows of unrequested types have their other columns nulled to reduce shuffle size.
    """
    valid_traces = filter_valid_traces(traces)
    is_requested = is_type(*(types or TRACE_TYPES))
    detail_columns = [
        column
        for column in valid_traces.columns
        if column not in ("trace_id", "seq", "trace_type")
    ]
    pruned = valid_traces.withColumns(
        {column: when(is_requested, col(column)) for column in detail_columns}
    )
    return first_per_key(pruned, ["trace_id"], ["seq"]).filter(is_requested)


def get_traces_with_offset_keys(traces: DataFrame, *types: str) -> DataFrame:
    """Return the rows of ``deduplicate_traces`` that have a topic, partition and offset."""
    return deduplicate_traces(traces, *types).filter(has_offset_keys())


def decode_and_validate_records(records: DataFrame) -> DataFrame:
    """Decode JSON records, and set a rejection ``reason`` on those that don't contain a valid trace."""
    reason = when(col("record_value").isNull(), "no_value").when(
        ~col("decoded"), "undecodable"
    )
    return with_trace_ts(decode(records)).withColumn(
        "reason", reason.otherwise(defect_reason())
    )


def select_accepted_traces(validated_records: DataFrame) -> DataFrame:
    """Select the traces that passed validation."""
    return validated_records.filter("reason IS NULL").select(
        *TIMESTAMPED_TRACE_SCHEMA.fieldNames()
    )


def select_rejected_records(validated_records: DataFrame) -> DataFrame:
    """Select the records that failed validation, keeping their raw text so they can be replayed."""
    return validated_records.filter("reason IS NOT NULL").select(
        *QUARANTINE_SCHEMA.fieldNames()
    )


def with_branch(traces: DataFrame) -> DataFrame:
    """Add ``branch``: send, ack or consume, or unknown for an invalid type. Commits are dropped."""
    branch = when(is_type(*BRANCHES), lower("trace_type")).when(
        _has_unknown_type(), UNKNOWN_BRANCH
    )
    return traces.withColumn("branch", branch).filter("branch IS NOT NULL")


def _has_unknown_type() -> Column:
    return col("trace_type").isNull() | ~is_type(*TRACE_TYPES)

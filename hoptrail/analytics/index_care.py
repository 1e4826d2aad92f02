"""Search index maintenance: auditing, backfilling and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    sha2,
    struct,
    substring,
    unix_micros,
    when,
)

from hoptrail.functions.time import millis_between
from hoptrail.functions.trace_json import decode
from hoptrail.model import ACK, CONSUME, DOCUMENT_FIELDS, OFFSET_KEYS, SEND
from hoptrail.operators.joins import prefilter_by_keys, salted_join, union_all
from hoptrail.operators.ordered import (
    aggregate_as_of,
    agg_cumulative,
    with_previous_row,
)
from hoptrail.operators.traces import has_offset_keys, is_type, filter_valid_traces
from hoptrail.session import materialize

DEFAULT_SAMPLE_THRESHOLD = 26


def audit_index(index: DataFrame) -> DataFrame:
    """Find ACKs and CONSUMEs whose latency or correlation id matches no indexed SEND with the same offset key.

    Nearly every offset key has one send, so each document is first checked against the latest send for its key.
    Only mismatches on keys with multiple sends are then checked against all of them.
    """
    sends = (
        filter_valid_traces(index, SEND)
        .filter(has_offset_keys())
        .withColumn("at", unix_micros("trace_ts"))
    )
    latest_sends = sends.groupBy(*OFFSET_KEYS).agg(
        count("*").alias("sends"), F.max(struct("at", "correlation_id")).alias("send")
    )
    time_matches = col("send.at").between(col("earliest"), col("at"))
    id_matches = is_type(CONSUME) | col("send.correlation_id").eqNullSafe(
        col("correlation_id")
    )
    mismatches = materialize(
        salted_join(
            _infer_send_windows(index),
            latest_sends,
            OFFSET_KEYS,
            "left",
            by=["trace_id"],
        )
        .withColumns(
            {"is_timed": time_matches, "is_explained": time_matches & id_matches}
        )
        .filter("is_explained IS NOT TRUE")
        .fillna(0, ["sends"])
        .drop("send")
    )

    unresolved = mismatches.filter("sends > 1")
    if not unresolved.isEmpty():
        rechecked = _check_all_sends(
            unresolved, prefilter_by_keys(sends, unresolved, OFFSET_KEYS)
        )
        mismatches = union_all(
            mismatches.filter("sends <= 1"),
            rechecked.filter("is_explained IS NOT TRUE"),
        )
    failure_reason = (
        when(col("sends") == 0, "no_send")
        .when(col("is_timed"), "wrong_correlation_id")
        .otherwise("wrong_duration")
    )
    return mismatches.select(
        "trace_id",
        "trace_type",
        *OFFSET_KEYS,
        "duration_ms",
        "sends",
        failure_reason.alias("fault"),
    )


def _infer_send_windows(index: DataFrame) -> DataFrame:
    """Return ACKs and CONSUMEs that have a latency, with the send time range it implies.

    The range runs from ``earliest`` to ``at``, in epoch microseconds. The exact time is unknown because latencies
    are truncated toward zero.
    """
    send_time_sql = (
        "try_subtract(unix_micros(trace_ts), try_multiply(duration_ms, 1000))"
    )
    with_latency = filter_valid_traces(index, ACK, CONSUME).filter(
        "duration_ms IS NOT NULL"
    )
    return with_latency.selectExpr(
        "trace_id",
        "trace_type",
        *OFFSET_KEYS,
        "duration_ms",
        "correlation_id",
        f"try_subtract({send_time_sql}, IF(duration_ms >= 0, 999, 0)) AS earliest",
        f"try_add({send_time_sql}, IF(duration_ms <= 0, 999, 0)) AS at",
    )


def _check_all_sends(send_windows: DataFrame, sends: DataFrame) -> DataFrame:
    """Check each inferred send window against all sends with the same offset key.

    Sets ``is_timed`` if any send falls in the window. For ACKs, ``is_explained`` also requires that send to have
    the same correlation id; otherwise it equals ``is_timed``.
    """
    sends = materialize(sends.select(*OFFSET_KEYS, "correlation_id", "at"))
    matches = aggregate_as_of(
        send_windows, sends, OFFSET_KEYS, "at", closest=agg_cumulative(F.max, "at")
    )
    matches = aggregate_as_of(
        matches,
        sends,
        [*OFFSET_KEYS, "correlation_id"],
        "at",
        closest_with_id=agg_cumulative(F.max, "at"),
    )
    matched_send_at = when(is_type(ACK), col("closest_with_id")).otherwise(
        col("closest")
    )
    earliest = col("earliest")
    return matches.withColumns(
        {
            "is_timed": col("closest") >= earliest,
            "is_explained": matched_send_at >= earliest,
        }
    )


def classify_upserts(records: DataFrame, index: DataFrame) -> DataFrame:
    """Classify how each record of the aggregated topic would change the index if upserted in order.

    ``change`` is ``added`` for a new id and ``repeated`` for an unchanged document. Updates are classified
    as ``latency_gained``, ``latency_lost`` or, for any other difference, ``altered``.
    """
    document = struct(*DOCUMENT_FIELDS).alias("document")
    incoming = materialize(
        decode(records)
        .filter("trace_id IS NOT NULL")
        .select("trace_id", "seq", document)
    )
    # Existing documents have a null seq, so they sort before all incoming records with the same id.
    versions = materialize(
        union_all(
            incoming,
            prefilter_by_keys(index, incoming, ["trace_id"]).select(
                "trace_id", document
            ),
        )
    )
    old = col("previous.document")
    new = col("document")
    change = (
        when(old.isNull(), "added")
        .when(old == new, "repeated")
        .when(
            old["duration_ms"].isNull() & new["duration_ms"].isNotNull(),
            "latency_gained",
        )
        .when(
            old["duration_ms"].isNotNull() & new["duration_ms"].isNull(), "latency_lost"
        )
        .otherwise("altered")
    )
    upserts = with_previous_row(versions, ["trace_id"], ["seq"], "document").filter(
        "seq IS NOT NULL"
    )
    return upserts.select(
        "seq",
        "trace_id",
        "document.trace_type",
        change.alias("change"),
        old["duration_ms"].alias("previous_ms"),
        "document.duration_ms",
    )


def find_missing_latencies(index: DataFrame) -> DataFrame:
    """Return CONSUME documents with a null latency and a matching SEND, backfilled from the latest such SEND."""
    sends = (
        filter_valid_traces(index, SEND)
        .groupBy(*OFFSET_KEYS)
        .agg(F.max("trace_ts").alias("sent_ts"))
    )
    reads = filter_valid_traces(index.filter("duration_ms IS NULL"), CONSUME)
    matched_reads = salted_join(reads, sends, OFFSET_KEYS, "inner", by=["trace_id"])
    return matched_reads.withColumn(
        "duration_ms", millis_between("sent_ts", "trace_ts")
    ).select(*DOCUMENT_FIELDS)


def sample_flows(
    index: DataFrame, threshold: int = DEFAULT_SAMPLE_THRESHOLD
) -> DataFrame:
    """Sample correlation ids at a rate of ``threshold`` / 256 and return all their documents.

    Sampling uses the first byte of the id's SHA-256 digest, so it needs no shuffle, keeps
    each flow intact, and is deterministic across runs and tools.
    """
    first_byte = conv(substring(sha2("correlation_id", 256), 1, 2), 16, 10).cast("int")
    return index.filter(first_byte < threshold)

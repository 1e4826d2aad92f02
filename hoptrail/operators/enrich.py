"""Enrichment: add the location, correlation id and latency that the reporting client couldn't know.

A *location* is a topic, partition and offset.

* A SEND has no location. It forms a *pair* with each message that has the same correlation id and
  is within the time limit.
* An ACK or CONSUME, together called *reports*, has a location but no send time. It is joined to
  the pairs at that location.
* A COMMIT has neither the correlation id nor the time the record was read. It is matched with the
  immediately preceding CONSUME.

Each step detects hot keys from a sample of the raw traces, taken before any date is parsed. Steps that
run together share one sample, ``sample_df``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import LongType, StringType, TimestampType

from hoptrail.functions.columns import align_to_schema
from hoptrail.functions.time import (
    is_within,
    micros,
    millis_between,
    time_bucket,
    candidate_time_buckets,
)
from hoptrail.model import (
    ACK,
    COMMIT,
    CONSUME,
    TIMESTAMPED_TRACE_SCHEMA,
    GROUP_OFFSET_KEYS,
    OFFSET_KEYS,
    SEND,
    TRACE_SCHEMA,
    extend_schema,
)
from hoptrail.operators.hot_keys import sample_by_hash
from hoptrail.operators.joins import many_to_many_join, union_all
from hoptrail.operators.messages import get_correlated_messages
from hoptrail.operators.ordered import with_previous_row
from hoptrail.operators.traces import is_type, filter_valid_traces
from hoptrail.rules import DEFAULT_RULES, Rules
from hoptrail.session import materialize

# A SEND with its message's location; ``meant_topic`` is the topic originally reported by the SEND.
PAIR_SCHEMA = extend_schema(
    TIMESTAMPED_TRACE_SCHEMA, meant_topic=StringType(), pair_ts=TimestampType()
)
# The pair columns needed to enrich a report, joined to it as the struct ``send``.
SEND_FIELDS = ["seq", "correlation_id", "trace_ts", "pair_ts"]
# An enriched trace. ``partner_seq`` is the seq of the matched SEND or CONSUME, and ``pair_ts`` the
# timestamp of the pair involved; both are null if there is none.
ENRICHED_SCHEMA = extend_schema(
    TRACE_SCHEMA,
    duration_ms=LongType(),
    partner_seq=LongType(),
    pair_ts=TimestampType(),
)
ENRICHED_FIELDS = ENRICHED_SCHEMA.fieldNames()
# When a trace id has several results, the one that sorts last by these columns is kept.
VERSION_ORDER = ["seq", "pair_ts", "partner_seq", *OFFSET_KEYS]


def enrich(
    traces: DataFrame, messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Enrich all four trace types from raw traces and raw messages, returning one row per match.

    An unmatched SEND or ACK is dropped; an unmatched CONSUME or COMMIT is kept with a null latency.
    """
    sample_df = materialize(_get_or_sample_traces(traces))
    pairs = materialize(join_sends_to_messages(traces, messages, rules, sample_df))
    reports = match_reports(traces, [ACK, CONSUME], pairs, rules, sample_df)
    return union_all(
        to_enriched_without_latency(pairs), reports, match_commits(traces, sample_df)
    )


def join_sends_to_messages(
    traces: DataFrame,
    messages: DataFrame,
    rules: Rules = DEFAULT_RULES,
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Join raw SENDs to raw messages on correlation id within the send limit, returning one pair per match."""
    limit = rules.send_limit
    sends, sampled_sends = (
        filter_valid_traces(df, SEND).withColumn(
            "slot", time_bucket("record_ts", limit)
        )
        for df in (traces, _get_or_sample_traces(traces, sample_df))
    )
    bucketed_messages = materialize(get_correlated_messages(messages, rules)).select(
        "correlation_id",
        explode(candidate_time_buckets("record_ts", limit)).alias("slot"),
        struct(*OFFSET_KEYS, "record_ts").alias("message"),
    )
    keys = ["correlation_id", "slot"]
    within_limit = is_within("record_ts", "message.record_ts", limit)
    joined = many_to_many_join(
        sends,
        bucketed_messages,
        keys,
        "inner",
        left_id=["seq"],
        right_by=["message"],
        condition=within_limit,
        thin_left=sampled_sends,
    )
    return to_send_pairs(joined)


def to_send_pairs(sends: DataFrame) -> DataFrame:
    """Convert SENDs joined to a ``message`` into pairs, with its location and the later timestamp as ``pair_ts``."""
    location_columns = {column: col("message")[column] for column in OFFSET_KEYS}
    pair_columns = {
        "meant_topic": col("topic"),
        "pair_ts": greatest("record_ts", "message.record_ts"),
    }
    return (
        sends.withColumns(pair_columns)
        .withColumns(location_columns)
        .select(*PAIR_SCHEMA.fieldNames())
    )


def to_enriched_without_latency(df: DataFrame) -> DataFrame:
    """Align pairs, or traces that are still unmatched, to the enriched schema."""
    return align_to_schema(df, ENRICHED_SCHEMA)


def match_reports(
    traces: DataFrame,
    types: Sequence[str],
    pairs: DataFrame,
    rules: Rules = DEFAULT_RULES,
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Enrich valid reports of the given ``types``, with one row per pair at the same location within the time limit.

    An unmatched CONSUME is kept once with a null latency; an unmatched ACK is dropped. Both inputs are read twice.
    """
    reports, sampled_reports = (
        filter_valid_traces(df, *types)
        for df in (traces, _get_or_sample_traces(traces, sample_df))
    )
    sends = pairs.select(*OFFSET_KEYS, struct(*SEND_FIELDS).alias("send"))
    within_limit = is_report_within_limit(rules)
    joined = many_to_many_join(
        reports,
        sends,
        OFFSET_KEYS,
        "left",
        left_id=["seq"],
        right_by=["send"],
        condition=within_limit,
        thin_left=sampled_reports,
    )
    return to_enriched_reports(joined)


def report_time_limit_micros(rules: Rules) -> Column:
    """Return the maximum time between a report and its pair, in microseconds."""
    return when(is_type(ACK), micros(rules.ack_limit)).otherwise(
        micros(rules.consume_limit)
    )


def is_report_within_limit(rules: Rules, pair_ts: str = "send.pair_ts") -> Column:
    """Check whether a report is within its time limit of a pair, by default the one in ``send``."""
    return F.abs(
        unix_micros("record_ts") - unix_micros(pair_ts)
    ) <= report_time_limit_micros(rules)


def to_enriched_reports(joined: DataFrame) -> DataFrame:
    """Convert reports with a nullable ``send`` into enriched traces, dropping unmatched ACKs."""
    enrichment = {
        "correlation_id": when(is_type(ACK), col("send.correlation_id")).otherwise(
            col("correlation_id")
        ),
        "duration_ms": millis_between("send.trace_ts", "trace_ts"),
        "partner_seq": col("send.seq"),
        "pair_ts": col("send.pair_ts"),
    }
    return (
        joined.filter(is_type(CONSUME) | isnotnull("send"))
        .withColumns(enrichment)
        .select(*ENRICHED_FIELDS)
    )


def match_commits(traces: DataFrame, sample_df: DataFrame | None = None) -> DataFrame:
    """Enrich each COMMIT from the CONSUME it confirms. Unmatched COMMITs are kept without enrichment."""
    return to_enriched_commits(with_confirmed_read(traces, sample_df))


def with_confirmed_read(
    traces: DataFrame, sample_df: DataFrame | None = None
) -> DataFrame:
    """Return valid COMMITs with ``read``: the immediately preceding CONSUME for the same location and group.

    Only the latest CONSUME matches, and each CONSUME matches at most one COMMIT. ``traces`` is read twice.
    """
    read_columns = ["seq", "record_ts", "trace_type", "correlation_id", "trace_ts"]
    # CONSUMEs far outnumber COMMITs and don't need these columns, so null them to reduce shuffle size.
    commit_columns = [
        when(is_type(COMMIT), col(name)).alias(name)
        for name in ("trace_id", "client_id", "trace_date")
    ]
    events, sampled_events = (
        filter_valid_traces(df, CONSUME, COMMIT).select(
            *GROUP_OFFSET_KEYS, *read_columns, *commit_columns
        )
        for df in (traces, _get_or_sample_traces(traces, sample_df))
    )
    return (
        with_previous_row(
            events, GROUP_OFFSET_KEYS, ["seq"], *read_columns, thin=sampled_events
        )
        .filter(is_type(COMMIT))
        .withColumn(
            "read", when(col("previous.trace_type") == CONSUME, col("previous"))
        )
        .drop("previous")
    )


def to_enriched_commits(commits: DataFrame) -> DataFrame:
    """Convert COMMITs with a nullable ``read`` into enriched traces."""
    enrichment = {
        "correlation_id": when(isnull("read"), col("correlation_id")).otherwise(
            col("read.correlation_id")
        ),
        "duration_ms": millis_between("read.trace_ts", "trace_ts"),
        "partner_seq": col("read.seq"),
        "pair_ts": lit(None).cast("timestamp"),
    }
    return commits.withColumns(enrichment).select(*ENRICHED_FIELDS)


def _get_or_sample_traces(
    traces: DataFrame, sample_df: DataFrame | None = None
) -> DataFrame:
    return sample_by_hash(traces, "seq") if sample_df is None else sample_df

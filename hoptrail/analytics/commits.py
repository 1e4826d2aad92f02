"""Consumer group commit patterns and read-to-commit matching. All reports take raw traces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, struct, when

from hoptrail.functions.time import millis_between
from hoptrail.model import (
    EVENT_TIME_ORDER,
    COMMIT,
    CONSUME,
    GROUP_PARTITION_KEYS,
    GROUP_OFFSET_KEYS,
)
from hoptrail.operators.first_at_least import find_first_at_least
from hoptrail.operators.joins import prefilter_by_keys, union_all
from hoptrail.operators.ordered import (
    onward,
    agg_overall,
    with_running_aggregates,
    agg_cumulative,
    with_previous_row,
)
from hoptrail.operators.traces import is_type, get_traces_with_offset_keys
from hoptrail.session import materialize


def pair_commits_by_rank(traces: DataFrame) -> DataFrame:
    """Pair the nth commit of a record with its nth read, to cross-check arrival-order matching."""
    events = get_traces_with_offset_keys(traces, CONSUME, COMMIT).filter(
        "record_offset >= 0"
    )
    is_read = is_type(CONSUME)
    is_commit = is_type(COMMIT)
    ranked = with_running_aggregates(
        materialize(
            events.select(
                "trace_id", "trace_type", *GROUP_OFFSET_KEYS, *EVENT_TIME_ORDER
            )
        ),
        GROUP_OFFSET_KEYS,
        EVENT_TIME_ORDER,
        read_no=agg_cumulative(F.sum, is_read.cast("int")),
        commit_no=agg_cumulative(F.sum, is_commit.cast("int")),
        commits=agg_overall(F.sum, is_commit.cast("int")),
    )
    trace = struct("trace_id", "trace_ts")
    return (
        ranked.withColumn(
            "pair_no", when(is_read, col("read_no")).otherwise(col("commit_no"))
        )
        .filter("pair_no <= commits")
        .groupBy(*GROUP_OFFSET_KEYS, "pair_no")
        .agg(
            F.max(when(is_commit, trace)).alias("commit"),
            F.max(when(is_read, trace)).alias("read"),
        )
        .select(
            "commit.trace_id",
            *GROUP_OFFSET_KEYS,
            "pair_no",
            col("read.trace_id").alias("consume_id"),
            millis_between("read.trace_ts", "commit.trace_ts").alias("duration_ms"),
        )
    )


def compute_commit_coverage(traces: DataFrame) -> DataFrame:
    """Return each read's covering commit and read-to-commit latency, or nulls if the read is uncommitted."""
    events = get_traces_with_offset_keys(traces, CONSUME, COMMIT).select(
        "trace_type", "trace_id", *GROUP_OFFSET_KEYS, *EVENT_TIME_ORDER
    )
    return with_covering_commit(events, "trace_id").select(
        "trace_id",
        *GROUP_OFFSET_KEYS,
        col("commit.trace_id").alias("commit_id"),
        col("commit.record_offset").alias("commit_offset"),
        millis_between("trace_ts", "commit.trace_ts").alias("wait_ms"),
    )


def with_covering_commit(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Given read and commit events, return each read with its covering ``commit`` struct, or null if there is none.

    The covering commit is the earliest one in the same group and partition whose timestamp and offset are both at
    or after the read's. The struct holds the commit's timestamp, seq and offset, plus ``extra_columns``.
    """
    is_commit = col("is_commit")
    commit = when(is_commit, struct(*EVENT_TIME_ORDER, "record_offset", *extra_columns))
    annotated = with_running_aggregates(
        materialize(events.withColumn("is_commit", is_type(COMMIT))),
        GROUP_PARTITION_KEYS,
        ["trace_ts", "is_commit", "seq"],
        commit=onward(F.min, commit),
        highest=onward(F.max, commit["record_offset"]),
        commits=agg_cumulative(F.sum, is_commit.cast("int")),
    )
    annotated = materialize(annotated)

    # Fast path: nearly every read is covered by the next commit or not at all. Only the rest need a search.
    reads = annotated.filter(~is_commit)
    needs_search = expr(
        "coalesce(commit.record_offset < record_offset AND highest >= record_offset, false)"
    )
    covering_commit = expr(
        "IF(commit.record_offset >= record_offset, commit, NULL)"
    ).alias("commit")
    resolved = reads.filter(~needs_search).select(*events.columns, covering_commit)
    unresolved = materialize(
        reads.filter(needs_search).selectExpr(
            *events.columns, "commits AS start", "record_offset AS need"
        )
    )
    if unresolved.isEmpty():
        return resolved

    unresolved_keys = unresolved.select(*GROUP_PARTITION_KEYS).distinct()
    candidates = prefilter_by_keys(
        annotated.filter(is_commit), unresolved_keys, GROUP_PARTITION_KEYS
    ).selectExpr(
        *GROUP_PARTITION_KEYS,
        "commits - 1 AS index",
        "record_offset AS value",
        "commit AS item",
    )
    matches = find_first_at_least(
        unresolved, candidates, GROUP_PARTITION_KEYS, by=["seq"]
    )
    return union_all(
        resolved, matches.selectExpr(*events.columns, "found.item AS commit")
    )


def summarize_commit_patterns(traces: DataFrame) -> DataFrame:
    """Summarize commits per group and topic: frequency, offset advance, and no-op and backward commit counts.

    A negative offset marks a commit on an empty partition. It is counted, but excluded from the advance and
    interval metrics.
    """
    commits = materialize(
        get_traces_with_offset_keys(traces, COMMIT).selectExpr(
            *GROUP_OFFSET_KEYS, *EVENT_TIME_ORDER, "record_offset < 0 AS is_empty"
        )
    )
    with_previous = with_previous_row(
        commits,
        [*GROUP_PARTITION_KEYS, "is_empty"],
        EVENT_TIME_ORDER,
        "trace_ts",
        "record_offset",
    )
    offset_delta = when(
        ~col("is_empty"), col("record_offset") - col("previous.record_offset")
    )
    interval_ms = when(
        ~col("is_empty"), millis_between("previous.trace_ts", "trace_ts")
    )
    forward_delta = when(offset_delta > 0, offset_delta)
    return with_previous.groupBy("group_id", "topic").agg(
        count("*").alias("commits"),
        count_if("is_empty").alias("empty_commits"),
        count(forward_delta).alias("forward_commits"),
        count_if(offset_delta == 0).alias("idle_commits"),
        count_if(offset_delta < 0).alias("backward_commits"),
        avg(forward_delta).alias("avg_advance"),
        F.max(forward_delta).alias("max_advance"),
        avg(interval_ms).alias("avg_interval_ms"),
    )

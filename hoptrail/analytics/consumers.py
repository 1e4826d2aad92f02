"""Consumer group lag, skipped offsets and partition assignments. All reports take raw traces."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    expr,
    last,
    lit,
    shiftright,
    struct,
    try_subtract,
    when,
)

from hoptrail.functions.time import HOUR, millis_between, period_start
from hoptrail.model import (
    EVENT_TIME_ORDER,
    COMMIT,
    CONSUME,
    GROUP_PARTITION_KEYS,
    GROUP_OFFSET_KEYS,
    PARTITION_KEYS,
    OFFSET_KEYS,
)
from hoptrail.operators.joins import lookup_join, union_all
from hoptrail.operators.ordered import (
    aggregate_as_of,
    agg_preceding,
    onward,
    agg_overall,
    with_running_aggregates,
    agg_cumulative,
    with_previous_row,
)
from hoptrail.operators.traces import is_type, get_traces_with_offset_keys
from hoptrail.session import materialize


def latest_position(trace_type: str) -> Column:
    """Build an aggregate expression for the timestamp, seq and offset of the latest trace of the given type.

    Negative offsets are ignored because they don't refer to a record.
    """
    is_eligible = is_type(trace_type) & (col("record_offset") >= 0)
    return F.max(when(is_eligible, struct(*EVENT_TIME_ORDER, "record_offset")))


def offset_lag(end_offset: Column | str, current_offset: Column | str) -> Column:
    """Return ``end_offset - current_offset``, floored at 0, or null if either offset is null."""
    lag = try_subtract(end_offset, current_offset)
    return when(lag < 0, 0).otherwise(lag)


def compute_consumer_lag(traces: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the count and oldest timestamp of stored messages after the latest commit, per group and partition."""
    positions = materialize(
        get_traces_with_offset_keys(traces, CONSUME, COMMIT)
        .groupBy(*GROUP_PARTITION_KEYS)
        .agg(
            F.max(when(is_type(CONSUME), col("record_offset"))).alias(
                "consumed_offset"
            ),
            latest_position(COMMIT)["record_offset"].alias("committed_offset"),
        )
    )
    # Null offsets sort first, so every message counts as lag for a group that hasn't committed.
    backlog = aggregate_as_of(
        positions.withColumn("record_offset", col("committed_offset")),
        _get_uncommitted_messages(messages, positions),
        PARTITION_KEYS,
        "record_offset",
        lag_messages=onward(F.sum, lit(1)),
        oldest_waiting_ts=onward(F.min, "record_ts"),
    )
    end_offsets = messages.groupBy(*PARTITION_KEYS).agg(
        F.max("record_offset").alias("end_offset")
    )
    return backlog.join(end_offsets, PARTITION_KEYS, "left").selectExpr(
        *positions.columns,
        "end_offset",
        "coalesce(lag_messages, 0) AS lag_messages",
        "oldest_waiting_ts",
    )


def _get_uncommitted_messages(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return messages that at least one group has not committed.

    These are usually few, and filtering early avoids shuffling the rest.
    """
    min_committed_offset = F.min(struct("committed_offset"))["committed_offset"].alias(
        "slowest"
    )
    min_offsets = positions.groupBy(*PARTITION_KEYS).agg(min_committed_offset)
    return (
        lookup_join(
            messages, min_offsets, PARTITION_KEYS, "inner", by=["record_offset"]
        )
        .filter("slowest IS NULL OR record_offset > slowest")
        .select(*OFFSET_KEYS, "record_ts")
        .distinct()
    )


def compute_hourly_lag(traces: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute lag per group and partition at the end of each hour that has a commit or a new message."""
    commits = materialize(
        get_traces_with_offset_keys(traces, COMMIT)
        .filter("record_offset >= 0")
        .groupBy(
            *GROUP_PARTITION_KEYS, period_start("trace_ts", HOUR).alias("hour_start")
        )
        .agg(latest_position(COMMIT)["record_offset"].alias("committed_offset"))
    )
    end_offsets = messages.groupBy(
        *PARTITION_KEYS, period_start("record_ts", HOUR).alias("hour_start")
    ).agg(F.max("record_offset").alias("end_offset"))
    hourly_offsets = (
        union_all(
            commits,
            commits.select(*GROUP_PARTITION_KEYS)
            .distinct()
            .join(end_offsets, PARTITION_KEYS),
        )
        .groupBy(*GROUP_PARTITION_KEYS, "hour_start")
        .agg(
            F.max("end_offset").alias("end_offset"),
            F.max("committed_offset").alias("committed_offset"),
        )
    )
    # Each window partition has at most one row per hour, so hot partitions don't cause skew.
    running_window = Window.partitionBy(*GROUP_PARTITION_KEYS).orderBy("hour_start")
    forward_filled = {
        "end_offset": F.max("end_offset").over(running_window),
        "committed_offset": last("committed_offset", ignorenulls=True).over(
            running_window
        ),
    }
    return hourly_offsets.withColumns(forward_filled).withColumn(
        "lag_offsets", offset_lag("end_offset", "committed_offset")
    )


def find_skipped_ranges(traces: DataFrame, messages: DataFrame) -> DataFrame:
    """Find the offset ranges each group skipped, with their message counts and whether it committed past them."""
    traced_offsets = (
        get_traces_with_offset_keys(traces, CONSUME, COMMIT)
        .filter("record_offset >= 0")
        .select(*GROUP_OFFSET_KEYS, "trace_type")
    )
    offset = col("record_offset")
    gaps = (
        with_running_aggregates(
            materialize(traced_offsets.distinct()),
            GROUP_PARTITION_KEYS,
            ["record_offset", "trace_type"],
            read_before=agg_preceding(F.max, when(is_type(CONSUME), offset)),
            committed=agg_overall(F.max, when(is_type(COMMIT), offset)),
        )
        .filter(is_type(CONSUME) & (offset - col("read_before") > 1))
        .selectExpr(
            *GROUP_PARTITION_KEYS,
            "read_before + 1 AS from_offset",
            "record_offset - 1 AS to_offset",
            "coalesce(committed >= record_offset - 1, false) AS committed_past",
        )
    )
    # A gap's message count is the cumulative count at its end minus the cumulative count just before its start.
    boundaries = gaps.selectExpr(
        "*", "stack(2, to_offset, 1, from_offset - 1, -1) AS (record_offset, sign)"
    )
    return (
        _with_cumulative_message_count(boundaries, messages)
        .groupBy(*gaps.columns)
        .agg(expr("coalesce(sum(sign * stored), 0)").alias("stored_messages"))
        .select(
            *GROUP_PARTITION_KEYS,
            "from_offset",
            "to_offset",
            "stored_messages",
            "committed_past",
        )
    )


def _with_cumulative_message_count(
    offsets: DataFrame, messages: DataFrame
) -> DataFrame:
    """Add ``stored``: the partition's message count up to and including each offset, or null if there are none.

    Offsets are dense, so they are packed into 64-bit bitmaps before the shuffle.
    """
    word_index = shiftright("record_offset", 6).alias("word")
    bit_index_sql = "int(record_offset & 63)"
    bitmaps = messages.groupBy(*PARTITION_KEYS, word_index).agg(
        expr(f"bit_or(shiftleft(1L, {bit_index_sql}))").alias("bits")
    )
    cumulative_counts = aggregate_as_of(
        offsets.select("*", word_index),
        bitmaps,
        PARTITION_KEYS,
        "word",
        total=agg_cumulative(F.sum, bit_count("bits")),
        last=agg_cumulative(F.max, struct("word", "bits")),
    )
    count_after_offset = expr(
        f"IF(last.word = word, bit_count(last.bits & shiftleft(-2L, {bit_index_sql})), 0)"
    )
    return cumulative_counts.select(
        *offsets.columns, (col("total") - count_after_offset).alias("stored")
    )


def compute_partition_assignments(traces: DataFrame) -> DataFrame:
    """Return the intervals in which each client of a group owned a partition, and the handover delay before each."""
    reads = (
        get_traces_with_offset_keys(traces, CONSUME)
        .filter("client_id IS NOT NULL")
        .select(*GROUP_OFFSET_KEYS, *EVENT_TIME_ORDER, "client_id")
    )
    with_previous = with_previous_row(
        materialize(reads),
        GROUP_PARTITION_KEYS,
        EVENT_TIME_ORDER,
        "trace_ts",
        "client_id",
    )
    client_changed = ~col("client_id").eqNullSafe(col("previous.client_id"))
    flagged = with_previous.select(
        *reads.columns,
        client_changed.cast("int").alias("starts"),
        when(client_changed, millis_between("previous.trace_ts", "trace_ts")).alias(
            "handover_ms"
        ),
    )
    return (
        with_running_aggregates(
            materialize(flagged),
            GROUP_PARTITION_KEYS,
            EVENT_TIME_ORDER,
            tenure_no=agg_cumulative(F.sum, "starts"),
        )
        .groupBy(*GROUP_PARTITION_KEYS, "tenure_no", "client_id")
        .agg(
            F.min("trace_ts").alias("first_at"),
            F.max("trace_ts").alias("last_at"),
            count("*").alias("consumes"),
            F.min("record_offset").alias("min_offset"),
            F.max("record_offset").alias("max_offset"),
            F.max("handover_ms").alias("handover_ms"),
        )
    )

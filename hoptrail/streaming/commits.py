"""Stateful matching of commits to reads across micro-batches."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, timestamp_micros, unix_micros, when

from hoptrail.functions.columns import offset_bucket
from hoptrail.functions.time import interval
from hoptrail.model import COMMIT, CONSUME, GROUP_OFFSET_KEYS
from hoptrail.operators.enrich import (
    ENRICHED_SCHEMA,
    to_enriched_commits,
    with_confirmed_read,
)
from hoptrail.operators.joins import union_all
from hoptrail.operators.ordered import aggregate_as_of, agg_cumulative
from hoptrail.operators.ranking import last_per_key
from hoptrail.operators.traces import with_trace_ts, is_type, filter_valid_traces
from hoptrail.session import materialize
from hoptrail.sinks.tables import AppendTable, KeyedTable, SnapshotTable
from hoptrail.streaming.runtime import Pipeline, Stage

_PENDING_READ_SCHEMA = (
    "topic string, partition_no int, record_offset bigint, group_id string, seq bigint, record_ts timestamp,"
    " trace_id string, trace_type string, correlation_id string, trace_ts timestamp, waiting boolean"
)


class CommitMatcher:
    """Tracks the pending (uncommitted) read for each topic, partition, offset and consumer group.

    State is stored in a table rather than in a stateful function, which would have to process all
    the reads of a poison record in a single task. The table is clustered by offset range, and each batch
    scans only the ranges of its commits. A read expires once stream time is more than ``expiry`` ahead of
    it; if ``expiry`` is ``None`` or zero, reads never expire.

    If arrival order is only guaranteed within each source partition, ``source_partition`` gives each
    trace's partition as a small integer. Stream time is then tracked per partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        expiry: timedelta | None = None,
        compact_every: int = 10,
        source_partition: Column | int = 0,
    ):
        self._expiry = expiry
        self._clock = lit(source_partition).cast("int")
        self._clocks = SnapshotTable(
            spark, f"{folder}/stream_time", "clock int, record_ts timestamp"
        )
        self.waiting = KeyedTable(
            spark,
            f"{folder}/waiting_reads",
            _PENDING_READ_SCHEMA,
            GROUP_OFFSET_KEYS,
            present=col("waiting"),
            compact_every=compact_every,
            cell=offset_bucket(),
        )

    def match(self, traces: DataFrame, batch_id: int) -> DataFrame:
        """Return the enriched commits for a batch. All its traces must have arrived after the previous batch's.

        ``traces`` is evaluated multiple times.
        """
        incoming_df = filter_valid_traces(traces, CONSUME, COMMIT)
        pending_df = materialize(
            self.waiting.lookup(
                incoming_df.filter(is_type(COMMIT)), GROUP_OFFSET_KEYS, before=batch_id
            )
        )
        commits = with_confirmed_read(union_all(incoming_df, pending_df))

        is_unexpired = lit(True)
        if self._expiry:
            timestamps_df, stream_time = self._advance_clocks(traces, batch_id)
            is_unexpired = col("record_ts") >= stream_time - interval(self._expiry)
            is_unexpired_at_commit = col("read.record_ts") >= col(
                "stream_time"
            ) - interval(self._expiry)
            commits = commits.withColumn("clock", self._clock)
            commits = aggregate_as_of(
                commits,
                timestamps_df,
                ["clock"],
                "seq",
                stream_time=agg_cumulative(F.max, "record_ts"),
            )
            commits = commits.withColumn(
                "read", when(is_unexpired_at_commit, col("read"))
            )

        latest_df = last_per_key(incoming_df, GROUP_OFFSET_KEYS, ["seq"])
        self.waiting.upsert(
            latest_df.withColumn("waiting", is_type(CONSUME) & is_unexpired),
            batch_id,
            keep=is_unexpired,
        )
        self.waiting.discard(self.waiting.superseded())
        return to_enriched_commits(commits)

    def _advance_clocks(
        self, traces: DataFrame, batch_id: int
    ) -> tuple[DataFrame, Column]:
        """Persist each source partition's stream time at the end of a batch.

        Returns the timestamps it was computed from, and a column with the stream time of each row's partition.
        """
        previous_df = self._clocks.read(before=batch_id)
        timestamps_df = union_all(
            previous_df, traces.select(self._clock.alias("clock"), "seq", "record_ts")
        )
        self._clocks.replace(
            timestamps_df.groupBy("clock").agg(F.max("record_ts").alias("record_ts")),
            batch_id,
        )
        self._clocks.discard(self._clocks.superseded())
        stream_times = dict(
            self._clocks.read(before=batch_id + 1)
            .select("clock", unix_micros("record_ts"))
            .collect()
        )
        stream_time_array = lit(
            [
                stream_times.get(partition)
                for partition in range(max(stream_times, default=0) + 1)
            ]
        ).cast("array<long>")
        return timestamps_df, timestamp_micros(get(stream_time_array, self._clock))


def build_commit_matching_pipeline(
    traces: DataFrame, folder: str, expiry: timedelta | None
) -> Pipeline:
    """Build a pipeline that enriches each commit from its matching read and appends it to a table, in arrival order."""
    matcher = CommitMatcher(traces.sparkSession, folder, expiry)
    table = AppendTable(traces.sparkSession, f"{folder}/commits", ENRICHED_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(matcher.match(materialize(batch_df), batch_id), batch_id)

    return Pipeline(
        folder, [Stage("commits", with_trace_ts(traces), process_batch)], table.read
    )

"""Scheduled catch-up: incremental enrichment of traces and messages, one batch at a time.

Unlike the enrichment service, it keeps join state in tables instead of state stores. That is much cheaper
per row, but each run scans the history around its own timestamps, so it suits large, infrequent runs.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros
from pyspark.sql.types import LongType, StructType

from hoptrail.functions.time import HOUR, micros, period_no
from hoptrail.model import (
    ACK,
    CONSUME,
    TIMESTAMPED_TRACE_SCHEMA,
    DOCUMENT_FIELDS,
    MESSAGE_METADATA_SCHEMA,
    FLOW_KEYS,
    OFFSET_KEYS,
    SEND,
    extend_schema,
)
from hoptrail.operators.enrich import to_enriched_reports, to_enriched_without_latency
from hoptrail.operators.joins import restrict_to, union_all
from hoptrail.operators.messages import get_correlated_messages
from hoptrail.operators.nearest import latest_pairs, timed, with_latest_send
from hoptrail.operators.traces import is_type, filter_valid_traces
from hoptrail.rules import DEFAULT_RULES, Rules
from hoptrail.session import materialize
from hoptrail.sinks.indexes import search_index
from hoptrail.sinks.tables import AppendTable, PartitionedTable
from hoptrail.streaming.commits import CommitMatcher
from hoptrail.streaming.runtime import Pipeline, Stage, select_stream, multiplex_streams

# Caps on the number of time ranges in a history scan filter and on the number of periods they are built from.
MAX_TIME_RANGES = 32
MAX_PERIODS = 10_000


class HistoryTable:
    """Rows written by previous runs, sorted by time within each file.

    The timestamp is duplicated in the numeric column ``at``, since Spark writes no Parquet statistics for timestamps.
    If ``partition_by`` is set, the table is partitioned by that column so that scans can use partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        schema = extend_schema(schema, at=LongType())
        if partition_by is None:
            self._table = AppendTable(spark, path, schema)
            self._order = ["at"]
        else:
            self._table = PartitionedTable(spark, path, schema, partition_by)
            self._order = [partition_by, "at"]

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return its rows, read back from the table."""
        self._table.append(timed(df, "*").sortWithinPartitions(*self._order), batch_id)
        return self._table.read_batches([batch_id]).drop("at")

    def near(
        self,
        probes: DataFrame,
        join_keys: Sequence[str],
        tolerance: timedelta,
        before: int,
        where: Column | bool = True,
    ) -> DataFrame:
        """Return a superset of the rows that could match ``probes``, from batches earlier than ``before``.

        Only the time ranges around the probe rows are read, so one very late row doesn't widen the scan.
        ``where`` is an additional filter on the stored rows.
        """
        history = self._table.read(before).filter(lit(where))
        if before:
            range_filters = [
                col("at").between(*bounds)
                for bounds in _get_covering_time_ranges(probes, tolerance)
            ]
            history = restrict_to(
                history.filter(reduce(or_, range_filters, lit(False))),
                probes,
                join_keys,
            )
        return history.drop("at")


class IncrementalIndexer:
    """Incrementally updates a search index from batches, which are numbered from 0 and hold traces in arrival order.

    Traces and messages are persisted between runs. Each run loads the history affected by its new rows and upserts
    the new or updated documents. A document only needs its latest send-message pair, so no other pairs are built.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self._folder, self._rules = folder, rules
        self._traces = HistoryTable(
            spark,
            f"{folder}/traces",
            TIMESTAMPED_TRACE_SCHEMA,
            partition_by="trace_type",
        )
        self._messages = HistoryTable(
            spark, f"{folder}/messages", MESSAGE_METADATA_SCHEMA
        )
        self._progress = AppendTable(
            spark,
            f"{folder}/progress",
            "instalment bigint, traces bigint, last_seq bigint",
        )
        self._commits = CommitMatcher(spark, folder, rules.commit_expiry)
        self._index = search_index(spark, folder)

    def next_instalment(self) -> int:
        """Return the id of the first batch that hasn't completed."""
        return max(self._progress.batches(), default=-1) + 1

    def documents(self) -> DataFrame:
        """Return the current contents of the index."""
        return self._index.read().select(*DOCUMENT_FIELDS)

    def run(self, batch_id: int, traces: DataFrame, messages: DataFrame) -> None:
        """Process one batch. A completed batch is skipped, and rerunning a failed batch completes it."""
        expected_batch_id = self.next_instalment()
        if batch_id < expected_batch_id:
            return
        if batch_id > expected_batch_id:
            raise ValueError(
                f"Instalment {expected_batch_id} has to be run before instalment {batch_id}"
            )

        traces = self._traces.add(filter_valid_traces(traces), batch_id)
        messages = self._messages.add(
            get_correlated_messages(messages, self._rules), batch_id
        )
        documents = union_all(
            self._revised(batch_id, traces, messages),
            self._commits.match(traces, batch_id),
        )
        self._index.upsert(documents, batch_id)

        summary = traces.agg(count("*").alias("traces"), F.max("seq").alias("last_seq"))
        self._progress.append(
            summary.withColumn("instalment", lit(batch_id).cast("long")), batch_id
        )

    def pipeline(self, traces: DataFrame, messages: DataFrame) -> Pipeline:
        """Build a pipeline over both streams. Each drain processes all data since the previous one as one batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.run(
                batch_id,
                select_stream(batch_df, "traces"),
                select_stream(batch_df, "messages"),
            )

        multiplexed = multiplex_streams(
            traces=traces, messages=messages.drop("record_key", "record_value")
        )
        return Pipeline(
            self._folder,
            [Stage("catch_up", multiplexed, process_batch)],
            self.documents,
        )

    def _revised(
        self, batch_id: int, traces: DataFrame, messages: DataFrame
    ) -> DataFrame:
        """Enrich the new sends and reports, along with any earlier ones that a new pair may affect.

        A reprocessed trace may be unchanged or get a worse match. In that case the index keeps its existing version.
        """
        rules = self._rules
        send_limit = self._rules.send_limit
        # A pair's timestamp can be later than its message's by up to the send limit.
        tolerance = max(rules.ack_limit, rules.consume_limit) + send_limit
        sends = traces.filter(is_type(SEND))
        reports = traces.filter(is_type(ACK, CONSUME))

        # The new rows were just written, so only rows loaded from previous runs need to be materialized.
        rematched_messages = materialize(
            self._messages.near(sends, FLOW_KEYS, send_limit, batch_id)
        )
        messages_to_pair = union_all(messages, rematched_messages)
        earlier_messages = union_all(
            rematched_messages,
            self._messages.near(reports, OFFSET_KEYS, tolerance, batch_id),
        )
        messages = union_all(messages, materialize(earlier_messages.subtract(messages)))
        earlier_reports = self._traces.near(
            messages_to_pair,
            OFFSET_KEYS,
            tolerance,
            batch_id,
            where=is_type(ACK, CONSUME),
        )
        reports = union_all(reports, materialize(earlier_reports))
        sends = union_all(
            sends,
            materialize(
                self._traces.near(
                    messages, FLOW_KEYS, send_limit, batch_id, where=is_type(SEND)
                )
            ),
        )
        return union_all(
            to_enriched_without_latency(latest_pairs(sends, messages_to_pair, rules)),
            to_enriched_reports(with_latest_send(reports, sends, messages, rules)),
        )


def split_into_batches(
    traces: DataFrame, messages: DataFrame, num_batches: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split historical data into ``num_batches`` batches: traces by equal seq ranges, messages by equal time ranges."""
    seq_ranges = _split_into_ranges(traces, col("seq"), num_batches)
    time_ranges = _split_into_ranges(messages, unix_micros("record_ts"), num_batches)
    for seq_range, time_range in zip(seq_ranges, time_ranges):
        yield (
            traces.filter(col("seq").between(*seq_range)),
            messages.filter(
                col("record_ts").between(*map(timestamp_micros, time_range))
            ),
        )


def _split_into_ranges(
    df: DataFrame, split_col: Column, num_ranges: int
) -> list[tuple[Column, Column]]:
    """Return the inclusive bounds of ``num_ranges`` equal-width ranges covering the values of ``split_col``."""
    low, high = (
        bound or 0 for bound in df.agg(F.min(split_col), F.max(split_col)).first()
    )
    ends = [low + (high - low) * (i + 1) // num_ranges for i in range(num_ranges)]
    starts = [low, *(end + 1 for end in ends[:-1])]
    return [(lit(start), lit(end)) for start, end in zip(starts, ends)]


def _get_covering_time_ranges(
    df: DataFrame, tolerance: timedelta
) -> list[tuple[int, int]]:
    """Return a few inclusive ranges, in epoch microseconds, covering all times within ``tolerance`` of any row."""
    period_length = HOUR
    while (
        len(
            periods := df.select(period_no("record_ts", period_length))
            .distinct()
            .take(MAX_PERIODS + 1)
        )
        > MAX_PERIODS
    ):
        period_length *= 24
    starts = sorted(
        period * micros(period_length) - micros(tolerance) for (period,) in periods
    )
    ends = [start + micros(period_length + 2 * tolerance) for start in starts]
    gaps = [(end, start) for end, start in zip(ends, starts[1:]) if end < start]
    gaps.sort(key=lambda gap: gap[0] - gap[1])
    bounds = sorted(
        [
            *starts[:1],
            *(bound for gap in gaps[: MAX_TIME_RANGES - 1] for bound in gap),
            *ends[-1:],
        ]
    )
    return list(zip(bounds[::2], bounds[1::2]))

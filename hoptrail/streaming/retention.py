"""Streaming enrichment with bounded state: rows buffered for a join are evicted after their retention period.

Traces and messages share one arrival sequence, with messages first on a tie. Stream time is the maximum
``record_ts`` seen in either stream. Two rows join only if, when the second arrives, the first lags stream time by at
most its retention period. Spark's watermarks advance once per batch, which would make the result depend on batch
boundaries. Instead, each row carries its own ``arrival``, and the join state is kept in a table.

One stream may be ahead of the other. Results are final up to the frontier, the highest ``seq`` that both have
reached. Later rows are enriched provisionally and reprocessed in each batch until the other stream catches up.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from hoptrail.functions.time import (
    DAY,
    interval,
    is_within,
    millis_between,
    time_bucket,
    candidate_time_buckets,
)
from hoptrail.model import ACK, CONSUME, FLOW_KEYS, OFFSET_KEYS, SEND
from hoptrail.operators.enrich import is_report_within_limit
from hoptrail.operators.joins import (
    join_on,
    many_to_many_join,
    prefilter_by_keys,
    union_all,
)
from hoptrail.operators.messages import with_correlation_id
from hoptrail.operators.ordered import aggregate_as_of, agg_cumulative
from hoptrail.operators.traces import is_type, filter_valid_traces
from hoptrail.rules import DEFAULT_RULES, Rules
from hoptrail.session import materialize
from hoptrail.sinks.tables import KeyedTable, SnapshotTable
from hoptrail.streaming.runtime import Pipeline, Stage, select_stream, multiplex_streams

# Non-trace row types: messages, send-message pairs, and ticks, which only carry an input row's time.
MESSAGE, PAIR, _TICK = "message", "pair", "tick"

_OUTPUT_COLUMNS = "trace_id string, trace_type string, topic string, partition_no int, record_offset bigint"
_ROW_COLUMNS = f"seq bigint, {_OUTPUT_COLUMNS}, correlation_id string, record_ts timestamp, trace_ts timestamp"
_PENDING_SCHEMA = f"{_ROW_COLUMNS}, is_trace boolean"
_WAITING_SCHEMA = f"{_ROW_COLUMNS}, message_seq bigint, arrival struct<seq: bigint, is_trace: boolean, stream_time: timestamp>"
_RESULT_KEYS = ["seq", "send_seq", "message_seq"]
_RESULT_SCHEMA = f"seq bigint, send_seq bigint, message_seq bigint, {_OUTPUT_COLUMNS}, duration_ms bigint, stands boolean"


@dataclass(frozen=True)
class Retention:
    """Join state retention: how far the first row may lag stream time when its match arrives.

    Attributes:
        send: Retention for joining a send to its message.
        ack: Retention for joining a send-message pair to its acknowledgement.
        consume: Retention for joining a send-message pair to a read.
    """

    send: timedelta = DAY
    ack: timedelta = DAY
    consume: timedelta = 2 * DAY

    def of_row(self) -> Column:
        """Return each row's retention interval, based on its type."""
        retention_by_type = {
            ACK: self.ack,
            CONSUME: self.consume,
            PAIR: max(self.ack, self.consume),
        }
        return coalesce(
            *(
                when(is_type(row_type), interval(duration))
                for row_type, duration in retention_by_type.items()
            ),
            interval(self.send),
        )


class BoundedEnricher:
    """Manages the result and state tables under one folder. ``waiting`` buffers traces, messages and pairs."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules,
        retention: Retention,
        compact_every: int = 5,
    ):
        self._rules, self._retention = rules, retention
        state_keys = ["trace_type", "seq", "message_seq"]
        self.waiting = KeyedTable(
            spark,
            f"{folder}/waiting",
            _WAITING_SCHEMA,
            state_keys,
            compact_every=compact_every,
        )
        self._settled = KeyedTable(
            spark,
            f"{folder}/enriched",
            _RESULT_SCHEMA,
            _RESULT_KEYS,
            present=col("stands"),
        )
        self._provisional = SnapshotTable(
            spark, f"{folder}/provisional", _RESULT_SCHEMA
        )
        self._pending = SnapshotTable(spark, f"{folder}/pending", _PENDING_SCHEMA)

    def results(self) -> DataFrame:
        """Return one row per send-message pair, per match, and per unmatched read."""
        provisional = self._provisional.read()
        finalized = join_on(
            self._settled.read(),
            provisional,
            _RESULT_KEYS,
            "left_anti",
            nulls_equal=True,
        )
        return union_all(finalized, provisional).filter("stands").drop("stands")

    def take_in(self, traces: DataFrame, messages: DataFrame, batch_id: int) -> None:
        """Enrich a micro-batch. Each stream must be in ``seq`` order across batches. Both inputs are scanned twice."""
        input_df = materialize(
            union_all(
                self._pending.read(before=batch_id), self._as_rows(traces, messages)
            )
        )
        frontier, stream_time = _get_common_progress(input_df)
        incoming = materialize(_with_arrival(input_df))
        state = self.waiting.read(before=batch_id).withColumn("is_new", lit(False))

        candidates = prefilter_by_keys(
            state.filter(is_type(SEND, MESSAGE)),
            incoming.filter(is_type(SEND, MESSAGE)),
            FLOW_KEYS,
        )
        reports = incoming.filter(is_type(ACK, CONSUME))
        pairs = materialize(self._pairs(union_all(incoming, materialize(candidates))))
        candidates = materialize(
            prefilter_by_keys(
                state.filter(~is_type(SEND, MESSAGE)),
                union_all(reports, pairs),
                OFFSET_KEYS,
            )
        )
        matches = materialize(
            self._matches(union_all(reports, candidates), union_all(pairs, candidates))
        )

        is_final = coalesce(col("arrival.seq") <= frontier, lit(False))
        self._settled.upsert(
            _compute_result_changes(reports, pairs, matches, is_final), batch_id
        )
        self._provisional.replace(
            _compute_result_changes(reports, pairs, matches, ~is_final), batch_id
        )
        is_unexpired = col("record_ts") + self._retention.of_row() >= stream_time
        self.waiting.upsert(
            union_all(incoming, pairs).filter(is_final & is_unexpired),
            batch_id,
            keep=is_unexpired,
        )

        # Retain the ticks at the frontier to carry the finalized stream time into the next batch.
        is_frontier_tick = is_type(_TICK) & (col("seq") == frontier)
        pending = input_df.filter(
            frontier.isNull() | (col("seq") > frontier) | is_frontier_tick
        )
        pending_ts = when(is_frontier_tick, stream_time).otherwise(col("record_ts"))
        self._pending.replace(pending.withColumn("record_ts", pending_ts), batch_id)
        for table in (self.waiting, self._pending, self._provisional):
            table.discard(table.superseded())

    def _as_rows(self, traces: DataFrame, messages: DataFrame) -> DataFrame:
        """Union the joinable traces and messages with one tick per input row."""
        traces = traces.withColumn("is_trace", lit(True))
        messages = messages.withColumn("is_trace", lit(False))
        messages_with_id = with_correlation_id(messages, self._rules).filter(
            "correlation_id IS NOT NULL"
        )
        return union_all(
            filter_valid_traces(traces, SEND, ACK, CONSUME),
            messages_with_id.withColumn("trace_type", lit(MESSAGE)),
            union_all(traces, messages).select(
                "seq", "is_trace", "record_ts", lit(_TICK).alias("trace_type")
            ),
        ).select(*self._pending.schema.fieldNames())

    def _pairs(self, df: DataFrame) -> DataFrame:
        send_limit = self._rules.send_limit
        sends = df.filter(is_type(SEND)).withColumn(
            "slot", time_bucket("record_ts", send_limit)
        )
        messages = df.filter(is_type(MESSAGE)).withColumn(
            "slot", explode(candidate_time_buckets("record_ts", send_limit))
        )
        joined = self._meet(
            sends,
            messages,
            [*FLOW_KEYS, "slot"],
            is_within("record_ts", "other.record_ts", send_limit),
        )
        pair_columns = {
            "trace_type": lit(PAIR),
            "message_seq": col("other.seq"),
            "record_ts": greatest("record_ts", "other.record_ts"),
            **{column: col("other")[column] for column in OFFSET_KEYS},
        }
        return joined.withColumns(pair_columns).drop("other", "slot")

    def _matches(self, reports: DataFrame, pairs: DataFrame) -> DataFrame:
        time_condition = is_report_within_limit(self._rules, "other.record_ts")
        joined = self._meet(
            reports.filter(is_type(ACK, CONSUME)),
            pairs.filter(is_type(PAIR)),
            OFFSET_KEYS,
            time_condition,
        )
        match_columns = {
            "send_seq": col("other.seq"),
            "message_seq": col("other.message_seq"),
            "duration_ms": millis_between("other.trace_ts", "trace_ts"),
        }
        return joined.withColumns(match_columns).drop("other")

    def _meet(
        self,
        traces: DataFrame,
        other_df: DataFrame,
        join_keys: list[str],
        time_condition: Column,
    ) -> DataFrame:
        """Interval-join traces to ``other_df`` within retention. Return only new matches, with the later arrival."""
        later_arrival = greatest("arrival", "other.arrival")
        is_trace_first = col("arrival") < col("other.arrival")
        first_ts = when(is_trace_first, col("record_ts")).otherwise(
            col("other.record_ts")
        )
        is_unexpired = first_ts + self._retention.of_row() >= later_arrival.stream_time
        condition = (
            time_condition & is_unexpired & (col("is_new") | col("other.is_new"))
        )
        other_df = other_df.select(*join_keys, struct("*").alias("other"))
        joined = many_to_many_join(
            traces,
            other_df,
            join_keys,
            "inner",
            left_id=["seq"],
            right_by=["other"],
            condition=condition,
        )
        return joined.withColumns({"arrival": later_arrival, "is_new": lit(True)})


def build_bounded_enrichment_pipeline(
    traces: DataFrame,
    messages: DataFrame,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    retention: Retention = Retention(),
) -> Pipeline:
    """Build a pipeline that enriches a trace stream from a message stream. Both must be ordered by ``seq``."""
    enricher = BoundedEnricher(traces.sparkSession, folder, rules, retention)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch, or every scan of either side would reread both streams from their sources.
        batch_df = materialize(batch_df)
        enricher.take_in(
            select_stream(batch_df, "traces"),
            select_stream(batch_df, "messages"),
            batch_id,
        )

    multiplexed = multiplex_streams(
        traces=traces.drop("client_id", "group_id"),
        messages=messages.drop("record_key", "record_value"),
    )
    return Pipeline(
        folder, [Stage("enrich", multiplexed, process_batch)], enricher.results
    )


def _get_common_progress(df: DataFrame) -> tuple[Column, Column]:
    """Return the highest ``seq`` both streams have reached and its stream time, or nulls until both have started."""
    max_seq_by_stream = dict(df.groupBy("is_trace").agg(F.max("seq")).collect())
    frontier = lit(
        min(max_seq_by_stream.values()) if len(max_seq_by_stream) == 2 else None
    ).cast("long")
    (stream_time_micros,) = (
        df.filter(col("seq") <= frontier).agg(F.max(unix_micros("record_ts"))).first()
    )
    return frontier, timestamp_micros(lit(stream_time_micros).cast("long"))


def _with_arrival(df: DataFrame) -> DataFrame:
    """Drop the ticks and add ``arrival``: each row's position in the merged streams and the stream time there."""
    df = df.withColumn("turn", struct("seq", "is_trace")).drop("seq", "is_trace")
    with_stream_time = aggregate_as_of(
        df.filter(~is_type(_TICK)),
        df.filter(is_type(_TICK)),
        [],
        "turn",
        now=agg_cumulative(F.max, "record_ts"),
    )
    arrival = struct("turn.seq", "turn.is_trace", col("now").alias("stream_time"))
    return with_stream_time.withColumns(
        {"seq": col("turn.seq"), "arrival": arrival, "is_new": lit(True)}
    ).drop("turn", "now")


def _compute_result_changes(
    reports: DataFrame, pairs: DataFrame, matches: DataFrame, predicate: Column
) -> DataFrame:
    """Return upserts and tombstones for the new rows that satisfy ``predicate``.

    An unmatched read has its own result row, which is retracted once the read is matched.
    """
    reads = reports.filter(predicate & is_type(CONSUME))
    matches = matches.filter(predicate)
    sends = pairs.filter(predicate).withColumns(
        {"trace_type": lit(SEND), "send_seq": col("seq")}
    )
    matched_seqs = matches.filter(is_type(CONSUME)).select("seq").distinct()
    upserts = union_all(sends, matches, reads.join(matched_seqs, "seq", "left_anti"))
    tombstones = matched_seqs.join(reads, "seq", "left_anti")
    return union_all(
        upserts.withColumn("stands", lit(True)),
        tombstones.withColumn("stands", lit(False)),
    )

"""Streaming sessionization of client activity."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from hoptrail.functions.time import interval, period_no
from hoptrail.operators.joins import union_all
from hoptrail.operators.traces import TYPE_COUNT_COLUMNS, count_by_type
from hoptrail.session import materialize
from hoptrail.sinks.tables import KeyedTable
from hoptrail.streaming.dedup import first_delivery_stage
from hoptrail.streaming.runtime import Pipeline

_SESSION_KEYS = ["client_id", "started_at"]
_SESSION_SCHEMA = (
    "client_id string, started_at timestamp, ended_at timestamp,"
    " sends bigint, acks bigint, consumes bigint, commits bigint, absorbed boolean"
)


def build_client_sessions_pipeline(
    traces: DataFrame, folder: str, gap: timedelta = timedelta(minutes=30)
) -> Pipeline:
    """Build a pipeline that sessionizes each client's valid traces, splitting on inactivity longer than ``gap``.

    The output includes open sessions, and a late trace may extend a session or merge two. Spark's session
    window supports neither without rewriting every session in every batch.
    """
    table = KeyedTable(
        traces.sparkSession,
        f"{folder}/sessions",
        _SESSION_SCHEMA,
        _SESSION_KEYS,
        present=~col("absorbed"),
    )

    def process_batch(deduplicated: DataFrame, batch_id: int) -> None:
        # Traces in one gap-sized time bucket always share a session, so a busy client pre-aggregates to a few rows.
        partial_sessions = materialize(
            deduplicated.filter("client_id IS NOT NULL")
            .groupBy("client_id", period_no("trace_ts", gap).alias("period"))
            .agg(
                F.min("trace_ts").alias("started_at"),
                F.max("trace_ts").alias("ended_at"),
                *count_by_type(),
            )
            .drop("period")
        )
        stored_sessions = table.lookup(
            partial_sessions, ["client_id"], before=batch_id
        ).withColumn("stored", lit(True))
        table.upsert(
            _compute_session_changes(union_all(stored_sessions, partial_sessions), gap),
            batch_id,
        )

    projected = traces.select("trace_id", "seq", "trace_type", "client_id", "trace_ts")
    return Pipeline(
        folder,
        [first_delivery_stage("sessions", projected, process_batch)],
        lambda: table.read().drop("absorbed"),
    )


def _compute_session_changes(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Return new and updated sessions, plus a tombstone for each stored session merged into one of them."""
    client_window = Window.partitionBy("client_id").orderBy(
        "started_at", "ended_at", "stored"
    )
    max_previous_end = F.max("ended_at").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(
        col("started_at") > max_previous_end + interval(gap), lit(True)
    )
    sessionized = partial_sessions.withColumn("opens", is_session_start).withColumn(
        "session", count_if("opens").over(client_window)
    )

    def over_session(aggregate: Column) -> Column:
        return aggregate.over(Window.partitionBy("client_id", "session"))

    merged = sessionized.select(
        *_SESSION_KEYS,
        over_session(F.max("ended_at")).alias("ended_at"),
        *[
            over_session(F.sum(name)).alias(name)
            for name in TYPE_COUNT_COLUMNS.values()
        ],
        (col("started_at") > over_session(F.min("started_at"))).alias("absorbed"),
        (over_session(count("stored")) < over_session(count("*"))).alias("touched"),
        "opens",
        "stored",
    )
    return merged.filter("touched AND (opens OR (stored AND absorbed))")

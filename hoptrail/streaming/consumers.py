"""Streaming pipelines that monitor consumer activity. Each takes a stream of valid traces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct

from hoptrail.analytics.consumers import latest_position, offset_lag
from hoptrail.functions.time import millis_between
from hoptrail.model import COMMIT, CONSUME, GROUP_PARTITION_KEYS, GROUP_OFFSET_KEYS
from hoptrail.operators.joins import union_all
from hoptrail.operators.ordered import (
    agg_overall,
    with_running_aggregates,
    agg_cumulative,
)
from hoptrail.operators.traces import has_offset_keys, is_type
from hoptrail.session import materialize
from hoptrail.sinks.tables import AppendTable, KeyedTable
from hoptrail.streaming.dedup import first_delivery_stage
from hoptrail.streaming.runtime import Pipeline, Stage

_READ_COLUMNS = "trace_id string, topic string, partition_no int, record_offset bigint, group_id string, client_id string"
_READ_SCHEMA = f"{_READ_COLUMNS}, seq bigint, trace_ts timestamp"
_ALERT_SCHEMA = (
    f"{_READ_COLUMNS}, read_no bigint, first_trace_id string, since_first_ms bigint"
)


def build_positions_pipeline(traces: DataFrame, folder: str) -> Pipeline:
    """Build a pipeline that tracks the latest consumed and committed offsets per consumer group and partition."""
    positions = (
        traces.filter(
            is_type(CONSUME, COMMIT) & has_offset_keys() & (col("record_offset") >= 0)
        )
        .groupBy(*GROUP_PARTITION_KEYS)
        .agg(
            latest_position(CONSUME).alias("read"),
            latest_position(COMMIT).alias("commit"),
        )
        .selectExpr(
            *GROUP_PARTITION_KEYS,
            "read.record_offset AS consumed_offset",
            "read.trace_ts AS consumed_at",
            "commit.record_offset AS committed_offset",
            "commit.trace_ts AS committed_at",
        )
        .withColumn("uncommitted", offset_lag("consumed_offset", "committed_offset"))
    )
    table = KeyedTable(
        traces.sparkSession,
        f"{folder}/positions",
        positions.schema,
        GROUP_PARTITION_KEYS,
    )
    return Pipeline(
        folder,
        [Stage("positions", positions, table.upsert, output_mode="update")],
        table.read,
    )


def build_reread_alerts_pipeline(traces: DataFrame, folder: str) -> Pipeline:
    """Build a pipeline that appends an alert whenever a consumer group rereads a record.

    The first stage deduplicates redelivered traces. The second keeps the read count and first read
    per group and record in Spark's state store, and uses that count to number the reads in each batch.
    """
    reads_table = AppendTable(traces.sparkSession, f"{folder}/reads", _READ_SCHEMA)
    alerts_table = AppendTable(traces.sparkSession, f"{folder}/alerts", _ALERT_SCHEMA)

    def append_reads(deduplicated: DataFrame, batch_id: int) -> None:
        reads_table.append(
            deduplicated.filter(is_type(CONSUME) & has_offset_keys()), batch_id
        )

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerts_table.append(_find_repeated_reads(materialize(batch_df)), batch_id)

    reads = reads_table.stream()
    read_totals = (
        reads.groupBy(*GROUP_OFFSET_KEYS)
        .agg(
            count("*").alias("reads"),
            F.min(struct("seq", "trace_id", "trace_ts")).alias("first"),
        )
        .filter("reads > 1")
    )
    projected = traces.select("trace_type", *reads_table.schema.fieldNames())
    stages = [
        first_delivery_stage("reads", projected, append_reads),
        Stage(
            "alerts", union_all(reads, read_totals), append_alerts, output_mode="update"
        ),
    ]
    return Pipeline(folder, stages, alerts_table.read)


def _find_repeated_reads(batch_df: DataFrame) -> DataFrame:
    """Return the rereads in a batch. Input rows with a null ``seq`` hold the totals as of the end of the batch."""
    is_read = isnotnull("seq").cast("int")
    numbered = with_running_aggregates(
        batch_df,
        GROUP_OFFSET_KEYS,
        ["seq"],
        total=agg_cumulative(F.max, "reads"),
        original=agg_cumulative(F.max, "first"),
        in_batch=agg_overall(F.sum, is_read),
        position=agg_cumulative(F.sum, is_read),
    )
    alert_columns = {
        "read_no": col("total") - col("in_batch") + col("position"),
        "first_trace_id": col("original.trace_id"),
        "since_first_ms": millis_between("original.trace_ts", "trace_ts"),
    }
    return numbered.withColumns(alert_columns).filter("seq IS NOT NULL AND read_no > 1")

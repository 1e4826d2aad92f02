"""Sliding-window latency metrics, streamed from a topic in which traces may be updated."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    when,
)

from hoptrail.functions.time import MINUTE, micros, period_no
from hoptrail.functions.trace_json import decode
from hoptrail.model import ACK, COMMIT, CONSUME
from hoptrail.operators.joins import union_all
from hoptrail.operators.ranking import last_per_key
from hoptrail.operators.traces import with_trace_ts, is_type
from hoptrail.session import materialize
from hoptrail.sinks.tables import AppendTable, KeyedTable, SnapshotTable
from hoptrail.streaming.runtime import Pipeline, Stage

_SERIES_KEYS = ["trace_type", "topic"]
_BIN_KEYS = [*_SERIES_KEYS, "step", "duration_ms"]
_WINDOW_KEYS = ["window_start", *_SERIES_KEYS]
_BIN_COLUMNS = "trace_type string, topic string, step bigint, duration_ms bigint"
_VERSION_SCHEMA = f"trace_id string, seq bigint, batch bigint, {_BIN_COLUMNS}"
_BIN_SCHEMA = f"{_BIN_COLUMNS}, documents bigint"
_METRICS_SCHEMA = (
    "window_start timestamp, trace_type string, topic string,"
    " documents bigint, timed bigint, avg_ms double, max_ms bigint"
)


class _SlidingWindowAggregator:
    """Incremental sliding-window aggregation with retractions.

    Spark's windowed aggregations can't retract a row, and max is not invertible. Instead, a histogram table
    counts the documents in each *bin*: a trace type, topic, slide step and duration. An update moves one document
    between bins. Only the steps around the changed bins are read, and only the affected windows are recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str, slide: timedelta, steps: int):
        self.slide, self.steps = slide, steps
        has_documents = col("documents") > 0
        self.applied = SnapshotTable(spark, f"{folder}/applied", "batch bigint")
        self.bins = KeyedTable(
            spark,
            f"{folder}/bins",
            _BIN_SCHEMA,
            _BIN_KEYS,
            present=has_documents,
            cell=col("step"),
        )
        self.figures = KeyedTable(
            spark,
            f"{folder}/figures",
            _METRICS_SCHEMA,
            _WINDOW_KEYS,
            present=has_documents,
        )

    def apply(self, traces: DataFrame, batch_id: int) -> None:
        """Update the metrics from traces with new ``versions``. A version with a null ``step`` is in no window."""
        traces = materialize(traces)
        (last_applied_batch,) = self.applied.read(before=batch_id).first() or (-1,)
        applied_versions = F.filter(
            "versions", lambda version: version.batch <= last_applied_batch
        )
        deltas = materialize(
            union_all(
                traces.select(
                    array_max("versions").alias("version"), lit(1).alias("documents")
                ),
                traces.select(
                    array_max(applied_versions).alias("version"),
                    lit(-1).alias("documents"),
                ),
            )
            .select("version.*", "documents")
            .filter("step IS NOT NULL")
            .groupBy(*_BIN_KEYS)
            .agg(F.sum("documents").alias("documents"))
            .filter("documents <> 0")
        )
        lookup_keys = self._shifted(
            deltas.select(*_SERIES_KEYS, "step").distinct(),
            1 - self.steps,
            self.steps - 1,
        )
        stored_bins = self.bins.lookup(
            lookup_keys, [*_SERIES_KEYS, "step"], before=batch_id
        )
        bins = materialize(
            union_all(stored_bins, deltas.withColumn("moved", lit(True)))
            .groupBy(*_BIN_KEYS)
            .agg(
                F.sum("documents").alias("documents"),
                expr("count(moved) > 0").alias("moved"),
            )
        )
        latest_batch = greatest(
            F.max(array_max("versions.batch")), lit(last_applied_batch)
        )
        self.applied.replace(traces.agg(latest_batch.alias("batch")), batch_id)
        self.bins.upsert(bins.filter("moved"), batch_id)
        self.figures.upsert(self._moved_windows(bins), batch_id)
        for table in (self.applied, self.bins):
            table.discard(table.superseded())

    def _moved_windows(self, bins: DataFrame) -> DataFrame:
        return (
            self._shifted(bins, 1 - self.steps, 0)
            .groupBy(
                timestamp_micros(col("step") * micros(self.slide)).alias(
                    "window_start"
                ),
                *_SERIES_KEYS,
            )
            .agg(
                F.sum("documents").alias("documents"),
                expr("sum(IF(duration_ms IS NULL, 0, documents))").alias("timed"),
                expr("sum(double(duration_ms) * documents)").alias("total_ms"),
                expr("max(duration_ms) FILTER (WHERE documents > 0)").alias("max_ms"),
                bool_or("moved").alias("moved"),
            )
            .filter("moved")
            .withColumn("avg_ms", try_divide("total_ms", "timed"))
        )

    @staticmethod
    def _shifted(df: DataFrame, min_shift: int, max_shift: int) -> DataFrame:
        return df.withColumn(
            "step", explode(sequence(col("step") + min_shift, col("step") + max_shift))
        )


def build_latency_windows_pipeline(
    records: DataFrame, folder: str, slide: timedelta = 5 * MINUTE, steps: int = 3
) -> Pipeline:
    """Build a pipeline that computes sliding-window latency metrics per trace type and topic.

    Windows start every ``slide`` and last ``steps * slide``. ``records`` is a stream of the aggregated topic.
    Only the latest version of each trace is counted. The first stage deduplicates to one version per trace and
    batch, which limits the version history that the second stage keeps in state.
    """
    aggregator = _SlidingWindowAggregator(records.sparkSession, folder, slide, steps)
    versions_table = AppendTable(
        records.sparkSession, f"{folder}/versions", _VERSION_SCHEMA
    )

    def append_latest_versions(batch_df: DataFrame, batch_id: int) -> None:
        versions_table.append(
            last_per_key(batch_df, ["trace_id"], ["seq"]).withColumn(
                "batch", lit(batch_id).cast("long")
            ),
            batch_id,
        )

    step = when(is_type(ACK, CONSUME, COMMIT), period_no("trace_ts", slide))
    traces = (
        with_trace_ts(decode(records))
        .filter("trace_id IS NOT NULL")
        .withColumn("step", step)
    )
    version_history = (
        versions_table.stream()
        .groupBy("trace_id")
        .agg(collect_list(struct("seq", "batch", *_BIN_KEYS)).alias("versions"))
    )
    stages = [
        Stage(
            "versions",
            traces.select("trace_id", "seq", *_BIN_KEYS),
            append_latest_versions,
        ),
        Stage(
            "latency_windows", version_history, aggregator.apply, output_mode="update"
        ),
    ]
    return Pipeline(folder, stages, aggregator.figures.read)

"""Runtime for streaming stages, which run either until the available input is processed or until stopped."""

import logging
import threading
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from hoptrail.functions.time import MILLISECOND
from hoptrail.operators.joins import union_all
from hoptrail.session import is_local, overridden

log = logging.getLogger(__name__)

# A foreachBatch callback: takes the micro-batch DataFrame and its batch ID.
BatchHandler = Callable[[DataFrame, int], None]

_POLL_SECONDS = 1
_ADAPTIVE_ENABLED_CONF = "spark.sql.adaptive.enabled"
_CONSTRAINT_PROPAGATION_CONF = "spark.sql.constraintPropagation.enabled"
_EXCLUDED_RULES_CONF = "spark.sql.optimizer.excludedRules"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
TRACK_STATE_ROWS_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

# Applied unless the session configures its own state store provider. State lives on executor disks rather than
# on the heap, each batch uploads only its changelog, and writes skip the extra read needed to count rows.
STATE_STORE_DEFAULTS = {
    _STATE_STORE_PROVIDER_CONF: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    TRACK_STATE_ROWS_CONF: "false",
    # A join opens four stores per partition, and each would preallocate megabytes of disk regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# These rules remove the filters over a source that has no new rows, which changes the state schema's nullability.
# If that happens in the first batch after a restart, Spark rejects the checkpoint as incompatible.
_EMPTY_INPUT_OPTIMIZER_RULES = (
    "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation",
    "org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation",
)


@dataclass(frozen=True)
class Stage:
    """A streaming DataFrame and the handler for its micro-batches.

    Attributes:
        name: Used in the checkpoint path, so it must be stable across runs.
        rows: The streaming DataFrame.
        handle: The micro-batch handler. Must be idempotent, because a batch is replayed after a failure.
        output_mode: Spark's output mode.
        waits: Whether the stage may read an upstream stage's output, and so must wait for it when catching up.
    """

    name: str
    rows: DataFrame
    handle: BatchHandler
    output_mode: str = "append"
    waits: bool = True


@dataclass(frozen=True)
class Pipeline:
    """A sequence of stages and their result table. Each stage may read the output of an earlier one.

    Checkpoints and state are stored under ``folder``; a pipeline rebuilt on the same folder resumes from them.
    """

    folder: str
    stages: Sequence[Stage]
    result: Callable[[], DataFrame]

    def drain(self) -> DataFrame:
        """Process all available input and return the result."""
        self.catch_up(threading.Event())
        return self.result()

    def catch_up(self, stop_event: threading.Event) -> None:
        """Run the stages in order over the available input, returning early if ``stop_event`` is set."""
        with ExitStack() as stack:
            queries = []
            for stage in self.stages:
                if stage.waits:
                    _await_all(queries, stop_event)
                if stop_event.is_set():
                    return
                queries.append(self.start(stage, availableNow=True))
                stack.callback(queries[-1].stop)
            _await_all(queries, stop_event)

    def serve(self, stop_event: threading.Event, trigger_interval: timedelta) -> None:
        """Run all stages concurrently until ``stop_event`` is set. If one fails, stop the rest and raise its error."""
        with ExitStack() as stack:
            queries = []
            for stage in self.stages:
                queries.append(
                    self.start(
                        stage, processingTime=_to_interval_string(trigger_interval)
                    )
                )
                stack.callback(queries[-1].stop)
            while not stop_event.wait(_POLL_SECONDS):
                for query in queries:
                    if not query.isActive:
                        raise query.exception() or RuntimeError(
                            f"Stream {query.name} was stopped from outside"
                        )
            log.info("Stopping %d streams", len(queries))

    def start(self, stage: Stage, **trigger: bool | str) -> StreamingQuery:
        """Start one stage from its checkpoint, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        spark = stage.rows.sparkSession
        batch_conf = {
            _ADAPTIVE_ENABLED_CONF: spark.conf.get(_ADAPTIVE_ENABLED_CONF),
            _EXCLUDED_RULES_CONF: spark.conf.get(_EXCLUDED_RULES_CONF, ""),
        }

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark disables AQE for stateful streams. The stateful part of the plan is fixed by now, so restore
            # the setting: the handler's own joins and aggregations need partition coalescing and skew handling.
            with overridden(batch_df.sparkSession, batch_conf):
                stage.handle(batch_df, batch_id)

        log.info("Starting stage %s", stage.name)
        # A query copies the session config when it starts, so the overrides are only needed during startup.
        with overridden(spark, _get_streaming_conf(spark)):
            return (
                stage.rows.writeStream.queryName(f"{stage.name} of {self.folder}")
                .outputMode(stage.output_mode)
                .option("checkpointLocation", f"{self.folder}/checkpoints/{stage.name}")
                .foreachBatch(process_batch)
                .trigger(**trigger)
                .start()
            )


def with_watermark(
    df: DataFrame,
    event_time_column: str,
    lateness: timedelta | None,
    margin: timedelta = timedelta(),
) -> DataFrame:
    """Add a watermark so Spark can evict state. If ``lateness`` is None, no rows are dropped as late."""
    return (
        df
        if lateness is None
        else df.withWatermark(event_time_column, _to_interval_string(lateness + margin))
    )


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union several named streams so that a stage receives all of them in the same micro-batch."""
    return union_all(
        *[df.select(struct("*").alias(name)) for name, df in streams.items()]
    )


def select_stream(batch_df: DataFrame, name: str) -> DataFrame:
    """Extract the named stream's rows from a batch produced by ``multiplex_streams``."""
    return batch_df.filter(isnotnull(name)).select(f"{name}.*")


def _await_all(queries: Sequence[StreamingQuery], stop_event: threading.Event) -> None:
    for query in queries:
        while not (query.awaitTermination(_POLL_SECONDS) or stop_event.is_set()):
            continue


def _get_streaming_conf(spark: SparkSession) -> dict[str, str]:
    # Every batch is replanned, and propagating constraints through a stage's unions takes seconds each time.
    defaults = {_CONSTRAINT_PROPAGATION_CONF: "false"}
    if spark.conf.get(_STATE_STORE_PROVIDER_CONF, None) is None:
        defaults |= STATE_STORE_DEFAULTS
    if is_local(spark):
        # Every shuffle partition opens its own state stores, and Spark's default of 200 would overload one machine.
        defaults[_SHUFFLE_PARTITIONS_CONF] = str(spark.sparkContext.defaultParallelism)
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    excluded_rules = filter(
        None,
        [spark.conf.get(_EXCLUDED_RULES_CONF, None), *_EMPTY_INPUT_OPTIMIZER_RULES],
    )
    return missing_conf | {_EXCLUDED_RULES_CONF: ",".join(excluded_rules)}


def _to_interval_string(duration: timedelta) -> str:
    return f"{duration // MILLISECOND} milliseconds"

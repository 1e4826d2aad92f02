"""Progress logging for streaming queries."""

import logging

from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

log = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Logs one line per micro-batch, and a warning whenever the watermark drops late rows."""

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        log.info("Stream %s runs as %s", event.name, event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        state_operators = event.progress.stateOperators
        log.info(
            "Stream %s, batch %d: %d rows in %d ms; state: %d rows written, %d evicted, %d bytes in memory",
            progress.name,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
            sum(operator.numRowsUpdated for operator in state_operators),
            sum(operator.numRowsRemoved for operator in state_operators),
            sum(operator.memoryUsedBytes for operator in state_operators),
        )
        if num_dropped := sum(
            operator.numRowsDroppedByWatermark for operator in state_operators
        ):
            log.warning(
                "Stream %s dropped %d rows that came later than allowed",
                progress.name,
                num_dropped,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.exception:
            log.error("Stream %s failed: %s", event.id, event.exception)

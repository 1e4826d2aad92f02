"""Archival of finished flows to keep the search index small."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType

from hoptrail.functions.time import utc_day
from hoptrail.model import (
    DOCUMENT_FIELDS,
    DOCUMENT_SCHEMA,
    FLOW_KEYS,
    enforce_schema,
    extend_schema,
)
from hoptrail.operators.joins import lookup_join, union_all
from hoptrail.operators.traces import with_trace_ts
from hoptrail.session import materialize
from hoptrail.sinks.tables import AppendTable, SnapshotTable


def find_finished_flows(index: DataFrame, cutoff: datetime) -> DataFrame:
    """Return all documents of flows whose latest valid timestamp is before ``cutoff``, with its date as ``archive_day``.

    A document without a correlation id is treated as its own flow. A naive ``cutoff`` is interpreted as UTC.
    """
    cutoff_ts = cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=timezone.utc)
    documents = with_trace_ts(index)
    has_ended = col("ended_ts") < lit(cutoff_ts)
    flow_end_times = (
        documents.filter("correlation_id IS NOT NULL")
        .groupBy(*FLOW_KEYS)
        .agg(F.max("trace_ts").alias("ended_ts"))
    )
    correlated = lookup_join(
        index,
        materialize(flow_end_times.filter(has_ended)),
        FLOW_KEYS,
        "inner",
        by=["trace_id"],
    )
    uncorrelated = (
        documents.filter("correlation_id IS NULL")
        .withColumnRenamed("trace_ts", "ended_ts")
        .filter(has_ended)
    )
    return union_all(correlated, uncorrelated).select(
        *index.columns, utc_day("ended_ts").alias("archive_day")
    )


class IndexArchive:
    """Manages the ``current`` and ``archive`` tables under a folder. Each ``stored`` document is in exactly one of them.

    A run first appends its documents to the archive, then removes exactly those documents from the index.
    If it is interrupted between the two steps, the next run completes the removal first.
    """

    def __init__(self, stored: DataFrame, folder: str):
        spark = stored.sparkSession
        self._stored = enforce_schema(stored, DOCUMENT_SCHEMA, "the index")
        self._index = SnapshotTable(spark, f"{folder}/current", DOCUMENT_SCHEMA)
        self._archive = AppendTable(
            spark,
            f"{folder}/archive",
            extend_schema(DOCUMENT_SCHEMA, archive_day=DateType()),
        )

    def move_flows_before(self, cutoff: datetime) -> None:
        """Move the flows returned by ``find_finished_flows`` to the archive. A flow is never split."""
        batch_id = self._index.next_batch()
        if self._archive.has_batch(batch_id):
            self._remove_archived(batch_id)
            batch_id += 1
        self._archive.append(
            find_finished_flows(
                self._index_before(batch_id), cutoff
            ).sortWithinPartitions("archive_day"),
            batch_id,
        )
        self._remove_archived(batch_id)

    def documents(self) -> DataFrame:
        """Return the union of both tables, with each row's source in ``location``."""
        all_documents = union_all(
            self._index.read().withColumn("location", lit("index")),
            self._archive.read().withColumn("location", lit("archive")),
        )
        id_col, *other_cols = DOCUMENT_FIELDS
        return all_documents.select(id_col, "location", "archive_day", *other_cols)

    def _index_before(self, batch_id: int) -> DataFrame:
        return self._index.read(before=batch_id) if batch_id else self._stored

    def _remove_archived(self, batch_id: int) -> None:
        archived_ids = self._archive.read_batches([batch_id]).select("trace_id")
        remaining = lookup_join(
            self._index_before(batch_id),
            archived_ids,
            ["trace_id"],
            "left_anti",
            by=["trace_id"],
        )
        self._index.replace(remaining, batch_id)

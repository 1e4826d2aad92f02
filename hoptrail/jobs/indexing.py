"""Streaming services that maintain the two search indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from hoptrail.functions.columns import align_to_schema
from hoptrail.model import DOCUMENT_FIELDS, QUARANTINE_SCHEMA
from hoptrail.operators.traces import (
    decode_and_validate_records,
    select_rejected_records,
)
from hoptrail.session import materialize
from hoptrail.sinks.indexes import raw_index, search_index
from hoptrail.sinks.tables import AppendTable
from hoptrail.sinks.topic import AGGREGATED_SCHEMA
from hoptrail.streaming.runtime import Pipeline, Stage


def get_quarantine_table(spark: SparkSession, folder: str, stage: str) -> AppendTable:
    """Return the table of records rejected by a stage, each with its rejection reason."""
    return AppendTable(spark, f"{folder}/quarantine/{stage}", QUARANTINE_SCHEMA)


def decode_batch(records: DataFrame) -> DataFrame:
    """Decode and materialize a batch for reuse by several sinks. Only records with a ``reason`` keep their raw value."""
    parsed = decode_and_validate_records(records.drop("record_key"))
    return materialize(
        parsed.withColumn(
            "record_value", when(isnotnull("reason"), col("record_value"))
        )
    )


def build_indexing_service(
    records: DataFrame, folder: str, initial_documents: DataFrame | None = None
) -> Pipeline:
    """Build a pipeline that upserts the aggregated stream into the search index, seeded with ``initial_documents``.

    A record replaces the entire document with the same id. Only records that fail to decode or have no id are
    quarantined, so the index also contains invalid traces.
    """
    index = search_index(records.sparkSession, folder)
    quarantine_table = get_quarantine_table(records.sparkSession, folder, "index")
    if initial_documents is not None:
        index.seed(initial_documents)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = decode_batch(align_to_schema(batch_df, AGGREGATED_SCHEMA))
        quarantine_table.append(
            select_rejected_records(parsed.filter("trace_id IS NULL")), batch_id
        )
        index.upsert(parsed.filter("trace_id IS NOT NULL"), batch_id)

    return Pipeline(
        folder,
        [Stage("index", records, process_batch)],
        lambda: index.read().select(*DOCUMENT_FIELDS),
    )


def build_archiving_service(records: DataFrame, folder: str) -> Pipeline:
    """Build a pipeline that appends the trace stream's decodable records to the raw index and quarantines the rest."""
    index = raw_index(records.sparkSession, folder)
    quarantine_table = get_quarantine_table(records.sparkSession, folder, "archive")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = decode_batch(batch_df)
        quarantine_table.append(
            select_rejected_records(parsed.filter("NOT decoded")), batch_id
        )
        index.append(parsed.filter("decoded"), batch_id)

    return Pipeline(folder, [Stage("archive", records, process_batch)], index.read)

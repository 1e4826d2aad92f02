"""Build and run jobs from settings."""

import threading
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hoptrail.jobs.backfill import backfill
from hoptrail.jobs.catch_up import IncrementalIndexer
from hoptrail.jobs.enrichment import build_full_pipeline, build_enrichment_service
from hoptrail.jobs.indexing import build_archiving_service, build_indexing_service
from hoptrail.model import (
    DOCUMENT_SCHEMA,
    LOG_SCHEMA,
    MESSAGE_SCHEMA,
    TRACE_SCHEMA,
    enforce_schema,
)
from hoptrail.settings import KAFKA_PREFIX, Settings, SettingsError
from hoptrail.sinks.topic import AGGREGATED_SCHEMA, send_to_kafka
from hoptrail.sources import kafka
from hoptrail.sources.files import stream_files
from hoptrail.streaming.runtime import Pipeline

SERVICES = {
    "enrich": "Enrich the trace topic from the message topics and publish the aggregated records.",
    "index": "Keep the search index current from the aggregated records.",
    "archive": "Copy the trace topic into the raw index.",
    "deploy": "Run enrich, index and archive together.",
    "catch-up": "Enrich the files that have arrived since the last run, and revise the index.",
}
JOBS = SERVICES | {"backfill": "Enrich a whole archive in one batch."}
# These jobs read traces as typed rows, which only file sources provide.
_FILE_JOBS = ("catch-up", "backfill")


def validate_sources(settings: Settings) -> None:
    """Raise ``SettingsError`` if a file-only job is configured with a Kafka source."""
    sources = (settings.traces_source, settings.messages_source)
    if settings.job in _FILE_JOBS and any(
        source.startswith(KAFKA_PREFIX) for source in sources
    ):
        raise SettingsError(
            f"{settings.job} needs paths as traces.source and messages.source"
        )


def run_job(
    spark: SparkSession, settings: Settings, stop_event: threading.Event
) -> None:
    """Run one of ``JOBS`` to completion or, for a service, until ``stop_event`` is set."""
    if settings.job == "backfill":
        sources = (settings.traces_source, settings.messages_source)
        traces, messages = (
            spark.read.format(settings.source_format).load(path) for path in sources
        )
        backfill(traces, messages, settings.output_folder, settings.rules)
    elif settings.trigger is None:
        build_service(spark, settings).catch_up(stop_event)
    else:
        build_service(spark, settings).serve(stop_event, settings.trigger)


def build_service(spark: SparkSession, settings: Settings) -> Pipeline:
    """Build the streaming job selected in ``settings``, connected to the configured sources and sinks."""
    inputs = _Inputs(spark, settings)
    folder = settings.output_folder
    rules = settings.rules
    topic = settings.output_topic
    forward = (
        partial(send_to_kafka, topic=topic, options=settings.options_for("kafka"))
        if topic
        else None
    )
    source_partition = (
        kafka.partition_from_seq()
        if settings.traces_source.startswith(KAFKA_PREFIX)
        else 0
    )
    enrichment_kwargs = {"forward": forward, "source_partition": source_partition}
    match settings.job:
        case "enrich":
            return build_enrichment_service(
                inputs.trace_records(),
                inputs.messages(),
                folder,
                rules,
                **enrichment_kwargs,
            )
        case "index":
            return build_indexing_service(
                inputs.aggregated_records(), folder, inputs.stored_index()
            )
        case "archive":
            return build_archiving_service(inputs.trace_records(), folder)
        case "deploy":
            initial_documents = inputs.stored_index()
            return build_full_pipeline(
                inputs.trace_records(),
                inputs.messages(),
                folder,
                rules,
                stored=initial_documents,
                **enrichment_kwargs,
            )
        case "catch-up":
            return IncrementalIndexer(spark, folder, rules).pipeline(
                inputs.typed_traces(), inputs.messages()
            )
    raise SettingsError(
        f"{settings.job} is not one of the services {', '.join(SERVICES)}"
    )


class _Inputs:
    """Readers for the configured sources. All return streaming DataFrames except ``stored_index``."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self._spark, self._settings = spark, settings

    def trace_records(self) -> DataFrame:
        return self._log(
            "traces", self._settings.traces_source, kafka.stream_log, LOG_SCHEMA
        )

    def aggregated_records(self) -> DataFrame:
        return self._log(
            "aggregated",
            self._settings.aggregated_source,
            kafka.stream_aggregated_log,
            AGGREGATED_SCHEMA,
        )

    def typed_traces(self) -> DataFrame:
        return self._files("traces", self._settings.traces_source, TRACE_SCHEMA)

    def messages(self) -> DataFrame:
        settings = self._settings
        location = self._settings.messages_source
        if location.startswith(KAFKA_PREFIX):
            return kafka.stream_messages(
                self._spark,
                settings.rules,
                settings.reader_options("messages", location),
            )
        return self._files("messages", location, MESSAGE_SCHEMA)

    def stored_index(self) -> DataFrame | None:
        path = self._settings.index_source
        return (
            enforce_schema(self._spark.read.parquet(path), DOCUMENT_SCHEMA, path)
            if path
            else None
        )

    def _log(
        self,
        source_name: str,
        location: str,
        kafka_reader: Callable[..., DataFrame],
        schema: StructType,
    ) -> DataFrame:
        if location.startswith(KAFKA_PREFIX):
            options = self._settings.reader_options(source_name, location)
            return kafka_reader(
                self._spark, location.removeprefix(KAFKA_PREFIX), options
            )
        return self._files(source_name, location, schema)

    def _files(self, source_name: str, path: str, schema: StructType) -> DataFrame:
        options = self._settings.reader_options(source_name, path)
        return stream_files(
            self._spark, path, schema, self._settings.source_format, options
        )

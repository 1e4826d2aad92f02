"""Queries that search, audit, sample and archive the indexes."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hoptrail.analytics import index_care, search
from hoptrail.jobs.backfill import repair_missing_latencies
from hoptrail.jobs.housekeeping import IndexArchive
from hoptrail.model import ACK, CONSUME
from hoptrail.session import new_checkpoint_path
from hoptrail.sinks.tables import write_snapshot
from hoptrail.sources.tables import read_table, read_tables


def trace_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count documents in the enriched and raw indexes, in total and by trace type."""
    return search.count_documents(_read_indexes(spark, tables))


def search_one_field(
    spark: SparkSession,
    tables: str,
    field: str = "trace_type",
    value: str = ACK,
    size: int = search.PAGE_SIZE,
) -> DataFrame:
    """Return the earliest documents in the enriched index where ``field`` equals ``value``."""
    return search.search(
        read_table(spark, tables, "trace_index"), [(field, value)], size
    )


def search_two_fields(
    spark: SparkSession,
    tables: str,
    field1: str = "trace_type",
    value1: str = CONSUME,
    field2: str = "partition_no",
    value2: str = "1",
    size: int = search.PAGE_SIZE,
) -> DataFrame:
    """Return the earliest raw traces that match both field filters."""
    conditions = [(field1, value1), (field2, value2)]
    return search.search(read_table(spark, tables, "traces"), conditions, size).drop(
        "record_ts"
    )


def search_request_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Run each stored search request against the raw or enriched index and return its earliest hits."""
    return search.run_search_requests(
        read_table(spark, tables, "search_requests"), _read_indexes(spark, tables)
    )


def trace_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Build a timeline for each flow by ordering the documents of its correlation id by time."""
    return search.build_timelines(read_table(spark, tables, "trace_index"))


def index_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find indexed acks and reads whose latency or correlation id is inconsistent with the indexed sends."""
    return index_care.audit_index(read_table(spark, tables, "trace_index"))


def index_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Dry-run the indexing service, classifying each pending record as an insert, duplicate or overwrite.

    For example, this reveals commits that lose their latency on redelivery because their read was already matched.
    """
    return index_care.classify_upserts(
        *read_tables(spark, tables, "aggregated_log", "trace_index")
    )


def index_fill_missing_latency(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the index with missing read latencies backfilled wherever the matching send is indexed."""
    return repair_missing_latencies(
        read_table(spark, tables, "trace_index"),
        output or new_checkpoint_path(spark, "repair"),
    )


def flow_sampling(
    spark: SparkSession,
    tables: str,
    threshold: int = index_care.DEFAULT_SAMPLE_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Sample about 10% of flows, keeping each flow complete, into a smaller index for long-term search."""
    sample_df = index_care.sample_flows(
        read_table(spark, tables, "trace_index"), threshold
    )
    return write_snapshot(sample_df, output or new_checkpoint_path(spark, "sample"))


def index_archive_job(
    spark: SparkSession,
    tables: str,
    cut_off: datetime = datetime(2025, 2, 10, tzinfo=timezone.utc),
    output: str | None = None,
) -> DataFrame:
    """Move flows that ended before ``cut_off`` from a copy of the index to an archive, and return rows from both."""
    job = IndexArchive(
        read_table(spark, tables, "trace_index"),
        output or new_checkpoint_path(spark, "index-archive"),
    )
    job.move_flows_before(cut_off)
    return job.documents()


def _read_indexes(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    enriched_df, raw_df = read_tables(spark, tables, "trace_index", "traces")
    return {search.ENRICHED_INDEX: enriched_df, search.RAW_INDEX: raw_df}

"""The enrichment service and the end-to-end pipeline built on it.

Each stage is a separate streaming query that passes its rows to the next stage through a table::

                      +-> quarantine, raw index
                      |
    trace topic -> [intake] -- acks, reads, commits ------+
                      |                                   v
                      +-- sends ------------> [pairs] -> [publish] -> aggregated records -> [index]
                                                 ^
    message topics -> [messages] ----------------+
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from hoptrail.jobs.indexing import (
    build_indexing_service,
    decode_batch,
    get_quarantine_table,
)
from hoptrail.model import COMMIT, CONSUME, SEND
from hoptrail.operators.enrich import to_enriched_without_latency
from hoptrail.operators.joins import union_all
from hoptrail.operators.traces import (
    select_accepted_traces,
    is_type,
    select_rejected_records,
)
from hoptrail.rules import DEFAULT_RULES, Rules
from hoptrail.session import materialize
from hoptrail.sinks.indexes import raw_index
from hoptrail.sinks.tables import AppendTable
from hoptrail.sinks.topic import AGGREGATED_SCHEMA, to_topic_records, get_final_traces
from hoptrail.streaming.commits import CommitMatcher
from hoptrail.streaming.matching import LiveMatcher, MatchBatch, unmatched_reads
from hoptrail.streaming.runtime import Pipeline, Stage

# Callback that forwards each batch of aggregated records after it is written, with at-least-once delivery.
BatchForwarder = Callable[[DataFrame], None]


def build_enrichment_service(
    records: DataFrame,
    messages: DataFrame,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    *,
    keep_raw: bool = False,
    forward: BatchForwarder | None = None,
    source_partition: Column | int = 0,
) -> Pipeline:
    """Build a pipeline that enriches the trace stream from the message stream and publishes all four trace types as JSON.

    Records without a valid trace are quarantined. With ``keep_raw``, every decodable record is also written to
    the raw index. A read whose send hasn't arrived is published immediately without a latency, and again once the
    send arrives. The pipeline's result is the final output: one row per match, excluding those provisional versions.
    ``source_partition`` is passed to ``CommitMatcher``.
    """
    spark = records.sparkSession
    quarantine_table = get_quarantine_table(spark, folder, "intake")
    raw_table = raw_index(spark, folder)
    output_table = get_aggregated_table(spark, folder)
    matcher = LiveMatcher(spark, folder, rules)
    commit_matcher = CommitMatcher(
        spark, folder, rules.commit_expiry, source_partition=source_partition
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = decode_batch(batch_df)
        quarantine_table.append(select_rejected_records(parsed), batch_id)
        if keep_raw:
            raw_table.append(parsed.filter("decoded"), batch_id)
        traces = select_accepted_traces(parsed)
        matcher.admit_sends(traces, batch_id)
        matcher.admit_reports(traces.filter(~is_type(SEND)), batch_id)

    def publish_batch(match_batch: MatchBatch, batch_id: int) -> None:
        # Materialize because several steps read these traces. Acks are only needed to advance stream time for read expiry.
        traces = materialize(
            match_batch.traces
            if rules.commit_expiry
            else match_batch.traces.filter(is_type(CONSUME, COMMIT))
        )
        enriched = union_all(
            to_enriched_without_latency(match_batch.pairs),
            match_batch.reports,
            unmatched_reads(traces, match_batch.reports),
            commit_matcher.match(traces, batch_id),
        )
        output_table.append(to_topic_records(enriched), batch_id)
        if forward:
            forward(output_table.read_batches([batch_id]))

    stages = [
        Stage("intake", records, ingest_batch),
        *matcher.pairing_stages(messages),
        matcher.report_stage(
            "publish", max(rules.ack_limit, rules.consume_limit), publish_batch
        ),
    ]
    return Pipeline(folder, stages, lambda: get_final_traces(output_table.read()))


def get_aggregated_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the enrichment service's append-only output table under ``folder``."""
    return AppendTable(spark, f"{folder}/aggregated", AGGREGATED_SCHEMA)


def build_full_pipeline(
    records: DataFrame,
    messages: DataFrame,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    *,
    stored: DataFrame | None = None,
    forward: BatchForwarder | None = None,
    source_partition: Column | int = 0,
) -> Pipeline:
    """Build the end-to-end pipeline from the trace topic to both search indexes.

    The pipeline's result is the enriched index, which is seeded with the ``stored`` documents.
    """
    enrichment = build_enrichment_service(
        records,
        messages,
        folder,
        rules,
        keep_raw=True,
        forward=forward,
        source_partition=source_partition,
    )
    indexing = build_indexing_service(
        get_aggregated_table(records.sparkSession, folder).stream(), folder, stored
    )
    return Pipeline(folder, [*enrichment.stages, *indexing.stages], indexing.result)

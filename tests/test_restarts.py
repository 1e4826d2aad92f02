"""Streams that restart after each input batch or crash must produce the same results as an uninterrupted run."""

import re
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from hoptrail.jobs.catch_up import IncrementalIndexer, HistoryTable
from hoptrail.jobs.housekeeping import IndexArchive
from hoptrail.model import TIMESTAMPED_TRACE_SCHEMA
from hoptrail.operators.traces import filter_valid_traces
from hoptrail.plans.catalog import QUERIES
from hoptrail.sinks import tables as sink_tables
from hoptrail.sinks.indexes import raw_index
from hoptrail.sources.tables import read_table
from hoptrail.streaming.runtime import Pipeline
from tests.support import (
    StreamingFileSource,
    assert_rows_equal,
    get_expected_result,
    create_df,
    message,
    record,
    collect_sorted_rows,
    trace,
)

NUM_BATCHES = 3
# Maps each streaming query to the tables it reads as streams.
STREAM_SOURCES_BY_JOB = {
    "trace_enrichment_job": ["trace_log", "messages"],
    "traces_to_index_job": ["trace_log", "messages"],
    "trace_index_upsert": ["aggregated_log"],
    "raw_trace_index": ["trace_log"],
    "message_source": ["messages"],
    "stream_enrich_send": ["traces", "messages"],
    "stream_enrich_ack": ["traces", "messages"],
    "stream_enrich_consume": ["traces", "messages"],
    "stream_send_timeouts": ["traces", "messages"],
    "stream_enrich_with_retention": ["traces", "message_log"],
    "stream_commit_with_expiry": ["traces"],
    "stream_client_sessions": ["traces"],
    "stream_trace_dedup": ["trace_log"],
    "stream_over_consumption": ["trace_log"],
    "stream_consumer_positions": ["trace_log"],
    "stream_latency_windows": ["aggregated_log"],
}


class SimulatedCrash(Exception):
    pass


def crash_once_per_stage(monkeypatch, crash_batch_id: int) -> set[str]:
    """Make each stage fail once after writing batch ``crash_batch_id``, before Spark commits it to the checkpoint."""
    crashed_stages = set()
    original_start = Pipeline.start

    def start_with_crash(pipeline, stage, **trigger_options):
        def handle_batch(batch_df, batch_id):
            stage.handle(batch_df, batch_id)
            if batch_id == crash_batch_id and stage.name not in crashed_stages:
                crashed_stages.add(stage.name)
                raise SimulatedCrash("made up for the test")

        return original_start(
            pipeline, replace(stage, handle=handle_batch), **trigger_options
        )

    monkeypatch.setattr(Pipeline, "start", start_with_crash)
    return crashed_stages


def retry_until_success(run_job):
    for _ in range(6):
        try:
            return run_job()
        except Exception as error:
            if "made up for the test" not in str(error):
                raise
    raise AssertionError("The job kept failing")


def test_reads_restored_file_with_old_modification_time(spark, tmp_path):
    source = StreamingFileSource(tmp_path / "inbox")
    for seq, age_days in enumerate([0, 4000, 0]):
        source.deliver(
            "trace_log", [record(trace(seq, "ACK"))], age=timedelta(days=age_days)
        )
        result_df = QUERIES["raw_trace_index"](
            spark, source.folder, output=str(tmp_path / "job")
        )
    assert collect_sorted_rows(result_df, "seq") == [(0,), (1,), (2,)]


@pytest.mark.parametrize(
    ("query", "column"), [("message_source", "messages"), ("stream_enrich_send", "seq")]
)
def test_clock_rollback_does_not_duplicate_messages(spark, tmp_path, query, column):
    source = StreamingFileSource(tmp_path / "inbox")
    output_dir = tmp_path / "job"
    source.deliver("traces", [trace(1, "SEND", correlation_id="a")])
    for _ in range(2):
        for num_copies in (1, 2):
            source.deliver("messages", [message(0, 0, "a")] * num_copies)
        result_df = QUERIES[query](spark, source.folder, output=str(output_dir))
        # Simulate a clock rollback by setting the first batch's timestamp to the year 2100.
        for offset_log in output_dir.glob("checkpoints/*/offsets/0"):
            offset_log.write_text(
                re.sub(
                    r'(?<="batchTimestampMs":)\d+',
                    "4102444800000",
                    offset_log.read_text(),
                )
            )
            offset_log.with_name(".0.crc").unlink(missing_ok=True)
    assert collect_sorted_rows(result_df, column) == [(1,)]


def test_table_rejects_second_writer(spark, tmp_path):
    source = StreamingFileSource(tmp_path / "inbox")
    output_dir = str(tmp_path / "job")
    source.deliver("trace_log", [record(trace(1, "CONSUME"))])
    QUERIES["raw_trace_index"](spark, source.folder, output=output_dir)
    source.deliver("trace_log", [record(trace(2, "CONSUME"))])
    with pytest.raises(Exception, match="raw_index is written by stream-"):
        QUERIES["traces_to_index_job"](spark, source.folder, output=output_dir)
    assert collect_sorted_rows(
        QUERIES["raw_trace_index"](spark, source.folder, output=output_dir), "seq"
    ) == [(1,), (2,)]


def test_interrupted_archiving_does_not_lose_or_duplicate_rows(
    spark, awkward, tmp_path, monkeypatch
):
    def fail(*_):
        raise SimulatedCrash("made up for the test")

    job = IndexArchive(read_table(spark, awkward, "trace_index"), str(tmp_path))
    with monkeypatch.context() as patcher, pytest.raises(SimulatedCrash):
        patcher.setattr(sink_tables.SnapshotTable, "replace", fail)
        job.move_flows_before(datetime(2025, 2, 9))
    for _ in range(2):
        job.move_flows_before(datetime(2025, 2, 10))
        assert_rows_equal(
            job.documents(), get_expected_result(awkward, "index_archive_job")
        )


def test_restart_with_new_data_in_only_one_source(spark, tmp_path):
    source = StreamingFileSource(tmp_path / "inbox")

    def run_ack_enrichment(**rows_by_table):
        for table_name, rows in rows_by_table.items():
            source.deliver(table_name, rows)
        return collect_sorted_rows(
            QUERIES["stream_enrich_ack"](
                spark, source.folder, output=str(tmp_path / "job")
            ),
            "seq",
        )

    sends = [trace(1, "SEND", correlation_id="a"), trace(2, "SEND", correlation_id="b")]
    assert run_ack_enrichment(
        traces=[*sends, trace(3, "ACK")], messages=[message(0, 0, "a")]
    ) == [(3,)]
    assert run_ack_enrichment(traces=[trace(4, "ACK", offset=1)]) == [(3,)]
    assert run_ack_enrichment(messages=[message(1, 0, "b")]) == [(3,), (4,)]


def test_incremental_indexer_resumes_from_unpartitioned_history_with_dirty_data(
    spark, tmp_path
):
    # Synthetic data: traces with a null type, ID or offset, plus duplicate traces.
    incomplete_traces = [
        trace(0, None),
        trace(1, "ACK", trace_id=None),
        trace(2, "CONSUME", offset=None),
    ]
    first_batch_df = create_df(
        spark,
        "traces",
        [
            *incomplete_traces,
            *[trace(3, "SEND", correlation_id="a")] * 2,
            trace(4, "SEND"),
        ],
    )
    HistoryTable(spark, f"{tmp_path}/traces", TIMESTAMPED_TRACE_SCHEMA).add(
        filter_valid_traces(first_batch_df), 0
    )

    job = IncrementalIndexer(spark, str(tmp_path))
    job.run(0, first_batch_df, create_df(spark, "messages", []))
    job.run(
        1,
        create_df(spark, "traces", [trace(5, "ACK", 2)] * 2),
        create_df(spark, "messages", []),
    )
    job.run(
        2,
        create_df(spark, "traces", []),
        create_df(spark, "messages", [message(0, 1, "a"), message(1)]),
    )
    documents = collect_sorted_rows(
        job.documents(), "trace_id", "trace_type", "duration_ms"
    )
    assert documents == [
        ("t2", "CONSUME", None),
        ("t3", "SEND", None),
        ("t5", "ACK", 2000),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/progress/batch_*")) == [
        (0, 4, 4),
        (1, 2, 5),
        (2, 0, None),
    ]

"""Tests for streaming behavior over time: provisional results, updates, expiry and state eviction."""

import json
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from hoptrail.jobs.enrichment import get_aggregated_table, build_enrichment_service
from hoptrail.jobs.indexing import get_quarantine_table
from hoptrail.operators.traces import filter_valid_traces
from hoptrail.rules import Rules
from hoptrail.sources.tables import stream_table, stream_tables
from hoptrail.streaming.commits import CommitMatcher
from hoptrail.streaming.retention import (
    BoundedEnricher,
    Retention,
    build_bounded_enrichment_pipeline,
)
from hoptrail.streaming.sessions import build_client_sessions_pipeline
from hoptrail.streaming.windows import build_latency_windows_pipeline
from tests.support import (
    StreamingFileSource,
    timestamp_at,
    create_df,
    message,
    record,
    collect_sorted_rows,
    count_scanned_rows,
    count_parquet_rows,
    trace,
)

DAY = 86400


def naive_timestamp_at(seconds: float):
    return timestamp_at(seconds).replace(tzinfo=None)


def test_service_publishes_keyed_json_and_quarantines_invalid_records(spark, tmp_path):
    source = StreamingFileSource(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    forwarded_counts = []
    source.deliver(
        "messages", [message(7, 1, headers=[{"key": "x-flow", "value": b"a"}])]
    )
    traces = [
        trace(1, "SEND", correlation_id="a"),
        trace(2, "CONSUME", 2, offset=7, group_id="g", correlation_id="a"),
        trace(3, "COMMIT", 3, offset=7, group_id="g"),
        trace(4, "FLUSH"),
    ]
    # The last record is deliberately corrupted.
    source.deliver(
        "trace_log",
        [
            *map(record, traces),
            {"seq": 5, "record_ts": timestamp_at(0), "record_value": '{"id":'},
        ],
    )
    streams = stream_tables(spark, source.folder, "trace_log", "messages")
    rules = Rules(header="x-flow")
    build_enrichment_service(
        *streams, job_dir, rules, forward=lambda df: forwarded_counts.append(df.count())
    ).drain()

    message_key = {"topic": "orders", "partition": 0, "offset": 7}
    output = collect_sorted_rows(
        get_aggregated_table(spark, job_dir).read(), "seq", "record_key", "record_value"
    )
    assert [json.loads(key) for _, key, _ in output] == [
        message_key,
        message_key,
        {**message_key, "groupId": "g"},
    ]
    assert [json.loads(value).get("durationMs") for *_, value in output] == [
        None,
        2000,
        1000,
    ]
    assert forwarded_counts == [3]
    assert collect_sorted_rows(
        get_quarantine_table(spark, job_dir, "intake").read(), "seq", "reason"
    ) == [(4, "bad_type"), (5, "undecodable")]


def test_allowed_lateness_bounds_join_state_without_dropping_on_time_matches(
    spark, tmp_path, state_rows
):
    source = StreamingFileSource(tmp_path / "inbox")

    def run_pipeline(traces, messages):
        source.deliver("trace_log", [record(row) for row in traces])
        source.deliver("messages", messages)
        streams = stream_tables(spark, source.folder, "trace_log", "messages")
        return build_enrichment_service(
            *streams, str(tmp_path / "job"), Rules(lateness=timedelta(hours=1))
        ).drain()

    def make_flow(flow_id, seconds):
        send = trace(100 * flow_id, "SEND", seconds, correlation_id=f"flow-{flow_id}")
        ack = trace(100 * flow_id + 1, "ACK", seconds + 1, offset=flow_id)
        return [send, ack], [message(flow_id, seconds, f"flow-{flow_id}")]

    run_pipeline(*make_flow(1, 0))
    single_flow_state_counts = state_rows("messages", "pairs", "publish")
    traces, messages = make_flow(2, DAY)
    run_pipeline([*traces, trace(250, "CONSUME", DAY, offset=1)], messages)
    assert sum(state_rows("messages", "pairs", "publish")) > sum(
        single_flow_state_counts
    )
    result_df = run_pipeline(*make_flow(3, 10 * DAY))

    assert state_rows("messages", "pairs", "publish") == single_flow_state_counts
    durations = collect_sorted_rows(
        result_df.filter("duration_ms IS NOT NULL"), "seq", "duration_ms"
    )
    assert durations == [(101, 1000), (201, 1000), (250, 1000 * DAY), (301, 1000)]


@pytest.mark.parametrize(
    ("expiry", "duration_ms"), [(None, 1000), (timedelta(minutes=30), None)]
)
def test_service_matches_commits_without_rescanning_batch(
    spark, tmp_path, monkeypatch, expiry, duration_ms
):
    source = StreamingFileSource(tmp_path / "inbox")
    scanned_row_counts = []
    original_match = CommitMatcher.match

    def match_spy(matcher, traces, batch):
        scanned_row_counts.append(count_scanned_rows(traces))
        return original_match(matcher, traces, batch)

    monkeypatch.setattr(CommitMatcher, "match", match_spy)
    # The ACK matches nothing, but advances stream time past the expiry.
    traces = [
        trace(1, "CONSUME", offset=None),
        trace(2, "ACK", 3600),
        trace(3, "COMMIT", 1, offset=None),
    ]
    source.deliver("trace_log", [record(row) for row in traces])
    streams = stream_tables(spark, source.folder, "trace_log", "messages")
    published_df = build_enrichment_service(
        *streams, str(tmp_path / "job"), Rules(commit_expiry=expiry)
    ).drain()
    assert collect_sorted_rows(published_df, "seq", "duration_ms") == [
        (1, None),
        (3, duration_ms),
    ]
    assert scanned_row_counts == [0]


def test_expired_consume_traces_are_evicted(spark, tmp_path):
    matcher = CommitMatcher(
        spark, str(tmp_path), timedelta(minutes=30), compact_every=2
    )

    def match_batch(batch_id, *traces):
        return collect_sorted_rows(
            matcher.match(create_df(spark, "traces", list(traces)), batch_id),
            "seq",
            "partner_seq",
        )

    assert (
        match_batch(
            0, *[trace(offset, "CONSUME", offset=offset) for offset in (1, 2, 3)]
        )
        == []
    )
    commits = [
        trace(4, "COMMIT", 1800, offset=1),
        trace(5, "FLUSH", 1800.001),
        trace(6, "COMMIT", 10, offset=2),
    ]
    assert match_batch(1, *commits, trace(7, "CONSUME", 1800, offset=4)) == [
        (4, 1),
        (6, None),
    ]
    assert collect_sorted_rows(matcher.waiting.read(), "seq") == [(7,)]


def test_consume_expiry_uses_stream_time_per_source_partition(spark, tmp_path):
    matcher = CommitMatcher(
        spark, str(tmp_path), timedelta(minutes=30), source_partition=col("seq") % 2
    )
    first_batch = [
        trace(0, "CONSUME", offset=0),
        trace(1, "CONSUME", offset=1),
        trace(3, "FLUSH", DAY),
    ]
    matcher.match(create_df(spark, "traces", first_batch), 0)
    commits_df = matcher.match(
        create_df(
            spark,
            "traces",
            [trace(4, "COMMIT", offset=0), trace(5, "COMMIT", offset=1)],
        ),
        1,
    )
    assert collect_sorted_rows(commits_df, "seq", "partner_seq") == [(4, 0), (5, None)]


def test_retention_uses_stream_time_at_arrival_and_evicts_expired_state(
    spark, tmp_path
):
    enricher = BoundedEnricher(
        spark, str(tmp_path), Rules(), Retention(), compact_every=1
    )

    def process_batch(batch_id, traces, messages):
        enricher.take_in(
            create_df(spark, "traces", traces),
            create_df(spark, "message_log", messages),
            batch_id,
        )
        return collect_sorted_rows(enricher.results(), "seq", "send_seq", "message_seq")

    sends = [
        trace(seq, "SEND", correlation_id=correlation_id)
        for seq, correlation_id in ((10, "a"), (30, "b"))
    ]
    traces = [trace(5, "CONSUME", offset=0), trace(6, "CONSUME", offset=1), *sends]
    provisional_rows = process_batch(
        0, traces, [message(0, 0, "a", seq=1), message(1, 0, "b", seq=7)]
    )
    assert provisional_rows == [(5, 10, 1), (6, 30, 7), (10, 10, 1), (30, 30, 7)]

    # The message stream catches up: stream time was one day ahead at the first SEND and just over a day at the second.
    expected_final_rows = [(5, 10, 1), (6, None, None), (10, 10, 1)]
    assert (
        process_batch(1, [], [message(2, DAY, seq=10), message(3, DAY + 0.001, seq=30)])
        == expected_final_rows
    )
    assert collect_sorted_rows(enricher.waiting.read(), "trace_type", "seq") == [
        ("CONSUME", 5),
        ("CONSUME", 6),
        ("pair", 10),
    ]
    for batch_id in (2, 3):
        assert (
            process_batch(
                batch_id,
                [trace(40 + batch_id, "FLUSH", 3 * DAY)],
                [message(9, seq=40 + batch_id)],
            )
            == expected_final_rows
        )
    assert (
        count_parquet_rows(tmp_path / "waiting") == 0
        and count_parquet_rows(tmp_path / "pending") == 4
    )


def test_retention_reads_input_once_and_keeps_duplicates_and_null_offsets(
    spark, tmp_path
):
    source = StreamingFileSource(tmp_path / "inbox")

    def run_pipeline(traces, messages):
        source.deliver("traces", traces)
        source.deliver("message_log", messages)
        streams = stream_tables(spark, source.folder, "traces", "message_log")
        pipeline = build_bounded_enrichment_pipeline(*streams, str(tmp_path / "job"))
        query = pipeline.start(*pipeline.stages, availableNow=True)
        query.awaitTermination()
        input_count = sum(progress.numInputRows for progress in query.recentProgress)
        return (
            collect_sorted_rows(pipeline.result(), "seq", "send_seq", "message_seq"),
            input_count,
        )

    # Synthetic edge cases: duplicate rows, and rows missing an offset, trace ID or correlation ID.
    edge_cases = [
        *[trace(2, "CONSUME", offset=None)] * 2,
        trace(3, "CONSUME", trace_id=None),
        trace(4, "SEND"),
    ]
    first_result, first_input_count = run_pipeline(
        [trace(1, "CONSUME"), *edge_cases],
        [message(7, seq=4), message(0, 0, "a", seq=5)],
    )
    second_result, second_input_count = run_pipeline(
        [trace(6, "SEND", correlation_id="a")] * 2, []
    )
    assert first_result == [(1, None, None), (2, None, None), (2, None, None)]
    assert second_result == [
        (1, 6, 5),
        (1, 6, 5),
        (2, None, None),
        (2, None, None),
        (6, 6, 5),
        (6, 6, 5),
    ]
    assert (first_input_count, second_input_count) == (7, 2)


def test_consume_traces_never_expire_when_expiry_is_zero(spark, tmp_path):
    matcher = CommitMatcher(spark, str(tmp_path), timedelta(0))
    matcher.match(create_df(spark, "traces", [trace(1, "CONSUME")]), 0)
    commits_df = matcher.match(
        create_df(
            spark,
            "traces",
            [trace(2, "COMMIT", 400 * DAY), trace(3, "COMMIT", 400 * DAY)],
        ),
        1,
    )
    assert collect_sorted_rows(commits_df, "seq", "partner_seq") == [(2, 1), (3, None)]
    assert matcher.waiting.read().isEmpty()


def test_late_trace_merges_two_sessions(spark, tmp_path):
    source = StreamingFileSource(tmp_path / "inbox")

    def run_pipeline(*traces):
        source.deliver("traces", list(traces))
        pipeline = build_client_sessions_pipeline(
            filter_valid_traces(stream_table(spark, source.folder, "traces")),
            str(tmp_path / "job"),
        )
        return collect_sorted_rows(
            pipeline.drain(), "started_at", "ended_at", "sends", "acks"
        )

    separate_sessions = run_pipeline(trace(1, "SEND", 0), trace(2, "SEND", 3600))
    assert separate_sessions == [
        (naive_timestamp_at(0), naive_timestamp_at(0), 1, 0),
        (naive_timestamp_at(3600), naive_timestamp_at(3600), 1, 0),
    ]
    assert run_pipeline(trace(3, "ACK", 1800)) == [
        (naive_timestamp_at(0), naive_timestamp_at(3600), 2, 1)
    ]
    redelivery = trace(5, "ACK", 9000, trace_id="t1")
    assert run_pipeline(trace(4, "ACK", -1800), redelivery) == [
        (naive_timestamp_at(-1800), naive_timestamp_at(3600), 2, 2)
    ]


def test_update_retracts_previous_max_and_removes_empty_windows(spark, tmp_path):
    source = StreamingFileSource(tmp_path / "inbox")

    def run_pipeline(*versions):
        source.deliver("aggregated_log", [record(version) for version in versions])
        pipeline = build_latency_windows_pipeline(
            stream_table(spark, source.folder, "aggregated_log"), str(tmp_path / "job")
        )
        return collect_sorted_rows(
            pipeline.drain(), "window_start", "documents", "max_ms"
        )

    initial_metrics = run_pipeline(
        trace(1, "ACK", 0, duration_ms=5), trace(2, "ACK", 300, duration_ms=900)
    )
    assert initial_metrics == [
        (naive_timestamp_at(-600), 1, 5),
        (naive_timestamp_at(-300), 2, 900),
        (naive_timestamp_at(0), 2, 900),
        (naive_timestamp_at(300), 1, 900),
    ]
    updated_metrics = run_pipeline(trace(3, "ACK", 0, trace_id="t2", duration_ms=7))
    assert updated_metrics == [
        (naive_timestamp_at(start), 2, 7) for start in (-600, -300, 0)
    ]

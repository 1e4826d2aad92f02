"""Tests for trace enrichment, using inline rows and hand-computed expected results."""

from datetime import timedelta

import pytest

from hoptrail.jobs.backfill import backfill
from hoptrail.operators.enrich import enrich
from hoptrail.rules import DEFAULT_RULES, Rules
from hoptrail.sinks.tables import SnapshotTable
from tests.support import create_df, message, collect_sorted_rows, trace


@pytest.fixture
def enriched(spark):
    def run_enrichment(traces, messages, *columns, rules=DEFAULT_RULES):
        result_df = enrich(
            create_df(spark, "traces", traces),
            create_df(spark, "messages", messages),
            rules,
        )
        return collect_sorted_rows(result_df, "seq", *columns)

    return run_enrichment


def test_enriches_single_message_from_send_to_commit(enriched):
    traces = [
        trace(1, "SEND", 0.365287, correlation_id="a", topic="meant"),
        trace(2, "ACK", 0.966082, offset=3),
        trace(3, "CONSUME", 36.844039, offset=3, correlation_id="a", group_id="g"),
        trace(4, "COMMIT", 36.851339, offset=3, group_id="g"),
    ]
    messages = [message(2, 0.4), message(3, 0.5, "a")]
    assert enriched(
        traces, messages, "topic", "record_offset", "correlation_id", "duration_ms"
    ) == [
        (1, "orders", 3, "a", None),
        (2, "orders", 3, "a", 600),
        (3, "orders", 3, "a", 36478),
        (4, "orders", 3, "a", 7),
    ]


def test_join_windows_are_inclusive_and_symmetric(enriched):
    def make_boundary_traces(first_seq, trace_type, limit, **fields):
        times = (-limit - 0.001, -limit, limit, limit + 0.001)
        return [
            trace(first_seq + i, trace_type, seconds, **fields)
            for i, seconds in enumerate(times)
        ]

    sends = make_boundary_traces(10, "SEND", 300, correlation_id="b")
    traces = [
        trace(1, "SEND", correlation_id="a"),
        *sends,
        *make_boundary_traces(20, "ACK", 120),
        *make_boundary_traces(30, "CONSUME", 86400),
    ]
    result = enriched(traces, [message(0, 0, "a"), message(1, 0, "b")], "partner_seq")
    assert result == [
        (1, None),
        (11, None),
        (12, None),
        (21, 1),
        (22, 1),
        (30, None),
        (31, 1),
        (32, 1),
        (33, None),
    ]


def test_ack_join_window_uses_later_of_send_and_message_timestamps(enriched):
    traces = [
        trace(1, "SEND", 0, correlation_id="a"),
        trace(2, "ACK", 60),
        trace(3, "ACK", 400),
    ]
    assert enriched(traces, [message(0, 290, "a")], "duration_ms") == [
        (1, None),
        (3, 400_000),
    ]


def test_shared_correlation_id_joins_all_pairs_and_deduplicates_messages(enriched):
    traces = [
        trace(1, "SEND", correlation_id="a"),
        trace(2, "SEND", correlation_id="a"),
        trace(3, "SEND"),
    ]
    excluded_messages = [message(2, 2, "a", topic="_internal"), message(3)]
    messages = [
        message(0, 1, "a"),
        message(0, 1, "a"),
        message(1, 2, "a"),
        *excluded_messages,
    ]
    assert enriched(traces, messages, "record_offset") == [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    ]


def test_negative_latency_is_truncated_toward_zero(enriched):
    traces = [trace(1, "ACK", 0), trace(2, "SEND", 0.0015, correlation_id="a")]
    assert enriched(traces, [message(0, 0, "a")], "duration_ms") == [(1, -1), (2, None)]


def test_commit_matches_latest_consume_in_group_at_most_once(enriched):
    traces = [
        trace(1, "CONSUME", 9, correlation_id="first"),
        trace(2, "CONSUME", 1, correlation_id="second"),
        trace(3, "CONSUME", 2, correlation_id="other group", group_id="g"),
        trace(4, "COMMIT", 3),
        trace(5, "COMMIT", 4, correlation_id="own"),
        trace(6, "COMMIT", 5, offset=-1),
    ]
    result = enriched(traces, [], "correlation_id", "duration_ms")
    assert result[3:] == [(4, "second", 2000), (5, "own", None), (6, None, None)]


def test_rules_configure_topic_header_and_send_limit(enriched):
    rules = Rules(topic="_probe", header="flow", send_limit=timedelta(seconds=1))
    headers = [{"key": "flow", "value": b"a"}]
    messages = [
        message(0, 1, topic="_probe", headers=headers),
        message(1, 2, topic="_probe", headers=headers),
        message(2, headers=headers),
    ]
    assert enriched(
        [trace(1, "SEND", correlation_id="a")], messages, "record_offset", rules=rules
    ) == [(1, 0)]


def test_backfill_overwrites_output_and_quarantines_malformed_traces(spark, tmp_path):
    traces_df = create_df(
        spark,
        "traces",
        [trace(1, "CONSUME"), trace(2, "CONSUME", trace_date="yesterday")],
    )
    for _ in range(2):
        output_df = backfill(traces_df, create_df(spark, "messages", []), str(tmp_path))
    assert collect_sorted_rows(output_df, "seq") == [(1,)]
    quarantine = SnapshotTable(
        spark, f"{tmp_path}/quarantine", "seq bigint, reason string"
    )
    assert collect_sorted_rows(quarantine.read()) == [(2, "bad_date")]


def test_backfill_rejects_invalid_schema(spark, tmp_path):
    traces_df = (
        create_df(spark, "traces", [])
        .drop("group_id")
        .withColumnRenamed("topic", "t")
        .selectExpr("*", "1 AS topic")
    )
    with pytest.raises(
        ValueError,
        match="topic should be string but is int; group_id should be string but is missing",
    ):
        backfill(traces_df, create_df(spark, "messages", []), str(tmp_path))

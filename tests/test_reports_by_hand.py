"""Tests for the common reports, using small datasets and hand-computed expected results."""

from datetime import date

import pytest

from hoptrail.analytics import flows, latency, reconciliation, search
from tests.support import create_df, message, collect_sorted_rows, trace

HOUR, WEEK = 3600, 7 * 86400


@pytest.fixture(scope="module")
def index(spark):
    """Build an index of a message consumed by two groups at noon on a Saturday, plus slow consumes an hour and a week later."""
    documents = [
        trace(1, "SEND", 0, correlation_id="a", partition_no=0, record_offset=0),
        trace(2, "ACK", 1, correlation_id="a", duration_ms=1000),
        trace(
            4, "CONSUME", 3.0005, correlation_id="a", group_id="audit", duration_ms=3000
        ),
        trace(
            3,
            "CONSUME",
            3.0005,
            correlation_id="a",
            group_id="shop",
            duration_ms=70_000,
        ),
        trace(5, "COMMIT", 4, correlation_id="a", group_id="shop", duration_ms=999),
        trace(6, "CONSUME", 5, offset=1, group_id="shop"),
        trace(7, "CONSUME", HOUR, offset=2, group_id="shop", duration_ms=90_000),
        trace(8, "CONSUME", WEEK, offset=3, group_id="shop", duration_ms=140_000),
        trace(9, "ACK", 1.5, offset=1, duration_ms=600),
        trace(10, "ACK", 2, correlation_id="a", trace_date="yesterday", duration_ms=5),
    ]
    return create_df(spark, "trace_index", documents)


@pytest.fixture(scope="module")
def journey(spark):
    """Build a flow where billing consumes a shop's order twice and sends an invoice to a mailer whose clock lags."""
    traces = [
        trace(1, "SEND", 0, correlation_id="a", client_id="shop"),
        trace(2, "ACK", 2, client_id="shop"),
        trace(3, "CONSUME", 3, correlation_id="a", client_id="billing", group_id="b"),
        trace(4, "SEND", 4, correlation_id="a", client_id="billing", topic="invoices"),
        trace(5, "ACK", 6, client_id="billing", topic="invoices"),
        trace(
            6,
            "CONSUME",
            4.5,
            correlation_id="b",
            client_id="mailer",
            group_id="m",
            topic="invoices",
        ),
        trace(7, "CONSUME", 60, correlation_id="a", client_id="billing", group_id="b"),
    ]
    messages = [message(0, 1, "a"), message(0, 5, "a", topic="invoices")]
    return create_df(spark, "traces", traces), create_df(spark, "messages", messages)


def test_timeline(index):
    assert collect_sorted_rows(
        search.build_timelines(index),
        "step_no",
        "steps",
        "trace_id",
        "gap_ms",
        "elapsed_ms",
    ) == [
        (1, 5, "t1", None, 0),
        (2, 5, "t2", 1000, 1000),
        (3, 5, "t3", 2000, 3000),
        (4, 5, "t4", 0, 3000),
        (5, 5, "t5", 999, 4000),
    ]


def test_hourly_summary_and_traffic(index):
    summary_df = latency.hourly_summary(index).filter("group_id = 'shop'")
    assert collect_sorted_rows(summary_df, "p50_ms", "consumes", "timed") == [
        (70_000, 2, 1),
        (90_000, 1, 1),
        (140_000, 1, 1),
    ]
    hourly_counts = [
        row[2:] for row in collect_sorted_rows(latency.hourly_traffic(index))
    ]
    assert len(hourly_counts) == 48 and hourly_counts[11:15] == [
        (0, 0, 0, 0, 0),
        (1, 2, 3, 1, 1),
        (0, 0, 1, 0, 1),
        (0, 0, 0, 0, 1),
    ]


def test_histogram_rollup_and_slowest(index):
    consumes_df = index.filter("trace_type = 'CONSUME'")
    buckets = collect_sorted_rows(
        latency.histogram(consumes_df), "from_ms", "documents", "cumulative_share"
    )
    assert buckets == [(2048, 1, 0.25), (65_536, 2, 0.75), (131_072, 1, 1.0)]
    assert [row[4:] for row in collect_sorted_rows(latency.rollup(consumes_df))] == [
        (5, 4, 0.8, 3000, 75_750.0, 140_000)
    ] * 3
    assert collect_sorted_rows(
        latency.slowest(consumes_df, size=2), "rank_no", "trace_id"
    ) == [(1, "t8"), (2, "t7")]


def test_latency_breakdown_and_peak_inflight(index):
    breakdown = collect_sorted_rows(
        latency.compute_latency_breakdown(index).filter("record_offset = 0"),
        "group_id",
        "wait_ms",
        "total_ms",
    )
    assert breakdown == [("audit", 2000, None), ("shop", 69_000, 70_999)]
    assert collect_sorted_rows(
        latency.compute_peak_inflight(index), "acks", "avg_ms", "peak"
    ) == [(2, 800.0, 2)]


def test_incidents_and_weekly_latency(index):
    incidents = collect_sorted_rows(
        latency.incidents(index), "max_ms", "group_id", "hours"
    )
    assert incidents == [(90_000, "shop", 2), (140_000, "shop", 1)]
    weekly_latency = collect_sorted_rows(
        latency.compare_weekly_latency(index).filter("group_id = 'shop'"),
        "week_start",
        "p50_ms",
        "ratio",
    )
    assert weekly_latency == [
        (date(2025, 3, 3), 70_000, None),
        (date(2025, 3, 10), 140_000, 2.0),
    ]


def test_service_map_and_end_to_end_latency(journey):
    edges = collect_sorted_rows(
        flows.build_service_map(journey[0]),
        "producer_id",
        "topic",
        "group_id",
        "consumes",
        "records",
    )
    assert edges == [("billing", "invoices", "m", 1, 1), ("shop", "orders", "b", 2, 1)]
    latencies = collect_sorted_rows(
        flows.compute_end_to_end_latency(journey[0]),
        "origin_topic",
        "sends",
        "deliveries",
        "end_to_end_ms",
    )
    assert latencies == [("orders", 2, 1, 3000)]


def test_lineage(journey):
    lineage = collect_sorted_rows(
        flows.build_lineage(*journey), "topic", "parent_topic", "root_topic", "depth"
    )
    assert lineage == [
        ("invoices", "orders", "orders", 1),
        ("orders", None, "orders", 0),
    ]


def test_route_summary_for_flow_split_across_buckets(spark, tiny_pieces):
    messages = [
        message(offset, offset, "a", topic="aba"[offset // 100])
        for offset in range(300)
    ]
    assert collect_sorted_rows(
        flows.summarize_routes(create_df(spark, "messages", messages))
    ) == [("a > b > a", 1, 300, 299_000.0, 299_000)]


def test_ambiguous_ids_correlation_conflicts_and_clock_skew(journey):
    assert collect_sorted_rows(reconciliation.find_ambiguous_ids(*journey)) == [
        ("a", 4, 2, 2, 2, 2)
    ]
    assert collect_sorted_rows(
        reconciliation.find_correlation_conflicts(*journey), "trace_id", "conflict_kind"
    ) == [("t6", "different")]
    expected_skews = [
        ("billing", 3, 0, 1000, 2000),
        ("mailer", 1, 1, -500, -500),
        ("shop", 1, 0, 1000, 1000),
    ]
    assert (
        collect_sorted_rows(reconciliation.estimate_clock_skew(*journey))
        == expected_skews
    )


def test_find_dropped_traces_reports_each_reason(spark):
    traces = [
        trace(0, "SEND", 300, correlation_id="a"),
        trace(1, "ACK", 420),
        trace(2, "FLUSH"),
        trace(3, "SEND"),
        trace(4, "SEND", correlation_id="other"),
        trace(5, "SEND", 300.001, correlation_id="a"),
        trace(6, "ACK", offset=1),
        trace(7, "ACK", 179),
    ]
    dropped_df = reconciliation.find_dropped_traces(
        create_df(spark, "traces", traces),
        create_df(spark, "messages", [message(0, 0, "a")]),
    )
    expected_reasons = [
        "ill_formed",
        "no_correlation_id",
        "no_message",
        "message_too_far",
        "no_send",
        "send_too_far",
    ]
    assert collect_sorted_rows(dropped_df, "seq", "reason") == list(
        enumerate(expected_reasons, 2)
    )

"""Edge case tests for the reports, using inline rows and hand-computed expected results."""

from hoptrail.analytics import commits, consumers, delivery, index_care, topics, tuning
from tests.support import create_df, message, record, collect_sorted_rows, trace

DAY = 86400


def test_consume_a_day_before_its_message_matches_latest_send_within_join_window(spark):
    sends = [
        trace(seq, "SEND", seconds, correlation_id="a")
        for seq, seconds in enumerate([-10, -20, 100, 200], 1)
    ]
    consumes = [
        trace(seq, "CONSUME", seconds - DAY)
        for seq, seconds in enumerate([-1, 50, 150, 200], 11)
    ]
    traces_df = create_df(spark, "traces", sends + consumes)
    messages_df = create_df(spark, "messages", [message(0, 0, "a")])
    assert collect_sorted_rows(
        delivery.resolve_consume_latencies(traces_df, messages_df),
        "trace_id",
        "duration_ms",
    ) == [
        ("t11", None),
        ("t12", 1000 * (70 - DAY)),
        ("t13", 1000 * (50 - DAY)),
        ("t14", 1000 * -DAY),
    ]


def test_commit_coverage_finds_commit_many_blocks_after_consume(spark):
    consumes = [
        trace(1, "CONSUME", offset=5),
        trace(2, "CONSUME", offset=50),
        trace(3, "CONSUME", offset=500),
    ]
    idle_commits = [trace(seq, "COMMIT", seq, offset=5) for seq in range(10, 900)]
    traces_df = create_df(
        spark,
        "traces",
        [*consumes, *idle_commits, trace(900, "COMMIT", 900, offset=60)],
    )
    assert collect_sorted_rows(
        commits.compute_commit_coverage(traces_df), "trace_id", "commit_id"
    ) == [("t1", "t10"), ("t2", "t900"), ("t3", None)]


def test_skipped_messages_are_counted_across_offset_bitmap_boundaries(spark):
    consumes = [
        trace(seq, "CONSUME", offset=offset)
        for seq, offset in enumerate([0, 63, 65, 128, 300, 400])
    ]
    messages = [message(offset) for offset in [*range(200), 64, 350] if offset != 127]
    gaps_df = consumers.find_skipped_ranges(
        create_df(spark, "traces", consumes), create_df(spark, "messages", messages)
    )
    assert collect_sorted_rows(gaps_df, "from_offset", "stored_messages") == [
        (1, 62),
        (64, 1),
        (66, 61),
        (129, 71),
        (301, 1),
    ]


def test_audit_accepts_any_send_at_same_offset(spark):
    documents = [
        trace(1, "SEND", 0, correlation_id="first", partition_no=0, record_offset=0),
        trace(2, "SEND", 5, correlation_id="second", partition_no=0, record_offset=0),
        trace(3, "ACK", 6, correlation_id="first", duration_ms=6000),
        trace(4, "ACK", 6, correlation_id="first", duration_ms=1000),
        trace(5, "CONSUME", 6, duration_ms=3000),
        trace(6, "CONSUME", 6, offset=1, duration_ms=1000),
    ]
    assert collect_sorted_rows(
        index_care.audit_index(create_df(spark, "trace_index", documents)),
        "trace_id",
        "sends",
        "fault",
    ) == [
        ("t4", 2, "wrong_correlation_id"),
        ("t5", 2, "wrong_duration"),
        ("t6", 0, "no_send"),
    ]


def test_classify_upserts_uses_stored_document_as_baseline(spark):
    durations = [None, 5, 5, 6, None]
    versions = [
        trace(seq, "COMMIT", trace_id="c", duration_ms=duration)
        for seq, duration in enumerate(durations)
    ]
    records_df = create_df(
        spark,
        "aggregated_log",
        [record(row) for row in [*versions[1:], trace(9, "SEND")]],
    )
    changes = collect_sorted_rows(
        index_care.classify_upserts(
            records_df, create_df(spark, "trace_index", versions[:1])
        ),
        "seq",
        "change",
    )
    assert changes == [
        (1, "latency_gained"),
        (2, "repeated"),
        (3, "altered"),
        (4, "latency_lost"),
        (9, "added"),
    ]


def test_multi_partition_keys_are_detected_per_topic(spark):
    main_partition_messages = [message(offset, record_key=b"k") for offset in (0, 1, 1)]
    other_messages = [
        message(0, record_key=b"k", partition_no=1),
        message(0, record_key=b"k", topic="other"),
    ]
    summary_df = topics.summarize_multi_partition_keys(
        create_df(spark, "messages", main_partition_messages + other_messages)
    )
    result = collect_sorted_rows(
        summary_df, "topic", "keyed_messages", "stray_messages", "worst_key_hex"
    )
    assert result == [("orders", 3, 1, "6B"), ("other", 1, 0, None)]


def test_lateness_and_expiry_thresholds_are_inclusive(spark):
    traces_df = create_df(
        spark,
        "traces",
        [trace(1, "CONSUME", 0), trace(2, "SEND", 60), trace(3, "COMMIT", 0)],
    )
    lateness_df = tuning.evaluate_lateness_thresholds(traces_df, [59, 60]).filter(
        "trace_type = 'COMMIT'"
    )
    assert collect_sorted_rows(lateness_df, "lateness_s", "too_late") == [
        (59, 1),
        (60, 0),
    ]
    assert collect_sorted_rows(
        tuning.evaluate_expiries(traces_df, [59, 60]), "expiry_s", "expired"
    ) == [(59, 1), (60, 0)]

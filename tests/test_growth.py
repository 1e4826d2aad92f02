"""Streaming storage, state and scans must scale linearly with the input, not quadratically or with history size."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from hoptrail.functions.columns import align_to_schema
from hoptrail.jobs.catch_up import IncrementalIndexer, HistoryTable
from hoptrail.model import (
    MESSAGE_METADATA_SCHEMA,
    FLOW_KEYS,
    GROUP_OFFSET_KEYS,
    OFFSET_KEYS,
    TRACE_SCHEMA,
)
from hoptrail.operators import joins
from hoptrail.plans.catalog import QUERIES
from hoptrail.rules import DEFAULT_RULES
from hoptrail.sources.tables import stream_table
from hoptrail.streaming.commits import CommitMatcher
from hoptrail.streaming.runtime import Pipeline, Stage
from tests.support import (
    StreamingFileSource,
    timestamp_at,
    create_df,
    message,
    collect_sorted_rows,
    count_scanned_rows,
    count_parquet_rows,
    trace,
)

DAY = 86400
BURST_SIZE = 5_000


def make_hot_key_burst() -> tuple[list[dict], list[dict]]:
    """Build SEND traces and messages with one correlation ID, plus a CONSUME and an ACK trace per message."""
    sends = [trace(seq, "SEND", correlation_id="burst") for seq in range(BURST_SIZE)]
    consumes_and_acks = [
        trace(BURST_SIZE * (1 + i) + offset, trace_type, 3, offset=offset)
        for i, trace_type in enumerate(["CONSUME", "ACK"])
        for offset in range(BURST_SIZE)
    ]
    return sends + consumes_and_acks, [
        message(offset, 1, "burst") for offset in range(BURST_SIZE)
    ]


@pytest.mark.parametrize(
    "query",
    ["stream_enrich_consume", "stream_consume_early_results", "stream_send_timeouts"],
)
def test_streaming_scales_linearly_with_hot_key(spark, tmp_path, state_rows, query):
    source = StreamingFileSource(tmp_path / "inbox")
    for table_name, rows in zip(["traces", "messages"], make_hot_key_burst()):
        source.deliver(table_name, rows)
    result_df = QUERIES[query](spark, source.folder, output=str(tmp_path / "job"))

    if query == "stream_send_timeouts":
        assert result_df.isEmpty()
    else:
        assert (
            collect_sorted_rows(result_df, "send_seq", "duration_ms")
            == [(BURST_SIZE - 1, 3000)] * BURST_SIZE
        )
    assert count_parquet_rows(tmp_path / "job") < 7 * BURST_SIZE
    assert sum(state_rows("messages", "matches", "settle")) < 5 * BURST_SIZE


def test_incremental_indexer_scales_linearly_with_hot_key(spark, tmp_path):
    job, (traces, messages) = (
        IncrementalIndexer(spark, str(tmp_path)),
        make_hot_key_burst(),
    )
    job.run(0, create_df(spark, "traces", traces), create_df(spark, "messages", []))
    job.run(1, create_df(spark, "traces", []), create_df(spark, "messages", messages))
    counts_df = (
        job.documents()
        .groupBy("trace_type", "duration_ms")
        .agg(count("*"), F.min("record_offset"))
    )
    assert collect_sorted_rows(counts_df) == [
        ("ACK", 3000, BURST_SIZE, 0),
        ("CONSUME", 3000, BURST_SIZE, 0),
        ("SEND", None, BURST_SIZE, BURST_SIZE - 1),
    ]
    assert count_parquet_rows(tmp_path) < 10 * BURST_SIZE


def test_incremental_indexer_steps_scan_only_relevant_trace_types(
    spark, tmp_path, monkeypatch
):
    scanned_row_counts = []

    def spy_restrict_to(stored_df, probe_df, keys):
        scanned_row_counts.extend(
            count_scanned_rows(df)
            for df in (stored_df, probe_df)
            if "trace_type" in df.columns
        )
        return joins.restrict_to(stored_df, probe_df, keys)

    monkeypatch.setattr("hoptrail.jobs.catch_up.restrict_to", spy_restrict_to)
    job = IncrementalIndexer(spark, str(tmp_path))
    trace_types = ["SEND", "ACK", "CONSUME", "COMMIT"] * 10
    for run_id in range(2):
        traces = [
            trace(100 * run_id + i, trace_type, correlation_id="a")
            for i, trace_type in enumerate(trace_types)
        ]
        job.run(
            run_id,
            create_df(spark, "traces", traces).coalesce(1),
            create_df(spark, "messages", [message(run_id, 0, "a")]),
        )
    # In order: new SENDs, new ACKs and CONSUMEs, historical ACKs and CONSUMEs, historical SENDs.
    assert scanned_row_counts == [10, 20, 20, 10]


def test_history_partitioned_by_type_is_sorted_by_time(spark, tmp_path):
    traces = [
        trace(seq, ("SEND", "ACK")[seq % 2], seq * 37 % 100) for seq in range(100)
    ]
    HistoryTable(spark, str(tmp_path), TRACE_SCHEMA, "trace_type").add(
        create_df(spark, "traces", traces).coalesce(1), 0
    )
    times_per_file = [
        pq.ParquetFile(file).read()["at"].to_pylist()
        for file in tmp_path.rglob("part-*.parquet")
    ]
    assert [len(times) for times in times_per_file] == [50, 50] and all(
        times == sorted(times) for times in times_per_file
    )


def test_state_store_disk_preallocation_is_disabled(spark, tmp_path):
    source = StreamingFileSource(tmp_path / "inbox")
    fallocate_settings = []

    def capture_setting(batch_df, batch_id):
        fallocate_settings.append(
            batch_df.sparkSession.conf.get(
                "spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "true"
            )
        )

    source.deliver("traces", [trace(0, "SEND")])
    Pipeline(
        str(tmp_path / "job"),
        [Stage("note", stream_table(spark, source.folder, "traces"), capture_setting)],
        list,
    ).drain()
    assert fallocate_settings == ["false"]


def test_commit_lookup_scans_only_matching_range_of_pending_consumes(spark, tmp_path):
    scanned_row_counts = []
    for history_size in (100_000, 500_000):
        matcher = CommitMatcher(spark, f"{tmp_path}/{history_size}", compact_every=2)
        consumes_df = spark.range(history_size).withColumns(
            {name: lit(value) for name, value in trace(0, "CONSUME").items()}
        )
        consumes_df = align_to_schema(
            consumes_df.withColumns({"seq": col("id"), "record_offset": col("id")}),
            TRACE_SCHEMA,
        )
        for batch_id in range(2):
            matcher.match(consumes_df.filter(col("seq") % 2 == batch_id), batch_id)
        matched_df = matcher.waiting.lookup(
            create_df(spark, "traces", [trace(0, "COMMIT", offset=77)]),
            GROUP_OFFSET_KEYS,
            before=2,
        )
        assert collect_sorted_rows(matched_df, "seq") == [(77,)]
        scanned_row_counts.append(count_scanned_rows(matched_df))
    # 40,000 rows is two Parquet pages.
    assert max(scanned_row_counts) <= 40_000


def test_late_row_does_not_widen_history_scan(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path), MESSAGE_METADATA_SCHEMA)
    for run_id in range(5):
        df = spark.range(1000).select(
            lit(timestamp_at(run_id * DAY)).alias("record_ts"),
            lit("a").alias("correlation_id"),
        )
        history.add(align_to_schema(df, MESSAGE_METADATA_SCHEMA), run_id)
    probe_df = create_df(
        spark,
        "traces",
        [trace(day, "SEND", day * DAY, correlation_id="a") for day in (0, 4)],
    )
    matched_df = history.near(probe_df, FLOW_KEYS, timedelta(minutes=5), before=5)
    assert count_scanned_rows(matched_df) == matched_df.count() == 2000


@pytest.mark.parametrize("shared", [3, 10])
def test_history_returns_only_matching_rows_regardless_of_probe_size(
    spark, tmp_path, monkeypatch, shared
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 5)
    history = HistoryTable(spark, str(tmp_path), TRACE_SCHEMA)
    history.add(
        create_df(
            spark,
            "traces",
            [trace(offset, "CONSUME", offset=offset) for offset in range(100)],
        ),
        0,
    )
    probe_df = create_df(
        spark, "messages", [message(offset) for offset in range(100 - shared, 200)]
    )
    matched_df = history.near(probe_df, OFFSET_KEYS, timedelta(days=1), before=1)
    assert collect_sorted_rows(matched_df, "seq") == [
        (seq,) for seq in range(100 - shared, 100)
    ]

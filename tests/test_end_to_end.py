"""End-to-end pipeline tests for a small application, from JSON trace ingestion to index searches."""

import pytest

from hoptrail.analytics import commits, rereads, search
from hoptrail.plans.live import traces_to_index_job
from hoptrail.sinks.indexes import raw_index
from tests.support import message, record, collect_sorted_rows, trace, write_tables

# Offsets 0 and 1 come from an untraced producer. Offset 2 is traced with correlation ID "order".
MESSAGES = [message(0), message(1), message(2, 1, "order")]
MESSAGE_IDS = ["invented-0", "invented-1", "order"]


def make_read_and_commit_events(
    first_seq: int, seconds: float, group_id: str
) -> list[dict]:
    """Build traces for a group that consumes all three messages, then commits them and an empty partition a second later."""
    consumes = [
        trace(
            first_seq + offset,
            "CONSUME",
            seconds,
            offset=offset,
            correlation_id=correlation_id,
            group_id=group_id,
        )
        for offset, correlation_id in enumerate(MESSAGE_IDS)
    ]
    return [
        *consumes,
        trace(first_seq + 3, "COMMIT", seconds + 1, offset=2, group_id=group_id),
        trace(
            first_seq + 4,
            "COMMIT",
            seconds + 1,
            offset=-1,
            partition_no=1,
            group_id=group_id,
        ),
    ]


@pytest.fixture(scope="module")
def indexes(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("deployment")
    traces = [
        trace(1, "SEND", 0, correlation_id="order"),
        trace(2, "ACK", 2, offset=2),
        *make_read_and_commit_events(10, 10, "billing"),
        *make_read_and_commit_events(20, 20, "audit"),
        *make_read_and_commit_events(30, 30, "audit"),
    ]
    tables_dir = write_tables(
        base_dir / "tables",
        {"trace_log": list(map(record, traces)), "messages": MESSAGES},
    )
    enriched_df = traces_to_index_job(spark, tables_dir, output=str(base_dir / "job"))
    return {
        "enriched": enriched_df,
        "raw": raw_index(spark, str(base_dir / "job")).read(),
    }


def test_both_indexes_contain_all_traces(indexes):
    totals_df = search.count_documents(indexes).filter("kind = 'ALL'")
    assert collect_sorted_rows(totals_df, "index_name", "documents") == [
        ("enriched", 17),
        ("raw", 17),
    ]


def test_correlation_id_search_returns_traces_from_send_to_last_commit(indexes):
    hits_df = search.search(indexes["enriched"], [("correlation_id", "order")])
    assert [
        hit[1:]
        for hit in collect_sorted_rows(
            hits_df, "hit", "trace_type", "record_offset", "duration_ms"
        )
    ] == [
        ("SEND", 2, None),
        ("ACK", 2, 2000),
        *(
            event
            for latency_ms in (10_000, 20_000, 30_000)
            for event in [("CONSUME", 2, latency_ms), ("COMMIT", 2, 1000)]
        ),
    ]


def test_untraced_messages_and_empty_partitions_have_null_latency(indexes):
    null_latency_df = indexes["enriched"].filter(
        "duration_ms IS NULL AND trace_type <> 'SEND'"
    )
    assert set(collect_sorted_rows(null_latency_df, "trace_type", "record_offset")) == {
        ("CONSUME", 0),
        ("CONSUME", 1),
        ("COMMIT", -1),
    }


def test_consumer_group_rewind_is_reported_as_rereads(indexes):
    reread_rows = collect_sorted_rows(
        rereads.find_reread_records(indexes["raw"]),
        "group_id",
        "record_offset",
        "consumes",
    )
    assert reread_rows == [("audit", offset, 2) for offset in range(3)]
    commit_pairs = collect_sorted_rows(
        commits.pair_commits_by_rank(indexes["raw"]), "trace_id", "consume_id"
    )
    assert commit_pairs == [("t13", "t12"), ("t23", "t22"), ("t33", "t32")]

"""Tests for the side outputs that jobs write in addition to the rows they return."""

import pytest

from hoptrail.jobs.indexing import get_quarantine_table
from hoptrail.plans import intake, live
from tests.support import timestamp_at, record, collect_sorted_rows, trace, write_tables

# The third record is deliberately corrupted.
RECORDS = [
    record(trace(1, "ACK")),
    record(trace(2, "ACK", trace_id=None)),
    {"seq": 3, "record_ts": timestamp_at(0), "record_value": '{"id":'},
    record(trace(4, "FLUSH")),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    traces = [
        trace(seq, trace_type)
        for seq, trace_type in enumerate(
            ["SEND", "ACK", "CONSUME", "COMMIT", "send", None]
        )
    ]
    rows_by_table = {"trace_log": RECORDS, "aggregated_log": RECORDS, "traces": traces}
    return write_tables(tmp_path_factory.mktemp("tables"), rows_by_table)


def read_seqs_by_folder(spark, table_dir) -> dict[str, list[int]]:
    partition_dirs = table_dir.glob("snapshot_*/*=*")
    return {
        path.name: [
            seq for (seq,) in collect_sorted_rows(spark.read.parquet(str(path)), "seq")
        ]
        for path in partition_dirs
    }


def test_indexing_quarantines_records_without_id(spark, tables, tmp_path):
    assert collect_sorted_rows(
        live.trace_index_upsert(spark, tables, str(tmp_path)), "trace_id"
    ) == [("t1",), ("t4",)]
    quarantined = collect_sorted_rows(
        get_quarantine_table(spark, str(tmp_path), "index").read(),
        "seq",
        "reason",
        "record_value",
    )
    assert quarantined == [
        (2, "no_id", RECORDS[1]["record_value"]),
        (3, "undecodable", '{"id":'),
    ]


def test_archiving_quarantines_only_undecodable_records(spark, tables, tmp_path):
    assert collect_sorted_rows(
        live.raw_trace_index(spark, tables, str(tmp_path)), "seq"
    ) == [(1,), (2,), (4,)]
    assert collect_sorted_rows(
        get_quarantine_table(spark, str(tmp_path), "archive").read(), "seq", "reason"
    ) == [(3, "undecodable")]


def test_split_writes_one_partition_per_branch_and_one_for_unknown_types(
    spark, tables, tmp_path
):
    assert collect_sorted_rows(
        intake.split_by_type(spark, tables, str(tmp_path)), "seq"
    ) == [(0,), (1,), (2,)]
    expected_partitions = {
        "branch=send": [0],
        "branch=ack": [1],
        "branch=consume": [2],
        "branch=unknown": [4, 5],
    }
    assert read_seqs_by_folder(spark, tmp_path / "branches") == expected_partitions


def test_routing_writes_one_partition_per_index(spark, tables, tmp_path):
    intake.route_by_topic(
        spark,
        tables,
        raw_pattern="_(.*)ing",
        raw_replacement="Raw-$1es",
        output=str(tmp_path),
    )
    expected_partitions = {
        "index_name=raw-traces": [1, 2, 4],
        "index_name=trace": [1, 4],
    }
    assert read_seqs_by_folder(spark, tmp_path / "indexes") == expected_partitions

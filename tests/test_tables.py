"""Tests for output tables: idempotent writes, reads as of an earlier batch, and compaction."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import isnotnull, lit, raise_error

from hoptrail import session
from hoptrail.analytics.search import search
from hoptrail.functions.columns import align_to_schema
from hoptrail.operators.ranking import last_per_key
from hoptrail.sinks.indexes import search_index
from hoptrail.sinks.tables import AppendTable, KeyedTable, SnapshotTable
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    count_scanned_rows,
    count_parquet_rows,
)

SCHEMA = "key string, version int, value string"


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA)


def test_append_is_idempotent_per_batch(spark, rows, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    for batch_id in (0, 1, 1):
        table.append(rows(("a", batch_id, "x")), batch_id)
    assert collect_sorted_rows(table.read(), "version") == [(0,), (1,)]
    assert collect_sorted_rows(table.read(before=1), "version") == [(0,)]
    assert {path.name for path in tmp_path.iterdir()} == {
        "_writer-batch-job",
        "batch_0000000000",
        "batch_0000000001",
    }


def test_failed_write_preserves_previous_snapshot(spark, rows, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(("a", 1, "old")))
    with pytest.raises(Exception, match="made up for the test"):
        table.replace(
            rows(("a", 2, "new")).withColumn(
                "value", raise_error("made up for the test").cast("string")
            )
        )
    assert collect_sorted_rows(table.read(), "value") == [("old",)]
    table.replace(rows(("a", 2, "new")))
    table.replace(rows(("a", 3, "newest")))
    assert collect_sorted_rows(table.read(), "value") == [("newest",)]
    assert [Path(snapshot_dir).name for snapshot_dir in table.superseded()] == [
        "snapshot_0000000000"
    ]


def test_upsert_keeps_highest_version_across_compactions(spark, rows, tmp_path):
    has_value = isnotnull("value")
    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["key"],
        ["version"],
        present=has_value,
        compact_every=2,
    )
    table.seed(rows(("a", 99, "stored"), ("b", 99, "stored")).drop("version"))
    table.upsert(
        rows(
            ("a", 1, "first"),
            ("a", 5, "best"),
            (None, 1, "null key"),
            ("gone", 2, None),
        ),
        0,
    )
    table.upsert(rows(("a", 3, "late")), 1)
    table.upsert(rows(("gone", 1, "outdated"), (None, 1, "later batch")), 2)
    table.seed(rows(("c", 0, "too late to seed")))

    assert collect_sorted_rows(table.read(), "key", "value") == [
        (None, "later batch"),
        ("a", "best"),
        ("b", "stored"),
    ]
    assert collect_sorted_rows(table.read(before=0), "key", "value") == [
        ("a", "stored"),
        ("b", "stored"),
    ]
    assert collect_sorted_rows(
        table.lookup(rows((None, 0, ""), ("gone", 0, "")), ["key"], before=2), "value"
    ) == [("null key",)]
    assert len(table.superseded()) == 3


def test_compaction_leaves_one_row_per_key_on_disk(spark, rows, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], present=isnotnull("value")
    )
    table.upsert(rows(("a", 0, "old"), ("b", 0, "old")), 0)
    table.upsert(rows(("a", 0, "new"), ("b", 0, None)), 1)
    table.compact()
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/snapshot_0000000001"), "key", "value"
    ) == [("a", "new")]


def test_index_updates_and_searches_do_not_shuffle_or_rewrite_snapshot(spark, tmp_path):
    def make_documents(count, correlation_id_expr):
        select_exprs = [
            "lpad(id, 7, '0') AS trace_id",
            "'ACK' AS trace_type",
            "'2025-01-01T00:00:00Z' AS trace_date",
        ]
        return spark.range(count, numPartitions=1).selectExpr(
            *select_exprs, f"{correlation_id_expr} AS correlation_id"
        )

    index = search_index(spark, str(tmp_path))
    index.compact_every = 2
    index.seed(make_documents(400_000, "format_string('%07d', id div 2)"))
    for batch_id in range(4):
        update_df = make_documents(1, f"'moved-{batch_id}'").withColumn(
            "seq", lit(batch_id).cast("long")
        )
        index.upsert(align_to_schema(update_df, index.schema), batch_id)

    hits_df = search(index.read(), [("correlation_id", "0000000")])
    assert collect_sorted_rows(hits_df, "trace_id") == [("0000001",)]
    assert collect_sorted_rows(
        search(index.read(), [("correlation_id", "moved-3")]), "trace_id"
    ) == [("0000000",)]
    assert "EqualTo(correlation_id,0000000)" in get_physical_plan(
        hits_df
    ) and "SortMergeJoin" not in get_physical_plan(hits_df)
    assert count_scanned_rows(hits_df) < 50_000
    assert count_parquet_rows(tmp_path) < 400_010


def test_partial_compaction_does_not_restore_deleted_keys(spark, rows, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], present=isnotnull("value")
    )
    for batch_id, records in enumerate(
        [[("a", 0, "old"), ("b", 0, "old")], [("a", 0, None)], [("b", 0, "new")]]
    ):
        table.upsert(rows(*records), batch_id)
    table.compact(spare=1)
    assert collect_sorted_rows(table.read(), "key", "value") == [("b", "new")]
    assert collect_sorted_rows(table.read(before=2), "key", "value") == [("b", "old")]


def test_stale_updates_are_ignored_regardless_of_broadcast_threshold(
    spark, rows, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], ["version"])
    table.upsert(rows(("a", 5, "best"), ("b", 1, "old"), ("c", 1, "best")), 0)
    table.upsert(rows(("a", 4, "late"), ("b", 4, "best"), ("c", None, "late")), 1)
    assert collect_sorted_rows(table.read(), "value") == [("best",)] * 3
    monkeypatch.setattr("hoptrail.sinks.tables.MAX_BROADCAST_BYTES", 0)
    assert collect_sorted_rows(table.read(), "value") == [("best",)] * 3


def test_read_skips_deduplication_for_single_batch_over_seed(
    spark, rows, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], ["version"])
    table.seed(
        rows(*[("a", 0, "stored"), ("b", 0, "stored"), (None, 0, "stored")] * 2).drop(
            "version"
        )
    )
    table.upsert(
        rows(
            *[("a", 1, "old"), ("a", 2, "best"), (None, 1, "best"), ("c", 1, None)] * 2
        ),
        0,
    )
    expected = [
        (None, "best"),
        ("a", "best"),
        ("b", "stored"),
        ("b", "stored"),
        ("c", None),
    ]
    assert collect_sorted_rows(table.read(), "key", "value") == expected
    assert "Window" not in get_physical_plan(table.read())
    monkeypatch.setattr("hoptrail.sinks.tables.MAX_BROADCAST_BYTES", 0)
    assert collect_sorted_rows(table.read(), "key", "value") == expected


def test_large_changeset_deduplicates_only_overlapping_keys(
    spark, rows, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], ["version"])
    dedup_input_counts = []
    overlapping_batches = [
        [("a", 5, "best"), (None, 1, "old")],
        [("b", 1, "old")],
        [("a", 4, "late"), (None, 2, "best"), ("b", 2, "best")],
    ]
    for batch_id, records in enumerate(overlapping_batches):
        table.upsert(
            rows(*records, *[(f"{batch_id}-{i}", 0, "best") for i in range(100)]),
            batch_id,
        )

    def last_per_key_spy(df, *args):
        dedup_input_counts.append(df.count())
        return last_per_key(df, *args)

    monkeypatch.setattr("hoptrail.sinks.tables.last_per_key", last_per_key_spy)
    monkeypatch.setattr("hoptrail.sinks.tables.MAX_BROADCAST_BYTES", 0)
    assert (
        collect_sorted_rows(table.read(before=2), "value")
        == [("best",)] * 201 + [("old",)] * 2
    )
    assert collect_sorted_rows(table.read(), "value") == [("best",)] * 303
    assert dedup_input_counts == [6]
    monkeypatch.setattr("hoptrail.operators.joins.MAX_BROADCAST_HASHES", 2)
    assert collect_sorted_rows(table.read(), "value") == [("best",)] * 303


def test_table_instance_discards_only_its_own_writes(spark, rows, tmp_path):
    AppendTable(spark, str(tmp_path), SCHEMA).append(rows(("a", 0, "earlier run")), 0)
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 1):
        table.append(rows(("a", batch_id, "this run")), batch_id)
    table.discard_batches([0, 1])
    table.discard([str(tmp_path)])
    assert collect_sorted_rows(table.read(), "value") == [("earlier run",)]


def test_checkpoint_path_uses_configured_directory(spark):
    assert session.new_checkpoint_path(spark, "job").startswith(
        spark.conf.get(session.CHECKPOINT_DIR_CONF) + "/job-"
    )


def test_cluster_without_shared_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(cluster_session)

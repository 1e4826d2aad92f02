"""Tests for the physical plan properties that keep queries efficient on large tables."""

import re

import pytest

from hoptrail.analytics.dashboard import (
    PANELS,
    aggregate_hourly,
    build_dashboard_points,
)
from hoptrail.operators.enrich import enrich
from hoptrail.plans import consumption, dashboards, enrichment, index, intake
from hoptrail.sources.tables import read_table, read_tables
from tests.support import assert_rows_equal, get_physical_plan


def extract_read_schemas(plan: str) -> str:
    return " ".join(re.findall(r"ReadSchema: .*", plan))


def test_search_uses_predicate_pushdown_and_top_k(spark, sample_tables):
    plan = get_physical_plan(index.search_two_fields(spark, sample_tables))
    assert "EqualTo(trace_type,CONSUME)" in plan and "EqualTo(partition_no,1)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_correlation_pushes_down_filters_and_prunes_payload_columns(
    spark, sample_tables
):
    assert "EqualTo(trace_type,SEND)" in get_physical_plan(
        enrichment.enrich_send(spark, sample_tables)
    )
    plan = get_physical_plan(intake.message_correlation(spark, sample_tables))
    assert "headers" in extract_read_schemas(plan)
    assert "record_value" not in extract_read_schemas(
        plan
    ) and "record_key" not in extract_read_schemas(plan)


def test_filters_do_not_duplicate_json_parsing(spark, sample_tables):
    plan = get_physical_plan(intake.trace_decode(spark, sample_tables))
    # Every record is parsed once; non-canonical records also go through the strict parser.
    assert plan.count("from_json(") == 2
    assert plan.count("RLIKE") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query", [consumption.over_consumption, dashboards.slowest_traces]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_tables, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(query(spark, sample_tables))
    )


@pytest.mark.parametrize(
    "query",
    [enrichment.enrich_consume, enrichment.enrich_commit, index.search_request_batch],
)
def test_queries_use_equi_joins_and_no_python_udfs(spark, sample_tables, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        get_physical_plan(query(spark, sample_tables)),
    )


def test_enrichment_scans_traces_once_per_step_and_once_for_sampling(
    spark, sample_tables
):
    traces_df, messages_df = read_tables(spark, sample_tables, "traces", "messages")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    enrich(
        traces_df.mapInArrow(count_rows, traces_df.schema), messages_df
    ).write.format("noop").mode("append").save()
    assert rows_read.value == 4 * traces_df.count()


def test_shared_sample_detects_hot_keys_for_joins_and_windows(
    spark, sample_tables, tiny_pieces
):
    plan = get_physical_plan(
        enrich(*read_tables(spark, sample_tables, "traces", "messages"))
    )
    assert "_cuts" in plan and re.search(r"explode\(sequence\(0, .*xxhash64", plan)


def test_dashboard_computes_all_but_two_panels_from_one_aggregate(spark, awkward):
    documents_df = read_table(spark, awkward, "trace_index")
    assert (
        len(
            re.findall(
                "ReadSchema", get_physical_plan(build_dashboard_points(documents_df))
            )
        )
        == 2
    )
    for panel in PANELS.values():
        if not panel.needs_documents:
            assert_rows_equal(
                panel.report(aggregate_hourly(documents_df)),
                panel.report(documents_df).toArrow(),
            )

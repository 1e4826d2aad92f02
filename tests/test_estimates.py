"""Tests comparing approximate aggregates with exact results, and models with simple baselines on held-out days."""

import json
import math
import os
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from operator import itemgetter
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size

from hoptrail.analytics import models, profiles, sketches
from hoptrail.analytics.dashboard import PANELS
from hoptrail.model import OFFSET_KEYS
from hoptrail.operators.traces import filter_valid_traces
from hoptrail.plans import dashboards, live, predictions
from hoptrail.sources.tables import read_table
from tests.support import (
    StreamingFileSource,
    get_expected_result,
    collect_sorted_rows,
    trace,
)

CUTOFF = datetime(2025, 2, 14)

get_location_key = itemgetter(*OFFSET_KEYS)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "sf0.1", "awkward"])
def tables(request, awkward):
    return (
        awkward
        if request.param == "awkward"
        else os.path.join(request.getfixturevalue("samples"), request.param)
    )


@pytest.fixture(scope="module")
def documents(spark, tables):
    rows = (
        filter_valid_traces(read_table(spark, tables, "trace_index"))
        .toArrow()
        .to_pylist()
    )
    return [
        {
            **row,
            "trace_ts": row["trace_ts"].astimezone(timezone.utc).replace(tzinfo=None),
        }
        for row in rows
    ]


def group_by_key(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_approx_percentiles_are_within_rank_error(spark, tables, documents):
    groups = group_by_key(
        [d for d in documents if d["duration_ms"] is not None],
        itemgetter("trace_type", "topic"),
    )
    result = collect_sorted_rows(dashboards.latency_percentiles_approx(spark, tables))
    assert len(result) == len(groups)
    for trace_type, topic, count, min_ms, *estimates, max_ms in result:
        durations = sorted(d["duration_ms"] for d in groups[trace_type, topic])
        assert (count, min_ms, max_ms) == (len(durations), durations[0], durations[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert durations[min_rank - 1] <= estimate <= durations[max_rank - 1]


def test_approx_distinct_flows_are_within_tolerance(spark, tables, documents):
    docs_with_topic = [d for d in documents if d["topic"] is not None]
    daily_groups = group_by_key(
        docs_with_topic, lambda d: (d["topic"], d["trace_ts"].date())
    )
    rollup_groups = daily_groups | group_by_key(
        docs_with_topic, lambda d: (d["topic"], None)
    )
    result = collect_sorted_rows(dashboards.distinct_flows_approx(spark, tables))
    assert len(result) == len(rollup_groups)
    for topic, day, count, flows, clients in result:
        assert count == len(rollup_groups[topic, day])
        assert is_close(
            flows,
            len({d["correlation_id"] for d in rollup_groups[topic, day]} - {None}),
        )
        assert is_close(
            clients, len({d["client_id"] for d in rollup_groups[topic, day]} - {None})
        )


def test_approx_distinct_flows_when_cardinality_exceeds_sketch_size(spark):
    index_df = spark.range(600_000).selectExpr(
        "string(id) AS trace_id",
        "'SEND' AS trace_type",
        "'orders' AS topic",
        "string(id % 400000) AS correlation_id",
        "'' AS client_id",
        "IF(id < 300000, '2025-02-03T00:00:00Z', '2025-02-04T00:00:00Z') AS trace_date",
    )
    result = collect_sorted_rows(
        sketches.estimate_distinct_flows(index_df), "trace_day", "flows", "clients"
    )
    for (_, flows, clients), exact in zip(
        result, (400_000, 300_000, 300_000), strict=True
    ):
        assert is_close(flows, exact) and clients == 1


def test_approx_rolling_record_counts_are_within_tolerance(spark, tables, documents):
    consumes = [
        d
        for d in documents
        if d["trace_type"] == "CONSUME" and None not in get_location_key(d)
    ]
    daily_groups = group_by_key(
        consumes, lambda d: (d["group_id"], d["trace_ts"].date())
    )
    result = collect_sorted_rows(dashboards.rolling_records_read_approx(spark, tables))
    assert len(result) == len(daily_groups)
    for group_id, day, consume_count, record_count, ratio in result:
        location_keys = [
            get_location_key(d)
            for lag in range(7)
            for d in daily_groups.get((group_id, day - timedelta(days=lag)), [])
        ]
        assert (
            consume_count == len(location_keys)
            and record_count <= consume_count
            and ratio == consume_count / record_count
        )
        assert is_close(record_count, len(set(location_keys)))


def test_finds_hot_records_with_more_distinct_keys_than_counters(spark, tmp_path):
    random_choice = random.Random(3).choice
    source = StreamingFileSource(tmp_path / "inbox")
    exact_counts = Counter()
    for batch in range(3):
        # One record is hot in every batch, one only in the first, and some are near the threshold.
        hot_offsets = (
            [1] * 500
            + [2] * (400 if batch == 0 else 0)
            + [3] * 61
            + [4] * 45
            + [5] * 28
        )
        offsets = hot_offsets + [
            random_choice(range(10, 4000)) for _ in range(6000 - len(hot_offsets))
        ]
        exact_counts.update(offsets)
        sequenced_offsets = enumerate(offsets, start=6000 * batch)
        source.deliver(
            "traces",
            [trace(seq, "CONSUME", offset=offset) for seq, offset in sequenced_offsets],
        )
        result_df = live.hot_records_approx(
            spark, source.folder, output=str(tmp_path / "job")
        )

    estimated_counts = dict(
        collect_sorted_rows(
            result_df.filter("topic_consumes = 18000"), "record_offset", "consumes"
        )
    )
    assert {1, 2, 3} <= set(estimated_counts) <= {1, 2, 3, 4}
    assert all(
        0 <= exact_counts[offset] - count <= 0.0025 * 18_000
        for offset, count in estimated_counts.items()
    )
    summaries_df = spark.read.parquet(f"{tmp_path}/job/summaries/snapshot_*")
    assert summaries_df.agg(F.max(size("counters"))).first()[0] <= 400


def is_slow(document: dict) -> bool:
    return document["duration_ms"] > 5000


def test_risk_model_is_no_worse_than_group_rate_baseline(spark, tables, documents):
    consumes = [
        d
        for d in documents
        if d["trace_type"] == "CONSUME" and d["duration_ms"] is not None
    ]
    training = [d for d in consumes if d["trace_ts"] < CUTOFF]
    held_out = {d["trace_id"]: d for d in consumes if d["trace_ts"] >= CUTOFF}
    group_rates = {
        group_id: fmean(map(is_slow, rows))
        for group_id, rows in group_by_key(training, itemgetter("group_id")).items()
    }
    global_rate = fmean(map(is_slow, training))

    result = collect_sorted_rows(predictions.slow_consume_model(spark, tables))
    assert [row[:2] for row in result] == sorted(
        (trace_id, is_slow(d)) for trace_id, d in held_out.items()
    )
    assert all(0 <= probability <= 1 for *_, probability in result)
    baseline_brier = fmean(
        (group_rates.get(held_out[trace_id]["group_id"], global_rate) - label) ** 2
        for trace_id, label, _ in result
    )
    if len(training) >= 1000:
        assert (
            fmean((probability - label) ** 2 for _, label, probability in result)
            <= baseline_brier + 0.01
        )


def test_risk_model_ignores_held_out_durations_and_handles_empty_training_set(
    spark, sample_tables
):
    def train_and_score(df):
        model = models.train_risk_model(df, CUTOFF.date())
        return collect_sorted_rows(
            models.score_risk(df, model, CUTOFF.date()), "trace_id", "probability"
        )

    index_df = read_table(spark, sample_tables, "trace_index")
    perturbed_duration = expr(
        "IF(trace_date >= '2025-02-14', duration_ms * 1000, duration_ms)"
    )
    assert train_and_score(index_df) == train_and_score(
        index_df.withColumn("duration_ms", perturbed_duration)
    )
    untrained_scores_df = predictions.slow_consume_model(
        spark, sample_tables, date(2020, 1, 1)
    )
    assert set(collect_sorted_rows(untrained_scores_df, "probability")) == {(0.5,)}


def test_forecast_is_no_worse_than_hourly_mean_baseline(spark, tables, documents):
    sends = [
        (d["topic"], d["trace_ts"].replace(minute=0, second=0, microsecond=0))
        for d in documents
        if d["trace_type"] == "SEND"
    ]
    training = [
        (topic, hour) for topic, hour in sends if topic is not None and hour < CUTOFF
    ]
    num_days = len({hour.date() for _, hour in training})
    hour_of_day_counts = Counter((topic, hour.hour) for topic, hour in training)
    actual_counts = Counter(sends)

    result = collect_sorted_rows(predictions.traffic_forecast(spark, tables))
    topics = sorted({topic for topic, _ in training})
    hours = [CUTOFF + timedelta(hours=n) for n in range(72)]
    assert [row[:3] for row in result] == [
        (topic, hour, actual_counts[topic, hour]) for topic in topics for hour in hours
    ]
    assert all(0 <= forecast < math.inf for *_, forecast in result)
    baseline_rmse = math.sqrt(
        fmean(
            (hour_of_day_counts[topic, hour.hour] / num_days - count) ** 2
            for topic, hour, count, _ in result
        )
    )
    assert (
        math.sqrt(fmean((forecast - count) ** 2 for *_, count, forecast in result))
        <= 1.05 * baseline_rmse + 0.05
    )


def standardised(values: tuple[float, ...]) -> list[float]:
    mean, stddev = fmean(values), pstdev(values) or 1
    return [(value - mean) / stddev for value in values]


def test_profile_clustering_converges_with_low_inertia(spark, tables):
    result = collect_sorted_rows(predictions.consumer_profiles(spark, tables))
    features = zip(
        *[
            (math.log(consume_count), repeat_share, commit_ratio)
            for _, consume_count, repeat_share, commit_ratio, _ in result
        ]
    )
    points = list(zip(*map(standardised, features)))
    clusters = defaultdict(list)
    for point, (*_, profile) in zip(points, result):
        clusters[profile].append(point)
    centroids = {
        profile: [fmean(axis) for axis in zip(*members)]
        for profile, members in clusters.items()
    }

    assert sorted(clusters) == [0, 1, 2, 3]
    assigned_distances = [
        (point, math.dist(point, centroids[profile]))
        for profile, members in clusters.items()
        for point in members
    ]
    for point, distance in assigned_distances:
        assert (
            distance
            <= min(math.dist(point, centroid) for centroid in centroids.values()) + 1e-6
        )
    assert sum(distance**2 for _, distance in assigned_distances) <= 0.6 * sum(
        math.hypot(*point) ** 2 for point in points
    )


def test_profiles_are_independent_of_partitioning_and_handle_small_inputs(spark):
    schema = (
        "client_id string, consumes bigint, repeat_share double, commit_ratio double"
    )
    rng = random.Random(5)
    rows = [
        (str(i), rng.randint(1, 999), rng.random(), rng.random()) for i in range(200)
    ]
    clients_df = spark.createDataFrame(rows, schema)
    repartitioned_df, coalesced_df = (
        profiles.assign_profiles(df)
        for df in (clients_df.repartition(7), clients_df.coalesce(1))
    )
    assert collect_sorted_rows(repartitioned_df) == collect_sorted_rows(coalesced_df)
    small_df = spark.createDataFrame(
        [("a", 5, 0.0, 1.0), ("b", 5, 0.0, 1.0), ("c", 9, 0.0, 1.0)], schema
    )
    assert collect_sorted_rows(
        profiles.assign_profiles(small_df), "client_id", "profile"
    ) == [("a", 0), ("b", 0), ("c", 1)]


def test_dashboard_contains_all_panels_and_matches_reference_histogram(spark, awkward):
    rows = collect_sorted_rows(
        dashboards.dashboard_refresh(spark, awkward),
        "panel",
        "metric",
        "labels",
        "value",
    )
    rows_by_panel_metric = group_by_key(rows, lambda row: row[:2])
    assert {panel for panel, _ in rows_by_panel_metric} == set(PANELS)
    histogram = rows_by_panel_metric["latency_histogram", "documents"]
    actual_counts = {
        tuple(json.loads(labels).values()): value for *_, labels, value in histogram
    }
    assert actual_counts == {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            get_expected_result(awkward, "latency_histogram")
        )
    }

"""Tests comparing the skew-resistant operators with plain Python reference implementations."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from hoptrail.operators import joins
from hoptrail.operators.first_at_least import find_first_at_least
from hoptrail.operators.graphs import connected_components, find_roots, shortest_hops
from hoptrail.operators.hot_keys import find_hot_keys, get_max_sample_size
from hoptrail.operators.joins import (
    lookup_join,
    many_to_many_join,
    prefilter_by_keys,
    salted_join,
)
from hoptrail.operators.ordered import (
    aggregate_as_of,
    agg_preceding,
    aggregate_in_range,
    onward,
    agg_overall,
    with_running_aggregates,
    agg_cumulative,
    with_previous_row,
)
from hoptrail.rules import DEFAULT_RULES
from hoptrail.session import overridden
from tests.support import (
    assert_rows_equal,
    message,
    get_physical_plan,
    collect_sorted_rows,
    trace,
)

pytestmark = pytest.mark.usefixtures("tiny_pieces")

SCHEMA = "id int, key string, at bigint, value int"


def generate_skewed_rows(seed: int, num_rows: int = 400) -> list[tuple]:
    """Generate rows where about a third share a hot key, a sixth have a null key, and many tie on ``at``."""
    choice = random.Random(seed).choice
    keys = ["hot"] * 20 + [None] * 10 + [f"k{i}" for i in range(30)]
    values = [None, *range(-5, 20)]
    return [
        (row_id, choice(keys), choice([0, choice(range(-40, 40))]), choice(values))
        for row_id in range(num_rows)
    ]


def aggregate_values(agg_func, rows):
    values = [value for *_, value in rows if value is not None]
    return agg_func(values) if values else None


def get_preceding_and_following_rows(
    row: tuple, rows: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    """Return the rows with the same key that precede and follow ``row``, ordered by ``at`` and ``id``."""
    group = sorted(
        (other for other in rows if other[1] == row[1]),
        key=lambda other: (other[2], other[0]),
    )
    return group[: group.index(row)], group[group.index(row) + 1 :]


def test_running_aggregates(spark):
    rows = generate_skewed_rows(1)
    aggregates = {
        "a": agg_cumulative(F.sum, "value"),
        "b": agg_preceding(F.max, "value"),
        "c": onward(F.min, "value"),
        "d": agg_overall(F.sum, "value"),
    }
    result_df = with_running_aggregates(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["at", "id"], **aggregates
    )

    expected = []
    for row in rows:
        preceding, following = get_preceding_and_following_rows(row, rows)
        total = aggregate_values(sum, [*preceding, row, *following])
        expected.append(
            (
                row[0],
                aggregate_values(sum, [*preceding, row]),
                aggregate_values(max, preceding),
                aggregate_values(min, [row, *following]),
                total,
            )
        )
    assert collect_sorted_rows(result_df, "id", *aggregates) == expected


def test_previous_row_across_bucket_boundaries(spark):
    rows = generate_skewed_rows(1)
    result_df = with_previous_row(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["at", "id"], "id"
    )
    preceding_per_row = [get_preceding_and_following_rows(row, rows)[0] for row in rows]
    expected = [
        (row_id, preceding[-1][0] if preceding else None)
        for row_id, preceding in enumerate(preceding_per_row)
    ]
    assert (
        collect_sorted_rows(result_df.selectExpr("id", "previous.id AS previous_id"))
        == expected
    )


def test_aggregate_as_of(spark):
    probes = generate_skewed_rows(2)
    points = generate_skewed_rows(3)
    input_dfs = spark.createDataFrame(probes, SCHEMA), spark.createDataFrame(
        points, SCHEMA
    )
    result_df = aggregate_as_of(
        *input_dfs,
        ["key"],
        "at",
        below=agg_cumulative(F.sum, "value"),
        above=onward(F.max, "value"),
    )

    expected = []
    for row_id, key, at, _ in probes:
        key_points = [point for point in points if point[1] == key]
        expected.append(
            (
                row_id,
                aggregate_values(sum, [p for p in key_points if p[2] <= at]),
                aggregate_values(max, [p for p in key_points if p[2] > at]),
            )
        )
    assert collect_sorted_rows(result_df, "id", "below", "above") == expected


@pytest.mark.parametrize(("back", "ahead"), [(0, 0), (7, 0), (3, 11)])
def test_aggregate_in_range(spark, back, ahead):
    probes = generate_skewed_rows(4)
    points = generate_skewed_rows(5)
    input_dfs = spark.createDataFrame(probes, SCHEMA), spark.createDataFrame(
        points, SCHEMA
    )
    result_df = aggregate_in_range(
        *input_dfs,
        ["key"],
        "at",
        back,
        ahead,
        total=(F.sum, "value"),
        least=(F.min, "value"),
    )
    points_in_range = [
        [p for p in points if p[1] == key and at - back <= p[2] <= at + ahead]
        for _, key, at, _ in probes
    ]
    expected = [
        (row_id, aggregate_values(sum, rows), aggregate_values(min, rows))
        for row_id, rows in enumerate(points_in_range)
    ]
    assert collect_sorted_rows(result_df, "id", "total", "least") == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_equal", [False, True])
def test_salted_join_matches_plain_join(spark, how, nulls_equal):
    left_df = spark.createDataFrame(generate_skewed_rows(6), SCHEMA)
    right_df = spark.createDataFrame(generate_skewed_rows(7, 30), SCHEMA).selectExpr(
        "key", "at AS other_at"
    )
    condition = col("at") < col("other_at")
    result_df = salted_join(
        left_df,
        right_df,
        ["key"],
        how,
        by=["id"],
        condition=condition,
        nulls_equal=nulls_equal,
    )
    join_condition = (
        expr("key <=> other_key" if nulls_equal else "key = other_key") & condition
    )
    assert_rows_equal(
        result_df,
        left_df.join(
            right_df.withColumnRenamed("key", "other_key"), join_condition, how
        )
        .drop("other_key")
        .toArrow(),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_with_both_sides_skewed_matches_plain_join(spark, how):
    left_df = spark.createDataFrame(generate_skewed_rows(6), SCHEMA)
    right_df = spark.createDataFrame(generate_skewed_rows(7), SCHEMA).selectExpr(
        "key", "id AS other_id", "at AS other_at"
    )
    condition = col("at") + 30 < col("other_at")
    result_df = many_to_many_join(
        left_df,
        right_df,
        ["key"],
        how,
        left_id=["id"],
        right_by=["other_id"],
        condition=condition,
    )
    expected_df = left_df.join(
        right_df.withColumnRenamed("key", "other_key"),
        expr("key = other_key") & condition,
        how,
    )
    assert_rows_equal(result_df, expected_df.drop("other_key").toArrow())


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="id is of different types: bigint and int"):
        salted_join(
            spark.range(1),
            spark.range(1).selectExpr("int(id) AS id"),
            ["id"],
            "inner",
            by=["id"],
        )


def largest_share(rows) -> float:
    partition_sizes = [
        size
        for (size,) in rows.groupBy(spark_partition_id())
        .count()
        .select("count")
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_hot_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id) AS key", "0 AS at"
    )
    duplicates_df = skewed_df.drop("id")
    keys_df = skewed_df.select("key").distinct()
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, shuffle_conf):
        result_dfs = [
            with_running_aggregates(
                skewed_df, ["key"], ["at", "id"], total=agg_cumulative(F.sum, "id")
            ).filter("total >= 0"),
            with_previous_row(skewed_df, ["key"], ["at", "id"], "id").filter(
                "previous.id IS DISTINCT FROM -1"
            ),
            aggregate_as_of(
                duplicates_df,
                duplicates_df,
                ["key"],
                "at",
                total=agg_cumulative(F.sum, "at"),
            ).filter("total >= 0"),
            salted_join(
                skewed_df, skewed_df.groupBy("key").count(), ["key"], "inner", by=["id"]
            ),
            many_to_many_join(
                keys_df, skewed_df, ["key"], "left", left_id=["key"], right_by=["id"]
            ),
        ]
        assert max(map(largest_share, result_dfs)) < 0.1


def test_hot_key_broadcast_size_is_bounded(spark):
    hot_keys_df = find_hot_keys(
        spark.range(200_000).selectExpr("id", "id % 3 AS key"), ["key"], col("id")
    )
    assert hot_keys_df.agg(F.sum(F.size("_cuts"))).first()[0] == get_max_sample_size(
        spark
    )
    assert find_hot_keys(spark.range(200_000), ["id"], col("id")).isEmpty()


def test_prefilter_is_skipped_above_broadcast_limit(spark, monkeypatch):
    df, keys_df = spark.range(100), spark.range(10)
    assert prefilter_by_keys(df, keys_df, ["id"]).count() == 10
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 9)
    assert prefilter_by_keys(df, keys_df, ["id"]).count() == 100


def test_lookup_table_is_broadcast_only_within_size_limit(spark, monkeypatch):
    df = spark.createDataFrame(generate_skewed_rows(6), SCHEMA)
    lookup_df = df.groupBy("key").agg(F.max("at").alias("last_at"))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_join_df = lookup_join(
            df, lookup_df, ["key"], "left", by=["id"], nulls_equal=True
        )
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
        shuffle_join_df = lookup_join(
            df, lookup_df, ["key"], "left", by=["id"], nulls_equal=True
        )
        assert "SortMergeJoin" not in get_physical_plan(broadcast_join_df)
        assert "SortMergeJoin" in get_physical_plan(shuffle_join_df)
        assert_rows_equal(shuffle_join_df, broadcast_join_df.toArrow())


def test_find_first_at_least_across_multiple_block_levels(spark):
    choice = random.Random(8).choice
    entries = [
        (key, index, choice([*range(20), choice(range(100))]), index)
        for key in ("a", None)
        for index in range(200)
    ]
    searches = [
        (
            search_id,
            choice(["a", None, "unknown"]),
            choice(range(220)),
            choice(range(110)),
        )
        for search_id in range(300)
    ]
    result_df = find_first_at_least(
        spark.createDataFrame(searches, "id int, key string, start bigint, need int"),
        spark.createDataFrame(entries, "key string, index bigint, value int, item int"),
        ["key"],
        by=["id"],
        block_size=4,
    )
    assert collect_sorted_rows(result_df.select("id", "found.item")) == [
        (
            search_id,
            next(
                (
                    i
                    for k, i, value, _ in entries
                    if k == key and i >= start and value >= threshold
                ),
                None,
            ),
        )
        for search_id, key, start, threshold in searches
    ]


def test_find_roots_on_long_chain_and_wide_star(spark):
    chain, star = range(1, 70), range(101, 200)
    edges = [*((node, node - 1) for node in chain), *((node, 100) for node in star)]
    result_df = find_roots(spark.createDataFrame(edges, "node int, parent int"))
    expected = [
        *((node, 0, node) for node in chain),
        *((node, 100, 1) for node in star),
    ]
    assert collect_sorted_rows(result_df, "node", "root", "depth") == expected


def test_connected_components_on_shuffled_chain_and_star_centered_on_max_node(spark):
    nodes = random.Random(9).sample(range(80), 80)
    edges = [
        *zip(nodes, nodes[1:]),
        *((node, 199) for node in range(100, 199)),
        (300, 300),
    ]
    result_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert collect_sorted_rows(result_df) == [
        *((node, 0) for node in range(1, 80)),
        *((node, 100) for node in range(101, 200)),
    ]


def test_shortest_hops_on_directed_cycle(spark):
    cycle_df = spark.createDataFrame(
        [(node, (node + 1) % 11) for node in range(11)], "source int, target int"
    )
    assert collect_sorted_rows(shortest_hops(cycle_df)) == [
        (a, b, (b - a - 1) % 11 + 1) for a in range(11) for b in range(11)
    ]

"""Tests for source mixing: per-source targets, the quota-splitting tree, and the output shards."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from hoptrail.llm import queries
from hoptrail.llm.hypergeometric import sample_hypergeometric, split_quotas
from hoptrail.llm.mixing import (
    MixConfig,
    mix,
    weights_by_source,
    round_robin_weights,
    compute_source_targets,
)
from tests.llm.support import (
    assert_native_plan,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import collect_sorted_rows


def sized(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, source string, size long"
    ).coalesce(2)


def test_samples_follow_hypergeometric_distribution(spark):
    population, successes, draws = (lit(value).cast("long") for value in (30, 12, 10))
    counts = dict(
        collect_sorted_rows(
            spark.range(20_000)
            .groupBy(sample_hypergeometric(population, successes, draws, col("id")))
            .count()
        )
    )
    for k in range(11):
        probability = math.comb(12, k) * math.comb(18, 10 - k) / math.comb(30, 10)
        assert counts.get(k, 0) / 20_000 == pytest.approx(probability, abs=0.01)


def test_hypergeometric_sampling_handles_large_population(spark):
    population, successes, draws = (
        lit(billions * 10**9).cast("long") for billions in (12, 3, 4)
    )
    (count,) = (
        spark.range(1)
        .select(sample_hypergeometric(population, successes, draws, col("id")))
        .first()
    )
    assert count == pytest.approx(1e9, rel=2e-4)


@pytest.mark.parametrize("shards", [1, 7, 300])
def test_quotas_split_exactly_into_disjoint_ranges_across_balanced_shards(
    spark, shards
):
    quotas = {0: 1000, 1: 333, 2: 0, 3: 1}
    shard_quotas_df = split_quotas(
        spark.createDataFrame(quotas.items(), "source_no int, quota long"),
        shards,
        seed=5,
    )
    draws, shard_totals = defaultdict(list), Counter()
    for shard, source_no, start, count in collect_sorted_rows(shard_quotas_df):
        draws[source_no] += range(start, start + count)
        shard_totals[shard] += count
    assert all(
        sorted(draws[source_no]) == list(range(quota))
        for source_no, quota in quotas.items()
    )
    assert (
        sorted(shard_totals) == list(range(shards))
        and max(shard_totals.values()) - min(shard_totals.values()) <= 1
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs_df = sized(
        spark,
        [
            (0, "B", 800),
            (1, "a", 10),
            (2, "é", 140),
            (3, None, 200),
            (4, "😀", 0),
            (5, "B", None),
        ],
    )
    targets_df = compute_source_targets(docs_df, round_robin_weights([1, 2, 3]))
    expected = [
        ("B", 800, 700 / 3),
        ("a", 10, 30),
        ("é", 140, 420),
        ("😀", 0, 0),
        (None, 200, 1400 / 3),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            targets_df, "source_no", "source", "source_size", "target"
        )
    ] == [(source, size, pytest.approx(target)) for source, size, target in expected]


@pytest.mark.parametrize("whole_documents", [True, False])
def test_mix_meets_its_targets_in_every_shard(spark, whole_documents):
    rows = [
        (n, "big" if n % 5 else "small" if n % 10 else "unwanted", 1 + n % 19)
        for n in range(3000)
    ]
    config = MixConfig(
        share=0.5, block_size=30, shard_size=3000, whole_documents=whole_documents
    )
    targets_df = compute_source_targets(
        sized(spark, rows), weights_by_source({"big": 1, "small": 1}), config
    )
    mixed_rows = collect_sorted_rows(mix(sized(spark, rows), targets_df, config))

    sampled_sizes = Counter()
    positions = defaultdict(list)
    repeats = defaultdict(list)
    for doc_id, source, _, shard, position, repeat, sampled_size in mixed_rows:
        sampled_sizes.update(
            {source: sampled_size, shard: sampled_size, (source, shard): sampled_size}
        )
        positions[shard].append(position)
        repeats[source, doc_id].append(repeat)
    for source, target in collect_sorted_rows(targets_df, "source", "target"):
        assert abs(sampled_sizes[source] - target) <= (10 if whole_documents else 0.5)
    assert sum(row[-1] < row[2] for row in mixed_rows) <= (0 if whole_documents else 2)
    assert {
        (source, *sorted(doc_repeats)) for (source, _), doc_repeats in repeats.items()
    } == {
        ("big", 0),
        ("small", 0, 1),
        ("small", 0, 1, 2),
    }
    assert sorted(positions) == [0, 1, 2, 3, 4]
    for shard, shard_positions in positions.items():
        assert (
            sorted(shard_positions) == list(range(len(shard_positions)))
            and 0.3 < sampled_sizes["big", shard] / sampled_sizes[shard] < 0.7
        )
    assert (
        collect_sorted_rows(
            mix(sized(spark, rows[::-1]).repartition(5), targets_df, config)
        )
        == mixed_rows
    )


@pytest.mark.parametrize("crowd_id", [None, 7])
def test_hot_doc_id_is_distributed_across_all_shards(spark, tiny_pieces, crowd_id):
    rows = [
        (n, "web", 10, n) if n % 3 else (crowd_id, "web", 10, -1 - n % 2)
        for n in range(3000)
    ]
    config = MixConfig(share=0.8, block_size=50, shard_size=4000)

    def run_mix(rows, partitions):
        docs_df = spark.createDataFrame(
            rows, "doc_id long, source string, size long, note long"
        ).repartition(partitions)
        return collect_sorted_rows(
            mix(
                docs_df,
                compute_source_targets(docs_df, round_robin_weights([1]), config),
                config,
            ),
            "shard",
            "note",
        )

    mixed_rows = run_mix(rows, 2)
    shard_totals = Counter(shard for shard, _ in mixed_rows)
    hot_key_counts = Counter(shard for shard, note in mixed_rows if note < 0)
    assert len(mixed_rows) == 2400 and len(shard_totals) == 6
    assert all(
        0.2 < hot_key_counts[shard] / total < 0.5
        for shard, total in shard_totals.items()
    )
    assert run_mix(rows[::-1], 3) == mixed_rows


def test_handles_edge_case_rows(spark):
    rows = [(None, None, 4), (1, None, 3), (1, None, 3), (2, None, None), (3, None, -5)]
    rows += [(4, "empty", 0), (5, "a", 10**9)]
    docs_df = with_conflicting_columns(
        sized(spark, rows), "shard", "taken", "block", "row", "weight"
    )
    config = MixConfig(share=3, block_size=10**8, shard_size=10**10)
    mixed_df = mix(
        docs_df,
        compute_source_targets(docs_df, round_robin_weights([1]), config),
        config,
    )
    expected = {(None, 4, "extra"): 3, (1, 3, "extra"): 6, (5, 10**9, "extra"): 3}
    assert (
        Counter(collect_sorted_rows(mixed_df, "doc_id", "taken", "block")) == expected
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_corpus(spark, tmp_path, texts):
    data_dir = write_corpus(
        spark, tmp_path, documents=[(0, text, None, None, None) for text in texts]
    )
    assert collect_sorted_rows(
        queries.compute_source_mix(spark, data_dir), "size", "target", "taken"
    ) == [(0, 0.0, 0)] * len(texts)


def test_sample_documents_meet_source_targets(spark, sample_tables):
    docs = {row["doc_id"]: row for row in read_stored_rows(sample_tables, "documents")}
    result_df = queries.compute_source_mix(spark, sample_tables)
    assert_native_plan(result_df)
    rows = collect_sorted_rows(result_df, "doc_id", "size", "target", "taken")
    assert [row[:2] for row in rows] == [
        (doc_id, len(split_words(doc["text"]))) for doc_id, doc in sorted(docs.items())
    ]
    sampled_sizes = Counter()
    for doc_id, size, target, sampled_size in rows:
        assert sampled_size <= 3 * size
        sampled_sizes[docs[doc_id]["source"], target] += sampled_size
    assert all(
        abs(sampled_size - target) <= 0.5
        for (_, target), sampled_size in sampled_sizes.items()
    )
    assert sum(target for _, target in sampled_sizes) == pytest.approx(
        sum(row[1] for row in rows)
    )

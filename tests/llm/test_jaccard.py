"""Tests for the Jaccard similarity join against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from hoptrail.llm import jaccard, queries
from hoptrail.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from hoptrail.llm.tiles import Tile, bitmap_of
from tests.llm.support import (
    documents,
    prose,
    run_query_sql,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def make_shingles(text: str, width: int) -> frozenset:
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    texts: list[str], similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    shingle_sets = enumerate(make_shingles(text, similarity.words) for text in texts)
    pairs = combinations(
        [(doc_id, shingles) for doc_id, shingles in shingle_sets if shingles], 2
    )
    return [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if 100 * len(a & b) >= similarity.percent * len(a | b)
    ]


def families(seed: int) -> list[str]:
    """Generate clusters of edited texts with similarities above and below any threshold, plus sliding-window texts."""
    rng, texts = random.Random(seed), []
    for cluster_id, cluster_size in enumerate([120, 25, 8, 3, 2, 2]):
        original = prose(cluster_id, rng.randint(60, 200)).split()
        for _ in range(cluster_size):
            words = original[: len(original) - rng.choice([0, 0, 3, 12, 30])]
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
            texts.append(" ".join(words))
    chain_words = prose(50, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 4)]
    texts += [prose(text_seed, text_seed % 7) for text_seed in range(100, 140)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 90, lane_sets=8),
        SimilarityConfig(lane_sets=20),
        SimilarityConfig(1, 100),
    ],
)
def test_groups_match_brute_force(spark, tiny_pieces, similarity):
    texts = families(similarity.words)
    component_ids = list(range(len(texts)))
    for a, b in brute_force_similar_pairs(texts, similarity):
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [low if label == high else label for label in component_ids]
    expected = [
        (n, len(make_shingles(text, similarity.words)), component_ids[n])
        for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(documents(spark, texts), similarity)
        )
        == expected
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = families(9)
    similarity = SimilarityConfig(lane_sets=16)
    shingle_sets = [make_shingles(text, similarity.words) for text in texts]
    class_ids = {
        doc_id: shingle_sets.index(shingles)
        for doc_id, shingles in enumerate(shingle_sets)
        if shingles
    }
    pairs_df, classes_df = find_similar_pairs(documents(spark, texts), similarity)
    assert collect_sorted_rows(classes_df) == list(class_ids.items())
    assert collect_sorted_rows(pairs_df) == [
        (a, b)
        for a, b in brute_force_similar_pairs(texts, similarity)
        if (class_ids[a], class_ids[b]) == (a, b)
    ]


def test_bitmap_signatures_keep_similar_pairs_and_prune_others():
    shingles = np.random.default_rng(0).integers(0, 2**63, 3000).astype(np.uint64)
    shingle_sets = [
        shingles[:500],
        shingles[200:720],
        shingles[:540],
        shingles[2000:2550],
    ]
    unused_flags = np.zeros(4, bool)
    tile = Tile(
        np.array([500, 520, 540, 550]),
        list(map(bitmap_of, shingle_sets)),
        unused_flags,
        unused_flags,
        90,
    )
    assert [
        (index, candidates.tolist()) for index, candidates in tile.candidates()
    ] == [(0, [2])]


def test_large_near_duplicate_cluster_takes_linear_work(spark, monkeypatch):
    row_counts = []
    original_links = jaccard._SimilarityJoin._links

    def spy_on_links(join, rows, spanning):
        row_counts.append(rows.count())
        return original_links(join, rows, spanning)

    monkeypatch.setattr(jaccard._SimilarityJoin, "_links", spy_on_links)
    docs_df = documents(
        spark, [f"{prose(0, 100)} copy{doc_id}" for doc_id in range(2000)]
    )
    assert set(
        collect_sorted_rows(
            find_near_duplicate_groups(docs_df, SimilarityConfig(lane_sets=50)),
            "component_id",
        )
    ) == {(0,)}
    assert sum(row_counts) < 3 * 2000


def test_threshold_boundary_and_short_texts(spark):
    base_text = "a b c d e f g h i j k"
    texts = [
        base_text,
        f"{base_text} l",
        f"{base_text} y z",
        "HELLO\tWorld ",
        "\nhello world",
        "hello",
        "É",
        "é",
        "hello\u00a0world",
    ]
    result = collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, texts), SimilarityConfig(3, 90))
    )
    assert [row[1:] for row in result] == [
        (9, 0),
        (10, 0),
        (11, 2),
        (1, 3),
        (1, 3),
        (1, 5),
        (1, 6),
        (1, 7),
        (1, 8),
    ]


def test_handles_edge_case_rows_and_very_long_texts(spark):
    long_text = prose(1, 250_000)
    rows = [
        (0, None),
        (1, " "),
        (2, " "),
        (2, " "),
        (None, "x"),
        (None, "y"),
        (3, "y"),
        (3, "y"),
    ]
    rows += [(5, long_text), (4, long_text[9:])]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "node", "size", "row_key", "row"
    )
    expected = [
        (None, None),
        (None, 3),
        (0, 0),
        (1, 1),
        (2, 2),
        (2, 2),
        (3, 3),
        (3, 3),
        (4, 4),
        (5, 4),
    ]
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(docs_df), "doc_id", "component_id"
        )
        == expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "x"),
        (0, None),
        (1, " "),
        (2, " "),
        (3, "y"),
        (4, long_text[9:]),
    ]


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_sample_documents_match_reference_sql(spark, sample_tables):
    assert_rows_equal(
        queries.near_duplicates(spark, sample_tables),
        run_query_sql(sample_tables, "near_duplicates"),
    )

"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH and exact reranking."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    expr,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
)

from hoptrail.llm.batches import Batches, map_batches, find_key_runs, rebatch_by_key
from hoptrail.llm.cross_polytope import PolytopeHash
from hoptrail.llm.frames import bounded_sample
from hoptrail.operators.joins import lookup_join
from hoptrail.session import materialize

VECTORS_PER_SLICE = 1_024
_SCORED_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Nearest neighbour search and LSH index settings.

    Attributes:
        neighbours: Number of neighbours to return per query.
        recall: Target recall, which determines how many buckets each query probes.
        calibration_queries: Maximum number of queries searched by brute force to estimate recall.
        tables: Number of hash tables, each of which indexes every vector.
        bucket_rows: Approximate number of vectors per bucket, once there are enough to fill one polytope.
        lane_rows: Approximate maximum number of vectors, and of queries, that a task compares at a time.
        seed: Seed for the random rotations.
    """

    neighbours: int = 20
    recall: float = 0.96
    calibration_queries: int = 200
    tables: int = 8
    bucket_rows: int = 512
    lane_rows: int = 1_024
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the approximate top-k ``vectors`` by inner product for each query, excluding those with the query's id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, ``rank``
    (one-based), ``vec_id`` and ``score`` (the exact inner product in double precision). Ties go to the smaller id.
    Queries with too few candidates fall back to scanning a full hash table, so they return fewer than k results
    only if no more exist.

    Rows are dropped if their id is null, or their vector is null, zero, or has a null or non-finite component.
    Shorter vectors are zero-padded, and duplicate rows are removed. Different vectors with the same id are separate
    candidates, but as queries their results are merged into one ranking. Empty input gives empty output.
    """
    vectors = materialize(_filter_valid_vectors(vectors))
    queries = materialize(_filter_valid_vectors(queries))
    norm = sqrt(
        aggregate("embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    num_vectors, max_norm = vectors.select(count("*"), F.max(norm)).first()
    if num_vectors == 0 or queries.isEmpty():
        return _rank_candidates(
            vectors.sparkSession.createDataFrame([], _SCORED_SCHEMA), config
        )
    (dimensions,) = vectors.union(queries).select(F.max(size("embedding"))).first()
    hasher = PolytopeHash.sized(
        dimensions,
        max_norm,
        num_vectors / config.bucket_rows,
        config.tables,
        config.seed,
    )
    num_probes = _calibrate_probes(vectors, queries, dimensions, hasher, config)

    index = materialize(_with_lsh_buckets(vectors, dimensions, hasher.buckets))
    hashed_queries = materialize(
        _with_lsh_buckets(
            queries, dimensions, lambda matrix: hasher.probes(matrix, num_probes)
        )
    )
    results = materialize(
        _rank_candidates(
            _score_candidates(index, hashed_queries, dimensions, config), config
        )
    )
    complete_ids = results.filter(col("rank") == config.neighbours).select(
        col("query_id").alias("vec_id")
    )
    incomplete_queries = queries.join(complete_ids, "vec_id", "left_anti")
    if incomplete_queries.isEmpty():
        return results
    full_scan_queries = materialize(incomplete_queries).withColumn(
        "buckets", expr(f"sequence(0L, {hasher.buckets_per_table - 1})")
    )
    return _rank_candidates(
        results.drop("rank").union(
            _score_candidates(index, full_scan_queries, dimensions, config)
        ),
        config,
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid = df.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid.select(col("vec_id").cast("long"), "embedding").distinct()


def _calibrate_probes(
    vectors: DataFrame,
    queries: DataFrame,
    dimensions: int,
    hasher: PolytopeHash,
    config: SearchConfig,
) -> int:
    """Return the minimum number of probes per table that reaches the target recall on a sample of the queries."""
    sample = bounded_sample(queries, config.calibration_queries, "vec_id").toArrow()
    query_ids = sample["vec_id"].to_numpy()
    query_matrix = _to_matrix(sample["embedding"].combine_chunks(), dimensions)

    def brute_force_search(batches: Batches) -> Batches:
        thresholds = np.full(len(query_ids), -np.inf)
        for batch in _slice_batches(batches):
            ids = batch["vec_id"].to_numpy()
            matrix = _to_matrix(batch["embedding"], dimensions)
            query_idx, vector_idx, scores, thresholds = _select_top_k(
                query_ids, query_matrix, thresholds, ids, matrix, config.neighbours
            )
            if len(vector_idx):
                unique_idx, inverse = np.unique(vector_idx, return_inverse=True)
                buckets = _to_list_array(hasher.buckets(matrix[unique_idx])[inverse])
                yield pa.record_batch(
                    {
                        "query_id": query_idx,
                        "vec_id": ids[vector_idx],
                        "score": scores,
                        "buckets": buckets,
                    }
                )

    ground_truth = _rank_candidates(
        map_batches(
            vectors, brute_force_search, f"{_SCORED_SCHEMA}, buckets array<long>"
        ),
        config,
    ).collect()
    num_probes = 16
    while ground_truth:
        probed_buckets = hasher.probes(query_matrix, num_probes)
        hits = np.array(
            [
                (probed_buckets[row.query_id].T == row.buckets).any(axis=1)
                for row in ground_truth
            ]
        )
        recalls = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recalls[-1] >= config.recall or num_probes >= hasher.buckets_per_table:
            return int(recalls.searchsorted(config.recall)) + 1
        num_probes *= 4
    return 1


def _with_lsh_buckets(
    df: DataFrame, dimensions: int, bucket_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    def add_buckets(batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            yield batch.append_column(
                "buckets",
                _to_list_array(bucket_fn(_to_matrix(batch["embedding"], dimensions))),
            )

    embedding_type = df.schema["embedding"].dataType.simpleString()
    return map_batches(
        df, add_buckets, f"vec_id long, embedding {embedding_type}, buckets array<long>"
    )


def _score_candidates(
    index: DataFrame, hashed_queries: DataFrame, dimensions: int, config: SearchConfig
) -> DataFrame:
    """Return each query's top-k vectors in every bucket it probes. Skewed buckets are split into a grid of tiles."""

    def rerank(batches: Batches) -> Batches:
        threshold_by_query: dict[int, float] = {}
        for batch in rebatch_by_key(batches, "tile"):
            ids = batch["vec_id"].to_numpy()
            matrix = _to_matrix(batch["embedding"], dimensions)
            query_mask = batch["is_query"].to_numpy(zero_copy_only=False)
            for tile in find_key_runs(batch["tile"].to_numpy()):
                vector_rows, query_rows = np.split(
                    np.arange(tile.start, tile.stop), [np.sum(~query_mask[tile])]
                )
                query_ids = ids[query_rows]
                thresholds = np.array(
                    [
                        threshold_by_query.get(query_id, -np.inf)
                        for query_id in query_ids.tolist()
                    ]
                )
                top_k = _select_top_k(
                    query_ids,
                    matrix[query_rows],
                    thresholds,
                    ids[vector_rows],
                    matrix[vector_rows],
                    config.neighbours,
                )
                query_idx, vector_idx, scores, thresholds = top_k
                threshold_by_query.update(zip(query_ids.tolist(), thresholds.tolist()))
                yield pa.record_batch(
                    {
                        "query_id": query_ids[query_idx],
                        "vec_id": ids[vector_rows][vector_idx],
                        "score": scores,
                    }
                )

    def count_splits(condition: Column) -> Column:
        return greatest(ceil(count_if(condition) / config.lane_rows), lit(1))

    def assign_splits(count_column: str, is_split_side: Column) -> Column:
        num_splits = coalesce(count_column, lit(1))
        own_split = array(pmod(F.hash("vec_id"), num_splits))
        return explode(
            when(is_split_side, own_split).otherwise(sequence(lit(0), num_splits - 1))
        )

    is_query = col("is_query")
    combined = index.withColumn("is_query", lit(False)).unionByName(
        hashed_queries.withColumn("is_query", lit(True))
    )
    assignments = combined.withColumn("bucket", explode("buckets")).drop("buckets")
    grid_sizes = assignments.groupBy("bucket").agg(
        count_splits(~is_query).alias("rows"), count_splits(is_query).alias("columns")
    )
    tiled = (
        lookup_join(
            assignments,
            materialize(grid_sizes.filter("rows > 1 OR columns > 1")),
            ["bucket"],
            "left",
            by=["vec_id"],
        )
        .withColumn("row", assign_splits("rows", ~is_query))
        .withColumn("column", assign_splits("columns", is_query))
        .select(
            xxhash64("bucket", "row", "column").alias("tile"),
            "is_query",
            "vec_id",
            "embedding",
        )
    )
    return map_batches(
        tiled.repartition("tile").sortWithinPartitions("tile", "is_query"),
        rerank,
        _SCORED_SCHEMA,
    )


def _rank_candidates(scored: DataFrame, config: SearchConfig) -> DataFrame:
    """Return the top-k distinct results per query. Spark applies the limit in each task before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_k = scored.withColumn("rank", rank).filter(col("rank") <= config.neighbours)
    return top_k.dropDuplicates(["query_id", "rank"]).select(
        "query_id", "rank", *scored.columns[1:]
    )


def _select_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    thresholds: np.ndarray,
    vector_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Select each query's top ``k`` vectors that score at or above its threshold.

    Returns query indices, vector indices, scores and updated thresholds. A threshold is a known lower bound on the
    query's k-th best score. Inner products are computed pairwise because matrix multiplication may round the same
    pair differently in different buckets.
    """
    id_order = np.argsort(vector_ids)
    is_not_self = query_ids[:, None] != vector_ids[id_order]
    scores = np.where(
        is_not_self, np.vecdot(queries[:, None], vectors[id_order]), -np.inf
    )
    if len(vector_ids) >= k:
        thresholds = np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, -k])
    is_above = scores > thresholds[:, None]
    is_tied = (scores == thresholds[:, None]) & is_not_self
    query_idx, sorted_idx = np.nonzero(
        is_above
        | (
            is_tied
            & (is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True))
        )
    )
    return query_idx, id_order[sorted_idx], scores[query_idx, sorted_idx], thresholds


def _slice_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), VECTORS_PER_SLICE):
            yield batch[start : start + VECTORS_PER_SLICE]


def _to_matrix(embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(embeddings), dimensions))
    matrix[
        np.arange(dimensions) < pc.list_value_length(embeddings).to_numpy()[:, None]
    ] = embeddings.flatten()
    return matrix


def _to_list_array(values: np.ndarray) -> pa.ListArray:
    """Convert to an Arrow list array with one flattened list per entry along the first axis."""
    return pa.FixedSizeListArray.from_arrays(
        pa.array(values.ravel()), values[0].size
    ).cast(pa.list_(pa.int64()))

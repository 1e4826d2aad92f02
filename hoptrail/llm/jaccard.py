"""Exact Jaccard similarity self-join on word shingles, using prefix, length and bitmap filters.

1. Deduplicate documents with identical shingle sets.
2. Group sets into blocks. Similar sets must share an anchor (a shingle in the rarest-first prefix) and fall in
   the same or adjacent size bands. Blocks too large for one task are split into tiles.
3. Within each tile, prune pairs using an upper bound on their overlap from bitmap signature popcounts.
4. Regroup the remaining candidates into one block per cluster, regardless of how many anchors they share. Only
   these candidates' texts are shuffled to the new tiles for exact verification.

No step introduces false negatives. Shingles are compared by 64-bit hashes, and whole texts and sets by 128-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lead,
    least,
    lit,
    log,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    unhex,
    when,
    xxhash64,
)

from hoptrail.llm.batches import (
    Batches,
    to_numpy_arrays,
    map_batches,
    find_key_runs,
    rebatch_by_key,
)
from hoptrail.llm.frames import stash_input_columns, text_or_empty
from hoptrail.llm.shingles import ShingleOrder
from hoptrail.llm.tiles import Tile, bitmap_of
from hoptrail.operators.graphs import connected_components
from hoptrail.operators.joins import prefilter_by_keys, salted_join, union_all
from hoptrail.session import materialize

# Maximum number of set keys each task caches to avoid emitting anchors for duplicate sets.
MAX_CACHED_SETS = 200_000

_PROFILE_SCHEMA = (
    "node long, doc_id long, text_key binary, set_key binary, size long, bitmap binary, rare array<long>,"
    " common array<long>"
)
_TILE_ASSIGNMENT_COLUMNS = [
    "tile",
    "node",
    "size",
    "anchors",
    "is_guest",
    "side",
    "is_pivot",
]


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and per-task size limits for the similarity join.

    Attributes:
        words: Number of words per shingle.
        percent: Minimum Jaccard similarity for two documents to match, as a percentage from 1 to 100.
        lane_sets: Approximate maximum number of sets on one side of a tile.
        lane_shingles: Approximate maximum number of shingles on one side of a tile.
    """

    words: int = 5
    percent: int = 80
    lane_sets: int = 1_000
    lane_shingles: int = 1_000_000


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components of the similarity graph.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component) for every input row,
    including duplicates. Texts that are null or contain no words never match. Rows with null ids are matched
    normally, and ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    """
    join = _SimilarityJoin(docs, config)
    components = join.components().select(
        "set_key", col("keeper.doc_id").alias("component_id")
    )
    labelled_docs = salted_join(
        join.profiles.filter("size > 0"), components, ["set_key"], "inner", by=["node"]
    )
    empty_docs = join.profiles.filter("size = 0").withColumn(
        "component_id", col("doc_id")
    )
    return union_all(labelled_docs, empty_docs).select(
        "doc_id", col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from ``find_near_duplicate_groups``.

    All input columns are preserved. Rows with the same id and text are deduplicated even if the text contains no
    words. Null ids sort last.
    """

    def row_key(text_key: Column) -> Column:
        return concat_ws(":", F.hex(text_key), col("doc_id").cast("long")).alias(
            "row_key"
        )

    join = _SimilarityJoin(docs, config)
    canonical_docs = join.components().filter("keeper <=> first").select("first.*")
    keys = union_all(canonical_docs, join.profiles.filter("size = 0")).select(
        row_key(col("text_key"))
    )
    rows = stash_input_columns(docs, [], row_key(_text_key())).dropDuplicates(
        ["row_key"]
    )
    return rows.join(keys, "row_key", "left_semi").select("row.*")


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of equivalence classes, and the mapping from documents to classes.

    Documents with identical shingle sets form one class. The first DataFrame has ``class_a`` < ``class_b``. The
    second has ``doc_id`` and ``class_id`` (the smallest id in the class) for each row with at least one word.
    Rows with null ids are excluded.
    """
    join = _SimilarityJoin(docs.filter("doc_id IS NOT NULL"), config)
    ids = join.sets.select("node", "first.doc_id")
    edges = (
        join.all_links()
        .join(ids.toDF("a", "id_a"), "a")
        .join(ids.toDF("b", "id_b"), "b")
    )
    pairs = edges.selectExpr(
        "least(id_a, id_b) AS class_a", "greatest(id_a, id_b) AS class_b"
    ).distinct()
    classes = join.sets.select("set_key", col("first.doc_id").alias("class_id"))
    return pairs, salted_join(
        join.profiles, classes, ["set_key"], "inner", by=["node"]
    ).select("doc_id", "class_id")


class _SimilarityJoin:
    """Stages of a similarity self-join and their shared intermediate DataFrames.

    Attributes:
        profiles: One row per document, with a unique ``node`` id and its shingle set's size, signature and anchors.
        sets: One row per distinct shingle set, with its smallest ``node`` and its ``first`` document by id.
    """

    def __init__(self, docs: DataFrame, config: SimilarityConfig):
        if config.words < 1 or not 1 <= config.percent <= 100:
            raise ValueError(
                f"Shingles need a word, and the percentage must be from 1 to 100: {config}"
            )
        self.similarity = config
        self.texts = docs.select(
            col("doc_id").cast("long"), _text_key(), text_or_empty().alias("text")
        )
        self.order = order = docs.sparkSession.sparkContext.broadcast(
            ShingleOrder.of(self.texts, config.words)
        )

        numbered = self.texts.select(monotonically_increasing_id().alias("node"), "*")
        self.profiles = materialize(
            map_batches(
                numbered,
                lambda batches: _compute_profiles(batches, order.value, config),
                _PROFILE_SCHEMA,
            )
        )
        first_doc = F.min(
            struct(isnull("doc_id").alias("has_no_id"), "doc_id", "text_key")
        ).alias("first")
        by_set = self.profiles.filter("size > 0").groupBy("set_key")
        self.sets = materialize(
            by_set.agg(
                F.min("node").alias("node"),
                min_by("bitmap", "node").alias("bitmap"),
                first_doc,
            )
        )

    def components(self) -> DataFrame:
        """Return each ``set_key`` with its ``first`` document and its component's first document (``keeper``)."""
        labels = connected_components(self.spanning_links())
        labelled = self.sets.join(labels, "node", "left")
        labelled = materialize(
            labelled.select(
                "set_key", "first", coalesce("label", "node").alias("label")
            )
        )
        canonical_docs = materialize(
            labelled.groupBy("label").agg(F.min("first").alias("keeper"))
        )
        return salted_join(labelled, canonical_docs, ["label"], "inner", by=["set_key"])

    def all_links(self) -> DataFrame:
        """Return every edge (``a``, ``b``) of the similarity graph, possibly with duplicates."""
        return self._links(
            _assign_tiles(self._members().withColumn("is_inside", lit(False))),
            spanning=False,
        )

    def spanning_links(self) -> DataFrame:
        """Return a subset of edges (``a``, ``b``) with the same connected components as the full graph.

        Skewed blocks are first split into salt buckets (``lane``), and each set is compared only within its bucket
        and with the block's pivot. Sets connected to the pivot are marked ``is_inside`` and need no further
        comparison with each other, so a large group of near-duplicates takes linear work. Only the remaining sets
        are compared with the whole block.
        """
        members = self._members()
        is_pivot = col("node") == col("pivot")
        buckets = when(is_pivot, sequence(lit(0), col("lanes") - 1)).otherwise(
            array(_salt_bucket(col("lanes")))
        )
        assignments = members.withColumn("lane", explode(buckets)).withColumns(
            {
                "tile": xxhash64("block", "lane"),
                "is_guest": col("is_guest") & (col("lanes") == 1),
                "side": lit(0),
                "is_pivot": is_pivot,
            }
        )
        edges = self._links(assignments, spanning=True)
        skewed = members.filter("lanes > 1")
        if skewed.isEmpty():
            return edges
        connected = (
            edges.toDF("node", "pivot").distinct().withColumn("is_inside", lit(True))
        )
        flagged = skewed.join(connected, ["node", "pivot"], "left")
        flagged = materialize(
            flagged.withColumn("is_inside", coalesce("is_inside", is_pivot))
        )
        return edges.union(self._links(_assign_tiles(flagged), spanning=True))

    def _members(self) -> DataFrame:
        """Build the blocks to verify from skewed blocks and the candidate clusters found in small blocks."""
        config = self.similarity
        members = _assign_blocks(
            self._anchored().join(self.sets.select("node"), "node"), config
        )
        single_tile_columns = {
            "tile": col("block"),
            "side": lit(0),
            "is_pivot": lit(False),
        }
        clusters = self._screened(
            members.filter("lanes = 1").withColumns(single_tile_columns)
        )
        return _assign_blocks(union_all(clusters, members.filter("lanes > 1")), config)

    def _screened(self, assignments: DataFrame) -> DataFrame:
        """Keep tile assignments that pass the bitmap filter, adding their cluster's smallest node as ``leader``."""
        config = self.similarity
        signatures = self.sets.select("node", "first.text_key", "bitmap")
        tiled = _partition_by_tile(
            assignments.select(*_TILE_ASSIGNMENT_COLUMNS).join(signatures, "node")
        )
        schema = f"{tiled.drop('bitmap').schema.toDDL()}, leader long"
        return map_batches(
            tiled, lambda batches: _assign_clusters(batches, config), schema
        )

    def _anchored(self) -> DataFrame:
        """Count the ``anchors`` each ``node`` may share with a match, per ``leader`` (the anchor's smallest node).

        Blocking on the leader instead of the anchor collapses the many anchors shared by near-duplicates into
        one block.
        """
        percent = self.similarity.percent
        by_size = Window.partitionBy("anchor").orderBy("size")
        leader = F.min("node").over(
            by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        # Positional filter: if this is the first shared shingle, all earlier ones are mismatches, which bounds the
        # size of a matching set.
        max_match_size = expr(f"(size - pos) * {100 + percent} div {percent} - size")
        preceding_max = F.max(max_match_size).over(
            by_size.rowsBetween(Window.unboundedPreceding, -1)
        )
        has_peer = (preceding_max >= col("size")) | (
            max_match_size >= lead("size").over(by_size)
        )
        rare = self.profiles.select(
            "node", "size", posexplode("rare").alias("pos", "anchor")
        )
        rare = rare.withColumns({"leader": leader, "has_peer": has_peer}).filter(
            "has_peer"
        )

        # Common anchors can be arbitrarily skewed, so use an aggregation and a salted join instead of a window.
        common = self.profiles.select(
            "node", "size", F.size("rare").alias("skipped"), posexplode("common")
        )
        common = common.selectExpr(
            "node", "size", "skipped + pos AS pos", "col AS anchor"
        )
        bounds = (
            F.max(max_match_size).alias("widest"),
            F.min("size").alias("smallest"),
            count("*").alias("holders"),
        )
        leaders = materialize(
            common.groupBy("anchor")
            .agg(F.min("node").alias("leader"), *bounds)
            .filter("holders > 1")
        )
        common = salted_join(common, leaders, ["anchor"], "inner", by=["node"])
        common = common.filter(
            (col("widest") >= col("size")) & (max_match_size >= col("smallest"))
        )
        return (
            union_all(rare, common)
            .groupBy("leader", "node", "size")
            .agg(count("*").alias("anchors"))
        )

    def _links(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        """Find edges within each tile by applying the bitmap filter, then verifying the candidates exactly."""
        order, config = self.order, self.similarity
        candidates = materialize(self._screened(assignments))
        texts = prefilter_by_keys(
            self.texts.drop("doc_id"), candidates, ["text_key"]
        ).dropDuplicates(["text_key"])
        tiled = _partition_by_tile(candidates.join(texts, "text_key"))
        edges = map_batches(
            tiled,
            lambda batches: _verify_candidate_pairs(
                batches, order.value, config, spanning
            ),
            "a long, b long",
        )
        return materialize(edges)


def _text_key() -> Column:
    return unhex(md5(text_or_empty())).alias("text_key")


def _salt_bucket(num_buckets: Column) -> Column:
    return pmod(xxhash64("node"), num_buckets)


def _partition_by_tile(assignments: DataFrame) -> DataFrame:
    return assignments.repartition("tile").sortWithinPartitions("tile", "size", "node")


def _assign_blocks(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each ``node`` to a ``block`` by ``leader`` and size band, and replicate it to the band below.

    Replicas are marked ``is_guest``. Each row also gets its block's number of salt buckets (``lanes``) and its
    ``pivot``, the set with the most shared ``anchors``.
    """
    # Widen the bands slightly so that rounding never puts similar sets two bands apart.
    band = floor(log("size") / math.log(101 / config.percent))
    load = greatest(col("size") / config.lane_shingles, lit(1 / config.lane_sets))
    members = (
        materialize(
            sets.groupBy("leader", "node", "size").agg(
                F.sum("anchors").alias("anchors")
            )
        )
        .withColumn("is_guest", explode(lit([False, True])))
        .withColumns(
            {
                "block": xxhash64("leader", band - col("is_guest").cast("int")),
                "load": load,
            }
        )
    )
    blocks = members.groupBy("block").agg(
        ((count("*") > 1) & ~bool_and("is_guest")).alias("has_pair"),
        ceil(F.sum("load")).alias("lanes"),
        max_by("node", "anchors").alias("pivot"),
    )
    return materialize(
        salted_join(
            members,
            materialize(blocks.filter("has_pair").drop("has_pair")),
            ["block"],
            "inner",
            by=["node"],
        )
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles so that each set not marked ``is_inside`` is paired exactly once with every other in its block."""
    outer_buckets = col("outer_lanes")
    bucket = col("lane")
    other_bucket = col("other")
    outer_counts = materialize(
        members.filter("NOT is_inside")
        .groupBy("block")
        .agg(ceil(F.sum("load")).alias("outer_lanes"))
    )
    own_bucket = when(
        col("is_inside"), outer_buckets + _salt_bucket(col("lanes"))
    ).otherwise(_salt_bucket(outer_buckets))
    num_paired_buckets = when(col("is_inside"), outer_buckets).otherwise(
        outer_buckets + col("lanes")
    )
    return (
        salted_join(members, outer_counts, ["block"], "inner", by=["node"])
        .withColumn("lane", own_bucket)
        .withColumn("other", explode(sequence(lit(0), num_paired_buckets - 1)))
        .withColumn(
            "tile",
            xxhash64(
                "block", least(bucket, other_bucket), greatest(bucket, other_bucket)
            ),
        )
        .withColumns(
            {"side": signum(bucket - other_bucket).cast("int"), "is_pivot": lit(False)}
        )
    )


def _compute_profiles(
    batches: Batches, order: ShingleOrder, config: SimilarityConfig
) -> Batches:
    """Profile each text's shingle set, omitting the signature and anchors for sets this task has recently seen."""
    seen: set[bytes] = set()

    def compute_profile(shingles: np.ndarray) -> tuple:
        key = xxhash.xxh3_128_digest(shingles)
        size = len(shingles)
        if key in seen or size == 0:
            return key, size, None, None, None
        if len(seen) == MAX_CACHED_SETS:
            seen.clear()
        seen.add(key)
        anchors = shingles[: size * (100 - config.percent) // 100 + 1]
        rare, common = np.split(
            anchors.astype(np.int64),
            [anchors.searchsorted(order.last_rare, side="right")],
        )
        return key, size, bitmap_of(shingles).tobytes(), rare, common

    names = ["set_key", "size", "bitmap", "rare", "common"]
    types = [
        pa.binary(),
        pa.int64(),
        pa.binary(),
        pa.list_(pa.int64()),
        pa.list_(pa.int64()),
    ]
    for batch in filter(len, batches):
        columns = zip(*map(compute_profile, order.sets(batch["text"], config.words)))
        passthrough = batch.drop_columns("text")
        yield pa.record_batch(
            [*passthrough.columns, *map(pa.array, columns, types)],
            [*passthrough.column_names, *names],
        )


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[tuple[slice, dict[str, np.ndarray]]]:
    """Yield the row slice and assignment columns of each tile in a batch."""
    columns = {
        name: batch[name].to_numpy(zero_copy_only=False)
        for name in _TILE_ASSIGNMENT_COLUMNS
    }
    for rows in find_key_runs(columns["tile"]):
        yield rows, {name: column[rows] for name, column in columns.items()}


def _assign_clusters(batches: Batches, config: SimilarityConfig) -> Batches:
    for batch in rebatch_by_key(batches, "tile"):
        bitmaps = to_numpy_arrays(batch["bitmap"], np.uint64)
        nodes = batch["node"].to_numpy()
        clusters = np.empty(len(batch), np.int64)
        for rows, columns in _iter_tiles(batch):
            labels = Tile(
                columns["size"],
                bitmaps[rows],
                columns["is_guest"],
                columns["side"],
                config.percent,
            ).families()
            clusters[rows] = np.where(labels < 0, labels, labels + rows.start)
        candidates = np.flatnonzero(clusters >= 0)
        leaders = nodes.copy()
        np.minimum.at(leaders, clusters[candidates], nodes[candidates])
        yield batch.drop_columns("bitmap").take(candidates).append_column(
            "leader", pa.array(leaders[clusters[candidates]])
        )


def _verify_candidate_pairs(
    batches: Batches, order: ShingleOrder, config: SimilarityConfig, spanning: bool
) -> Batches:
    """Verify each tile's candidate pairs by exact set intersection and yield the resulting edges."""
    for batch in rebatch_by_key(batches, "tile"):
        all_sets = order.sets(batch["text"], config.words)
        node_pairs = []
        for rows, columns in _iter_tiles(batch):
            sets = list(islice(all_sets, rows.stop - rows.start))
            tile = Tile(
                columns["size"],
                list(map(bitmap_of, sets)),
                columns["is_guest"],
                columns["side"],
                config.percent,
            )
            edges = (
                tile.spanning_links(sets, columns["is_pivot"])
                if spanning
                else tile.all_links(sets)
            )
            node_pairs.append(columns["node"][np.array(edges, np.int64).reshape(-1, 2)])
        yield pa.record_batch(dict(zip("ab", np.concatenate(node_pairs).T)))

"""Mix data sources by target weight into shuffled shards, using only DataFrame operations."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from hoptrail.llm.frames import (
    stash_input_columns,
    text_or_empty,
    with_prefix_scan,
    split_words,
)
from hoptrail.llm.hypergeometric import split_quotas
from hoptrail.operators.joins import lookup_join
from hoptrail.operators.ordered import agg_row_number, with_running_aggregates
from hoptrail.session import materialize

# A prime larger than any quota, so that multiplying by it modulo the quota is a permutation.
PERMUTATION_PRIME = (1 << 61) - 1
# A block is skewed if its size, excluding its largest document, exceeds this multiple of the mean block size.
SKEWED_BLOCK_THRESHOLD = 32


@dataclass(frozen=True)
class MixConfig:
    """Sampling and sharding settings. Sizes use the unit of the documents' ``size`` column, such as words.

    Attributes:
        share: Output size relative to the total input size.
        max_repeats: Maximum number of times a document may be sampled.
        block_size: Mean size of a block, the unit of assignment to shards.
        shard_size: Mean size of a shard. Documents are shuffled within each shard.
        whole_documents: How to handle the document that crosses a source's target. If true, include it in full
            when at least half of it is needed. If false, take only the amount needed.
        seed: Random seed. Different seeds give different samples with the same proportions.
    """

    share: float = 1.0
    max_repeats: int = 3
    block_size: int = 8_192
    shard_size: int = 2_000_000
    whole_documents: bool = True
    seed: int = 0


def with_word_count(docs: DataFrame) -> DataFrame:
    """Set ``size`` to the number of words in ``text``, or 0 if the text is null."""
    return docs.withColumn("size", size(split_words(text_or_empty())).cast("long"))


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Build an expression that maps each source to its weight. Unlisted sources get weight 0."""
    cases = [
        when(col("source").eqNullSafe(lit(source)), weight)
        for source, weight in weights.items()
    ]
    return coalesce(*cases, lit(0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to sources in code point order, with the null source last."""
    return lit(list(weights))[col("source_no") % len(weights)]


def compute_source_targets(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return one row per ``source`` with ``source_no`` (its zero-based rank), ``source_size`` and ``target``.

    ``weight`` is an expression over the first three columns. Targets are proportional to weight and capped at
    ``max_repeats`` times the source size, with any excess redistributed to the other sources by weight. Null is
    treated as a regular source.
    """
    sources = docs.groupBy("source").agg(F.sum(_doc_size()).alias("source_size"))
    sources = sources.withColumn(
        "source_no", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )
    sources = sources.withColumns(
        {
            "weight": weight.cast("double"),
            "cap": col("source_size") * config.max_repeats,
        }
    )

    # Water-filling: sources reach their caps in order of cap / weight. Each row computes the allocation per unit of
    # weight assuming only the preceding sources are capped; the true allocation is the maximum of these.
    fill_window = Window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "source_no"
    )
    full_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = (
        F.sum("source_size").over(full_window) * config.share
        - F.sum("cap").over(fill_window)
        + col("cap")
    )
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(fill_window)
        + col("weight")
    )
    levels = sources.withColumn(
        "level", when(col("weight") > 0, remaining_budget / remaining_weight)
    )
    fair_share = when(
        col("weight") > 0, F.max("level").over(full_window) * col("weight")
    ).otherwise(0.0)
    return materialize(
        levels.select(
            "source",
            "source_no",
            "source_size",
            least(fair_share, "cap").alias("target"),
        )
    )


def mix(
    docs: DataFrame, targets: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Sample ``docs`` (``doc_id``, ``source``, ``size``) to meet the ``targets`` from ``compute_source_targets``.

    Each source is hashed into blocks and read in full passes plus one partial pass until it reaches its target,
    which determines its exact block quota. Quotas are split recursively across shards. Each shard reads its own
    ranges of every source's permuted blocks, and its documents are then shuffled.

    Returns one row each time a document is sampled, with ``shard``, ``position`` (zero-based within the shard),
    ``repeat`` (zero-based) and ``taken`` (the document's size, unless truncated). Input columns with these names
    are replaced. Rows with a null or non-positive size are excluded. Duplicate rows are treated as separate
    documents, and even large groups of them are spread across shards. Ids may be null, and empty input gives
    empty output. The result is independent of input partitioning.
    """
    sample_key = xxhash64(lit(config.seed), "doc_id", "size").alias("draw")
    rows = stash_input_columns(
        docs,
        ["shard", "position", "repeat", "taken"],
        "source",
        _doc_size().alias("size"),
        sample_key,
    )
    sources = _plan_passes(targets, config)
    rows = lookup_join(
        rows, sources, ["source"], "inner", by=["draw"], nulls_equal=True
    ).withColumn("block", _block_id())

    block_sizes = _compute_block_sizes(rows)
    skewed_blocks = block_sizes.filter(
        col("size") - col("largest") > SKEWED_BLOCK_THRESHOLD * config.block_size
    )
    if not skewed_blocks.isEmpty():
        rows = _rehash_skewed_blocks(rows, skewed_blocks)
        block_sizes = _compute_block_sizes(rows)
    blocks = materialize(_plan_blocks(block_sizes))
    (total_size,) = targets.select(F.sum("target")).first()
    assignments = _assign_blocks_to_shards(
        blocks, max(math.ceil((total_size or 0) / config.shard_size), 1), config.seed
    )
    plan = assignments.join(
        blocks.select("source_no", "block", "partial"), ["source_no", "block"]
    )

    block_window = (
        Window.partitionBy("source_no", "block")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    needed = least(
        col("partial") - F.sum("size").over(block_window) + col("size"), "size"
    )
    if config.whole_documents:
        needed = when(2 * needed >= col("size"), col("size"))
    sampled = (
        rows.join(plan, ["source_no", "block"])
        .withColumn("needed", needed)
        .select("row", "draw", "size", "needed", "passes", inline("uses"))
        .withColumn(
            "taken",
            when(col("repeat") < col("passes"), col("size")).otherwise(col("needed")),
        )
        .filter("taken > 0")
    )
    shuffle_window = Window.partitionBy("shard").orderBy(xxhash64("draw", "repeat"))
    position = (row_number().over(shuffle_window) - 1).cast("long").alias("position")
    return sampled.select("row.*", "shard", position, "repeat", "taken")


def _doc_size() -> Column:
    return greatest(col("size").cast("long"), lit(0))


def _plan_passes(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each sampled source's number of ``blocks``, full ``passes`` and remaining target size (``rest``)."""
    return (
        targets.withColumn("wanted", F.round("target").cast("long"))
        .filter("wanted > 0")
        .selectExpr(
            "source",
            "source_no",
            f"ceil(source_size / {config.block_size}) AS blocks",
            "wanted div source_size AS passes",
            "wanted % source_size AS rest",
        )
    )


def _block_id() -> Column:
    """Compute each row's block id. Zero-size rows are dropped via ``explode``, as a filter would count words twice."""
    return explode(when(col("size") > 0, array(pmod("draw", "blocks"))))


def _compute_block_sizes(rows: DataFrame) -> DataFrame:
    """Compute each block's total ``size`` and the size of its ``largest`` document."""
    by_block = rows.groupBy("source_no", "blocks", "passes", "rest", "block")
    return materialize(
        by_block.agg(F.sum("size").alias("size"), F.max("size").alias("largest"))
    )


def _rehash_skewed_blocks(rows: DataFrame, skewed_blocks: DataFrame) -> DataFrame:
    """Salt the ``draw`` hash in ``skewed_blocks`` to redistribute rows that have the same id and size.

    The salt is a row number ordered by content hash, so only identical rows are ordered nondeterministically.
    """
    join_keys = ["source_no", "block"]
    content_hash = xxhash64(to_json("row"))
    skew_flags = skewed_blocks.select(*join_keys, lit(True).alias("is_crowded"))
    flagged = lookup_join(
        rows.withColumn("content", content_hash),
        skew_flags,
        join_keys,
        "left",
        by=["content"],
    )
    skewed_rows = materialize(
        flagged.filter("is_crowded").withColumn("tie", monotonically_increasing_id())
    )
    numbered = with_running_aggregates(
        skewed_rows, ["draw"], ["content", "tie"], copy=agg_row_number()
    )
    rehashed = materialize(
        numbered.withColumn("draw", xxhash64("draw", "copy")).withColumn(
            "block", _block_id()
        )
    )
    return (
        flagged.filter("is_crowded IS NULL")
        .select(*rows.columns)
        .union(rehashed.select(*rows.columns))
    )


def _plan_blocks(block_sizes: DataFrame) -> DataFrame:
    """Return one row per block with ``partial``, the partial pass's remaining budget at the start of that block."""
    cumulative = with_prefix_scan(
        block_sizes, "source_no", "block", {"before": (F.sum, "size")}
    )
    return cumulative.selectExpr(
        "source_no",
        "blocks",
        "passes",
        "block",
        "rest - coalesce(before, 0) AS partial",
    )


def _assign_blocks_to_shards(
    blocks: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Return each sampled block with ``uses``, an array of its ``shard`` assignments, one per ``repeat``."""
    partial_blocks = coalesce(F.max(when(col("partial") > 0, col("block") + 1)), lit(0))
    quota = (col("passes") * col("blocks") + partial_blocks).alias("quota")
    quotas = blocks.groupBy("source_no", "blocks", "passes").agg(quota)
    ranges = (
        split_quotas(quotas, num_shards, seed)
        .join(quotas, "source_no")
        .repartition("shard")
    )
    numbered = ranges.withColumn(
        "number", explode(expr("sequence(first, first + count - 1)"))
    )
    affine_index = col("number").cast("decimal(18, 0)") * PERMUTATION_PRIME + F.hash(
        lit(seed), "source_no"
    )
    slots = numbered.withColumn("slot", pmod(affine_index, "quota").cast("long"))
    assignment = struct("shard", expr("CAST(slot div blocks AS int)").alias("repeat"))
    return slots.groupBy("source_no", expr("slot % blocks").alias("block")).agg(
        collect_list(assignment).alias("uses")
    )

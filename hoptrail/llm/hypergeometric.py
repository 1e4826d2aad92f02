"""Allocate blocks from multiple sources to shards as a global shuffle would, without performing the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

# By Hoeffding's inequality, the count in n draws is more than sqrt(20 n) from its mean with probability below 1e-17.
TAIL_FACTOR = 20
# Number of tree levels between repartitions, which spread the nodes across more tasks.
LEVELS_PER_STAGE = 8


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of ``successes`` in ``draws`` items drawn from ``population`` without replacement.

    Uses the Gumbel-max trick: iterate over the possible outcomes, tracking each one's log probability relative to
    the first. The argmax after adding Gumbel noise has exactly the target distribution. The result is deterministic
    for a given ``seed``.
    """
    mean = coalesce(try_divide(draws.cast("double") * successes, population), lit(0.0))
    max_deviation = sqrt(least(draws, successes) * float(TAIL_FACTOR))
    lower_bound = greatest(
        lit(0), draws + successes - population, floor(mean - max_deviation)
    )
    upper_bound = least(draws, successes, ceil(mean + max_deviation))

    def make_state(log_weight: Column, best_score: Column, best_k: Column) -> Column:
        return struct(
            log_weight.alias("weight"), best_score.alias("best"), best_k.alias("answer")
        )

    def update_state(acc: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, k), 12) + 0.5) / float(1 << 52)
        score = acc.weight - log(-log(uniform))
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        best_k = when(score > acc.best, k).otherwise(acc.answer)
        return make_state(
            acc.weight + log(pmf_ratio), greatest(score, acc.best), best_k
        )

    initial_state = make_state(lit(0.0), lit(float("-inf")), lower_bound)
    return aggregate(
        sequence(lower_bound, upper_bound), initial_state, update_state
    ).answer


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split each ``source_no``'s ``quota`` of draws across ``shards`` whose totals differ by at most one.

    The root of a binary tree holds all draws. Each node allocates the exact total for the left half of its shards,
    sampling the source mix from a multivariate hypergeometric distribution. The leaves are returned as ``shard``,
    ``source_no``, ``first`` and ``count``. Each source's ranges are disjoint and cover 0 to its quota.
    """
    span = struct(
        "source_no", lit(0).cast("long").alias("first"), col("quota").alias("count")
    )
    root = quotas.filter("quota > 0").agg(
        sort_array(collect_list(span)).alias("ranges"), F.sum("quota").alias("n")
    )
    nodes = root.select(
        lit(0).cast("long").alias("shard"),
        lit(shards).cast("long").alias("shards"),
        "n",
        "ranges",
    )
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("shard")
    return nodes.select("shard", inline("ranges"))


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node in two. A node holds ``n`` draws, as ``ranges``, for ``shards`` shards starting at ``shard``."""

    def make_state(
        remaining_population: Column, remaining_draws: Column, counts: Column
    ) -> Column:
        return struct(
            remaining_population.alias("unseen"),
            remaining_draws.alias("wanted"),
            counts.alias("counts"),
        )

    def sample_source(acc: Column, source_range: Column) -> Column:
        node_seed = xxhash64(lit(seed), "shard", "shards", source_range.source_no)
        sampled_count = sample_hypergeometric(
            acc.unseen, source_range["count"], acc.wanted, node_seed
        )
        return transform(
            array(sampled_count),
            lambda k: make_state(
                acc.unseen - source_range["count"],
                acc.wanted - k,
                concat(acc.counts, array(k)),
            ),
        )[0]

    def make_child(shard: Column, shards: Column, n: Column, ranges: Column) -> Column:
        ranges = F.filter(ranges, lambda source_range: source_range["count"] > 0)
        return struct(
            shard.alias("shard"),
            shards.alias("shards"),
            n.alias("n"),
            ranges.alias("ranges"),
        )

    def trim_range(source_range: Column, k: Column) -> Column:
        return source_range.withField("first", source_range["first"] + k).withField(
            "count", source_range["count"] - k
        )

    half, n_left = col("half"), col("wanted")
    initial_state = make_state(col("n"), n_left, array().cast("array<long>"))
    left = make_child(
        col("shard"),
        half,
        n_left,
        zip_with("ranges", "counts", lambda r, k: r.withField("count", k)),
    )
    right = make_child(
        col("shard") + half,
        col("shards") - half,
        col("n") - n_left,
        zip_with("ranges", "counts", trim_range),
    )
    return (
        nodes.withColumn("half", expr("shards div 2"))
        .withColumn("wanted", expr("n div shards * half + least(n % shards, half)"))
        .withColumn("counts", aggregate("ranges", initial_state, sample_source).counts)
        .select(inline(array(left, right)))
        .filter("n > 0")
    )

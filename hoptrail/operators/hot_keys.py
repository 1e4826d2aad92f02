"""Detect hot keys: keys with too many rows for one task.

A poison record that is retried indefinitely, or a correlation id shared by a whole burst, can account for
a third of a table. Such keys are detected from a sample of bounded size, and only they get skew handling.
Spark's own skew handling is not enough: it doesn't cover windows, streams, or joins to an aggregate,
and it relies on compressed size, which stays small for large numbers of near-identical rows.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    lit,
    size,
    sort_array,
    when,
    xxhash64,
)

# Session setting: the minimum average number of rows per bucket when splitting a hot key.
MIN_BUCKET_ROWS_CONF = "spark.hoptrail.minPieceRows"
DEFAULT_MIN_BUCKET_ROWS = 10_000

# A key is likely to be detected once it has an eighth of the rows of an average shuffle partition.
SAMPLES_PER_PARTITION = 16
# Caps the sample size, and therefore all hot key data that is collected or broadcast.
MAX_SAMPLES = 100_000


def get_max_sample_size(spark: SparkSession) -> int:
    """Return the maximum number of rows sampled for hot key detection, regardless of table size."""
    return min(
        SAMPLES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_SAMPLES,
    )


def sample_by_hash(df: DataFrame, *by: Column | str) -> DataFrame:
    """Sample ``df`` by a hash of ``by``, keeping about one row per minimum-size bucket."""
    min_bucket_rows = int(
        df.sparkSession.conf.get(MIN_BUCKET_ROWS_CONF, str(DEFAULT_MIN_BUCKET_ROWS))
    )
    return df.filter(xxhash64(*by) % min_bucket_rows == 0)


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Return the keys sampled more than once from ``df``, each with its sorted sampled positions as ``_cuts``.

    ``position`` should be unique within a key; the positions then act as boundaries that split the key into
    buckets of similar size. Sampling is hash-based, so a retried task selects the same rows.

    Pass an existing ``sample_by_hash`` result as ``sample_df`` to avoid reading ``df``.
    """
    max_sample_size = get_max_sample_size(df.sparkSession)
    sample_df = sample_by_hash(df, *keys, position) if sample_df is None else sample_df
    capped_sample = (
        sample_df.select(
            *keys, position.alias("_position"), xxhash64(*keys, position).alias("_draw")
        )
        # Shuffle the small output of many scan tasks into a few tasks, each of which emits only its lowest hashes.
        .repartition(math.isqrt(max_sample_size // SAMPLES_PER_PARTITION), "_draw")
        .orderBy("_draw")
        .limit(max_sample_size)
    )
    boundaries = sort_array(collect_set("_position")).alias("_cuts")
    return capped_sample.groupBy(*keys).agg(boundaries).filter(size("_cuts") > 1)


@dataclass(frozen=True)
class SaltPlan:
    """The number of salt buckets for each key. Falsy if no key is hot.

    Attributes:
        digest: The hash of a row's key. A cold key whose hash collides with a hot key's is simply salted too.
        digests_by_count: The hashes of the hot keys, grouped by salt bucket count, which is a power of two.
    """

    digest: Column
    digests_by_count: Mapping[int, Sequence[int]]

    def __bool__(self) -> bool:
        return bool(self.digests_by_count)

    def count(self) -> Column:
        """Return the number of salt buckets for a row's key; 1 unless it is hot."""
        counts = [
            when(self.digest.isin(*hashes), count)
            for count, hashes in self.digests_by_count.items()
        ]
        return coalesce(*counts, lit(1))

    def is_hot(self) -> Column:
        """Check whether a row's key is hot."""
        return self.count() > 1


def build_salt_plan(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    sample_df: DataFrame | None = None,
) -> SaltPlan:
    """Build a salt plan from ``sample_df``, or by sampling ``df``. The ``by`` columns should be unique within a key."""
    key_hash = xxhash64(*keys)
    sample_df = None if sample_df is None else sample_df.withColumn("_digest", key_hash)
    hot_keys = find_hot_keys(
        df.withColumn("_digest", key_hash), ["_digest"], xxhash64(*by), sample_df
    )
    hashes_by_count = defaultdict(list)
    for hot_key_hash, sample_count in hot_keys.select(
        "_digest", size("_cuts")
    ).collect():
        hashes_by_count[2 ** math.ceil(math.log2(sample_count))].append(hot_key_hash)
    return SaltPlan(key_hash, dict(hashes_by_count))

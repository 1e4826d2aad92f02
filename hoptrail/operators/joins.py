"""Equi-joins for nullable or skewed keys. Every broadcast here has a bounded or measured size."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from hoptrail.operators.hot_keys import SaltPlan, build_salt_plan
from hoptrail.session import materialize

# Maximum number of 8-byte key hashes to broadcast.
MAX_BROADCAST_HASHES = 4_000_000
# Maximum size of a broadcast lookup table, measured as JSON text.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
    nulls_equal: bool = False,
) -> DataFrame:
    """Join on ``keys`` and an optional extra ``condition``, keeping the key columns of ``left`` only."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    predicates = [
        (
            col(key).eqNullSafe(col(right_key))
            if nulls_equal
            else col(key) == col(right_key)
        )
        for key, right_key in right_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    return left.join(
        right.withColumnsRenamed(right_aliases), reduce(and_, predicates), how
    ).drop(*right_aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    by: Sequence[str],
    condition: Column | None = None,
    nulls_equal: bool = False,
) -> DataFrame:
    """Join two large DataFrames (inner, left, semi or anti) where ``left`` may be arbitrarily skewed.

    A hot key's rows are salted using the ``by`` columns, which should be unique within the key. Its rows
    on the right, which should be few, are replicated to each salt bucket. Other keys aren't replicated.

    Sampling reads the key and ``by`` columns of ``left`` a second time, so materialize it if it is expensive.
    """
    salted_sides = _add_salt(
        left, right, keys, build_salt_plan(left, keys, by), by, "_lane"
    )
    return join_on(
        *salted_sides,
        ["_lane", *keys],
        how,
        condition=condition,
        nulls_equal=nulls_equal,
    ).drop("_lane")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    left_id: Sequence[str],
    right_by: Sequence[str],
    condition: Column | None = None,
    thin_left: DataFrame | None = None,
) -> DataFrame:
    """Join two DataFrames (inner or left) where either or both may be arbitrarily skewed.

    Each side is salted and replicated across the other's salt buckets, so a hot key is joined in a grid
    of tasks. The ``left_id`` columns uniquely identify a row of ``left``. Both inputs are read more than once;
    pass a ``sample_by_hash`` sample of ``left`` as ``thin_left`` to skip its sampling scan.
    """
    left_plan = build_salt_plan(left, keys, left_id, thin_left)
    right_plan = build_salt_plan(right, keys, right_by)

    def salt_and_join(predicate: Column, join_type: str) -> DataFrame:
        salted_left, salted_right = _add_salt(
            left.filter(predicate),
            right.filter(predicate),
            keys,
            left_plan,
            left_id,
            "_row",
        )
        salted_right, salted_left = _add_salt(
            salted_right, salted_left, keys, right_plan, right_by, "_column"
        )
        return join_on(
            salted_left,
            salted_right,
            ["_row", "_column", *keys],
            join_type,
            condition=condition,
        ).drop("_row", "_column")

    if how == "inner" or not right_plan:
        return salt_and_join(lit(True), how)
    # A replicated row may match in another salt bucket, so unmatched rows need a separate anti join.
    is_replicated = right_plan.is_hot()
    matched = salt_and_join(is_replicated, "inner")
    unmatched = left.filter(is_replicated).join(
        matched.select(*left_id).distinct(), list(left_id), "left_anti"
    )
    return union_all(salt_and_join(~is_replicated, how), matched, unmatched)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    by: Sequence[str],
    nulls_equal: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table, broadcasting it if small enough and falling back to ``salted_join``.

    ``lookup`` is read twice, so materialize it if it is expensive.
    """
    (size_bytes,) = lookup.select(json_bytes("*")).first()
    if size_bytes > MAX_BROADCAST_BYTES:
        return salted_join(df, lookup, keys, how, by=by, nulls_equal=nulls_equal)
    return join_on(df, broadcast(lookup), keys, how, nulls_equal=nulls_equal)


def json_bytes(*columns: str) -> Column:
    """An aggregate: the size of the columns as JSON text, to be held against ``MAX_BROADCAST_BYTES``."""
    return coalesce(F.sum(octet_length(to_json(struct(*columns)))), lit(0))


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop nearly all rows whose keys aren't in ``keys_df``, without shuffling ``df``. ``keys_df`` is read twice.

    This is only an optimization before an exact join: matching rows are always kept, and if there are
    too many key hashes to broadcast, nothing is filtered.
    """
    key_hash = _hash_join_keys(df, keys_df, keys)
    hashes = keys_df.select(key_hash.alias("_digest"))
    if (
        keys_df.count() > MAX_BROADCAST_HASHES
        and (hashes := hashes.distinct()).count() > MAX_BROADCAST_HASHES
    ):
        return df
    return df.join(broadcast(hashes), key_hash == col("_digest"), "left_semi")


def restrict_to(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter like ``prefilter_by_keys``, but with no limit on the number of keys. ``df`` is read several times.

    The key hashes common to both inputs are found first. Rows are shuffled only if those are too many to broadcast.
    """
    key_hash = _hash_join_keys(df, keys_df, keys)
    tagged_keys = union_all(
        df.select(*keys, lit(1).alias("_side")),
        keys_df.select(*keys, lit(2).alias("_side")),
    )
    sides_by_hash = tagged_keys.groupBy(key_hash.alias("_digest")).agg(
        bit_or("_side").alias("_sides")
    )
    common_hashes = materialize(sides_by_hash.filter("_sides = 3").select("_digest"))
    if common_hashes.count() <= MAX_BROADCAST_HASHES:
        return df.join(
            broadcast(common_hashes), key_hash == col("_digest"), "left_semi"
        )
    hashed = df.withColumn("_digest", key_hash)
    return salted_join(
        hashed, common_hashes, ["_digest"], "left_semi", by=df.columns
    ).drop("_digest")


def split_by_key_frequency(
    left: DataFrame, right: DataFrame, keys: Sequence[str], most: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split two DataFrames into low-frequency and high-frequency keys, without shuffling their rows.

    No key (null-safe) has more than ``most`` rows across the two low-frequency parts. If there are too many
    high-frequency keys to broadcast their hashes, all keys are treated as high-frequency. Either list is
    empty if it is known to have no rows. Both inputs are read three times.
    """
    key_hash = _hash_join_keys(left, right, keys)
    key_counts = (
        union_all(*[df.select(key_hash.alias("_digest")) for df in (left, right)])
        .groupBy("_digest")
        .count()
    )
    frequent_hashes = materialize(
        key_counts.filter(col("count") > most).select("_digest")
    )
    if not (count := frequent_hashes.count()):
        return [left, right], []
    if count > MAX_BROADCAST_HASHES:
        return [], [left, right]

    def filter_sides(how: str) -> list[DataFrame]:
        return [
            df.join(broadcast(frequent_hashes), key_hash == col("_digest"), how)
            for df in (left, right)
        ]

    return filter_sides("left_anti"), filter_sides("left_semi")


def _add_salt(
    salted: DataFrame,
    replicated: DataFrame,
    keys: Sequence[str],
    plan: SaltPlan,
    by: Sequence[str],
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_column``: each ``salted`` row gets one of its key's salts, and each ``replicated`` row gets all.

    The salt is XORed with the key hash, so the join sorts on these eight bytes instead of comparing topic names.
    """
    key_hash = _hash_join_keys(salted, replicated, keys)
    if not plan:
        return salted.withColumn(salt_column, key_hash), replicated.withColumn(
            salt_column, key_hash
        )
    salted = salted.withColumn(salt_column, F.hash(*by).bitwiseAND(plan.count() - 1))
    replicated = replicated.withColumn(
        salt_column, explode(sequence(lit(0), plan.count() - 1))
    )
    salted_hash = key_hash.bitwiseXOR(col(salt_column))
    return salted.withColumn(salt_column, salted_hash), replicated.withColumn(
        salt_column, salted_hash
    )


def _hash_join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, first checking that their types match on both sides, as the hash depends on the type."""
    for key in keys:
        types = {df.schema[key].dataType.simpleString() for df in (left, right)}
        if len(types) > 1:
            raise ValueError(
                f"The join key {key} is of different types: {' and '.join(sorted(types))}"
            )
    return xxhash64(*keys)

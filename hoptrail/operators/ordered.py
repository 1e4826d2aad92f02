"""Skew-resistant running aggregates, lags, as-of lookups and range lookups.

A plain window sorts each key in a single task. Here a hot key is split into consecutive range buckets,
the window runs within each bucket, and the values it needs from other buckets are carried over.
The lookups are built on the same running aggregates, so their cost scales with the number of rows
rather than the number of pairs within range of each other.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
)

from hoptrail.functions.columns import as_column, hash_prefixed_keys
from hoptrail.functions.time import floor_to
from hoptrail.operators.hot_keys import find_hot_keys
from hoptrail.operators.joins import join_on, union_all
from hoptrail.session import materialize

Aggregate = Callable[[Column | str], Column]

# The supported aggregates, each mapped to the function that merges two partial results.
_COMBINERS = {F.sum: lambda a, b: coalesce(a + b, a, b), F.min: least, F.max: greatest}


@dataclass(frozen=True)
class WindowAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of a value, over a window frame from a key's first or last row to ``end``."""

    aggregate: Aggregate
    value: Column | str
    end: int = Window.currentRow
    backwards: bool = False

    def over(self, keys: Sequence[Column | str], order_by: Sequence[str]) -> Column:
        """Return the aggregate as a plain window expression."""
        window = Window.partitionBy(*keys).orderBy(
            *map(desc if self.backwards else asc, order_by)
        )
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, self.end)
        )


def agg_cumulative(aggregate: Aggregate, value: Column | str) -> WindowAggregate:
    """Aggregate over the preceding rows and the current row."""
    return WindowAggregate(aggregate, value)


def agg_preceding(aggregate: Aggregate, value: Column | str) -> WindowAggregate:
    """Aggregate over the preceding rows only."""
    return WindowAggregate(aggregate, value, end=-1)


def onward(aggregate: Aggregate, value: Column | str) -> WindowAggregate:
    """Aggregate over the current row and the following rows."""
    return WindowAggregate(aggregate, value, backwards=True)


def agg_overall(aggregate: Aggregate, value: Column | str) -> WindowAggregate:
    """Aggregate over all rows of the key."""
    return WindowAggregate(aggregate, value, end=Window.unboundedFollowing)


def agg_row_number() -> WindowAggregate:
    """Number the rows, starting at 1."""
    return agg_cumulative(F.sum, lit(1))


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: WindowAggregate
) -> DataFrame:
    """Add a column for each aggregate, partitioned by ``keys`` (null-safe) and sorted ascending by ``order_by``.

    The ordering must be unique within a key. Without keys, the whole table is one sequence.
    ``df`` is read three times, so materialize it unless it is a plain scan.
    """
    if not keys:
        return with_running_aggregates(
            df.withColumn("_all", lit(0)), ["_all"], order_by, **aggs
        ).drop("_all")

    bucketed = _bucket_hot_keys(df, keys, order_by)
    if bucketed is None:
        return df.withColumns(
            {
                name: agg.over(hash_prefixed_keys(keys), order_by)
                for name, agg in aggs.items()
            }
        )

    bucket_keys = [*keys, "_piece"]
    partials = bucketed.withColumns(
        {
            name: agg.over(hash_prefixed_keys(bucket_keys), order_by)
            for name, agg in aggs.items()
        }
    )
    # There is one total per bucket of a hot key, so the sample size bounds the broadcast.
    totals = (
        bucketed.filter("_is_hot")
        .groupBy(*bucket_keys)
        .agg(
            *[
                agg.aggregate(agg.value).alias(f"_total_{name}")
                for name, agg in aggs.items()
            ]
        )
    )
    carryover = totals.select(
        *bucket_keys,
        *[_aggregate_other_buckets(agg, name, keys) for name, agg in aggs.items()],
    )
    joined = join_on(
        partials, broadcast(carryover), bucket_keys, "left", nulls_equal=True
    )
    return joined.select(
        *df.columns, *[_combine_with_carryover(agg, name) for name, agg in aggs.items()]
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *columns: str,
    thin: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the preceding row with the same ``keys`` (null-safe).

    ``order_by`` must be unique within a key. ``df`` is read twice, so materialize it unless it is a plain scan,
    or pass a ``sample_by_hash`` sample of it as ``thin``.
    """

    def lag_over(*partition_keys: str) -> Column:
        return lag(struct(*columns)).over(
            Window.partitionBy(*hash_prefixed_keys(partition_keys)).orderBy(*order_by)
        )

    bucketed = _bucket_hot_keys(df, keys, order_by, thin)
    if bucketed is None:
        return df.withColumn("previous", lag_over(*keys))

    # Copy the last row of each bucket to the start of the next, where it only supplies the lag value.
    bucket_offset = explode(sequence(lit(0), col("_ends_piece").cast("int")))
    return (
        bucketed.withColumn("_echo", bucket_offset)
        .withColumn("_piece", col("_piece") + col("_echo"))
        .withColumn("previous", lag_over(*keys, "_piece"))
        .filter("_echo = 0")
        .select(*df.columns, "previous")
    )


def aggregate_as_of(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    at: str,
    **aggs: WindowAggregate,
) -> DataFrame:
    """For each probe row, aggregate the points with the same key (null-safe). Both inputs are read once.

    Both have the column ``at``. ``agg_cumulative`` covers the points at or below the probe's value, ``onward``
    those above it, and ``agg_overall`` all of them. Each aggregate's value is an expression over ``points``.
    """
    values = [
        as_column(agg.value).alias(f"_value_{name}") for name, agg in aggs.items()
    ]
    combined = union_all(
        probes.withColumn("_is_probe", lit(True)),
        points.select(*keys, at, *values, lit(False).alias("_is_probe")),
    )
    # The tiebreaker doesn't affect the result. It lets many rows with the same ``at`` be split across buckets.
    df = materialize(combined.withColumn("_tie", monotonically_increasing_id()))
    aggs = {name: replace(agg, value=f"_value_{name}") for name, agg in aggs.items()}
    return (
        with_running_aggregates(df, keys, [at, "_is_probe", "_tie"], **aggs)
        .filter("_is_probe")
        .select(*probes.columns, *aggs)
    )


def aggregate_in_range(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    at: str,
    lookback: Column | int,
    lookahead: Column | int,
    **aggregates: tuple[Aggregate, Column | str],
) -> DataFrame:
    """For each probe row, aggregate the points with the same key from ``at - lookback`` to ``at + lookahead``.

    ``at`` is an integer column in both inputs, and both bounds are inclusive. ``lookback`` and ``lookahead``
    must be constants or depend only on the keys.

    The axis is divided into bins as wide as the range, so every range is a suffix of one bin plus a
    prefix of the next. Each point is assigned to its own bin and the previous one, where a running
    aggregate in each direction gives every probe its suffix and prefix.
    """
    bin_size = lit(lookback) + lit(lookahead) + 1
    range_start = col(at) - lookback
    binned_probes = probes.withColumns(
        {
            "_cell": floor_to(range_start, bin_size),
            "_spot": pmod(range_start, bin_size) - 1,
        }
    )
    binned_points = points.withColumn(
        "_ahead", explode(array(lit(0), lit(1)))
    ).withColumns(
        {
            "_cell": floor_to(col(at), bin_size) - col("_ahead") * bin_size,
            "_spot": pmod(col(at), bin_size),
        }
    )
    window_aggs, results = {}, []
    for name, (aggregate, value) in aggregates.items():
        suffix_column = f"_tail_{name}"
        prefix_column = f"_head_{name}"
        window_aggs[suffix_column] = onward(
            aggregate, when(col("_ahead") == 0, as_column(value))
        )
        window_aggs[prefix_column] = agg_cumulative(
            aggregate, when(col("_ahead") == 1, as_column(value))
        )
        results.append(
            _COMBINERS[aggregate](col(suffix_column), col(prefix_column)).alias(name)
        )
    return aggregate_as_of(
        binned_probes, binned_points, [*keys, "_cell"], "_spot", **window_aggs
    ).select(*probes.columns, *results)


def with_range_bucket(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the bucket index ``piece``: increasing with ``order_by`` for hot keys, otherwise 0. ``df`` is read twice."""
    bucketed = _bucket_hot_keys(df, keys, order_by)
    if bucketed is None:
        return df.withColumn("piece", lit(0))
    return bucketed.select(*df.columns, col("_piece").alias("piece"))


def _bucket_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    thin: DataFrame | None = None,
) -> DataFrame | None:
    """Add ``_piece``, ``_is_hot`` and ``_ends_piece``, or return ``None`` if no key is hot.

    ``_piece`` is the bucket index: the number of the key's bucket boundaries that sort before the row.
    """
    position = struct(*order_by)
    boundaries = materialize(find_hot_keys(df, keys, position, thin))
    max_boundaries = max(
        (size for (size,) in boundaries.select(F.size("_cuts")).collect()), default=0
    )
    if not max_boundaries:
        return None

    bucketed = join_on(df, broadcast(boundaries), keys, "left", nulls_equal=True)
    bucketed = bucketed.withColumns({"_position": position, "_piece": lit(0)})
    # Unroll the binary search so that it stays in generated code and avoids copying the array.
    for bit in reversed(range(max_boundaries.bit_length())):
        step = f"IF(get(_cuts, _piece + {2**bit - 1}) < _position, {2**bit}, 0)"
        bucketed = bucketed.withColumn("_piece", expr(f"_piece + {step}"))
    flags = {
        "_is_hot": isnotnull("_cuts"),
        "_ends_piece": expr("get(_cuts, _piece) <=> _position"),
    }
    return bucketed.withColumns(flags).drop("_cuts", "_position")


def _aggregate_other_buckets(
    agg: WindowAggregate, name: str, keys: Sequence[str]
) -> Column:
    end = agg.end if agg.end == Window.unboundedFollowing else -1
    return (
        replace(agg, value=f"_total_{name}", end=end)
        .over(keys, ["_piece"])
        .alias(f"_carried_{name}")
    )


def _combine_with_carryover(agg: WindowAggregate, name: str) -> Column:
    combine = (
        coalesce if agg.end == Window.unboundedFollowing else _COMBINERS[agg.aggregate]
    )
    return combine(col(f"_carried_{name}"), col(name)).alias(name)

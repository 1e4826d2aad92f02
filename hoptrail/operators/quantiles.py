"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from hoptrail.operators.ordered import (
    agg_overall,
    with_running_aggregates,
    agg_cumulative,
)
from hoptrail.session import materialize


def rank_values(
    df: DataFrame, keys: Sequence[str], value_column: str, weight: str | None = None
) -> DataFrame:
    """Return one ranked row per key and distinct value, to be aggregated by key with ``percentile``.

    ``copies`` is the value's frequency, ``rank`` the number of non-null values at or below it, and
    ``ranked`` the key's total non-null count. ``weight`` optionally names a column of frequency weights.
    """
    frequency = count("*") if weight is None else F.sum(weight)
    counts = materialize(df.groupBy(*keys, value_column).agg(frequency.alias("copies")))
    non_null_count = when(isnotnull(value_column), col("copies"))
    return with_running_aggregates(
        counts,
        keys,
        [value_column],
        rank=agg_cumulative(F.sum, non_null_count),
        ranked=agg_overall(F.sum, non_null_count),
    )


def percentile(value_column: str, percent: int) -> Column:
    """Aggregate ``rank_values`` output to the value at rank ``ceil(percent% of n)``, without interpolation."""
    return F.min(when(col("rank") * 100 >= col("ranked") * percent, col(value_column)))

"""Select the top N rows per group.

Spark applies a limit on ``row_number`` in every map task before the shuffle, so only a few
candidate rows are shuffled, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from hoptrail.functions.columns import hash_prefixed_keys


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rank_column``."""
    row_number = F.row_number().over(
        Window.partitionBy(*hash_prefixed_keys(keys)).orderBy(*order_by)
    )
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key; nulls sort lowest."""
    return first_per_key(df, keys, [desc(column) for column in order_by])

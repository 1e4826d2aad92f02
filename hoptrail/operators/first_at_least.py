"""Search a sequence from many start indexes at once for the first value at or above a threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, get, lit, sort_array, struct

from hoptrail.operators.joins import salted_join, union_all
from hoptrail.session import materialize

BLOCK_SIZE = 256


def find_first_at_least(
    searches: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``found`` to each search: the first matching entry with the same key (null-safe), or null.

    ``entries`` has the columns ``index`` (zero-based within each key), ``value`` and ``item``.
    An entry matches if ``index >= start`` and ``value >= need``. The ``by`` columns uniquely
    identify a search. ``searches`` is read twice.

    Entries are grouped into blocks of bounded size. Each search scans its starting block; if nothing
    matches, a recursive call finds the first later block whose maximum meets the threshold. A search
    therefore scans only a few blocks, regardless of the distance to its match.
    """
    blocks = materialize(
        entries.groupBy(*keys, expr(f"index div {block_size}").alias("_block")).agg(
            sort_array(collect_list(struct("index", "value", "item"))).alias(
                "_entries"
            ),
            F.max("value").alias("value"),
        )
    )
    start_block = expr(f"start div {block_size}")

    def search_start_block(df: DataFrame) -> DataFrame:
        block_searches = df.withColumn("_block", start_block)
        joined = salted_join(
            block_searches,
            blocks.drop("value"),
            [*keys, "_block"],
            "left",
            by=by,
            nulls_equal=True,
        )
        matches = F.filter(
            "_entries",
            lambda e: (e["index"] >= col("start")) & (e["value"] >= col("need")),
        )
        return joined.select(*searches.columns, get(matches, 0).alias("found"))

    initial_results = materialize(search_start_block(searches))
    unmatched = initial_results.filter("found IS NULL").drop("found")
    if unmatched.isEmpty() or blocks.filter("_block > 0").isEmpty():
        return initial_results

    block_maxima = blocks.select(
        *keys, col("_block").alias("index"), "value", lit(0).alias("item")
    )
    block_matches = find_first_at_least(
        unmatched.withColumn("start", start_block + 1),
        block_maxima,
        keys,
        by,
        block_size,
    )
    # Every entry in a later block is past the original start, so the search can resume at the block's first index.
    resumed_searches = block_matches.withColumn(
        "start", col("found.index") * block_size
    ).drop("found")
    return union_all(
        initial_results.filter("found IS NOT NULL"),
        materialize(search_start_block(resumed_searches)),
    )

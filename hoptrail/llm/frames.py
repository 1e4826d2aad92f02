"""DataFrame helpers shared across operators. None of them runs Python on the executors."""

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)

from hoptrail.operators.joins import union_all

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum number of consecutive rows per chunk in a prefix scan.
SCAN_CHUNK_SIZE = 1 << 15


def valid_text(col_name: str = "text") -> Column:
    """Return the text column with malformed UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(col_name)


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(valid_text(col_name), lit(""))


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving their order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def stash_input_columns(
    df: DataFrame, replaced_cols: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Select ``columns`` and pack all input columns except ``replaced_cols`` into the ``row`` struct.

    An operator can then add intermediate columns without name collisions, and end with ``select("row.*", ...)``.
    """
    return df.drop(*replaced_cols).select(struct("*").alias("row"), *columns)


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: Column | str) -> DataFrame:
    """Sample up to ``max_rows`` rows with the smallest hashes of ``key_cols``, independent of partitioning.

    Rows are prefiltered by hash so that the total task output is only slightly larger than the sample.
    """
    hash_range = 1 << 40
    key_hash = pmod(xxhash64(*key_cols), lit(hash_range))
    fraction = (1.25 * max_rows + 50) / max(df.count(), 1)
    return df.filter(key_hash < fraction * hash_range).orderBy(key_hash).limit(max_rows)


def with_prefix_scan(
    df: DataFrame,
    key: str,
    index: str,
    scans: Mapping[str, tuple[Callable[[str], Column], str]],
    chunk: int = SCAN_CHUNK_SIZE,
) -> DataFrame:
    """For each entry in ``scans``, add a running aggregate over rows with the same ``key`` and a smaller ``index``.

    The aggregate must be able to merge its own partial results, like ``sum`` or ``max``. It is null for a key's
    first row. Rows are scanned in chunks of consecutive indexes, each preceded by a carry row that aggregates all
    earlier chunks, so only the chunk totals are shuffled to a single task. ``df`` is read twice.
    """

    def build_scan(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(column).over(preceding_window)
            for name, (agg_fn, column) in scans.items()
        }

    chunked = df.withColumn("_chunk", floor(col(index) / chunk))
    totals = chunked.groupBy(key, "_chunk").agg(
        *(agg_fn(column).alias(column) for agg_fn, column in scans.values())
    )
    carry_exprs = build_scan(Window.partitionBy(key).orderBy("_chunk"))
    carries = totals.select(
        key,
        "_chunk",
        *(carry_exprs[name].alias(column) for name, (_, column) in scans.items()),
    )
    window = Window.partitionBy(key, "_chunk").orderBy(asc_nulls_first(index))
    return (
        union_all(chunked, carries)
        .withColumns(build_scan(window))
        .filter(col(index).isNotNull())
        .drop("_chunk")
    )

"""Small helpers for building column expressions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, shiftright, xxhash64
from pyspark.sql.types import StructType


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, regardless of how many downstream filters reference it.

    Catalyst pushes a filter below the projection that defines its column by inlining the column's
    expression, which doubles the cost of parsing a date or a record. It does not inline generators,
    and this one yields exactly one row. Filters on other columns are still pushed down to the scan.
    """
    return explode(array(expr))


def hash_prefixed_keys(keys: Sequence[str]) -> list[Column | str]:
    """Prefix window keys with their hash, so sorting compares eight bytes instead of strings with common prefixes."""
    return [xxhash64(*keys), *keys]


def isin_large(column: str, values: Iterable[int]) -> Column:
    """Build an ``isin`` filter for many integers, sent to the JVM as one SQL string instead of one call per value."""
    in_list = ", ".join(f"{value:d}L" for value in values)
    return F.expr(f"{column} IN ({in_list})") if in_list else lit(False)


def offset_bucket(offset_col: str = "record_offset") -> Column:
    """Return a bucket id per 4,096 consecutive offsets of a partition, which are usually read at about the same time."""
    return xxhash64("topic", "partition_no", shiftright(offset_col, 12))


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema``, filling any that are missing from ``df`` with nulls."""
    missing = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in df.columns
    }
    return df.withColumns(missing).select(*schema.fieldNames())

"""Stream time: the maximum ``record_ts`` among the traces that have arrived so far.

Lateness and expiry are measured against stream time rather than the wall clock, so replaying a
topic gives the same results as the live run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptrail.operators.ordered import (
    aggregate_as_of,
    with_running_aggregates,
    agg_cumulative,
)


def with_stream_time(traces: DataFrame) -> DataFrame:
    """Add ``stream_time``, the running maximum of ``record_ts`` in arrival order. ``traces`` is read three times."""
    return with_running_aggregates(
        traces, [], ["seq"], stream_time=agg_cumulative(F.max, "record_ts")
    )


def lookup_stream_time(df: DataFrame, traces: DataFrame) -> DataFrame:
    """Add the ``stream_time`` of ``traces`` to ``df``, as of each row's seq."""
    return aggregate_as_of(
        df, traces, [], "seq", stream_time=agg_cumulative(F.max, "record_ts")
    )

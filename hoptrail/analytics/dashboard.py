"""Dashboard panel reports, combined into one long-format table that any charting tool can read."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, left, lit, struct, to_json

from hoptrail.analytics import latency, rereads, search
from hoptrail.functions.time import HOUR, period_start
from hoptrail.operators.joins import union_all
from hoptrail.operators.traces import with_trace_ts
from hoptrail.session import materialize


@dataclass(frozen=True)
class Panel:
    """A report and its dimension columns (``labels``). All other columns are metrics.

    Unless ``needs_documents`` is set, the report runs on the shared output of ``aggregate_hourly``.
    """

    report: Callable[[DataFrame], DataFrame]
    labels: tuple[str, ...]
    needs_documents: bool = False


PANELS = {
    "documents": Panel(
        lambda index: search.count_documents({search.ENRICHED_INDEX: index}),
        ("index_name", "kind"),
    ),
    "traffic": Panel(latency.hourly_traffic, ("topic", "hour_start")),
    "latency": Panel(latency.hourly_summary, ("hour_start", "topic", "group_id")),
    "latency_histogram": Panel(latency.histogram, ("trace_type", "topic", "from_ms")),
    "latency_drill_down": Panel(
        latency.rollup, ("level_name", "trace_type", "topic", "partition_no")
    ),
    "slowest": Panel(
        latency.slowest,
        (
            "trace_type",
            "topic",
            "rank_no",
            "trace_id",
            "partition_no",
            "record_offset",
            "correlation_id",
            "client_id",
        ),
        needs_documents=True,
    ),
    "incidents": Panel(latency.incidents, ("group_id", "start_hour")),
    "over_consumption": Panel(
        rereads.daily_rate, ("trace_day", "topic", "group_id"), needs_documents=True
    ),
}


def aggregate_hourly(index: DataFrame) -> DataFrame:
    """Pre-aggregate the index by hour, counting documents that differ only in ids and offsets as ``copies``."""
    hour = period_start("trace_ts", HOUR).alias("trace_ts")
    id_marker = left("trace_id", lit(0)).alias("trace_id")
    grouped = with_trace_ts(index).groupBy(
        "trace_type",
        "topic",
        "partition_no",
        "group_id",
        "duration_ms",
        hour,
        id_marker,
    )
    return grouped.agg(count("*").alias("copies"))


def build_dashboard_points(index: DataFrame) -> DataFrame:
    """Return the data points of all panels as ``panel``, ``labels`` (a JSON object), ``metric`` and ``value``."""
    hourly_counts = materialize(aggregate_hourly(index))
    points = [
        _build_panel_points(
            name, panel, index if panel.needs_documents else hourly_counts
        )
        for name, panel in PANELS.items()
    ]
    return union_all(*points)


def _build_panel_points(name: str, panel: Panel, index: DataFrame) -> DataFrame:
    report = panel.report(index)
    metrics = [column for column in report.columns if column not in panel.labels]
    labels = to_json(
        struct(*panel.labels), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    values = [col(metric).cast("double") for metric in metrics]
    wide = report.select(lit(name).alias("panel"), labels.alias("labels"), *values)
    return wide.unpivot(["panel", "labels"], metrics, "metric", "value")

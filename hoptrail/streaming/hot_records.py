"""Poison record detection using a heavy-hitters sketch with a fixed number of counters per topic.

The counters form a Misra-Gries summary, merged with each batch as in Agarwal et al., "Mergeable
Summaries" (2012). With k counters, a count is never overestimated, and is underestimated by at most
1 / (k + 1) of the topic's reads.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, inline, struct, when

from hoptrail.model import CONSUME, OFFSET_KEYS
from hoptrail.operators.joins import union_all
from hoptrail.operators.ranking import top_per_key
from hoptrail.operators.traces import has_offset_keys, is_type
from hoptrail.session import materialize
from hoptrail.sinks.tables import SnapshotTable
from hoptrail.streaming.runtime import Pipeline, Stage

_RECORD_KEYS = ["partition_no", "record_offset"]
_SUMMARY_SCHEMA = "topic string, reads bigint, counters array<struct<partition_no:int,record_offset:bigint,reads:bigint>>"


def build_hot_records_pipeline(
    traces: DataFrame, folder: str, min_share: float = 0.01
) -> Pipeline:
    """Build a pipeline that finds records accounting for more than ``min_share`` of their topic's reads.

    ``traces`` is a stream of valid traces. There are no false negatives. Counts may be underestimated by up to
    a quarter of the threshold, so records just below it may also be reported.
    """
    num_counters = round(4 / min_share)
    summary_table = SnapshotTable(
        traces.sparkSession, f"{folder}/summaries", _SUMMARY_SCHEMA
    )

    def process_batch(reads: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(
            reads.groupBy(*OFFSET_KEYS).agg(count("*").alias("reads"))
        )
        summary_table.replace(
            _merge_summaries(
                summary_table.read(before=batch_id), batch_counts, num_counters
            ),
            batch_id,
        )

    def get_hot_records() -> DataFrame:
        candidates = summary_table.read().select(
            "topic", col("reads").alias("topic_consumes"), inline("counters")
        )
        upper_bound = col("reads") + col("topic_consumes") / (num_counters + 1)
        hot_records = candidates.filter(upper_bound > min_share * col("topic_consumes"))
        return hot_records.selectExpr(
            *OFFSET_KEYS, "reads AS consumes", "topic_consumes"
        )

    consumed_offsets = traces.filter(is_type(CONSUME) & has_offset_keys()).select(
        *OFFSET_KEYS
    )
    return Pipeline(
        folder, [Stage("hot_records", consumed_offsets, process_batch)], get_hot_records
    )


def _merge_summaries(
    summaries: DataFrame, batch_counts: DataFrame, num_counters: int
) -> DataFrame:
    """Merge a batch's exact counts into the per-topic summaries."""
    merged_counts = (
        union_all(batch_counts, summaries.select("topic", inline("counters")))
        .groupBy(*OFFSET_KEYS)
        .agg(F.sum("reads").alias("reads"))
    )
    top_counts = top_per_key(
        merged_counts,
        ["topic"],
        [desc("reads"), *_RECORD_KEYS],
        num_counters + 1,
        "rank",
    )
    # Subtract the (k + 1)-th largest count from every counter, so at most k stay positive.
    decrement = F.max(when(col("rank") > num_counters, col("reads")).otherwise(0)).over(
        Window.partitionBy("topic")
    )
    retained_counts = top_counts.withColumn("reads", col("reads") - decrement).filter(
        "reads > 0"
    )
    totals_and_counters = union_all(
        summaries.select("topic", "reads"),
        batch_counts.select("topic", "reads"),
        retained_counts.select(
            "topic", struct(*_RECORD_KEYS, "reads").alias("counter")
        ),
    )
    return totals_and_counters.groupBy("topic").agg(
        F.sum("reads").alias("reads"), collect_list("counter").alias("counters")
    )

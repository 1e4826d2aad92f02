"""Per-partition read progress for the message topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hoptrail.functions.columns import offset_bucket
from hoptrail.model import PARTITION_KEYS, OFFSET_KEYS
from hoptrail.operators.joins import union_all
from hoptrail.operators.messages import filter_subscribed, value_bytes
from hoptrail.rules import DEFAULT_RULES, Rules
from hoptrail.session import materialize
from hoptrail.sinks.tables import KeyedTable, SnapshotTable
from hoptrail.streaming.runtime import Pipeline, Stage

_PROGRESS_SCHEMA = (
    "topic string, partition_no int, messages bigint, first_offset bigint, last_offset bigint,"
    " missing_offsets bigint, value_bytes bigint, last_ts timestamp"
)
# Seen offsets are stored as a bitmap in which each word covers 64 consecutive offsets.
_BITMAP_WORD_KEYS = [*PARTITION_KEYS, "word"]
_BITMAP_WORD_SCHEMA = "topic string, partition_no int, word bigint, bits bigint"


def build_read_progress_pipeline(
    messages: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> Pipeline:
    """Build a pipeline that tracks read progress and the number of missing offsets per subscribed partition.

    Each message is counted once, even if it is redelivered or arrives late. This costs about one bit per message.
    """
    spark = messages.sparkSession
    progress_table = SnapshotTable(spark, f"{folder}/partitions", _PROGRESS_SCHEMA)
    bitmap_table = KeyedTable(
        spark,
        f"{folder}/offsets",
        _BITMAP_WORD_SCHEMA,
        _BITMAP_WORD_KEYS,
        compact_every=10,
        cell=offset_bucket("word"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bitmap_exprs = [
            "shiftright(record_offset, 6) AS word",
            "shiftleft(1L, int(record_offset & 63)) AS bit",
        ]
        incoming = materialize(batch_df.distinct().selectExpr("*", *bitmap_exprs))
        joined = incoming.join(
            bitmap_table.lookup(incoming, _BITMAP_WORD_KEYS, before=batch_id),
            _BITMAP_WORD_KEYS,
            "left",
        ).fillna(0, ["bits"])
        new_messages = materialize(joined.filter("(bits & bit) = 0"))
        bitmap_table.upsert(
            new_messages.groupBy(*_BITMAP_WORD_KEYS).agg(
                expr("bit_or(bits | bit)").alias("bits")
            ),
            batch_id,
        )
        progress_table.replace(
            _update_progress(progress_table.read(before=batch_id), new_messages),
            batch_id,
        )
        bitmap_table.discard(bitmap_table.superseded())

    message_sizes = filter_subscribed(messages, rules).select(
        *OFFSET_KEYS, "record_ts", value_bytes().alias("value_bytes")
    )
    return Pipeline(
        folder, [Stage("partitions", message_sizes, process_batch)], progress_table.read
    )


def _update_progress(progress: DataFrame, new_messages: DataFrame) -> DataFrame:
    """Merge new messages into the per-partition progress metrics."""
    increments = new_messages.selectExpr(
        *PARTITION_KEYS,
        "1 AS messages",
        "record_offset AS first_offset",
        "record_offset AS last_offset",
        "value_bytes",
        "record_ts AS last_ts",
    )
    return (
        union_all(progress, increments)
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("value_bytes").alias("value_bytes"),
            F.max("last_ts").alias("last_ts"),
        )
        .withColumn(
            "missing_offsets", expr("last_offset - first_offset + 1 - messages")
        )
    )

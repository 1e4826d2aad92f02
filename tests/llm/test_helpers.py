"""Tests for the Arrow batch and DataFrame helpers shared by the operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hoptrail.llm.batches import (
    to_binary_array,
    get_byte_buffers,
    slice_by_bytes,
    rebatch_by_key,
)
from hoptrail.llm.frames import bounded_sample, text_or_empty, with_prefix_scan
from tests.support import collect_sorted_rows


def test_slice_by_bytes_covers_all_texts_and_splits_after_oversized_text():
    texts = pa.array(["ab", None, "cd", "x" * 50, "", "e"])
    assert slice_by_bytes(texts, 10) == [slice(0, 4), slice(4, 6)]
    assert slice_by_bytes(texts[:0]) == [slice(0, 0)]


def test_byte_buffers_of_sliced_array_round_trip():
    assert to_binary_array(
        *get_byte_buffers(pa.array(["skip", "é", "", "yz"])[1:])
    ).to_pylist() == ["é".encode(), b"", b"yz"]


def test_rebatch_by_key_keeps_each_key_in_one_batch():
    input_keys = [[1, 1], [1], [], [1, 2, 3], [3], [4], [5, 5]]
    batches = [
        pa.record_batch({"key": np.array(keys, np.int64)}) for keys in input_keys
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")
    ]
    assert rebatched_keys == [[1, 1, 1, 1, 2], [3, 3], [4], [5, 5]]


def test_prefix_scan_carries_results_across_chunks(spark):
    rows = [("a", index, index % 5) for index in (0, 1, 2, 4, 9, 10, 11)] + [
        ("b", 7, 3)
    ]
    scans = {"total": (F.sum, "x"), "peak": (F.max, "y")}
    df = spark.createDataFrame(rows, "key string, i long, x long").withColumn(
        "y", col("x")
    )
    preceding = {
        (key, i): [x for other_key, j, x in rows if other_key == key and j < i]
        for key, i, _ in rows
    }
    expected = [
        (*row_key, sum(values) if values else None, max(values, default=None))
        for row_key, values in preceding.items()
    ]
    assert (
        collect_sorted_rows(
            with_prefix_scan(df, "key", "i", scans, chunk=3),
            "key",
            "i",
            "total",
            "peak",
        )
        == expected
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_sorted_rows(
            bounded_sample(spark.range(5000, numPartitions=partitions), 30, "id")
        )
        for partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 30
    assert bounded_sample(spark.range(3), 30, "id").count() == 3


def test_text_or_empty_replaces_invalid_utf8_and_nulls(spark):
    # The second byte is deliberately invalid UTF-8.
    texts_df = spark.sql("SELECT CAST(x'61FF' AS string) AS text UNION ALL SELECT NULL")
    assert collect_sorted_rows(texts_df.select(text_or_empty())) == [
        ("",),
        ("a\ufffd",),
    ]

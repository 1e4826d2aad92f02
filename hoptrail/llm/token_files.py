"""Per-document token counts for flat, unindexed token files delimited by an end-of-document id."""

from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    struct,
    transform,
    when,
)

from hoptrail.llm.batches import Batches, map_batches
from hoptrail.llm.frames import with_prefix_scan
from hoptrail.session import materialize


@dataclass(frozen=True)
class TokenFormat:
    """Token file format and read settings.

    Attributes:
        separator: End-of-document token id.
        dtype: NumPy dtype of a token id.
        block_tokens: Number of token ids a task holds in memory at a time.
    """

    separator: int
    dtype: str = "<u2"
    block_tokens: int = 1 << 22


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and ``length`` in bytes of each file in a directory or matching a glob pattern."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def count_tokens(files: DataFrame, token_format: TokenFormat) -> DataFrame:
    """Count the tokens of each document in ``files`` (``path``, ``length``). Files may be of any size.

    Returns one row per document with ``path``, ``ordinal`` (zero-based index in the file), ``start`` (token offset),
    ``n_tokens`` (excluding the separator) and ``terminated`` (false for tokens after the file's last separator).

    Files are split into blocks that are scanned in parallel. A prefix scan then gives each block the number of
    preceding documents and the start offset of the document that continues into it, which may span many blocks.

    Adjacent separators produce an empty document. Files are deduplicated by path. Empty files, rows with a null,
    trailing bytes that don't form a complete token id, and extra columns are ignored.
    """
    token_count = expr(
        f"max(length) div {np.dtype(token_format.dtype).itemsize}"
    ).alias("tokens")
    file_sizes = (
        files.filter("path IS NOT NULL")
        .groupBy("path")
        .agg(token_count)
        .filter("tokens > 0")
    )
    blocks = file_sizes.withColumn(
        "block",
        explode(expr(f"sequence(0L, (tokens - 1) div {token_format.block_tokens})")),
    )
    # The rows are tiny but expensive to process, so set an explicit partition count that Spark won't coalesce.
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "path string, tokens long, block long, ends array<long>"
    scanned = materialize(
        map_batches(
            blocks.repartition(num_partitions),
            lambda batches: _find_separators(batches, token_format),
            schema,
        )
    )

    summaries = scanned.selectExpr(
        "path", "block", "size(ends) AS ended", "array_max(ends) + 1 AS next_start"
    )
    scans = {"earlier": (F.sum, "ended"), "open_start": (F.max, "next_start")}
    with_offsets = scanned.join(
        with_prefix_scan(summaries, "path", "block", scans), ["path", "block"]
    ).fillna(0, [*scans])

    is_last_block = (col("block") + 1) * token_format.block_tokens >= col("tokens")
    has_trailing_tokens = is_last_block & (
        coalesce("next_start", "open_start") < col("tokens")
    )
    ends = when(has_trailing_tokens, array_append("ends", col("tokens"))).otherwise(
        col("ends")
    )
    documents = transform(
        ends,
        lambda end, index: struct(
            (col("earlier") + index).alias("ordinal"),
            coalesce(get("ends", index - 1) + 1, "open_start").alias("start"),
            end.alias("end"),
        ),
    )
    return with_offsets.select("path", "tokens", inline(documents)).selectExpr(
        "path",
        "ordinal",
        "start",
        "end - start AS n_tokens",
        "end < tokens AS terminated",
    )


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and the path within it."""
    return FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _find_separators(batches: Batches, token_format: TokenFormat) -> Batches:
    """Add an ``ends`` column with the token offsets of each block's separators within the file."""
    itemsize = np.dtype(token_format.dtype).itemsize
    for batch in batches:
        for index, block in enumerate(batch.to_pylist()):
            start = block["block"] * token_format.block_tokens
            filesystem, path = resolve_filesystem(block["path"])
            with filesystem.open_input_file(path) as file:
                data = file.read_at(
                    min(token_format.block_tokens, block["tokens"] - start) * itemsize,
                    start * itemsize,
                )
            ends = start + np.flatnonzero(
                np.frombuffer(data, token_format.dtype) == token_format.separator
            )
            yield batch[index : index + 1].append_column(
                "ends", pa.array([ends], pa.list_(pa.int64()))
            )

"""Pack documents into fixed-length training sequences, splitting only those longer than one sequence."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from hoptrail.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    prepare_workers,
    slice_by_bytes,
)
from hoptrail.llm.bins import (
    best_fit_decreasing,
    bin_lower_bound,
    bin_lower_bound_from_counts,
)
from hoptrail.llm.frames import stash_input_columns, text_or_empty
from hoptrail.llm.tokens import default_tokenizer_file, worker_encoder
from hoptrail.operators.joins import union_all
from hoptrail.session import materialize

TEXT_BYTES_PER_SLICE = 2 << 20
_PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, is_open boolean"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        end_id: Id of the EOS token appended to every document.
        partition_items: Approximate number of chunks packed together by one task. Larger values reduce padding
            but use more memory.
        exchanges: Maximum number of reshuffle-and-repack rounds for partitions that exceed their lower bound.
    """

    capacity: int = 1024
    end_id: int = 2
    partition_items: int = 50_000
    exchanges: int = 3


@dataclass(frozen=True)
class OptimalityCertificate:
    """A packing's number of ``sequences`` and a lower bound (``fewest``) for any packing of the same chunks."""

    sequences: int
    fewest: int

    @property
    def gap(self) -> int:
        """Upper bound on the number of sequences a better packing could save. Zero means the packing is optimal."""
        return self.sequences - self.fewest


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Split documents with ``tokenize_and_chunk`` and assign the chunks to sequences with ``pack_chunks``."""
    return pack_chunks(tokenize_and_chunk(docs, config, tokenizer_file), config)


def tokenize_and_chunk(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append the EOS token, and split the result into chunks of at most ``capacity`` tokens.

    Every chunk after a document's first is full length. Returns ``doc_id``, ``piece`` (zero-based chunk index),
    ``start`` (token offset in the document), ``length`` and ``ids`` (token ids as little-endian uint32).

    A null or empty text produces one chunk containing only the EOS token. Every row is treated as a document,
    including duplicates and rows with null ids. Other columns are ignored.
    """
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    capacity = config.capacity

    def chunk_documents(batches: Batches) -> Batches:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], TEXT_BYTES_PER_SLICE):
                token_ids, offsets = worker_encoder(tokenizer_file).encode(
                    batch["text"][rows], config.end_id
                )
                doc_lengths = np.diff(offsets)
                chunk_counts = -(-doc_lengths // capacity)
                doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
                chunk_idx = (
                    np.arange(len(doc_idx)) - lengths_to_offsets(chunk_counts)[doc_idx]
                )
                end = (
                    doc_lengths[doc_idx]
                    - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
                )
                start = np.maximum(end - capacity, 0)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_idx),
                        "piece": chunk_idx.astype(np.int32),
                        "start": start,
                        "length": end - start,
                        "ids": to_binary_array(
                            token_ids, lengths_to_offsets(end - start)
                        ),
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_batches(
        texts,
        chunk_documents,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence. ``length`` must be in [1, capacity].

    Chunks are hash-partitioned and packed with best-fit decreasing. A partition whose sequence count equals its
    lower bound is provably optimal and is finalized. The others keep their full sequences, and the rest are
    reshuffled into new partitions and repacked. A new packing is accepted only if it uses fewer sequences.
    Packing uses only the lengths; other columns are joined back at the end.

    Duplicate rows are packed separately, and empty input gives empty output. Existing ``sequence_id`` and
    ``offset`` columns are replaced. Sequence ids are not consecutive.
    """
    item_id = monotonically_increasing_id().alias("item")
    items = materialize(
        stash_input_columns(
            chunks, ["sequence_id", "offset"], item_id, col("length").cast("long")
        )
    )
    is_full = col("length") == config.capacity
    singletons = items.select(
        "*", col("item").alias("sequence_id"), lit(0).cast("long").alias("offset")
    )
    placements = _assign_sequences(
        singletons.filter(~is_full).drop("row"), config
    ).select("item", "sequence_id", "offset")
    packed = items.filter(~is_full).join(placements, "item")
    return union_all(singletons.filter(is_full), packed).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``length``, ordered ``doc_ids`` and unpadded token ``ids``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.select(
        "sequence_id",
        "length",
        col("parts.doc_id").alias("doc_ids"),
        token_ids.alias("ids"),
    )


def check_optimality(
    packed: DataFrame, config: PackingConfig = PackingConfig()
) -> OptimalityCertificate:
    """Compare the sequence count across all partitions with its lower bound, collecting only a length histogram."""
    sequence_count = count_if(col("offset") == 0).alias("openers")
    histogram = (
        packed.groupBy("length")
        .agg(count("*").alias("pieces"), sequence_count)
        .toArrow()
        .sort_by("length")
    )
    lengths, chunk_counts, sequence_counts = (
        column.to_numpy() for column in histogram.columns
    )
    return OptimalityCertificate(
        int(sequence_counts.sum()),
        bin_lower_bound_from_counts(lengths, chunk_counts, config.capacity),
    )


def _assign_sequences(pending: DataFrame, config: PackingConfig) -> DataFrame:
    """Improve an initial packing (``item``, ``length``, ``sequence_id``) by repeatedly reshuffling and repacking."""

    def repack(partition: pa.Table) -> pa.Table:
        return _repack(partition, config.capacity)

    prepare_workers(pending.sparkSession)
    finalized: list[DataFrame] = []
    num_pending = pending.count()
    for iteration in range(config.exchanges + 1):
        if num_pending == 0:
            break
        num_partitions = math.ceil(num_pending / config.partition_items)
        partitioned = pending.withColumn(
            "partition",
            pmod(xxhash64("sequence_id", lit(iteration)), lit(num_partitions)),
        )
        observation = Observation()
        placements = partitioned.groupBy("partition").applyInArrow(
            repack, _PLACEMENT_SCHEMA
        )
        placements = materialize(
            placements.observe(observation, count_if("is_open").alias("items"))
        )
        finalized.append(placements.filter("NOT is_open"))
        pending = placements.filter("is_open")
        num_pending = observation.get["items"]
        if num_partitions == 1:
            break
    return union_all(*finalized, pending)


def _repack(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition of whole sequences, keeping the new packing only if it uses fewer sequences.

    If the count still exceeds the lower bound, sequences with spare capacity are marked ``is_open``.
    """
    partition = partition.sort_by([("length", "descending"), ("item", "ascending")])
    items, lengths, current_ids = (
        partition[name].to_numpy() for name in ("item", "length", "sequence_id")
    )
    repacked_ids = items[best_fit_decreasing(lengths, capacity)]
    sequence_ids = min(current_ids, repacked_ids, key=lambda ids: len(np.unique(ids)))

    order = np.argsort(sequence_ids, kind="stable")
    items = items[order]
    lengths = lengths[order]
    sequence_ids = sequence_ids[order]
    _, sequence_starts, sequence_idx = np.unique(
        sequence_ids, return_index=True, return_inverse=True
    )
    offsets = lengths_to_offsets(lengths)[:-1]
    has_gap = len(sequence_starts) > bin_lower_bound(lengths, capacity)
    has_capacity = np.add.reduceat(lengths, sequence_starts) < capacity
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets - offsets[sequence_starts][sequence_idx],
            "is_open": has_gap & has_capacity[sequence_idx],
        }
    )

"""Convert texts to sorted arrays of hashed word shingles, using a corpus-wide order that puts rare shingles first."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from hoptrail.llm.batches import (
    Batches,
    to_numpy_arrays,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    slice_by_bytes,
)

# Shingles are counted in cells (hash buckets), indexed by this many leading bits of their hashes.
CELL_BITS = 18
NUM_CELLS = 1 << CELL_BITS
# Per-task counts are aggregated in this many slabs (contiguous ranges of cells).
NUM_SLABS = 256
TEXT_BYTES_PER_SLICE = 1 << 20

_CELL_SHIFT = np.uint64(64 - CELL_BITS)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    for text_slice in slice_by_bytes(texts, TEXT_BYTES_PER_SLICE):
        word_hashes, offsets = _hash_words(texts[text_slice])
        shingles = _combine_word_hashes(word_hashes, width)
        for start, stop in zip(offsets, offsets[1:]):
            if stop - start >= width:
                yield shingles[start : stop - width + 1]
            else:
                yield _combine_word_hashes(
                    word_hashes[start:stop], max(stop - start, 1)
                )


def sorted_unique(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_hashes = np.sort(hashes)
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )


@dataclass(frozen=True)
class ShingleOrder:
    """A one-to-one remapping of shingle hashes that sorts shingles in lower-count cells first.

    Attributes:
        flips: For each cell, the XOR mask that maps its index to its rank.
        last_rare: The largest remapped hash considered rare. Larger ones fall in cells with more than twice the
            mean count, and only those can be very frequent.
    """

    flips: np.ndarray
    last_rare: np.uint64

    @classmethod
    def of(cls, texts: DataFrame, width: int) -> "ShingleOrder":
        """Build the order from the shingles of ``text``, collecting one count per cell regardless of corpus size."""
        cell_counts = _count_shingles_per_cell(texts, width)
        ranks = np.argsort(np.argsort(cell_counts, kind="stable"))
        num_rare_cells = int(
            np.count_nonzero(cell_counts <= 2 * cell_counts.mean() + 2)
        )
        xor_masks = (ranks ^ np.arange(NUM_CELLS)).astype(np.uint64) << _CELL_SHIFT
        return cls(xor_masks, np.uint64((num_rare_cells << int(_CELL_SHIFT)) - 1))

    def sets(self, texts: pa.Array, width: int) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes, remapped and sorted."""
        for hashes in hash_shingles(texts, width):
            yield sorted_unique(hashes ^ self.flips[_hashes_to_cells(hashes)])


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, list[int]]:
    """Return a flat array of word hashes and each text's offset into it."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    vocab = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        words.indices.to_numpy()
    ]
    # Leading or trailing whitespace produces an empty token.
    is_word = hashes != xxhash.xxh3_64_intdigest(b"")
    return (
        hashes[is_word],
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()].tolist(),
    )


def _combine_word_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    num_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:num_shingles]
    for offset in range(1, width):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + num_shingles]
    return hashes


def _hashes_to_cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> _CELL_SHIFT).view(np.int64)


def _count_shingles_per_cell(texts: DataFrame, width: int) -> np.ndarray:
    def to_record_batch(cell_counts: np.ndarray) -> pa.RecordBatch:
        slabs = cell_counts.reshape(NUM_SLABS, -1)
        non_empty_ids = np.flatnonzero(slabs.any(axis=1))
        counts = to_binary_array(
            slabs[non_empty_ids].ravel(),
            np.arange(len(non_empty_ids) + 1) * slabs.shape[1],
        )
        return pa.record_batch({"slab": non_empty_ids, "loads": counts})

    def sum_counts(batches: Batches) -> np.ndarray:
        cell_counts = np.zeros((NUM_SLABS, NUM_CELLS // NUM_SLABS), np.int64)
        for batch in batches:
            for slab, counts in zip(
                batch["slab"].to_pylist(), to_numpy_arrays(batch["loads"], np.int64)
            ):
                cell_counts[slab] += counts
        return cell_counts.ravel()

    def count_partition(batches: Batches) -> Batches:
        cell_counts = np.zeros(NUM_CELLS, np.int64)
        for batch in batches:
            for hashes in hash_shingles(batch["text"], width):
                np.add.at(cell_counts, _hashes_to_cells(hashes), 1)
        yield to_record_batch(cell_counts)

    def merge_counts(batches: Batches) -> Batches:
        yield to_record_batch(sum_counts(batches))

    schema = "slab long, loads binary"
    partial_counts_df = map_batches(texts.select("text"), count_partition, schema)
    return sum_counts(
        map_batches(partial_counts_df.repartition("slab"), merge_counts, schema)
        .toArrow()
        .to_batches()
    )

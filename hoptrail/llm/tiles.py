"""Shingle set comparison within a tile: filter by bitmap signature, then verify exact Jaccard similarity."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

MIN_BITMAP_BITS = 512


def bitmap_of(shingles: np.ndarray) -> np.ndarray:
    """Build a signature in which each shingle flips one bit. Its width is a power of two, at least the set's size.

    Shared shingles flip the same bits, so the Hamming distance between two signatures is a lower bound on the size
    of the sets' symmetric difference.
    """
    num_bits = max(MIN_BITMAP_BITS, 1 << (len(shingles) - 1).bit_length())
    flip_counts = np.bincount(
        shingles.view(np.int64) & (num_bits - 1), minlength=num_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.uint64)


def is_similar(
    overlap: int | np.ndarray, size_sum: int | np.ndarray, threshold_pct: int
) -> bool | np.ndarray:
    """Return whether two sets' Jaccard similarity reaches ``threshold_pct``, given their overlap and summed sizes."""
    return 100 * overlap >= threshold_pct * (size_sum - overlap)


def count_overlap(smaller: np.ndarray, larger: np.ndarray) -> int:
    """Return the intersection size of two sorted arrays."""
    return int(
        np.count_nonzero(
            larger.take(larger.searchsorted(smaller), mode="clip") == smaller
        )
    )


@dataclass(frozen=True)
class Tile:
    """Shingle sets from two adjacent size bands, sorted by ascending size.

    Attributes:
        sizes: Number of shingles in each set.
        bitmaps: Bitmap signature of each set.
        is_guest: Whether a set belongs to the next band. Pairs of such sets are compared in that band's own tile.
        sides: Two sets are compared unless both are on side 1 or both on side -1.
        percent: Minimum Jaccard similarity for a match, as a percentage.
    """

    sizes: np.ndarray
    bitmaps: Sequence[np.ndarray]
    is_guest: np.ndarray
    sides: np.ndarray
    percent: int

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's index with the indices of later sets that pass the size and signature filters."""
        width = len(self.bitmaps[0])
        folded = np.array(
            [
                np.bitwise_xor.reduce(bitmap.reshape(-1, width))
                for bitmap in self.bitmaps
            ]
        )
        window_ends = self.sizes.searchsorted(
            100 * self.sizes // self.percent, side="right"
        ).tolist()
        for index in np.flatnonzero(~self.is_guest).tolist():
            if window_ends[index] == index + 1:
                continue
            window = slice(index + 1, window_ends[index])
            size_sums = self.sizes[window] + self.sizes[index]
            hamming_distances = np.bitwise_count(folded[window] ^ folded[index]).sum(
                axis=1, dtype=np.int64
            )
            is_candidate = is_similar(
                (size_sums - hamming_distances) // 2, size_sums, self.percent
            )
            if self.sides[index]:
                is_candidate &= self.sides[window] != self.sides[index]
            if is_candidate.any():
                yield index, window.start + np.flatnonzero(is_candidate)

    def families(self) -> np.ndarray:
        """Label each set with its connected component in the candidate graph, or -1 if it has no candidates."""
        labels = np.arange(len(self.sizes))
        has_candidate = np.zeros(len(self.sizes), bool)
        for index, candidates in self.candidates():
            has_candidate[index] = has_candidate[candidates] = True
            should_merge = np.zeros(len(labels), bool)
            should_merge[labels[candidates]] = True
            labels[should_merge[labels]] = labels[index]
        return np.where(has_candidate, labels, -1)

    def all_links(self, sets: Sequence[np.ndarray]) -> list[tuple[int, int]]:
        """Return all index pairs that meet the similarity threshold."""
        pairs = (
            (index, candidate)
            for index, candidates in self.candidates()
            for candidate in candidates.tolist()
        )
        return [
            (index, candidate)
            for index, candidate in pairs
            if self._links(sets[index], sets[candidate])
        ]

    def spanning_links(
        self, sets: Sequence[np.ndarray], is_pivot: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return an edge from each non-root set to its component's root, which is the pivot if the component has it.

        Pairs already in the same component are skipped, so a cluster of near-duplicates costs one intersection per set.
        """
        roots = np.arange(len(sets))
        for index, candidates in self.candidates():
            for candidate in candidates[roots[candidates] != roots[index]].tolist():
                if roots[candidate] != roots[index] and self._links(
                    sets[index], sets[candidate]
                ):
                    old_root, root = sorted(
                        (roots[candidate], roots[index]), key=is_pivot.__getitem__
                    )
                    roots[roots == old_root] = root
        return [
            (index, root) for index, root in enumerate(roots.tolist()) if index != root
        ]

    def _links(self, smaller: np.ndarray, larger: np.ndarray) -> bool:
        return is_similar(
            count_overlap(smaller, larger), len(smaller) + len(larger), self.percent
        )

"""Multikey quicksort for byte strings (Bentley and Sedgewick, 1997)."""

from collections.abc import Sequence

import numpy as np


class SortedStrings:
    """Sorted byte strings, with the longest common prefix (LCP) length of each adjacent pair."""

    def __init__(self, strings: Sequence[bytes], width: int):
        self.lengths = np.fromiter(map(len, strings), np.int32, len(strings))
        self._width = width
        self._matrix = _to_padded_matrix(strings, width)
        order = multikey_argsort(self._matrix.view(">u8").astype(np.uint64))
        self._ranks = np.argsort(order)
        sorted_matrix = self._matrix[order]
        self._shared = np.append(
            0, _common_prefix_lengths(sorted_matrix[1:], sorted_matrix[:-1])
        )

    def classes(self, prefix_length: int, rows: np.ndarray) -> np.ndarray:
        """Return equivalence class ids by prefix, for strings of at least `prefix_length` bytes."""
        return np.cumsum(self._shared < prefix_length)[self._ranks[rows]]

    def shared_with(self, other: bytes) -> np.ndarray:
        """Return the length of each string's longest common prefix with `other`."""
        lcp_lengths = _common_prefix_lengths(
            self._matrix, _to_padded_matrix([other], self._width)
        )
        return np.minimum(lcp_lengths, np.minimum(self.lengths, len(other)))


def multikey_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically.

    Each range is partitioned three ways around a pivot value in one column, and only the equal
    partition advances to the next column. Each step is vectorized across all unsorted ranges.
    """
    num_rows, num_columns = keys.shape
    order = np.arange(num_rows)
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([num_rows])
    depths = np.array([0])
    while (is_unsorted := (sizes > 1) & (depths < num_columns)).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        positions = (
            np.arange(len(range_ids)) + (starts - np.cumsum(sizes) + sizes)[range_ids]
        )
        rows = order[positions]
        pivots = keys[order[starts + rng.integers(sizes)], depths][range_ids]
        values = keys[rows, depths[range_ids]]
        partition_ids = 3 * range_ids + (values >= pivots) + (values > pivots)
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + np.cumsum(partition_sizes, axis=1) - partition_sizes
        ).ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
        sizes = partition_sizes.ravel()
    return order


def _to_padded_matrix(strings: Sequence[bytes], width: int) -> np.ndarray:
    """Return a byte matrix with one row per string, zero-padded to a multiple of 8 bytes."""
    padded_width = 8 * (width // 8 + 1)
    return (
        np.array(strings, f"S{padded_width}").view(np.uint8).reshape(-1, padded_width)
    )


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatches = left != right
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), left.shape[1])

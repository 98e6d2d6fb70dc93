"""Character n-gram hashing over full texts, and n-gram counting within a task."""

import sys
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np

# Characters processed per chunk, small enough to fit in the CPU cache.
CHUNK_CHARS = 2**17

# A task merges its partial counts at this many keys, and flushes them if at least half remain.
MAX_TALLY_KEYS = 2**20

_SPACE = ord(" ")
_ROLL = np.uint32(0x9E3779B1)
_SPREAD = np.uint32(0x85EBCA6B)


def iter_hashed_ngrams(
    texts: Sequence[str | None], orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all n-grams in chunks, as arrays of text indices and 32-bit hashes.

    Texts are lowercased and padded with a space at both ends, and each run of characters other
    than letters and marks is collapsed to one space. Chunks are yielded in text order.
    """
    code_points, text_indices = _normalize_to_code_points(texts)
    for chunk_start in range(0, len(code_points), CHUNK_CHARS):
        chunk = slice(chunk_start, chunk_start + CHUNK_CHARS + max(orders) - 1)
        chunk_chars = code_points[chunk]
        chunk_indices = text_indices[chunk]
        index_parts = []
        hash_parts = []
        rolling_hash = chunk_chars * _ROLL
        for order in range(1, max(orders) + 1):
            if order in orders:
                num_ngrams = min(CHUNK_CHARS, len(rolling_hash))
                is_within_text = (
                    chunk_indices[:num_ngrams]
                    == chunk_indices[order - 1 : order - 1 + num_ngrams]
                )
                index_parts.append(chunk_indices[:num_ngrams][is_within_text])
                hash_parts.append(rolling_hash[:num_ngrams][is_within_text])
            rolling_hash = (
                (rolling_hash[:-1] ^ (rolling_hash[:-1] >> 15)) + chunk_chars[order:]
            ) * _ROLL
        hashes = np.concatenate(hash_parts)
        yield np.concatenate(index_parts), (hashes ^ (hashes >> 16)) * _SPREAD


def iter_distinct_ngrams(
    texts: Sequence[str | None], orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct n-grams. A chunk's last text may continue, so it is buffered."""
    pending_keys = np.empty(0, np.int64)
    for text_indices, ngrams in iter_hashed_ngrams(texts, orders):
        keys, _ = count_distinct(
            np.concatenate([pending_keys, pack_keys(text_indices, ngrams)])
        )
        complete_keys, pending_keys = np.split(
            keys, [np.searchsorted(keys, int(text_indices.max(initial=0)) << 32)]
        )
        yield unpack_keys(complete_keys)
    yield unpack_keys(pending_keys)


def pack_keys(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack each group id and 32-bit hash into one sortable key; the inverse of `unpack_keys`."""
    return group_ids.astype(np.int64) << 32 | hashes


def unpack_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys >> 32, keys & (2**32 - 1)


def count_distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the count of each."""
    return np.unique(keys, return_counts=True)


def tally(chunks: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial key counts over all chunks in bounded memory. A key may be yielded repeatedly."""
    partial_counts, num_buffered = [], 0
    for chunk in chunks:
        partial_counts.append(count_distinct(chunk))
        num_buffered += len(partial_counts[-1][0])
        if num_buffered >= MAX_TALLY_KEYS:
            partial_counts = [_merge_counts(partial_counts)]
            num_buffered = len(partial_counts[0][0])
            if 2 * num_buffered >= MAX_TALLY_KEYS:
                yield partial_counts.pop()
                num_buffered = 0
    if partial_counts:
        yield _merge_counts(partial_counts)


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    # Each input is already sorted, and the stable sort takes advantage of presorted runs.
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def _normalize_to_code_points(
    texts: Sequence[str | None],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the normalized texts, and the text index of each."""
    padded_texts = [f" {(text or '').lower()} " for text in texts]
    lengths = np.fromiter(map(len, padded_texts), int, len(padded_texts))
    code_points = _build_normalization_table().take(
        np.frombuffer("".join(padded_texts).encode("utf-32-le"), "<u4")
    )
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= code_points[:-1] != _SPACE
    keep_mask[np.cumsum(lengths) - lengths] = True
    return (
        code_points[keep_mask],
        np.repeat(np.arange(len(padded_texts), dtype=np.int32), lengths)[keep_mask],
    )


@cache
def _build_normalization_table() -> np.ndarray:
    code_points = range(sys.maxunicode + 1)
    normalized = (
        code if unicodedata.category(chr(code))[0] in "LM" else _SPACE
        for code in code_points
    )
    return np.fromiter(normalized, np.uint32, len(code_points))

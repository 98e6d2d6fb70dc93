"""Exact substring deduplication (Lee et al., 2022) using a distributed sparse suffix array.

Shuffling every suffix would move hundreds of times the corpus size. Instead, each text window is
represented by one suffix that starts inside it, its anchor, selected by content (winnowing,
Schleimer et al., 2003). Identical windows select the same offset, and adjacent windows usually
share an anchor. A window is a duplicate if and only if another anchor matches its anchor over the
full window on both sides, so the result is the same as with a full suffix array.

1. Drop anchors with a unique prefix, since they cannot match anything.
2. Range-partition the remaining suffixes into similarly sized buckets using sampled splitters.
3. Sort each bucket with multikey quicksort, both by suffix and by the preceding bytes. The longest
   common prefixes (LCP) of adjacent entries then identify identical windows.
4. Split groups too large for one bucket like any other range. Windows that end within the common
   prefix of their suffix and the splitter are compared across the bucket boundary.

Hashes are only used to select and prune anchors. Every match is verified on the raw bytes.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from tillhouse.llm.corpus import DOC_KEY_TYPE, select_keyed_texts
from tillhouse.llm.multikey import SortedStrings
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import with_rank
from tillhouse.session import materialize, release_materialized

# Caps the number of broadcast splitters. Past this limit, buckets grow in size instead of number.
MAX_BUCKETS = 2**20
SAMPLES_PER_BUCKET = 32

# Long texts are processed in chunks of this many windows.
CHUNK_WINDOWS = 2**16

_POSITION_MASK = np.uint64(2**24 - 1)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SPANS_TYPE = "array<struct<start:int,stop:int>>"


@dataclass(frozen=True)
class MinimizerWindows:
    """Windows of `length` bytes, each anchored at its `lead`-byte substring with the lowest hash."""

    length: int

    @property
    def lead(self) -> int:
        return max(8, self.length // 4)

    def anchors(self, text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield anchors per chunk as arrays of (span start, span stop, position, prefix hash)."""
        for offset in range(0, len(text) - self.length + 1, CHUNK_WINDOWS):
            chunk = text[offset : offset + CHUNK_WINDOWS + self.length - 1]
            words = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=(1,)).copy()
            hashes = _mix_hash(
                _sliding_reduce(words, 8, self.lead, lambda a, b: _mix_hash(a) + b)
            )
            packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
            minimizers = _sliding_reduce(
                packed, 1, self.length - self.lead + 1, np.minimum
            )
            changes = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
            bounds = np.concatenate(([0], changes, [len(minimizers)]))
            positions = (minimizers[bounds[:-1]] & _POSITION_MASK).astype(np.int64)
            stops = bounds[1:] + (offset + self.length - 1)
            yield bounds[:-1] + offset, stops, positions + offset, hashes[
                positions
            ].view(np.int64)


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 200, bucket_suffixes: int = 30_000
) -> DataFrame:
    """Remove all substrings of at least `min_bytes` bytes that occur more than once in the corpus.

    Returns one row per input row with `doc_id`, `n_bytes`, the merged removed `spans` (`start`
    inclusive, `stop` exclusive), the remaining bytes as `kept`, and those bytes decoded as `text`,
    dropping any character split by a span boundary.

    Texts are UTF-8, nulls are treated as empty, and matches never cross documents. All occurrences
    are removed, including the first, overlapping ones within a text, and those in duplicate rows
    with the same ID. IDs do not affect matching and may be null.
    """
    if not 8 <= min_bytes <= CHUNK_WINDOWS:
        raise ValueError(f"min_bytes must lie between 8 and {CHUNK_WINDOWS}.")
    windows = MinimizerWindows(min_bytes)
    texts = select_keyed_texts(docs).select("doc", col("text").cast("binary"))

    unique_anchors = materialize(_find_unique_anchors(texts, windows))
    suffixes = materialize(
        _extract_suffixes(lookup_join(texts, unique_anchors, ["doc"]), windows)
    )
    splitters = _sample_splitters(suffixes, windows, bucket_suffixes)
    bucket_repeats = materialize(_find_bucket_repeats(suffixes, splitters, windows))
    release_materialized(unique_anchors, suffixes)

    span = struct("start", "stop")
    matches = (
        _resolve_cross_bucket_repeats(bucket_repeats)
        .groupBy("doc")
        .agg(collect_set(span).alias("spans"))
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, f"spans {_SPANS_TYPE}, kept binary, text string"
    )
    n_bytes = octet_length("text").cast("bigint").alias("n_bytes")
    joined = lookup_join(texts, matches, ["doc"])
    results = joined.select(
        "doc.doc_id",
        n_bytes,
        remove_spans_udf("text", sort_array("spans")).alias("cut"),
    )
    return results.select("doc_id", "n_bytes", "cut.*")


def _find_unique_anchors(texts: DataFrame, windows: MinimizerWindows) -> DataFrame:
    """Per `doc`, list the anchors with a unique prefix hash, identified by first window start."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = [
                (np.full(len(starts), row), starts, prefix_hashes)
                for row, text in enumerate(batch["text"].to_pylist())
                for starts, _, _, prefix_hashes in windows.anchors(text)
            ]
            if chunks:
                rows, starts, prefix_hashes = map(
                    np.concatenate, zip(*chunks, strict=True)
                )
                columns = {
                    "doc": batch["doc"].take(rows),
                    "start": starts,
                    "lead": prefix_hashes,
                }
                yield pa.record_batch(columns)

    anchors = texts.mapInArrow(
        extract_anchors, f"doc {DOC_KEY_TYPE}, start bigint, lead bigint"
    )
    # max() is safe since only single-row groups are kept. Numeric fields avoid a sort aggregate.
    fields = {"doc_id": "doc.doc_id", "text_hash": "doc.text_hash", "start": "start"}
    by_prefix = anchors.groupBy("lead").agg(
        count("*").alias("n"),
        *(F.max(field).alias(name) for name, field in fields.items()),
    )
    by_doc = by_prefix.filter(col("n") == 1).groupBy(
        struct("doc_id", "text_hash").alias("doc")
    )
    return by_doc.agg(collect_list("start").alias("lonely"))


def _extract_suffixes(texts: DataFrame, windows: MinimizerWindows) -> DataFrame:
    """Split the bytes covered by each non-unique anchor's windows into `before` and `suffix`."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(
                batch["text"].to_pylist(), batch["lonely"].to_pylist(), strict=True
            )
            records = []
            for row, (text, unique_starts) in enumerate(rows):
                unique_starts = set(unique_starts or ())
                for chunk in windows.anchors(text):
                    for start, stop, position, _ in np.column_stack(chunk).tolist():
                        if start not in unique_starts:
                            records.append(
                                (
                                    row,
                                    position,
                                    text[start:position],
                                    text[position:stop],
                                )
                            )
                            if len(records) > 2 and _is_redundant_anchor(
                                *records[-3:], windows
                            ):
                                del records[-2]
                    if len(records) >= CHUNK_WINDOWS:
                        yield to_batch(batch["doc"], records)
                        records = []
            if records:
                yield to_batch(batch["doc"], records)

    def to_batch(docs: pa.Array, records: list[tuple]) -> pa.RecordBatch:
        rows, *columns = map(pa.array, zip(*records, strict=True))
        return pa.record_batch(
            [docs.take(rows), *columns], ["doc", "position", "before", "suffix"]
        )

    schema = f"doc {DOC_KEY_TYPE}, position bigint, before binary, suffix binary"
    # The salt breaks ties so that splitters can divide any run of identical suffixes.
    salt = xxhash64(monotonically_increasing_id())
    return texts.mapInArrow(extract_batches, schema).withColumn("salt", salt)


def _is_redundant_anchor(
    first: tuple, middle: tuple, last: tuple, windows: MinimizerWindows
) -> bool:
    """Return whether the middle of three identical anchors is fully covered by the other two.

    Used to prune anchors in periodic text, which can have one at every byte.
    """
    are_equal = first[2:] == middle[2:] == last[2:]
    return are_equal and first[0] == last[0] and last[1] - first[1] <= windows.length


def _sort_key() -> Column:
    return concat("suffix", unhex(F.hex("salt"))).alias("key")


def _sample_splitters(
    suffixes: DataFrame, windows: MinimizerWindows, bucket_suffixes: int
) -> list[bytes]:
    """Sample the sorted keys used to range-partition the suffixes into buckets.

    Each splitter is truncated to its `lead`-byte prefix unless an adjacent splitter shares that
    prefix, so only groups large enough to fill a bucket span a boundary.
    """
    bucket_size = max(bucket_suffixes, suffixes.count() / MAX_BUCKETS)
    stride = max(1, round(bucket_size / SAMPLES_PER_BUCKET))
    sample = suffixes.filter(col("salt") % stride == 0).select(_sort_key())
    splitters = with_rank(sample, ["key"]).filter(
        col("rank") % round(bucket_size / stride) == 0
    )
    keys = sorted(splitters.select("key").toArrow()["key"].to_pylist())
    prefixes = [key[: windows.lead] for key in keys]
    hot_prefixes = {
        prefix for prefix, next_prefix in pairwise(prefixes) if prefix == next_prefix
    }
    return [
        key if prefix in hot_prefixes else prefix
        for key, prefix in zip(keys, prefixes, strict=True)
    ]


def _find_bucket_repeats(
    suffixes: DataFrame, splitters: list[bytes], windows: MinimizerWindows
) -> DataFrame:
    """Find duplicate spans within each bucket, plus cross-bucket candidates (non-null `window`)."""
    broadcast_splitters = suffixes.sparkSession.sparkContext.broadcast(splitters)

    @arrow_udf("int")
    def assign_bucket(keys: pa.Array) -> pa.Array:
        bounds = broadcast_splitters.value
        return pa.array(
            [bisect_right(bounds, key) for key in keys.to_pylist()], pa.int32()
        )

    def process_bucket(key: tuple, bucket: pa.Table) -> pa.Table:
        bucket_id = key[0].as_py()
        bounds = broadcast_splitters.value[max(bucket_id - 1, 0) : bucket_id + 1]
        return _compare_suffixes(
            bucket, [bound for bound in bounds if len(bound) > windows.lead], windows
        )

    buckets = (
        suffixes.withColumn("bucket", assign_bucket(_sort_key()))
        .drop("salt")
        .groupBy("bucket")
    )
    return buckets.applyInArrow(
        process_bucket, f"doc {DOC_KEY_TYPE}, start int, stop int, window binary"
    )


def _compare_suffixes(
    bucket: pa.Table, boundary_keys: list[bytes], windows: MinimizerWindows
) -> pa.Table:
    left_contexts = bucket["before"].to_pylist()
    suffixes = bucket["suffix"].to_pylist()
    right = SortedStrings(suffixes, windows.length)
    left = SortedStrings(
        [context[::-1] for context in left_contexts], windows.length - windows.lead
    )
    num_rows = len(bucket)
    boundary_lcp = np.max(
        [np.zeros(num_rows, int), *map(right.shared_with, boundary_keys)], axis=0
    )

    # All windows of an anchor contain its prefix, so the duplicates form one contiguous span.
    left_extent = np.zeros(num_rows, int)
    right_extent = np.zeros(num_rows, int)
    candidates = []
    for left_len in range(windows.length - windows.lead + 1):
        right_len = windows.length - left_len
        rows = np.flatnonzero((left.lengths >= left_len) & (right.lengths >= right_len))
        classes = right.classes(right_len, rows) * (num_rows + 1) + left.classes(
            left_len, rows
        )
        _, group_ids, group_sizes = np.unique(
            classes, return_inverse=True, return_counts=True
        )
        duplicate_rows = rows[group_sizes[group_ids] > 1]
        left_extent[duplicate_rows] = left_len
        right_extent[duplicate_rows] = np.maximum(
            right_extent[duplicate_rows], right_len
        )

        representatives = np.empty(len(group_sizes), int)
        representatives[group_ids] = rows
        for row in representatives[boundary_lcp[representatives] >= right_len].tolist():
            window = (
                left_contexts[row][len(left_contexts[row]) - left_len :]
                + suffixes[row][:right_len]
            )
            candidates.append((row, left_len, right_len, window))

    spans = [
        (row, left_extent[row], right_extent[row], None)
        for row in np.flatnonzero(right_extent)
    ]
    spans += candidates
    rows, left_lens, right_lens = (
        np.array([span[i] for span in spans], int) for i in range(3)
    )
    positions = bucket["position"].to_numpy()[rows]
    return pa.table(
        {
            "doc": bucket["doc"].take(rows),
            "start": pa.array(positions - left_lens, pa.int32()),
            "stop": pa.array(positions + right_lens, pa.int32()),
            "window": pa.array([span[3] for span in spans], pa.binary()),
        }
    )


def _resolve_cross_bucket_repeats(bucket_repeats: DataFrame) -> DataFrame:
    """Return all duplicate spans, including confirmed cross-bucket candidates.

    Each bucket emits a candidate window once, so a second row implies another occurrence.
    """
    candidates = bucket_repeats.filter(col("window").isNotNull())
    duplicates = (
        candidates.groupBy("window").count().filter(col("count") > 1).select("window")
    )
    confirmed = lookup_join(candidates, duplicates, ["window"], "left_semi")
    return bucket_repeats.filter(col("window").isNull()).unionByName(confirmed)


def _remove_spans(texts: pa.Array, sorted_spans: pa.Array) -> pa.Array:
    results = []
    for text, spans in zip(texts.to_pylist(), sorted_spans.to_pylist(), strict=True):
        merged = []
        for span in spans or ():
            if merged and span["start"] <= merged[-1]["stop"]:
                merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
            else:
                merged.append(span)
        offsets = [
            0,
            *(offset for span in merged for offset in span.values()),
            len(text),
        ]
        remaining = b"".join(
            text[a:b] for a, b in zip(offsets[::2], offsets[1::2], strict=True)
        )
        results.append((merged, remaining, remaining.decode(errors="ignore")))
    span_type = pa.struct({"start": pa.int32(), "stop": pa.int32()})
    fields = {"spans": pa.list_(span_type), "kept": pa.binary(), "text": pa.string()}
    return pa.array(results, pa.struct(fields))


def _sliding_reduce(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN_RATIO
    return values ^ (values >> np.uint64(32))

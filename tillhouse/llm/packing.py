"""Best-fit-decreasing packing of token ids into training sequences (Ding et al., 2024).

A document is split only if it is longer than a sequence, and no tokens are dropped. Segments are
shuffled by hash, which mixes the corpus and spreads long documents across partitions. Each task
packs its segments in bounded-size pools; each pool becomes one shard, a matrix with one row per
sequence.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from xxhash import xxh64_digest

from tillhouse.llm.corpus import select_keyed_texts
from tillhouse.llm.piece_model import PieceModel
from tillhouse.llm.pieces import WordEncoder, make_sentencepiece_backend

SEQUENCES_SCHEMA = (
    "shard bigint, sequence int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<bigint>"
)


@dataclass(frozen=True)
class PackingLayout:
    """Layout of the packed output. Token ids and positions are little-endian unsigned integers."""

    sequence_length: int = 2048
    id_bytes: int = 2
    pad_id: int = 0
    shard_tokens: int = 2**22

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")

    def matrix(self, rows: Sequence[bytes]) -> np.ndarray:
        """Decode stored `input_ids` or `position_ids` into a matrix with one row per sequence."""
        return np.frombuffer(b"".join(rows), self.dtype).reshape(
            -1, self.sequence_length
        )


class CapacityTree:
    """A segment tree over free capacities that finds the best-fit open bin in logarithmic time.

    Each node stores the maximum free capacity of any bin in its subtree, or zero if there is none.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._bins = defaultdict(list)

    def add(self, bin_idx: int, free_capacity: int) -> None:
        self._bins[free_capacity].append(bin_idx)
        self._refresh(free_capacity)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `size` and return its index and free capacity, or None if none fits."""
        if self._greatest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < size)
        free_capacity = node - self._leaves
        bin_idx = self._bins[free_capacity].pop()
        self._refresh(free_capacity)
        return bin_idx, free_capacity

    def _refresh(self, free_capacity: int) -> None:
        node = self._leaves + free_capacity
        self._greatest[node] = free_capacity if self._bins[free_capacity] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin's item indices. Sizes must be from 1 to `capacity`."""
    bins, open_bins = [], CapacityTree(capacity)
    for item_idx in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        bin_idx, free_capacity = open_bins.take_tightest(sizes[item_idx]) or (
            len(bins),
            capacity,
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(item_idx)
        if free_capacity > sizes[item_idx]:
            open_bins.add(bin_idx, free_capacity - sizes[item_idx])
    return bins


def pack_documents(
    docs: DataFrame, model: PieceModel, layout: PackingLayout
) -> DataFrame:
    """Tokenize each full `text`, append the EOS token, and return one row per packed sequence.

    `input_ids` and `position_ids` are row `sequence` of the `shard`'s two matrices. Positions
    restart at each segment and are zero in the padding after `n_tokens`. `cu_seqlens` holds the
    cumulative segment lengths, starting at 0. Segment `i` starts at token `doc_offsets[i]` of
    document `doc_ids[i]`, so every document can be reconstructed.

    A null or empty text produces only the EOS token. Every row is packed, including duplicates and
    rows with a null id. Shards depend on the session's partitioning but are otherwise deterministic.
    """
    if max(len(model.pieces), layout.sequence_length) > 256**layout.id_bytes:
        raise ValueError(f"The ids or positions do not fit in {layout.id_bytes} bytes.")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    eos_id = model.eos_id

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(
            broadcast_model.value, make_sentencepiece_backend(broadcast_model.value)
        )
        segment_counts = Counter()
        for batch in batches:
            (token_ids,) = encode(batch["text"].to_pylist())
            yield _with_shuffle_keys(
                _split_into_segments(batch["doc_id"], token_ids, eos_id, layout),
                segment_counts,
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_idx, pool in enumerate(_iter_segment_pools(batches, layout)):
            yield _pack_shard(
                TaskContext.get().partitionId() << 32 | pool_idx, pool, layout
            )

    texts_df = select_keyed_texts(docs).select("doc.doc_id", "text")
    segments_df = texts_df.mapInArrow(
        tokenize_and_split, "doc_id bigint, offset bigint, ids binary, key binary"
    )
    shuffled_df = segments_df.repartition("key").sortWithinPartitions("key").drop("key")
    return shuffled_df.mapInArrow(pack_partition, SEQUENCES_SCHEMA)


def write_packed(
    docs: DataFrame, model: PieceModel, path: str, layout: PackingLayout
) -> DataFrame:
    """Write the output of `pack_documents` to the new Parquet directory `path` and read it back.

    Spark commits the files, so losing an executor cannot leave a partial or duplicate shard.
    """
    pack_documents(docs, model, layout).write.parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(SEQUENCES_SCHEMA).parquet(path)


def _split_into_segments(
    doc_ids: pa.Array, token_ids: pa.ListArray, eos_id: int, layout: PackingLayout
) -> pa.RecordBatch:
    """Append EOS to each document and split it into segments of at most `sequence_length` tokens."""
    doc_bounds = token_ids.offsets.to_numpy()
    tokens = np.insert(token_ids.values.to_numpy(), doc_bounds[1:], eos_id).astype(
        layout.dtype
    )
    doc_bounds = (doc_bounds + np.arange(len(doc_bounds))).tolist()
    segment_records = [
        (
            row,
            start - doc_start,
            tokens[start : min(start + layout.sequence_length, doc_end)].tobytes(),
        )
        for row, (doc_start, doc_end) in enumerate(
            zip(doc_bounds, doc_bounds[1:], strict=False)
        )
        for start in range(doc_start, doc_end, layout.sequence_length)
    ]
    rows, offsets, segments = map(pa.array, zip(*segment_records, strict=True))
    return pa.record_batch(
        {"doc_id": doc_ids.take(rows), "offset": offsets, "ids": segments}
    )


def _with_shuffle_keys(
    segments: pa.RecordBatch, segment_counts: Counter
) -> pa.RecordBatch:
    """Add a pseudorandom shuffle `key`, salted with the segment's occurrence count in the task. This
    avoids skew from heavily duplicated rows and gives a retry the same keys in any row order.
    """
    keys = []
    for *doc_id_and_offset, token_bytes in zip(
        *segments.to_pydict().values(), strict=True
    ):
        content_hash = xxh64_digest(repr(doc_id_and_offset).encode() + token_bytes)
        segment_counts[content_hash] += 1
        keys.append(xxh64_digest(content_hash, segment_counts[content_hash]))
    return segments.append_column("key", pa.array(keys))


def _iter_segment_pools(
    batches: Iterator[pa.RecordBatch], layout: PackingLayout
) -> Iterator[pa.Table]:
    """Yield pools of consecutive segments, closing each once it has at least `shard_tokens` tokens."""
    pool, remaining_tokens = [], layout.shard_tokens
    for batch in batches:
        while len(batch):
            cumulative_tokens = (
                np.cumsum(pc.binary_length(batch["ids"]).to_numpy()) // layout.id_bytes
            )
            num_segments = min(
                np.searchsorted(cumulative_tokens, remaining_tokens) + 1, len(batch)
            )
            pool.append(batch[:num_segments])
            batch = batch[num_segments:]
            remaining_tokens = remaining_tokens - cumulative_tokens[num_segments - 1]
            if remaining_tokens <= 0:
                yield pa.Table.from_batches(pool)
                pool, remaining_tokens = [], layout.shard_tokens
    if pool:
        yield pa.Table.from_batches(pool)


def _pack_shard(shard_id: int, pool: pa.Table, layout: PackingLayout) -> pa.RecordBatch:
    segments = [
        np.frombuffer(token_bytes, layout.dtype)
        for token_bytes in pool["ids"].to_pylist()
    ]
    bins = best_fit_decreasing(
        [len(segment) for segment in segments], layout.sequence_length
    )
    input_ids = np.full(
        (len(bins), layout.sequence_length), layout.pad_id, layout.dtype
    )
    position_ids = np.zeros_like(input_ids)
    cu_seqlens = [[0] for _ in bins]
    for row, segment_indices in enumerate(bins):
        for segment in (segments[i] for i in segment_indices):
            span = slice(cu_seqlens[row][-1], cu_seqlens[row][-1] + len(segment))
            input_ids[row, span], position_ids[row, span] = segment, np.arange(
                len(segment)
            )
            cu_seqlens[row].append(span.stop)

    def group_by_bin(column_name: str) -> pa.Array:
        values = pool[column_name].to_pylist()
        return pa.array(
            [[values[i] for i in segment_indices] for segment_indices in bins],
            pa.list_(pa.int64()),
        )

    return pa.record_batch(
        {
            "shard": np.full(len(bins), shard_id),
            "sequence": np.arange(len(bins), dtype=np.int32),
            "n_tokens": pa.array([row[-1] for row in cu_seqlens], pa.int32()),
            "input_ids": [row.tobytes() for row in input_ids],
            "position_ids": [row.tobytes() for row in position_ids],
            "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
            "doc_ids": group_by_bin("doc_id"),
            "doc_offsets": group_by_bin("offset"),
        }
    )

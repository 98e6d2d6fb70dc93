"""Near-duplicate detection with SimHash (Charikar, 2002) and an anchor-point join (Afrati et al., 2012).

Two fingerprints within Hamming distance `d` differ by at most `d // 2` bits in one of their halves.
The anchors for each half are the codewords of the length-31 Hamming code, which has covering radius
1. Each half is indexed under its nearest anchor and probes every anchor within the covering radius
plus `d // 2`, so a fingerprint always probes an anchor under which each of its near duplicates is
indexed. There are 2^27 anchors, and for `d = 3` a fingerprint probes 32 of them.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    pmod,
    posexplode,
    shiftright,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillhouse.llm.corpus import select_keyed_texts, select_one_row_per_doc
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join, hint_shuffle_join
from tillhouse.session import materialize, release_materialized

CODE_BITS = 31
COVERING_RADIUS = 1
HASH_SEED = 42
SHINGLES_PER_CHUNK = 2**16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 256,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row with its key `doc`, `doc_id`, `fingerprint`, `component_id` and
    `kept`. Fingerprints within `max_distance` bits are connected. `component_id` is the smallest id
    in the component (nulls last), and `kept` flags the document with that id. Rows with the same id
    and text get the same result. Null texts and texts without words have fingerprint zero and are
    matched like any other. `block_size` affects only how the work is partitioned.
    """
    text = col("text").cast("binary")
    fingerprints = select_keyed_texts(docs).select(
        "doc", fingerprint(text, shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints)

    # Deduplicate identical fingerprints before any replication or comparison.
    sort_key = struct(col("doc.doc_id").isNull().alias("has_no_id"), "doc")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("least"))
    )
    components = connected_components(
        build_spanning_edges(distinct, max_distance, block_size)
    )
    labelled = distinct.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    labelled = labelled.withColumn("root", coalesce("root", "fingerprint"))
    canonical_docs = labelled.groupBy("root").agg(F.min("least")["doc"].alias("keeper"))
    canonical_docs = lookup_join(labelled, hint_shuffle_join(canonical_docs), ["root"])
    canonical_docs = materialize(canonical_docs.select("fingerprint", "keeper"))
    release_materialized(distinct, components)

    return lookup_join(
        fingerprints, hint_shuffle_join(canonical_docs), ["fingerprint"]
    ).select(
        "doc",
        "doc.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        (col("doc") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return select_one_row_per_doc(docs, groups.filter("kept"))


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a binary text: the bits set in over half of its XXH64 shingle hashes.

    ASCII letters are lowercased and repeated shingles count each time. A text with fewer than
    `shingle_words` words forms a single shorter shingle.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return simhash(text)


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = 256
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `max_distance`.

    Expects distinct fingerprints. To handle skew, those indexed under a hot anchor are split into
    blocks of about `block_size`, and its probes may be spread across tasks. Each task reduces its
    matching pairs to a spanning forest before they are shuffled.
    """
    fingerprint_col = col("fingerprint")
    indexed = _explode_anchors(fingerprints, COVERING_RADIUS)
    block_counts = indexed.groupBy("anchor").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    indexed = lookup_join(indexed, block_counts.filter(col("blocks") > 1), ["anchor"])
    blocks = indexed.groupBy("anchor", pmod(xxhash64(fingerprint_col), "blocks"))
    blocks = blocks.agg(collect_list(fingerprint_col).alias("residents")).select(
        "anchor", "residents"
    )

    def is_match(candidate: Column) -> Column:
        return (candidate < fingerprint_col) & (
            bit_count(candidate.bitwiseXOR(fingerprint_col)) <= max_distance
        )

    probes = _explode_anchors(fingerprints, COVERING_RADIUS + max_distance // 2)
    probes = probes.join(hint_shuffle_join(blocks), "anchor")
    matches = probes.select(
        fingerprint_col, F.filter("residents", is_match).alias("near")
    )
    return matches.filter(size("near") > 0).mapInArrow(
        _reduce_to_spanning_forests, "a bigint, b bigint"
    )


def _explode_anchors(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Pair each `fingerprint` with every `anchor` within `radius` bits of one of its halves."""
    mask = 2**CODE_BITS - 1
    words = array(
        *(shiftright("fingerprint", shift).bitwiseAND(mask) for shift in (0, 32))
    )
    halves = fingerprints.select("fingerprint", posexplode(words).alias("half", "word"))

    # The code is linear, so XORing a word with a mask that has the same syndrome gives a codeword.
    flip_masks = [[] for _ in range(CODE_BITS + 1)]
    for weight in range(radius + 1):
        for positions in combinations(range(1, CODE_BITS + 1), weight):
            flip_masks[reduce(xor, positions, 0)].append(_bit_mask(positions))
    syndrome_table = expr(
        "array("
        + ",".join(f"array({','.join(map(str, row))})" for row in flip_masks)
        + ")"
    )

    word = col("word")
    exploded = halves.select(
        "*", explode(get(syndrome_table, _syndrome(word))).alias("flip")
    )
    anchor = word.bitwiseXOR(col("flip")) * 2 + col("half")
    return exploded.select("fingerprint", anchor.alias("anchor"))


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the one-based positions of the word's set bits."""
    parities = []
    for parity_bit in (1 << bit for bit in range(CODE_BITS.bit_length())):
        parity_mask = _bit_mask(
            pos for pos in range(1, CODE_BITS + 1) if pos & parity_bit
        )
        parities.append(bit_count(word.bitwiseAND(parity_mask)) % 2 * parity_bit)
    return sum(parities)


def _bit_mask(positions) -> int:
    return sum(1 << (pos - 1) for pos in positions)


def _reduce_to_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each batch's edges with one edge from every node to the smallest in its component."""
    for batch in batches:
        neighbours = batch["near"]
        sources = np.repeat(
            batch["fingerprint"].to_numpy(), neighbours.value_lengths().to_numpy()
        )
        nodes, edges = np.unique(
            [sources, neighbours.flatten().to_numpy()], return_inverse=True
        )
        edges = edges.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (edges[0] != edges[1]).any():
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            edges = roots[edges]
        yield pa.record_batch({"a": nodes, "b": nodes[roots]})


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while len(chunk := np.fromiter(islice(hashes, SHINGLES_PER_CHUNK), ">u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "big", signed=True
    )

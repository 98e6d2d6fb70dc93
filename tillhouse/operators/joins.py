"""Join and union helpers shared by the jobs."""

from collections.abc import Sequence
from functools import reduce
from itertools import count, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    shiftright,
    struct,
    xxhash64,
)

# Maximum number of blocks used to summarize a set of ids, and of ranges they are merged into.
MAX_ID_BLOCKS, MAX_ID_RANGES = 4096, 32

# Bloom filters are broadcast with several 64-bit words per row to amortize the per-row overhead.
FILTER_WORDS, WORDS_PER_ROW = 2**22, 16


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to one side of a join so that neither side is broadcast.

    Spark estimates table size from file size. Rows that compress well, or that are exploded
    after the scan, can be a hundred times larger once collected for a broadcast.
    """
    return df.hint("merge")


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a per-key lookup table in a way that allows skew join optimization.

    Adaptive query execution splits a skewed partition only if both sides come directly from the
    join's own shuffle. A table that was just aggregated by the join key does not, so all rows of
    a hot key would go to one task. Adding the key's hash to the join keys forces another shuffle
    of the lookup table, which is cheap as it has few rows per key.
    """
    key_hash = xxhash64(*keys)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def null_safe_semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in `other`, using null-safe equality."""
    return _filter_by_keys(df, other, keys, "left_semi")


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not occur in `other`, using null-safe equality."""
    return _filter_by_keys(df, other, keys, "left_anti")


def find_differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the inputs, treating nulls as equal."""
    signed = union_all(
        left.withColumn("_sign", lit(1)), right.withColumn("_sign", lit(-1))
    )
    count_diffs = signed.groupBy(*left.columns).agg(F.sum("_sign").alias("_sign"))
    return count_diffs.filter(col("_sign") != 0).drop("_sign")


def filter_by_key_ranges(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Filter `df` to a few integer key ranges that cover all keys of `other`.

    Applied before a join on ids that increase over time, this enables file skipping in the scan.
    Ranges are split at the widest gaps, so a single old id adds only a narrow range to the scan.
    """
    ids = other.select(key).dropna()
    for shift in count(8, 7):
        blocks = ids.groupBy(shiftright(key, shift)).agg(F.min(key), F.max(key))
        blocks = [block[1:] for block in blocks.orderBy(2).take(MAX_ID_BLOCKS + 1)]
        if len(blocks) <= MAX_ID_BLOCKS:
            break
    if not blocks:
        return df.limit(0)
    gaps = [
        (prev_block[1], next_block[0]) for prev_block, next_block in pairwise(blocks)
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_ID_RANGES - 1]
    )
    bounds = [
        blocks[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        blocks[-1][1],
    ]
    ranges = zip(bounds[::2], bounds[1::2], strict=True)
    return df.filter(
        " OR ".join(f"{key} >= {low} AND {key} <= {high}" for low, high in ranges)
    )


def bloom_filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], words: int = FILTER_WORDS
) -> DataFrame:
    """Return the rows whose key occurs in `other`, plus false positives, without shuffling `df`.

    The keys are broadcast as a Bloom filter of at most `words` 64-bit words. The false positive
    rate climbs beyond about eight keys per word, but there are never false negatives. Key types
    must match in both DataFrames.
    """
    return split_by_bloom_filter(df, other, keys, words)[0]


def split_by_bloom_filter(
    df: DataFrame, other: DataFrame, keys: Sequence[str], words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches (see `bloom_filter_by_keys`) and definite non-matches."""
    key_hash = xxhash64(*keys)
    block_index = key_hash.bitwiseAND(max(1, words // WORDS_PER_ROW) - 1).alias(
        "_block"
    )
    word_index = (
        shiftright(key_hash, 32)
        .bitwiseAND(WORDS_PER_ROW - 1)
        .cast("int")
        .alias("_word")
    )
    bitmask = lit(0).cast("bigint")
    for shift in (40, 48, 56):
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    entries = other.select(block_index, word_index, bitmask.alias("_bits"))
    word_aggregates = (
        expr(f"bit_or(if(_word = {i}, _bits, 0))") for i in range(WORDS_PER_ROW)
    )
    bloom_filter = entries.groupBy("_block").agg(
        array(*word_aggregates).alias("_words")
    )
    joined = df.select("*", block_index).join(broadcast(bloom_filter), "_block", "left")
    might_contain = get("_words", word_index).bitwiseAND(bitmask).eqNullSafe(bitmask)
    candidates, non_matches = (
        joined.filter(cond).drop("_block", "_words")
        for cond in (might_contain, ~might_contain)
    )
    return candidates, non_matches


def split_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the results of `null_safe_semi_join` and `null_safe_anti_join` with `other`.

    `other` should be cheap to read twice. Only possible matches are shuffled, and only a Bloom
    filter of bounded size is broadcast.
    """
    candidates, non_matches = split_by_bloom_filter(df, other, keys)
    # Use a left join, as Spark would push a semi-join or anti-join below the Bloom filter.
    other_keys = other.select(*keys).distinct().select(struct(*keys).alias("_other"))
    join_condition = [col(key).eqNullSafe(col("_other")[key]) for key in keys]
    joined = candidates.join(hint_shuffle_join(other_keys), join_condition, "left")
    is_match = col("_other").isNotNull()
    matches, false_positives = (
        joined.filter(cond).drop("_other") for cond in (is_match, ~is_match)
    )
    return matches, non_matches.union(false_positives)


def _filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(
        *(col(key).alias(f"_other_{key}") for key in keys)
    ).distinct()
    join_condition = [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys]
    return df.join(other_keys, join_condition, how)

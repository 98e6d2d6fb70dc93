"""Deterministic deduplication: one row per key, chosen by a total order, not by arrival order.

The row is selected by a min or max aggregate over a struct. Partial aggregation removes each
task's duplicates before the shuffle, so a key with a billion duplicates costs no more than a
billion distinct keys, and the same code works as a stateful streaming aggregation.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64

from tillhouse.operators.joins import split_by_bloom_filter


def deduplicate_by_min(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    nulls_last: Collection[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the minimum tuple of the `order` columns per key, plus any named `aggregates`.

    Null keys are grouped like any other. Nulls sort first, except in the `nulls_last` columns.
    """
    sort_fields = []
    for name in order:
        if name in nulls_last:
            sort_fields.append(col(name).isNull().alias(f"_no_{name}"))
        sort_fields.append(name)
    return _deduplicate(df, keys, order, F.min(struct(*sort_fields)), aggregates)


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the maximum tuple of the `order` columns per key, treating null as smallest."""
    return _deduplicate(df, keys, order, F.max(struct(*order)), aggregates)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as `copies`."""
    return df.groupBy(*keys).agg(count("*").alias("copies")).filter(col("copies") > 1)


def find_duplicate_key_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key hashes that occur more than once, for use with `split_unique_rows`."""
    return find_duplicate_keys(df.select(xxhash64(*keys).alias("_key")), ["_key"]).drop(
        "copies"
    )


def split_unique_rows(
    df: DataFrame, keys: Sequence[str], duplicate_hashes: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key is guaranteed to be unique and possible duplicates.

    All rows of a key end up on the same side. Only key hashes are shuffled, but `df` is read
    several times and must not change between reads. `duplicate_hashes` is the result of
    `find_duplicate_key_hashes` over `df` and any other rows that may share its keys.
    """
    if duplicate_hashes is None:
        duplicate_hashes = find_duplicate_key_hashes(df, keys)
    hashed = df.withColumn("_key", xxhash64(*keys))
    possible_duplicates, unique_rows = split_by_bloom_filter(
        hashed, duplicate_hashes, ["_key"]
    )
    return unique_rows.drop("_key"), possible_duplicates.drop("_key")


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    row_selector: Column,
    aggregates: dict[str, Column],
) -> DataFrame:
    aliased_aggregates = (
        aggregate.alias(name) for name, aggregate in aggregates.items()
    )
    grouped = df.groupBy(*keys).agg(row_selector.alias("_kept"), *aliased_aggregates)
    return grouped.select(*keys, *(f"_kept.{name}" for name in columns), *aggregates)

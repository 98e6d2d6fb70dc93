"""Incremental aggregation: add a batch's counts and sums to the stored totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit

from tillhouse.operators.joins import union_all


def increment_totals(
    existing: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `increments` to the `existing` totals, returning only the keys in `increments`."""
    sums = [F.sum(name).alias(name) for name in increments.columns if name not in keys]
    return (
        union_all(existing, increments.withColumn("_is_raised", lit(True)))
        .groupBy(*keys)
        .agg(*sums, bool_or("_is_raised").alias("_is_raised"))
        .filter("_is_raised")
        .drop("_is_raised")
    )

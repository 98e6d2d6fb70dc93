"""Ranks and running totals that avoid shuffling a whole table or group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
)
from pyspark.sql.types import DataType, DecimalType

from tillhouse.session import materialize


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, numbered in a `rank` column.

    Spark limits every group to `k` rows within each task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def with_running_totals(
    df: DataFrame, order: Sequence[str | Column], **values: Column
) -> DataFrame:
    """Add each named value's running total in `order`, and its grand total as `<name>_total`.

    Rows are range-partitioned and summed in parallel; each partition is then offset by the totals
    of the preceding ones. Only those totals, one row per shuffle partition, are broadcast.
    Rows that tie in `order` are accumulated one at a time, in arbitrary order.
    """
    # Range bounds are sampled, so materialize to give both uses below the same partitioning.
    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    range_totals = partitioned.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    range_window = Window.orderBy("_range")
    preceding_ranges = range_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = range_totals.select(
        "_range",
        *(
            F.sum(name).over(preceding_ranges).alias(f"_{name}_offset")
            for name in values
        ),
        *(F.sum(name).over(all_ranges).alias(f"{name}_total") for name in values),
    )

    local_window = Window.partitionBy("_range").orderBy(*order)
    local_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = partitioned.join(broadcast(offsets), "_range")
    for name, value in values.items():
        data_type = _cap_decimal_precision(range_totals.schema[name].dataType)
        local_total = F.sum(value).over(local_window).cast(data_type)
        offset = coalesce(f"_{name}_offset", lit(0)).cast(data_type)
        totals = totals.withColumn(name, local_total + offset).drop(f"_{name}_offset")
    return totals.drop("_range")


def with_rank(
    df: DataFrame, order: Sequence[str | Column], name: str = "rank"
) -> DataFrame:
    """Number all rows from 1 in a unique `order`, and add the row count as `<name>_total`."""
    return with_running_totals(df, order, **{name: lit(1)})


def _cap_decimal_precision(data_type: DataType) -> DataType:
    """Cap decimal precision at 37, as Spark loses a digit of scale when adding at precision 38."""
    if isinstance(data_type, DecimalType):
        return DecimalType(min(data_type.precision, 37), data_type.scale)
    return data_type

"""Gap filling for daily time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    coalesce,
    collect_list,
    inline,
    lit,
    map_from_entries,
    map_keys,
    struct,
    transform,
    try_element_at,
)

from tillhouse.functions.time import day_range


def fill_missing_days(
    totals: DataFrame, group_keys: Sequence[str], start: date, end: date
) -> DataFrame:
    """Add a zero-filled row for each day from `start` to `end` that is missing from a group.

    `totals` must have one row per group and non-null `date`, and all other columns must be
    numeric. Rows outside the range are kept so that running sums can include them. Each group's
    series is collected into one map, bounded by the number of days, so that `totals` is computed
    only once.
    """
    measures = [name for name in totals.columns if name not in (*group_keys, "date")]
    series = totals.groupBy(*group_keys).agg(
        map_from_entries(collect_list(struct("date", struct(*measures)))).alias(
            "_series"
        )
    )
    days = array_union(map_keys("_series"), day_range(start, end))
    entries = transform(days, lambda day: struct(day, try_element_at("_series", day)))
    return series.select(*group_keys, inline(entries).alias("date", "_day")).select(
        *group_keys,
        "date",
        *(coalesce(f"_day.{name}", lit(0)).alias(name) for name in measures),
    )

"""Change tracking for repairs, based on comparing table snapshots from before and after."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when, xxhash64

from tillhouse.operators.joins import union_all
from tillhouse.schemas import ARRIVAL_DATE_COLUMNS, USD_TOTAL_TYPE
from tillhouse.session import materialize
from tillhouse.sources.days import Day, to_partition_day, is_on_days
from tillhouse.sources.tables import DailyTable, Table

# A table's `total` is the sum of the first of these columns found in its schema.
TOTALLED_COLUMNS = ("total_amount_usd", "delay_h", "gmv_usd", "late_events")


class DayChangeTracker:
    """Snapshots each day's row count, total and checksum to detect later which days changed."""

    def __init__(self, tables: Iterable[Table]):
        self._listings = [_Listing(table) for table in tables]
        self._before = materialize(
            self._days(_hash_all_rows(self._listings), "rows_before")
        )

    def all_days(self) -> DataFrame:
        """Return every day that has rows before or after, with a `changed` flag."""
        after, is_rewritten = _hash_rewritten_partitions(self._listings)
        # Reuse the snapshot's statistics for days whose files are unchanged.
        before = self._before.withColumns(
            {
                "rows_after": when(~is_rewritten, col("rows_before")),
                "total": when(~is_rewritten, col("total")),
                "hashes": when(is_rewritten, -col("hashes")).otherwise(0),
            }
        )
        old_count, new_count = (
            coalesce(F.sum(name), lit(0)) for name in ("rows_before", "rows_after")
        )
        grouped = union_all(before, self._days(after, "rows_after")).groupBy(
            "name", "date"
        )
        return grouped.agg(
            old_count.alias("rows_before"),
            new_count.alias("rows_after"),
            ((old_count != new_count) | (F.sum("hashes") != 0)).alias("changed"),
            F.sum("total").alias("total"),
        )

    @staticmethod
    def _days(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("name", "date").agg(
            count("*").alias(count_col),
            F.sum(col("row_hash").cast("decimal(19,0)")).alias("hashes"),
            F.sum("value").alias("total"),
        )


class RowChangeTracker:
    """Snapshots a hash of every row in the given tables to report row-level changes per day."""

    def __init__(self, tables: Iterable[Table]):
        self._listings = [_Listing(table) for table in tables]
        self._before = materialize(_hash_all_rows(self._listings).drop("value"))

    def by_day(self) -> DataFrame:
        """Return `rows_after`, `removed`, `added` and `total` per rewritten `name` and `date`.

        Rows are compared as multisets, so an updated row counts as both removed and added.
        """
        group_cols = ["name", "date"]
        after, is_rewritten = _hash_rewritten_partitions(self._listings)
        before = self._before.filter(is_rewritten)
        signed = union_all(
            before.withColumn("sign", lit(-1)), after.withColumn("sign", lit(1))
        )
        deltas = signed.groupBy(*group_cols, "row_hash").agg(
            F.sum("sign").alias("gain")
        )
        grouped = union_all(deltas, after.withColumn("is_stored", lit(True))).groupBy(
            *group_cols
        )
        return grouped.agg(
            count("is_stored").alias("rows_after"),
            F.sum(greatest(-col("gain"), lit(0))).alias("removed"),
            F.sum(greatest("gain", lit(0))).alias("added"),
            F.sum("value").alias("total"),
        )

    def changed_days(self) -> DataFrame:
        days = self.by_day().filter(col("removed") + col("added") > 0)
        return days.select("name", "date", "removed", "added", "rows_after", "total")


class _Listing:
    """A point-in-time file listing of a model or bronze table, with a DataFrame of its `rows`.

    Data files are immutable and file names are never reused. So a day with the same files in
    two listings has the same rows, regardless of which jobs ran in between.
    """

    def __init__(self, table: Table):
        self.table = table
        if isinstance(table, DailyTable):
            self.rows = table.read_with_day()
            self._day = "day" if "day" in self.rows.columns else table.time
        else:
            self.rows = table.read_with_partitions()
            self._day = "arrival"
        self._files = set(self.rows.inputFiles())

    def days_unlike(self, other: "_Listing") -> set[Day]:
        return {self._day_of_file(path) for path in self._files ^ other._files}

    def read_days(self, days: Collection[Day]) -> DataFrame:
        df = self.rows.withColumn(self._day, col(self._day).try_cast("date"))
        return df.filter(is_on_days(self._day, days))

    def _day_of_file(self, path: str) -> Day:
        partition_value = path.rpartition(f"/{self._day}=")[2].partition("/")[0]
        try:
            return date.fromisoformat(partition_value)
        except ValueError:
            return None


def _hash_all_rows(listings: Iterable[_Listing]) -> DataFrame:
    return union_all(*(_hash_rows(listing.table, listing.rows) for listing in listings))


def _hash_rewritten_partitions(
    listings: Iterable[_Listing],
) -> tuple[DataFrame, Column]:
    """Return row hashes for days whose files changed, and a predicate on their name and date."""
    hashed_dfs, is_rewritten = [], lit(False)
    for previous in listings:
        current = _Listing(previous.table)
        days = current.days_unlike(previous)
        hashed_dfs.append(_hash_rows(current.table, current.read_days(days)))
        is_rewritten |= (col("name") == current.table.name) & is_on_days("date", days)
    return union_all(*hashed_dfs), is_rewritten


def _hash_rows(table: Table, df: DataFrame) -> DataFrame:
    time_col = (
        table.time
        if isinstance(table, DailyTable)
        else ARRIVAL_DATE_COLUMNS[table.name]
    )
    value = next(
        (col(name) for name in TOTALLED_COLUMNS if name in table.schema), lit(None)
    )
    # xxhash64 skips nulls, so also hash a null flag for each column.
    null_flags = (col(name).isNull() for name in table.schema)
    return df.select(
        lit(table.name).alias("name"),
        to_partition_day(time_col).alias("date"),
        xxhash64(*table.schema, *null_flags).alias("row_hash"),
        value.cast(USD_TOTAL_TYPE).alias("value"),
    )

"""Type 2 slowly changing dimensions (SCD2): one row per version, with its validity interval."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    lag,
    lead,
    lit,
    row_number,
    struct,
    to_timestamp,
    unix_micros,
    when,
)
from pyspark.sql.types import DateType

from tillhouse.operators.dedup import deduplicate_by_min
from tillhouse.operators.joins import union_all, null_safe_semi_join
from tillhouse.operators.sequence import with_next_row

OPEN_END_DATE = "9999-12-31"


@dataclass(frozen=True)
class ScdType2:
    """SCD Type 2 versioning rules for one dimension.

    Intervals are inclusive: a version ends one day before the next begins if `valid_from` is a
    date, and one second before if it is a timestamp.
    """

    key: str
    attributes: tuple[str, ...]

    def versions(self, changes: DataFrame, effective_col: str) -> DataFrame:
        """Deduplicate by key and `effective_col` (as `valid_from`), keeping minimum attributes."""
        valid_changes = changes.filter(
            col(self.key).isNotNull() & col(effective_col).isNotNull()
        )
        renamed = valid_changes.withColumnRenamed(effective_col, "valid_from")
        return deduplicate_by_min(renamed, [self.key, "valid_from"], self.attributes)

    def latest(
        self, changes: DataFrame, effective_col: str, *extra_keys: str
    ) -> DataFrame:
        """Return the latest version per key, or nulls if the key has no effective time."""
        with_age = changes.filter(col(self.key).isNotNull()).withColumns(
            {
                "valid_from": col(effective_col),
                "_age": -unix_micros(to_timestamp(effective_col)),
            }
        )
        keys = [self.key, *extra_keys]
        latest_rows = deduplicate_by_min(
            with_age,
            keys,
            ["_age", *self.attributes, "valid_from"],
            nulls_last=["_age"],
        )
        has_valid_from = col("valid_from").isNotNull()
        attributes = (
            when(has_valid_from, col(name)).alias(name) for name in self.attributes
        )
        return latest_rows.select(*keys, "valid_from", *attributes)

    def intervals(self, versions: DataFrame) -> DataFrame:
        """Add `valid_to` and `is_current`. Versions with unchanged attributes are kept."""
        time_type = versions.schema["valid_from"].dataType
        if isinstance(time_type, DateType):
            # There is at most one version per key and day, so each window partition is small.
            valid_to = date_sub(lead("valid_from").over(self._in_order()), 1)
            with_valid_to = versions.withColumn("valid_to", valid_to)
        else:
            valid_to = col("next.valid_from") - timedelta(seconds=1)
            # Including the attributes in both branches of `with_next_row` lets it reuse a shuffle.
            with_valid_to = with_next_row(
                versions, self.key, ["valid_from"], self.attributes
            )
            with_valid_to = with_valid_to.withColumn("valid_to", valid_to)
        return with_valid_to.select(
            *versions.columns,
            coalesce("valid_to", lit(OPEN_END_DATE).cast(time_type)).alias("valid_to"),
            col("valid_to").isNull().alias("is_current"),
        )

    def revisions(self, existing: DataFrame, versions: DataFrame) -> DataFrame:
        """Return the rows to upsert into the `existing` dimension to apply new `versions`.

        These are versions not yet stored, versions that win the tie-break against an existing one
        with the same `valid_from`, and existing versions whose interval is shortened.
        """
        # Skip versions that ended well before the earliest new one, as they cannot change.
        cutoff = versions.agg(date_sub(F.min("valid_from"), 1)).scalar()
        recent = existing.filter(col("valid_to") >= cutoff)
        affected = null_safe_semi_join(recent, versions, [self.key]).select(
            self.key,
            "valid_from",
            *self.attributes,
            col("valid_to").alias("_stored_to"),
        )
        merged = deduplicate_by_min(
            union_all(affected, versions),
            [self.key, "valid_from"],
            [*self.attributes, "_stored_to"],
            nulls_last=["_stored_to"],
        )
        is_unchanged = col("valid_to").eqNullSafe(col("_stored_to"))
        return self.intervals(merged).filter(~is_unchanged).drop("_stored_to")

    def compact(self, versions: DataFrame) -> DataFrame:
        """Collapse consecutive identical daily versions, adding the run length as `snapshots`."""
        state = struct(*self.attributes)
        window = self._in_order()
        numbered = versions.withColumns(
            {
                "_position": row_number().over(window),
                "_end": count("*").over(Window.partitionBy(self.key)) + 1,
                "_repeats": state.eqNullSafe(lag(state).over(window)),
            }
        )
        run_end = coalesce(lead("_position").over(window), "_end")
        return numbered.filter(~col("_repeats")).select(
            *versions.columns, (run_end - col("_position")).alias("snapshots")
        )

    def _in_order(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy("valid_from")

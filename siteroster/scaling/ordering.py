"""Skew-tolerant first/last row selection, row numbering and lag/lead within groups.

A window partitioned by site or URL sends all rows of the largest site or URL to a single task.
These helpers return the same results while keeping large groups distributed across tasks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from siteroster.workspace import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's first row by ``order`` (nulls first), using map-side aggregation."""
    return _select_one_per_key(df, keys, order, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return each key's last row by ``order`` (nulls first), using map-side aggregation."""
    return _select_one_per_key(df, keys, order, F.max_by)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in keys))
    selected = df.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order)).alias("_picked")
    )
    return selected.select(
        *(name if name in keys else f"_picked.{name}" for name in df.columns)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Groups that are globally sorted and range-partitioned into roughly equal partitions.

    A large group spans many partitions. Each method computes a partition-local result, then
    combines it with a carry-over from the group's other partitions, derived from one summary row
    per partition.
    """

    _sliced: DataFrame
    _keys: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> Self:
        """Sort ``df`` by ``order`` within the groups of ``keys``, which must not be null."""
        partitioned = (
            df.repartitionByRange(*keys, *order)
            .sortWithinPartitions(*keys, *order)
            .withColumns(
                {
                    "_slice": F.spark_partition_id(),
                    "_at": F.monotonically_increasing_id(),
                }
            )
        )
        # Range boundaries are sampled, so materialize to give all later steps the same partitions.
        return cls(materialize(partitioned), tuple(keys))

    @property
    def rows(self) -> DataFrame:
        """The rows, with the columns added so far."""
        return self._sliced.drop("_slice", "_at")

    def with_position(self, name: str, start: int = 0) -> Self:
        """Add consecutive row numbers within each group, beginning at ``start``."""
        return self.with_total_before(name, F.lit(1), start)

    def with_total_before(self, name: str, value: Column, start: int = 0) -> Self:
        """Add ``start`` plus the running sum of ``value`` over the group's preceding rows."""
        carry_window = _preceding_rows(
            Window.partitionBy(*self._keys).orderBy("_slice")
        )
        local_window = _preceding_rows(
            Window.partitionBy(*self._keys, "_slice").orderBy("_at")
        )
        return self._combine(
            name,
            F.zeroifnull("_local") + F.zeroifnull("_carried") + start,
            local=F.sum(value).over(local_window),
            summaries=self._sliced.groupBy(*self._keys, "_slice").agg(
                F.sum(value).alias("_total")
            ),
            carried=F.sum("_total").over(carry_window),
        )

    def with_previous(self, name: str, value: Column) -> Self:
        """Add the nearest non-null ``value`` among the group's preceding rows."""
        return self._with_nearest(name, value, direction=1)

    def with_next(self, name: str, value: Column) -> Self:
        """Add the nearest non-null ``value`` among the group's following rows."""
        return self._with_nearest(name, value, direction=-1)

    def _with_nearest(self, name: str, value: Column, direction: int) -> Self:
        row_order = F.col("_at") * direction
        partition_order = F.col("_slice") * direction
        last_value = F.max_by(value, F.when(value.isNotNull(), row_order))
        carry_window = _preceding_rows(
            Window.partitionBy(*self._keys).orderBy(partition_order)
        )
        local_window = _preceding_rows(
            Window.partitionBy(*self._keys, "_slice").orderBy(row_order)
        )
        return self._combine(
            name,
            F.coalesce("_local", "_carried"),
            local=F.last(value, ignorenulls=True).over(local_window),
            summaries=self._sliced.groupBy(*self._keys, "_slice").agg(
                last_value.alias("_edge")
            ),
            carried=F.last("_edge", ignorenulls=True).over(carry_window),
        )

    def _combine(
        self,
        name: str,
        result: Column,
        local: Column,
        summaries: DataFrame,
        carried: Column,
    ) -> Self:
        join_keys = [*self._keys, "_slice"]
        # Only groups that cross a partition boundary have a carry-over: at most one per partition.
        carry_df = summaries.select(*join_keys, carried.alias("_carried")).dropna(
            subset="_carried"
        )
        combined = (
            self._sliced.withColumn("_local", local)
            .join(carry_df, join_keys, "left")
            .select(*self._sliced.columns, result.alias(name))
        )
        return replace(self, _sliced=combined)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_position(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    order: Sequence[Column | str],
    start: int = 0,
) -> DataFrame:
    """Add a bigint row number within each group, sorted by ``order`` and beginning at ``start``."""
    return OrderedGroups.of(df, keys, order).with_position(name, start).rows

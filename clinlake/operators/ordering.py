"""Skew-aware row numbering and lead/lag over ordered groups, splitting hot groups across tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake import settings
from clinlake.operators.skew import find_hot_keys
from clinlake.storage import materialize


@dataclass(frozen=True)
class GroupWindow:
    """Standard window functions partitioned by ``keys`` and sorted by ``order``, which must have no ties."""

    keys: Sequence[str]
    order: Sequence[str]

    def number(self, df: DataFrame) -> DataFrame:
        """Add the 1-based row number as ``position`` and the group's row count as ``group_size``."""
        partition_window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {
                "position": F.row_number().over(self._window).cast("bigint"),
                "group_size": F.count("*").over(partition_window),
            }
        )

    def neighbour(
        self, numbered: DataFrame, column: str, offset: int, output_column: str
    ) -> DataFrame:
        """Add ``output_column`` as the lead of ``column`` by ``offset`` rows, or the lag if ``offset`` is negative."""
        return numbered.withColumn(
            output_column, F.lead(column, offset).over(self._window)
        )

    @property
    def _window(self):
        return Window.partitionBy(*self.keys).orderBy(*self.order)


class _SkewedGroupWindow(GroupWindow):
    """``GroupWindow`` for groups too large for one task. Numbers each range partition, then adds its offset."""

    def number(self, df: DataFrame) -> DataFrame:
        partitioned = df.repartitionByRange(
            settings.get_parallelism(df.sparkSession), *self.keys, *self.order
        )
        # Range boundaries are non-deterministic, so materialize the rows before reading them twice.
        rows = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
        partition_window = Window.partitionBy(*self.keys)
        row_count = F.col("count")
        offsets = (
            rows.groupBy(*self.keys, "_range")
            .count()
            .withColumn(
                "_offset",
                F.sum(row_count).over(partition_window.orderBy("_range")) - row_count,
            )
            .withColumn("group_size", F.sum(row_count).over(partition_window))
            .drop("count")
        )
        local_row_number = F.row_number().over(
            Window.partitionBy(*self.keys, "_range").orderBy(*self.order)
        )
        return (
            rows.drop("group_size")
            .join(offsets, [*self.keys, "_range"])
            .withColumn("position", F.col("_offset") + local_row_number)
            .drop("_range", "_offset")
        )

    def neighbour(
        self, numbered: DataFrame, column: str, offset: int, output_column: str
    ) -> DataFrame:
        shifted = numbered.select(
            *self.keys,
            (F.col("position") - offset).alias("position"),
            F.col(column).alias(output_column),
        )
        return numbered.join(shifted, [*self.keys, "position"], "left")


def transform_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, GroupWindow], DataFrame],
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` separately to regular and skewed groups, each with the appropriate ``GroupWindow``.

    Keys must not be null. ``count_in`` is an optional, cheaper DataFrame to scan for hot keys.
    """
    hot_keys = find_hot_keys(df if count_in is None else count_in, keys)
    if hot_keys is None:
        return transform(df, GroupWindow(keys, order))
    tagged = hot_keys.tag(df, F.xxhash64(*keys))
    regular, skewed = (
        tagged.filter(predicate("_slices")).drop("_slices")
        for predicate in (F.isnull, F.isnotnull)
    )
    return transform(regular, GroupWindow(keys, order)).unionByName(
        transform(skewed, _SkewedGroupWindow(keys, order))
    )

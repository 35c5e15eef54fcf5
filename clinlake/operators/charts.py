"""Build chart datasets, with one chart per value of ``by``.

Facts are aggregated first: counted, or summed if a ``value`` column is given. Subsequent window functions process only
a chart's aggregated cells, regardless of the size of the fact table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.operators.records import PATIENT_KEY

# Maximum number of points in a line chart.
LINE_POINTS = 20


def heatmap_cells(
    facts: DataFrame,
    by: str,
    x: str,
    y: str,
    value: str | None = None,
    domain: tuple[float, float] | None = None,
) -> DataFrame:
    """Build a dense grid of each chart's x and y values, with each cell's total as ``value``.

    ``scaled`` is that total min-max scaled over the grid, or over a fixed ``domain``. The x axis must have low
    cardinality, such as the months of a year; the y axis can have any cardinality.
    """
    totals = facts.groupBy(by, x, y).agg(_sum_or_zero(value).alias("total"))
    x_axes = totals.groupBy(by).agg(F.collect_set(x).alias("x_axis"))
    rows = totals.groupBy(by, y).agg(_totals_by(x))
    grid = rows.join(x_axes, by).withColumn(x, F.explode("x_axis"))
    cells = grid.select(by, x, y, _total_at(x).alias("value"))
    window = Window.partitionBy(by)
    low, high = (
        map(F.lit, domain)
        if domain
        else (F.min("value").over(window), F.max("value").over(window))
    )
    return cells.withColumn(
        "scaled", F.coalesce(F.try_divide(F.col("value") - low, high - low), F.lit(0.5))
    )


def stacked_series(
    facts: DataFrame,
    by: str,
    label: str,
    category: str,
    order: Sequence[str],
    value: str | None = None,
) -> DataFrame:
    """Return a stacked bar segment per ``label`` and category in ``order``, with its value, offsets and bar total."""
    sizes = [_sum_or_zero(value, where=F.col(category) == name) for name in order]
    offsets = [
        sum(sizes[:index], F.lit(0).cast("bigint")) for index in range(len(order) + 1)
    ]
    segments = (
        F.struct(
            F.lit(name).alias(category),
            size.alias("value"),
            low.alias("lower_offset"),
            high.alias("upper_offset"),
        )
        for name, size, low, high in zip(order, sizes, offsets, offsets[1:])
    )
    return (
        facts.groupBy(by, label)
        .agg(F.array(*segments).alias("segments"), offsets[-1].alias("label_total"))
        .withColumn("max_total", F.max("label_total").over(Window.partitionBy(by)))
        .select(by, label, F.inline_outer("segments"), "label_total", "max_total")
    )


def radar_profile(
    facts: DataFrame, by: str, axis: str, axes: DataFrame, value: str | None = None
) -> DataFrame:
    """Return evenly spaced radar axes, each with its ``total`` and a ``value`` normalized by the chart's maximum.

    ``axes`` has two columns: the axis name and its sort position.
    """
    axis_names = axes.toDF("axis", "place").agg(
        F.sort_array(F.collect_list(F.struct("place", "axis")))["axis"]
    )
    return (
        facts.filter(F.isnotnull(axis))
        .groupBy(by, axis)
        .agg(_sum_or_zero(value).alias("total"))
        .groupBy(by)
        .agg(_totals_by(axis), F.max("total").alias("largest"))
        .withColumn("axes", axis_names.scalar())
        .select("*", F.posexplode_outer("axes").alias("axis_index", "axis"))
        .select(
            by,
            "axis",
            "axis_index",
            (2 * math.pi * F.col("axis_index") / F.size("axes")).alias("angle"),
            _total_at("axis").alias("total"),
            F.try_divide(_total_at("axis"), "largest").alias("value"),
        )
    )


def latest_points(
    points: DataFrame, series_key: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the latest ``limit`` points of each series, with a zero-based ``point_index`` from oldest to newest.

    Spark also applies the rank limit before the shuffle, so a long series is never sent in full to a single task.
    """
    window = Window.partitionBy(*series_key)
    ranked = points.withColumn(
        "_age", F.row_number().over(window.orderBy(*map(F.desc, order_by)))
    )
    index = (F.max("_age").over(window) - F.col("_age")).alias("point_index")
    return ranked.filter(F.col("_age") <= limit).select(
        *series_key, index, *points.drop(*series_key).columns
    )


def weight_readings(evaluations: DataFrame) -> DataFrame:
    """Extract weight curve points from evaluations with a non-null patient, date and weight."""
    valid = evaluations.filter(
        F.isnotnull("patient_id") & F.isnotnull("date") & F.isnotnull("weight")
    )
    return valid.select(
        *PATIENT_KEY, "id", "date", F.col("weight").cast("double").alias("value")
    )


def latest_weights(readings: DataFrame, limit: int = LINE_POINTS) -> DataFrame:
    return latest_points(readings.distinct(), PATIENT_KEY, ["date", "id"], limit)


def _sum_or_zero(value: str | None, where: Column | None = None) -> Column:
    amount = F.col(value) if value else F.lit(1)
    return F.coalesce(
        F.sum(amount if where is None else F.when(where, amount)), F.lit(0)
    )


def _totals_by(axis: str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct(axis, "total"))).alias("totals")


def _total_at(axis: str) -> Column:
    return F.coalesce(F.try_element_at("totals", axis), F.lit(0))

"""Per-source counts, samples and sketches of raw tables. Each table is scanned for all its sources at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.dates import month_start
from clinlake.functions.text import quoted
from clinlake.functions.values import is_finite, row_to_json
from clinlake.operators.catalog import TABLE_KEY
from clinlake.operators.skew import union_all
from clinlake.vocabulary import SAMPLE_ROWS

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact ``row_count`` per source and table."""
    tagged = union_all(
        [
            df.select("source_name", F.lit(name).alias("table_name"))
            for name, df in tables.items()
        ]
    )
    return tagged.groupBy(TABLE_KEY).agg(F.count("*").alias("row_count"))


def collect_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value: Column,
    limit: int = SAMPLE_ROWS,
) -> DataFrame:
    """Collect ``value`` from the first ``limit`` rows of each group into ``sample_data``.

    Spark applies the rank limit before the shuffle as well, so each task sends at most ``limit`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    top_rows = df.withColumn("_rank", rank).filter(F.col("_rank") <= limit)
    ranked_values = F.collect_list(F.struct("_rank", value.alias("value")))
    return top_rows.groupBy(*keys).agg(
        F.sort_array(ranked_values)["value"].alias("sample_data")
    )


def sample_rows(df: DataFrame, limit: int = SAMPLE_ROWS) -> DataFrame:
    """Collect up to ``limit`` rows per source as JSON ``sample_data``, taking the lowest by the first column."""
    columns = _value_columns(df)
    return collect_first(
        df, ["source_name"], quoted(columns[0]), row_to_json(columns), limit
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact row count, the column names and a sample for each source and table."""
    samples = [
        sample_rows(df).withColumns(
            {"table_name": F.lit(name), "column_names": F.lit(_value_columns(df))}
        )
        for name, df in tables.items()
    ]
    profiles = (
        count_rows(tables)
        .join(union_all(samples), TABLE_KEY)
        .withColumn("sample_count", F.size("sample_data"))
    )
    return profiles.select(
        *TABLE_KEY, "row_count", "column_names", "sample_count", "sample_data"
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per source, table and column."""

    def build_column_stats(name: str) -> Column:
        column = F.col(quoted(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("null_count"),
            F.hll_sketch_estimate(
                _hll_sketch(F.when(column.isNotNull(), F.xxhash64(column)))
            ).alias("distinct_estimate"),
        )

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        stats = df.groupBy("source_name").agg(
            F.array(*map(build_column_stats, _value_columns(df))).alias("columns")
        )
        return stats.select(
            "source_name", F.lit(name).alias("table_name"), F.inline_outer("columns")
        )

    return union_all([profile_table(name, df) for name, df in tables.items()])


def estimate_distinct_patients(visits: DataFrame) -> DataFrame:
    """Estimate distinct patients by month, by year and overall, per source and across sources (null ``source_name``).

    Sketches are built once per source and month, then merged for longer periods and cross-source totals.
    """
    monthly_sketches = (
        visits.filter(F.isnotnull("date") & F.isnotnull("patient_id"))
        .groupBy("source_name", month_start("date").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            _hll_sketch(F.xxhash64("source_name", "patient_id")).alias("patients"),
        )
    )
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupingSets([["source_name", "period"], ["period"]], "source_name", "period")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias(
                "patient_estimate"
            ),
        )
    )


def estimate_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    percentiles: Sequence[int] = (5, 50, 95),
    accuracy: int = 1_000,
) -> DataFrame:
    """Compute the range and approximate percentiles of finite measure values, per source and overall (null source)."""
    values = df.unpivot("source_name", list(measures), "measure", "value").filter(
        is_finite(F.col("value"))
    )
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return values.groupingSets(
        [["source_name", "measure"], ["measure"]], "source_name", "measure"
    ).agg(
        F.count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *(
            quantiles[index].alias(f"p{percentile:02d}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def _hll_sketch(hashes: Column) -> Column:
    return F.hll_sketch_agg(hashes, _SKETCH_BITS)


def _value_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != "source_name"]

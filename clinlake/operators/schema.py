"""Conform DataFrames to a fixed schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinlake.functions.values import lenient_cast


def conform_schema(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Select exactly ``fields``, in order and cast to their types. Missing fields and failed casts become null."""
    source_types = dict(df.dtypes)

    def conform_column(name: str, to_type: str) -> Column | str:
        if name not in source_types:
            return F.lit(None).cast(to_type).alias(name)
        return (
            name
            if source_types[name] == to_type
            else lenient_cast(F.col(name), source_types[name], to_type).alias(name)
        )

    return df.select(
        [conform_column(name, to_type) for name, to_type in fields.items()]
    )


def coalesce_variants(
    df: DataFrame, variants: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace each field's candidate columns with a single column holding their first non-null value."""
    candidates = {column for columns in variants.values() for column in columns}
    merged = df.withColumns(
        {field: F.coalesce(*columns) for field, columns in variants.items()}
    )
    return merged.drop(*(candidates - set(variants)))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser can recognise as empty."""
    return spark.range(0).select(
        [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def to_ddl(fields: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())

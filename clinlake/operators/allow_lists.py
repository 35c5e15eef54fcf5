"""Derive, merge and audit each source's allow-list of tables to ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.operators.catalog import (
    TABLE_KEY,
    candidate_tables,
    database_sources,
    has_allow_list,
    has_keyword,
    explode_allow_lists,
)
from clinlake.operators.skew import lookup


def refine_allow_lists(entries: DataFrame, order: str = "entry_no") -> DataFrame:
    """Collect each reported source's error-free tables that match a keyword into ``derived``, sorted by ``order``."""
    relevant = F.when(
        F.isnull("error") & has_keyword(),
        F.struct(F.col(order).alias("place"), "table_name"),
    )
    return entries.groupBy("source_name").agg(
        F.sort_array(F.collect_list(relevant))["table_name"].alias("derived")
    )


def merge_allow_lists(
    registry: DataFrame, derived_lists: DataFrame, overwrite: bool = False
) -> DataFrame:
    """Fill the registry's empty allow-lists from ``derived_lists``, adding the ``action`` taken and ``derived_count``.

    With ``overwrite``, derived lists also replace existing ones.
    """
    should_fill = F.isnotnull("derived") & (F.lit(overwrite) | ~has_allow_list())
    merged = registry.join(derived_lists, "source_name", "left").withColumns(
        {
            "tables_to_include": F.when(should_fill, F.col("derived")).otherwise(
                F.col("tables_to_include")
            ),
            "action": F.when(should_fill, "filled")
            .when(has_allow_list(), "kept")
            .otherwise("no_report"),
            "derived_count": F.array_size("derived"),
        }
    )
    return merged.drop("derived")


def audit_allow_lists(registry: DataFrame, tables: DataFrame) -> DataFrame:
    """Find allow-list entries that match no table (``unknown``) and keyword matches not on the list (``unlisted``).

    For an unknown entry, ``suggestion`` is a table whose name differs only in case or leading and trailing spaces.
    """
    sources_with_list = (
        database_sources(registry).filter(has_allow_list()).select("source_name")
    )
    existing = lookup(
        candidate_tables(tables).select(TABLE_KEY),
        sources_with_list,
        ["source_name"],
        "semi",
    )
    listed = explode_allow_lists(registry)
    name_key = F.lower(F.trim("table_name"))
    suggestions = existing.groupBy("source_name", name_key.alias("folded")).agg(
        F.min("table_name").alias("suggestion")
    )
    unknown = (
        listed.join(existing, TABLE_KEY, "anti")
        .withColumn("folded", name_key)
        .join(suggestions, ["source_name", "folded"], "left")
        .select(*TABLE_KEY, F.lit("unknown").alias("finding"), "suggestion")
    )
    unlisted = (
        existing.filter(has_keyword())
        .join(listed, TABLE_KEY, "anti")
        .withColumn("finding", F.lit("unlisted"))
    )
    return unknown.unionByName(unlisted, allowMissingColumns=True)

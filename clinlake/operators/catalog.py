"""Select and describe source tables using catalog metadata.

``tables`` and ``columns`` hold metadata for any number of databases and follow the ``catalog_tables`` and
``catalog_columns`` input schemas. ``registry`` follows the ``source_registry`` schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake import vocabulary
from clinlake.functions.rules import nested_literal
from clinlake.functions.text import contains_any, like_any, matching_substrings
from clinlake.operators.encoders import Encoder
from clinlake.operators.matching import VectorMatcher
from clinlake.operators.skew import lookup
from clinlake.storage import materialize

TABLE_KEY = ["source_name", "table_name"]


def filter_source_schema(catalog: DataFrame) -> DataFrame:
    return catalog.filter(F.col("table_schema") == vocabulary.SOURCE_SCHEMA).drop(
        "table_schema"
    )


def candidate_tables(tables: DataFrame) -> DataFrame:
    """Return the tables and views eligible for ingestion."""
    return filter_source_schema(tables).filter(
        F.col("table_type").isin(*vocabulary.TABLE_TYPES)
    )


def database_sources(registry: DataFrame) -> DataFrame:
    return registry.filter(F.col("source_type") == "postgres")


def has_allow_list() -> Column:
    return F.coalesce(F.size("tables_to_include") > 0, F.lit(False))


def has_keyword(keywords: Sequence[str] = vocabulary.RELEVANCE_KEYWORDS) -> Column:
    return contains_any(F.lower("table_name"), keywords)


def numbered_labels(spark: SparkSession, texts: Sequence[str]) -> DataFrame:
    """Build a matcher's ``(label, text)`` DataFrame, using each text's zero-based index as its label."""
    indexed_texts = F.posexplode(nested_literal(list(texts), "array<string>")).alias(
        "label", "text"
    )
    return spark.range(1, numPartitions=1).select(indexed_texts)


def filter_tables_by_keyword(
    tables: DataFrame, keywords: Sequence[str] = vocabulary.RELEVANCE_KEYWORDS
) -> DataFrame:
    """Return the candidate tables whose name contains a keyword, with the matched ``keywords``."""
    relevant = candidate_tables(tables).filter(has_keyword(keywords))
    return relevant.select(
        *TABLE_KEY,
        matching_substrings(F.lower("table_name"), keywords).alias("keywords"),
    )


def score_table_relevance(
    tables: DataFrame,
    columns: DataFrame,
    encoder: Encoder,
    keywords: Sequence[str] = vocabulary.RELEVANCE_KEYWORDS,
    threshold: float = vocabulary.RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Score each candidate table by the highest semantic similarity of its name or any column name to a keyword."""
    terms = _extract_terms(tables, columns)
    return (
        lookup(terms, _score_terms(terms, encoder, keywords), ["term"])
        .groupBy(TABLE_KEY)
        .agg(F.max("score").alias("score"), F.bool_or("own").alias("is_candidate"))
        .filter("is_candidate")
        .select(*TABLE_KEY, "score", (F.col("score") >= threshold).alias("relevant"))
    )


def select_source_tables(
    registry: DataFrame, tables: DataFrame, columns: DataFrame, encoder: Encoder | None
) -> DataFrame:
    """Return the catalog rows of the tables to ingest, each with its selection ``method``.

    A source's allow-list takes precedence. Without one, tables are selected by semantic similarity, falling back to
    keyword matching if the source disables the language model or there is no ``encoder``.
    """
    use_keywords = F.col("disable_taln") if encoder else F.lit(True)
    method = (
        F.when(has_allow_list(), "allow_list")
        .when(use_keywords, "keyword")
        .otherwise("similarity")
    )
    methods = database_sources(registry).select("source_name", method.alias("method"))
    candidates = lookup(candidate_tables(tables), methods, ["source_name"], "inner")

    selected_keys = explode_allow_lists(registry).withColumn(
        "method", F.lit("allow_list")
    )
    if encoder:
        terms = lookup(
            _extract_terms(tables, columns),
            methods.filter("method = 'similarity'"),
            ["source_name"],
            "semi",
        )
        scores = _score_terms(terms, encoder, vocabulary.RELEVANCE_KEYWORDS)
        relevant = lookup(
            terms,
            scores.filter(F.col("score") >= vocabulary.RELEVANCE_THRESHOLD),
            ["term"],
            "semi",
        )
        selected_keys = selected_keys.union(
            relevant.select(*TABLE_KEY, F.lit("similarity")).distinct()
        )
    keyword_matches = candidates.filter((F.col("method") == "keyword") & has_keyword())
    return keyword_matches.unionByName(
        candidates.join(selected_keys, [*TABLE_KEY, "method"], "semi")
    )


def select_tables_by_pattern(
    registry: DataFrame,
    tables: DataFrame,
    columns: DataFrame,
    table_patterns: Sequence[str] = vocabulary.TABLE_PATTERNS,
    column_patterns: Sequence[str] = vocabulary.COLUMN_PATTERNS,
) -> DataFrame:
    """Select tables by allow-list, or by table and column name patterns for sources without one."""
    sources = database_sources(registry).select(
        "source_name", has_allow_list().alias("listed")
    )
    matches = filter_source_schema(columns).filter(
        like_any(F.col("table_name"), table_patterns)
        | like_any(F.col("column_name"), column_patterns)
    )
    selected_keys = (
        explode_allow_lists(registry)
        .withColumn("listed", F.lit(True))
        .union(matches.select(*TABLE_KEY, F.lit(False)))
    )
    candidates = lookup(candidate_tables(tables), sources, ["source_name"], "inner")
    return candidates.join(
        selected_keys.distinct(), [*TABLE_KEY, "listed"], "semi"
    ).drop("listed")


def explode_allow_lists(registry: DataFrame) -> DataFrame:
    """Explode each database source's allow-list into one row per distinct table name."""
    table_names = F.explode(F.array_distinct(F.array_compact("tables_to_include")))
    return database_sources(registry).select(
        "source_name", table_names.alias("table_name")
    )


def with_ordered_columns(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Add each table's ``columns`` as ``(name, type)`` structs in ordinal order, or an empty array if it has none."""
    column = F.struct(
        F.col("column_name").alias("name"), F.col("data_type").alias("type")
    ).alias("column")
    ordered_columns = F.sort_array(
        F.collect_list(F.struct("ordinal_position", column))
    )["column"]
    table_columns = (
        filter_source_schema(columns)
        .groupBy(TABLE_KEY)
        .agg(ordered_columns.alias("columns"))
    )
    return tables.join(table_columns, TABLE_KEY, "left").withColumn(
        "columns", F.coalesce("columns", F.array())
    )


def estimate_rows(
    estimate: Column, exact_count: Column, threshold: int = vocabulary.LARGE_TABLE_ROWS
) -> Column:
    """Return the database's row estimate if above ``threshold``, 0 if statistics are missing, else the exact count."""
    return (
        F.when(estimate.isNull(), 0)
        .when(estimate > threshold, estimate)
        .otherwise(exact_count)
    )


def discover_tables(
    registry: DataFrame, tables: DataFrame, columns: DataFrame, encoder: Encoder | None
) -> DataFrame:
    """Return a report entry per selected table, plus an ``unreachable`` error per database with no catalog rows."""
    selected = with_ordered_columns(
        select_source_tables(registry, tables, columns, encoder), columns
    )
    discovered = selected.select(
        *TABLE_KEY,
        "table_type",
        "reltuples",
        F.when(F.col("readable"), F.col("columns")).alias("columns"),
        F.when(~F.col("readable"), "unreadable").alias("error"),
    )
    missing_sources = database_sources(registry).join(
        tables.select("source_name").distinct(), "source_name", "anti"
    )
    unreachable = missing_sources.select(
        "source_name", F.lit("unreachable").alias("error")
    )
    return discovered.unionByName(unreachable, allowMissingColumns=True)


def _extract_terms(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Return one ``term`` row per table name and column name, with ``own`` set to true for table names."""
    table_terms = candidate_tables(tables).select(
        *TABLE_KEY, F.col("table_name").alias("term"), F.lit(True).alias("own")
    )
    return table_terms.union(
        filter_source_schema(columns).select(*TABLE_KEY, "column_name", F.lit(False))
    )


def _score_terms(
    terms: DataFrame, encoder: Encoder, keywords: Sequence[str]
) -> DataFrame:
    """Return the highest keyword similarity score for each distinct term."""
    matcher = VectorMatcher(numbered_labels(terms.sparkSession, keywords), encoder)
    return materialize(matcher.best(terms, "term").drop("label"))

"""The raw zone: unmodified snapshots of source tables, stored as ``raw/<table>/source_folder=<source>``.

The copy functions take the ``wanted`` tables for one batch of sources (a *wave*), as ``(source_name, table_name)``
rows. They return a row with ``rows_written`` and ``sample_data`` for each non-empty snapshot, and a row with an
``error`` for each failed one.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clinlake import settings, storage
from clinlake.concurrency import batches, run_each
from clinlake.functions.identifiers import folder_name
from clinlake.functions.text import quoted
from clinlake.functions.values import row_to_json
from clinlake.operators.schema import create_empty_df
from clinlake.operators.skew import lookup, union_all
from clinlake.sources.jdbc import Database, scan_jdbc_partitioned
from clinlake.sources.lake import (
    SOURCE_FOLDER,
    SPARK_ERRORS,
    Lake,
    format_error,
    build_source_filter,
    read_by_source,
    write_by_source,
    write_table,
)
from clinlake.vocabulary import SAMPLE_ROWS

log = logging.getLogger(__name__)

_COPY_RESULT_SCHEMA = "source_name string, table_name string, rows_written bigint, sample_data array<string>, error string"
_TABLE_BATCH_SIZE = 256


def copy_extracts(
    tables: Sequence[str],
    read: Callable[[str], DataFrame],
    wanted: DataFrame,
    lake: Lake,
    only: DataFrame | Sequence[str] | None = None,
) -> DataFrame:
    """Snapshot tables that already combine all sources, with one full scan per table regardless of source count.

    Overwrites the whole table or, with ``only``, just those sources' partitions. In both cases, no stale rows remain
    for a source that failed or is no longer requested. Failures are isolated per source.
    """
    spark = lake.spark
    requested_by_table = wanted.filter(F.col("table_name").isin(list(tables))).groupBy(
        "table_name"
    )
    source_stats = requested_by_table.agg(
        F.min("source_name"), F.max("source_name"), F.count("*")
    ).collect()
    stats_by_table = {table: stats for table, *stats in source_stats}
    if isinstance(only, Sequence):
        only = spark.createDataFrame(
            pa.table({"source_name": pa.array(only, pa.string())})
        )

    def copy_table(table: str) -> DataFrame:
        sources = wanted.filter(F.col("table_name") == table).select("source_name")
        path = lake.raw(table)
        try:
            df = _filter_by_sources(
                read(table), sources, *stats_by_table.get(table, (None, None, 0))
            )
            errors = _write_sources(df, sources, path, only)
            summaries = [
                _summarize_snapshots(
                    table, _read_snapshots(spark, path, df.schema, only)
                )
            ]
        except SPARK_ERRORS as error:
            summaries, errors = [], dict.fromkeys(_collect_source_names(sources), error)
        failures = _create_results_df(
            spark,
            (
                _build_failure_result(source, table, error)
                for source, error in errors.items()
            ),
        )
        return union_all([failures, *summaries])

    return union_all(
        [_create_results_df(spark, []), *run_each(spark, copy_table, tables)]
    )


def copy_databases(
    databases: Sequence[Database], wanted: DataFrame, lake: Lake, threads: int = 16
) -> DataFrame:
    """Snapshot live database tables, ``threads`` at a time. ``wanted`` must include the ``reltuples`` row estimate.

    Each JDBC table needs its own Spark job, so table names are fetched to the driver in bounded batches.
    """
    spark = lake.spark
    databases_by_name = {database.name: database for database in databases}

    def copy_table(entry: Row) -> dict:
        source, table, estimated_rows, folder = entry
        try:
            df = scan_jdbc_partitioned(
                spark, databases_by_name[source], table, estimate=estimated_rows
            )
            df, observation = (
                df.withColumnRenamed("source_name", "original_source_name"),
                Observation(),
            )
            tagged_df = df.select(F.lit(source).alias("source_name"), "*").observe(
                observation, F.count("*").alias("rows")
            )
            snapshot_df = write_table(
                tagged_df, f"{lake.raw(table)}/{SOURCE_FOLDER}={folder}"
            )
            sample = [
                json
                for (json,) in snapshot_df.select(row_to_json(df.columns)).take(
                    SAMPLE_ROWS
                )
            ]
        except SPARK_ERRORS as error:
            return _build_failure_result(source, table, error)
        return _build_success_result(source, table, observation.get["rows"], sample)

    results_path = storage.new_scratch_path(spark)
    _create_results_df(spark, []).write.parquet(results_path)
    tables = wanted.select(
        "source_name", "table_name", "reltuples", folder_name("source_name")
    )
    for batch in batches(tables.toLocalIterator(), _TABLE_BATCH_SIZE):
        _create_results_df(spark, run_each(spark, copy_table, batch, threads)).coalesce(
            1
        ).write.mode("append").parquet(results_path)
    return spark.read.schema(_COPY_RESULT_SCHEMA).parquet(results_path)


def scan_zone_tables(
    spark: SparkSession, paths: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read Parquet tables, keyed by name. Missing or unreadable tables and snapshots are logged and skipped.

    Schemas may differ between sources. Missing columns are filled with nulls, and columns with conflicting types are
    cast to string.
    """

    def scan(path: str) -> DataFrame | None:
        try:
            return spark.read.parquet(path, mergeSchema=True).drop(SOURCE_FOLDER)
        except SPARK_ERRORS as error:
            folders = [
                name
                for name in storage.list_names(spark, path)
                if name.startswith(f"{SOURCE_FOLDER}=")
            ]
            if not folders:
                log.warning("Skipping %s: %s", path, format_error(error))
        snapshot_paths = [f"{path}/{folder}" for folder in folders]
        paths_by_schema = defaultdict(list)
        for snapshot_path, df in zip(
            snapshot_paths, run_each(spark, scan, snapshot_paths)
        ):
            if df is not None:
                paths_by_schema[df.schema].append(snapshot_path)
        return _union_schema_variants(
            [
                spark.read.schema(schema).parquet(*group)
                for schema, group in paths_by_schema.items()
            ]
        )

    return {
        name: df
        for name, df in zip(paths, run_each(spark, scan, paths.values()))
        if df is not None
    }


def _union_schema_variants(variants: Sequence[DataFrame]) -> DataFrame | None:
    types_by_column = defaultdict(set)
    for name, data_type in (column for df in variants for column in df.dtypes):
        types_by_column[name.lower()].add(data_type)

    def cast_conflicting_columns(df: DataFrame) -> DataFrame:
        conflicting_columns = [
            name for name in df.columns if len(types_by_column[name.lower()]) > 1
        ]
        return df.withColumns(
            {name: F.col(quoted(name)).cast("string") for name in conflicting_columns}
        )

    return (
        union_all([cast_conflicting_columns(df) for df in variants])
        if variants
        else None
    )


def _filter_by_sources(
    df: DataFrame,
    sources: DataFrame,
    min_name: str | None,
    max_name: str | None,
    source_count: int,
) -> DataFrame:
    """Filter ``df`` to ``sources``. The range predicate on the name lets Parquet skip other sources' row groups."""
    pruned_df = df.filter(
        F.col("source_name").between(F.lit(min_name), F.lit(max_name))
    )
    if source_count <= settings.BROADCAST_KEYS.get(df.sparkSession):
        matched_df = pruned_df.join(F.broadcast(sources), "source_name", "semi")
    else:
        matched_df = lookup(pruned_df, sources, ["source_name"], "semi")
    return matched_df.select(*map(quoted, df.columns))


def _collect_source_names(sources: DataFrame) -> list[str]:
    return sorted(
        name for (name,) in sources.select("source_name").distinct().collect()
    )


def _read_snapshots(
    spark: SparkSession, path: str, schema: StructType, only: DataFrame | None
) -> DataFrame:
    """Read a table's snapshots. With ``only``, read just those sources, without listing other sources' files."""
    if only is None:
        return read_by_source(spark, path, schema)
    existing_df = spark.createDataFrame(
        pa.table({"folder": pa.array(storage.list_names(spark, path), pa.string())})
    )
    requested_df = only.select(
        F.concat(F.lit(f"{SOURCE_FOLDER}="), folder_name("source_name")).alias("folder")
    )
    folders = existing_df.join(requested_df, "folder", "semi").collect()
    return spark.read.schema(schema).parquet(
        *(f"{path}/{folder}" for (folder,) in folders), recursiveFileLookup=True
    )


def _write_sources(
    df: DataFrame, sources: DataFrame, path: str, only: DataFrame | None
) -> dict[str, Exception]:
    """Write ``df`` partitioned by source, and return the error for each of ``sources`` that failed."""
    spark = df.sparkSession
    empty_df = create_empty_df(df.sparkSession, df.schema)
    full_overwrite = only is None or not storage.exists(spark, path)
    if not full_overwrite:
        # Truncate partitions left by an interrupted run first, as the source may no longer have rows to replace them.
        stale_folders = (
            _read_snapshots(spark, path, df.schema, only)
            .select(folder_name("source_name"))
            .distinct()
            .collect()
        )
        run_each(
            spark,
            lambda row: write_table(empty_df, f"{path}/{SOURCE_FOLDER}={row[0]}"),
            stale_folders,
        )
    try:
        write_by_source(df, path, "overwrite" if full_overwrite else "append")
        return {}
    except SPARK_ERRORS as error:
        log.warning(
            "Writing %s failed; retrying by groups of sources: %s",
            path,
            format_error(error),
        )
    if full_overwrite:
        write_by_source(empty_df, path)
    names = _collect_source_names(sources)
    return _isolate_failures(
        names,
        lambda group: write_by_source(
            df.filter(build_source_filter(group)), path, "append"
        ),
    )


def _isolate_failures(
    sources: Sequence[str], append: Callable[[Sequence[str]], None]
) -> dict[str, Exception]:
    """Append ``sources``, bisecting on error to find those that fail. Retries are safe: failed jobs commit nothing."""
    try:
        if sources:
            append(sources)
        return {}
    except SPARK_ERRORS as error:
        if len(sources) == 1:
            return {sources[0]: error}
    middle = len(sources) // 2
    return _isolate_failures(sources[:middle], append) | _isolate_failures(
        sources[middle:], append
    )


def _summarize_snapshots(table: str, df: DataFrame) -> DataFrame:
    """Return the row count and sample rows of each snapshot in a wave.

    Counting scans only ``source_name``, and sampling reads each snapshot's smallest file with enough rows. Only a
    count and a file name per snapshot are collected to the driver; the sampled rows stay on the executors.
    """
    spark = df.sparkSession
    file_counts = df.groupBy(
        "source_name", df.metadataColumn("_metadata")["file_path"].alias("uri")
    ).count()
    sample_uri = F.min_by(
        "uri", F.struct(-F.least("count", F.lit(SAMPLE_ROWS)), "count")
    )
    stats = (
        file_counts.groupBy("source_name")
        .agg(F.sum("count").alias("rows_written"), sample_uri.alias("uri"))
        .toArrow()
    )

    sample_files_df = spark.read.schema(df.schema).parquet(
        *map(unquote, stats["uri"].to_pylist())
    )
    row_index = sample_files_df.metadataColumn("_metadata")["row_index"]
    row = F.struct(
        row_index.alias("position"),
        row_to_json(df.drop("source_name").columns).alias("json"),
    )
    head_df = sample_files_df.filter(row_index < SAMPLE_ROWS).select(
        "source_name", row.alias("row")
    )
    samples = head_df.groupBy("source_name").agg(
        F.sort_array(F.collect_list("row"))["json"].alias("sample_data")
    )
    counts = spark.createDataFrame(stats.drop_columns("uri")).withColumn(
        "table_name", F.lit(table)
    )
    return counts.join(samples, "source_name")


def _build_success_result(
    source: str, table: str, row_count: int, sample: list[str]
) -> dict:
    return {
        "source_name": source,
        "table_name": table,
        "rows_written": row_count,
        "sample_data": sample,
    }


def _create_results_df(spark: SparkSession, results: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            list(results), to_arrow_schema(StructType.fromDDL(_COPY_RESULT_SCHEMA))
        )
    )


def _build_failure_result(source: str, table: str, error: Exception) -> dict:
    return {
        "source_name": source,
        "table_name": table,
        "error": f"copy failed: {format_error(error)}",
    }

"""Lake zone paths and helpers for reading and writing lake tables."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clinlake import storage
from clinlake.functions.identifiers import folder_name
from clinlake.functions.rules import nested_literal
from clinlake.functions.values import JSON_OPTIONS
from clinlake.operators.skew import rebalance, repartition_across_cores

# Exceptions raised by failed Spark reads and writes.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

# Partition column for tables partitioned by source. The original ``source_name`` is preserved in the data files.
SOURCE_FOLDER = "source_folder"


class Lake:
    """The folders of one lake. Without a ``root`` it is a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else storage.new_output_path(spark, "lake")
        )

    def raw(self, table: str) -> str:
        """Return the path for an unmodified copy of a source table."""
        return f"{self.root}/raw/{_encode_table_folder(table)}"

    def quarantine(self, table: str) -> str:
        """Return the path for a table's rejected rows and their rejection reasons."""
        return f"{self.root}/quarantine/{_encode_table_folder(table)}"

    def processed(self, name: str) -> str:
        """Return the path for a cleaned, coded or linked table."""
        return f"{self.root}/processed/{name}"

    def pivot(self, name: str = "patients") -> str:
        """Return the path for the canonical patient table."""
        return f"{self.root}/pivot/{name}"

    def published(self, name: str) -> str:
        """Return the path for a report or export used by external consumers."""
        return f"{self.root}/published/{name}"

    def metadata(self, name: str) -> str:
        """Return the path for metadata such as discovery reports, mappings, the registry or run progress."""
        return f"{self.root}/metadata/{name}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back so downstream steps don't recompute it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_by_source(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    count_in: DataFrame | None = None,
    small_sources: bool = False,
    then_by: Sequence[str] = (),
) -> None:
    """Write a Parquet table partitioned by ``source_name``, then by the ``then_by`` columns.

    Small sources get one file each, and large sources are split across tasks. ``count_in`` is a cheaper DataFrame
    from which to measure source sizes. Set ``small_sources`` when file-open overhead dominates, to distribute the
    sources across all cores.
    """
    rows = (
        repartition_across_cores(df, "source_name")
        if small_sources
        else rebalance(df, "source_name", count_in)
    )
    partition_columns = {SOURCE_FOLDER: folder_name("source_name")} | {
        f"{name}_folder": folder_name(name) for name in then_by
    }
    writer = rows.withColumns(partition_columns).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode, partitionBy=list(partition_columns))


def read_by_source(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table partitioned by source, pruning partitions to ``sources`` if given."""
    rows = spark.read.schema(
        StructType([*schema, StructField(SOURCE_FOLDER, StringType())])
    ).parquet(path)
    if sources is not None:
        partition_values = F.transform(
            nested_literal(list(sources), "array<string>"), folder_name
        )
        rows = rows.filter(F.array_contains(partition_values, F.col(SOURCE_FOLDER)))
    return rows.drop(*rows.columns[len(schema) :])


def build_source_filter(names: Sequence[str]) -> Column:
    """Build a predicate for ``source_name`` in ``names``. The range check enables Parquet row group skipping."""
    source = F.col("source_name")
    return (
        source.between(min(names), max(names)) & source.isin(list(names))
        if names
        else F.lit(False)
    )


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a JSON Lines folder and read it back."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)
    return read_json(df.sparkSession, path, df.schema)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS, mode="FAILFAST").json(path)


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Overwrite a folder of CSV files using RFC 4180 quoting."""
    df.write.mode("overwrite").csv(
        path,
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Register an external table partitioned by source. Dropping or re-registering it preserves the data files."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} exists and is not an external table; replacing it could delete its data"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}, {SOURCE_FOLDER} string) "
        f"USING parquet PARTITIONED BY ({SOURCE_FOLDER}) LOCATION :path",
        {"name": name, "path": path},
    )
    spark.catalog.recoverPartitions(name)


def format_error(error: Exception) -> str:
    """Return the first line of a Spark error, without the stack trace."""
    message = (
        str(error.java_exception) if isinstance(error, Py4JJavaError) else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__


def _encode_table_folder(table: str) -> str:
    """Hex-escape characters that are unsafe in paths or globs, since table names come from source systems."""
    return "".join(
        (
            char
            if char.isascii() and (char.isalnum() or (char == "_" and index))
            else f"-{ord(char):x}-"
        )
        for index, char in enumerate(table)
    )

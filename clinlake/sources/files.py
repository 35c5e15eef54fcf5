"""Load landing files as ``(file_path, modified_at, content)`` rows, the input format of this package's file readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake import storage

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read all files in a landing folder, with paths relative to ``root``."""
    return _with_relative_paths(
        spark.read.format("binaryFile").load(root, recursiveFileLookup=True), root
    )


def stream_files(
    spark: SparkSession, root: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream files from a landing folder as they arrive, reading each file once."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _with_relative_paths(
        reader.load(root, recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch),
        root,
    )


def filter_by_folder(files: DataFrame, folder: str) -> DataFrame:
    return files.filter(F.col("file_path").startswith(f"{folder}/"))


def select_source_json_files(files: DataFrame, folder: str) -> DataFrame:
    """Select files matching ``<folder>/<source_name>.json`` and extract ``source_name`` from the path."""
    json_files = filter_by_folder(files, folder).filter(
        F.col("file_path").endswith(".json")
    )
    return json_files.withColumn(
        "source_name", F.regexp_extract("file_path", r"(?s)^[^/]*/(.*)\.json\z", 1)
    )


def decode_utf8(content: str = "content") -> Column:
    """Decode a binary column as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(F.col(content).cast("string"))


def with_json_document(files: DataFrame, schema: str) -> DataFrame:
    """Replace ``content`` with a parsed ``document``, null unless the whole file is one JSON value matching ``schema``.

    ``from_json`` ignores trailing text and accepts an object as a single-element array. To parse strictly, the content
    is wrapped as the first member of a two-member object, and the result must have exactly those two keys. The keys
    contain the file's hash, so the content cannot spoof them.
    """
    wrapped = F.concat(
        F.format_string('{"document":{"%s":', "digest"),
        decode_utf8(),
        F.format_string(',"%s.":null}}', "digest"),
    )
    parsed = F.from_json(
        wrapped, f"document map<string,{schema}>, corrupt string", _STRICT_JSON_OPTIONS
    )
    has_expected_keys = F.map_keys("document") == F.array(
        "digest", F.concat("digest", F.lit("."))
    )
    # Use a generator so each file is parsed once, no matter how many filters and columns reference the result.
    return (
        files.withColumn("digest", F.md5("content"))
        .select("*", F.inline_outer(F.array(parsed)))
        .withColumn(
            "document",
            F.when(
                has_expected_keys & F.isnull("corrupt"), F.map_values("document")[0]
            ),
        )
        .drop("content", "digest", "corrupt")
    )


def _with_relative_paths(files: DataFrame, root: str) -> DataFrame:
    prefix = storage.qualify_path(files.sparkSession, root).rstrip("/") + "/"
    return files.select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )

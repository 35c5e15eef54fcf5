"""Streaming job runner and shared sinks. Each sink stores its checkpoint inside its table's folder."""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clinlake.sources.upserts import UpsertTable
from clinlake.storage import short_lived_scratch

# Streaming deduplication keeps state for every record. Spark's default state store holds it all on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count for progress reports costs an extra read per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """Stream writers that are ready to start, and a function that reads their output so far.

    State is stored on disk in RocksDB, unless the session or an existing checkpoint specifies another provider.
    """

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start the queries with the given trigger interval. They run until stopped."""
        with _use_default_conf(self.spark, _ROCKSDB_STATE_CONF):
            return [
                writer.trigger(processingTime=interval).start()
                for writer in self.writers
            ]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the queries, and return the result."""
        queries = []
        try:
            with _use_default_conf(self.spark, _ROCKSDB_STATE_CONF):
                for writer in self.writers:
                    queries.append(writer.trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


def append_to_parquet(df: DataFrame, path: str) -> DataStreamWriter:
    """Append to a Parquet table. The file sink's metadata log provides exactly-once semantics."""
    return df.writeStream.format("parquet").options(
        path=path, checkpointLocation=_get_checkpoint_path(path)
    )


def append_batches(
    df: DataFrame, path: str, transform: Callable[[DataFrame], DataFrame]
) -> DataStreamWriter:
    """Append each micro-batch after a batch-only ``transform``. A replayed batch overwrites its own partition."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            with short_lived_scratch(batch_df.sparkSession):
                transform(batch_df).write.mode("overwrite").parquet(
                    f"{path}/batch={batch_id}"
                )
        finally:
            batch_df.unpersist()

    return df.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", _get_checkpoint_path(path)
    )


def upsert_into(
    df: DataFrame,
    table: UpsertTable,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Upsert each micro-batch after an optional ``transform``. Batch ID tags on the table make replays idempotent."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if tag in table.tags:
            # The batch is already committed to the table, but must still be executed to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            with short_lived_scratch(batch_df.sparkSession):
                table.upsert(transform(batch_df) if transform else batch_df, tag)

    writer = df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return writer.option("checkpointLocation", _get_checkpoint_path(table.path))


@contextlib.contextmanager
def _use_default_conf(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``options`` the session hasn't set. Streams started within the block retain them."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, options[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _get_checkpoint_path(path: str) -> str:
    return f"{path}/_checkpoint"

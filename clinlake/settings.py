"""Settings read from the Spark session configuration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

# Shared folder containing an ONNX sentence model. If set, jobs use it instead of word vectors for text similarity.
ONNX_MODEL = "spark.clinlake.onnxModel"


@dataclass(frozen=True)
class Limit:
    """A size threshold at which an operator switches execution strategy. It never affects results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with more rows than this are treated as hot (skewed) and distributed across multiple tasks.
HOT_KEY_ROWS = Limit("spark.clinlake.hotKeyRows", 5_000)

# Maximum number of hot keys to broadcast. Larger lists fall back to a regular join.
BROADCAST_KEYS = Limit("spark.clinlake.broadcastKeys", 200_000)

# Target number of output rows per task, used to size the parallelism of fan-out joins.
TASK_ROWS = Limit("spark.clinlake.taskRows", 2_000_000)

# Maximum number of raw tables read by one query plan. Above this, tables are unioned in batches.
PLAN_TABLES = Limit("spark.clinlake.planTables", 200)

# Approximate number of sources per ingestion batch. An interruption loses at most one batch. Multi-source extracts
# are copied in a small number of batches, which may exceed this size.
MAX_SOURCES_PER_BATCH = Limit("spark.clinlake.waveSources", 500)

# Maximum number of word or label vectors to broadcast or hold in one task. Larger tables fall back to a join.
MAX_MATRIX_ROWS = Limit("spark.clinlake.matrixRows", 50_000)

# Distributed contraction of a link graph continues until at most this many edges remain.
MAX_EDGES_PER_TASK = Limit("spark.clinlake.taskEdges", 200_000)

# Maximum number of similar names per bucket. Larger buckets are split further.
MAX_NAMES_PER_BUCKET = Limit("spark.clinlake.bucketNames", 64)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work that is CPU-intensive relative to its input size, such as decoding files."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

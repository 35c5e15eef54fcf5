"""Track ingestion progress in the lake so that a later run can resume."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinlake import storage
from clinlake.operators.schema import to_ddl, create_empty_df
from clinlake.sources.files import with_json_document
from clinlake.sources.lake import Lake
from clinlake.sources.reports import ENTRY_FIELDS

REPORT_SCHEMA = "source_name string, run_no int, content binary"

_PROGRESS_ENTRY_FIELDS = ENTRY_FIELDS | {"rows_written": "bigint"}


@dataclass(frozen=True)
class IngestionProgress:
    """Persistent state of one ingestion: its runs and a report for each completed source.

    A report is a JSON array of entries, written after the source's snapshots. Unreadable reports count as missing.
    """

    lake: Lake
    folder: str

    @classmethod
    def start(cls, lake: Lake) -> IngestionProgress:
        """Start a new ingestion with no completed sources."""
        return cls._numbered(lake, _count(lake, lake.metadata("ingestions")) + 1)

    @classmethod
    def last(cls, lake: Lake) -> IngestionProgress:
        """Return the most recently started ingestion, or ingestion 1 if none exists."""
        return cls._numbered(lake, _count(lake, lake.metadata("ingestions")) or 1)

    @property
    def reports_path(self) -> str:
        return f"{self.folder}/reports"

    def begin_run(self) -> int:
        """Record the start of a new run and return its run number."""
        run_no = _count(self.lake, f"{self.folder}/runs") + 1
        storage.touch(self.lake.spark, f"{self.folder}/runs/{run_no:06d}")
        return run_no

    def has_reports(self) -> bool:
        return storage.exists(self.lake.spark, self.reports_path)

    def unfinished(self, registry: DataFrame) -> DataFrame:
        """Return the sources with no readable report at call time. Reports saved later don't affect the result."""
        if not self.has_reports():
            return registry
        return registry.join(
            self._readable().select("source_name"), "source_name", "anti"
        )

    def finish(self, sources: DataFrame, entries: DataFrame, run_no: int) -> None:
        """Save a report for each source in ``sources``. Sources with no ``entries`` get an empty report."""
        entry_structs = entries.select(
            "source_name", F.struct(*_PROGRESS_ENTRY_FIELDS).alias("entry")
        )
        rows = entry_structs.unionByName(
            sources.select("source_name"), allowMissingColumns=True
        )
        content = F.to_json(F.sort_array(F.collect_list("entry"))).cast("binary")
        reports = rows.groupBy("source_name").agg(
            F.lit(run_no).alias("run_no"), content.alias("content")
        )
        reports.write.mode("append").parquet(self.reports_path)

    def entries(self) -> DataFrame:
        """Return the entries of all readable reports, with the ``run_no`` that saved them."""
        return self._readable().select(F.inline("document"), "run_no")

    def _readable(self) -> DataFrame:
        spark = self.lake.spark
        schema = StructType.fromDDL(REPORT_SCHEMA)
        reader = spark.read.schema(schema).option("ignoreCorruptFiles", True)
        reports = (
            reader.parquet(self.reports_path)
            if self.has_reports()
            else create_empty_df(spark, schema)
        )
        return with_json_document(
            reports, f"array<struct<{to_ddl(_PROGRESS_ENTRY_FIELDS)}>>"
        ).filter(F.forall("document", F.isnotnull))

    @classmethod
    def _numbered(cls, lake: Lake, ingestion_no: int) -> IngestionProgress:
        return cls(lake, lake.metadata(f"ingestions/{ingestion_no:06d}"))


def _count(lake: Lake, folder: str) -> int:
    return max(
        (
            int(name)
            for name in storage.list_names(lake.spark, folder)
            if name.isdigit()
        ),
        default=0,
    )

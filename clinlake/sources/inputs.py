"""Schemas and readers for the lake's input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_PATIENT_FIELDS_DDL = "name string, birth_date date, gender string, ident_no string, write_date timestamp_ntz"

SCHEMAS = {
    "source_registry": (
        "source_name string, source_type string, file_path string, sheet_name string, "
        "tables_to_include array<string>, disable_taln boolean"
    ),
    "catalog_tables": (
        "source_name string, table_schema string, table_name string, table_type string, "
        "reltuples bigint, readable boolean"
    ),
    "catalog_columns": (
        "source_name string, table_schema string, table_name string, column_name string, "
        "data_type string, ordinal_position int"
    ),
    "lake_files": "file_path string, modified_at timestamp_ntz, content binary",
    "clinic_patient": f"source_name string, id bigint, {_PATIENT_FIELDS_DDL}",
    "patient_evaluation": (
        "source_name string, id bigint, patient_id bigint, date timestamp_ntz, create_date timestamp_ntz, "
        "department_id bigint, weight decimal(6,2), height double, bmi double, hb string, "
        "info_diagnosis string, icd_code string"
    ),
    "clinic_appointment": (
        "source_name string, id bigint, patient_id bigint, appointment_date timestamp_ntz, "
        "department_id bigint, state string"
    ),
    "inpatient_stay": (
        "source_name string, id bigint, patient_id bigint, admission_date date, discharge_date date, "
        "department_id bigint, create_date timestamp_ntz"
    ),
    "perinatal_record": (
        "source_name string, id bigint, patient_id bigint, delivery_date string, birth_weight double, "
        "birth_height double, gravida_number int, abortions int, stillbirths int, hiv string"
    ),
    "patient_changes": (
        f"change_id bigint, source_name string, id bigint, {_PATIENT_FIELDS_DDL}, active boolean, extracted_on date"
    ),
    "site_columns": "source_name string, table_name string, column_name string, data_type string, ordinal_position int",
    "site_rows": "row_id bigint, source_name string, table_name string, cells array<string>",
    "column_mappings": (
        "source_name string, table_name string, column_name string, fhir_resource string, fhir_field string, "
        "code string"
    ),
    "workbook_options": "source_name string, header boolean, infer_schema boolean",
    "code_list": "line_no bigint, code_cim10 string, libelle string, chapitre string, codes string, titre string",
    "word_vectors": "word string, embedding array<float>",
}

# Each table is the union of the same-named tables from all hospitals. Rows are keyed by ``source_name`` and ``id``,
# and may be duplicated by repeated deliveries.
CLINICAL_TABLES = (
    "clinic_patient",
    "patient_evaluation",
    "clinic_appointment",
    "inpatient_stay",
    "perinatal_record",
)


@dataclass(frozen=True)
class InputTables:
    """Reader for input tables stored under ``folder``, each as a Parquet file or folder named ``<table>.parquet``.

    ``registry_path`` overrides the folder's source registry. It can point to a Parquet table or to a
    manually maintained ``.json`` array of objects with the same fields.
    """

    spark: SparkSession
    folder: str
    registry_path: str | None = None

    def __getitem__(self, table: str) -> DataFrame:
        reader = self.spark.read.schema(SCHEMAS[table])
        path = self.path(table)
        return (
            reader.json(path, multiLine=True, mode="FAILFAST")
            if path.endswith(".json")
            else reader.parquet(path)
        )

    def path(self, table: str) -> str:
        if table == "source_registry" and self.registry_path:
            return self.registry_path
        return f"{self.folder}/{table}.parquet"

    def clinical(self) -> dict[str, DataFrame]:
        return {table: self[table] for table in CLINICAL_TABLES}

    def catalogs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the source registry, table catalog and column catalog."""
        return self["source_registry"], self["catalog_tables"], self["catalog_columns"]

    def stream(self, table: str, files_per_batch: int = 1_000) -> DataFrame:
        """Read a table as a stream of existing and newly arriving files."""
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # Use a glob so the path can match either a single file or a folder.
        return reader.parquet(f"{self.folder}/{{{table}}}.parquet")

"""The clinical vocabulary: keywords, column names, codes and thresholds that the operators use by default."""

from __future__ import annotations

from typing import NamedTuple

# Only these table types, in this schema, are considered for ingestion.
SOURCE_SCHEMA = "public"
TABLE_TYPES = ("BASE TABLE", "VIEW")

# Keywords that mark a table as clinically relevant.
RELEVANCE_KEYWORDS = (
    "patient",
    "evaluation",
    "hospitalization",
    "ward",
    "disease",
    "diagnosis",
    "treatment",
    "appointment",
    "clinical",
    "medical",
    "laboratory",
    "imaging",
    "vaccination",
    "surgery",
    "medication",
    "health_service",
    "perinatal",
)

# Substrings matched with LIKE against table and column names to identify clinical tables.
TABLE_PATTERNS = ("patient", "diagn", "hospitalization", "encounter", "consultation")
COLUMN_PATTERNS = ("patient_id", "diagnosis", "admission_date", "diagnosis_code")

# Similarity thresholds: inclusive for tables, exclusive for columns and diagnoses.
RELEVANCE_THRESHOLD = 0.6
FIELD_THRESHOLD = 0.7
CODING_THRESHOLD = 0.7
SPELLING_THRESHOLD = 0.6

UNKNOWN_CODE = "UNKNOWN"

# Tables above this row count are sized from statistics and read in id ranges.
LARGE_TABLE_ROWS = 100_000
SAMPLE_ROWS = 10

# FHIR fields that column names are matched to by semantic similarity; ties go to the field listed first.
FHIR_FIELDS = (
    "id",
    "name.given",
    "valueQuantity",
    "effectiveDateTime",
    "code",
    "name",
    "valueCodeableConcept",
    "birthDate",
    "gender",
)

# LOINC-style observation codes by column name. One code can cover several concepts.
MEASUREMENT_CODES = {
    "weight": "29463-7",
    "height": "8302-2",
    "bmi": "39156-5",
    "birth_weight": "8339-4",
    "birth_height": "8302-2",
    "birth_head_circum": "8287-5",
    "screatinine": "2160-0",
    "hb": "718-7",
    "rbs": "1558-6",
}
OBSTETRIC_CODE = "11612-9"
QUANTITY_CODES = MEASUREMENT_CODES | dict.fromkeys(
    ("gravida", "abortions", "stillbirths"), OBSTETRIC_CODE
)
TEST_RESULT_CODES = {"hiv": "55277-8", "hbsag": "5196-1"}

# Column names and name substrings that the mapping rules recognise.
PATIENT_ID_COLUMNS = ("patient_id", "id", "partner_id")
FOREIGN_KEY_COLUMNS = ("patient", "patient_id")
EVENT_DATE_COLUMNS = (
    "date",
    "evaluation_date",
    "appointment_date",
    "admission_date",
    "create_date",
    "write_date",
    "mammography_last",
    "pap_test_last",
    "colposcopy_last",
)
OBSTETRIC_COLUMNS = (
    "gravida",
    "gravida_number",
    "abortions",
    "stillbirths",
    "full_term",
    "premature",
    "cesarean_birth",
    "vaginal_birth",
    "menarche",
    "menopause",
)
CONDITION_KEYWORDS = ("diagnosis", "disease")
LOCATION_KEYWORDS = ("ward", "department")

# Codes for all observation columns that are matched by exact name.
OBSERVATION_CODES = (
    MEASUREMENT_CODES
    | dict.fromkeys(OBSTETRIC_COLUMNS, OBSTETRIC_CODE)
    | TEST_RESULT_CODES
)

# Substrings that classify both database and Spark type names into type families.
TEXT_TYPES = ("char", "text", "string")
TEMPORAL_TYPES = ("date", "timestamp")
DECIMAL_TYPES = ("numeric", "double")

# Schema of the canonical patient table, called the pivot.
PIVOT_FIELDS = {
    "patient_id": "string",
    "name": "string",
    "birth_date": "timestamp_ntz",
    "date": "timestamp_ntz",
    "appointment_date": "timestamp_ntz",
    "admission_date": "timestamp_ntz",
    "weight": "double",
    "height": "double",
    "bmi": "double",
    "birth_weight": "double",
    "birth_height": "double",
    "hb": "double",
    "hiv": "string",
    "ward_name": "string",
    "diagnosis": "string",
    "diagnosis_code": "string",
    "gravida": "int",
    "abortions": "int",
    "stillbirths": "int",
}
OUTER_PIVOT_FIELDS = {
    name: dtype
    for name, dtype in PIVOT_FIELDS.items()
    if name not in ("birth_date", "diagnosis_code")
}


class FieldRoute(NamedTuple):
    """Rule for selecting the source columns that populate a pivot field.

    A mapped column must match ``fhir_field`` and ``code``, and its table name must contain one of ``table_words``
    (if any are given). ``columns`` lists the field's usual column names. Set ``by_name`` to accept only those names
    when the FHIR field is ambiguous because other pivot fields or unrelated columns share it.
    """

    field: str
    fhir_field: str
    columns: tuple[str, ...]
    code: str | None = None
    table_words: tuple[str, ...] = ()
    by_name: bool = False


FIELD_ROUTES = (
    FieldRoute("name", "name.given", ("name",)),
    FieldRoute("birth_date", "birthDate", ("birth_date",)),
    FieldRoute(
        "date",
        "effectiveDateTime",
        ("date", "create_date"),
        table_words=("evaluation",),
        by_name=True,
    ),
    FieldRoute(
        "appointment_date",
        "period.start",
        ("appointment_date", "date"),
        table_words=("appointment",),
        by_name=True,
    ),
    FieldRoute(
        "admission_date",
        "period.start",
        ("admission_date", "date_from", "hospitalization_date"),
        table_words=("inpatient", "hospitalization", "perinatal"),
        by_name=True,
    ),
    FieldRoute("weight", "valueQuantity", ("weight",), MEASUREMENT_CODES["weight"]),
    FieldRoute("height", "valueQuantity", ("height",), MEASUREMENT_CODES["height"]),
    FieldRoute("bmi", "valueQuantity", ("bmi",), MEASUREMENT_CODES["bmi"]),
    FieldRoute(
        "birth_weight",
        "valueQuantity",
        ("birth_weight",),
        MEASUREMENT_CODES["birth_weight"],
    ),
    FieldRoute(
        "birth_height",
        "valueQuantity",
        ("birth_height",),
        MEASUREMENT_CODES["birth_height"],
        by_name=True,
    ),
    FieldRoute("hb", "valueQuantity", ("hb",), MEASUREMENT_CODES["hb"]),
    FieldRoute("hiv", "valueCodeableConcept", ("hiv",), TEST_RESULT_CODES["hiv"]),
    FieldRoute("ward_name", "name", ("ward_name", "department_id"), by_name=True),
    FieldRoute("diagnosis", "code", ("diagnosis", "info_diagnosis"), by_name=True),
    FieldRoute(
        "gravida",
        "valueQuantity",
        ("gravida", "gravida_number"),
        OBSTETRIC_CODE,
        by_name=True,
    ),
    FieldRoute(
        "abortions", "valueQuantity", ("abortions",), OBSTETRIC_CODE, by_name=True
    ),
    FieldRoute(
        "stillbirths", "valueQuantity", ("stillbirths",), OBSTETRIC_CODE, by_name=True
    ),
)

# Maps each FHIR field shared by several resources to the resource used for the pivot.
PIVOT_RESOURCES = {
    "id": "Patient",
    "code": "Condition",
    "name": "Location",
    "period.start": "Encounter",
}

# Lowercase source spellings, keyed by canonical value.
GENDER_SPELLINGS = {
    "male": ("m", "male", "masculin"),
    "female": ("f", "female", "féminin"),
}
TEST_RESULT_SPELLINGS = {
    "positive": ("positive", "pos"),
    "negative": ("negative", "neg"),
}
OUTCOME_SPELLINGS = {"success": ("done",), "failed": ("cancel", "no_show")}

# Age bands for the morbidity report, keyed by inclusive lower bound.
AGE_BANDS = {0: "0-4", 5: "5-14", 15: "15-49", 50: "50+"}

"""Jobs that build the datasets for each hospital's dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.dates import in_year
from clinlake.functions.text import standardize_spelling
from clinlake.operators import charts
from clinlake.operators.coding import chapter_order, with_chapter
from clinlake.operators.records import deduplicate_records, ward_name
from clinlake.sources.inputs import InputTables
from clinlake.vocabulary import OUTCOME_SPELLINGS

DEFAULT_YEAR = 2024


def dashboard_heatmap(
    spark: SparkSession, input_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Build the heat map of a year's consultations, by month (x) and ward (y)."""
    evaluations = InputTables(spark, input_dir)["patient_evaluation"]
    filtered = evaluations.filter(
        in_year(F.col("date"), year) & F.isnotnull("department_id")
    )
    cells = deduplicate_records(
        filtered, F.month("date").alias("x"), ward_name().alias("y")
    )
    return charts.heatmap_cells(cells, "source_name", "x", "y")


def dashboard_stacked_bars(
    spark: SparkSession, input_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Build the stacked bar chart data for a year's appointment outcomes per ward."""
    appointments = deduplicate_records(
        InputTables(spark, input_dir)["clinic_appointment"].filter(
            in_year(F.col("appointment_date"), year)
        ),
        F.coalesce(ward_name(), F.lit("unknown")).alias("label"),
        standardize_spelling("state", OUTCOME_SPELLINGS, "neutral").alias("category"),
    )
    return charts.stacked_series(
        appointments,
        "source_name",
        "label",
        "category",
        [*OUTCOME_SPELLINGS, "neutral"],
    )


def dashboard_radar(
    spark: SparkSession, input_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Build the radar profile of a year's clinician-coded diagnoses, with one axis per disease chapter."""
    inputs = InputTables(spark, input_dir)
    filtered = inputs["patient_evaluation"].filter(
        in_year(F.col("date"), year) & F.isnotnull("icd_code")
    )
    cases = with_chapter(
        deduplicate_records(filtered, "icd_code"), "icd_code", inputs["code_list"]
    )
    profile = charts.radar_profile(
        cases, "source_name", "chapter", chapter_order(inputs["code_list"])
    )
    return profile.withColumnRenamed("total", "case_count")


def dashboard_latest_points(
    spark: SparkSession, input_dir: str, points: int = charts.LINE_POINTS
) -> DataFrame:
    """Return each patient's latest weight readings for the line chart."""
    return charts.latest_weights(
        charts.weight_readings(InputTables(spark, input_dir)["patient_evaluation"]),
        points,
    )

"""Monthly metrics for consultations, inpatient stays, diagnoses and deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake import vocabulary
from clinlake.functions.dates import age_in_years, month_start, parse_raw_date
from clinlake.functions.rules import case_when
from clinlake.functions.text import standardize_spelling
from clinlake.operators.coding import DiagnosisCoder, with_chapter
from clinlake.operators.records import (
    PATIENT_KEY,
    RECORD_KEY,
    deduplicate_records,
    ward_name,
)
from clinlake.operators.skew import lookup

WARD_MONTH_KEY = ["source_name", "month", "ward_name"]

# Plausible birth weight ranges for each input unit, and the low birth weight threshold in kilograms.
_KILOGRAMS, _GRAMS = (0.3, 7), (300, 7_000)
_LOW_BIRTH_WEIGHT = 2.5


def monthly_activity(
    pivot: DataFrame, drop_undated: bool = False, null_safe: bool = False
) -> DataFrame:
    """Count pivot rows per month and ward: consultations by ``date`` and hospitalisations by ``admission_date``.

    Both counts are computed in one scan and one shuffle. A group with a null month or ward gets a separate row for
    each count, unless ``null_safe`` is set.
    """
    months = F.posexplode(
        F.array(month_start("date"), month_start("admission_date"))
    ).alias("kind", "month")
    events = pivot.select("ward_name", months)
    if drop_undated:
        events = events.filter(F.isnotnull("month"))
    split_by_kind = F.lit(not null_safe) & (F.isnull("month") | F.isnull("ward_name"))
    grouped = events.groupBy(
        "month", "ward_name", F.when(split_by_kind, F.col("kind")).alias("apart")
    )
    return grouped.agg(*_activity_counts(F.col("kind") == 1)).drop("apart")


def activity_by_event(evaluations: DataFrame, stays: DataFrame) -> DataFrame:
    """Count distinct consultations and hospitalisations per source, month and ward. Supports streaming inputs."""

    def to_events(df: DataFrame, date_col: str, is_stay: bool) -> DataFrame:
        return df.filter(F.isnotnull(date_col)).select(
            *RECORD_KEY,
            month_start(date_col).alias("month"),
            "department_id",
            F.lit(is_stay).alias("is_stay"),
        )

    events = (
        to_events(evaluations, "date", False)
        .union(to_events(stays, "admission_date", True))
        .distinct()
    )
    return (
        events.withColumn("ward_name", ward_name())
        .groupBy(WARD_MONTH_KEY)
        .agg(*_activity_counts(F.col("is_stay")))
    )


def monthly_morbidity(
    evaluations: DataFrame,
    patients: DataFrame,
    code_list: DataFrame,
    coder: DiagnosisCoder,
) -> DataFrame:
    """Count cases and distinct patients per month, chapter of the automatically coded diagnosis, and age band."""
    diagnosed = evaluations.filter(F.isnotnull("date") & F.isnotnull("info_diagnosis"))
    cases = deduplicate_records(
        diagnosed, "patient_id", F.to_date("date").alias("day"), "info_diagnosis"
    )
    coded = coder.code_rows(cases, "info_diagnosis", texts_in=diagnosed)
    case_chapters = with_chapter(coded, "diagnosis_code", code_list).select(
        *RECORD_KEY, "patient_id", "day", "chapter"
    )
    birth_dates = deduplicate_records(patients, "birth_date").withColumnRenamed(
        "id", "patient_id"
    )

    bands_desc = sorted(vocabulary.AGE_BANDS.items(), reverse=True)
    age_band = case_when(
        ((F.col("age") >= min_age, name) for min_age, name in bands_desc), "unknown"
    )
    return (
        lookup(case_chapters, birth_dates, PATIENT_KEY, count_in=diagnosed)
        .withColumn("age", age_in_years("birth_date", "day"))
        .fillna("none", "chapter")
        .groupBy(
            month_start("day").alias("month"), "chapter", age_band.alias("age_band")
        )
        .agg(
            F.count("*").alias("case_count"),
            F.count_distinct(*PATIENT_KEY).alias("patient_count"),
        )
    )


def monthly_maternity(deliveries: DataFrame) -> DataFrame:
    """Aggregate deliveries, birth weights and HIV results per source and month. Unparseable dates get a null month."""
    weight = F.col("birth_weight")
    weight_kg = F.when(weight.between(*_KILOGRAMS), weight).when(
        weight.between(*_GRAMS), weight / 1_000
    )
    records = deduplicate_records(
        deliveries,
        month_start(parse_raw_date("delivery_date")).alias("month"),
        weight_kg.alias("weight"),
        standardize_spelling("hiv", vocabulary.TEST_RESULT_SPELLINGS).alias("hiv"),
    )
    return records.groupBy("source_name", "month").agg(
        F.count("*").alias("deliveries"),
        F.count("weight").alias("weighed"),
        F.count_if(F.col("weight") < _LOW_BIRTH_WEIGHT).alias("low_weight"),
        F.avg("weight").alias("mean_weight"),
        F.count("hiv").alias("hiv_tested"),
        F.count_if(F.col("hiv") == "positive").alias("hiv_positive"),
    )


def monthly_bed_days(stays: DataFrame) -> DataFrame:
    """Compute bed days, stay counts and peak occupancy per source, month and ward.

    The discharge day is excluded, except for same-day stays. Each stay is exploded into one arrival and one departure
    event per month rather than one row per day, so peak occupancy comes from a running sum over at most 32 days.
    """
    admitted = F.col("admission_date")
    discharged = F.col("discharge_date")
    month = F.col("month")
    end_date = F.greatest(discharged, F.date_add(admitted, 1)).alias("vacated")
    months = F.sequence(
        F.trunc(admitted, "month"), F.date_sub("vacated", 1), F.expr("INTERVAL 1 MONTH")
    )
    arrival = F.greatest(admitted, month)
    departure = F.least("vacated", F.add_months(month, 1))

    def bed_event(day: Column, bed_delta: int, bed_days: Column) -> Column:
        return F.struct(
            day.alias("day"), F.lit(bed_delta).alias("beds"), bed_days.alias("days")
        )

    bed_events = F.array(
        bed_event(arrival, 1, F.datediff(departure, arrival)),
        bed_event(departure, -1, F.lit(0)),
    )
    return (
        deduplicate_records(
            stays.filter(admitted <= discharged),
            ward_name().alias("ward_name"),
            admitted,
            end_date,
        )
        .withColumn("month", F.explode(months))
        .select(*WARD_MONTH_KEY, F.inline(bed_events))
        .groupBy(*WARD_MONTH_KEY, "day")
        .agg(
            F.sum("days").alias("days"),
            F.count_if(F.col("beds") > 0).alias("stays"),
            F.sum("beds").alias("net"),
        )
        .withColumn(
            "occupied",
            F.sum("net").over(Window.partitionBy(WARD_MONTH_KEY).orderBy("day")),
        )
        .groupBy(WARD_MONTH_KEY)
        .agg(
            F.sum("days").alias("bed_days"),
            F.sum("stays").alias("stay_count"),
            F.max("occupied").alias("peak_beds"),
        )
    )


def _activity_counts(is_stay: Column) -> list[Column]:
    return [
        F.count_if(~is_stay).alias("consultation_count"),
        F.count_if(is_stay).alias("hospitalization_count"),
    ]

"""Integrate raw tables into the pivot, the canonical patient table.

The raw tables are first projected to *parts*: the patients, then one part per record type, each with
``source_name``, ``patient_id`` (``<source>:<id>``) and the pivot fields it supplies. The pivot has one row per
combination of a patient's rows in the parts, so it can be far larger than its inputs. All per-patient and per-record
transformations are therefore applied to the parts, before the join fans them out.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake import settings
from clinlake.concurrency import batches, side_by_side
from clinlake.functions.identifiers import record_key, surrogate_id
from clinlake.functions.text import quoted
from clinlake.functions.values import lenient_cast
from clinlake.operators.bindings import Binding, resolve_bindings, standard_bindings
from clinlake.operators.coding import DiagnosisCoder
from clinlake.operators.identity import IDENTITY_KEY, dedup_patients, has_identity
from clinlake.operators.records import PATIENT_KEY
from clinlake.operators.schema import conform_schema
from clinlake.operators.skew import join_all, compute_join_sizes, lookup, union_all
from clinlake.storage import materialize
from clinlake.vocabulary import (
    FIELD_ROUTES,
    OUTER_PIVOT_FIELDS,
    PIVOT_FIELDS,
    UNKNOWN_CODE,
)

log = logging.getLogger(__name__)


def build_pivot_parts(
    tables: Mapping[str, DataFrame],
    mapping: DataFrame | None = None,
    merge_fields: bool = False,
) -> list[DataFrame]:
    """Project raw ``tables`` to parts using a column mapping. Without one, they must be the clinical input tables."""
    bindings = (
        standard_bindings(merge_fields)
        if mapping is None
        else resolve_bindings(mapping, tables, merge_fields)
    )
    parts = defaultdict(list)
    for binding in bindings:
        if (
            binding.table in tables
            and (projected := project_to_pivot(tables[binding.table], binding))
            is not None
        ):
            parts[binding.part].append(projected)
    if 0 not in parts:
        raise ValueError(
            "No source has a readable patient table to build the pivot from"
        )
    # Union the n-th tables of all sources, so a single join chain is enough however much the sources differ.
    return [_union_in_batches(parts[part_index]) for part_index in sorted(parts)]


def _union_in_batches(tables: list[DataFrame]) -> DataFrame:
    """Union any number of tables, materializing them in batches if they exceed the per-plan table limit."""
    batch_size = max(settings.PLAN_TABLES.get(tables[0].sparkSession), 2)
    while len(tables) > batch_size:
        tables = [
            materialize(union_all(batch)) for batch in batches(tables, batch_size)
        ]
    return union_all(tables)


def project_to_pivot(df: DataFrame, binding: Binding) -> DataFrame | None:
    """Select, cast and rename a table's bound columns, ignoring case. Return ``None`` if the key column is missing.

    Columns that map to the same field are coalesced: those with the field's standard names first, in their listed
    order, then the others by name. The table's own column order has no effect.
    """
    candidates, enabled_flags = defaultdict(list), {}
    for column, field in sorted(binding.columns, key=_column_precedence):
        for name, from_type in (
            dtype for dtype in df.dtypes if dtype[0].lower() == column
        ):
            value = lenient_cast(F.col(quoted(name)), from_type, PIVOT_FIELDS[field])
            if binding.by_source is not None:
                flag_name = f"_uses_{len(enabled_flags)}"
                enabled_flags[column, field] = F.coalesce(
                    flag_name, F.lit((column, field) in binding.default)
                )
                value = F.when(enabled_flags[column, field], value)
            candidates[field].append(value)
    if "patient_id" not in candidates:
        log.warning("Skipping table %s: it has no patient key", binding.table)
        return None

    if binding.by_source is not None:
        flags = (
            F.array_contains("uses", F.lit(list(pair))).alias(f"_uses_{i}")
            for i, pair in enumerate(enabled_flags)
        )
        has_key = F.array_max(
            F.array(
                *(
                    flag
                    for (_, field), flag in enabled_flags.items()
                    if field == "patient_id"
                )
            )
        )
        source_flags = materialize(binding.by_source.select("source_name", *flags))
        df = lookup(df, source_flags, ["source_name"], repeats=True).filter(has_key)
    values = {field: F.coalesce(*columns) for field, columns in candidates.items()}
    values["patient_id"] = record_key("source_name", values["patient_id"])
    return df.select(
        "source_name", *(value.alias(field) for field, value in values.items())
    )


def _column_precedence(bound: tuple[str, str]) -> tuple:
    column, field = bound
    standard_names = next(
        (route.columns for route in FIELD_ROUTES if route.field == field), ()
    )
    return (
        standard_names.index(column)
        if column in standard_names
        else len(standard_names)
    ), bound


def deduplicate_patient_part(
    patients: DataFrame, merge_null_keys: bool = False
) -> DataFrame:
    """Deduplicate the patient part, adding any missing identity columns as nulls."""
    missing = {
        field: F.lit(None).cast(PIVOT_FIELDS[field])
        for field in IDENTITY_KEY
        if field not in patients.columns
    }
    return dedup_patients(
        patients.withColumns(missing),
        order="patient_id",
        merge_null_keys=merge_null_keys,
    )


def pivot_rows(
    parts: Sequence[DataFrame], coder: DiagnosisCoder | None, rekey: bool = False
) -> DataFrame:
    """Build the pivot rows for exactly the patients in the first part, which should be cheap to rescan."""
    patients, *records = (part.drop("source_name") for part in parts)
    fanout_sizes, add_codes = side_by_side(
        patients.sparkSession,
        lambda: materialize(
            compute_join_sizes(parts, "patient_id").filter(F.col("size") > 1)
        ),
        lambda: _build_coding_transform(parts, coder),
    )
    public_id = (
        rekey_duplicates([patients, *records], fanout_sizes)
        if rekey
        else F.col("patient_id")
    )
    patients = patients.withColumn("public_id", public_id)
    joined = join_all(
        [patients, *records], "patient_id", "left", fanout_sizes, add_codes
    )
    return conform_schema(
        joined.withColumn("patient_id", F.col("public_id")), PIVOT_FIELDS
    )


def rekey_duplicates(parts: Sequence[DataFrame], fanout_sizes: DataFrame) -> Column:
    """Return the id to publish: a UUID for all patients if any (name, birth date) pair will repeat in the pivot.

    ``fanout_sizes`` lists the patients with multiple rows. The UUID is derived from the id, so their rows stay linked.
    """
    identities = (
        parts[0].filter(has_identity()).groupBy("patient_id", *IDENTITY_KEY).count()
    )
    has_multiple_rows = (F.col("count") > 1) | (F.col("size") > F.col("rows")[0])
    has_duplicates = (
        not identities.join(fanout_sizes, "patient_id")
        .filter(has_multiple_rows)
        .isEmpty()
    )
    if not has_duplicates and any(
        field in part.columns for part in parts[1:] for field in IDENTITY_KEY
    ):
        joined = join_all(parts, "patient_id", "left", fanout_sizes).filter(
            has_identity()
        )
        has_duplicates = (
            not joined.groupBy(IDENTITY_KEY).count().filter("count > 1").isEmpty()
        )
    return surrogate_id("patient_id") if has_duplicates else F.col("patient_id")


def build_pivot(
    parts: Sequence[DataFrame],
    coder: DiagnosisCoder | None,
    rekey: bool = True,
    merge_null_keys: bool = False,
) -> DataFrame:
    """Deduplicate the patients and build the 19-field pivot."""
    return pivot_rows(
        [materialize(deduplicate_patient_part(parts[0], merge_null_keys)), *parts[1:]],
        coder,
        rekey,
    )


def add_visit_registers(
    parts: Sequence[DataFrame], visits: DataFrame
) -> list[DataFrame]:
    """Add visit registers, whose denormalized rows hold both patient and visit fields, to the parts.

    Each id becomes one patient, with the most frequent name and birth date among its visits. Deduplication therefore
    keeps or drops all of a patient's visits together, including those with a missing identity field.
    """
    visits = visits.filter(F.isnotnull("patient_id"))
    identity_modes = (
        F.mode(field, deterministic=True).alias(field) for field in IDENTITY_KEY
    )
    patients = materialize(visits.groupBy(PATIENT_KEY).agg(*identity_modes))
    return [
        union_all([parts[0], patients]),
        union_all([*parts[1:2], visits.drop(*IDENTITY_KEY)]),
        *parts[2:],
    ]


def build_outer_pivot(parts: Sequence[DataFrame]) -> DataFrame:
    """Build the 17-field pivot with a full outer join, keeping every patient id and rows with a null id."""
    joined = join_all(
        [part.drop("source_name") for part in parts], "patient_id", "full"
    )
    return conform_schema(joined, OUTER_PIVOT_FIELDS)


def audit_fanout(parts: Sequence[DataFrame]) -> DataFrame:
    """Count kept and dropped patients, resulting pivot rows, and kept and lost evaluations per source.

    The evaluations are the part that supplies ``date``. Sizes are computed as products of row counts, without
    building the pivot.
    """
    counts = _count_per_patient(
        [deduplicate_patient_part(parts[0]), *parts[1:], parts[0]]
    )
    is_kept = _row_count_column(0) > 0
    is_registered = _row_count_column(len(parts)) > 0
    evaluation_count = sum(
        (
            _row_count_column(index)
            for index, part in enumerate(parts)
            if "date" in part.columns
        ),
        F.lit(0),
    )
    pivot_row_count = F.when(is_kept, _fanout_factor(range(len(parts)))).otherwise(0)
    audit = counts.groupBy("source_name").agg(
        F.count_if(is_kept).alias("patients_kept"),
        F.count_if(is_registered & ~is_kept).alias("patients_dropped"),
        F.sum(pivot_row_count).alias("pivot_rows"),
        F.max(pivot_row_count).alias("max_patient_rows"),
        F.sum(F.when(is_kept, evaluation_count).otherwise(0)).alias("evaluations_kept"),
        F.sum(F.when(is_kept, 0).otherwise(evaluation_count)).alias("evaluations_lost"),
    )
    return audit.filter(F.col("patients_kept") + F.col("patients_dropped") > 0)


def compute_field_completeness(
    parts: Sequence[DataFrame], coder: DiagnosisCoder
) -> DataFrame:
    """Count the populated pivot rows per source and field. A source must take each field from a single part.

    Each populated record is weighted by the fan-out of the patient's other parts, which avoids building the pivot.
    """
    parts = list(
        map(
            _build_coding_transform(parts, coder, repeats=True),
            [deduplicate_patient_part(parts[0]), *parts[1:]],
        )
    )
    field_parts = [
        (field, index)
        for index, part in enumerate(parts)
        for field in part.columns
        if field not in PATIENT_KEY
    ]

    def count_populated_records(field: str, part_index: int) -> Column:
        has_value = (
            F.col(field) != UNKNOWN_CODE
            if field == "diagnosis_code"
            else F.isnotnull(field)
        )
        return F.count_if(has_value & (F.col("part") == part_index)).alias(
            f"{field}_{part_index}"
        )

    def count_populated_rows(target_field: str) -> Column:
        weighted_counts = (
            F.col(f"{field}_{part_index}")
            * _fanout_factor([i for i in range(len(parts)) if i != part_index])
            for field, part_index in field_parts
            if field == target_field
        )
        return F.sum(sum(weighted_counts, F.lit(0))).alias(target_field)

    fields = [field for field in PIVOT_FIELDS if field != "patient_id"]
    return (
        _count_per_patient(
            parts, *itertools.starmap(count_populated_records, field_parts)
        )
        .filter(_row_count_column(0) > 0)
        .groupBy("source_name")
        .agg(
            F.sum(_fanout_factor(range(len(parts)))).alias("row_count"),
            *map(count_populated_rows, fields),
        )
        .unpivot(["source_name", "row_count"], fields, "pivot_field", "filled")
        .select("source_name", "pivot_field", "row_count", "filled")
        .withColumn("filled_share", F.col("filled") / F.col("row_count"))
    )


def _build_coding_transform(
    parts: Sequence[DataFrame], coder: DiagnosisCoder | None, repeats: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Code the distinct diagnoses of the parts, and return a function that adds ``diagnosis_code`` to a part."""
    diagnosis_parts = [
        part.select("diagnosis") for part in parts if "diagnosis" in part.columns
    ]
    if coder is None or not diagnosis_parts:
        return lambda part: part
    diagnoses = union_all(diagnosis_parts)
    codes = materialize(
        coder.code_texts(diagnoses, "diagnosis").select("diagnosis", "diagnosis_code")
    )

    def add_codes(part: DataFrame) -> DataFrame:
        if "diagnosis" not in part.columns:
            return part
        return lookup(part, codes, ["diagnosis"], count_in=diagnoses, repeats=repeats)

    return add_codes


def _count_per_patient(parts: Sequence[DataFrame], *extra_aggs: Column) -> DataFrame:
    unioned = union_all(
        [part.withColumn("part", F.lit(index)) for index, part in enumerate(parts)]
    )
    counts = (
        F.count_if(F.col("part") == index).alias(f"rows_{index}")
        for index in range(len(parts))
    )
    return unioned.groupBy(PATIENT_KEY).agg(*counts, *extra_aggs)


def _row_count_column(part_index: int) -> Column:
    return F.col(f"rows_{part_index}")


def _fanout_factor(part_indices: Sequence[int]) -> Column:
    return math.prod(
        (F.greatest(_row_count_column(index), F.lit(1)) for index in part_indices),
        start=F.lit(1),
    )

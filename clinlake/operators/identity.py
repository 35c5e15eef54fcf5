"""Patient identity resolution: deduplication and record linkage."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.identifiers import (
    normalize_card_number,
    record_key,
    surrogate_id,
)
from clinlake.functions.text import normalize_name, trim_to_null
from clinlake.operators.components import connected_components
from clinlake.operators.edit_join import pairs_within_distance
from clinlake.operators.records import PATIENT_KEY, RECORD_KEY, deduplicate_records
from clinlake.operators.skew import lookup, union_all
from clinlake.storage import materialize

IDENTITY_KEY = ["name", "birth_date"]


def has_identity(keys: Sequence[str] = IDENTITY_KEY) -> Column:
    """Check that all ``keys`` are non-null. Records missing a name or birth date are never treated as duplicates."""
    return functools.reduce(operator.and_, map(F.isnotnull, keys))


def dedup_patients(
    patients: DataFrame,
    keys: Sequence[str] = IDENTITY_KEY,
    order: str = "patient_key",
    merge_null_keys: bool = False,
) -> DataFrame:
    """Deduplicate patients on ``keys``, keeping all rows with the minimum ``order`` value in each group.

    Rows with a null in any key are all kept, unless ``merge_null_keys`` enables null-safe comparison.
    The minimum is computed with an aggregate rather than a window, so a placeholder identity with millions of records
    is partially aggregated to one row per task. Including ``order`` in the join key distributes those records evenly.
    """
    if merge_null_keys:
        return dedup_patients(
            patients.withColumn("_identity", F.struct(*keys)), ["_identity"], order
        ).drop("_identity")
    identified = patients.filter(has_identity(keys))
    survivor_keys = identified.groupBy(*keys).agg(F.min(order).alias(order))
    deduplicated = lookup(
        identified, survivor_keys, [*keys, order], "semi", repeats=True
    )
    return patients.filter(~has_identity(keys)).unionByName(deduplicated)


def find_duplicate_groups(patients: DataFrame) -> DataFrame:
    """Return the identities that appear in more than one row, with their row, record and source counts."""
    source_counts = (
        patients.filter(has_identity())
        .groupBy(*IDENTITY_KEY, *RECORD_KEY)
        .count()
        .groupBy(*IDENTITY_KEY, "source_name")
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("records"),
            F.min(record_key(*RECORD_KEY)).alias("key"),
        )
    )
    groups = source_counts.groupBy(IDENTITY_KEY).agg(
        F.sum("rows").alias("row_count"),
        F.sum("records").alias("patient_count"),
        F.count("*").alias("source_count"),
        F.min("key").alias("kept_key"),
    )
    return groups.filter(F.col("row_count") > 1)


def assign_uuids(patients: DataFrame, record_tables: Sequence[DataFrame]) -> DataFrame:
    """Assign a stable UUID to every patient id in ``patients`` (flagged ``registered``) or in ``record_tables``."""
    patient_ids = [
        patients.select(
            "source_name",
            F.col("id").alias("patient_id"),
            F.lit(True).alias("registered"),
        )
    ]
    patient_ids += [
        table.select(*PATIENT_KEY, F.lit(False).alias("registered"))
        for table in record_tables
    ]
    grouped = (
        union_all(patient_ids).filter(F.isnotnull("patient_id")).groupBy(PATIENT_KEY)
    )
    return grouped.agg(
        surrogate_id(*PATIENT_KEY).alias("patient_uuid"),
        F.bool_or("registered").alias("registered"),
    )


def relink_records(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Return each record's surviving ``patient_key`` after patient deduplication, and its link ``status``."""
    keyed_patients = deduplicate_records(patients, *IDENTITY_KEY).withColumn(
        "own_key", record_key(*RECORD_KEY)
    )
    duplicate_groups = (
        patients.filter(has_identity())
        .groupBy(IDENTITY_KEY)
        .agg(
            F.min(record_key(*RECORD_KEY)).alias("kept_key"),
            F.max(record_key(*RECORD_KEY)).alias("last_key"),
        )
        .filter(F.col("kept_key") != F.col("last_key"))
    )
    key_mapping = lookup(
        keyed_patients, duplicate_groups, IDENTITY_KEY, count_in=patients
    ).select(
        "source_name",
        F.col("id").alias("patient_id"),
        F.coalesce("kept_key", "own_key").alias("patient_key"),
        F.when(F.col("kept_key") != F.col("own_key"), "relinked")
        .otherwise("kept")
        .alias("status"),
    )
    unmatched_status = F.when(F.isnull("patient_id"), "no_patient").otherwise("orphan")
    linked = lookup(
        deduplicate_records(records, "patient_id"),
        key_mapping,
        PATIENT_KEY,
        count_in=records,
    )
    return linked.select(
        *RECORD_KEY,
        "patient_key",
        F.coalesce("status", unmatched_status).alias("status"),
    )


def find_fuzzy_matches(patients: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return all pairs of different normalized names that share a birth date and are within ``max_distance`` edits."""
    records = deduplicate_records(
        patients, normalize_name("name").alias("name"), "birth_date"
    ).filter(has_identity())
    names = materialize(records.groupBy("birth_date", "name").count())
    pairs = pairs_within_distance(names, "birth_date", "name", max_distance)
    pairs = pairs.toDF("birth_date", "name_a", "name_b", "distance")
    for side in ("a", "b"):
        pairs = pairs.join(
            names.toDF("birth_date", f"name_{side}", f"count_{side}"),
            ["birth_date", f"name_{side}"],
        )
    return pairs.select(
        "birth_date", "name_a", "name_b", "distance", "count_a", "count_b"
    )


def with_person_id(patients: DataFrame, *columns: str) -> DataFrame:
    """Return one row per record, with ``columns`` and a ``person`` id shared by all linked records.

    Records are linked by card number, or by normalized name and birth date. Records with the same name and birth date
    map to one graph node, and nodes that share a card connect to a single hub node. This avoids enumerating all pairs
    and limits the connected components step to nodes that share a card.
    """
    card_number = normalize_card_number("ident_no")
    node_id = F.coalesce(
        record_key(F.lit("name"), "birth_date", normalize_name("name")),
        record_key(F.lit("card"), card_number),
        record_key(F.lit("record"), *RECORD_KEY),
    )
    records = materialize(
        deduplicate_records(
            patients, node_id.alias("node"), card_number.alias("card"), *columns
        )
    )
    records_with_card = records.filter(F.isnotnull("card")).select(
        *RECORD_KEY, "card", F.col("node").alias("a")
    )
    hubs = records_with_card.groupBy("card").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    edges = lookup(
        records_with_card, hubs.filter(F.col("b") != F.col("last")), ["card"], "inner"
    )
    labelled = lookup(records, connected_components(edges.select("a", "b")), ["node"])
    return labelled.select(
        *RECORD_KEY, *columns, F.coalesce("component", "node").alias("person")
    )


def master_patient_index(patients: DataFrame) -> DataFrame:
    """Map each record to its person's master key (the lowest record key), record count and source count."""
    records = with_person_id(patients)
    persons = records.groupBy("person").agg(
        F.min(record_key(*RECORD_KEY)).alias("master_key"),
        F.count("*").alias("record_count"),
        F.count_distinct("source_name").alias("source_count"),
    )
    return lookup(records, persons, ["person"], "inner").drop("person")


def build_golden_records(patients: DataFrame) -> DataFrame:
    """Return one row per person with the latest non-null, non-blank value of each field across their records."""
    fields = ("name", "birth_date", "gender", "ident_no")
    key = record_key(*RECORD_KEY)
    record_age = F.lit("2000-01-01").cast("timestamp_ntz") - F.col("write_date")
    latest_first = F.struct(F.isnull("write_date"), record_age, key)

    def get_latest_value(field: str) -> Column:
        has_value = trim_to_null(F.col(field).cast("string")).isNotNull()
        return F.min_by(field, F.when(has_value, latest_first)).alias(field)

    return (
        with_person_id(patients, *fields, "write_date")
        .groupBy("person")
        .agg(
            F.min(key).alias("master_key"),
            *map(get_latest_value, fields),
            F.max("write_date").alias("last_write"),
            F.count("*").alias("record_count"),
        )
        .drop("person")
    )

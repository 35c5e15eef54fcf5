"""Map source columns to FHIR resources and fields using name rules, semantic similarity or a trained classifier.

``columns`` must have ``source_name``, ``table_name``, ``column_name`` and, where types matter, ``data_type``. Results
preserve any other columns and have a lowercased ``column_name``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake import vocabulary
from clinlake.functions.rules import nested_literal, case_when, first_match
from clinlake.functions.text import contains_any, matching_substrings, words
from clinlake.operators.catalog import TABLE_KEY, numbered_labels
from clinlake.operators.classifier import classify
from clinlake.operators.encoders import Encoder
from clinlake.operators.matching import VectorMatcher
from clinlake.operators.skew import lookup
from clinlake.storage import materialize

# Label for an unmapped column in a table that has manual mappings.
NO_FIELD = "none"

_TARGET = "struct<fhir_resource:string,fhir_field:string,code:string>"


def map_columns_by_rules(columns: DataFrame) -> DataFrame:
    """Add ``fhir_resource``, ``fhir_field`` and ``code`` from the first matching name rule, or null if none matches."""
    return _with_target_columns(_lowercase_metadata(columns), _rule_target())


def match_columns_to_fields(
    columns: DataFrame,
    encoder: Encoder,
    fields: Sequence[str] = vocabulary.FHIR_FIELDS,
    threshold: float = vocabulary.FIELD_THRESHOLD,
) -> DataFrame:
    """Add the most semantically similar ``fhir_field`` and its ``score``, or null unless it exceeds ``threshold``."""
    columns = _lowercase_metadata(columns)
    best_matches = VectorMatcher(
        numbered_labels(columns.sparkSession, fields), encoder
    ).best(columns, "column_name")
    matches = best_matches.filter(F.col("score") > threshold).select(
        "column_name", F.get(F.lit(list(fields)), "label").alias("fhir_field"), "score"
    )
    return lookup(columns, materialize(matches), ["column_name"])


def validate_semantic_matches(matches: DataFrame) -> DataFrame:
    """Validate ``match_columns_to_fields`` results against column type and name, setting invalid matches to null."""
    return _with_target_columns(matches, _validated_target())


def map_columns_combined(columns: DataFrame, encoder: Encoder) -> DataFrame:
    """Map by rule, falling back to semantic similarity. ``method`` is ``rule``, ``similarity`` or ``unmapped``."""
    candidates = match_columns_to_fields(columns, encoder).withColumn(
        "_rule", _rule_target()
    )
    mapped = _with_target_columns(candidates, F.coalesce("_rule", _validated_target()))
    method = (
        F.when(F.isnotnull("_rule"), "rule")
        .when(F.isnotnull("fhir_field"), "similarity")
        .otherwise("unmapped")
    )
    return mapped.withColumn("method", method).drop("_rule")


def apply_reviewed_mappings(mapped: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Override ``map_columns_combined`` targets with any manual mappings, setting their ``method`` to ``reviewed``."""
    target_columns = ["fhir_resource", "fhir_field", "code"]
    overrides = reviewed.select(
        *TABLE_KEY,
        "column_name",
        F.struct(*target_columns, F.lit("reviewed").alias("method")).alias("_own"),
    )
    resolved = F.coalesce("_own", F.struct(*target_columns, "method"))
    joined = mapped.join(overrides, [*TABLE_KEY, "column_name"], "left")
    return joined.withColumns(
        {name: resolved[name] for name in [*target_columns, "method"]}
    ).drop("_own")


def assign_observation_codes(columns: DataFrame) -> DataFrame:
    """Return measurement and test columns with ``fhir_field``, the ``matched_key`` in their name and its ``code``."""
    with_codes = _lowercase_metadata(columns).select(
        "*", F.inline_outer(F.array(_match_observation_code()))
    )
    return with_codes.filter(F.isnotnull("code"))


def label_columns(columns: DataFrame, mappings: DataFrame) -> DataFrame:
    """Add each column's field from the manual ``mappings`` as ``label``, or null if its table has no mappings."""
    mapped_tables = mappings.select(
        *TABLE_KEY, F.lit(NO_FIELD).alias("_default")
    ).distinct()
    fields = mappings.select(
        *TABLE_KEY, F.col("column_name").alias("_name"), "fhir_field"
    )
    return (
        columns.withColumn("_name", F.lower("column_name"))
        .join(mapped_tables, TABLE_KEY, "left")
        .join(fields, [*TABLE_KEY, "_name"], "left")
        .select(*columns.columns, F.coalesce("fhir_field", "_default").alias("label"))
    )


def predict_fields(columns: DataFrame, label: Column) -> DataFrame:
    """Train on the columns that have a ``label``, then add a ``predicted`` field and ``confidence`` to every row.

    Known names are classified by the full name, alone or combined with the data type or table category. Unseen names
    fall back to token features.
    """
    table_keywords = sorted(
        {
            "patient",
            *(word for route in vocabulary.FIELD_ROUTES for word in route.table_words),
        }
    )
    inputs = {
        "_name": F.lower("column_name"),
        "_type": F.lower("data_type"),
        "_kind": F.concat_ws(
            " ", matching_substrings(F.lower("table_name"), table_keywords)
        ),
    }
    full_name_features = F.array(
        F.format_string("name %s", "_name"),
        F.format_string("type %s, name %s", "_type", "_name"),
        F.format_string("table %s, name %s", "_kind", "_name"),
    )
    predictions = classify(
        columns.withColumns(inputs),
        list(inputs),
        label,
        [full_name_features, words("_name")],
    )
    return predictions.drop(*inputs).fillna(NO_FIELD, "predicted")


def _lowercase_metadata(columns: DataFrame) -> DataFrame:
    names = [name for name in ("column_name", "data_type") if name in columns.columns]
    return columns.withColumns({name: F.lower(name) for name in names})


def _with_target_columns(columns: DataFrame, target: Column) -> DataFrame:
    """Flatten the target struct into three columns, using a generator so its CASE is evaluated only once."""
    return columns.select(
        *columns.drop("fhir_field", "score").columns, F.inline_outer(F.array(target))
    )


def _target_dict(
    resource: str, field: str, code: str | None = None
) -> dict[str, str | None]:
    return {"fhir_resource": resource, "fhir_field": field, "code": code}


def _target_literal(resource: str, field: str) -> Column:
    return nested_literal(_target_dict(resource, field), _TARGET)


def _event_date_target() -> Column:
    is_evaluation = F.lower("table_name").contains("evaluation")
    return F.when(
        is_evaluation, _target_literal("Observation", "effectiveDateTime")
    ).otherwise(_target_literal("Encounter", "period.start"))


def _rule_target() -> Column:
    targets_by_name = {
        **dict.fromkeys(vocabulary.PATIENT_ID_COLUMNS, _target_dict("Patient", "id")),
        "name": _target_dict("Patient", "name.given"),
        "birth_date": _target_dict("Patient", "birthDate"),
    }
    for column, code in vocabulary.OBSERVATION_CODES.items():
        field = (
            "valueCodeableConcept"
            if column in vocabulary.TEST_RESULT_CODES
            else "valueQuantity"
        )
        targets_by_name[column] = _target_dict("Observation", field, code)

    name = F.col("column_name")
    return case_when(
        [
            (name.isin(*vocabulary.EVENT_DATE_COLUMNS), _event_date_target()),
            (
                contains_any(name, vocabulary.CONDITION_KEYWORDS),
                _target_literal("Condition", "code"),
            ),
            (
                contains_any(name, vocabulary.LOCATION_KEYWORDS),
                _target_literal("Location", "name"),
            ),
        ],
        otherwise=F.try_element_at(
            nested_literal(targets_by_name, f"map<string,{_TARGET}>"), name
        ),
    )


def _has_type(type_names: Sequence[str]) -> Column:
    return contains_any(F.col("data_type"), type_names)


def _match_observation_code() -> Column:
    """Match the longest key in the column name, so that ``birth_weight`` never gets the code for ``weight``."""

    def match_longest_key(field: str, codes: Mapping[str, str]) -> Column:
        keys_by_length = sorted(codes, key=len, reverse=True)
        entries = [
            {"fhir_field": field, "matched_key": key, "code": codes[key]}
            for key in keys_by_length
        ]
        lookup_table = nested_literal(
            entries, "array<struct<fhir_field:string,matched_key:string,code:string>>"
        )
        return first_match(
            lookup_table, lambda entry: F.contains("column_name", entry["matched_key"])
        )

    return case_when(
        [
            (
                _has_type(vocabulary.DECIMAL_TYPES),
                match_longest_key("valueQuantity", vocabulary.QUANTITY_CODES),
            ),
            (
                _has_type(vocabulary.TEXT_TYPES),
                match_longest_key("valueCodeableConcept", vocabulary.TEST_RESULT_CODES),
            ),
        ]
    )


def _validated_target() -> Column:
    name = F.col("column_name")
    field = F.col("fhir_field")
    observation = _match_observation_code()
    is_text = _has_type(vocabulary.TEXT_TYPES)
    is_temporal = _has_type(vocabulary.TEMPORAL_TYPES)
    is_patient_pk = (name == "id") & F.lower("table_name").contains("patient")
    observation_target = F.struct(
        F.lit("Observation"), field, observation["code"]
    ).cast(_TARGET)
    observation_rule = (field == observation["fhir_field"], observation_target)
    rules = {
        "id": (
            name.isin(*vocabulary.FOREIGN_KEY_COLUMNS) | is_patient_pk,
            _target_literal("Patient", "id"),
        ),
        "name.given": (is_text, _target_literal("Patient", "name.given")),
        "gender": (is_text, _target_literal("Patient", "gender")),
        "birthDate": (is_temporal, _target_literal("Patient", "birthDate")),
        "effectiveDateTime": (is_temporal, _event_date_target()),
        "code": (
            is_text & contains_any(name, vocabulary.CONDITION_KEYWORDS),
            _target_literal("Condition", "code"),
        ),
        "name": (
            is_text & contains_any(name, vocabulary.LOCATION_KEYWORDS),
            _target_literal("Location", "name"),
        ),
        "valueQuantity": observation_rule,
        "valueCodeableConcept": observation_rule,
    }
    return case_when(
        ((field == field_name) & condition, target)
        for field_name, (condition, target) in rules.items()
    )

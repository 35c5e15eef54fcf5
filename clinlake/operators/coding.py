"""Assign codes to free-text diagnoses and validate clinician-entered codes.

``code_list`` follows the input schema of the same name: code rows have ``code_cim10`` and its description ``libelle``;
chapter rows have ``chapitre``, a range of ``codes`` and the title ``titre``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.codes import (
    CATEGORY_PATTERN,
    categories_between,
    extract_code_category,
    normalize_code,
)
from clinlake.functions.text import words
from clinlake.operators.classifier import classify
from clinlake.operators.clustering import cluster_points
from clinlake.operators.encoders import Encoder
from clinlake.operators.matching import (
    ClusteredMatcher,
    Matcher,
    TrigramMatcher,
    VectorMatcher,
)
from clinlake.operators.skew import lookup
from clinlake.storage import materialize
from clinlake.vocabulary import CODING_THRESHOLD, SPELLING_THRESHOLD, UNKNOWN_CODE


@dataclass(frozen=True)
class DiagnosisCoder:
    """Assigns a text the code of the most similar description if it scores above ``threshold``, else ``UNKNOWN``."""

    matcher: Matcher
    threshold: float

    @classmethod
    def by_meaning(
        cls, code_list: DataFrame, encoder: Encoder, threshold: float = CODING_THRESHOLD
    ) -> DiagnosisCoder:
        return cls(VectorMatcher(_description_labels(code_list), encoder), threshold)

    @classmethod
    def by_approximate_meaning(
        cls, code_list: DataFrame, encoder: Encoder, threshold: float = CODING_THRESHOLD
    ) -> DiagnosisCoder:
        return cls(
            ClusteredMatcher(_description_labels(code_list), encoder, threshold),
            threshold,
        )

    @classmethod
    def by_spelling(
        cls, code_list: DataFrame, threshold: float = SPELLING_THRESHOLD
    ) -> DiagnosisCoder:
        return cls(TrigramMatcher(_description_labels(code_list)), threshold)

    def code_texts(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return the ``diagnosis_code``, its code list ``line_no`` and the best ``score`` per distinct non-null text."""
        above_threshold = F.col("score") > self.threshold
        return self.matcher.best(df, text_col).select(
            text_col,
            F.when(above_threshold, F.col("label.code"))
            .otherwise(UNKNOWN_CODE)
            .alias("diagnosis_code"),
            F.when(above_threshold, F.col("label.line_no")).alias("line_no"),
            "score",
        )

    def code_rows(
        self, df: DataFrame, text_col: str, texts_in: DataFrame | None = None
    ) -> DataFrame:
        """Add ``diagnosis_code`` and ``score``, both null for a null text.

        ``texts_in`` is a cheaper-to-compute DataFrame with the same texts, such as the input before deduplication.
        """
        codes = self.code_texts(df if texts_in is None else texts_in, text_col).drop(
            "line_no"
        )
        return lookup(df, materialize(codes), [text_col], count_in=texts_in)


def with_chapter(df: DataFrame, code_col: str, code_list: DataFrame) -> DataFrame:
    """Add the code's ``category`` and the ``chapter`` and ``title`` of the first range that contains it.

    The ranges are exploded into their categories, which turns a range join into an equi-join. There are only
    2,600 categories, so the lookup table is always small enough to broadcast.
    """
    ranges = code_list.filter(
        F.isnotnull("chapitre")
        & F.col("codes").rlike(rf"^{CATEGORY_PATTERN}-{CATEGORY_PATTERN}\z")
    )
    categories = categories_between(
        F.substring("codes", 1, 3), F.substring("codes", 5, 3)
    )
    chapters = (
        ranges.withColumn("category", F.explode(categories))
        .groupBy("category")
        .agg(
            F.min_by("chapitre", "line_no").alias("chapter"),
            F.min_by("titre", "line_no").alias("title"),
        )
    )
    return df.withColumn("category", extract_code_category(code_col)).join(
        F.broadcast(chapters), "category", "left"
    )


def chapter_order(code_list: DataFrame) -> DataFrame:
    """Return ``(chapter, line_no)`` for the first occurrence of each chapter in the code list."""
    chapter_rows = code_list.filter(F.isnotnull("chapitre"))
    return chapter_rows.groupBy(F.col("chapitre").alias("chapter")).agg(
        F.min("line_no").alias("line_no")
    )


def validate_codes(
    df: DataFrame,
    code_col: str,
    code_list: DataFrame,
    codes_in: DataFrame | None = None,
) -> DataFrame:
    """Add the normalized ``code``, its ``description``, and a ``status``: ``listed``, ``unlisted`` or ``malformed``.

    ``codes_in`` is a cheaper-to-compute DataFrame with the same raw codes, such as the input before deduplication.
    """
    reference_codes = (
        code_list.filter(F.isnotnull("code_cim10"))
        .groupBy(F.col("code_cim10").alias("code"))
        .agg(
            F.min_by("libelle", F.when(F.isnotnull("libelle"), F.col("line_no"))).alias(
                "description"
            )
        )
        .withColumn("status", F.lit("listed"))
    )
    code = normalize_code(code_col).alias("code")
    codes = (df if codes_in is None else codes_in).select(code)
    joined = lookup(df.select("*", code), reference_codes, ["code"], count_in=codes)
    return joined.withColumn(
        "status",
        F.coalesce("status", F.nvl2("code", F.lit("unlisted"), F.lit("malformed"))),
    )


def uncoded_queue(
    evaluations: DataFrame,
    code_list: DataFrame,
    encoder: Encoder,
    max_suggestions: int = 3,
    threshold: float = CODING_THRESHOLD,
) -> DataFrame:
    """Return the uncoded texts with their evaluation and source counts and nearest distinct codes as suggestions."""
    matcher = VectorMatcher(
        _description_labels(code_list).withColumn("label", F.col("label.code")), encoder
    )
    nearest = materialize(
        matcher.nearest(evaluations, "info_diagnosis", max_suggestions)
    )
    text_counts = evaluations.groupBy("info_diagnosis").agg(
        F.count("*").alias("evaluation_count"),
        F.count_distinct("source_name").alias("source_count"),
    )
    uncoded = nearest.filter(
        F.forall("matches", lambda match: match["score"] <= threshold)
    )
    candidates = F.filter("matches", lambda match: match["score"] > 0)
    return text_counts.join(
        uncoded.select("info_diagnosis", candidates["label"].alias("suggestions")),
        "info_diagnosis",
    )


def cluster_uncoded(
    evaluations: DataFrame, code_list: DataFrame, encoder: Encoder, num_clusters: int
) -> DataFrame:
    """Cluster the distinct uncoded texts by embedding. Texts without an embedding are dropped."""
    coded = DiagnosisCoder.by_meaning(code_list, encoder).code_texts(
        evaluations, "info_diagnosis"
    )
    uncoded = coded.filter(F.isnull("line_no")).select("info_diagnosis")
    points = materialize(encoder.encode(uncoded, "info_diagnosis"))
    return cluster_points(points.filter(F.isnotnull("embedding")), num_clusters)


def threshold_sweep(
    evaluations: DataFrame, matcher: Matcher, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Compute coverage and category-level agreement on clinician-coded evaluations at each threshold."""
    labelled = evaluations.withColumn("category", extract_code_category("icd_code"))
    labelled = labelled.filter(F.isnotnull("category") & F.isnotnull("info_diagnosis"))
    case_counts = materialize(labelled.groupBy("info_diagnosis", "category").count())

    def count_cases(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    def compute_metrics(threshold_pct: int) -> Column:
        is_coded = F.col("score") > threshold_pct / 100
        return F.struct(
            F.lit(threshold_pct).alias("threshold_pct"),
            count_cases(F.lit(True)).alias("labelled"),
            count_cases(is_coded).alias("coded"),
            count_cases(is_coded & F.startswith("label.code", "category")).alias(
                "agreed"
            ),
        )

    return (
        case_counts.join(matcher.best(case_counts, "info_diagnosis"), "info_diagnosis")
        .agg(F.array(*map(compute_metrics, threshold_pcts)).alias("outcomes"))
        .select(F.inline_outer("outcomes"))
        .withColumns(
            {
                "coverage": F.try_divide("coded", "labelled"),
                "agreement": F.try_divide("agreed", "coded"),
            }
        )
    )


def predict_categories(evaluations: DataFrame, label: Column) -> DataFrame:
    """Train on the texts that have a ``label``, and add a ``predicted`` category and a ``confidence`` to all rows.

    A text that clinicians have coded at least once gets its most frequent label. Other texts are classified by their
    words and the prefixes and suffixes of long words, so that one affix still matches after a typo.
    """
    text = F.lower("info_diagnosis")
    features = F.concat(
        F.array(F.concat(F.lit("="), F.trim(text))),
        words("info_diagnosis"),
        F.regexp_extract_all(text, F.lit(r"(?<!\p{L})\p{L}{5}(?=\p{L})"), 0),
        F.regexp_extract_all(text, F.lit(r"\p{L}{7}(?!\p{L})"), 0),
    )
    return classify(
        evaluations, ["info_diagnosis"], label, [F.array("info_diagnosis"), features]
    )


def _description_labels(code_list: DataFrame) -> DataFrame:
    code_rows = code_list.filter(F.isnotnull("code_cim10") & F.isnotnull("libelle"))
    label = F.struct("line_no", F.col("code_cim10").alias("code"))
    return code_rows.select(label.alias("label"), F.col("libelle").alias("text"))

"""A decision-list classifier (Yarowsky, ACL 1994), trained and applied with aggregations and joins.

Every training feature becomes a rule that predicts its most frequent label, with that label's smoothed frequency as
its confidence. Each item is classified by its highest-confidence matching rule. The model is a table, so neither the
label set nor the vocabulary has to fit on one machine, and prediction costs one lookup per feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.operators.skew import lookup
from clinlake.storage import materialize


def with_split(df: DataFrame, held_out: Column) -> DataFrame:
    """Add ``split``: ``unlabelled`` if ``label`` is null, else ``test`` if ``held_out`` is true, else ``train``."""
    return df.withColumn(
        "split",
        F.when(F.isnull("label"), "unlabelled")
        .when(held_out, "test")
        .otherwise("train"),
    )


def training_label() -> Column:
    """Return the label, masked to null outside the training split to prevent leakage."""
    return F.when(F.col("split") == "train", F.col("label"))


def classify(
    df: DataFrame, input_cols: Sequence[str], label: Column, tiers: Sequence[Column]
) -> DataFrame:
    """Train on the rows with a non-null ``label``, and add ``predicted`` and ``confidence`` to all rows.

    ``tiers`` are arrays of text features computed from the non-null ``input_cols``. A later tier is used only for
    items that match no rule in an earlier one, and the last tier includes a default rule for the majority label.
    If there is no training data, ``predicted`` is null.
    """
    df = materialize(df)
    items = materialize(df.groupBy(*input_cols, label.alias("_label")).count())
    # Key each item by a hash of its inputs to avoid shuffling long texts once per feature.
    items = items.withColumn("_item", F.md5(F.to_json(F.struct(*input_cols))))
    rules = materialize(
        _learn_rules(
            _explode_features(
                items.filter(F.isnotnull("_label")), tiers, "_label", "count"
            )
        )
    )

    distinct_items = items.select("_item", *input_cols).distinct()
    best_rule = F.min(
        F.struct("tier", (-F.col("confidence")).alias("doubt"), "predicted")
    )
    item_predictions = (
        lookup(
            _explode_features(distinct_items, tiers, "_item"),
            rules,
            ["tier", "feature"],
            "inner",
        )
        .groupBy("_item")
        .agg(
            best_rule["predicted"].alias("predicted"),
            (-best_rule["doubt"]).alias("confidence"),
        )
    )
    predictions = materialize(
        distinct_items.join(item_predictions, "_item").drop("_item")
    )
    return lookup(df, predictions, input_cols).withColumn(
        "confidence", F.coalesce("confidence", F.lit(0.0))
    )


def _explode_features(
    items: DataFrame, tiers: Sequence[Column], *passthrough_cols: str
) -> DataFrame:
    default_feature = F.array(F.lit(""))
    by_tier = F.posexplode(
        F.array(*tiers[:-1], F.concat(tiers[-1], default_feature))
    ).alias("tier", "features")
    return (
        items.select(*passthrough_cols, by_tier)
        .select(
            *passthrough_cols,
            "tier",
            F.explode_outer(F.array_distinct("features")).alias("feature"),
        )
        .withColumn("feature", F.xxhash64("feature"))
    )


def _learn_rules(examples: DataFrame) -> DataFrame:
    label_counts = examples.groupBy("tier", "feature", "_label").agg(
        F.sum("count").alias("votes")
    )
    return label_counts.groupBy("tier", "feature").agg(
        F.min(F.struct(-F.col("votes"), "_label"))["_label"].alias("predicted"),
        F.max("votes").alias("votes"),
        (F.max("votes") / (F.sum("votes") + 1)).alias("confidence"),
    )

"""Supervised record linkage: predict which records with the same birth date belong to the same person.

Card numbers provide the training labels and are never used as features. Records are grouped into *profiles* (birth
date, name spelling, gender). Training and scoring run on profile pairs, and only predicted matches are expanded to
record pairs. A placeholder name on a million records therefore yields one profile rather than a trillion pairs.

Two profiles form a candidate pair if their spellings are equal, within edit distance two, or share a token. Candidates
are generated with joins, and all other pairs are treated as non-matches. A profile's record count is not a feature.
Placeholder names are identified by how many birth dates they occur with, and the model learns that feature's weight.

Pairs that only share a token far outnumber the records. They are generated, counted and scored within tiles
(sub-blocks), and only the few that match, share multiple tokens or may share a card number are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake import settings
from clinlake.functions.identifiers import normalize_card_number, record_key
from clinlake.functions.text import (
    normalize_name,
    unaccented_words,
    standardize_spelling,
    trim_to_null,
)
from clinlake.operators.edit_join import pairs_within_distance
from clinlake.operators.logistic import fit_logistic
from clinlake.operators.records import RECORD_KEY, deduplicate_records
from clinlake.operators.skew import lookup, union_all
from clinlake.storage import materialize
from clinlake.vocabulary import GENDER_SPELLINGS

MAX_EDITS = 2

# Approximate number of spellings per tile in a (birth date, token) block. Training uses only within-tile pairs to
# bound its cost; prediction also covers cross-tile pairs.
TILE_SPELLINGS = 64

# Approximate number of records per tile on each side when expanding matched profiles to record pairs.
TILE_RECORDS = 256

# The prior is an exact-match rule: equal spellings match with these log odds, and all other pairs are non-matches.
_PRIOR_LOG_ODDS = 1.0
_SPELLING_DIFF_FEATURES = ("one_edit", "two_edits", "word_only")

_PROFILE_KEY = ["birth_date", "spelling", "gender"]
_MEMBER_COLUMNS = [
    "spelling",
    "gender",
    "records",
    "cards",
    "first_card",
    "last_card",
    "birth_dates",
]


@dataclass(frozen=True)
class _LinkageModel:
    """Logistic regression model over the pair features from ``_feature_columns``."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        log_odds = sum(
            (self.weights[name] * value for name, value in _feature_columns().items()),
            F.lit(self.intercept),
        )
        return F.round(1 / (1 + F.exp(-log_odds)), 6)

    def word_can_suffice(self) -> Column:
        """Return a predicate for pruning token blocks.

        It is false only if no pair can match solely on a token shared by ``word_spellings`` or more spellings.
        """
        weights = dict(self.weights)
        base = self.intercept + weights.pop("word_only")
        slope = weights.pop("common_word")
        del weights["common_name"], weights["one_edit"], weights["two_edits"]
        upper_bound = base + sum(max(weight, 0) for weight in weights.values())
        return F.lit(slope > 0) | (
            upper_bound + slope * _log_bucket("word_spellings") > -0.001
        )


def predict_matches(patients: DataFrame, held_out: Column) -> DataFrame:
    """Return the record pairs predicted to match, as ``key_a``, ``key_b``, ``label`` and ``probability``.

    ``label`` indicates whether the card numbers are equal, and is null if either is missing. Birth dates that satisfy
    ``held_out`` are excluded from training.
    """
    records = _normalize_patients(patients)
    profiles = _aggregate_profiles(records)
    spellings = materialize(profiles.select("birth_date", "spelling").distinct())
    token_blocks = _build_token_blocks(spellings, profiles)
    similar_pairs = materialize(
        _find_similar_name_pairs(
            pairs_within_distance(spellings, "birth_date", "spelling", MAX_EDITS),
            profiles,
        )
    )
    examples = union_all(
        [
            similar_pairs,
            _find_shared_token_pairs(
                token_blocks.withColumn("others", F.col("members"))
            ),
        ]
    )
    model = _fit_model(_with_match_rate(examples.filter(~held_out), records))

    pairs = union_all(
        [
            similar_pairs,
            _find_shared_token_pairs(
                _pair_blocks(token_blocks.filter(model.word_can_suffice()))
            ),
        ]
    )
    matches = pairs.withColumn("probability", model.probability()).filter(
        "probability >= 0.5"
    )
    return _expand_to_record_pairs(matches, records, profiles)


def _normalize_patients(patients: DataFrame) -> DataFrame:
    """Deduplicate and normalize the records that have a name and a birth date.

    ``spelling`` is the name's sorted, unaccented tokens, or the name as entered if it has no letters.
    """
    sorted_tokens = trim_to_null(
        F.array_join(F.sort_array(unaccented_words("name")), " ")
    )
    normalized = deduplicate_records(
        patients.filter(F.isnotnull("birth_date") & F.isnotnull("name")),
        "birth_date",
        F.coalesce(sorted_tokens, normalize_name("name"), "name").alias("spelling"),
        standardize_spelling("gender", GENDER_SPELLINGS, "unknown").alias("gender"),
        normalize_card_number("ident_no").alias("card"),
    )
    return materialize(
        normalized.select(
            record_key(*RECORD_KEY).alias("key"),
            record_key(*_PROFILE_KEY).alias("profile"),
            *_PROFILE_KEY,
            "card",
        )
    )


def _add_side_suffix(
    df: DataFrame, side: str, shared: tuple[str, ...] = ()
) -> DataFrame:
    return df.toDF(
        *(name if name in shared else f"{name}_{side}" for name in df.columns)
    )


def _aggregate_profiles(records: DataFrame) -> DataFrame:
    """Count each profile's ``records`` and ``cards``, and the distinct ``birth_dates`` for its spelling.

    ``first_card`` and ``last_card`` are the profile's minimum and maximum card number hashes.
    """
    card_hash = F.when(F.isnotnull("card"), F.hash("card"))
    profiles = records.groupBy(_PROFILE_KEY).agg(
        F.count("*").alias("records"),
        F.count("card").alias("cards"),
        F.min(card_hash).alias("first_card"),
        F.max(card_hash).alias("last_card"),
    )
    birth_date_counts = records.groupBy("spelling").agg(
        F.count_distinct("birth_date").alias("birth_dates")
    )
    # A spelling has at most a few profiles per birth date, so this join has no hot keys.
    return materialize(profiles.join(birth_date_counts, "spelling"))


def _build_token_blocks(spellings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Block profiles by birth date and name token, collecting each ``tile`` of a block into ``members``.

    ``word_spellings`` is the number of distinct spellings in the block.
    """
    block_key = ["birth_date", "word"]
    token = F.explode(F.array_distinct(F.split("spelling", " ")))
    block_sizes = (
        spellings.withColumn("word", token)
        .groupBy(block_key)
        .agg(F.count("*").alias("word_spellings"))
    )
    shared_tokens = block_sizes.filter("word_spellings > 1").withColumn(
        "tiles", F.ceil(F.col("word_spellings") / TILE_SPELLINGS)
    )
    profile_tokens = lookup(
        profiles.withColumn("word", token), shared_tokens, block_key, "inner"
    )
    grouped = profile_tokens.groupBy(
        *block_key,
        "word_spellings",
        "tiles",
        F.pmod(F.hash("spelling"), "tiles").alias("tile"),
    )
    return materialize(
        grouped.agg(F.collect_list(F.struct(_MEMBER_COLUMNS)).alias("members"))
    )


def _pair_blocks(token_blocks: DataFrame) -> DataFrame:
    """Pair each tile with itself and every other tile in its block; ``others`` holds the second tile's members."""
    join_keys = ["birth_date", "word", "other_tile"]
    other_tiles = token_blocks.filter("tiles > 1").selectExpr(
        "birth_date", "word", "tile AS other_tile", "members AS others"
    )
    tile_pairs = (
        token_blocks.filter("tile > 0")
        .withColumn("other_tile", _explode_range(F.col("tile")))
        .join(other_tiles, join_keys)
    )
    both_orders = F.expr(
        "inline(array(struct(members, others), struct(others AS members, members AS others)))"
    )
    symmetric_pairs = _repartition_blocks(tile_pairs, *join_keys, "tile").select(
        "birth_date", "word_spellings", both_orders
    )
    return symmetric_pairs.union(
        token_blocks.select("birth_date", "word_spellings", "members", "members")
    )


def _find_shared_token_pairs(tile_pairs: DataFrame) -> DataFrame:
    """Return the distinct pairs from ``members`` and ``others`` whose edit distance exceeds ``MAX_EDITS``.

    Only pairs with ``spelling_a < spelling_b`` are kept. ``word_spellings`` comes from the pair's rarest shared token.
    """
    exploded = tile_pairs.withColumn("a", F.explode("members")).withColumn(
        "b", F.explode("others")
    )
    fields = (
        F.col(side)[name].alias(f"{name}_{side}")
        for side in ("a", "b")
        for name in _MEMBER_COLUMNS
    )
    pairs = exploded.select("birth_date", "word_spellings", *fields).filter(
        "spelling_a < spelling_b"
    )
    exceeds_max_edits = F.levenshtein("spelling_a", "spelling_b", MAX_EDITS) < 0
    shares_one_token = (
        F.size(
            F.array_intersect(F.split("spelling_a", " "), F.split("spelling_b", " "))
        )
        == 1
    )
    multi_token_groups = pairs.filter(~shares_one_token & exceeds_max_edits).groupBy(
        pairs.drop("word_spellings").columns
    )
    deduplicated = multi_token_groups.agg(
        F.min("word_spellings").alias("word_spellings")
    )
    return _with_profile_keys(
        pairs.filter(shares_one_token & exceeds_max_edits).unionByName(deduplicated)
    )


def _find_similar_name_pairs(
    similar_spellings: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the profile pairs with similar or equal spellings, along with their edit ``distance``."""
    duplicate_spellings = (
        profiles.groupBy("birth_date", "spelling")
        .agg(F.sum("records").alias("records"))
        .filter("records > 1")
    )
    exact_matches = duplicate_spellings.select(
        "birth_date", "spelling", "spelling", F.lit(0)
    )
    pairs = similar_spellings.union(exact_matches).toDF(
        "birth_date", "spelling_a", "spelling_b", "distance"
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            _add_side_suffix(profiles, side, shared=("birth_date",)),
            ["birth_date", f"spelling_{side}"],
        )
    is_self_pair = (F.col("profile_a") == F.col("profile_b")) & (F.col("records_a") > 1)
    is_cross_pair = (F.col("spelling_a") != F.col("spelling_b")) | (
        F.col("gender_a") < F.col("gender_b")
    )
    return _with_profile_keys(pairs).filter(is_self_pair | is_cross_pair)


def _with_profile_keys(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {
            f"profile_{side}": record_key(
                "birth_date", f"spelling_{side}", f"gender_{side}"
            )
            for side in ("a", "b")
        }
    )


def _expand_to_record_pairs(
    matches: DataFrame, records: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Expand matched profiles to record pairs, tiling large profiles to distribute the output across tasks."""

    def num_tiles(count_column: str) -> Column:
        return F.ceil(F.coalesce(count_column, F.lit(1)) / TILE_RECORDS)

    large_profiles = profiles.filter(F.col("records") > TILE_RECORDS).select(
        record_key(*_PROFILE_KEY).alias("profile"), "records"
    )
    members = (
        lookup(records, large_profiles, ["profile"])
        .groupBy("profile", F.pmod(F.hash("key"), num_tiles("records")).alias("tile"))
        .agg(F.collect_list(F.struct("key", "card")).alias("members"))
    )
    pairs = matches.select(
        "profile_a", "profile_b", "records_a", "records_b", "probability"
    )
    for side in ("a", "b"):
        pairs = pairs.withColumn(
            f"tile_{side}", _explode_range(num_tiles(f"records_{side}"))
        )
        pairs = pairs.join(
            _add_side_suffix(members, side), [f"profile_{side}", f"tile_{side}"]
        )
    pairs = _repartition_blocks(pairs, "profile_a", "tile_a", "profile_b", "tile_b")
    pairs = pairs.withColumn("a", F.explode("members_a")).withColumn(
        "b", F.explode("members_b")
    )
    return pairs.filter(
        (F.col("profile_a") != F.col("profile_b")) | (F.col("a.key") < F.col("b.key"))
    ).select(
        F.least("a.key", "b.key").alias("key_a"),
        F.greatest("a.key", "b.key").alias("key_b"),
        (F.col("a.card") == F.col("b.card")).alias("label"),
        "probability",
    )


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _repartition_blocks(tiles: DataFrame, *keys: str) -> DataFrame:
    return tiles.repartition(settings.get_parallelism(tiles.sparkSession), *keys)


def _feature_columns() -> dict[str, Column]:
    word_only = F.isnull("distance")
    estimated_birth = F.dayofyear("birth_date") == 1
    genders_known = (F.col("gender_a") != "unknown") & (F.col("gender_b") != "unknown")
    features = {
        "one_edit": F.col("distance").eqNullSafe(1),
        "two_edits": F.col("distance").eqNullSafe(2),
        "word_only": word_only,
        "common_word": F.when(word_only, _log_bucket("word_spellings")).otherwise(0),
        "common_name": F.when(word_only, 0).otherwise(
            _log_bucket(F.least("birth_dates_a", "birth_dates_b"))
        ),
        "estimated_birth": estimated_birth,
        "word_only_and_estimated_birth": word_only & estimated_birth,
        "gender_unknown": ~genders_known,
        "genders_differ": genders_known & (F.col("gender_a") != F.col("gender_b")),
        "single_words": ~F.col("spelling_a").contains(" ")
        & ~F.col("spelling_b").contains(" "),
    }
    return {name: value.cast("double") for name, value in features.items()}


def _log_bucket(count: Column | str) -> Column:
    """Bucket a count by the floor of its logarithm to keep the number of distinct training rows small."""
    return F.floor(F.log(count))


def _with_match_rate(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Keep profile pairs that have labelled record pairs, and add ``share``, the fraction with equal card numbers."""
    self_pair_count = F.when(
        F.col("profile_a") == F.col("profile_b"), F.col("cards_a")
    ).otherwise(0)
    labelled_count = F.col("cards_a") * F.col("cards_b") - self_pair_count
    hash_ranges_overlap = (F.col("first_card_a") <= F.col("last_card_b")) & (
        F.col("first_card_b") <= F.col("last_card_a")
    )
    non_matches = pairs.filter((labelled_count > 0) & ~hash_ranges_overlap).withColumn(
        "share", F.lit(0.0)
    )
    pairs = materialize(pairs.filter((labelled_count > 0) & hash_ranges_overlap))
    card_counts = records.filter(F.isnotnull("card")).groupBy("profile", "card").count()
    match_counts = (
        lookup(
            _add_side_suffix(card_counts, "a", shared=("card",)),
            pairs.select("profile_a", "profile_b"),
            ["profile_a"],
            "inner",
        )
        .join(
            _add_side_suffix(card_counts, "b", shared=("card",)), ["profile_b", "card"]
        )
        .groupBy("profile_a", "profile_b")
        .agg(F.sum(F.col("count_a") * F.col("count_b")).alias("agreeing"))
    )
    match_rate = (F.coalesce("agreeing", F.lit(0)) - self_pair_count) / labelled_count
    return union_all(
        [
            pairs.join(match_counts, ["profile_a", "profile_b"], "left").withColumn(
                "share", match_rate
            ),
            non_matches,
        ]
    )


def _fit_model(examples: DataFrame) -> _LinkageModel:
    """Fit the model, tuning regularization towards the prior with cross-validation grouped by birth date."""
    features = _feature_columns()
    prior = [
        _PRIOR_LOG_ODDS,
        *(
            -2 * _PRIOR_LOG_ODDS * (name in _SPELLING_DIFF_FEATURES)
            for name in features
        ),
    ]
    intercept, *weights = fit_logistic(
        examples, list(features.values()), F.col("share"), F.col("birth_date"), prior
    )
    return _LinkageModel(intercept, dict(zip(features, weights)))

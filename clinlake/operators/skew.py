"""Skew-resistant joins for data in which one key accounts for a large share of the rows.

Hot keys are detected by row count and split across several *salt buckets*, and the salt is added to the join key.
Salts depend only on row content, so they are deterministic across task retries. Every key above
``settings.HOT_KEY_ROWS`` is salted, however many there are, and salting never changes a result.

Heavily duplicated rows need special handling. They hash to the same bucket, and they compress so well that Spark's
size-based skew handling misses them. They are collapsed into a count, which is divided among the salt buckets.
"""

from __future__ import annotations

import functools
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake import settings
from clinlake.functions.text import quoted
from clinlake.operators.schema import coalesce_variants
from clinlake.storage import materialize

# Number of salt buckets used when joining to a hot key table that is too large to broadcast.
_TAGGING_SALT_BUCKETS = 64

# The Bloom filter uses one 64-bit word for every few keys, capped so that it can always be broadcast.
_FILTER_KEYS_PER_WORD = 6
_FILTER_WORDS = 1_000_000


@dataclass(frozen=True)
class HotKeys:
    """A ``table`` with one row per hot ``_key``, its salt bucket count (``_slices``) and any other metadata."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame) -> HotKeys | None:
        """Materialize the hot key table, or return ``None`` if it is empty."""
        spark = table.sparkSession
        limit = settings.BROADCAST_KEYS.get(table.sparkSession)
        collected = table.limit(limit + 1).toArrow()
        if len(collected) > limit:
            return cls(materialize(table), is_small=False)
        return (
            cls(spark.createDataFrame(collected, table.schema), is_small=True)
            if len(collected)
            else None
        )

    def tag(self, df: DataFrame, key: Column) -> DataFrame:
        """Add the hot key metadata columns to each row. They are null for keys that aren't hot."""
        keyed = df.withColumn("_key", key)
        if self.is_small:
            return keyed.join(F.broadcast(self.table), "_key", "left").drop("_key")
        num_salts = F.lit(_TAGGING_SALT_BUCKETS)
        salted = keyed.withColumn(
            "_turn",
            F.pmod(_row_hash(df).cast("long") + F.spark_partition_id(), num_salts),
        )
        return salted.join(
            _replicate_across_salts(self.table, num_salts, "_turn"),
            ["_key", "_turn"],
            "left",
        ).drop("_key", "_turn")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the hot keys of ``df``, identified by ``xxhash64(*keys)``, or ``None`` if there are none."""
    counts = df.groupBy(F.xxhash64(*keys).alias("_key")).count()
    return HotKeys.of(
        counts.select("_key", _slices(df.sparkSession, F.col("count"))).filter(
            "_slices > 1"
        )
    )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    count_in: DataFrame | None = None,
    repeats: bool = False,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has few rows per key (``left``, ``inner``, ``semi`` or ``anti``).

    Spark broadcasts the dimension if it is within the session's broadcast threshold. Otherwise fact rows with hot keys
    are salted and their dimension rows replicated. ``count_in`` is a cheaper table for detecting hot keys, such as
    the facts before deduplication. Set ``repeats`` if the facts may contain heavily duplicated rows.
    """
    if facts.select(*keys).dtypes != dimension.select(*keys).dtypes:
        raise TypeError(
            f"The keys {list(keys)} must have the same types on both sides, or they would hash differently"
        )
    hot_keys = (
        None
        if _within_broadcast_limit(dimension)
        else find_hot_keys(facts if count_in is None else count_in, keys)
    )
    if hot_keys is None:
        return facts.join(dimension, list(keys), how)
    facts, dimension = (
        hot_keys.tag(side, F.xxhash64(*keys)) for side in (facts, dimension)
    )
    num_salts = F.coalesce("_slices", F.lit(1))

    def join_dimension(salted_facts: DataFrame) -> DataFrame:
        replicated = _replicate_across_salts(dimension, num_salts, "_salt").drop(
            "_slices"
        )
        return salted_facts.join(replicated, [*keys, "_salt"], how).drop(
            "_salt", "_slices"
        )

    if not repeats:
        return join_dimension(
            facts.withColumn("_salt", F.pmod(_row_hash(facts), num_salts))
        )
    unskewed = facts.filter(num_salts == 1).withColumns(
        {"_salt": F.lit(0), "_copies": F.lit(1)}
    )
    salted = union_all(
        [
            unskewed,
            _salt_rows(facts.filter(num_salts > 1), num_salts, "_salt", "_copies"),
        ]
    )
    return _repeat_rows(
        join_dimension(_repartition_fixed(salted, [*keys, "_salt"])), F.col("_copies")
    ).drop("_copies")


def sparse_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    dimension_keys: DataFrame,
    how: Literal["left", "semi"] = "left",
) -> DataFrame:
    """Run a ``lookup`` in which few fact rows match, avoiding a shuffle for most unmatched rows.

    A Bloom filter on the keys rules out rows that can't match. The rest are joined, so false positives cost time but
    never change the result. ``dimension_keys`` is a cheap source of the dimension's keys. Facts may contain duplicates.
    """
    if _within_broadcast_limit(dimension):
        return facts.join(dimension, list(keys), how)
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 18) % min(
        dimension_keys.count() // _FILTER_KEYS_PER_WORD + 1, _FILTER_WORDS
    )
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = dimension_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )

    probed = facts.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates, unmatched = (
        probed.filter(cond).drop("_word", "_bits")
        for cond in (might_match, ~might_match)
    )
    joined = lookup(candidates, dimension, keys, how, repeats=True)
    return union_all([joined, unmatched]) if how == "left" else joined


def rebalance(df: DataFrame, key: str, count_in: DataFrame | None = None) -> DataFrame:
    """Co-locate rows by key in a single scan, so that each key is written to few files.

    A key with more than one task's share of the rows is salted into one bucket per share, and Spark coalesces and
    splits the remaining partitions by size. There can't be more such keys than tasks. ``count_in`` is a cheaper table
    with roughly the same key distribution.
    """
    spark, key_hash = df.sparkSession, F.xxhash64(key)
    num_tasks = 2 * settings.get_parallelism(spark)
    counts = (df if count_in is None else count_in).groupBy(key_hash).count()
    hot_keys = counts.filter(F.col("count") > settings.HOT_KEY_ROWS.get(spark))
    top_counts = dict(hot_keys.orderBy(F.desc("count")).limit(num_tasks).collect())
    if not top_counts:
        return df.hint("rebalance", key)
    rows_per_task = sum(top_counts.values()) / num_tasks
    salt_counts = F.create_map(
        *(
            F.lit(item)
            for hash_value, count in top_counts.items()
            for item in (hash_value, math.ceil(count / rows_per_task))
        )
    )
    salt = F.when(
        key_hash.isin(*top_counts),
        F.pmod(F.spark_partition_id(), salt_counts[key_hash]),
    )
    return df.withColumn("_salt", salt).hint("rebalance", key, "_salt").drop("_salt")


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition by key across all cores, for work that is far more expensive than its input size suggests."""
    return df.repartition(settings.get_parallelism(df.sparkSession), F.xxhash64(key))


def compute_join_sizes(tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Return each non-null key's row count in every table (``rows``) and in their outer join (``size``)."""
    tagged = union_all(
        [
            table.select(key, F.lit(index).alias("table"))
            for index, table in enumerate(tables)
        ]
    )
    counts = [F.count_if(F.col("table") == index) for index in range(len(tables))]
    size = math.prod(F.greatest(count, F.lit(1)).cast("double") for count in counts)
    return (
        tagged.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(F.array(*counts).alias("rows"), size.alias("size"))
    )


def join_all(
    tables: Sequence[DataFrame],
    key: str,
    how: Literal["left", "full"],
    sizes: DataFrame | None = None,
    enrich: Callable[[DataFrame], DataFrame] = lambda table: table,
) -> DataFrame:
    """Chain outer joins on one key, where any table may have many rows per key.

    Every table is shuffled once, and all joins reuse that partitioning. A key with a large join output is salted in
    the table that has the most rows for it, and replicated across the salt buckets in the others. Rows with a null key
    match nothing and bypass the shuffle. Columns shared by several tables are coalesced to the first non-null value.
    The largest table is joined last, so that the fan-out happens once and isn't carried through later joins.

    Pass ``sizes`` to reuse a stored result of ``compute_join_sizes``. ``enrich`` may add columns to each table; it
    runs after duplicate hot-key rows have been collapsed, so it never processes those duplicates.
    """
    null_key_dfs = [
        enrich(table.filter(F.isnull(key)))
        for table in (tables if how == "full" else tables[:1])
    ]
    keyed_dfs = [table.filter(F.isnotnull(key)) for table in tables]
    sizes = (
        materialize(compute_join_sizes(keyed_dfs, key).filter("size > 1"))
        if sizes is None
        else sizes
    )
    spark = sizes.sparkSession
    largest_index = F.array_position("rows", F.array_max("rows")).cast("int") - 1
    sizes = sizes.select(
        "*", _slices(spark, F.col("size")), largest_index.alias("_sliced_in")
    )
    total_rows, salted_indices, *row_counts = sizes.agg(
        F.sum("size"),
        F.collect_set(F.expr("if(_slices > 1, _sliced_in, null)")),
        *(
            F.coalesce(F.sum(F.col("rows")[index]), F.lit(0))
            for index in range(len(tables))
        ),
    ).first()
    num_tasks = math.ceil((total_rows or 0) / settings.TASK_ROWS.get(spark))
    if not salted_indices:
        return union_all(
            [
                _chain_joins(
                    list(map(enrich, keyed_dfs)), [key], how, num_tasks, row_counts
                ),
                *null_key_dfs,
            ]
        )
    hot_keys = HotKeys.of(
        sizes.filter("_slices > 1").select(
            F.col(key).alias("_key"), "_slices", "_sliced_in"
        )
    )
    salted_dfs, copy_counts = _salt_tables(keyed_dfs, key, hot_keys, salted_indices)
    joined = _chain_joins(
        list(map(enrich, salted_dfs)),
        [key, "_slice", "_sliced_in"],
        how,
        num_tasks,
        row_counts,
    )
    return union_all(
        [
            _repeat_rows(joined, math.prod(copy_counts.values())).drop(
                "_slice", "_sliced_in", *copy_counts
            ),
            *null_key_dfs,
        ]
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def _chain_joins(
    tables: Sequence[DataFrame],
    keys: list[str],
    how: str,
    min_partitions: int,
    row_counts: Sequence[int],
) -> DataFrame:
    """Join the tables on a shared partitioning.

    A full join would lose the partitioning at each step, so it is implemented as left joins onto all distinct keys.
    """
    name_counts = Counter(
        name for table in tables for name in table.columns if name not in keys
    )
    variants, tables = defaultdict(list), list(tables)
    for index, table in enumerate(tables):
        for name in (name for name in table.columns if name_counts[name] > 1):
            variants[name].append(f"_{name}_{index}")
            tables[index] = tables[index].withColumnRenamed(name, variants[name][-1])

    columns = [
        *keys,
        *(name for table in tables for name in table.columns if name not in keys),
    ]
    if len({table.schema[keys[0]].dataType for table in tables}) == 1:
        # Lead with a hash: Spark sorts on a prefix of the first key where it can, and a source's IDs share a prefix.
        tables, keys = [table.withColumn("_hash", F.hash(*keys)) for table in tables], [
            "_hash",
            *keys,
        ]
    join_order = sorted(range(len(tables)), key=row_counts.__getitem__)
    base_df = _repartition_fixed(tables[0], keys, min_partitions)
    right_dfs = [tables[index] for index in join_order if index]
    if how == "full":
        all_keys = union_all([table.select(keys) for table in tables])
        base_df = _repartition_fixed(all_keys, keys, min_partitions).distinct()
        right_dfs = [tables[index] for index in join_order]
    joined = functools.reduce(
        lambda left, right: left.join(right, keys, "left"), right_dfs, base_df
    )
    return coalesce_variants(joined.select(*map(quoted, columns)), variants)


def _repartition_fixed(
    df: DataFrame, keys: Sequence[str], min_partitions: int = 0
) -> DataFrame:
    """Repartition to a fixed count, since AQE would coalesce partitions by join input size and ignore the fan-out."""
    return df.repartition(
        max(settings.get_parallelism(df.sparkSession), min_partitions), *keys
    )


def _salt_tables(
    tables: Sequence[DataFrame],
    key: str,
    hot_keys: HotKeys,
    salted_indices: Collection[int],
) -> tuple[list[DataFrame], dict]:
    """Return the tables with a ``_slice`` salt column, and the output row multiplier for each copy count column."""
    num_salts = F.col("_slices")
    salted_dfs = []
    copy_counts = {}
    for index, table in enumerate(tables):
        table = hot_keys.tag(table, F.col(key)).fillna({"_slices": 1, "_sliced_in": -1})
        is_salted = F.col("_sliced_in") == index
        salted = _replicate_across_salts(table.filter(~is_salted), num_salts, "_slice")
        if index in salted_indices:
            count_column = f"_copies_{index}"
            salted = union_all(
                [
                    salted,
                    _salt_rows(
                        table.filter(is_salted), num_salts, "_slice", count_column
                    ),
                ]
            )
            # An empty salt bucket must produce no output row, even though the outer join pads it with nulls.
            copy_counts[count_column] = F.coalesce(
                count_column, F.when(is_salted, 0).otherwise(1)
            )
        salted_dfs.append(salted.drop("_slices"))
    return salted_dfs, copy_counts


def _replicate_across_salts(
    df: DataFrame, num_salts: Column, salt_column: str
) -> DataFrame:
    return df.withColumn(salt_column, F.explode(F.sequence(F.lit(0), num_salts - 1)))


def _repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    return df.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), num_copies))
    ).drop("_copy")


def _salt_rows(
    df: DataFrame, num_salts: Column, salt_column: str, count_column: str
) -> DataFrame:
    """Assign rows to salt buckets, collapsing each bucket's duplicates to one row with a count in ``count_column``."""
    count = F.col("_count")
    salt_offset = F.col("_turn")
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_count"))
        .withColumn(
            "_turn", F.explode(F.sequence(F.lit(0), F.least(count, num_salts) - 1))
        )
        .withColumn(
            salt_column, F.pmod(_row_hash(df) + salt_offset, num_salts).cast("int")
        )
        .withColumn(count_column, F.ceil((count - salt_offset) / num_salts).cast("int"))
        .drop("_count", "_turn")
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps, which Spark can't hash."""
    return F.hash(*(name for name, data_type in df.dtypes if "map<" not in data_type))


def _slices(spark: SparkSession, row_count: Column) -> Column:
    num_salts = F.ceil(row_count / settings.HOT_KEY_ROWS.get(spark))
    return (
        F.least(num_salts, F.lit(8 * settings.get_parallelism(spark)))
        .cast("int")
        .alias("_slices")
    )


def _within_broadcast_limit(df: DataFrame) -> bool:
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()

import functools
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake import settings
from clinlake.operators.identity import dedup_patients
from clinlake.operators.ordering import GroupWindow, transform_ordered_groups
from clinlake.operators.skew import join_all, lookup, rebalance, sparse_lookup
from tests.support import configured, create_df, get_physical_plan, collect_rows

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def get_max_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("repeats", [False, True])
def test_lookup_matches_plain_join(large_data_plans, how, repeats):
    fact_df = create_df(
        "key int, n int",
        [(key, min(n, 9)) for n in range(20) for key in (1, 3, None)]
        + [(2, 0), (2, 0)],
    )
    dim_df = create_df(
        "key int, value string",
        [(1, "hot"), (1, "twice"), (2, "cold"), (None, "never")],
    )
    expected_df = fact_df.join(dim_df, "key", how)
    assert collect_rows(
        lookup(fact_df, dim_df, ["key"], how, repeats=repeats)
    ) == collect_rows(expected_df)


@pytest.mark.parametrize("filter_words", [1, 1_000])
@pytest.mark.parametrize("how", ["left", "semi"])
def test_sparse_lookup_matches_plain_join_regardless_of_filter_size(
    spark, monkeypatch, filter_words, how
):
    monkeypatch.setattr("clinlake.operators.skew._FILTER_WORDS", filter_words)
    fact_df = create_df(
        "key int, n int", [(key, 0) for key in [*range(2_000), None, 7, 7, 8]]
    )
    dim_df = create_df(
        "key int, value string",
        [(key, "found") for key in [*range(0, 3_000, 7), None, 7]],
    )
    with configured(spark, FORCE_SHUFFLE_CONF):
        joined_df = sparse_lookup(fact_df, dim_df, ["key"], dim_df, how)
        assert collect_rows(joined_df) == collect_rows(fact_df.join(dim_df, "key", how))


def test_lookup_rejects_mismatched_join_key_types():
    with pytest.raises(TypeError, match="same types"):
        lookup(create_df("key int", []), create_df("key bigint", []), ["key"])


def test_lookup_spreads_hot_key_across_partitions(spark):
    fact_df = spark.range(200_000).withColumn(
        "key", F.when(F.col("id") < 150_000, 0).otherwise(F.col("id"))
    )
    with configured(spark, FORCE_SHUFFLE_CONF):
        assert (
            get_max_partition_share(
                lookup(fact_df, spark.range(200_000).toDF("key"), ["key"])
            )
            < 0.3
        )


@pytest.mark.parametrize("operator", ["lookup", "dedup_patients", "rebalance"])
def test_hot_key_with_duplicate_rows_is_spread_across_partitions(spark, operator):
    skewed_key = F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(0).cast("string")
    df = spark.range(400_000, numPartitions=16).select(
        skewed_key.alias("name"), skewed_key.alias("patient_key")
    )
    operators = {
        "lookup": lambda: lookup(
            df, df.groupBy("name").count(), ["name"], repeats=True
        ),
        "dedup_patients": lambda: dedup_patients(df, keys=["name"]),
        "rebalance": lambda: rebalance(df, "name"),
    }
    with configured(spark, FORCE_SHUFFLE_CONF):
        assert get_max_partition_share(operators[operator]()) < 0.3


@pytest.mark.parametrize("how", ["left", "full"])
def test_join_all_matches_chained_plain_joins(large_data_plans, how):
    rng = random.Random(1)
    dfs = [
        create_df(
            f"key string, {name} int",
            [
                (rng.choice([None, *"abcdefghij"]), rng.choice([None, 1, 2]))
                for _ in range(15)
            ]
            + [(f"only in {name}", 0)] * 11
            + [(hot_key, i // 5) for i in range(25)],
        )
        for name, hot_key in zip("xyz", "abc")
    ]
    expected_df = functools.reduce(
        lambda left, right: left.join(right, "key", how), dfs
    )
    assert collect_rows(
        join_all(dfs, "key", how), *expected_df.columns
    ) == collect_rows(expected_df)


def test_join_all_spreads_duplicate_rows_across_partitions(spark):
    patients_df = spark.range(1_000).select(F.col("id").cast("string").alias("key"))
    duplicates_df = spark.range(200_000).select(
        F.lit("7").alias("key"), F.lit(1).alias("value")
    )
    with configured(spark, FORCE_SHUFFLE_CONF):
        joined_df = join_all([patients_df, duplicates_df], "key", "left")
        assert joined_df.count() == 200_999
        assert get_max_partition_share(joined_df) < 0.3


def test_transform_ordered_groups_matches_plain_window_for_hot_keys(large_data_plans):
    def add_window_columns(df: DataFrame, window: GroupWindow) -> DataFrame:
        return window.neighbour(
            window.neighbour(window.number(df), "id", -1, "previous"), "id", 1, "next"
        )

    df = create_df(
        "key int, time int, id int",
        [(min(i, 3), [None, 5, 5, 1][i % 4], i) for i in range(60)],
    )
    expected_df = add_window_columns(df, GroupWindow(["key"], ["time", "id"]))
    assert collect_rows(
        transform_ordered_groups(df, ["key"], ["time", "id"], add_window_columns),
        *expected_df.columns,
    ) == collect_rows(expected_df)


@pytest.mark.parametrize("broadcast_keys", [10_000, 100])
@pytest.mark.parametrize("operator", ["join_all", "lookup"])
def test_many_hot_keys_each_span_multiple_partitions(spark, operator, broadcast_keys):
    patients_df = spark.range(2_000).select(F.col("id").cast("string").alias("key"))
    visits_df = spark.range(200_000).withColumn(
        "key", (F.col("id") % 2_000).cast("string")
    )
    skew_conf = {
        settings.HOT_KEY_ROWS.key: 5,
        settings.BROADCAST_KEYS.key: broadcast_keys,
    }
    with configured(spark, FORCE_SHUFFLE_CONF | skew_conf):
        if operator == "join_all":
            joined_df = join_all([patients_df, visits_df], "key", "left")
        else:
            joined_df = lookup(visits_df, patients_df, ["key"])
        partitions_by_key = (
            joined_df.select("key", F.spark_partition_id().alias("task"))
            .toPandas()
            .groupby("key")
            .task
        )
    assert (
        partitions_by_key.size().tolist() == [100] * 2_000
        and partitions_by_key.nunique().min() > 1
    )


def test_many_to_many_join_partition_count_is_based_on_output_size(spark):
    dfs = [
        spark.range(1_000).select(
            (F.col("id") % 20).alias("key"), F.col("id").alias(name)
        )
        for name in "ab"
    ]
    with configured(spark, FORCE_SHUFFLE_CONF | {settings.TASK_ROWS.key: 2_000}):
        assert f"{20 * 50 * 50 // 2_000}), REPARTITION_BY_NUM" in get_physical_plan(
            join_all(dfs, "key", "left")
        )


def test_join_all_joins_largest_table_last_and_preserves_column_order():
    row_counts = {"patient": 1, "visit": 5, "stay": 2}
    dfs = [
        create_df(f"key string, {name} int", [("a", n) for n in range(count)])
        for name, count in row_counts.items()
    ]
    joined_df = join_all(dfs, "key", "left")
    assert joined_df.columns == ["key", *row_counts]
    output_lines = [
        line
        for line in get_physical_plan(joined_df).splitlines()
        if line.startswith("Output") and "patient#" in line
    ]
    assert any("stay#" in line and "visit#" not in line for line in output_lines)
    assert set(collect_rows(joined_df)) == {
        ("a", 0, visit, stay) for visit in range(5) for stay in range(2)
    }

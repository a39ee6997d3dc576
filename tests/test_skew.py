"""Salted joins and skew-aware windows match native Spark results and distribute hot keys across tasks."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, lag, lead, spark_partition_id, when

from subtide.functions.skew import (
    ROWS_PER_TASK_SETTING,
    salted_join,
    with_window_columns,
)
from subtide.operators.quality.checks import unique
from subtide.runtime import create_literal_df
from tests.support import (
    assert_results_equal,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


def make_skewed_df(
    spark, id_column: str, num_rows: int, hot_key: tuple, seed: int
) -> DataFrame:
    rng = random.Random(seed)
    keys = [
        (
            hot_key
            if rng.random() < 1 / 3
            else (rng.choice([None, *"abcdefgh"]), rng.randrange(6))
        )
        for _ in range(num_rows)
    ]
    return create_literal_df(
        spark,
        [(*key, row_id) for row_id, key in enumerate(keys)],
        f"key string, day int, {id_column} int",
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("right_id", [None, "right"])
@pytest.mark.parametrize("right_hot", [("a", 1), ("b", 2), (None, 1)])
def test_salted_join_matches_native_join(spark, tiny_tasks, how, right_id, right_hot):
    left_df = make_skewed_df(spark, "left", 200, ("a", 1), 1)
    right_df = make_skewed_df(spark, "right", 60, right_hot, 2)
    salted_df = salted_join(
        left_df, right_df, ["key", "day"], how, left_id="left", right_id=right_id
    )
    assert "_left_piece" in get_physical_plan(salted_df)
    assert_results_equal(salted_df, left_df.join(right_df, ["key", "day"], how))


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark):
    left_df = make_skewed_df(spark, "left", 5, ("a", 1), 1)
    right_df = make_skewed_df(spark, "right", 5, ("a", 1), 2)
    with pytest.raises(ValueError, match="'full'"):
        salted_join(left_df, right_df, ["key"], "full", left_id="left")
    with pytest.raises(TypeError, match="same types"):
        salted_join(
            left_df,
            right_df.withColumn("day", col("day").cast("long")),
            ["day"],
            left_id="left",
        )


@pytest.mark.parametrize("rows_per_task", ["1", "7", "1000000"])
def test_with_window_columns_matches_native_window_functions(spark, rows_per_task):
    rng = random.Random(3)
    timestamps = [
        None,
        *(
            datetime(2024, 1, 1) + timedelta(microseconds=offset)
            for offset in (0, 1, 2, 5000)
        ),
    ]
    rows = [
        (
            rng.choice("aaaabcdef"),
            rng.choice(timestamps),
            row_id,
            rng.choice([None, 1, 2]),
        )
        for row_id in range(300)
    ]
    df = create_literal_df(
        spark, rows, "key string, time timestamp_ntz, id int, value int"
    )
    value = col("value")
    window = Window.partitionBy("key").orderBy("time", "id")
    window_kwargs = {
        "previous": {"lag": value},
        "following": {"lead": value},
        "counted": {"ones": value == 1},
    }
    with settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
        result_df = with_window_columns(df, ["key"], ["time", "id"], **window_kwargs)
    native_exprs = {
        "lag": lag(value),
        "lead": lead(value),
        "ones": count_if(value == 1),
    }
    assert_results_equal(
        result_df,
        df.withColumns(
            {name: expr.over(window) for name, expr in native_exprs.items()}
        ),
    )


def test_hot_key_is_distributed_across_partitions(spark):
    def get_max_partition_fraction(df: DataFrame) -> float:
        return max(len(partition) for partition in df.rdd.glom().collect()) / num_rows

    num_rows = 30_000
    skewed_df = spark.range(num_rows).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(num_rows).select(
        col("id").alias("key"), col("id").cast("string").alias("name")
    )
    spark_conf = {
        ROWS_PER_TASK_SETTING: "200",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, spark_conf):
        assert get_max_partition_fraction(skewed_df.join(lookup_df, "key")) > 0.5
        assert (
            get_max_partition_fraction(
                salted_join(skewed_df, lookup_df, ["key"], left_id="id")
            )
            < 0.25
        )
        assert (
            get_max_partition_fraction(
                with_window_columns(
                    skewed_df, ["key"], ["id"], previous={"lag": col("id")}
                )
            )
            < 0.25
        )


@pytest.mark.parametrize("size", [500, 2000])
def test_unique_check_bounds_partition_size_as_table_grows(spark, size):
    ids = [*range(size), *range(size), *[0, None] * size, -1]
    with settings(spark, {ROWS_PER_TASK_SETTING: "200"}):
        duplicates_df = unique("id").failures(
            create_literal_df(spark, zip(ids), "id int")
        )
        duplicates_with_partition_id = duplicates_df.withColumn(
            "task", spark_partition_id()
        ).toArrow()
    assert collect_sorted_rows(duplicates_with_partition_id, "id", "n_records") == [
        (0, size + 2),
        *[(value, 2) for value in range(1, size)],
    ]
    assert duplicates_with_partition_id.to_pandas().task.value_counts().max() <= 200

"""Running positions and sums per key agree with a plain window, whatever the partitioning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedloom.operators.numbering import global_row_number, keyed_running


@pytest.fixture(scope="module")
def skewed(spark):
    # One hot key with most rows, a few small keys, NULL values and repeated order values.
    rows = [("hot", i // 3, i, None if i % 7 == 0 else i % 5) for i in range(400)]
    rows += [(f"k{j}", j, j, j) for j in range(10)]
    rows += [("nulls", 1, 1, None), ("nulls", 2, 2, None)]
    return spark.createDataFrame(rows, "key string, t int, id int, v int")


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_matches_window(spark, skewed, partitions):
    got = keyed_running(skewed, ["key"], ["t", "id"], {"run": F.col("v")}, "pos", partitions)
    w = Window.partitionBy("key").orderBy("t", "id")
    want = skewed.select(
        "key", "t", "id", "v",
        F.row_number().over(w).cast("bigint").alias("pos"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
    )
    cols = ["key", "t", "id", "v", "pos", "run"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_global_row_number_is_a_permutation(spark, skewed):
    got = global_row_number(skewed, ["t", "id"], "rn", 5)
    ranks = sorted(r.rn for r in got.collect())
    assert ranks == list(range(1, skewed.count() + 1))
    ordered = [(r.t, r.id) for r in got.orderBy("rn").collect()]
    assert ordered == sorted(ordered)


def test_consistent_when_range_bounds_are_sampled(spark):
    # Large enough that range partitioning samples the rows; one key holds a third of them.
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("key"),
        F.col("id").alias("t"),
        (F.col("id") % 5).alias("v"),
    )
    got = keyed_running(df.select("key", F.col("t"), F.col("v")), ["key"], ["t"], {"run": F.col("v")}, "pos", 16)
    w = Window.partitionBy("key").orderBy("t")
    want = df.select(
        "key", "t", F.row_number().over(w).cast("bigint").alias("pos"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
    )
    diff = got.select("key", "t", "pos", "run").exceptAll(want)
    assert diff.count() == 0

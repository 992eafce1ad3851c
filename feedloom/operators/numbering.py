"""Row numbers and running sums over large groups without gathering a group into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import checkpoint_root


def _partitions(df: DataFrame, partitions: int | None) -> int:
    spark = df.sparkSession
    if partitions:
        return partitions
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def keyed_running(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column] | None = None,
    position: str | None = "pos",
    partitions: int | None = None,
    peaks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Position, inclusive running sums of ``values`` and running maxima of ``peaks`` per ``key`` in ``order``.

    A window partitioned by ``key`` alone puts each key in one task, so a
    key holding a third of the table would be sorted by one core. Here the
    rows are range-partitioned on (key, order): a hot key spans many
    partitions. Each partition computes its local running values, the
    per-partition totals (one row per partition and key) give each
    partition's offsets, and the two are added. ``order`` must make the
    order total, or ties are broken arbitrarily.
    """
    key, order = list(key), list(order)
    peaks = dict(peaks or {})
    values = dict(values or {}) | peaks
    total = {name: F.max if name in peaks else F.sum for name in values}
    n = _partitions(df, partitions)
    tagged = df
    for name, expr in values.items():
        tagged = tagged.withColumn(f"_v_{name}", expr)
    # The partition of a row comes from sampled range bounds, which a second
    # evaluation could draw differently; the rows are checkpointed (written
    # to the checkpoint folder) once, so both branches below see the same
    # partition of every row.
    checkpoint_root(df.sparkSession)
    ranged = tagged.repartitionByRange(n, *key, *order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    local_w = Window.partitionBy("_pid", *key).orderBy(*order)
    local_run = local_w.rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_lrn", F.row_number().over(local_w))
    for name in values:
        local = local.withColumn(f"_l_{name}", total[name](f"_v_{name}").over(local_run))
    totals = ranged.groupBy("_pid", *key).agg(
        F.count("*").alias("_t_n"), *[total[name](f"_v_{name}").alias(f"_t_{name}") for name in values]
    )
    before = Window.partitionBy(*key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        *key,
        F.coalesce(F.sum("_t_n").over(before), F.lit(0)).alias("_o_n"),
        *[total[name](f"_t_{name}").over(before).alias(f"_o_{name}") for name in values],
    )
    out = local.join(offsets, ["_pid", *key])
    if position:
        out = out.withColumn(position, (F.col("_o_n") + F.col("_lrn")).cast("bigint"))
    for name in values:
        # Sums skip NULLs like a window sum: NULL until a non-NULL value is seen.
        lo, lr = F.col(f"_o_{name}"), F.col(f"_l_{name}")
        both = F.greatest(lo, lr) if name in peaks else lo + lr
        out = out.withColumn(name, F.when(lo.isNull(), lr).when(lr.isNull(), lo).otherwise(both))
    helper = ["_pid", "_lrn", "_o_n"] + [f"_{p}_{name}" for name in values for p in ("v", "l", "o")]
    return out.drop(*helper)


def global_row_number(df: DataFrame, order_cols, out: str = "rn", partitions: int | None = None) -> DataFrame:
    """1-based position of each row in ``order_cols`` order over the whole table."""
    cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    return keyed_running(df.withColumn("_all", F.lit(0)), ["_all"], cols, None, out, partitions).drop("_all")

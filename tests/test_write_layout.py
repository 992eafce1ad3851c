"""How rows are dealt over the tasks that write them into folders."""

from pyspark.sql import functions as F

from feedloom.plans._io import layout_for_write


def test_small_neighbouring_folders_are_dealt_over_the_tasks(spark):
    # Ten keys with many rows, then 400 of one row each that follow one another by name.
    big = spark.range(4_000).select(F.concat(F.lit("a"), F.col("id") % 10).alias("key"), "id")
    small = spark.range(400).select(F.concat(F.lit("venue "), F.col("id") + 1_000).alias("key"), "id")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        laid = layout_for_write(big.unionByName(small), ["key"], ["id"])
        folders = laid.groupBy(F.spark_partition_id().alias("task")).agg(F.countDistinct("key").alias("n")).collect()
    finally:
        spark.conf.set(setting, before)
    assert max(r.n for r in folders) < 200
    assert sum(r.n for r in folders) < 410 + len(folders)

"""Writing job outputs under the shared work folder and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import work_path


def layout_for_write(df: DataFrame, partition_by: Sequence[str], spread_by: Sequence[str] = ()) -> DataFrame:
    """Arrange rows so a partitioned write makes few files and no straggler task.

    Range partitioning on a hash of the partition columns, then ``spread_by``, puts
    each folder's rows in one task or a few neighbouring ones: a small key
    shares a task with its neighbours, and a hot key (a third of all rows)
    is cut into several tasks by the spreading column instead of landing
    in one. Without it every task writes a file into every folder it holds.

    Opening a folder costs more than writing a few rows. By their names, keys of
    one kind, such as thousands of small venues, would all be neighbours and
    their folders the work of one task; by their hashes they are dealt over all tasks.
    """
    keys = list(partition_by) + [c for c in spread_by if c not in partition_by]
    return df.repartitionByRange(F.xxhash64(*partition_by), *keys)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
    spread_by: Sequence[str] = (),
) -> None:
    if partition_by:
        df = layout_for_write(df, partition_by, spread_by)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def persist(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to a new folder for this run and return the table read back.

    Reading back cuts the lineage, so later steps and retries never recompute
    (or re-pay for) what was written. Folder names can't tell '' from NULL, so
    partitions are named by copies of their columns and the columns stay in the files.
    """
    path = work_path(spark, name)
    folders = {f"in_{c}": c for c in partition_by or ()}
    copied = df.withColumns({k: F.col(c) for k, c in folders.items()})
    write_parquet(copied, path, list(folders), spread_by=spread_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)

"""Stored tables that a run changes in part.

A run writes only the parts it changes, to new folders, and then publishes all of them at once: ``<path>/published``
is an append-only table of ``run, table, part, folder`` in which the latest run's folder of each part counts. A run
that fails before it publishes changes nothing. A store has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.plans._io import write_parquet

PUBLISHED = "run long, table string, part string, folder string"
Part = tuple[str, str, str | None]


def published(spark: SparkSession, path: str) -> DataFrame:
    """All published parts, old ones included; none for a store that doesn't exist yet."""
    try:
        return spark.read.schema(PUBLISHED).parquet(f"{path}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PUBLISHED)


def next_run(spark: SparkSession, path: str) -> int:
    return (published(spark, path).agg(F.max("run")).first()[0] or 0) + 1


def read_table(spark: SparkSession, path: str, table: str, schema: str, wanted: Callable[[str], bool] = lambda part: True) -> DataFrame:
    """The current rows of a table, with their ``part``; of the ``wanted`` parts only, no other is opened."""
    parts = published(spark, path).where(F.col("table") == table).groupBy("part").agg(F.max_by("folder", "run").alias("folder"))
    folders = [p.folder for p in parts.collect() if p.folder and wanted(p.part)]
    full = f"{schema}, part string"
    if not folders:
        return spark.createDataFrame([], full)
    # Files keep the part as a column, too: folders are read one by one, without their common root.
    return spark.read.schema(full).parquet(*folders)


def write_parts(rows: DataFrame, path: str, table: str, spread_by: str, changed: Iterable[str] = ()) -> list[Part]:
    """Write ``rows``, which hold a ``part``, and return the parts to publish.

    Parts named in ``changed`` that no row is left in are emptied.
    """
    folder = f"{path}/{table}/{uuid.uuid4().hex}"
    write_parquet(rows.withColumn("in_part", F.col("part")), folder, ["in_part"], spread_by=[spread_by])
    written = rows.sparkSession.read.schema("in_part string").parquet(folder).distinct()
    found = {r.in_part: f"{folder}/in_part={r.in_part}" for r in written.collect()}
    return [(table, part, found.get(part)) for part in {*found, *changed}]


def publish(spark: SparkSession, path: str, run: int, parts: list[Part]) -> None:
    """Make the parts current, all at the same moment: their names are one file."""
    rows = [(run, *part) for part in parts]
    spark.createDataFrame(rows, PUBLISHED).coalesce(1).write.mode("append").parquet(f"{path}/published")

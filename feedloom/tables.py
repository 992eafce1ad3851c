"""Reading the landed tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small fixed table built inside the JVM from literal rows.

    ``schema`` is a DDL string such as ``"name string, rank int"``. Unlike
    ``createDataFrame`` on Python objects, no Python worker is needed to
    read it, and the plan carries the rows as constants.
    """
    fields = T._parse_datatype_string(schema).fields
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)]) for row in rows
    ]
    if not structs:
        empty = F.array().cast(T.ArrayType(T.StructType(fields)))
        return spark.range(1).select(F.inline(empty))
    return spark.range(1).select(F.inline(F.array(*structs)))


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the join
    is left to the planner (a shuffle join, with adaptive skew handling).
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df

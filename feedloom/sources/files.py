"""Reading and writing the file layouts feedback arrives in: CSV lists, per-company CSVs and JSON.

Readers return plain DataFrames and never bring rows to the driver. Files
in different CSV header layouts are given as separate paths and unioned
by column name.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.operators.numbering import global_row_number

# CSV cells hold quotes doubled, newlines and padding spaces that must survive.
CSV_READ = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: Stands for a cell without text while a file is parsed, to tell it from a quoted empty text.
NO_CELL = "\u0001"

CELL = T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))


def read_seeds(spark: SparkSession, path: str, column: str) -> DataFrame:
    """One CSV column of site URLs, numbered from 1 in the order of the rows; a missing file is an error."""
    df = spark.read.options(**CSV_READ).csv(path)
    if column not in df.columns:
        raise ValueError(f"seed list {path!r} has no column {column!r}")
    return global_row_number(df.select(F.col(column).alias("url"), F.monotonically_increasing_id().alias("_at")), ["_at"], "seq").drop("_at")


def read_entity_csvs(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per-company CSV files, one layout per path, unioned by column name.

    Files read together are matched by position, so each header layout is
    read on its own and the layouts are unioned by name; columns a layout
    lacks are NULL. The company is the file name without its extension.
    """
    out = None
    for path in paths:
        df = spark.read.options(**CSV_READ).csv(path).withColumn(
            "company", F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(?:_clean|_train)?\.csv$", 1)
        )
        keep = [c for c in list(columns) + ["company"] if c in df.columns]
        df = df.select(*keep)
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        raise ValueError("no paths given")
    return out.select(*[F.col(c) if c in out.columns else F.lit(None).cast("string").alias(c) for c in list(columns) + ["company"]])


def csv_headers(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """The different headers of the CSV files at ``path``, each with its files.

    A header is a file's first line. As many rows come to the driver as there are files, which it lists anyway.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"))
    first = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    found = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()
    return [(next(csv.reader([row.header.removeprefix("\ufeff")])), row.files) for row in found]


def read_csv_layouts(spark: SparkSession, path: str, columns: Sequence[str], file: str = "entity") -> DataFrame:
    """CSV files with a header each, whatever its order: ``columns`` by name, as text, and the file's name as ``file``.

    ``columns`` that a file lacks are NULL. An empty cell is NULL and a quoted empty one is an empty text. Files with the
    same header are read together. Quoted texts may hold line breaks, so a file is read by one task.
    """
    options = CSV_READ | {"nullValue": NO_CELL, "emptyValue": ""}
    name = F.regexp_replace(F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))), r"\.csv$", "")
    tables = []
    for header, files in csv_headers(spark, path):
        places = {column: f"c{at}" for at, column in reversed(list(enumerate(header)))}
        schema = ", ".join(f"c{at} string" for at in range(len(header)))
        rows = spark.read.schema(schema).options(**options).csv(path).where(F.col("_metadata.file_path").isin(files))
        cells = [F.col(places[c]) if c in places else F.lit(None).cast("string") for c in columns]
        tables.append(rows.select(name.alias(file), *[cell.alias(c) for c, cell in zip(columns, cells)]))
    if not tables:
        raise ValueError(f"no CSV files at {path!r}")
    return reduce(DataFrame.unionAll, tables)


def read_api_responses(spark: SparkSession, path: str, element: T.StructType) -> DataFrame:
    """Landed responses, one JSON document a file, as one row per element of their ``data`` arrays, with its position."""
    return flatten_api_pages(spark.read.text(path, wholetext=True), "value", element)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Indented JSON arrays of records, with a declared schema."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def read_json_columns(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Column-major JSON files ``{column: {row: value}}`` as one row per (file, row).

    Each file is one document and is read whole (a column-major document
    cannot be split), so files are the unit of parallelism. Values are
    strings as written; ``columns`` fixes the output columns, else the
    pivot finds them in the data.
    """
    docs = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.from_json("value", CELL).alias("doc")
    )
    cells = (
        docs.select("file", F.explode("doc").alias("column", "rows"))
        .select("file", "column", F.explode("rows").alias("row", "value"))
    )
    grouped = cells.groupBy("file", "row")
    wide = grouped.pivot("column", list(columns) if columns is not None else None).agg(F.first("value"))
    return wide


def write_json_columns(df: DataFrame, path: str, row_key: str, group_by: str) -> None:
    """Write ``df`` as column-major JSON, one document per value of ``group_by``.

    Rows are keyed by ``row_key`` in each column's object; a document holds
    every row of its group, so groups must be of a size one task can hold.
    """
    cols = [c for c in df.columns if c not in (group_by,)]
    per = df.groupBy(group_by).agg(
        *[F.map_from_entries(F.collect_list(F.struct(F.col(row_key).cast("string"), F.col(c).cast("string")))).alias(c) for c in cols]
    )
    doc = F.to_json(F.create_map(*[x for c in cols for x in (F.lit(c), F.col(c))]))
    per.select(group_by, doc.alias("value")).write.mode("overwrite").partitionBy(group_by).text(path)


def write_json(df: DataFrame, path: str) -> None:
    """JSON Lines records, nested columns kept, NULL fields written as null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def flatten_api_pages(responses: DataFrame, body: str, element: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of each landed response's ``data`` array, with its position.

    ``responses`` holds one fetched response per row (its JSON text in
    ``body``) plus columns to keep, such as the search term it was fetched
    for. Elements are parsed with the declared ``element`` schema.
    """
    schema = T.StructType([T.StructField("data", T.ArrayType(element))])
    parsed = responses.select(*keep, F.from_json(body, schema).alias("_r"))
    return parsed.select(*keep, F.posexplode("_r.data").alias("position", "_e")).select(*keep, "position", "_e.*")

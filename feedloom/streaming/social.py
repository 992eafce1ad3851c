"""Continuous collection of social posts and comments from a landing folder.

Landed files are read as a stream. Each micro-batch is reduced to its
latest row per (company, item_id) and written to its own folder under the
stored table, named by the micro-batch id. The stored history is the
latest row per key over all those folders, resolved on read, so:

- a micro-batch that is replayed after a failure overwrites its own folder
  and is never applied twice;
- no watermark is used, so an item created long before others still
  enters or updates the table;
- the result is the same however batches are grouped into runs.

``compact`` rewrites the folders into one snapshot when they grow many.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.operators.social import HISTORY_COLUMNS, accepted, latest_social, rejected_social

RAW_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("upvote_ratio", T.DoubleType()),
        T.StructField("num_comments", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("permalink", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Raw columns the merge keeps: what the history needs and the merge order.
MERGE_COLUMNS = [
    "company", "item_id", "kind", "search_term", "created_utc", "subreddit", "author",
    "title", "body", "score", "batch_id", "fetched_at",
]


def _latest_raw(df: DataFrame) -> DataFrame:
    """Latest raw row per (company, item_id), still in the raw layout."""
    order = ["batch_id", "fetched_at", "search_term", "score"]
    rest = ["kind", "created_utc", "subreddit", "author", "title", "body"]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("w")
    return df.groupBy("company", "item_id").agg(best).select("company", "item_id", *[F.col(f"w.{c}").alias(c) for c in order + rest])


def merge_micro_batch(target: str):
    """The ``foreachBatch`` function: write this batch's winners and rejects under ``target``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rejected_social(batch).write.mode("overwrite").parquet(os.path.join(target, "rejected", f"epoch={batch_id}"))
            winners = _latest_raw(batch.where(accepted(batch)).select(*MERGE_COLUMNS))
            winners.write.mode("overwrite").parquet(os.path.join(target, "deltas", f"epoch={batch_id}"))
        finally:
            batch.unpersist()

    return apply


def start_collect(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the stream from ``landing`` into the stored history at ``target``.

    With ``available_now`` the query processes what has landed and stops;
    started again with the same ``checkpoint`` it resumes after the last
    committed micro-batch.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing)
    writer = stream.writeStream.foreachBatch(merge_micro_batch(target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_history(spark: SparkSession, target: str) -> DataFrame:
    """The stored history: latest row per (company, item_id) over all written deltas."""
    deltas = spark.read.schema(T.StructType([f for f in RAW_SCHEMA.fields if f.name in MERGE_COLUMNS])).parquet(
        os.path.join(target, "deltas")
    )
    return latest_social(deltas.select(*MERGE_COLUMNS)).select(*HISTORY_COLUMNS)


def compact(spark: SparkSession, target: str, snapshot: str) -> DataFrame:
    """Write the resolved history once to ``snapshot`` and return it read back."""
    stored_history(spark, target).write.mode("overwrite").partitionBy("company").parquet(snapshot)
    return spark.read.parquet(snapshot).select(*HISTORY_COLUMNS)

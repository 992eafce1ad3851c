"""Bounded samples of labelled documents for fitting models on the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.plans._io import persist
from feedloom.tables import broadcast_if_small

#: Of longer texts an excerpt from anywhere in them is fitted on, so that a sample's size in bytes is bounded, too.
MOST_CHARS = 30_000


def fold(folds: int) -> Column:
    """The fold of a document by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> pd.DataFrame:
    """At most ``per_label`` different texts (``text, label``) of each label, in pseudorandom order.

    ``labels(doc_id, label)`` is first cut to twice that many ids per label, ranked by a hash; ids with
    two labels, null labels and empty texts are left out.
    """
    one = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("other")
    )
    turn = F.xxhash64("doc_id")
    ranked = one.where("label = other").select("doc_id", "label", turn.alias("turn"), F.shiftright(turn, 52).alias("part"))
    # Counts of the 4,096 parts of the hash range tell which of them the first ranks lie in, so that
    # a label with most of the rows is not ranked as a whole by one task.
    before = F.sum("count").over(Window.partitionBy("label").orderBy("part")) - F.col("count")
    parts = ranked.groupBy("label", "part").count().withColumn("before", before).where(F.col("before") < 2 * per_label)
    first = F.row_number().over(Window.partitionBy("label").orderBy("turn"))
    near = ranked.join(parts.select("label", "part"), ["label", "part"], "left_semi").drop("part")
    chosen = near.withColumn("rank", first).where(F.col("rank") <= 2 * per_label).drop("rank")
    # Written first, the few ids are known to be few and are broadcast; the texts stay where they are.
    chosen = broadcast_if_small(persist(docs.sparkSession, chosen, "label_sample"))
    start = F.pmod("turn", F.greatest(F.length("text") - MOST_CHARS, F.lit(0)) + 1) + 1
    excerpt = F.substring(F.col("text"), start.cast("int"), F.lit(MOST_CHARS)).alias("text")
    texts = docs.select("doc_id", "text").where("text <> ''")
    found = texts.join(chosen, "doc_id").select(excerpt, "label", "turn").toPandas()
    return found.sort_values(["turn", "text"]).drop_duplicates("text").groupby("label").head(per_label)[["text", "label"]]

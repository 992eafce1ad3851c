"""A durable log of model calls, so a rerun never pays twice for the same prompt.

Each prompt is keyed by a hash of the model's name and the prompt text.
Identical prompts are sent once; prompts with a successful answer in the
log are not sent again; new answers are appended to the log, which lives
under the shared checkpoint folder and outlasts the run.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.inference import ModelFn, call_model
from feedloom.session import checkpoint_root

#: Prompts that a task holds and passes to the model at a time. A prompt may be as long as a model's input limit, so
#: with Spark's usual 10,000 rows a batch they would fill the memory of the Python workers.
CALL_ROWS = 100
ANSWER = ["output", "status", "prompt_tokens", "completion_tokens"]


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """While it is open, Spark passes at most ``rows`` rows at a time to functions on Arrow batches."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


class CallLog:
    """Answers prompts through ``model``, reusing successful answers kept at ``path``.

    Use one log per stage of a plan. A plan that reads a log folder and then
    appends to it again may be served the earlier read by Spark's exchange
    reuse, which would miss the new answers.
    """

    def __init__(self, spark: SparkSession, model: ModelFn, stage: str, path: str | None = None):
        self.spark = spark
        self.model = model
        self.name = getattr(model, "name", type(model).__name__)
        self.path = path or os.path.join(checkpoint_root(spark), "feedloom", "call_log", stage)

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def __call__(self, df: DataFrame, prompt_col: str) -> DataFrame:
        key = F.sha2(F.concat_ws("\u001f", F.lit(self.name), F.col(prompt_col)), 256)
        keyed = df.withColumn("_call_key", key)
        prompts = keyed.select("_call_key", F.col(prompt_col).alias("_prompt")).dropDuplicates(["_call_key"])
        log = self._log()
        if log is not None:
            prompts = prompts.join(log.where(F.col("status") == "ok").select("_call_key"), "_call_key", "left_anti")
        fresh = call_model(prompts, "_prompt", self.model).select("_call_key", *ANSWER)
        with rows_per_batch(self.spark, CALL_ROWS):
            fresh.write.mode("append").parquet(self.path)
        # Per prompt, a successful answer wins over a failed one; among equals the greatest.
        best = self.spark.read.parquet(self.path).groupBy("_call_key").agg(
            F.max_by(F.struct(*ANSWER), F.struct((F.col("status") == "ok").alias("ok"), *ANSWER)).alias("_a")
        )
        return keyed.join(best, "_call_key", "left").select(*df.columns, *[F.col(f"_a.{c}").alias(c) for c in ANSWER])

"""Per-minute model usage maintained continuously over the call log.

The call log is read as a stream. Calls are counted per model and clock
minute under a 10-minute watermark and each minute is emitted once, in
append mode, when the watermark has passed its end; the file sink and the
checkpoint make each emission exactly-once across restarts.

At the end of the input the watermark stops short of the newest minutes.
``flush_open_minutes`` counts exactly those minutes from the input, so a
finished log gives the same rows as the batch ``usage_per_minute``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.operators.budget import flag_minutes, minute_usage

LATENESS = "10 minutes"
CALL_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("company", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("est_tokens", T.IntegerType()),
        T.StructField("prompt_tokens", T.IntegerType()),
        T.StructField("completion_tokens", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("output", T.StringType()),
    ]
)


def start_usage_stream(
    spark: SparkSession,
    landing: str,
    models: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    lateness: str = LATENESS,
):
    """Start counting calls landing in ``landing``; final minutes go to ``sink``.

    ``models`` is the fixed model table (a handful of rows), joined to the
    emitted minutes to flag them against the minute limits.
    """
    calls = spark.readStream.schema(CALL_SCHEMA).parquet(landing).withWatermark("created_at", lateness)
    flagged = flag_minutes(minute_usage(calls), models)
    writer = (
        flagged.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def flush_open_minutes(calls: DataFrame, models: DataFrame, emitted: DataFrame) -> DataFrame:
    """Minutes the stream still holds open at the end of its input, counted from the input.

    The stream emits every minute that ends at or before its watermark, and
    a minute is emitted only when final. Minutes not yet emitted all end
    after the last emitted minute's end, so only calls from one minute
    before that point can fall in them; those minutes are counted from the
    input and the emitted ones are left out. The cut-off is a scalar
    subquery, so nothing is brought to the driver.
    """
    last_end = emitted.agg(F.max("minute") + F.expr("INTERVAL 1 MINUTE")).scalar()
    since = F.coalesce(last_end - F.expr("INTERVAL 1 MINUTE"), F.lit("0001-01-01T00:00:00Z").cast("timestamp"))
    recent = minute_usage(calls.where(F.col("created_at") >= since))
    open_minutes = recent.join(emitted.select("model", "minute"), ["model", "minute"], "left_anti")
    return flag_minutes(open_minutes, models)


def emitted_minutes(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(
        "model string, minute timestamp, requests bigint, tokens bigint, over_requests boolean, over_tokens boolean"
    ).parquet(sink)

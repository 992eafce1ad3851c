"""The social stream on made-up landed files: rejects kept apart, late rows applied, restarts resume."""

import datetime as dt
import math

from feedloom.streaming import social as stream

COLUMNS = [f.name for f in stream.RAW_SCHEMA.fields]


def landed(spark, rows):
    """Made-up landed rows: (item_id, kind, company, term, created_utc, body, score, batch_id, fetched hour)."""
    full = []
    for item, kind, company, term, created, body, score, batch, hour in rows:
        full.append(
            (item, kind, company, term, created, "sub", "someone", None, body, score, None, None, None,
             f"/r/{item}", None, batch, dt.datetime(2024, 1, 1, hour))
        )
    return spark.createDataFrame(full, stream.RAW_SCHEMA)


def test_stream_merges_across_restarts(spark, tmp_path):
    landing, target, ckpt = (str(tmp_path / n) for n in ("landing", "stored", "checkpoint"))
    first = landed(spark, [
        ("a1", "submission", "co", "co", 1_700_000_000.5, "first", 3, 1, 1),
        ("a2", "comment", "co", "co", 1_700_000_100.0, "hello", 1, 1, 1),
        ("bad", "video", "co", "co", 1_700_000_200.0, "not a post", 0, 1, 1),
        ("nan", "comment", "co", "co", math.nan, "no time", 0, 1, 1),
    ])
    first.coalesce(1).write.parquet(f"{landing}/b1")
    stream.start_collect(spark, f"{landing}/*", target, ckpt).awaitTermination()

    second = landed(spark, [
        # a newer landing of a1 under another term, and an item created long before the others
        ("a1", "submission", "co", "Co", 1_700_000_000.5, "edited", 9, 2, 5),
        ("old", "comment", "co", "co", 1_500_000_000.0, "late", 2, 2, 5),
    ])
    second.coalesce(1).write.parquet(f"{landing}/b2")
    # the first file landing again under a new name changes nothing
    first.coalesce(1).write.parquet(f"{landing}/b3")
    stream.start_collect(spark, f"{landing}/*", target, ckpt).awaitTermination()

    history = {r.item_id: (r.search_term, r.body, r.score, r.batch_id) for r in stream.stored_history(spark, target).collect()}
    assert history == {
        "a1": ("Co", "edited", 9, 2),
        "a2": ("co", "hello", 1, 1),
        "old": ("co", "late", 2, 2),
    }
    rejected = {r.item_id: r.reason for r in spark.read.parquet(f"{target}/rejected").collect()}
    assert rejected == {"bad": "unknown kind", "nan": "creation time not finite"}
    again = stream.start_collect(spark, f"{landing}/*", target, ckpt)
    again.awaitTermination()
    assert stream.stored_history(spark, target).count() == 3


def test_usage_stream_restart_without_new_files(spark, tmp_path):
    from decimal import Decimal

    from feedloom.operators.budget import usage_per_minute
    from feedloom.streaming import usage

    models = spark.createDataFrame(
        [("m", 100, 10, 50, 2, Decimal("0.01"), Decimal("0.02"))],
        "model string, max_tokens int, max_output int, tokens_per_minute int, requests_per_minute int, "
        "input_cost decimal(18,8), output_cost decimal(18,8)",
    )
    t0 = dt.datetime(2024, 3, 1, 12, 0, 5)
    # made-up calls over half an hour, in arrival order
    calls = [
        (i, "co", "summary", None, "m", t0 + dt.timedelta(minutes=i, seconds=7 * (i % 3)), 10, 6, 4, "ok", "x")
        for i in range(30)
    ]
    df = spark.createDataFrame(calls, usage.CALL_SCHEMA)
    landing, sink, ckpt = (str(tmp_path / n) for n in ("landing", "sink", "checkpoint"))
    df.coalesce(1).write.parquet(f"{landing}/a")
    usage.start_usage_stream(spark, f"{landing}/*", models, sink, ckpt).awaitTermination()
    usage.start_usage_stream(spark, f"{landing}/*", models, sink, ckpt).awaitTermination()
    emitted = usage.emitted_minutes(spark, sink)
    got = emitted.unionByName(usage.flush_open_minutes(df, models, emitted))
    want = usage_per_minute(df, models)
    assert sorted(got.collect()) == sorted(want.collect())
    assert emitted.count() < want.count()  # the newest minutes were still open when the input ended


def test_usage_stream_ignores_calls_later_than_the_bound(spark, tmp_path):
    from decimal import Decimal

    from feedloom.operators.budget import usage_per_minute
    from feedloom.streaming import usage

    models = spark.createDataFrame(
        [("m", 100, 10, 50, 2, Decimal("0.01"), Decimal("0.02"))],
        "model string, max_tokens int, max_output int, tokens_per_minute int, requests_per_minute int, "
        "input_cost decimal(18,8), output_cost decimal(18,8)",
    )
    t0 = dt.datetime(2024, 3, 1, 12, 0, 5)
    on_time = spark.createDataFrame(
        [(i, "co", "summary", None, "m", t0 + dt.timedelta(minutes=i), 10, 6, 4, "ok", "x") for i in range(30)],
        usage.CALL_SCHEMA,
    )
    # made-up call that lands after the others but was created 20 minutes before the newest
    late = spark.createDataFrame([(99, "co", "summary", None, "m", t0 + dt.timedelta(minutes=9), 10, 6, 4, "ok", "x")], usage.CALL_SCHEMA)
    landing, sink, ckpt = (str(tmp_path / n) for n in ("landing", "sink", "checkpoint"))
    on_time.coalesce(1).write.parquet(f"{landing}/a")
    usage.start_usage_stream(spark, f"{landing}/*", models, sink, ckpt).awaitTermination()
    late.coalesce(1).write.parquet(f"{landing}/b")
    usage.start_usage_stream(spark, f"{landing}/*", models, sink, ckpt).awaitTermination()
    emitted = usage.emitted_minutes(spark, sink)
    got = emitted.unionByName(usage.flush_open_minutes(on_time.unionByName(late), models, emitted))
    assert sorted(got.collect()) == sorted(usage_per_minute(on_time, models).collect())

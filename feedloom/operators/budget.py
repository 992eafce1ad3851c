"""Token budgets, batch packing and model usage accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from feedloom.functions import text as T
from feedloom.operators.numbering import keyed_running
from feedloom.tables import broadcast_if_small

COST = Ty.DecimalType(18, 8)


def with_token_counts(df: DataFrame, column: str, out: str = "tokens") -> DataFrame:
    return df.withColumn(out, T.token_count(column))


def model_spec(models: DataFrame, model: str) -> dict:
    """Limits and prices of one model, read from the (small, fixed) model table."""
    rows = models.where(F.col("model") == model).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"model {model!r} is not in the model table exactly once")
    r = rows[0].asDict()
    r["max_input"] = r["max_tokens"] - r["max_output"]
    r["limit"] = min(r["tokens_per_minute"], r["max_input"])
    return r


def token_counts(app_reviews: DataFrame, social_raw: DataFrame) -> DataFrame:
    """Declared token estimate of every distinct feedback text."""
    app = app_reviews.select(F.lit("app").alias("source"), F.col("review_id").alias("id"), F.col("content").alias("text"))
    soc = social_raw.select(F.lit("social").alias("source"), F.col("item_id").alias("id"), F.col("body").alias("text"))
    return app.unionByName(soc).where(F.col("text").isNotNull()).distinct().withColumn("tokens", T.token_count("text"))


def message_token_counts(messages: DataFrame, overhead: int = 6) -> DataFrame:
    """Tokens of a chat message: its fields, one for a name, plus fixed overhead.

    ``messages`` has string columns role, content and name (nullable).
    """
    return messages.withColumn(
        "tokens",
        (
            F.lit(overhead)
            + T.token_count("role")
            + T.token_count("content")
            + T.token_count("name")
            + F.when(F.col("name").isNotNull(), 1).otherwise(0)
        ).cast("int"),
    )


def truncate_to_budget(app_reviews: DataFrame, used: int, limit: int) -> DataFrame:
    k = max(0, int(limit) - int(used))
    return (
        app_reviews.select("content").where(F.col("content").isNotNull()).distinct()
        .withColumn("truncated", T.truncate_tokens("content", k))
    )


def rows_over_budget(app_reviews: DataFrame, models: DataFrame, model: str, prompt_tokens: int) -> DataFrame:
    """Every row whose prompt plus text exceeds min(minute limit, max input)."""
    lim = model_spec(models, model)["limit"]
    rows = app_reviews.select("review_id", "content").distinct().select(
        "review_id", (F.lit(prompt_tokens) + T.token_count("content")).cast("int").alias("total")
    )
    return rows.where(F.col("total") > lim).withColumn("limit", F.lit(lim).cast("int"))


def distinct_reviews(app_reviews: DataFrame) -> DataFrame:
    """One row per (company, review_id): the earliest version of a review."""
    best = F.min(F.struct("at", "content")).alias("w")
    return app_reviews.groupBy("company", "review_id").agg(best).select(
        "company", "review_id", F.col("w.at").alias("at"), F.col("w.content").alias("content")
    )


def batches_over_budget(app_reviews: DataFrame, models: DataFrame, model: str, prompt_tokens: int, batch_size: int) -> DataFrame:
    lim = model_spec(models, model)["limit"]
    rows = keyed_running(distinct_reviews(app_reviews), ["company"], ["at", "review_id"]).withColumn(
        "batch", ((F.col("pos") - 1) / F.lit(batch_size)).cast("int")
    )
    per = rows.groupBy("company", "batch").agg(
        F.count("*").cast("int").alias("n_rows"),
        F.sum(F.lit(prompt_tokens) + T.token_count("content")).cast("bigint").alias("total"),
    )
    return per.where(F.col("total") > lim).withColumn("limit", F.lit(lim).cast("int"))


def companies_over_budget(app_reviews: DataFrame, models: DataFrame, model: str, prompt_tokens: int, overhead: int = 7) -> DataFrame:
    lim = model_spec(models, model)["max_input"]
    per = distinct_reviews(app_reviews).groupBy("company").agg(
        (F.lit(prompt_tokens + overhead) + F.sum(T.token_count("content"))).cast("bigint").alias("total")
    )
    return per.where(F.col("total") > lim).withColumn("max_input", F.lit(lim).cast("int"))


def greedy_batches(tokens, budget: int, overhead: int):
    """Batch number of each text in order; -1 for a text that can never fit.

    A text joins the current batch while overhead + batch total + its tokens
    stays below the budget, else it opens the next batch.
    """
    out = []
    total, batch = 0, 0
    for t in tokens:
        t = int(t)
        if overhead + t >= budget:
            out.append(-1)
        elif overhead + total + t < budget:
            total += t
            out.append(batch)
        else:
            batch += 1
            total = t
            out.append(batch)
    return out


def assign_batches(
    df: DataFrame,
    key: list[str],
    order: list[str],
    budget: int,
    overhead: int = 7,
    max_rounds: int = 100,
) -> DataFrame:
    """Greedy in-order batch of every row per key, from its ``tokens`` column.

    Adds ``pos`` (1-based position in ``order``) and ``raw_batch``: the batch
    number, -1 for a text that can never fit, ``max_rounds`` for a text past
    the cap. Positions and running sums are computed without putting a key in
    one task. The greedy fold itself is sequential per key, so its input is
    bounded by the parameters instead of the data:

    - every batch holds fewer than ``budget`` tokens, so a text whose
      preceding fitting tokens reach ``max_rounds * budget`` is past the cap
      for certain and is not folded;
    - a text with no tokens never changes the packing state, so it is not
      folded either: it joins the batch of the last text placed before it
      (batch 0 when there is none), found by counting batch starts.

    Only (key, pos, tokens) reach Python.
    """
    fits = F.when(F.col("tokens") + overhead < budget, F.col("tokens")).otherwise(0)
    rows = (
        keyed_running(df, key, order, {"_upto": fits})
        .withColumn("pos", F.col("pos").cast("int"))
        .withColumn("_before", F.col("_upto") - fits)
    )
    empty = (F.col("tokens") == 0) & F.lit(overhead < budget)
    schema = ", ".join(f"{k} string" for k in key) + ", pos int, raw_batch int"

    def pack_group(pdf):
        pdf = pdf.sort_values("pos")
        pdf["raw_batch"] = greedy_batches(pdf["tokens"].to_numpy(), budget, overhead)
        return pdf[[*key, "pos", "raw_batch"]]

    packed = (
        rows.where(~empty & (F.col("_before") < F.lit(max_rounds * budget)))
        .select(*key, "pos", "tokens")
        .groupBy(*key)
        .applyInPandas(pack_group, schema)
    )
    starts = (
        packed.where(F.col("raw_batch") >= 0)
        .groupBy(*key, "raw_batch")
        .agg(F.min("pos").alias("pos"))
        .select(*key, "pos", F.lit(1).alias("_start"))
    )
    out = rows.join(packed, [*key, "pos"], "left").join(starts, [*key, "pos"], "left")
    past_cap = ~empty & F.col("raw_batch").isNull() & (F.col("tokens") + overhead < budget)
    out = keyed_running(
        out.withColumn("_start", F.coalesce("_start", F.lit(0))).withColumn("_past", past_cap.cast("int")),
        key,
        ["pos"],
        {"_starts": F.col("_start"), "_pasts": F.col("_past")},
        None,
    )
    of_empty = F.when(F.col("_pasts") > 0, F.lit(max_rounds)).otherwise(F.greatest(F.col("_starts") - 1, F.lit(0)))
    never = F.when(F.col("tokens") + overhead >= budget, F.lit(-1)).otherwise(F.lit(max_rounds))
    return out.withColumn(
        "raw_batch", F.when(empty, of_empty).otherwise(F.coalesce("raw_batch", never)).cast("int")
    ).drop("_upto", "_before", "_start", "_past", "_starts", "_pasts")


def pack_by_budget(
    app_reviews: DataFrame,
    models: DataFrame,
    model: str,
    overhead: int = 7,
    max_rounds: int = 100,
) -> DataFrame:
    """Greedy batches per company staying strictly under ``max_tokens - max_output``.

    An oversize text gets status 'oversize', texts past ``max_rounds``
    batches 'beyond_cap'.
    """
    budget = model_spec(models, model)["max_input"]
    texts = distinct_reviews(app_reviews).select("company", "review_id", "at", T.token_count("content").alias("tokens"))
    out = assign_batches(texts, ["company"], ["at", "review_id"], budget, overhead, max_rounds)
    status = (
        F.when(F.col("raw_batch") < 0, F.lit("oversize"))
        .when(F.col("raw_batch") >= max_rounds, F.lit("beyond_cap"))
        .otherwise(F.lit("ok"))
    )
    return out.select(
        "company",
        "review_id",
        "tokens",
        F.when(status == "ok", F.col("raw_batch")).cast("int").alias("batch"),
        status.alias("status"),
    )


def with_cost(calls: DataFrame, models: DataFrame) -> DataFrame:
    """Dollar cost per call: tokens times the model's prices per 1,000 (exact decimals).

    A rejected call costs its estimated input; an error call, or a model
    without prices, costs NULL. The price table has a row per model, so it
    is broadcast after a check of its size.
    """
    prices = models.select("model", "input_cost", "output_cost")
    j = calls.join(broadcast_if_small(prices), "model", "left")
    per_k = F.lit(1000).cast(Ty.DecimalType(4, 0))
    pt = F.col("prompt_tokens").cast(Ty.DecimalType(12, 0))
    ct = F.col("completion_tokens").cast(Ty.DecimalType(12, 0))
    et = F.col("est_tokens").cast(Ty.DecimalType(12, 0))
    ok = pt * F.col("input_cost") / per_k + ct * F.col("output_cost") / per_k
    rej = et * F.col("input_cost") / per_k
    cost = F.when(F.col("status") == "ok", ok).when(F.col("status") == "rejected", rej)
    return j.withColumn("cost", cost.cast(COST))


def call_costs(calls: DataFrame, models: DataFrame) -> DataFrame:
    return with_cost(calls, models).select("call_id", "model", "cost")


def used_tokens() -> F.Column:
    return F.when(F.col("status") == "ok", F.col("prompt_tokens") + F.col("completion_tokens"))


def usage_rollup(calls: DataFrame, models: DataFrame) -> DataFrame:
    c = with_cost(calls, models)
    return c.groupBy("company", "stage").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.sum("est_tokens").cast("bigint").alias("est_tokens"),
        F.coalesce(F.sum(used_tokens()), F.lit(0)).cast("bigint").alias("actual_tokens"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast(COST).alias("cost"),
    )


def usage_running_totals(calls: DataFrame, models: DataFrame) -> DataFrame:
    c = with_cost(calls, models)
    narrow = c.select("call_id", "model", "created_at", used_tokens().alias("t"), "cost")
    run = keyed_running(narrow, ["model"], ["created_at", "call_id"], {"tok": F.col("t"), "usd": F.col("cost")}, "run_requests")
    return run.select(
        "call_id",
        "model",
        "run_requests",
        F.coalesce("tok", F.lit(0)).cast("bigint").alias("run_tokens"),
        F.coalesce("usd", F.lit(0)).cast(COST).alias("run_cost"),
    )


def minute_usage(calls: DataFrame) -> DataFrame:
    """Requests and tokens per model and clock minute."""
    tokens = F.when(F.col("status") == "ok", F.col("prompt_tokens") + F.col("completion_tokens")).otherwise(F.col("est_tokens"))
    return calls.groupBy("model", F.window("created_at", "1 minute").alias("w")).agg(
        F.count("*").alias("requests"), F.sum(tokens).cast("bigint").alias("tokens")
    ).select("model", F.col("w.start").alias("minute"), "requests", "tokens")


def flag_minutes(per_minute: DataFrame, models: DataFrame) -> DataFrame:
    lim = models.select("model", "requests_per_minute", "tokens_per_minute")
    return per_minute.join(broadcast_if_small(lim), "model", "left").select(
        "model",
        "minute",
        "requests",
        "tokens",
        (F.col("requests") > F.col("requests_per_minute")).alias("over_requests"),
        (F.col("tokens") > F.col("tokens_per_minute")).alias("over_tokens"),
    )


def usage_per_minute(calls: DataFrame, models: DataFrame) -> DataFrame:
    return flag_minutes(minute_usage(calls), models)

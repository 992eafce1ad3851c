"""Summaries of feedback that takes many prompts."""

import json

from pyspark.sql import functions as F

from feedloom.operators import inference

BUDGET = 200


class ShortSummaries:
    """Made up for the test: answers any prompt with three words and one aspect, and refuses prompts over the budget."""

    def __call__(self, prompts):
        sizes = [inference.python_token_count(p) for p in prompts]
        answer = json.dumps({"summary": "all in all", "positive_aspects": ["fast"]})
        return [(answer, "ok" if n < BUDGET else "too long", n, 3) for n in sizes]


def test_every_text_is_summarised_within_the_budget(spark):
    odd = ['say "hi"\n\n\n\t' * 40, "x" * 3_000, "one two  three " * 400, "a"]
    texts = [(f"c{k % 2}", f"i{k:04}", k // 3, odd[k % 4] if k % 50 < 4 else f"text {k}, quite short.") for k in range(3_000)]
    texts = spark.createDataFrame(texts, "company string, item_id string, created_at long, text string")
    packed = inference.pack_texts(texts, BUDGET).checkpoint()
    assert packed.agg(F.countDistinct("company", "batch")).first()[0] > 200
    rows = packed.groupBy("item_id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "text"))), lambda p: p.text), "").alias("whole"))
    assert rows.join(texts, "item_id").where("whole = text").count() == 3_000
    calls = inference.summarize_batches(packed, ShortSummaries()).checkpoint()
    assert calls.where("status <> 'ok'").isEmpty()
    found = inference.merge_batch_summaries(calls, ShortSummaries(), BUDGET).collect()
    assert {(r.company, r.summary, *r.positive_aspects, r.failed_calls) for r in found} == {
        ("c0", "all in all", "fast", 0), ("c1", "all in all", "fast", 0)
    }


def test_summaries_survive_merges_that_fail(spark):
    # Made-up answers to batches: 20 good ones of one company, long ones of another, none of a third.
    answer = lambda text: json.dumps({"summary": text})
    rows = [("a", k, answer(f"part{k:02}"), "ok") for k in range(20)] + [("b", k, answer(f"long{k} " * 90), "ok") for k in range(2)]
    columns = "company string, batch int, output string, status string, prompt_tokens int, completion_tokens int"
    calls = spark.createDataFrame([(*r, 5, 1) for r in [*rows, ("c", 0, None, "error")]], columns)
    refuse = lambda prompts: [(None, "error", 5, 0) for _ in prompts]
    found = {r.company: r for r in inference.merge_batch_summaries(calls, refuse, BUDGET).collect()}
    assert found["a"].summary.split("\n\n") == [f"part{k:02}" for k in range(20)] and found["a"].failed_calls > 0
    assert sorted(found["b"].summary.split()) == ["long0"] * 90 + ["long1"] * 90
    assert found["c"].summary is None and found["c"].failed_calls == 1


class CountingSummaries:
    """Made up for the test: carries the number of letters read so far, and refuses prompts over the budget."""

    def __call__(self, prompts):
        out = []
        for p in prompts:
            head, _, body = p.partition("\n\n")
            before = int(head.rsplit(" ", 1)[1] or 0)
            texts = json.loads(p[p.rindex("\n\n") + 2 :])
            n = inference.python_token_count(p)
            out.append((str(before + sum(map(len, texts))), "ok" if n < BUDGET else "too long", n, 1))
        return out


def test_rolling_summary_reads_every_text(spark):
    odd = ["x. " * 2_000, 'say "hi"\n\n\n\t' * 40, "é😀" * 300, ""]
    texts = [("c", f"i{k:04}", k, odd[k] if k < 4 else f"text {k}, quite short.") for k in range(3_000)] + [("d", "i", 0, "one")]
    rows = spark.createDataFrame(texts, "company string, item_id string, created_at long, text string")
    found = {r.company: r for r in inference.rolling_summary(rows, CountingSummaries(), BUDGET, whole_prompt=True).collect()}
    assert found["c"].summary == str(sum(len(t[3]) for t in texts[:-1])) and found["c"].batches > 100
    assert (found["d"].summary, found["c"].failed_calls, found["d"].failed_calls) == ("3", 0, 0)

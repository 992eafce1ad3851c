"""Rules on small made-up rows: worked examples and edge cases the landed tables do not reach.

All names, texts and numbers below are invented for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from feedloom.operators import budget as B
from feedloom.operators import social as S
from feedloom.operators.inference import parse_label, parse_summary_output


def test_greedy_packing_example():
    # tokens 4,4,4,9,1 with budget 10 and no overhead
    assert B.greedy_batches([4, 4, 4, 9, 1], 10, 0) == [0, 0, 1, 2, 3]
    # an oversize text is flagged and leaves the current batch as it is
    assert B.greedy_batches([3, 12, 3, 5], 10, 0) == [0, -1, 0, 1]


def test_pack_by_budget_caps_and_flags(spark):
    models = spark.createDataFrame(
        [("tiny", 14, 4, 100, 10, Decimal("0.01"), Decimal("0.02"))],
        "model string, max_tokens int, max_output int, tokens_per_minute int, requests_per_minute int, "
        "input_cost decimal(18,8), output_cost decimal(18,8)",
    )
    t0 = dt.datetime(2024, 1, 1)
    texts = ["a b c d", "a b c d", "a b c d", "a b c d e f g h i", "a", "one two three four five six seven eight nine ten eleven"]
    reviews = spark.createDataFrame(
        [("co", f"r{i}", t0 + dt.timedelta(minutes=i), t) for i, t in enumerate(texts)],
        "company string, review_id string, at timestamp, content string",
    )
    got = {r.review_id: (r.batch, r.status) for r in B.pack_by_budget(reviews, models, "tiny", 0, 3).collect()}
    # budget 10: batches 0,0,1,2 then the cap of 3 rounds; the 11-token text never fits
    assert got == {
        "r0": (0, "ok"), "r1": (0, "ok"), "r2": (1, "ok"), "r3": (2, "ok"),
        "r4": (None, "beyond_cap"), "r5": (None, "oversize"),
    }


def test_call_cost_example(spark):
    models = spark.createDataFrame(
        [("big", 128000, 4096, 300000, 500, Decimal("0.01"), Decimal("0.03"))],
        "model string, max_tokens int, max_output int, tokens_per_minute int, requests_per_minute int, "
        "input_cost decimal(18,8), output_cost decimal(18,8)",
    )
    calls = spark.createDataFrame(
        [(1, "big", "ok", 628, 108, 700), (2, "big", "rejected", None, None, 1000), (3, "big", "error", None, None, 5),
         (4, "unknown", "ok", 10, 10, 10)],
        "call_id bigint, model string, status string, prompt_tokens int, completion_tokens int, est_tokens int",
    )
    got = {r.call_id: r.cost for r in B.call_costs(calls, models).collect()}
    assert got == {1: Decimal("0.00952000"), 2: Decimal("0.01000000"), 3: None, 4: None}


def test_label_answers(spark):
    rows = [("True", "ok", True), (" TRUE ", "ok", True), ("false", "ok", False), ("False.", "ok", None),
            ("Yes", "ok", None), ("", "ok", None), ("true", "rejected", None), (None, "error", None)]
    df = spark.createDataFrame(rows, "o string, s string, want boolean")
    assert all(r.got == r.want for r in df.select(parse_label(F.col("o"), F.col("s")).alias("got"), "want").collect())


def test_summary_answers(spark):
    rows = [
        ('```json\n{"summary": "ok", "positive_aspects": ["a", 1], "neutral_aspects": "x"}\n```', True, ["a"], []),
        ('{"summary": 5}', False, None, None),
        ('```json\n{"summary": "cut', False, None, None),
        ('["summary"]', False, None, None),
    ]
    df = spark.createDataFrame([(o,) for o, *_ in rows], "output string")
    got = parse_summary_output(df, "output").collect()
    assert [(r.parsed, r.positive, r.neutral) for r in got] == [(p, pos, neu) for _, p, pos, neu in rows]


class TenTokenModel:
    """A made-up model: answers with ten tokens, the last naming how many texts its batch held."""

    def __call__(self, prompts):
        import json

        out = []
        for p in prompts:
            texts = json.loads(p[p.rindex("\n\n") + 2:])
            answer = "x " * 9 + f"k{len(texts)}"
            out.append((answer, "ok", len(p.split()), 10))
        return out


def test_rolling_summary_room_shrinks_with_the_summary(spark):
    from feedloom.operators.inference import rolling_summary

    t0 = dt.datetime(2024, 1, 1)
    texts = spark.createDataFrame(
        [("co", f"i{i:02d}", t0 + dt.timedelta(minutes=i), "a b c") for i in range(12)],
        "company string, item_id string, created_at timestamp, text string",
    )
    r = rolling_summary(texts, TenTokenModel(), budget=20, overhead=0).first()
    # first batch: 6 texts of 3 tokens (18 < 20); then the 10-token summary leaves room for 3 per batch
    assert r.batches == 3
    assert r.summary.endswith("k3")


def test_empty_texts_join_the_batch_before_them(spark):
    models = spark.createDataFrame(
        [("tiny", 14, 4, 100, 10, Decimal("0.01"), Decimal("0.02"))],
        "model string, max_tokens int, max_output int, tokens_per_minute int, requests_per_minute int, "
        "input_cost decimal(18,8), output_cost decimal(18,8)",
    )
    # made-up reviews; '' and '  ' have no tokens
    texts = ["", "a b c d", "a b c d", "  ", "a b c d", "a b c d e f g h i", "", "a b c d e f g h i", ""]
    t0 = dt.datetime(2024, 1, 1)
    reviews = spark.createDataFrame(
        [("co", f"r{i}", t0 + dt.timedelta(minutes=i), t) for i, t in enumerate(texts)],
        "company string, review_id string, at timestamp, content string",
    )
    got = {r.review_id: (r.batch, r.status) for r in B.pack_by_budget(reviews, models, "tiny", 0, 3).collect()}
    raw = B.greedy_batches([len(t.split()) for t in texts], 10, 0)
    want = {f"r{i}": ((b, "ok") if 0 <= b < 3 else (None, "beyond_cap")) for i, b in enumerate(raw)}
    assert got == want
    assert got["r8"] == (None, "beyond_cap") and got["r0"] == (0, "ok")

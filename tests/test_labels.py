"""Two label passes over made-up posts and comments, with a model that counts what it is asked."""

import json
from decimal import Decimal

from feedloom.operators import inference
from feedloom.plans import summaries

LONG = "word " * 60
LOG = summaries.CallLog


class Labels:
    """Made up for the test: writes each prompt to a file, and answers True unless the text says no."""

    name = "labels"

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, prompts):
        with open(f"{self.folder}/asked", "a") as out:
            out.writelines(json.dumps(p) + "\n" for p in prompts)
        return [(" true " if "no" not in p.split() else "False", "error" if "broken" in p else "ok", 1, 1) for p in prompts]


def raw_items(spark):
    rows = [
        ("a", "p1", "submission", "fine", None), ("a", "c1", "comment", None, "quite good"), ("a", "c2", "comment", None, "no good"),
        ("a", "c3", "comment", None, LONG), ("a", "c4", "comment", None, "broken"), ("a", "c5", "comment", None, None),
        ("b", "c6", "comment", None, "good"),
    ]
    columns = "company string, item_id string, kind string, title string, body string"
    items = spark.createDataFrame(rows, columns).selectExpr(
        "*", "1D created_utc", "'t' search_term", "'s' subreddit", "'u' author", "1 score", "1L batch_id", "current_timestamp() fetched_at"
    )
    return items.union(items)


def test_budget_is_checked_before_calls_and_no_answered_call_repeats(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(summaries, "CallLog", lambda s, m, stage: LOG(s, m, stage, str(tmp_path / stage)))
    model, limit = Labels(tmp_path), 50

    def run():
        labelled = summaries.label_twice(spark, raw_items(spark), limit, model)
        found = inference.labelled_selection(labelled, Decimal("0.5"), Decimal("2")).collect()
        return {r.item_id: (r.relevant, r.helpful, r.selected, r.calls) for r in found}, found

    found, rows = run()
    assert found == {
        "p1": (True, True, True, 2), "c1": (True, True, True, 2), "c2": (False, False, False, 1), "c3": (None, False, False, 0),
        "c4": (None, False, False, 1), "c5": (True, False, False, 1), "c6": (True, True, False, 2),
    }
    asked = (tmp_path / "asked").read_text().splitlines()
    assert len(asked) == len(set(asked)) == 9 and not any("word word" in p for p in asked)
    sent = [json.loads(p) for p in asked if "quite good" in p]
    cost = sum((inference.python_token_count(p) + 8) * Decimal("0.5") + 2 for p in sent) / 1000
    assert {r.item_id: r.cost for r in rows}["c1"] == cost and {r.item_id: r.cost for r in rows}["c3"] == 0
    assert run()[0] == found
    again = (tmp_path / "asked").read_text().splitlines()[len(asked):]
    assert len(again) == 1 and "broken" in again[0]


def test_agreement_of_two_models(spark):
    # Made-up answers: m and n agree on 3 of 4 items; an earlier answer, a failed one and a lone item don't count.
    answers = {"m": ["True", "True", "False", "False", "error", "True"], "n": ["True", "True", "False", "True", "True"]}
    rows = [(m, f"i{k}", "ok" if a != "error" else a, a) for m, given in answers.items() for k, a in enumerate(given)]
    rows = [(k, *r) for k, r in enumerate([("m", "i0", "ok", "False"), *rows])]
    calls = spark.createDataFrame(rows, "call_id long, model string, item_id string, status string, output string").selectExpr("*", "'relevance' stage")
    costs = calls.selectExpr("call_id", "if(item_id = 'i1', null, cast(0.5 as decimal(18,8))) cost")
    found = inference.compare_label_models(calls, costs).collect()
    assert [tuple(r) for r in found] == [("relevance", "m", "n", 4, 0.75, 0.5, Decimal("1.5"), Decimal("1.5"))]

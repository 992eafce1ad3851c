"""Properties: greedy packing respects the budget, merges are idempotent, results ignore partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.operators import budget as B
from feedloom.operators import social as S
from tests.compare import data_dir


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 40), max_size=60), st.integers(1, 50), st.integers(0, 10))
def test_greedy_batches_respect_the_budget(tokens, budget, overhead):
    batches = B.greedy_batches(tokens, budget, overhead)
    assert len(batches) == len(tokens)
    totals = {}
    last = 0
    for t, b in zip(tokens, batches):
        if overhead + t >= budget:
            assert b == -1
            continue
        assert last <= b <= last + 1  # batches are consecutive and in order
        last = b
        totals[b] = totals.get(b, 0) + t
    assert all(overhead + total < budget for total in totals.values())
    # a batch is closed only because the next text would not fit
    for b in range(max(totals, default=-1)):
        first_of_next = next(t for t, x in zip(tokens, batches) if x == b + 1)
        assert overhead + totals[b] + first_of_next >= budget


def test_replaying_batches_changes_nothing(spark):
    raw = spark.read.parquet(f"{data_dir('odd')}/social_raw.parquet")
    once = S.latest_social(raw)
    replayed = S.latest_social(raw.unionByName(raw.where(F.col("batch_id").between(200, 400))))
    assert sorted(once.collect()) == sorted(replayed.collect())


def test_results_do_not_depend_on_partitioning(spark):
    raw = spark.read.parquet(f"{data_dir('odd')}/social_raw.parquet")
    a = S.latest_social(raw.repartition(1))
    b = S.latest_social(raw.repartition(13, "item_id"))
    assert sorted(a.collect()) == sorted(b.collect())
    reviews = spark.read.parquet(f"{data_dir('odd')}/app_reviews.parquet")
    models = spark.read.parquet(f"{data_dir('odd')}/model_specs.parquet")
    p1 = B.pack_by_budget(reviews.repartition(1), models, "chat-base-8k")
    p2 = B.pack_by_budget(reviews.repartition(11, "review_id"), models, "chat-base-8k")
    assert sorted(p1.collect()) == sorted(p2.collect())

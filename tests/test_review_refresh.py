"""Adding a new crawl to stored site reviews, against a walk over the pages in plain Python."""

import re
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedloom.plans import pages
from feedloom.session import work_path
from feedloom.sources import parts
from tests.compare import data_dir, diff, rows_of_spark

CUT = pd.Timestamp("2024-01-01")


def walked(frame):
    """Ids on the pages read, by domain, and those that stored pages had."""
    stored, read = defaultdict(set), defaultdict(set)
    for r in frame[frame.fetched_at < CUT].itertuples():
        stored[r.domain] |= set(re.findall(r"/reviews/([0-9A-Za-z]+)", r.html))
    for domain, crawl in frame[frame.fetched_at >= CUT].sort_values(["page_no", "fetched_at", "page_key"]).groupby("domain"):
        for r in crawl.itertuples():
            ids, known = set(re.findall(r"/reviews/([0-9A-Za-z]+)", r.html)), stored[domain] | read[domain]
            if "Page not found" in r.html or (known and ids <= known):
                break
            read[domain] |= ids
    return {(d, i) for d, ids in read.items() for i in ids - stored[d]}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_of_stored_reviews(spark, scale):
    landed = spark.read.parquet(f"{data_dir(scale)}/review_pages.parquet")
    old, crawl = landed.where(F.col("fetched_at") < F.lit(CUT)), landed.where(F.col("fetched_at") >= F.lit(CUT))
    path = work_path(spark, "review_refresh_test")
    pages.start_reviews(spark, path, old)
    before = rows_of_spark(pages.collect_reviews(spark, old))
    run = pages.refresh_reviews(spark, path, crawl)
    reviews = parts.read_table(spark, path, "reviews", pages.REVIEWS).cache()
    kept = reviews.where(F.col("run") < run).select(*pages.REVIEW_COLUMNS)
    assert before and not diff(rows_of_spark(kept), before)
    frame = landed.toPandas()
    frame["fetched_at"] = pd.to_datetime(frame["fetched_at"])
    new = {(r.domain, r.review_id) for r in reviews.where(F.col("run") == run).collect()}
    # Cards without any text have an id, but make no review.
    blank = {(r.domain, r.review_id) for r in pages.P.review_cards(crawl).where("coalesce(title, '') = ''").collect()}
    assert new and new <= walked(frame) <= new | blank
    report = parts.read_table(spark, path, "report", pages.NEW_REVIEWS, lambda part: part.endswith(f"-{run}"))
    assert report.agg(F.sum("new")).first()[0] == len(new)
    n = reviews.count()
    assert pages.refresh_reviews(spark, path, crawl) == run + 1
    assert parts.read_table(spark, path, "reviews", pages.REVIEWS).count() == n and parts.next_run(spark, path) == run + 1

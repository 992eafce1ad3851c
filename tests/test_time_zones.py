"""Outputs stay in UTC whatever the session time zone."""

import pytest

from feedloom.plans import feedback
from tests.compare import data_dir, rows_of_spark

QUERIES = [feedback.playstore_feedback, feedback.pack_metadata, feedback.rating_trend]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_rows_in_another_session_zone(spark, query):
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "UTC")
        in_utc = rows_of_spark(query(spark, data_dir("odd")))
        spark.conf.set(key, "America/Los_Angeles")
        elsewhere = rows_of_spark(query(spark, data_dir("odd")))
    finally:
        spark.conf.set(key, before)
    assert sorted(in_utc, key=repr) == sorted(elsewhere, key=repr)

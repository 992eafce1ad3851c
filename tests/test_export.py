"""CSV export per entity: counts, round trip, and rewriting only the entities present."""

import datetime as dt

from pyspark.sql import functions as F

from feedloom.plans import feedback
from tests.compare import data_dir


def test_rows_written_match_the_union(spark):
    folder = data_dir("odd")
    got = {r.entity: r.rows_written for r in feedback.export_feedback_csv(spark, folder).collect()}
    want = {r.entity: r["count"] for r in feedback.union_feedback(spark, folder).groupBy("entity").count().collect()}
    assert got == want


def test_rewrite_replaces_only_entities_present(spark, tmp_path):
    # made-up feedback rows with awkward text: quotes, a newline, padding
    t = dt.datetime(2024, 1, 1)
    rows = [
        ("band-a", "appstore", "1", t, 'said "great"\nthen left', 5, {"AuthorName": "x"}),
        ("band-a", "appstore", "2", t, "  padded  ", 4, {}),
        ("band-b", "playstore", "3", t, "plain", None, {"ThumbsUpCount": "2"}),
    ]
    schema = "entity string, source string, item_id string, created_at timestamp, content string, star_rating int, metadata map<string,string>"
    path = str(tmp_path / "csv")
    feedback.write_feedback_csv(spark.createDataFrame(rows, schema), path)
    back = feedback.read_feedback_csv(spark, path)
    assert sorted((r.item_id, r.content) for r in back.collect()) == [
        ("1", 'said "great"\nthen left'), ("2", "  padded  "), ("3", "plain")
    ]
    update = [("band-b", "playstore", "4", t, "newer", 3, {})]
    feedback.write_feedback_csv(spark.createDataFrame(update, schema), path)
    after = feedback.read_feedback_csv(spark, path)
    assert sorted(r.item_id for r in after.collect()) == ["1", "2", "4"]
    meta = after.where(F.col("item_id") == "1").first().metadata
    assert meta == '{"AuthorName":"x"}'


def test_read_back_by_the_names_of_the_columns(spark, tmp_path):
    path = str(tmp_path / "csv")
    rows = spark.createDataFrame([("band-a", "1", "x"), ("007", "2", None)], "entity string, item_id string, content string")
    feedback.write_feedback_csv(rows.withColumn("source", F.lit("appstore")), path)
    columns = ["item_id", "content", "source", "entity"]
    named, found = feedback.read_feedback_csv(spark, path, columns), feedback.read_feedback_csv(spark, path)
    assert named.columns == found.columns == columns
    assert sorted(named.collect(), key=str) == sorted(found.collect(), key=str)

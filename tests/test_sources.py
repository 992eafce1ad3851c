"""File readers and writers on small made-up files in a fresh temporary folder."""

import json

import pytest
from pyspark.sql import types as T

from feedloom.sources import files


def test_read_json_columns(spark, tmp_path):
    # a made-up column-major document
    doc = {"name": {"0": "Hall A", "1": "Club 'B'"}, "city": {"0": "Northport", "1": None}, "count": {"0": "12", "1": "3"}}
    (tmp_path / "list_a.json").write_text(json.dumps(doc, indent=2))
    df = files.read_json_columns(spark, str(tmp_path / "*.json"), ["name", "city", "count"])
    got = sorted((r["row"], r["name"], r["city"], r["count"]) for r in df.collect())
    assert got == [("0", "Hall A", "Northport", "12"), ("1", "Club 'B'", None, "3")]


def test_read_entity_csvs_matches_layouts_by_name(spark, tmp_path):
    old, new = tmp_path / "old", tmp_path / "new"
    old.mkdir()
    new.mkdir()
    # made-up reviews in two header layouts, with a doubled quote, a newline and padding
    (old / "bandco.csv").write_text('id,text,score\n1,"said ""hi""\nthen left",5\n')
    (new / "labelco.csv").write_text('score,id,text\n3,2,"  padded  "\n')
    df = files.read_entity_csvs(spark, [str(old), str(new)], ["id", "text", "score"])
    got = sorted(tuple(r) for r in df.collect())
    assert got == [("1", 'said "hi"\nthen left', "5", "bandco"), ("2", "  padded  ", "3", "labelco")]


def test_csv_layouts_go_by_their_headers(spark, tmp_path):
    # made-up files: columns in any order, one missing, empty and missing cells, odd names
    (tmp_path / "007.csv").write_text(',text,score\n1,"two\n\nlines, ""x""",5\n2,"",\n')
    (tmp_path / "a b+é.csv").write_text('score,,other\n3,9,x\n')
    (tmp_path / "c.csv").write_text(',text,score\n')
    found = files.read_csv_layouts(spark, str(tmp_path), ["", "score", "text"]).collect()
    assert sorted(map(tuple, found)) == [("007", "1", "5", 'two\n\nlines, "x"'), ("007", "2", None, ""), ("a b+é", "9", "3", None)]


def test_read_seeds_needs_the_column(spark, tmp_path):
    (tmp_path / "seeds.csv").write_text("Website\nhttps://a.example/\n https://b.example \n")
    found = files.read_seeds(spark, str(tmp_path / "seeds.csv"), "Website").orderBy("seq").collect()
    assert [tuple(r) for r in found] == [("https://a.example/", 1), (" https://b.example ", 2)]
    with pytest.raises(ValueError):
        files.read_seeds(spark, str(tmp_path / "seeds.csv"), "url")


def test_json_records_round_trip(spark, tmp_path):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("reviews", T.ArrayType(T.StringType()))])
    df = spark.createDataFrame([("Hall A", ["good", None]), ("Club B", None)], schema)
    files.write_json(df, str(tmp_path / "out"))
    back = spark.read.schema(schema).json(str(tmp_path / "out"))
    assert sorted(back.collect()) == sorted(df.collect())


def test_flatten_api_pages(spark):
    # made-up landed responses of a search API
    responses = spark.createDataFrame(
        [("beat forge", '{"data": [{"id": "a1", "score": 3}, {"id": "a2", "score": null}]}'), ("soundly", '{"data": []}'),
         ("x", "not json")],
        "term string, body string",
    )
    element = T.StructType([T.StructField("id", T.StringType()), T.StructField("score", T.IntegerType())])
    got = sorted(tuple(r) for r in files.flatten_api_pages(responses, "body", element, ["term"]).collect())
    assert got == [("beat forge", 0, "a1", 3), ("beat forge", 1, "a2", None)]


def test_legacy_review_layout(spark, tmp_path):
    from feedloom.operators.reviews import upgrade_legacy_reviews

    # a made-up review in the older flat layout
    (tmp_path / "bandco.csv").write_text(
        ",star_rating,review_title,review_content,date_of_rating,date_of_experience,reviewer_name,num_reviews,country,review_link,profile_link\n"
        'r1,5,Great,"Fast, friendly",2024-02-02T20:39:43.000Z,"February 02, 2024",Ana B,1,PT,https://r.example/reviews/r1,https://r.example/users/u1\n'
    )
    legacy = files.read_entity_csvs(spark, [str(tmp_path)], ["_c0", "star_rating", "review_title", "review_content",
        "date_of_rating", "date_of_experience", "reviewer_name", "num_reviews", "country", "review_link", "profile_link"])
    r = upgrade_legacy_reviews(legacy).first()
    assert (r.entity, r.item_id, r.content, r.star_rating, r.source) == ("bandco", "r1", "Great: Fast, friendly", 5, "site_reviews")
    assert str(r.created_at) == "2024-02-02 20:39:43"
    assert r.metadata["ExperienceDate"] == "2024-02-02" and r.metadata["AuthorReviews"] == "1"

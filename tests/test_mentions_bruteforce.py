"""Mentions of companies, archive paging, the history refresh and co-mentions against plain Python versions."""

import math

import pandas as pd
import pytest
import regex

from feedloom.functions.text import fold_case
from feedloom.operators import social as S
from tests.compare import data_dir, diff

SCALES = ["sf0.01", "odd"]


def load(scale, name):
    frame = pd.read_parquet(f"{data_dir(scale)}/{name}.parquet")
    return frame.astype(object).where(frame.notna(), None).to_dict("records")


def named(row, by_term):
    text = " ".join(t for t in (row["title"], row["body"]) if t is not None)
    return {key for key, pattern in by_term.items() if pattern.search(text)}


def instant(seconds):
    return pd.Timestamp(round(seconds * 1e6), unit="us").to_pydatetime()


def sound(row):
    return row["kind"] in ("submission", "comment") and row["created_utc"] is not None and math.isfinite(row["created_utc"])


def test_folded_letters_are_those_that_match(spark):
    letters = [chr(c) for c in range(0x80, 0x2100) if chr(c).isalpha()]
    rows = spark.createDataFrame([(a, a.swapcase()) for a in letters if len(a.swapcase()) == 1], "a string, b string")
    for a, b, equal in rows.select("a", "b", fold_case("a") == fold_case("b")).collect():
        assert equal == (a.casefold() == b.casefold()), (a, b)


def test_next_page_is_nearest_first(spark):
    archive = spark.createDataFrame(
        [(f"i{k}", "comment", k * 3_600.0, None, f"post {k} about Co" if k % 2 == 0 else "nothing") for k in range(10)],
        "item_id string, kind string, created_utc double, title string, body string",
    )
    marks = spark.createDataFrame([("co", "co", instant(3 * 3_600))], "company string, term string, bookmark timestamp")
    pages = [[(r.rank, r.item_id) for r in S.next_page(archive, marks, *way).orderBy("rank").collect()] for way in (("newest", 2), ("oldest", 5))]
    assert pages == [[(1, "i4"), (2, "i6")], [(1, "i2"), (2, "i0")]]

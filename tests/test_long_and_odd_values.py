"""Very long inputs, odd numbers and keys; all values are made up for the tests."""

from pyspark.sql import functions as F

from feedloom.functions import markup
from feedloom.functions.text import clean_text, truncate_tokens
from feedloom.operators.pages import first_level_links
from feedloom.plans._io import persist
from feedloom.plans.pages import collect_reviews, discovery_lists

LONG = 100_000


def one(spark, text, expr):
    return spark.createDataFrame([(text,)], "t string").select(expr).first()[0]


def test_long_url_is_removed(spark):
    assert one(spark, "see https://x.com/" + "a%20" * (LONG // 4) + " now", clean_text("t")) == "see  now"


def test_long_list_is_read(spark):
    inner = "<li>a</li><ul><li>b</li></ul>" * (LONG // 20)
    assert one(spark, f'<ul class="k">{inner}</ul><ul>z</ul>', markup.list_block("t", "k")) == inner


def test_cut_after_many_tokens(spark):
    assert one(spark, "a, " * LONG, truncate_tokens("t", LONG)) == ("a, " * (LONG // 2)).rstrip()


def test_entities_without_semicolon(spark):
    assert one(spark, "rock &amp roll&apos;s &lt", clean_text("t")) == "rock & roll's <"


def test_relative_links_are_resolved(spark):
    html = '<a href="./contact"></a><a href="../about"></a><a href="a/../team"></a>'
    home = spark.createDataFrame([(1, "x.com", 3, "https://x.com/", html)], "page_id long, website string, tier int, url string, html string")
    assert {r.link for r in first_level_links(home).collect()} == {f"https://x.com/{p}" for p in ("contact", "about", "team")}


def test_foreign_phone_is_found(spark):
    columns = "website string, tier int, page int, page_id long, url string, html string"
    page = spark.createDataFrame([("x.com", 3, 1, 1, "https://x.com/", '<a href="tel:+44 20 7946 0000">')], columns)
    assert "+442079460000" in discovery_lists(page).first().phone


def test_review_that_names_an_error_is_kept(spark):
    card = '<article class="rv-card-x81"><a href="/reviews/0123456789abcdef01234567"><h2>404 Not Found</h2></a></article>'
    page = spark.createDataFrame([(1, "x.com", 1, card)], "page_key long, domain string, page_no int, html string")
    assert collect_reviews(spark, page.withColumn("fetched_at", F.current_timestamp())).columns[0] == "domain"


def test_stored_tables_keep_their_keys(spark):
    rows = spark.createDataFrame([("007", 1), ("", 2), (None, 3)], "k string, n int")
    back = persist(spark, rows, "keys", ["k"])
    assert back.schema == rows.schema and sorted(back.collect(), key=lambda r: r.n) == rows.collect()
    assert persist(spark, rows.where("n > 9"), "keys", ["k"]).collect() == []

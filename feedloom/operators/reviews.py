"""Normalising reviews and social text from every source into the feedback layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.jsonish import STRING_MAP, parse_string_map
from feedloom.functions.text import combine_title_body, has_text
from feedloom.functions.times import utc_month, utc_text
from feedloom.operators.incremental import last_per_key
from feedloom.operators.pages import review_cards
from feedloom.operators.social import latest_social

FEEDBACK = ["entity", "item_id", "created_at", "content", "star_rating", "source", "metadata"]
REVIEW_LINK = "https://reviews.example/reviews/"


def string_map(pairs: dict) -> F.Column:
    """A map<string,string> from literal keys to (nullable) columns."""
    args = []
    for k, v in pairs.items():
        args += [F.lit(k), v.cast("string")]
    return F.create_map(*args)


def appstore_feedback(app_reviews: DataFrame) -> DataFrame:
    rows = app_reviews.where(F.col("store") == "appstore").distinct()
    return rows.select(
        F.col("company").alias("entity"),
        F.col("review_id").alias("item_id"),
        F.col("at").alias("created_at"),
        combine_title_body("title", "content", "strict").alias("content"),
        F.col("rating").alias("star_rating"),
        F.lit("appstore").alias("source"),
        string_map(
            {
                "DevResponse": F.col("reply_content"),
                "Edited": F.col("is_edited"),
                "AuthorName": F.col("user_name"),
            }
        ).alias("metadata"),
    )


def playstore_feedback(app_reviews: DataFrame) -> DataFrame:
    rows = app_reviews.where(F.col("store") == "playstore").distinct()
    return rows.select(
        F.col("company").alias("entity"),
        F.col("review_id").alias("item_id"),
        F.col("at").alias("created_at"),
        F.col("content"),
        F.col("rating").alias("star_rating"),
        F.lit("playstore").alias("source"),
        string_map(
            {
                "ReviewID": F.col("review_id"),
                "AuthorName": F.col("user_name"),
                "AuthorIcon": F.lit(None),
                "ThumbsUpCount": F.col("thumbs_up"),
                "AppVersion": F.col("app_version"),
                "DevResponse": F.col("reply_content"),
                "DevResponseDate": utc_text("replied_at", "yyyy-MM-dd HH:mm:ss"),
            }
        ).alias("metadata"),
    )


def utc_midnight(d) -> F.Column:
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def venue_review_time() -> F.Column:
    parsed = F.try_to_timestamp(F.col("review_date"), F.lit("MMM d, yyyy")).cast("date")
    return F.coalesce(F.timestamp_millis("review_ms"), utc_midnight(parsed))


def decode_metadata_cells(venue_reviews: DataFrame) -> DataFrame:
    m = parse_string_map("metadata")
    return venue_reviews.select(
        "review_key", m.isNotNull().alias("ok"), F.coalesce(m, F.create_map().cast(STRING_MAP)).alias("metadata")
    )


def venue_review_feedback(venue_reviews: DataFrame) -> DataFrame:
    m = parse_string_map("metadata")
    return venue_reviews.select(
        "review_key",
        F.col("venue_name").alias("entity"),
        "source",
        venue_review_time().alias("created_at"),
        "content",
        "star_rating",
        F.coalesce(m, F.create_map().cast(STRING_MAP)).alias("metadata"),
    )


def site_review_content() -> F.Column:
    body_empty = F.col("body").isNull() | (F.col("body") == "")
    return F.when(body_empty, F.col("title")).otherwise(F.concat(F.col("title"), F.lit(": "), F.col("body")))


def site_review_feedback(review_pages: DataFrame) -> DataFrame:
    cards = review_cards(review_pages).where(F.col("review_id").isNotNull())
    # The last card per review: a grouped max, partial before the shuffle, so
    # a review repeated on many pages costs one row per map task.
    last = last_per_key(cards, ["domain", "review_id"], ["page_no", "page_key", "card"])
    content = site_review_content()
    return last.where(content.isNotNull() & (content != "")).select(
        F.col("domain").alias("entity"),
        F.col("review_id").alias("item_id"),
        "created_at",
        content.alias("content"),
        F.col("rating").alias("star_rating"),
        F.lit("site_reviews").alias("source"),
        string_map(
            {
                "ExperienceDate": F.date_format("experience_date", "yyyy-MM-dd"),
                "AuthorName": F.col("author"),
                "AuthorCountry": F.col("country"),
                "AuthorReviews": F.col("author_reviews"),
                "ProfileLink": F.col("profile_link"),
                "ReviewLink": F.concat(F.lit(REVIEW_LINK), F.col("review_id")),
            }
        ).alias("metadata"),
    )


def pack_metadata(app_reviews: DataFrame) -> DataFrame:
    """Fold the source-specific app review columns into one JSON text column."""
    meta = F.to_json(
        F.struct(
            "user_name",
            "is_edited",
            "reply_content",
            utc_text("replied_at", "yyyy-MM-dd'T'HH:mm:ss").alias("replied_at"),
            "app_version",
            "thumbs_up",
        ),
        {"ignoreNullFields": "false"},
    )
    return app_reviews.select("review_id", "company", "store", "at", "title", "content", "rating", meta.alias("metadata"))


def social_feedback(raw: DataFrame) -> DataFrame:
    """Latest social items as feedback: 'title: body' for posts, the body for comments."""
    latest = latest_social(raw)
    sub = F.col("kind") == "submission"
    body_empty = F.col("body").isNull() | (F.col("body") == "")
    post = F.when(body_empty, F.col("title")).otherwise(F.concat(F.col("title"), F.lit(": "), F.col("body")))
    return latest.select(
        F.col("company").alias("entity"),
        F.col("kind").alias("source"),
        "item_id",
        "created_at",
        F.lit(None).cast("int").alias("star_rating"),
        F.when(sub, post).otherwise(F.col("body")).alias("content"),
    )


def source_rank() -> F.Column:
    return F.when(F.col("source") == "submission", 1).when(F.col("source") == "comment", 2).otherwise(0)


def union_feedback(review_pages: DataFrame, app_reviews: DataFrame, venue_reviews: DataFrame, social_raw: DataFrame) -> DataFrame:
    parts = [
        site_review_feedback(review_pages),
        appstore_feedback(app_reviews),
        playstore_feedback(app_reviews),
        venue_review_feedback(venue_reviews).withColumn("item_id", F.col("review_key").cast("string")),
        social_feedback(social_raw).where(has_text("content")),
    ]
    cols = ["entity", "source", "item_id", "created_at", "content", "star_rating"]
    out = None
    for p in parts:
        p = p.select(*[F.col(c) if c in p.columns else F.lit(None).alias(c) for c in cols])
        out = p if out is None else out.unionByName(p)
    return out.select(
        "entity",
        "source",
        F.col("item_id").cast("string").alias("item_id"),
        F.col("created_at").cast("timestamp").alias("created_at"),
        F.col("content").cast("string").alias("content"),
        F.col("star_rating").cast("int").alias("star_rating"),
        source_rank().cast("int").alias("source_rank"),
    )


def company_content(app_reviews: DataFrame, social_raw: DataFrame, companies=None) -> DataFrame:
    """All review and social text of each company in one content column."""
    rev = app_reviews.select("company", F.lit("reviews").alias("table"), "content")
    soc = latest_social(social_raw).select("company", F.lit("social").alias("table"), F.col("body").alias("content"))
    out = rev.unionByName(soc)
    if companies is not None:
        out = out.where(F.col("company").isin(list(companies)))
    return out


def rating_trend(rated: DataFrame) -> DataFrame:
    """Per entity, source and calendar month (UTC): rated reviews and their average stars.

    ``rated`` has entity, source, created_at and star_rating; rows without a
    time or a rating are left out. One grouped aggregate, partial before the
    shuffle, so a hot entity costs one row per map task and month.
    """
    r = rated.where(F.col("created_at").isNotNull() & F.col("star_rating").isNotNull())
    return r.groupBy("entity", "source", utc_month("created_at").alias("month")).agg(
        F.count("*").alias("reviews"),
        F.round(F.avg("star_rating"), 4).alias("avg_stars"),
    )


# Columns of the older flat review-site layout, after its unnamed id column.
LEGACY_REVIEW_COLUMNS = [
    "star_rating", "review_title", "review_content", "date_of_rating", "date_of_experience",
    "reviewer_name", "num_reviews", "country", "review_link", "profile_link",
]


def upgrade_legacy_reviews(legacy: DataFrame, id_col: str = "_c0", company_col: str = "company") -> DataFrame:
    """Reviews in the older flat layout, mapped to the feedback layout of site reviews.

    Same content rule, UTC time, source and six metadata keys as
    :func:`site_review_feedback`; rows whose content is empty are dropped.
    """
    title, body = F.col("review_title"), F.col("review_content")
    body_empty = body.isNull() | (body == "")
    content = F.when(body_empty, title).otherwise(F.concat(title, F.lit(": "), body))
    experience = F.try_to_timestamp(F.col("date_of_experience"), F.lit("MMMM d, yyyy")).cast("date")
    return legacy.where(content.isNotNull() & (content != "")).select(
        F.col(company_col).alias("entity"),
        F.col(id_col).alias("item_id"),
        F.try_to_timestamp(F.col("date_of_rating")).alias("created_at"),
        content.alias("content"),
        F.col("star_rating").try_cast("int").alias("star_rating"),
        F.lit("site_reviews").alias("source"),
        string_map(
            {
                "ExperienceDate": F.date_format(experience, "yyyy-MM-dd"),
                "AuthorName": F.col("reviewer_name"),
                "AuthorCountry": F.col("country"),
                "AuthorReviews": F.col("num_reviews"),
                "ProfileLink": F.col("profile_link"),
                "ReviewLink": F.col("review_link"),
            }
        ).alias("metadata"),
    )


# The newer layout: columns after its unnamed id column. Metadata is a printed map.
REVIEW_COLUMNS = ["CompanyName", "ReviewDate", "ReviewContent", "StarRating", "ReviewType", "Metadata"]


def stored_reviews(cells: DataFrame) -> DataFrame:
    """Rows of both stored review layouts, in the feedback layout.

    ``cells`` has ``entity``, the unnamed id column as ``id`` and the columns of both layouts; those of the other layout
    are NULL. A row belongs to the newer layout if it names its company.
    """
    newer = F.col("CompanyName").isNotNull()
    new = cells.where(newer).select(
        "entity",
        F.col("id").alias("item_id"),
        F.concat(F.replace(F.col("ReviewDate"), F.lit(" "), F.lit("T")), F.lit("Z")).try_cast("timestamp").alias("created_at"),
        F.col("ReviewContent").alias("content"),
        F.col("StarRating").try_cast("int").alias("star_rating"),
        F.col("ReviewType").alias("source"),
        parse_string_map("Metadata").alias("metadata"),
    )
    return new.unionByName(upgrade_legacy_reviews(cells.where(~newer), "id", "entity"))

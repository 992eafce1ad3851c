"""Feedback text preparation: cleaning, features, title/body text and blank filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions import text as T
from feedloom.operators.social import latest_social


def clean_corpus(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    return df.withColumn(out or column, T.clean_text(column))


def strip_emoji(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    return df.withColumn(out or column, T.strip_emoji(column))


def strip_non_ascii(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    return df.withColumn(out or column, T.strip_non_ascii(column))


def with_text_features(df: DataFrame, column: str, prefix: str | None = None) -> DataFrame:
    """Add ``<prefix>_lower`` and ``<prefix>_word_count`` for a cleaned column."""
    p = prefix or column
    return df.withColumn(f"{p}_lower", F.lower(column)).withColumn(f"{p}_word_count", T.word_count(column))


def drop_blank(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose text has a non-white-space character (Unicode rules)."""
    return df.where(T.has_text(column))


def social_fields(raw: DataFrame) -> DataFrame:
    """Distinct (item_id, field, raw) over titles and bodies of landed social rows."""
    fields = F.explode(
        F.array(
            F.struct(F.lit("title").alias("field"), F.col("title").alias("raw")),
            F.struct(F.lit("body").alias("field"), F.col("body").alias("raw")),
        )
    )
    return (
        raw.select("item_id", fields.alias("f"))
        .select("item_id", "f.field", "f.raw")
        .where(F.col("raw").isNotNull())
        .distinct()
    )


def clean_social_text(raw: DataFrame) -> DataFrame:
    return social_fields(raw).withColumn("clean", T.clean_text("raw"))


def text_features(raw: DataFrame) -> DataFrame:
    c = T.clean_text("raw")
    return social_fields(raw).select(
        "item_id", "field", "raw", F.lower(c).alias("lower"), T.word_count(c).alias("word_count")
    )


def combine_title_body(raw: DataFrame) -> DataFrame:
    subs = raw.where(F.col("kind") == "submission").select("item_id", "title", "body").distinct()
    return subs.select(
        "item_id",
        "title",
        "body",
        *[T.combine_title_body("title", "body", m).alias(m) for m in ("skip_empty", "body_as_empty", "strict")],
    )


def default_keep() -> Column:
    return ~F.coalesce(F.col("body").isin("[removed]", "[deleted]"), F.lit(False))


def curate_social(raw: DataFrame, keep: Column | None = None) -> DataFrame:
    """Latest posts and comments projected to the clean layout with features."""
    latest = latest_social(raw)
    keep = default_keep() if keep is None else keep
    sub = F.col("kind") == "submission"
    title_clean = F.when(sub, T.clean_text("title"))
    content_clean = T.clean_text("body")
    return latest.where(keep).select(
        "company",
        "item_id",
        "kind",
        "created_at",
        "author",
        "score",
        title_clean.alias("title_clean"),
        F.lower(title_clean).alias("title_clean_lower"),
        content_clean.alias("content_clean"),
        F.lower(content_clean).alias("content_clean_lower"),
        F.when(sub, T.word_count(title_clean)).otherwise(F.lit(0)).alias("headline_word_count"),
        T.word_count(content_clean).alias("content_word_count"),
    )


def strip_emoji_distinct(app_reviews: DataFrame) -> DataFrame:
    return (
        app_reviews.select("content").where(F.col("content").isNotNull()).distinct()
        .withColumn("stripped", T.strip_emoji("content"))
    )


def strip_non_ascii_spans(spans: DataFrame) -> DataFrame:
    return spans.select("span_id", T.strip_non_ascii("text").alias("ascii_text"))


def drop_blank_feedback(app_reviews: DataFrame) -> DataFrame:
    return drop_blank(app_reviews, "content").select("review_id", "company", "store", "at", "content", "rating")

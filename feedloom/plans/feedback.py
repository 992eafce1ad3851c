"""Feedback normalisation queries, the feedback table job and its CSV export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from feedloom.functions.text import has_text, word_count
from feedloom.functions.times import utc_text
from feedloom.operators import reviews as R
from feedloom.operators import text as X
from feedloom.operators.budget import model_spec
from feedloom.operators.entities import seed_companies
from feedloom.operators.social import latest_social
from feedloom.plans._io import layout_for_write, persist
from feedloom.session import work_path
from feedloom.sources.files import read_csv_layouts
from feedloom.tables import table

COST_MODEL = "chat-large-128k"
MIN_HELPFUL = 3


def appstore_feedback(spark: SparkSession, base: str) -> DataFrame:
    return R.appstore_feedback(table(spark, base, "app_reviews"))


def playstore_feedback(spark, base):
    return R.playstore_feedback(table(spark, base, "app_reviews"))


def venue_review_feedback(spark, base):
    return R.venue_review_feedback(table(spark, base, "venue_reviews"))


def site_review_feedback(spark, base):
    return R.site_review_feedback(table(spark, base, "review_pages"))


def decode_metadata_cells(spark, base):
    return R.decode_metadata_cells(table(spark, base, "venue_reviews"))


def pack_metadata(spark, base):
    return R.pack_metadata(table(spark, base, "app_reviews"))


def union_feedback(spark, base):
    return R.union_feedback(
        table(spark, base, "review_pages"),
        table(spark, base, "app_reviews"),
        table(spark, base, "venue_reviews"),
        table(spark, base, "social_raw"),
    )


def company_content(spark, base, companies=None):
    return R.company_content(table(spark, base, "app_reviews"), table(spark, base, "social_raw"), companies)


def strip_emoji(spark, base):
    return X.strip_emoji_distinct(table(spark, base, "app_reviews"))


def drop_blank_feedback(spark, base):
    return X.drop_blank_feedback(table(spark, base, "app_reviews"))


def strip_non_ascii(spark, base):
    return X.strip_non_ascii_spans(table(spark, base, "doc_spans"))


def feedback_table(app_reviews: DataFrame, venue_reviews: DataFrame, social_raw: DataFrame) -> DataFrame:
    """App, play-store, venue and social feedback in one layout with a metadata map."""
    app = app_reviews.distinct()
    apps = app.select(
        F.col("company").alias("entity"),
        F.col("store").alias("source"),
        F.col("review_id").alias("item_id"),
        F.col("at").alias("created_at"),
        F.col("rating").alias("star_rating"),
        F.when(
            (F.col("store") == "appstore") & F.col("title").isNotNull(),
            F.concat(F.col("title"), F.lit(": "), F.col("content")),
        ).otherwise(F.col("content")).alias("content"),
        R.string_map(
            {
                "AuthorName": F.col("user_name"),
                "Edited": F.col("is_edited"),
                "DevResponse": F.col("reply_content"),
                "DevResponseDate": utc_text("replied_at", "yyyy-MM-dd HH:mm:ss"),
                "AppVersion": F.col("app_version"),
                "ThumbsUpCount": F.col("thumbs_up"),
            }
        ).alias("metadata"),
    )
    venues = R.venue_review_feedback(venue_reviews).select(
        "entity", "source", F.col("review_key").cast("string").alias("item_id"), "created_at", "star_rating", "content", "metadata"
    )
    social = R.social_feedback(social_raw).withColumn("metadata", F.create_map().cast("map<string,string>"))
    out = apps.unionByName(venues).unionByName(social.select(*apps.columns)).where(has_text("content"))
    # One row per source item. Landed copies of an item that differ (a newer
    # thumbs-up count, or a reused id) collapse to the earliest copy, then the
    # smallest content, as in the insert-only merge. A grouped min_by
    # aggregates partially before the shuffle.
    key = ["entity", "source", "item_id"]
    rest = [c for c in out.columns if c not in key]
    order = F.struct("created_at", "content", "star_rating", F.to_json("metadata"))
    return out.groupBy(*key).agg(F.min_by(F.struct(*rest), order).alias("_r")).select(*key, *[F.col(f"_r.{c}").alias(c) for c in rest])


FEEDBACK_COLUMNS = ["entity", "source", "item_id", "created_at", "star_rating", "content"]


def feedback_table_job(spark: SparkSession, base: str) -> DataFrame:
    fb = feedback_table(table(spark, base, "app_reviews"), table(spark, base, "venue_reviews"), table(spark, base, "social_raw"))
    return persist(spark, fb, "feedback", ["entity"], ["source", "item_id"]).select(*FEEDBACK_COLUMNS)


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_feedback_csv(feedback: DataFrame, path: str) -> None:
    """CSV per entity folder; nested columns as JSON; only entities present are replaced."""
    flat = feedback.select(
        *[F.to_json(c.name).alias(c.name) if isinstance(c.dataType, (Ty.MapType, Ty.ArrayType, Ty.StructType)) else F.col(c.name) for c in feedback.schema.fields]
    )
    (
        layout_for_write(flat, ["entity"], ["source", "item_id"])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"})
        .partitionBy("entity")
        .csv(path)
    )


def read_feedback_csv(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The exported table; the entity comes from its folder's name as text, whatever it looks like.

    Without the names of its ``columns``, the folders are listed once more to find them.
    """
    columns = columns or spark.read.options(**CSV_OPTIONS).csv(path).columns
    schema = Ty.StructType([Ty.StructField(name, Ty.StringType()) for name in columns])
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def export_feedback_csv(spark: SparkSession, base: str) -> DataFrame:
    """Export union_feedback with its metadata; rows written per entity, counted from the files."""
    parts = [
        R.site_review_feedback(table(spark, base, "review_pages")),
        R.appstore_feedback(table(spark, base, "app_reviews")),
        R.playstore_feedback(table(spark, base, "app_reviews")),
        R.venue_review_feedback(table(spark, base, "venue_reviews")).withColumn("item_id", F.col("review_key").cast("string")),
        R.social_feedback(table(spark, base, "social_raw"))
        .where(has_text("content"))
        .withColumn("metadata", F.create_map().cast("map<string,string>")),
    ]
    cols = ["entity", "source", "item_id", "created_at", "content", "star_rating", "metadata"]
    fb = parts[0].select(*cols)
    for p in parts[1:]:
        fb = fb.unionByName(p.select(*cols))
    fb = fb.withColumn("source_rank", R.source_rank())
    path = work_path(spark, "feedback_csv")
    write_feedback_csv(fb, path)
    back = read_feedback_csv(spark, path, [*[c for c in fb.columns if c != "entity"], "entity"])
    return back.groupBy("entity").agg(F.count("*").alias("rows_written"))


def import_review_files(spark: SparkSession, path: str) -> DataFrame:
    """Stored reviews of one CSV file per entity at ``path``, in the older or the newer layout, in the feedback layout."""
    columns = ["", *R.LEGACY_REVIEW_COLUMNS, *R.REVIEW_COLUMNS]
    return R.stored_reviews(read_csv_layouts(spark, path, columns).withColumnRenamed("", "id"))


def feedback_cost_estimate(spark: SparkSession, base: str, model: str = COST_MODEL, min_helpful: int = MIN_HELPFUL) -> DataFrame:
    """Per seed company: usable social feedback and what summarising it would cost."""
    companies = seed_companies(table(spark, base, "sites")).select("company")
    items = latest_social(table(spark, base, "social_raw"))
    calls = table(spark, base, "llm_calls").where((F.col("stage") == "helpfulness") & (F.col("status") == "ok"))
    helpful = (
        calls.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.max_by("output", "call_id").alias("o"))
        .where(F.lower(F.trim("o")) == "true")
        .select("item_id", F.lit(True).alias("helpful"))
    )
    j = items.join(helpful, "item_id", "left")
    use = F.coalesce(F.col("helpful"), F.lit(False)) & has_text("body")
    per = j.groupBy("company").agg(
        F.count("*").alias("n_raw"),
        F.count_if(use).alias("n_helpful"),
        F.coalesce(F.sum(F.when(use, word_count("body"))), F.lit(0)).cast("bigint").alias("n_words"),
    )
    price = model_spec(table(spark, base, "model_specs"), model)["input_cost"]
    out = companies.join(per, "company", "left").select(
        "company",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_raw", "n_helpful", "n_words")],
    )
    est = F.expr("(n_words * 4 + 2) div 3").cast("bigint")
    dec = Ty.DecimalType(18, 8)
    return out.withColumn("est_tokens", est).select(
        "company",
        "n_raw",
        "n_helpful",
        "n_words",
        "est_tokens",
        (F.col("est_tokens").cast(Ty.DecimalType(18, 0)) * F.lit(price).cast(dec) / F.lit(1000)).cast(dec).alias("est_cost"),
        F.when(F.col("n_helpful") < min_helpful, "insufficient").otherwise("ok").alias("status"),
    )


def rating_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly review counts and average stars per entity and source: app, venue and site reviews."""
    cols = ["entity", "source", "created_at", "star_rating"]
    app = R.appstore_feedback(table(spark, base, "app_reviews")).unionByName(
        R.playstore_feedback(table(spark, base, "app_reviews"))
    )
    venue = R.venue_review_feedback(table(spark, base, "venue_reviews"))
    site = R.site_review_feedback(table(spark, base, "review_pages"))
    rated = app.select(*cols).unionByName(venue.select(*cols)).unionByName(site.select(*cols))
    return R.rating_trend(rated)

"""Landed social posts and comments: the keep-latest merge, bookmarks and batch stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.times import utc_instant
from feedloom.operators.entities import match_mentions, search_terms, seed_companies
from feedloom.tables import broadcast_if_small

KINDS = ("submission", "comment")
HISTORY_COLUMNS = [
    "company", "item_id", "kind", "search_term", "created_at", "subreddit", "author",
    "title", "body", "score", "batch_id", "fetched_at",
]


def epoch_seconds_ts(c) -> F.Column:
    """Epoch seconds (double, fraction kept to the microsecond) as a timestamp."""
    return F.timestamp_micros(F.round(F.col(c) * F.lit(1000000)).try_cast("bigint"))


def accepted(raw: DataFrame) -> F.Column:
    c = F.col("created_utc")
    return (
        F.col("kind").isin(*KINDS)
        & c.isNotNull()
        & ~F.isnan(c)
        & (F.abs(c) != F.lit(float("inf")))
    )


def rejected_social(raw: DataFrame) -> DataFrame:
    """Rows the merge refuses, with the reason."""
    c = F.col("created_utc")
    reason = (
        F.when(~F.col("kind").isin(*KINDS) | F.col("kind").isNull(), F.lit("unknown kind"))
        .when(c.isNull(), F.lit("no creation time"))
        .when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit("creation time not finite"))
    )
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def latest_social(raw: DataFrame) -> DataFrame:
    """One row per (company, item_id): the latest arrival wins.

    Latest means greatest batch_id, then fetched_at, then search_term, then
    score; the remaining columns only break ties between exact repeats. This
    is a grouped ``max`` over a struct, so it aggregates partially before the
    shuffle and is insensitive to batch grouping or replay.
    """
    order = ["batch_id", "fetched_at", "search_term", "score"]
    rest = ["kind", "created_utc", "subreddit", "author", "title", "body"]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("w")
    return (
        raw.where(accepted(raw))
        .groupBy("company", "item_id")
        .agg(best)
        .select(
            "company",
            "item_id",
            F.col("w.kind").alias("kind"),
            F.col("w.search_term").alias("search_term"),
            epoch_seconds_ts("w.created_utc").alias("created_at"),
            *[F.col(f"w.{c}").alias(c) for c in ["subreddit", "author", "title", "body", "score", "batch_id", "fetched_at"]],
        )
    )


def search_bookmarks(sites: DataFrame, raw: DataFrame, direction: str = "newest", now=None) -> DataFrame:
    """Per (company, term), the time the next forward or backward fetch starts from."""
    if direction not in ("newest", "oldest"):
        raise ValueError("direction is 'newest' or 'oldest'")
    now_col = utc_instant(now) if now is not None else F.current_timestamp()
    terms = search_terms(sites)
    seen = (
        raw.where(~F.isnan("created_utc") & (F.abs("created_utc") < float("inf")))
        .groupBy("company", F.col("search_term").alias("term"))
        .agg(F.max("created_utc").alias("hi"), F.min("created_utc").alias("lo"))
    )
    j = terms.join(seen, ["company", "term"], "left")
    latest = epoch_seconds_ts("hi")
    oldest = epoch_seconds_ts("lo")
    return j.select(
        "company",
        "term",
        latest.alias("latest"),
        oldest.alias("oldest"),
        F.coalesce(latest if direction == "newest" else oldest, now_col).alias("bookmark"),
        F.col("hi").isNotNull().alias("has_history"),
    )


def archive_mentions(archive: DataFrame, terms: DataFrame) -> DataFrame:
    """``company, term, item_id, created_at`` for each term that an item of the archive names in title or body."""
    item = F.struct("item_id", epoch_seconds_ts("created_utc").alias("created_at")).alias("item")
    docs = archive.where(accepted(archive)).select(item, F.concat_ws(" ", "title", "body").alias("text"))
    return match_mentions(docs, terms, "item").select("company", "term", "item.*")


def next_page(archive: DataFrame, bookmarks: DataFrame, direction: str = "newest", size: int = 100) -> DataFrame:
    """For each bookmark, the next ``size`` archived items naming its term, nearest first.

    The per-term top-k runs as a window limit, so Spark keeps only ``size`` rows per group
    before the final sort.
    """
    newest = direction == "newest"
    marks = broadcast_if_small(bookmarks.select("company", "term", "bookmark"))
    named = archive_mentions(archive, bookmarks.select("company", "term")).join(marks, ["company", "term"])
    created, mark = F.col("created_at"), F.col("bookmark")
    w = Window.partitionBy("company", "term").orderBy(created.asc() if newest else created.desc(), "item_id")
    return (
        named.where(created > mark if newest else created < mark)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= size)
        .select("company", "term", "rank", "item_id", "created_at")
    )


def companies_under_cap(sites: DataFrame, raw: DataFrame, n_stop: int = 1000) -> DataFrame:
    """Seed companies whose stored history holds at most ``n_stop`` items."""
    companies = seed_companies(sites).select("company")
    if n_stop <= 0:
        return companies.limit(0).withColumn("stored", F.lit(0).cast("bigint"))
    stored = raw.groupBy("company").agg(F.countDistinct("item_id").alias("stored"))
    return (
        companies.join(stored, "company", "left")
        .select("company", F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"))
        .where(F.col("stored") <= n_stop)
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Rows created before the forward bookmark of their (company, term) at landing.

    The bookmark of a batch is the greatest creation time over earlier
    batches: per-batch maxima, then a running max over batches, so the window
    only sees one row per batch and term.
    """
    key = ["company", "search_term"]
    per_batch = raw.groupBy(*key, "batch_id").agg(F.max("created_utc").alias("mx"))
    w = Window.partitionBy(*key).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.withColumn("bookmark", F.max("mx").over(w)).where(F.col("bookmark").isNotNull())
    return (
        raw.join(marks.select(*key, "batch_id", "bookmark"), key + ["batch_id"])
        .where(F.col("created_utc") < F.col("bookmark"))
        .select(*key, "item_id", "batch_id", (F.col("bookmark") - F.col("created_utc")).alias("lag_seconds"))
        .groupBy(*key, "item_id", "batch_id")
        .agg(F.max("lag_seconds").alias("lag_seconds"))
    )


def ingest_stats(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Per company: rows fetched in a batch, items new to the stored history, and the total after merging.

    Both sides are tagged and grouped once by (company, item_id), so the
    merge statistics cost one shuffle whatever the size of the history.
    """
    tagged = stored.select("company", "item_id", F.lit(0).alias("f"), F.lit(1).alias("s")).unionByName(
        batch.select("company", "item_id", F.lit(1).alias("f"), F.lit(0).alias("s"))
    )
    seen = tagged.groupBy("company", "item_id").agg(F.sum("f").alias("f"), F.max("s").alias("stored"))
    return seen.groupBy("company").agg(
        F.sum("f").cast("bigint").alias("fetched"),
        F.count_if((F.col("f") > 0) & (F.col("stored") == 0)).alias("new"),
        F.count("*").alias("total"),
    )

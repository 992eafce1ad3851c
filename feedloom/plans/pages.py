"""Queries over landed web and review pages, the review collector and contact discovery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import markup as M
from feedloom.functions.phones import e164
from feedloom.functions.urls import normalized_url
from feedloom.operators import contacts as C
from feedloom.operators import pages as P
from feedloom.operators.incremental import first_per_key
from feedloom.operators.numbering import keyed_running
from feedloom.operators.reviews import site_review_content
from feedloom.plans._io import persist
from feedloom.sources import parts
from feedloom.tables import broadcast_if_small, table

REVIEW_PAGE_URL = "https://reviews.example/review/"
PLAN_PAGES = 1000


def web(spark, base):
    return table(spark, base, "web_pages")


def nav_links(spark: SparkSession, base: str, container: str = "nav") -> DataFrame:
    return P.nav_links(web(spark, base), container)


def review_cards(spark, base):
    return P.review_cards(table(spark, base, "review_pages")).drop("domain", "page_no", "fetched_at")


def missing_pages(spark, base):
    return P.missing_pages(web(spark, base), table(spark, base, "review_pages"))


def profile_contacts(spark, base):
    return P.profile_contacts(web(spark, base))


def listing_contacts(spark, base):
    return P.listing_contacts(web(spark, base))


def page_emails(spark, base):
    return P.page_emails(web(spark, base))


def page_phones(spark, base):
    return P.page_phones(web(spark, base))


def first_level_links(spark, base):
    return P.first_level_links(web(spark, base))


def contact_page_candidates(spark, base):
    return P.contact_page_candidates(P.first_level_links(web(spark, base)))


def contact_evidence(spark, base):
    return C.contact_evidence(web(spark, base))


def page_lists(spark, base) -> DataFrame:
    """Per found page its contact lists, written once: the markup is read a single time."""
    return persist(spark, C.page_contact_lists(web(spark, base)), "page_contact_lists")


def contact_waterfall(spark, base):
    return C.contact_waterfall(web(spark, base), page_lists(spark, base))


def e164_phones(spark, base):
    return C.e164_phones(web(spark, base))


def digits_only_phones(spark, base):
    return C.digits_only_phones(web(spark, base))


def site_contacts(spark, base):
    return C.site_contacts(web(spark, base), page_lists(spark, base))


def review_page_plan(spark: SparkSession, base: str, n_pages: int = PLAN_PAGES, template: str = REVIEW_PAGE_URL) -> DataFrame:
    """Work list of review-site page URLs, pages 1..n for each seed domain."""
    sites = table(spark, base, "sites")
    u = normalized_url("url")
    host = F.regexp_extract(u, r"^https?://([^/?#]*)", 1)
    domains = (
        sites.where(u.rlike(r"^https?://") & ~host.contains(":") & (host != ""))
        .select(F.regexp_replace(host, r"^www\.", "").alias("domain"))
        .distinct()
    )
    return domains.select("domain", F.explode(F.sequence(F.lit(1), F.lit(n_pages))).alias("page")).select(
        "domain", "page", F.concat(F.lit(template), F.col("domain"), F.lit("?page="), F.col("page").cast("string")).alias("url")
    )


REVIEW_ID = r"/reviews/([0-9A-Za-z]+)"
NOT_FOUND = ("Page not found",)


def page_ids(review_pages: DataFrame) -> DataFrame:
    """The markup read once into the review ids of each page and whether it is a not-found page."""
    return review_pages.select(
        "page_key",
        "domain",
        "page_no",
        "fetched_at",
        F.array_distinct(M.all_matches("html", REVIEW_ID, 1)).alias("ids"),
        M.is_missing_page("html", NOT_FOUND).alias("missing"),
    )


def cut_at_known_page(pages: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Each domain's ``pages`` (of ``page_ids``) up to where paging should have stopped.

    A page stops the walk when it is a not-found page, or when it adds no
    review id not already seen earlier in the walk or among the ``known(domain, rid)`` of earlier walks, while the
    domain has seen at least one id. Ids are first sightings (min page position per id),
    per-page counts, and a running max of the stop flag.
    """
    # Positions and running sums are range-partitioned, so a domain with a third of all pages is spread over
    # many tasks.
    pages = keyed_running(pages, ["domain"], ["page_no", "fetched_at", "page_key"], None, "ord")
    ids = pages.select("domain", "ord", F.explode("ids").alias("rid"))
    first_seen = ids.groupBy("domain", "rid").agg(F.min("ord").alias("ord"))
    p = pages.withColumn("walked", F.lit(False))
    if known is not None:
        first_seen = first_seen.join(known, ["domain", "rid"], "left_anti")
        domains = broadcast_if_small(known.select("domain").distinct().withColumn("walked", F.lit(True)))
        p = pages.join(domains, "domain", "left").withColumn("walked", F.coalesce("walked", F.lit(False)))
    new_per_page = first_seen.groupBy("domain", "ord").agg(F.count("*").alias("new_ids"))
    p = p.join(new_per_page, ["domain", "ord"], "left").withColumn("new_ids", F.coalesce("new_ids", F.lit(0)))
    p = keyed_running(p, ["domain"], ["ord"], {"_seen": F.col("new_ids")}, None)
    seen_before = F.col("walked") | (F.col("_seen") > F.col("new_ids"))
    stop = F.col("missing") | ((F.col("new_ids") == 0) & seen_before)
    p = keyed_running(p.withColumn("_stop", stop.cast("int")), ["domain"], ["ord"], {"_stops": F.col("_stop")}, None)
    return p.where(F.col("_stops") == 0).select("page_key", "domain", "page_no", F.col("new_ids").cast("int").alias("new_ids"))


def review_pages_before_known(spark, base):
    return cut_at_known_page(page_ids(table(spark, base, "review_pages")))


REVIEW_COLUMNS = ["domain", "review_id", "author", "rating", "created_at", "title", "body", "content", "experience_date"]


def first_reviews(cards: DataFrame, order: Sequence[str]) -> DataFrame:
    """Cards with an id as reviews, the first in ``order`` per id; those without content are dropped."""
    # A grouped min, partial before the shuffle.
    first = first_per_key(cards.where(F.col("review_id").isNotNull()), ["domain", "review_id"], order)
    content = site_review_content()
    return first.select(*REVIEW_COLUMNS[:-2], content.alias("content"), "experience_date").where(
        content.isNotNull() & (content != "")
    )


def collect_reviews(spark: SparkSession, review_pages: DataFrame) -> DataFrame:
    """Fetched review pages to site reviews, one per domain and id.

    Not-found pages are counted and skipped, cards without an id go to a
    quarantine table, and the first sighting of each id wins. ``refresh_reviews`` adds later pages to
    stored reviews.
    """
    not_found = M.is_missing_page("html", NOT_FOUND)
    persist(spark, review_pages.groupBy("domain").agg(F.count_if(not_found).alias("not_found_pages")), "review_not_found")
    cards = P.review_cards(review_pages, markers=NOT_FOUND)
    persist(spark, cards.where(F.col("review_id").isNull()), "review_quarantine")
    reviews = first_reviews(cards, ["fetched_at", "page_key", "card"])
    return persist(spark, reviews, "site_reviews", ["domain"], ["review_id"]).select(*REVIEW_COLUMNS)


def review_collect_job(spark: SparkSession, base: str) -> DataFrame:
    return collect_reviews(spark, table(spark, base, "review_pages"))


#: The stored site reviews and the ids seen on stored pages; ``run`` is the run that inserted a row, 0 for the first pages.
REVIEWS = (
    "domain string, review_id string, author string, rating int, created_at timestamp, title string, body string, "
    "content string, experience_date date, run long"
)
KNOWN_IDS = "domain string, rid string"
NEW_REVIEWS = "domain string, new long"
DOMAIN_GROUPS = 64


def with_group(rows: DataFrame, run: int) -> DataFrame:
    """The part of a row: its domain's group, and the run, as every run adds parts and changes none."""
    group = F.lpad(F.pmod(F.xxhash64("domain"), F.lit(DOMAIN_GROUPS)).cast("string"), 2, "0")
    return rows.withColumn("part", F.concat(F.lit("d"), group, F.lit(f"-{run}")))


def add_reviews(spark: SparkSession, path: str, run: int, reviews: DataFrame, cards: DataFrame, ids: DataFrame) -> None:
    """Insert reviews into the store, with the ids of the pages they come from, and set cards without an id aside."""
    written = parts.write_parts(with_group(reviews.withColumn("run", F.lit(run).cast("long")), run), path, "reviews", "review_id")
    written += parts.write_parts(with_group(ids.distinct(), run), path, "known_ids", "rid")
    written += parts.write_parts(with_group(cards.where(F.col("review_id").isNull()), run), path, "quarantine", "page_key")
    report = reviews.groupBy("domain").agg(F.count("*").alias("new"))
    written += parts.write_parts(with_group(report, run), path, "report", "domain")
    parts.publish(spark, path, run, written)


def start_reviews(spark: SparkSession, path: str, review_pages: DataFrame) -> int:
    """Store the reviews of all ``review_pages`` at ``path``; returns the number of the run."""
    run = parts.next_run(spark, path)
    cards = P.review_cards(review_pages, markers=NOT_FOUND)
    ids = page_ids(review_pages).select("domain", F.explode("ids").alias("rid"))
    add_reviews(spark, path, run, first_reviews(cards, ["fetched_at", "page_key", "card"]), cards, ids)
    return run


def refresh_reviews(spark: SparkSession, path: str, crawl: DataFrame) -> int:
    """Add a new crawl to the stored reviews; returns the number of the run.

    Each domain's pages are read in order, up to the first that is not found or has no id beyond those of stored and
    earlier pages. Reviews whose id is on no stored page are inserted; stored ones never change. Only the stored
    ids of the domains' groups are read. The same crawl again inserts nothing.
    """
    run = parts.next_run(spark, path)
    pages = persist(spark, page_ids(crawl), "crawled_pages")
    groups = {r.part[:3] for r in with_group(pages, run).select("part").distinct().collect()}
    known = parts.read_table(spark, path, "known_ids", KNOWN_IDS, lambda part: part[:3] in groups).drop("part").distinct()
    kept = persist(spark, cut_at_known_page(pages, known).select("page_key"), "read_pages")
    cards = persist(spark, P.review_cards(crawl.join(kept, "page_key", "left_semi"), markers=NOT_FOUND), "read_cards")
    unknown = cards.join(known.withColumnRenamed("rid", "review_id"), ["domain", "review_id"], "left_anti")
    ids = pages.join(kept, "page_key", "left_semi").select("domain", F.explode("ids").alias("rid"))
    new_ids = ids.join(known, ["domain", "rid"], "left_anti")
    if new_ids.isEmpty():
        return run
    add_reviews(spark, path, run, first_reviews(unknown, ["page_no", "fetched_at", "page_key", "card"]), cards, new_ids)
    return run


def discovery_lists(web_pages: DataFrame) -> DataFrame:
    """Per found page, in one pass over the markup: e-mails (pattern and mailto targets), phones as
    E.164 (tel targets and 3-3-4 numbers; others dropped), addresses (profile list and listing spans)."""
    html, tier = F.col("html"), F.col("tier")
    prof, lst = P.profile_fields(html), P.listing_fields(html)
    empty = F.array().cast("array<string>")
    return P.drop_missing_pages(web_pages).select(
        *C.EVIDENCE_KEY,
        F.concat(M.all_matches(html, M.EMAIL, 0), M.all_matches(html, M.MAILTO, 1)).alias("email"),
        F.transform(
            F.concat(M.all_matches(html, M.TEL_SIGNED), M.all_matches(html, M.PHONE, 0)), lambda x: e164(x)
        ).alias("phone"),
        F.concat(
            F.when(tier == 1, F.array(prof["address"])).otherwise(empty),
            F.when(tier == 2, lst["addresses"]).otherwise(empty),
        ).alias("address"),
    )


def discover_contacts(spark: SparkSession, sites: DataFrame, web_pages: DataFrame) -> DataFrame:
    """Each seed site's contacts through the tiered waterfall of its landed pages.

    The per-page lists are written once (the evidence table) and read back;
    the waterfall window and the per-site aggregate then share one shuffle
    on website.
    """
    pages = persist(spark, discovery_lists(web_pages), "contact_evidence")
    per_site = C.site_lists(C.waterfall(C.with_email_flag(pages)))
    empty = F.array().cast("array<string>")
    out = sites.select("site_id", F.col("display_name").alias("name"), F.col("url").alias("website")).join(
        per_site, "website", "left"
    ).select("site_id", "name", "website", *[F.coalesce(c, empty).alias(c) for c in ("emails", "phones", "addresses")])
    return persist(spark, out, "contacts")


def contact_discovery_job(spark: SparkSession, base: str) -> DataFrame:
    return discover_contacts(spark, table(spark, base, "sites"), web(spark, base))


def contact_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per seed list: sites, and how many the contact waterfall resolved to an e-mail, a phone or an address."""
    sites = table(spark, base, "sites")
    contacts = discover_contacts(spark, sites, web(spark, base))
    found = contacts.join(sites.select("site_id", "list_name"), "site_id")
    return found.groupBy("list_name").agg(
        F.count("*").alias("sites"),
        F.count_if(F.size("emails") > 0).alias("with_email"),
        F.count_if(F.size("phones") > 0).alias("with_phone"),
        F.count_if(F.size("addresses") > 0).alias("with_address"),
        F.count_if((F.size("emails") + F.size("phones") + F.size("addresses")) == 0).alias("with_none"),
    )

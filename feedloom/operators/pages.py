"""Extraction from tables of landed pages: links, review cards and contact fields.

Selectors are class names passed as parameters; the defaults are those of
the landed review site, map listing and profile pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions import markup as M

REVIEW_CARD = {
    "card": "rv-card-x81",
    "author": "rv-author-3k",
    "count": "rv-count-9q",
    "country": "rv-country-2z",
    "stars": "rv-stars-7u",
    "link": "rv-link-5p",
    "title": "rv-title-1c",
    "body": "rv-body-6d",
}
PROFILE_LIST = "ct-list-8w"
LISTING_ADDRESS = "ls-addr-2r"
LISTING_PHONE = "ls-phone-6t"
CONTACT_WORDS = ("contact", "about", "faq", "help", "privacy", "terms")


def missing_pages(web_pages: DataFrame, review_pages: DataFrame) -> DataFrame:
    web = web_pages.select(F.lit("web").alias("source"), F.col("page_id").alias("id"), M.is_missing_page("html").alias("missing"))
    rev = review_pages.select(F.lit("review").alias("source"), F.col("page_key").alias("id"), M.is_missing_page("html").alias("missing"))
    return web.unionByName(rev)


def drop_missing_pages(pages: DataFrame, markers=M.NOT_FOUND_MARKERS) -> DataFrame:
    return pages.where(~M.is_missing_page("html", markers))


def nav_links(pages: DataFrame, container: str = "nav") -> DataFrame:
    """Every anchor href inside the first container element, in order, repeats kept."""
    inner = M.first_match("html", f"(?s)<{container}\\b[^>]*>(.*?)</{container}>")
    return pages.select(
        "page_id", F.posexplode(M.all_matches(inner, M.HREF)).alias("pos", "href")
    ).select("page_id", (F.col("pos") + 1).cast("int").alias("position"), "href")


def review_cards(review_pages: DataFrame, sel: dict = REVIEW_CARD, markers=M.NOT_FOUND_MARKERS) -> DataFrame:
    """One row per review card of each found page; absent fields are NULL."""
    cards = M.all_matches("html", f'(?s)<article\\b[^>]*\\bclass="{sel["card"]}"[^>]*>(.*?)</article>')
    exploded = drop_missing_pages(review_pages, markers).select(
        "page_key", "domain", "page_no", "fetched_at", F.posexplode(cards).alias("pos", "c")
    )
    c = F.col("c")
    author = M.element_text(c, "a", sel["author"])
    return exploded.select(
        "page_key",
        "domain",
        "page_no",
        "fetched_at",
        (F.col("pos") + 1).cast("int").alias("card"),
        M.first_match(c, f'<a\\b[^>]*\\bclass="{sel["link"]}"[^>]*?\\shref="[^"]*?/reviews/([^"]*)"').alias("review_id"),
        M.text_of(author).alias("author"),
        M.attribute_before_class(c, "a", sel["author"], "href").alias("profile_link"),
        M.first_match(M.element_text(c, "span", sel["count"]), r"^\s*(\d+)").cast("int").alias("author_reviews"),
        M.text_of(M.element_text(c, "span", sel["country"])).alias("country"),
        M.attribute_of(c, "div", sel["stars"], "data-rating").try_cast("int").alias("rating"),
        M.first_match(c, r'<time\b[^>]*\sdatetime="([^"]*)"').try_cast("timestamp").alias("created_at"),
        M.text_of(M.element_text(c, "h2", sel["title"])).alias("title"),
        M.text_of(M.element_text(c, "p", sel["body"])).alias("body"),
        F.try_to_timestamp(
            M.first_match(c, r"Date of experience:\s*([A-Za-z]+ \d{1,2}, \d{4})"), F.lit("MMMM d, yyyy")
        ).cast("date").alias("experience_date"),
    )


def profile_fields(html, list_class: str = PROFILE_LIST) -> dict:
    """Column expressions of a profile page's contact list: first e-mail, first phone, address lines."""
    block = M.list_block(html, list_class)
    nested = M.first_match(block, r"(?s)<ul\b[^>]*>(.*?)</ul>")
    items = F.transform(M.all_matches(nested, r"(?s)<li\b[^>]*>(.*?)</li>"), lambda i: M.text_of(i))
    return {
        "email": M.first_match(block, r'<a\b[^>]*?\shref="[^"]*?mailto:([^"]*)"'),
        "phone": M.first_match(block, r'<a\b[^>]*?\shref="[^"]*?tel:([^"]*)"'),
        "address": F.when(nested.isNotNull(), F.array_join(items, ", ")),
    }


def listing_fields(html, address_class: str = LISTING_ADDRESS, phone_class: str = LISTING_PHONE) -> dict:
    """Column expressions of a map listing: all marked addresses and phone spans, in order."""
    return {
        "addresses": F.transform(M.element_texts(html, "span", address_class), lambda a: M.text_of(a)),
        "phones": M.all_matches(html, f'<span\\b[^>]*\\bclass="{phone_class}"[^>]*>([0-9()+\\- ]+)</span>'),
    }


def profile_contacts(web_pages: DataFrame, list_class: str = PROFILE_LIST) -> DataFrame:
    """Tier-1 profile pages: first e-mail, first phone and the address lines of the contact list."""
    fields = profile_fields(F.col("html"), list_class)
    return drop_missing_pages(web_pages.where(F.col("tier") == 1)).select(
        "page_id", "website", *[c.alias(n) for n, c in fields.items()]
    )


def listing_contacts(web_pages: DataFrame, address_class: str = LISTING_ADDRESS, phone_class: str = LISTING_PHONE) -> DataFrame:
    """Tier-2 map listings: all marked addresses and phone spans, in order."""
    fields = listing_fields(F.col("html"), address_class, phone_class)
    return web_pages.where(F.col("tier") == 2).select("page_id", "website", *[c.alias(n) for n, c in fields.items()])


def page_emails(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", F.array_sort(F.array_distinct(M.all_matches("html", M.EMAIL, 0))).alias("emails"))


def phone_strings(html) -> F.Column:
    return F.array_union(M.all_matches(html, M.TEL, 1), M.all_matches(html, M.PHONE, 0))


def page_phones(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", F.array_sort(F.array_distinct(phone_strings("html"))).alias("phones"))


# A URL split into scheme, authority, path; query and fragment are dropped.
URL_PARTS = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)"


def resolve_href(base, href) -> F.Column:
    """Resolve a link against its page URL: absolute, '//', '/', '#'/'?' and relative forms."""
    scheme = F.regexp_extract(base, URL_PARTS, 1)
    auth = F.regexp_extract(base, URL_PARTS, 2)
    path = F.regexp_extract(base, URL_PARTS, 3)
    directory = F.regexp_extract(path, r"^(.*/)", 1)
    return (
        F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), href)
        .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
        .when(href.startswith("/"), F.concat(scheme, F.lit("://"), auth, href))
        .when((href == "") | href.startswith("#") | href.startswith("?"), F.concat(scheme, F.lit("://"), auth, path))
        .otherwise(F.concat(scheme, F.lit("://"), auth, F.when(directory == "", F.lit("/")).otherwise(directory), href))
    )


def path_segments(path) -> F.Column:
    """The non-empty segments of a URL path after '.' and '..' are resolved."""

    def step(done, segment):
        return (
            F.when(segment == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
            .when((segment == ".") | (segment == ""), done)
            .otherwise(F.concat(done, F.array(segment)))
        )

    return F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step)


def first_level_links(web_pages: DataFrame) -> DataFrame:
    """Same-site links one path segment deep from each home page (tier 3)."""
    home = web_pages.where(F.col("tier") == 3)
    links = home.select("page_id", "website", "url", F.explode(M.all_matches("html", M.HREF)).alias("href"))
    full = resolve_href(F.col("url"), F.col("href"))
    parts = links.select(
        "page_id",
        "website",
        F.regexp_replace(F.lower(F.regexp_extract("url", URL_PARTS, 2)), r"^www\.", "").alias("page_host"),
        F.regexp_extract(full, URL_PARTS, 1).alias("scheme"),
        F.regexp_replace(F.lower(F.regexp_extract(full, URL_PARTS, 2)), r"^www\.", "").alias("host"),
        path_segments(F.regexp_extract(full, URL_PARTS, 3)).alias("segs"),
    )
    return (
        parts.where((F.col("host") == F.col("page_host")) & (F.col("host") != "") & (F.size("segs") == 1))
        .select("page_id", "website", F.concat(F.col("scheme"), F.lit("://"), F.col("host"), F.lit("/"), F.get("segs", 0)).alias("link"))
        .distinct()
    )


def contact_page_candidates(links: DataFrame, keywords=CONTACT_WORDS) -> DataFrame:
    """Links containing a contact-like word anywhere, host included, case-sensitively."""
    cond = F.lit(False)
    for k in keywords:
        cond = cond | F.col("link").contains(k)
    return links.where(cond)

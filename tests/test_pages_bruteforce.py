"""Page extractors against an independent version built on the standard library.

The reference rows come from ``html.parser`` element trees, ``urllib.parse``
and Python's ``re`` over the same landed pages, read with pandas.
"""

import datetime as dt
import os
import re
from urllib.parse import urljoin, urlsplit

import pandas as pd
import pytest

from feedloom.plans import pages
from tests.compare import data_dir, diff, norm, rows_of_spark
from tests.html_tree import parse

SCALES = ["sf0.01", "odd"]
MARKERS = ("Page not found", "404 Not Found")


def load(scale, name):
    return pd.read_parquet(os.path.join(data_dir(scale), f"{name}.parquet"))


def missing(html):
    return any(m in html for m in MARKERS)


def text_or_none(node):
    return None if node is None else node.text()


def review_card_rows(review_pages):
    rows = []
    for p in review_pages.itertuples():
        if missing(p.html):
            continue
        for i, card in enumerate(parse(p.html).find_all("article", "rv-card-x81"), 1):
            a = card.find("a", "rv-author-3k")
            cnt = text_or_none(card.find("span", "rv-count-9q"))
            m = re.match(r"\s*(\d+)", cnt) if cnt is not None else None
            stars = card.find("div", "rv-stars-7u")
            rating = stars.attrs.get("data-rating") if stars is not None else None
            rating = int(rating) if rating is not None and re.fullmatch(r"\s*[+-]?\d+\s*", rating) else None
            t = card.find("time")
            created = None
            if t is not None and t.attrs.get("datetime"):
                created = pd.Timestamp(t.attrs["datetime"]).tz_convert("UTC").tz_localize(None).to_pydatetime()
            link = card.find("a", "rv-link-5p")
            href = link.attrs.get("href") if link is not None else None
            rid = href.split("/reviews/", 1)[1] if href and "/reviews/" in href else None
            exp = re.search(r"Date of experience:\s*([A-Za-z]+ \d{1,2}, \d{4})", card.text())
            exp_date = None
            if exp:
                try:
                    exp_date = dt.datetime.strptime(exp.group(1), "%B %d, %Y").date()
                except ValueError:
                    exp_date = None
            rows.append(
                (
                    p.page_key, i, rid, text_or_none(a), a.attrs.get("href") if a is not None else None,
                    int(m.group(1)) if m else None, text_or_none(card.find("span", "rv-country-2z")), rating, created,
                    text_or_none(card.find("h2", "rv-title-1c")), text_or_none(card.find("p", "rv-body-6d")), exp_date,
                )
            )
    return rows


def nav_link_rows(web_pages):
    rows = []
    for p in web_pages.itertuples():
        nav = parse(p.html).find("nav")
        if nav is None:
            continue
        hrefs = [a.attrs["href"] for a in nav.find_all("a") if a.attrs.get("href") is not None]
        rows += [(p.page_id, i, h) for i, h in enumerate(hrefs, 1)]
    return rows


def profile_rows(web_pages):
    rows = []
    for p in web_pages.itertuples():
        if p.tier != 1 or missing(p.html):
            continue
        block = parse(p.html).find("ul", "ct-list-8w")
        email = phone = address = None
        if block is not None:
            hrefs = [a.attrs.get("href") or "" for a in block.find_all("a")]
            emails = [h.split("mailto:", 1)[1] for h in hrefs if "mailto:" in h]
            phones = [h.split("tel:", 1)[1] for h in hrefs if "tel:" in h]
            email = emails[0] if emails else None
            phone = phones[0] if phones else None
            nested = block.find("ul")
            if nested is not None:
                address = ", ".join(li.text() for li in nested.find_all("li"))
        rows.append((p.page_id, p.website, email, phone, address))
    return rows


def listing_rows(web_pages):
    rows = []
    for p in web_pages.itertuples():
        if p.tier != 2:
            continue
        root = parse(p.html)
        addresses = tuple(s.text() for s in root.find_all("span", "ls-addr-2r"))
        phones = tuple(s.text() for s in root.find_all("span", "ls-phone-6t") if re.fullmatch(r"[0-9()+\- ]+", s.text()))
        rows.append((p.page_id, p.website, addresses, phones))
    return rows


def host_without_www(netloc):
    h = netloc.lower()
    return h[4:] if h.startswith("www.") else h


def first_level_rows(web_pages):
    rows = set()
    for p in web_pages.itertuples():
        if p.tier != 3:
            continue
        page_host = host_without_www(urlsplit(p.url).netloc)
        for a in parse(p.html).find_all("a"):
            href = a.attrs.get("href")
            if href is None:
                continue
            u = urlsplit(urljoin(p.url, href))
            segs = [s for s in u.path.split("/") if s]
            host = host_without_www(u.netloc)
            if host and host == page_host and len(segs) == 1:
                rows.add((p.page_id, p.website, f"{u.scheme}://{host}/{segs[0]}"))
    return list(rows)


EMAIL = re.compile(r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+\.[A-Za-z|]{2,}(?![\d.])\b")
TEL = re.compile(r'"tel:\+*([()\-0-9 ]+)"')
PHONE = re.compile(r"(?:\+1\s?)?(?:1[\s-]?)?\(?\d{3}\)?[\s-]\d{3}[\s-]\d{4}")


def email_rows(web_pages):
    return [(p.page_id, tuple(sorted(set(EMAIL.findall(p.html))))) for p in web_pages.itertuples()]


def phone_rows(web_pages):
    return [
        (p.page_id, tuple(sorted(set(TEL.findall(p.html)) | set(PHONE.findall(p.html)))))
        for p in web_pages.itertuples()
    ]


CONTACT_WORDS = ("contact", "about", "faq", "help", "privacy", "terms")

CASES = {
    "review_cards": (pages.review_cards, "review_pages", review_card_rows),
    "nav_links": (pages.nav_links, "web_pages", nav_link_rows),
    "profile_contacts": (pages.profile_contacts, "web_pages", profile_rows),
    "listing_contacts": (pages.listing_contacts, "web_pages", listing_rows),
    "first_level_links": (pages.first_level_links, "web_pages", first_level_rows),
    "page_emails": (pages.page_emails, "web_pages", email_rows),
    "page_phones": (pages.page_phones, "web_pages", phone_rows),
    "contact_page_candidates": (
        pages.contact_page_candidates,
        "web_pages",
        lambda w: [r for r in first_level_rows(w) if any(k in r[2] for k in CONTACT_WORDS)],
    ),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_page_extractor_matches_stdlib_version(spark, name, scale):
    fn, table, expected = CASES[name]
    got = rows_of_spark(fn(spark, data_dir(scale)))
    want = [tuple(norm(v) for v in r) for r in expected(load(scale, table))]
    problem = diff(got, want)
    assert not problem, f"{name} at {scale}: {problem}"

"""Feedback records, venue catalog and stored model answers against a plain-Python version."""

import ast
import datetime as dt
import json
import os
import re

import pandas as pd
import pytest

from feedloom.plans import feedback
from tests.compare import data_dir, diff, norm, rows_of_spark
from tests.test_pages_bruteforce import review_card_rows

SCALES = ["sf0.01", "odd"]
DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def load(scale, name):
    df = pd.read_parquet(os.path.join(data_dir(scale), f"{name}.parquet"), dtype_backend="numpy_nullable")
    return df.astype(object).where(df.notna(), None)


def ts(v):
    return None if v is None else pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_pydatetime()


def txt(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def distinct_rows(df):
    seen, out = set(), []
    for r in df.to_dict("records"):
        k = tuple((c, repr(v)) for c, v in r.items())
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def appstore_rows(app):
    out = []
    for r in distinct_rows(app[app.store == "appstore"]):
        content = None if r["title"] is None or r["content"] is None else f"{r['title']}: {r['content']}"
        meta = {"DevResponse": r["reply_content"], "Edited": txt(r["is_edited"]), "AuthorName": r["user_name"]}
        out.append((r["company"], r["review_id"], ts(r["at"]), content, r["rating"], "appstore", meta))
    return out


def playstore_rows(app):
    out = []
    for r in distinct_rows(app[app.store == "playstore"]):
        replied = ts(r["replied_at"])
        meta = {
            "ReviewID": r["review_id"], "AuthorName": r["user_name"], "AuthorIcon": None,
            "ThumbsUpCount": txt(r["thumbs_up"]), "AppVersion": r["app_version"], "DevResponse": r["reply_content"],
            "DevResponseDate": replied.strftime("%Y-%m-%d %H:%M:%S") if replied else None,
        }
        out.append((r["company"], r["review_id"], ts(r["at"]), r["content"], r["rating"], "playstore", meta))
    return out


def decode_metadata(text):
    """Metadata printed as JSON or as a Python dict: a map of strings, or None when not an object."""
    if text is None:
        return None
    value = None
    try:
        value = json.loads(text, parse_float=str, parse_int=str, parse_constant=lambda c: None)
    except ValueError:
        try:
            value = ast.literal_eval(re.sub(r"(?<=[:\[,])(\s*)NaN(?=\s*[,}\]])", r"\1None", text))
        except (ValueError, SyntaxError):
            return None
    if not isinstance(value, dict):
        return None

    def as_text(v):
        if v is None or (isinstance(v, float) and v != v):
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (dict, list)):
            return json.dumps(v)
        return str(v)

    return {str(k): as_text(v) for k, v in value.items()}


def venue_time(r):
    if r["review_ms"] is not None:
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(r["review_ms"]))
    if r["review_date"] is not None:
        try:
            return dt.datetime.strptime(r["review_date"].strip(), "%b %d, %Y")
        except ValueError:
            return None
    return None


def venue_feedback_rows(vr):
    return [
        (r["review_key"], r["venue_name"], r["source"], venue_time(r), r["content"], r["star_rating"],
         decode_metadata(r["metadata"]) or {})
        for r in vr.to_dict("records")
    ]


def decode_rows(vr):
    out = []
    for r in vr.to_dict("records"):
        m = decode_metadata(r["metadata"])
        out.append((r["review_key"], m is not None, m or {}))
    return out


def site_feedback_rows(pages):
    cards = {}
    by_key = {p.page_key: p for p in pages.itertuples()}
    for c in review_card_rows(pages):
        page_key, card, rid = c[0], c[1], c[2]
        if rid is None:
            continue
        p = by_key[page_key]
        k = (p.domain, rid)
        order = (p.page_no, page_key, card)
        if k not in cards or order > cards[k][0]:
            cards[k] = (order, c, p.domain)
    out = []
    for _, c, domain in cards.values():
        _, _, rid, author, profile, n_reviews, country, rating, created, title, body, exp = c
        content = title if body is None or body == "" else (None if title is None else f"{title}: {body}")
        if content is None or content == "":
            continue
        meta = {
            "ExperienceDate": exp.isoformat() if exp else None, "AuthorName": author, "AuthorCountry": country,
            "AuthorReviews": txt(n_reviews), "ProfileLink": profile, "ReviewLink": "https://reviews.example/reviews/" + rid,
        }
        out.append((domain, rid, created, content, rating, "site_reviews", meta))
    return out


def details(text):
    if text is None or text.strip() == "N/A":
        return {}
    try:
        d = json.loads(text)
    except ValueError:
        return {}
    if not isinstance(d, dict):
        return {}
    out = {}
    for k, v in d.items():
        out.setdefault(k.lower(), v)
    return out


def hours(d):
    h = d.get("hours")
    if not isinstance(h, dict):
        return ()
    lines = []
    for day in DAYS:
        v = h.get(day)
        if not isinstance(v, dict):
            continue
        if v.get("status") is not None:
            lines.append(f"{day}: {v['status']}")
        else:
            lines.append(f"{day}: {v.get('open') or ''} - {v.get('close') or ''}")
    return tuple(lines)


def field(d, k):
    v = d.get(k)
    if v is None:
        return "N/A"
    return v if isinstance(v, str) else json.dumps(v)


def clean_name(n):
    return re.sub(r"^'+|'+$", "", n.strip(" "))


def venue_hours_rows(vl):
    return [(r["venue_key"], hours(details(r["details_json"]))) for r in vl.to_dict("records")]


def venue_export_rows(vl):
    out = []
    for r in vl.to_dict("records"):
        d = details(r["details_json"])
        out.append(
            (clean_name(r["venue_name"]), field(d, "website"), r["city"], "None", field(d, "address"), field(d, "phone"),
             field(d, "email"), hours(d), ("None", "None"))
        )
    return out


def catalog_rows(scale):
    vl, vr = load(scale, "venue_list"), load(scale, "venue_reviews")
    by_name = {}
    for r in sorted(vr.to_dict("records"), key=lambda r: r["review_key"]):
        by_name.setdefault(r["venue_name"], []).append(r["content"])
    out = []
    for r in vl.to_dict("records"):
        d = details(r["details_json"])
        reviews = by_name.get(r["venue_name"], [])
        out.append(
            (r["venue_key"], r["venue_name"], r["city"], field(d, "website"), field(d, "address"), field(d, "phone"),
             field(d, "email"), hours(d), len(reviews), tuple(reviews))
        )
    return out


def strip_fence(text):
    t = text.strip()
    m = re.fullmatch(r"```(?:json)?(.*)```", t, re.S)
    return m.group(1) if m else t


def parse_summary(text):
    """(parsed, summary, positive, negative, neutral) of one stored summary answer."""
    if text is None:
        return False, None, None, None, None
    try:
        v = json.loads(strip_fence(text), parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return False, None, None, None, None
    if not isinstance(v, dict) or not isinstance(v.get("summary"), str):
        return False, None, None, None, None

    def strings(k):
        x = v.get(k)
        return tuple(i for i in x if isinstance(i, str)) if isinstance(x, list) else ()

    return True, v["summary"], strings("positive_aspects"), strings("negative_aspects"), strings("neutral_aspects")


def call_cost(r, prices):
    from decimal import Decimal

    p = prices.get(r["model"])
    if p is None:
        return None
    if r["status"] == "ok":
        if r["prompt_tokens"] is None or r["completion_tokens"] is None:
            return None
        return (Decimal(int(r["prompt_tokens"])) * p[0] + Decimal(int(r["completion_tokens"])) * p[1]) / 1000
    if r["status"] == "rejected":
        return Decimal(int(r["est_tokens"])) * p[0] / 1000
    return None


def summary_rows(scale):
    calls, models = load(scale, "llm_calls"), load(scale, "model_specs")
    prices = {m["model"]: (m["input_cost"], m["output_cost"]) for m in models.to_dict("records")}
    out = []
    for r in calls.to_dict("records"):
        if r["stage"] != "summary" or r["status"] != "ok":
            continue
        parsed, s, pos, neg, neu = parse_summary(r["output"])
        total = None if r["prompt_tokens"] is None or r["completion_tokens"] is None else int(r["prompt_tokens"] + r["completion_tokens"])
        out.append((r["call_id"], r["company"], r["model"], ts(r["created_at"]), parsed, s, pos, neg, neu, total, call_cost(r, prices)))
    return out


def aspect_rows(scale):
    out = []
    for call_id, _, _, _, parsed, _, pos, neg, neu, _, _ in summary_rows(scale):
        if not parsed:
            continue
        for i in range(max(len(pos), len(neu), len(neg))):
            pick = lambda xs: xs[i] if i < len(xs) else ""
            out.append((call_id, i + 1, pick(pos), pick(neu), pick(neg)))
    return out


def keyword_rows(scale):
    out = []
    for r in load(scale, "llm_calls").to_dict("records"):
        if r["stage"] != "keywords" or r["status"] != "ok":
            continue
        lists = []
        for label in ("Positive", "Neutral", "Negative"):
            line = None
            for ln in re.split(r"\r\n|\r|\n", r["output"] or ""):
                m = re.match(rf"[ \t]*{label}:(.*)$", ln, re.I)
                if m:
                    line = m.group(1)
                    break
            if line is None or line.strip(" ").upper() == "N/A":
                lists.append(())
            else:
                lists.append(tuple(x.strip(" ") for x in line.split(",") if x.strip(" ") != ""))
        out.append((r["call_id"], r["company"], *lists))
    return out


def trend_rows(scale):
    app = load(scale, "app_reviews")
    rated = [(e, src, c, s) for e, _, c, _, s, src, _ in appstore_rows(app) + playstore_rows(app)]
    rated += [(e, src, c, s) for _, e, src, c, _, s, _ in venue_feedback_rows(load(scale, "venue_reviews"))]
    rated += [(e, src, c, s) for e, _, c, _, s, src, _ in site_feedback_rows(load(scale, "review_pages"))]
    groups = {}
    for e, src, c, s in rated:
        if c is None or s is None:
            continue
        groups.setdefault((e, src, c.replace(day=1, hour=0, minute=0, second=0, microsecond=0)), []).append(s)
    return [(e, src, m, len(v), round(sum(v) / len(v), 4)) for (e, src, m), v in groups.items()]


@pytest.mark.parametrize("scale", SCALES)
def test_rating_trend_matches_python_version(spark, scale):
    got = rows_of_spark(feedback.rating_trend(spark, data_dir(scale)))
    want = [tuple(norm(v) for v in r) for r in trend_rows(scale)]
    problem = diff(got, want)
    assert not problem, problem

"""Contact evidence, the waterfall and per-site contact lists against a plain-Python version."""

import re

import pytest

from feedloom.plans import pages
from tests.compare import data_dir, diff, norm, rows_of_spark
from tests.test_pages_bruteforce import EMAIL, PHONE, TEL, listing_rows, load, missing, profile_rows

SCALES = ["sf0.01", "odd"]
MAILTO = re.compile(r'href="mailto:([^"]*)"')


def e164(value):
    digits = re.sub(r"[^0-9]", "", value)
    if value.strip(" ").startswith("+") and 8 <= len(digits) <= 15:
        return "+" + digits
    if len(digits) == 10:
        return "+1" + digits
    if len(digits) == 11 and digits.startswith("1"):
        return "+" + digits
    return None


def found(web):
    return [p for p in web.itertuples() if not missing(p.html)]


def evidence(web):
    """(page_id, website, tier, url, kind, value) rows of contact_evidence."""
    prof = {r[0]: r for r in profile_rows(web)}
    lst = {r[0]: r for r in listing_rows(web)}
    rows = set()
    for p in found(web):
        vals = [("email", v) for v in EMAIL.findall(p.html)]
        vals += [("phone", v) for v in TEL.findall(p.html) + PHONE.findall(p.html)]
        if p.page_id in prof:
            _, _, email, phone, address = prof[p.page_id]
            vals += [("email", email), ("phone", phone), ("address", address)]
        if p.page_id in lst:
            vals += [("phone", v) for v in lst[p.page_id][3]] + [("address", v) for v in lst[p.page_id][2]]
        for kind, v in vals:
            if v is not None and v.strip(" ") != "":
                rows.add((p.page_id, p.website, p.tier, p.url, kind, v))
    return rows


def waterfall(web, has_email):
    """page_id -> (website, tier) of the pages the tiered waterfall uses."""
    by_site = {}
    for p in found(web):
        by_site.setdefault(p.website, []).append(p)
    used = {}
    for site, ps in by_site.items():
        low = [p for p in ps if p.tier <= 3]
        chosen = list(low)
        got = any(has_email(p.page_id) for p in low)
        if not got:
            for p in sorted((p for p in ps if p.tier == 4), key=lambda p: (p.url, p.page_id)):
                chosen.append(p)
                if has_email(p.page_id):
                    got = True
                    break
        if not got:
            chosen += [p for p in ps if p.tier == 5]
        for p in chosen:
            used[p.page_id] = (site, p.tier)
    return used


def waterfall_rows(web):
    ev = evidence(web)
    with_email = {r[0] for r in ev if r[4] == "email"}
    return [(pid, s, t) for pid, (s, t) in waterfall(web, with_email.__contains__).items()]


def e164_rows(web):
    return [(v, e164(v)) for v in {r[5] for r in evidence(web) if r[4] == "phone"}]


def digits_rows(web):
    out = []
    for pid, _, _, phones in listing_rows(web):
        seen = []
        for ph in phones:
            d = re.sub(r"[^0-9]", "", ph)
            if d not in seen:
                seen.append(d)
        out.append((pid, tuple(seen)))
    return out


def site_rows(web):
    ev = evidence(web)
    with_email = {r[0] for r in ev if r[4] == "email"}
    used = waterfall(web, with_email.__contains__)
    lists = {site: {"email": set(), "phone": set(), "address": set()} for site in set(web.website)}
    for pid, site, _, _, kind, v in ev:
        if pid not in used:
            continue
        v = e164(v) if kind == "phone" else v
        if v is not None and v.strip(" ") != "":
            lists[site][kind].add(v)
    return [(s, tuple(sorted(d["email"])), tuple(sorted(d["phone"])), tuple(sorted(d["address"]))) for s, d in lists.items()]


def discovery_rows(scale):
    web, sites = load(scale, "web_pages"), load(scale, "sites")
    prof = {r[0]: r[4] for r in profile_rows(web)}
    lst = {r[0]: r[2] for r in listing_rows(web)}
    ev = {}
    for p in found(web):
        emails = set(EMAIL.findall(p.html)) | set(MAILTO.findall(p.html))
        # An international number keeps the '+' of its link.
        phones = {e164(v) for v in re.findall(r'"tel:([+()\-0-9 ]+)"', p.html) + PHONE.findall(p.html)}
        addresses = ([prof.get(p.page_id)] if p.tier == 1 else []) + list(lst.get(p.page_id, ()))
        ev[p.page_id] = {
            "email": {v for v in emails if v.strip(" ")},
            "phone": {v for v in phones if v and v.strip(" ")},
            "address": {v for v in addresses if v is not None and v.strip(" ")},
        }
    used = waterfall(web, lambda pid: bool(ev[pid]["email"]))
    per_site = {}
    for pid, (site, _) in used.items():
        d = per_site.setdefault(site, {"email": set(), "phone": set(), "address": set()})
        for k in d:
            d[k] |= ev[pid][k]
    out = []
    for s in sites.itertuples():
        d = per_site.get(s.url, {"email": set(), "phone": set(), "address": set()})
        name = s.display_name if isinstance(s.display_name, str) else None
        out.append((s.site_id, name, s.url, tuple(sorted(d["email"])), tuple(sorted(d["phone"])), tuple(sorted(d["address"]))))
    return out


CASES = {
    "contact_evidence": (pages.contact_evidence, lambda s: list(evidence(load(s, "web_pages")))),
    "contact_waterfall": (pages.contact_waterfall, lambda s: waterfall_rows(load(s, "web_pages"))),
    "e164_phones": (pages.e164_phones, lambda s: e164_rows(load(s, "web_pages"))),
    "digits_only_phones": (pages.digits_only_phones, lambda s: digits_rows(load(s, "web_pages"))),
    "site_contacts": (pages.site_contacts, lambda s: site_rows(load(s, "web_pages"))),
    "contact_discovery_job": (pages.contact_discovery_job, discovery_rows),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_contacts_match_python_version(spark, name, scale):
    fn, expected = CASES[name]
    got = rows_of_spark(fn(spark, data_dir(scale)))
    want = [tuple(norm(v) for v in r) for r in expected(scale)]
    problem = diff(got, want)
    assert not problem, f"{name} at {scale}: {problem}"


def coverage_rows(scale):
    lists = {s.site_id: s.list_name for s in load(scale, "sites").itertuples()}
    out = {}
    for site_id, _, _, emails, phones, addresses in discovery_rows(scale):
        c = out.setdefault(lists[site_id], [0, 0, 0, 0, 0])
        c[0] += 1
        c[1] += bool(emails)
        c[2] += bool(phones)
        c[3] += bool(addresses)
        c[4] += not (emails or phones or addresses)
    return [(k, *v) for k, v in out.items()]


@pytest.mark.parametrize("scale", SCALES)
def test_contact_coverage_matches_python_version(spark, scale):
    got = rows_of_spark(pages.contact_coverage(spark, data_dir(scale)))
    want = [tuple(norm(v) for v in r) for r in coverage_rows(scale)]
    problem = diff(got, want)
    assert not problem, problem

"""Guide lines, sections and listings against plain Python versions."""

import re

import pandas as pd
import pytest

from feedloom.operators import guides as G
from tests.compare import data_dir, diff

LINE = "doc string, page int, block int, line int, record long, is_header boolean, profile string, first_section string, text string, label string, rest string"


def load(scale, name):
    return pd.read_parquet(f"{data_dir(scale)}/{name}.parquet")


def upper(text):
    return any(c.isupper() for c in text) and not any(c.islower() for c in text)


def opens(rule, spans, passing):
    bold = [s.flags == 20 and ":" not in s.text for s in spans]
    loud = [b and upper(s.text) for b, s in zip(bold, spans)]
    if rule == "A":
        return passing[0] and upper(spans[0].text)
    tests = {
        "B": bold,
        "C": loud,
        "D": [x or s.text == " " for x, s in zip(loud, spans)],
        "E": [s.flags == 20 or upper(s.text) or s.color == 12472091 for s in spans],
    }
    return all(passing) and all(tests[rule])


def lines_of(scale):
    spans, profiles = load(scale, "doc_spans"), {p.profile: p for p in load(scale, "guide_profiles").itertuples()}
    outside = spans[(spans.block_type != 0) | (spans.y0 < 52) | (spans.y1 > 762)]
    outside = set(zip(outside.doc, outside.page, outside.block))
    out = []
    for doc, guide in spans.groupby("doc"):
        parts = doc.split("_")
        profile = profiles.get("_".join(parts[1:-2]), profiles["other"])
        record, after_header = 0, False
        for (page, block, line), found in guide.groupby(["page", "block", "line"]):
            found = list(found.sort_values("span").itertuples())
            passing = [(doc, page, block) not in outside and s.color != 16777215 and profile.size_lo <= s.size <= profile.size_hi for s in found]
            first_failing = len(found) if all(passing) else passing.index(False)
            kept = [s.text for k, (s, ok) in enumerate(zip(found, passing)) if ok and (profile.skip_failing or k < first_failing)]
            if not kept:
                continue
            is_header = opens(profile.header_rule, found, passing) and not (after_header and profile.header_rule != "A")
            after_header = is_header
            record += is_header
            if record:
                text = re.sub(r"\s+", " ", re.sub(r"[^\x00-\x7f]", "", " ".join(kept))).strip()
                out.append((doc, page, block, line, record, is_header, text))
    return out


def test_records_and_listings(spark):
    # Made-up guide: a firm, its people, and a record that opens a section.
    names = ["Ann Lee", "LOUD CO", "Bob Ray", "VINYL CLUB", "Cy Fox", "The VINYL"]
    rows = [("g", 1, k, 0, k + 1, True, "x", "Start", name, None, "") for k, name in enumerate(names)]
    body = ["1 Main St 555-555-0199", "Email: a@b.c", "Gmail: d@e.f", "more", "Fax: none"]
    for k, text in enumerate(body, 1):
        label, _, rest = text.rpartition(": ")
        rows.append(("g", 1, 2, k, 3, False, "x", "Start", text, label or None, rest))
    lines = spark.createDataFrame(rows, LINE)
    marks = spark.createDataFrame([("x", 1, "VINYL", False, "Contains"), ("x", 0, "VINYL CLUB", True, "Equals")], "profile string, rank int, name string, whole_name boolean, section string")
    labels = spark.createDataFrame([("x", "Gmail", "email", 1), ("x", "Email", "email", 0), ("x", "Email", "contact", 0)], "profile string, label string, column_name string, rank int")
    records = G.guide_records(lines, marks)
    found = {r.name: (r.section, r.affiliation) for r in records.collect()}
    sections = ["Start", "Start", "Start", "Equals", "Equals", "Contains"]
    assert found == dict(zip(names, zip(sections, ["Start", "Start", "LOUD CO", "Equals", "VINYL CLUB", "Contains"])))
    bob = G.guide_listings(lines, records, labels).where("name = 'Bob Ray'").first()
    assert (bob.address, bob.phones, bob.email, bob.contact, bob.other) == ("1 Main St", ["555-555-0199"], "a@b.c d@e.f more", "a@b.c", {"Fax": "none"})

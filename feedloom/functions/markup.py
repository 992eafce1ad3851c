"""Regex extraction from page markup.

There is no DOM parser here: each field is the first (or every) match of a
pattern tied to the element's class. Patterns allow one level of nested
lists, which is what the landed pages carry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.text import col_, decode_entities

NOT_FOUND_MARKERS = ("Page not found", "404 Not Found")

# E-mail pattern of the project: one domain label, a dot, two or more
# letters (or '|'), not followed by a digit or a dot.
EMAIL = r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+\.[A-Za-z|]{2,}(?![\d.])\b"
# Quoted tel: targets, without leading '+' signs.
TEL = r'"tel:\+*([()\-0-9 ]+)"'
# The same with one '+', which marks an international number.
TEL_SIGNED = r'"tel:\+*?(\+?[()\-0-9 ]+)"'
# 3-3-4 digit numbers with optional +1 and 1 prefixes and parentheses.
PHONE = r"(?:\+1\s?)?(?:1[\s-]?)?\(?\d{3}\)?[\s-]\d{3}[\s-]\d{4}"
MAILTO = r'href="mailto:([^"]*)"'
HREF = r'<a\b[^>]*?\shref="([^"]*)"'


def is_missing_page(html, markers=NOT_FOUND_MARKERS) -> Column:
    h = col_(html)
    cond = F.lit(False)
    for m in markers:
        cond = cond | h.contains(m)
    return cond


def first_match(c, pattern: str, group: int = 1) -> Column:
    """First match of ``pattern`` (its group), NULL when there is none."""
    return F.get(F.regexp_extract_all(col_(c), F.lit(pattern), F.lit(group)), 0)


def all_matches(c, pattern: str, group: int = 1) -> Column:
    return F.coalesce(F.regexp_extract_all(col_(c), F.lit(pattern), F.lit(group)), F.array())


def strip_tags(c) -> Column:
    return F.regexp_replace(col_(c), r"<[^>]*>", "")


def element_text(c, tag: str, cls: str) -> Column:
    """Inner markup of the first ``<tag class="cls">`` element."""
    return first_match(c, f'(?s)<{tag}\\b[^>]*\\bclass="{cls}"[^>]*>(.*?)</{tag}>')


def element_texts(c, tag: str, cls: str) -> Column:
    return all_matches(c, f'(?s)<{tag}\\b[^>]*\\bclass="{cls}"[^>]*>(.*?)</{tag}>')


def attribute_of(c, tag: str, cls: str, attr: str) -> Column:
    """Value of ``attr`` on the first ``<tag class="cls">`` element."""
    return first_match(c, f'<{tag}\\b[^>]*\\bclass="{cls}"[^>]*?\\s{attr}="([^"]*)"')


def attribute_before_class(c, tag: str, cls: str, attr: str) -> Column:
    """Like :func:`attribute_of`, also when the attribute precedes the class."""
    after = attribute_of(c, tag, cls, attr)
    before = first_match(c, f'<{tag}\\b[^>]*?\\s{attr}="([^"]*)"[^>]*\\bclass="{cls}"')
    return F.coalesce(after, before)


def list_block(c, cls: str) -> Column:
    """Inner markup of the first ``<ul class="cls">`` list, one nested list allowed."""
    inner = r"(?:[^<]++|<(?!/?ul\b)|<ul\b[^>]*>(?:[^<]++|<(?!/?ul\b))*+</ul>)*+"
    return first_match(c, f'(?s)<ul\\b[^>]*\\bclass="{cls}"[^>]*>({inner})</ul>')


def text_of(c) -> Column:
    """Visible text of a markup fragment: tags dropped, entities decoded."""
    return decode_entities(strip_tags(c))

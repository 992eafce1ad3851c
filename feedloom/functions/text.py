"""Column expressions for text: cleaning, emoji removal, word and token counts.

Every function takes and returns a ``Column`` and stays inside the JVM, so the
expressions run in whole-stage generated code. The regular expressions are
written in the subset that Java and RE2 read the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property), spelled out so that every
# regex engine agrees on it.
WS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
# Word characters: Unicode letters, decimal digits and underscore.
WORD = r"\p{L}\p{Nd}_"

NON_BLANK = f"[^{WS}]"
WORD_RUN = f"[^{WS}]+"
# A token is a maximal run of word characters or any other single non-space character.
TOKEN = f"[{WORD}]+|[^{WORD}{WS}]"

# Code points removed as emoji and symbols: the union of the project's ranges.
EMOJI_CLASS = r"[\x{24C2}-\x{10FFFF}\x{200D}\x{231A}\x{23CF}\x{23E9}]"
NON_ASCII_CLASS = r"[^\x{00}-\x{7F}]"

# The twelve cleaning steps, in order, as (pattern, replacement) pairs after
# entity decoding. The mention class is the project's own: letters, the
# digits 0 and 9 and the en dash. The URL class holds the range '$' to '_'.
MENTION = "@[A-Za-z09–]+"
URL = r"https?://[a-zA-Z0-9$-_@.&+!*(),]+"
MD_LINK = r"\[(.*?)\]\((.*?)\)"


# Entities that browsers also read without their semicolon.
UNCLOSED_ENTITY = "&(amp|lt|gt|quot|nbsp)(?!;)"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_entities(c) -> Column:
    """Decode HTML character references (named and numeric) in the JVM."""
    c = col_(c)
    decoded = F.call_function(
        "java_method",
        F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"),
        F.regexp_replace(F.regexp_replace(c, UNCLOSED_ENTITY, "&$1;"), "&apos;", "'"),
    )
    return F.when(c.contains("&"), decoded).otherwise(c)


def clean_text(c) -> Column:
    """The project's twelve ordered text-cleaning steps; no trimming."""
    t = decode_entities(c)
    t = F.regexp_replace(t, MENTION, "")
    t = F.regexp_replace(t, "#", "")
    t = F.regexp_replace(t, URL, "")
    t = F.regexp_replace(t, ":", "")
    t = F.regexp_replace(t, "\n-", "")
    t = F.regexp_replace(t, "\n+", " ")
    t = F.regexp_replace(t, r"\+", "")
    t = F.regexp_replace(t, r"\[removed\]", "")
    t = F.regexp_replace(t, MD_LINK, "$1")
    t = F.regexp_replace(t, "&x200b;", "")
    t = F.regexp_replace(t, r"[\[\]]", "")
    return t


def strip_emoji(c) -> Column:
    return F.regexp_replace(col_(c), EMOJI_CLASS, "")


def strip_non_ascii(c) -> Column:
    return F.regexp_replace(col_(c), NON_ASCII_CLASS, "")


def word_count(c) -> Column:
    """Maximal runs of non-white-space characters; 0 for NULL or empty text."""
    return F.coalesce(F.regexp_count(col_(c), F.lit(WORD_RUN)), F.lit(0)).cast("int")


def token_count(c) -> Column:
    """Declared approximation of a subword token count (see ``TOKEN``)."""
    return F.coalesce(F.regexp_count(col_(c), F.lit(TOKEN)), F.lit(0)).cast("int")


def has_text(c) -> Column:
    """True when the text holds at least one non-white-space character."""
    return F.coalesce(col_(c).rlike(NON_BLANK), F.lit(False))


def truncate_tokens(c, k: int) -> Column:
    """Shortest prefix holding the first ``k`` tokens; the whole text when it has fewer."""
    c = col_(c)
    k = max(0, int(k))
    if k == 0:
        return F.when(c.isNotNull(), F.lit(""))
    spaced = F.regexp_extract_all(c, F.lit(f"[{WS}]*(?:{TOKEN})"), F.lit(0))
    prefix = F.array_join(F.slice(spaced, 1, k), "")
    return F.when(token_count(c) <= k, c).otherwise(prefix)


def nullif_blank(c) -> Column:
    """NULL for NULL or empty strings."""
    c = col_(c)
    return F.when(c != "", c)


def combine_title_body(title, body, mode: str) -> Column:
    """'title: body' in three modes.

    ``skip_empty`` joins the non-empty parts; ``body_as_empty`` takes a NULL
    body as ''; ``strict`` is NULL when either part is NULL.
    """
    t, b = col_(title), col_(body)
    if mode == "skip_empty":
        te, be = nullif_blank(t), nullif_blank(b)
        return F.when(te.isNotNull() & be.isNotNull(), F.concat(te, F.lit(": "), be)).otherwise(
            F.coalesce(te, be)
        )
    if mode == "body_as_empty":
        return F.concat(t, F.lit(": "), F.coalesce(b, F.lit("")))
    if mode == "strict":
        return F.concat(t, F.lit(": "), b)
    raise ValueError(f"unknown mode {mode!r}")


#: Letters whose lower case is not what they equal when case is ignored, and those they equal.
ODD_LETTERS = "\u00b5\u017f\u0345\u03c2\u03d0\u03d1\u03d5\u03d6\u03f0\u03f1\u03f5\u1c80\u1c81\u1c82\u1c83\u1c84\u1c85\u1c86\u1c87\u1c88\u1e9b\u1fbe"
EQUAL_LETTERS = "μsισβθφπκρεвдосттъѣꙋṡι"
#: The dotted capital I equals no other letter; a letter without case stands for it, as its lower case would be two characters.
DOTTED_I, SIDEWAYS_I = "\u0130", "\ua7f7"


def fold_case(text) -> Column:
    """Text in which letters are the same if Unicode's simple case folding makes them so."""
    c = col_(text)
    plain = F.lower(F.replace(c, F.lit(DOTTED_I), F.lit(SIDEWAYS_I)))
    # Plain ASCII has none of these letters, and its length tells it without a look at each letter.
    return F.when(F.octet_length(c) == F.length(c), F.lower(c)).otherwise(F.translate(plain, ODD_LETTERS, EQUAL_LETTERS))


def squeeze(text) -> Column:
    """Every run of white space as one space."""
    return F.regexp_replace(col_(text), f"[{WS}]+", " ")


def words(text) -> Column:
    """All maximal runs of word characters, in order."""
    return F.regexp_extract_all(col_(text), F.lit(f"[{WORD}]++"), F.lit(0))


def spaced_words(text) -> Column:
    """The same words, each with what stands between it and the next."""
    return F.regexp_extract_all(col_(text), F.lit(f"[{WORD}]++[^{WORD}]*+"), F.lit(0))


def joined_words(spaced) -> Column:
    """The phrase that some neighbouring ``spaced_words`` make."""
    return F.regexp_replace(F.array_join(spaced, ""), f"[^{WORD}]++$", "")

"""Column expressions for text rules shared by many jobs.

Spark's ``trim`` removes only spaces, so the trims here strip the full set of
Unicode white space instead, and the collapsing rules distinguish ASCII white space
(HTML text) from Unicode white space (stored names).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters plus the byte-order mark, as a regex class.
UNICODE_SPACE = "[\\t\\n\\u000B\\f\\r \\u0085\\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000\\uFEFF]"
# ASCII white space as HTML defines it: tab, line feed, form feed, carriage return, space.
ASCII_SPACE = "[\\t\\n\\f\\r ]"


def utrim(c: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(c, f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def collapse_unicode_space(c: Column) -> Column:
    return F.regexp_replace(c, f"{UNICODE_SPACE}+", " ")


def fold_name(c: Column) -> Column:
    """Trim, collapse inner white space to one space and lower-case (Unicode rules)."""
    return F.lower(collapse_unicode_space(utrim(c)))


def record_id_of(url: Column, host: str = "records.example.org") -> Column:
    """Digits after the last ``<host>/record/`` that a digit follows; null when the url is invalid.

    The url must hold at least one character before the host.  Matching is
    case-sensitive and leading zeros are kept.
    """
    escaped = host.replace(".", "\\.")
    pattern = f"(?s)^.+{escaped}/record/([0-9]+)"
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, 1))


def iso_date(text: Column) -> Column:
    """Trimmed ``yyyy-MM-dd`` text as a date; anything else (or an impossible date) gives null."""
    t = utrim(text)
    return F.when(t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))

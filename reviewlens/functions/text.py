"""Column functions for text: cleaning and list-literal checks."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that stay in cleaned text, each by itself: Java looks such a list up in a table, but
#: tries ranges and classes of characters one after the other, for every character of a text.
CLEAN_CHARACTERS = string.ascii_lowercase + string.digits + r" \t\n\x0B\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim outer spaces, lower-case, then delete all but ASCII letters, digits and white space.

    Trimming happens before deletion, so '! !' becomes a single space and
    accented letters vanish.
    """
    trimmed = F.trim(_col(c))
    return F.regexp_replace(F.lower(trimmed), f"[^{CLEAN_CHARACTERS}]", "")


def has_clean_text(c: Column | str) -> Column:
    """True when :func:`clean_text` leaves anything of the text; looks no further than the first character that stays."""
    return F.lower(F.trim(_col(c))).rlike(r"[a-z0-9\s]")


def is_list_like(c: Column | str) -> Column:
    """True when the text starts with '[' and ends with ']' and has no line break."""
    s = _col(c)
    return s.startswith("[") & s.endswith("]") & ~s.contains("\n") & ~s.contains("\r")


def list_or_null(c: Column | str) -> Column:
    """True for NULL or list-like text: the catalog's well-formed list columns."""
    s = _col(c)
    return s.isNull() | is_list_like(s)

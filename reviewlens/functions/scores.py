"""Column functions for star scores and sentiment labels.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A number in decimal notation, exponent allowed.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Score text trimmed of surrounding white space and read as a double.

    Only decimal numbers count: other text, such as ``NaN``, ``Infinity`` or ``5d``,
    and numbers too large for a double, such as ``1e999``, give NULL; nothing raises.
    """
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    number = trimmed.try_cast("double")
    return F.when(trimmed.rlike(DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_score(c: Column | str) -> Column:
    """Integer star score: the decimal value truncated toward zero, NULL for junk."""
    return parse_decimal(c).try_cast("int")


def rating_label(score: Column | str, bad_below: float = 3, good_above: float = 4) -> Column:
    """'bad' below ``bad_below``, 'good' above ``good_above``, else 'average'; NULL is 'unknown'."""
    s = _col(score)
    return (
        F.when(s.isNull(), F.lit("unknown"))
        .when(s < F.lit(bad_below), F.lit("bad"))
        .when(s > F.lit(good_above), F.lit("good"))
        .otherwise(F.lit("average"))
    )


def polarity_label(polarity: Column | str, threshold: float = 0.3) -> Column:
    """'positive' at ``threshold`` or more, 'negative' at minus that or less, else 'neutral'."""
    p = _col(polarity)
    return (
        F.when(p >= F.lit(threshold), F.lit("positive"))
        .when(p <= F.lit(-threshold), F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


def weighted_score(als: Column | str, content: Column | str, w_als: float = 0.3, w_content: float = 0.7) -> Column:
    """Linear blend of a collaborative and a content score; a missing score counts as 0."""
    a = F.coalesce(_col(als).cast("double"), F.lit(0.0))
    c = F.coalesce(_col(content).cast("double"), F.lit(0.0))
    return F.lit(w_als) * a + F.lit(w_content) * c

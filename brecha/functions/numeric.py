"""Ratios and the two rounding rules used by the report and the alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_minus_one(num, den) -> Column:
    """``num / den - 1``; null when ``den`` is 0 or null (never raises under ANSI)."""
    return F.try_divide(_col(num), _col(den)) - F.lit(1.0)


def nan_to_null(c) -> Column:
    """NaN -> null, so that comparisons such as ``> 0.45`` do not see NaN as large."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round_half_even_2(c) -> Column:
    """Round to 2 decimals as ``rint(x * 100) / 100``: x*100 to the nearest integer, halves to even.

    This is the report's rule (vectorised column rounding).
    """
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def round_nearest_2(c) -> Column:
    """Round to the 2-decimal number nearest the double's exact binary value.

    This is the alerts' rule (scalar float rounding): 2.675 is stored as
    2.67499999..., so it rounds to 2.67. ``format_number`` formats the exact
    value with half-even rounding; the thousands separators are removed again.
    """
    c = _col(c)
    text = F.regexp_replace(F.format_number(c, 2), ",", "")
    return F.when(F.isnan(c), c).otherwise(text.cast("double"))


def two_decimals_text(c) -> Column:
    """The alert rounding as text with exactly two decimals, e.g. ``1.50``."""
    return F.regexp_replace(F.format_number(_col(c), 2), ",", "")

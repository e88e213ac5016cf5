"""Display text for report cells.

The document report prints keys, dates and amounts as text.  These helpers
stay JVM-side column expressions so formatting runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_key(key: Column | str) -> Column:
    """An integer key as its decimal digits; null as the empty string."""
    return F.coalesce(_col(key).cast("string"), F.lit(""))


def format_date(date: Column | str) -> Column:
    """A date as ``YYYY-MM-DD``; null as the empty string."""
    return F.coalesce(F.date_format(_col(date), "yyyy-MM-dd"), F.lit(""))


def trim_decimal(amount: Column | str) -> Column:
    """An exact decimal with trailing fractional zeros removed.

    ``90.0000`` gives ``90``, ``18.5000`` gives ``18.5`` and ``0.5000`` gives
    ``0.5``; the point goes when no fraction is left.  Values without a point
    are left alone.  Null gives the empty string.
    """
    text = _col(amount).cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
    return F.coalesce(F.when(text.contains("."), trimmed).otherwise(text), F.lit(""))


def format_line(template: str, *columns: Column | str) -> Column:
    """``printf``-style line of the given columns, e.g. ``%s --- %d``."""
    return F.format_string(template, *[_col(c) for c in columns])

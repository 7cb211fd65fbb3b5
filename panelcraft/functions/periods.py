"""Quarter and month labels.

Quarters are text ``YYYY-Qn`` and months ``YYYY-MM``; both sort correctly as text.
For arithmetic a quarter maps to the ordinal ``year * 4 + quarter - 1``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def year_of(period: Column | str) -> Column:
    """Year of a ``YYYY-Qn`` or ``YYYY-MM`` label."""
    return F.substring(_c(period), 1, 4).cast("int")


def quarter_of(period: Column | str) -> Column:
    """Quarter number of a ``YYYY-Qn`` label."""
    return F.substring(_c(period), 7, 1).cast("int")


def quarter_ordinal(period: Column | str) -> Column:
    """``year * 4 + quarter - 1`` of a ``YYYY-Qn`` label."""
    return year_of(period) * 4 + quarter_of(period) - 1


def quarter_label(ordinal: Column | str) -> Column:
    """Inverse of :func:`quarter_ordinal`."""
    o = _c(ordinal)
    return F.format_string("%d-Q%d", F.floor(o / 4).cast("int"), (o % 4 + 1).cast("int"))


def month_label(year: Column | str, month: Column | str) -> Column:
    return F.format_string("%04d-%02d", _c(year).cast("int"), _c(month).cast("int"))


def month_of(period_month: Column | str) -> Column:
    """Month number of a ``YYYY-MM`` label."""
    return F.substring(_c(period_month), 6, 2).cast("int")


def quarter_of_month(period_month: Column | str) -> Column:
    """Quarter number of a ``YYYY-MM`` label: (month - 1) div 3 + 1."""
    return ((month_of(period_month) - 1) / 3).cast("int") + 1

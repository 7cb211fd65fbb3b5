"""Value cleaning and classification expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def plain_number(text: Column | str, strip_commas: bool = True) -> Column:
    """Double of a trimmed text cell if it is a plain decimal number, else NULL.

    ``try_cast`` alone would accept ``NaN``, ``Infinity`` and ``1d``; the pattern check keeps
    those out so no NaN enters the panels.
    """
    t = F.trim(_c(text).cast("string"))
    if strip_commas:
        t = F.regexp_replace(t, ",", "")
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def clean_name(text: Column | str) -> Column:
    """No-break spaces made spaces, white-space runs collapsed to one space, trimmed."""
    t = F.regexp_replace(_c(text), "[\\s\\u00a0\\u2007\\u202f]+", " ")
    return F.trim(t)


def label_key(text: Column | str) -> Column:
    """Lower-cased text with every character other than a-z and 0-9 removed."""
    return F.regexp_replace(F.lower(_c(text)), "[^a-z0-9]", "")


def normalized_code(code: Column | str) -> Column:
    """Industry code trimmed, without ``*``, left-padded with zeros to 8 when shorter."""
    c = F.regexp_replace(F.regexp_replace(_c(code), "^\\s+|\\s+$", ""), "\\*", "")
    return F.when(F.length(c) < 8, F.lpad(c, 8, "0")).otherwise(c)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``, NULL when either is NULL or the denominator is 0."""
    return F.try_divide(_c(num), F.nullif(_c(den), F.lit(0.0)))


def sign_case(quantity: Column | str, price: Column | str) -> Column:
    """Sign case of a quantity and price growth pair."""
    q, p = _c(quantity), _c(price)
    return (
        F.when(q.isNull() | p.isNull() | (q == 0) | (p == 0), "zero_component")
        .when((q > 0) & (p > 0), "both_positive")
        .when((q < 0) & (p < 0), "both_negative")
        .when((q < 0) & (p > 0), "neg_num_pos_den")
        .otherwise("pos_num_neg_den")
    )

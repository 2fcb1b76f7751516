"""Association-rule measures written as Spark Column expressions over basket counts.

Every measure is a function of four counts: ``n`` baskets, ``a`` baskets holding the
antecedent, ``c`` baskets holding the consequent and ``j`` baskets holding both.  Working
from counts (rather than from already-divided supports) keeps thresholds exact: a
comparison such as ``lift >= 1`` becomes ``j * n >= a * c`` on integers, so a rule that sits
exactly on a bound is never lost to floating-point rounding.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"

# Names of the measures, in the order rule tables list them.
RULE_MEASURES = (
    "antecedent_support",
    "consequent_support",
    "support",
    "confidence",
    "lift",
    "leverage",
    "conviction",
    "zhangs_metric",
)


def _exact(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(EXACT)


def as_fraction(value) -> Fraction:
    """Turn a threshold such as ``0.0015`` into the exact ratio it names (3/2000)."""
    if isinstance(value, Fraction):
        return value
    return Fraction(str(value))


def _lit_int(value: int) -> Column:
    return F.lit(str(int(value))).cast(EXACT)


def ratio_compare(numerator: Column, denominator: Column, threshold, op: str) -> Column:
    """Exact test of ``numerator / denominator <op> threshold`` for non-negative denominators.

    ``threshold`` is read as a decimal ratio ``p / q`` and the test is done as
    ``q * numerator <op> p * denominator`` in 38-digit decimals, so it never rounds.
    """
    t = as_fraction(threshold)
    left = _exact(numerator) * _lit_int(t.denominator)
    right = _exact(denominator) * _lit_int(t.numerator)
    return {
        ">=": left >= right,
        ">": left > right,
        "<=": left <= right,
        "<": left < right,
        "==": left == right,
    }[op]


def count_at_least(count: Column, n: Column, share) -> Column:
    """``count / n >= share``, exactly: a count on the bound is kept."""
    return ratio_compare(count, n, share, ">=")


def association_strength(n: Column, a: Column, c: Column, j: Column) -> Column:
    """Exact ``j*n - a*c``: positive for a positive association, 0 for independence."""
    return _exact(j) * _exact(n) - _exact(a) * _exact(c)


def zhang_denominator(n: Column, a: Column, c: Column, j: Column) -> Column:
    """Exact ``max(j*(n - a), a*(c - j))``."""
    return F.greatest(_exact(j) * (_exact(n) - _exact(a)), _exact(a) * (_exact(c) - _exact(j)))


def rule_measures(n: Column, a: Column, c: Column, j: Column) -> dict[str, Column]:
    """All eight measures as double columns.

    * support ``j/n``, antecedent_support ``a/n``, consequent_support ``c/n``
    * confidence ``j/a`` (null when ``a = 0``)
    * lift ``j*n / (a*c)`` (null when ``a`` or ``c`` is 0)
    * leverage ``(j*n - a*c) / n^2``
    * conviction ``a*(n - c) / (n*(a - j))``; +Infinity when ``j = a > 0``, null when ``a = 0``
    * zhangs_metric ``(j*n - a*c) / max(j*(n - a), a*(c - j))``; 0 when the denominator is 0,
      null when ``a`` or ``c`` is 0
    """
    nd, ad, cd, jd = (x.cast("double") for x in (n, a, c, j))
    nd = F.nullif(nd, F.lit(0.0))  # without baskets no share is defined
    sides_present = (a > 0) & (c > 0)
    strength = association_strength(n, a, c, j)
    zden = zhang_denominator(n, a, c, j)
    return {
        "antecedent_support": ad / nd,
        "consequent_support": cd / nd,
        "support": jd / nd,
        "confidence": F.when(a > 0, jd / ad),
        "lift": F.when(sides_present, (jd * nd) / (ad * cd)),
        "leverage": strength.cast("double") / (nd * nd),
        "conviction": F.when(a <= 0, F.lit(None).cast("double"))
        .when(j == a, F.lit(float("inf")))
        .otherwise((ad * (nd - cd)) / (nd * (ad - jd))),
        "zhangs_metric": F.when(~sides_present, F.lit(None).cast("double"))
        .when(zden == 0, F.lit(0.0))
        .otherwise(strength.cast("double") / zden.cast("double")),
    }


def lift_at_least(n: Column, a: Column, c: Column, j: Column, threshold) -> Column:
    """``lift >= threshold`` on exact counts; false when a side never occurs."""
    t = as_fraction(threshold)
    return (a > 0) & (c > 0) & (
        _exact(j) * _exact(n) * _lit_int(t.denominator)
        >= _exact(a) * _exact(c) * _lit_int(t.numerator)
    )


def lift_above(n: Column, a: Column, c: Column, j: Column, threshold) -> Column:
    """``lift > threshold`` on exact counts."""
    t = as_fraction(threshold)
    return (a > 0) & (c > 0) & (
        _exact(j) * _exact(n) * _lit_int(t.denominator)
        > _exact(a) * _exact(c) * _lit_int(t.numerator)
    )


def confidence_at_least(a: Column, j: Column, threshold) -> Column:
    """``confidence >= threshold``: ``j >= threshold * a`` exactly; false when ``a = 0``."""
    return (a > 0) & ratio_compare(j, a, threshold, ">=")


def zhang_above(n: Column, a: Column, c: Column, j: Column, threshold) -> Column:
    """``zhangs_metric > threshold`` on exact counts (a zero denominator means a metric of 0)."""
    t = as_fraction(threshold)
    zden = zhang_denominator(n, a, c, j)
    strength = association_strength(n, a, c, j)
    positive_den = (zden > 0) & (
        strength * _lit_int(t.denominator) > zden * _lit_int(t.numerator)
    )
    zero_den = (zden == 0) & F.lit(0 > t)
    return (a > 0) & (c > 0) & (positive_den | zero_den)


def direction(n: Column, a: Column, c: Column, j: Column) -> Column:
    """'positive', 'independent' or 'negative' by the sign of ``j*n - a*c``."""
    s = association_strength(n, a, c, j)
    return F.when(s > 0, "positive").when(s == 0, "independent").otherwise("negative")


def lift_order(a: Column, c: Column, j: Column) -> Column:
    """A number that orders rules over the same baskets exactly as their lifts do.

    ``j / (a*c)`` to 29 digits, which tells any two such ratios apart while ``a*c`` is below 10^14.
    """
    return _exact(j) * _lit_int(10**29) / (_exact(a) * _exact(c))


def chi_square(n: Column, a: Column, c: Column, j: Column) -> Column:
    """Pearson's statistic of two items' independence; null when either is in every basket or in none."""
    strength = association_strength(n, a, c, j).cast("double")
    nd, ad, cd = (x.cast("double") for x in (n, a, c))
    return nd * strength * strength / F.nullif(ad * cd * (nd - ad) * (nd - cd), F.lit(0.0))

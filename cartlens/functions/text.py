"""Small column helpers for rounding, labels and strict date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves to even, as ``rint(x * 10^d) / 10^d``.

    Spark's ``round`` rounds halves up and ``bround`` rounds the decimal text of the value,
    so both differ from rounding the binary double (0.0625 -> 0.062, 0.5015 -> 0.501).
    Infinity and null pass through.
    """
    scale = float(10**digits)
    return F.when(F.isnan(col) | (F.abs(col) == float("inf")), col).otherwise(
        F.rint(col * F.lit(scale)) / F.lit(scale)
    )


def side_label(side: Column, sep: str = ", ") -> Column:
    """One readable label for a rule side: its items sorted (binary order) and joined."""
    return F.array_join(F.array_sort(side), sep)


def strict_date(text: Column, pattern: str = "dd-MM-yyyy", shape: str = r"^\d{2}-\d{2}-\d{4}$") -> Column:
    """Parse a date written exactly as ``pattern``; null for any other text or a non-date.

    The regular expression enforces the digit counts (``7-5-2024`` is rejected) and
    ``try_to_date`` rejects calendar errors such as ``31-02-2025``.
    """
    return F.when(text.rlike(shape), F.try_to_date(text, pattern))


def whole_number(text: Column) -> Column:
    """A whole number written in digits, with an optional minus, as bigint; null for anything else."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))


def wall_clock(text: Column, pattern: str) -> Column:
    """A time written exactly as ``pattern``, as a timestamp without zone; null for anything else.

    The text is read as if in UTC, which has no clock changes, so no hour is moved or refused,
    whatever the session's time zone.
    """
    instant = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{pattern} xx"))
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)

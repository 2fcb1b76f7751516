"""Column expressions shared by the operators: rule measures, exact thresholds, rounding."""

from cartlens.functions.metrics import (
    RULE_MEASURES,
    association_strength,
    confidence_at_least,
    count_at_least,
    direction,
    lift_above,
    lift_at_least,
    ratio_compare,
    rule_measures,
    zhang_above,
)
from cartlens.functions.text import round_half_even, side_label, strict_date

__all__ = [
    "RULE_MEASURES",
    "association_strength",
    "confidence_at_least",
    "count_at_least",
    "direction",
    "lift_above",
    "lift_at_least",
    "ratio_compare",
    "round_half_even",
    "rule_measures",
    "side_label",
    "strict_date",
    "zhang_above",
]

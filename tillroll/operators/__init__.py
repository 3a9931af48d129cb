"""Domain-free relational building blocks composed from built-in DataFrame operations."""

from tillroll.operators.intervals import overlapping_pairs
from tillroll.operators.latest import latest_per_key
from tillroll.operators.months import carry_forward_months, month_sequence, spread_months
from tillroll.operators.ranking import keep_top, weighted_rank

__all__ = [
    "carry_forward_months",
    "keep_top",
    "latest_per_key",
    "month_sequence",
    "overlapping_pairs",
    "spread_months",
    "weighted_rank",
]

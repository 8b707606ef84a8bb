"""Column expressions shared by the operators and plans."""

from pricewell.functions.columns import (
    exact_mean_rounded,
    month_ordinal,
    pct_change,
    pearson_r,
    round_half_away,
    strip_space_separators,
)
from pricewell.functions.formatting import price_label, signed_pct_label

__all__ = [
    "price_label",
    "signed_pct_label",
    "exact_mean_rounded",
    "month_ordinal",
    "pct_change",
    "pearson_r",
    "round_half_away",
    "strip_space_separators",
]

"""Display labels for dashboards: signed percentages and prices.

The number is rounded half away from zero first (as everywhere else), then
formatted, so a label never disagrees with the rounded value it shows.
Missing values read ``n/a``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewell.functions.columns import round_half_away

MISSING = "n/a"


def signed_pct_label(col: Column, decimals: int = 1) -> Column:
    """``+2.9%`` / ``-0.4%`` / ``n/a``."""
    rounded = round_half_away(col, decimals) + F.lit(0.0)
    text = F.concat(F.format_string(f"%+.{decimals}f", rounded), F.lit("%"))
    return F.when(col.isNull(), F.lit(MISSING)).otherwise(text)


def price_label(col: Column, currency: str = "RM", decimals: int = 2) -> Column:
    """``RM 3.47`` / ``n/a``."""
    rounded = round_half_away(col, decimals) + F.lit(0.0)
    text = F.concat(F.lit(f"{currency} "), F.format_string(f"%.{decimals}f", rounded))
    return F.when(col.isNull(), F.lit(MISSING)).otherwise(text)

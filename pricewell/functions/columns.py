"""Column helpers with exactly specified numeric semantics.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql.window import WindowSpec
from pyspark.sql import functions as F

# Unicode space separators (general category Zs) at either end of a string.
# Tabs and other control characters are not separators and are kept. \z is the
# absolute end of input, so a trailing line break is never skipped over.
_EDGE_SPACES = r"^\p{Zs}+|\p{Zs}+\z"
# The same category as characters, derived from the Unicode database.
SPACE_SEPARATORS = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Zs"]


def round_half_away(col: Column, decimals: int) -> Column:
    """Round to ``decimals`` places, halves away from zero.

    The value is scaled first and rounded to a whole number, then scaled back.
    Rounding the scaled double avoids the binary-representation surprises of
    rounding at a decimal position directly (1.005 is stored below 1.005).
    """
    scale = float(10**decimals)
    return F.round(col * F.lit(scale), 0) / F.lit(scale)


def pct_change(value: Column, base: Column) -> Column:
    """Percent change ``100 * (value / base - 1)`` in double; NULL for a zero base."""
    return F.lit(100.0) * (F.try_divide(value, base) - F.lit(1.0))


def date_or_null(col: Column) -> Column:
    """Parse date text of the form yyyy-MM-dd; NULL for anything else."""
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}\z"), col.try_cast("date"))


def strict_date(col: Column) -> Column:
    """Parse date text of the form yyyy-MM-dd; NULL stays NULL and anything else fails the job.

    The failure does not depend on the session's ANSI setting, so a malformed
    date can never slip through as a missing one.
    """
    parsed = date_or_null(col)
    invalid = F.raise_error(F.concat(F.lit("invalid date: "), col)).cast("date")
    return F.when(col.isNull(), F.lit(None).cast("date")).when(parsed.isNull(), invalid).otherwise(parsed)


def month_ordinal(date_col: Column) -> Column:
    """Months since year 0 (``year * 12 + month``); consecutive months differ by 1."""
    return (F.year(date_col) * F.lit(12) + F.month(date_col)).cast("long")


def strip_space_separators(col: Column) -> Column:
    """Remove leading and trailing Unicode space separators (incl. no-break space).

    Most values have none, so the regular expression only runs on values whose
    first or last character is a separator; the test is two one-character
    substrings and a set lookup.
    """
    edge = F.substring(col, 1, 1).isin(SPACE_SEPARATORS) | F.substring(col, -1, 1).isin(SPACE_SEPARATORS)
    return F.when(edge, F.regexp_replace(col, _EDGE_SPACES, "")).otherwise(col)


def exact_mean_rounded(
    col: Column, input_decimals: int = 2, output_decimals: int = 3, window: WindowSpec | None = None
) -> Column:
    """Aggregate: exact mean of values with ``input_decimals`` places, rounded half away.

    Values are summed as whole numbers of their smallest unit, so the sum does
    not depend on the order in which partial sums meet. The quotient is rounded
    with integer arithmetic: ``floor((2|S|k + n) / 2n)`` with the sign of ``S``.
    NULL when no value is present. With ``window`` it is a window function.
    """
    units = F.round(col * F.lit(float(10**input_decimals)), 0).cast("long")
    total = F.sum(units)
    n = F.count(col)
    if window is not None:
        total, n = total.over(window), n.over(window)
    shift = 10 ** (output_decimals - input_decimals)
    numerator = F.lit(2) * F.abs(total) * F.lit(shift) + n
    quotient = F.floor(numerator / (F.lit(2) * n))
    return F.when(n > 0, F.signum(total) * quotient / F.lit(float(10**output_decimals)))


def pearson_r(x: Column, y: Column, decimals: int = 6) -> Column:
    """Aggregate: Pearson correlation over rows where both values are present.

    Sample covariance divided by the product of the sample standard deviations,
    rounded half away from zero. NULL for fewer than two pairs or a constant side.
    """
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x)
    ys = F.when(both, y)
    n = F.count(xs)
    constant = (F.min(xs) == F.max(xs)) | (F.min(ys) == F.max(ys))
    r = F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
    return F.when((n >= 2) & ~constant, round_half_away(r, decimals))


def pair_count(x: Column, y: Column) -> Column:
    """Aggregate: number of rows where both values are present."""
    return F.count(F.when(x.isNotNull() & y.isNotNull(), F.lit(1)))

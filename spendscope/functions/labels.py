"""Ratios, status bands and display labels as Column expressions.

Ratios divide as doubles with ``try_divide``, so a zero denominator never
raises under ANSI mode, and bands are judged on the unrounded ratio.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EM_DASH = "—"

CURRENCY_SYMBOLS = {"USD": "$", "JPY": "¥"}


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def growth(current: Column, previous: Column) -> Column:
    """current / previous - 1 when previous > 0, else NULL."""
    return F.when(previous > 0, F.try_divide(current.cast("double"), previous.cast("double")) - F.lit(1.0))


def achievement(actual: Column, budget: Column) -> Column:
    """actual / budget when budget > 0, else NULL."""
    return F.when(budget > 0, F.try_divide(actual.cast("double"), budget.cast("double")))


def period_band(ratio_col: Column) -> Column:
    """'met' from 1.0, 'near' from 0.8, else 'behind'; NULL counts as 0."""
    r = F.coalesce(ratio_col, F.lit(0.0))
    return F.when(r >= 1.0, "met").when(r >= 0.8, "near").otherwise("behind")


def monthly_band(actual: Column, budget: Column) -> Column:
    """Band of a month: 'no_budget' without a budget; a zero budget bands by the
    sign of the actual; otherwise the period thresholds on actual / budget."""
    r = F.try_divide(actual.cast("double"), F.when(budget != 0, budget.cast("double")))
    return (
        F.when(budget.isNull(), "no_budget")
        .when(budget == 0, F.when(actual > 0, "met").when(actual < 0, "behind").otherwise("no_budget"))
        .when(r >= 1.0, "met")
        .when(r >= 0.8, "near")
        .otherwise("behind")
    )


def capped_progress(ratio_col: Column, cap: float = 1.2) -> Column:
    """Progress in percent: NULL counts as 0, capped at ``cap``, no lower bound."""
    return F.least(F.coalesce(ratio_col, F.lit(0.0)), F.lit(cap)) * F.lit(100.0)


def money_label(amount: Column, currency: str) -> Column:
    """Currency symbol, then the amount rounded half-to-even to a whole number
    with comma separators; a minus sign follows the symbol."""
    return F.concat(F.lit(CURRENCY_SYMBOLS[currency]), F.format_number(amount, 0))


def percent_text(ratio_col: Column) -> Column:
    """ratio * 100 with one decimal (half to even), no thousands separators."""
    return F.call_function("format_number", ratio_col * F.lit(100.0), F.lit("0.0"))


def percent_label(ratio_col: Column, suffix: str = "%") -> Column:
    """Percentage with one decimal and a suffix; NULL and exact 0 show a dash."""
    return F.when(ratio_col.isNull() | (ratio_col == 0), F.lit(EM_DASH)).otherwise(
        F.concat(percent_text(ratio_col), F.lit(suffix))
    )

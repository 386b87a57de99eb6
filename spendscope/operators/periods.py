"""Period-to-date totals against the prior year and the monthly budget.

All periods are answered from one scan: each period contributes conditional
sums (current and prior-year range) to a single aggregate, which Spark
combines map-side, and the result is unpivoted to one row per period.
Budget months are summed the same way over the budget table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope import schemas
from spendscope.functions import dates, labels


@dataclass(frozen=True)
class Period:
    name: str
    start: dt.date
    end: dt.date

    @property
    def prev_start(self) -> dt.date:
        return dates.shift_years(self.start, -1)

    @property
    def prev_end(self) -> dt.date:
        return dates.shift_years(self.end, -1)


def reporting_periods(as_of: dt.date, modes: tuple[str, ...] = dates.PERIOD_MODES) -> list[Period]:
    """Month-, quarter- and year-to-date periods ending on ``as_of``."""
    return [Period(m, dates.period_start(as_of, m), as_of) for m in modes]


def covering_range(periods: list[Period]) -> tuple[dt.date, dt.date]:
    """Smallest local-day range holding every current and prior-year range."""
    return (min(p.prev_start for p in periods), max(p.end for p in periods))


def _in(day: Column, start: dt.date, end: dt.date) -> Column:
    return day.between(dates.date_lit(start), dates.date_lit(end))


def _sum_money(cond: Column, value: str) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0)).cast(schemas.MONEY)


def period_spend_wide(
    rows: DataFrame,
    periods: list[Period],
    values: dict[str, str],
    group_cols: tuple[str, ...] = (),
    day_col: str = "local_date",
) -> DataFrame:
    """One aggregate holding, per period ``i`` and ``suffix -> column`` in
    ``values``, the current-range sum ``c{i}_{suffix}`` and the prior-year sum
    ``p{i}_{suffix}``. Sums skip NULLs and are 0 when no row is in range."""
    day = F.col(day_col)
    aggs = []
    for i, p in enumerate(periods):
        for suffix, col in values.items():
            aggs.append(_sum_money(_in(day, p.start, p.end), col).alias(f"c{i}_{suffix}"))
            aggs.append(_sum_money(_in(day, p.prev_start, p.prev_end), col).alias(f"p{i}_{suffix}"))
    return rows.groupBy(*group_cols).agg(*aggs)


def unpivot_periods(
    wide: DataFrame, periods: list[Period], values: dict[str, str], group_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Turn ``period_spend_wide`` output into one row per group and period with
    period, start_date, end_date, current_<suffix> and previous_<suffix>."""
    structs = []
    for i, p in enumerate(periods):
        fields = [
            F.lit(p.name).alias("period"),
            dates.date_lit(p.start).alias("start_date"),
            dates.date_lit(p.end).alias("end_date"),
        ]
        for suffix in values:
            fields.append(F.col(f"c{i}_{suffix}").alias(f"current_{suffix}"))
            fields.append(F.col(f"p{i}_{suffix}").alias(f"previous_{suffix}"))
        structs.append(F.struct(*fields))
    return wide.select(*group_cols, F.inline(F.array(*structs)))


def period_spend(
    rows: DataFrame,
    periods: list[Period],
    values: dict[str, str],
    group_cols: tuple[str, ...] = (),
    day_col: str = "local_date",
) -> DataFrame:
    """One row per group and period with ``current_<suffix>`` and
    ``previous_<suffix>`` for each ``suffix -> column`` in ``values``, from a
    single conditional aggregate."""
    wide = period_spend_wide(rows, periods, values, group_cols, day_col)
    return unpivot_periods(wide, periods, values, group_cols)


def month_index(year: Column, month: Column) -> Column:
    return year * F.lit(12) + (month - F.lit(1))


def budget_in_range(budget: DataFrame, periods: list[Period], value: str = "partner_cost_usd") -> DataFrame:
    """Whole-month budget per period: every month from the start's month to the
    end's month (across a year boundary when the range crosses one); 0 when
    none. Lines with a month outside 1..12 are ignored."""
    valid = budget.where(F.col("month").between(1, 12))
    idx = month_index(F.col("year"), F.col("month"))
    aggs = []
    for i, p in enumerate(periods):
        lo, hi = p.start.year * 12 + p.start.month - 1, p.end.year * 12 + p.end.month - 1
        aggs.append(_sum_money(idx.between(lo, hi), value).alias(f"b{i}"))
    wide = valid.agg(*aggs)
    structs = [F.struct(F.lit(p.name).alias("period"), F.col(f"b{i}").alias("budget_usd")) for i, p in enumerate(periods)]
    return wide.select(F.inline(F.array(*structs)))


def kpi_rows(spend: DataFrame, budget: DataFrame | None) -> DataFrame:
    """Add YoY growth, and budget achievement when a budget frame is given."""
    out = spend
    if budget is not None:
        out = out.join(budget, "period", "left")
    cols = [
        labels.growth(F.col("current_local"), F.col("previous_local")).alias("yoy_local"),
        labels.growth(F.col("current_usd"), F.col("previous_usd")).alias("yoy_usd"),
    ]
    if budget is not None:
        cols.append(labels.achievement(F.col("current_usd"), F.col("budget_usd")).alias("achievement"))
    return out.select("*", *cols)

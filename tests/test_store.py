"""The year/month store on a small fact built here: range replacement keeps
other days, replace-years drops the rest of a year, empty extracts change
nothing, reruns are idempotent, and the reporting read keeps every row."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendscope import schemas


def fact_rows(spark, days, usd=1):
    rows = []
    for d in days:
        rows.append(
            (d.year, (d.month - 1) // 3 + 1, d.month, d, "p", None, "a", None, "c", None, "g", None,
             "Open", "Display", None, None, *[Decimal(usd)] * 8, 1, 1, 1)
        )
    # Two rows that agree in every visible column must both survive.
    rows.append(rows[0])
    return spark.createDataFrame(rows, schemas.DAILY_FACT)


def day_range(a, b):
    out, d = [], a
    while d <= b:
        out.append(d)
        d += dt.timedelta(days=1)
    return out


def counts(df):
    return {r["m"]: r["count"] for r in df.groupBy(F.date_format("local_date", "yyyy-MM").alias("m")).count().collect()}


def test_budget_csv_by_header_name(spark):
    from spendscope.sources.tables import read_budget_csv

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{folder}/budget.csv"
    # Columns in another order and with CamelCase headers; matched by name.
    with open(path, "w") as fh:
        fh.write("Month,Year,PartnerCostInAdvertiserCurrency,PartnerCostInUSD\n2,2024,10000,100\n2,2024,4000,25\n")
    rows = read_budget_csv(spark, path).collect()
    assert [(r.year, r.month, r.partner_cost_usd, r.partner_cost_local) for r in rows] == [
        (2024, 2, 100, 10000),
        (2024, 2, 25, 4000),
    ]
    with pytest.warns(UserWarning):
        assert read_budget_csv(spark, f"{folder}/missing.csv").count() == 0


def test_pretty_printed_stamp(spark):
    from spendscope.sources.tables import read_refresh_stamp

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/stamp.json", "w") as fh:
        fh.write('{\n  "last_updated": "2025-06-30 04:17:32",\n  "updated_by": "scheduler",\n'
                 '  "mode": "auto",\n  "recent_qtd_start": "2025-04-01"\n}\n')
    row = read_refresh_stamp(spark, f"{folder}/stamp.json").collect()[0]
    assert row.last_updated == "2025-06-30 04:17:32" and row.recent_qtd_start == "2025-04-01"
    assert read_refresh_stamp(spark, f"{folder}/none.json").count() == 0


def test_jdbc_slices_cover_local_days():
    from spendscope.sources.tables import local_day_predicates

    preds = local_day_predicates(dt.date(2025, 1, 1), dt.date(2025, 1, 3), 9, days_per_slice=2)
    assert preds == [
        "report_hour_utc >= '2024-12-31 15:00:00' AND report_hour_utc < '2025-01-02 15:00:00'",
        "report_hour_utc >= '2025-01-02 15:00:00' AND report_hour_utc < '2025-01-03 15:00:00'",
    ]

"""Physical-plan properties: filters reach the scan, only needed columns are
read, the rollup shuffles once, and no Python evaluation sits in the
reporting paths."""

from __future__ import annotations

import re

from spendscope.plans import fact, kpis, reports


def formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_period_kpis_pushes_partner_and_time_filters(spark, data_dir):
    text = formatted(kpis.period_kpis(spark, data_dir))
    scan = text[text.index("Scan parquet"):]
    pushed = re.search(r"PushedFilters: \[(.*)\]", scan).group(1)
    assert "In(partner_id" in pushed
    assert "GreaterThanOrEqual(report_hour_utc" in pushed and "LessThan(report_hour_utc" in pushed
    read = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
    assert set(re.findall(r"(\w+):", read)) == {
        "report_hour_utc",
        "partner_id",
        "partner_cost_local",
        "partner_cost_usd",
    }


def test_period_kpis_scans_hourly_once(spark, data_dir):
    text = formatted(kpis.period_kpis(spark, data_dir))
    assert text.count("delivery_hourly.parquet") == 1


def test_daily_fact_rolls_up_with_one_hash_shuffle(spark, data_dir):
    df = fact.build_daily_fact(spark, data_dir)
    text = formatted(df)
    assert len(re.findall(r"Arguments: hashpartitioning\(local_date", text)) == 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_reports_stay_in_the_jvm(spark, data_dir):
    for job in (reports.monthly_trend, reports.partner_daily_spend, kpis.kpi_scorecard):
        text = formatted(job(spark, data_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_growth_reports_scan_hourly_once(spark, data_dir):
    for job in (reports.quarterly_partner_summary, reports.monthly_yoy_by_partner):
        assert formatted(job(spark, data_dir)).count("delivery_hourly.parquet") == 1

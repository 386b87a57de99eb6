"""Approximate aggregates against exact answers, and the learned and
statistical reports against brute-force versions over the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from spendscope.config import DEFAULT_CONFIG
from spendscope.plans import approx, models

from .frames import duckdb_over


@pytest.fixture(scope="module")
def con(data_dir):
    return duckdb_over(data_dir)


def test_distinct_ad_groups_within_five_percent(spark, data_dir, con):
    est = {r.local_date: r.distinct_ad_groups for r in approx.approx_distinct_ad_groups_daily(spark, data_dir).collect()}
    exact = dict(
        con.execute(
            "SELECT CAST(report_hour_utc + INTERVAL 9 HOUR AS DATE), COUNT(DISTINCT ad_group_id) FROM delivery_hourly "
            "WHERE partner_id IN ('pdjrizlyl', 'mzsbmgc6g', 'tscmlm7nk') GROUP BY 1"
        ).fetchall()
    )
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_daily_spend_quantiles_within_rank_tolerance(spark, data_dir, con):
    got = {r.campaign_id: r for r in approx.approx_daily_spend_quantiles(spark, data_dir).collect()}
    daily = con.execute(
        "SELECT campaign_id, CAST(COALESCE(SUM(partner_cost_usd), 0) AS DOUBLE) FROM delivery_hourly "
        "WHERE campaign_id IS NOT NULL GROUP BY campaign_id, CAST(report_hour_utc + INTERVAL 9 HOUR AS DATE)"
    ).fetchall()
    per: dict[str, list[float]] = {}
    for cid, v in daily:
        per.setdefault(cid, []).append(v)
    assert set(got) == set(per)
    for cid, values in per.items():
        values.sort()
        n = len(values)
        assert got[cid].days == n
        e = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, got[cid].p50), (0.9, got[cid].p90)):
            k = math.ceil(q * n)
            lo, hi = values[max(1, k - e) - 1], values[min(n, k + e) - 1]
            assert lo - 1e-9 <= v <= hi + 1e-9


def test_top_ad_groups_by_impressions(spark, data_dir, con):
    got = {r.ad_group_id: r.impressions for r in approx.approx_top_ad_groups_by_impressions(spark, data_dir).collect()}
    exact = con.execute(
        "SELECT ad_group_id, SUM(impression_count) AS s FROM delivery_hourly WHERE ad_group_id IS NOT NULL "
        "GROUP BY 1 ORDER BY s DESC NULLS LAST, ad_group_id LIMIT 21"
    ).fetchall()
    assert len(got) == min(20, len(exact))
    for aid, s in exact[:20]:
        assert aid in got and abs(got[aid] - s) <= 0.01 * s


def test_forecast_matches_weekday_average(spark, data_dir, con):
    rows = {r.horizon: r for r in models.daily_spend_forecast(spark, data_dir).collect()}
    as_of = DEFAULT_CONFIG.as_of
    daily = dict(
        con.execute(
            "SELECT CAST(report_hour_utc + INTERVAL 9 HOUR AS DATE) d, CAST(SUM(partner_cost_usd) AS DOUBLE) "
            "FROM delivery_hourly WHERE partner_id IN ('pdjrizlyl', 'mzsbmgc6g', 'tscmlm7nk') GROUP BY 1"
        ).fetchall()
    )
    import datetime as dt

    window = [as_of - dt.timedelta(days=i) for i in range(56)]
    rate = {}
    for wd in range(7):
        vals = [daily.get(d, 0.0) for d in window if d.weekday() == wd]
        rate[wd] = sum(vals) / len(vals)
    month_end = dt.date(2025, 5, 31)
    future = [as_of + dt.timedelta(days=i) for i in range(1, (month_end - as_of).days + 1)]
    forecast = sum(rate[d.weekday()] for d in future)
    actual = sum(v for d, v in daily.items() if dt.date(2025, 5, 1) <= d <= as_of)
    assert abs(rows["month_end"].forecast_usd - forecast) < 1e-6 * max(1.0, forecast)
    assert abs(rows["month_end"].projected_usd - (actual + forecast)) < 1e-6 * max(1.0, actual + forecast)


def test_anomalies_match_brute_force(spark, data_dir, con):
    got = {(r.entity_type, r.entity_id, r.local_date) for r in models.spend_anomaly_detection(spark, data_dir).collect()}
    daily = con.execute(
        "SELECT 'campaign', campaign_id, CAST(report_hour_utc + INTERVAL 9 HOUR AS DATE) d, "
        "CAST(COALESCE(SUM(partner_cost_usd), 0) AS DOUBLE) FROM delivery_hourly WHERE campaign_id IS NOT NULL "
        "GROUP BY 1, 2, 3 UNION ALL "
        "SELECT 'partner', partner_id, CAST(report_hour_utc + INTERVAL 9 HOUR AS DATE) d, "
        "CAST(COALESCE(SUM(partner_cost_usd), 0) AS DOUBLE) FROM delivery_hourly GROUP BY 1, 2, 3"
    ).fetchall()
    series: dict = {}
    for et, eid, d, v in daily:
        series.setdefault((et, eid), {})[d] = v
    import datetime as dt
    import statistics

    expected = set()
    for key, days in series.items():
        for d, v in days.items():
            hist = [days[d - dt.timedelta(days=k)] for k in range(1, 29) if d - dt.timedelta(days=k) in days]
            if len(hist) < 14:
                continue
            sd = statistics.stdev(hist)
            if sd > 0 and abs((v - statistics.mean(hist)) / sd) >= 4.0:
                expected.add((key[0], key[1], d))
    assert got == expected


def test_media_classifier_holdout_accuracy(spark, data_root):
    # The smallest tables hold too few rule-labelled names to train on; use sf0.01.
    out = models.media_classifier_for_unlabelled(spark, f"{data_root}/sf0.01").collect()
    assert out, "no unlabelled pairs to predict"
    accuracy = out[0].holdout_accuracy
    assert accuracy is not None and accuracy >= 0.7
    assert all(0.0 <= r.probability <= 1.0 for r in out)


def test_delivery_clusters_cover_campaigns(spark, data_dir, con):
    out = models.campaign_delivery_clusters(spark, data_dir).collect()
    with_impressions = con.execute(
        "SELECT COUNT(*) FROM (SELECT campaign_id FROM delivery_hourly WHERE campaign_id IS NOT NULL "
        "GROUP BY 1 HAVING COALESCE(SUM(impression_count), 0) > 0)"
    ).fetchone()[0]
    assert len(out) == with_impressions
    assert {r.cluster for r in out} <= set(range(4))
    assert all(0 <= r.peak_hour <= 23 and 1 <= r.peak_weekday <= 7 for r in out)

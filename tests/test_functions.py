"""Column helpers on small frames built here: local days, periods, media and
channel rules, ratios, bands and labels."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendscope.config import DEFAULT_CONFIG, MediaRules
from spendscope.functions import classify, dates, labels
from spendscope.operators import periods as P

CFG = DEFAULT_CONFIG


def test_local_day_boundaries(spark):
    rows = [(dt.datetime(2024, 12, 31, 14),), (dt.datetime(2024, 12, 31, 15),), (dt.datetime(2025, 1, 1, 14),),
            (dt.datetime(2025, 1, 1, 15),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    out = df.select(
        dates.local_date("ts", "Asia/Tokyo").alias("d"),
        dates.local_days_predicate("ts", dt.date(2025, 1, 1), dt.date(2025, 1, 1), "Asia/Tokyo").alias("kept"),
    ).collect()
    assert [r.d for r in out] == [dt.date(2024, 12, 31), dt.date(2025, 1, 1), dt.date(2025, 1, 1), dt.date(2025, 1, 2)]
    assert [r.kept for r in out] == [False, True, True, False]


def test_periods_and_leap_day():
    periods = P.reporting_periods(dt.date(2024, 2, 29))
    assert [(p.name, p.start) for p in periods] == [
        ("MTD", dt.date(2024, 2, 1)),
        ("QTD", dt.date(2024, 1, 1)),
        ("YTD", dt.date(2024, 1, 1)),
    ]
    assert periods[0].prev_end == dt.date(2023, 2, 28)
    with pytest.raises(ValueError):
        dates.period_start(dt.date(2024, 1, 1), "WTD")


MEDIA_CASES = [
    ("Hulu_ABEMA", "x", "c1", 1, "ABEMA", "CTV/OTT"),
    ("OpenPath_01", "x", "c1", 2, "TVer", "CTV/OTT"),
    ("open_fluct", "x", "c1", 1, "Open", "Display"),
    ("x", "open_fluct", "c2", 4, "Fluct", "CTV/TV"),
    ("x", "openpath", "c3", 0, "Not specified", "Other"),
    (None, "Spotify", "c4", 3, "Spotify", "Audio"),
    ("radiko", None, "c9", 3, "Radiko", "Audio"),
    (None, None, "c9", 8, "Netflix", "CTV/OTT"),
    (None, None, "c5", 8, "Not specified", None),
    ("ＴＶｅｒ full width", None, "c5", None, "Not specified", None),
]


def test_media_and_channel_rules(spark):
    rules = MediaRules(CFG.media.ad_group_name, CFG.media.campaign_name, (("Netflix", ("c9",)),))
    df = spark.createDataFrame(
        [c[:4] for c in MEDIA_CASES], "ag string, cp string, cid string, code int"
    )
    media = classify.media_label(
        classify.media_by_ad_group_name(F.col("ag"), rules),
        classify.media_by_campaign_name(F.col("cp"), rules),
        F.col("cid"),
        rules,
    )
    out = df.select(media.alias("m")).select(
        "m", classify.channel_label(F.col("m"), F.lit(None).cast("int"), CFG.channel).alias("ignored")
    )
    got = [r.m for r in out.collect()]
    assert got == [c[4] for c in MEDIA_CASES]
    chans = df.select(media.alias("m"), "code").select(
        classify.channel_label(F.col("m"), F.col("code"), CFG.channel).alias("ch")
    )
    assert [r.ch for r in chans.collect()] == [c[5] for c in MEDIA_CASES]


def test_connected_tv_match_is_whole_name(spark):
    df = spark.createDataFrame([("ConnectedTV",), ("connectedtv_legacy",), (None,), ("CONNECTEDTV",)], "n string")
    got = [r.x for r in df.select(classify.is_connected_tv(F.col("n"), CFG.channel).alias("x")).collect()]
    assert got == [True, False, False, True]


def test_ratios_bands_and_labels(spark):
    rows = [
        (Decimal("100"), Decimal("125"), Decimal("100")),
        (Decimal("150"), Decimal("150"), Decimal("200")),
        (Decimal("0"), Decimal("0"), Decimal("0")),
        (Decimal("650"), Decimal("160"), Decimal("1199")),
        (Decimal("-1234.5"), None, None),
    ]
    df = spark.createDataFrame(rows, "a decimal(24,6), b decimal(24,6), p decimal(24,6)")
    out = df.select(
        labels.achievement(F.col("a"), F.col("b")).alias("ach"),
        labels.growth(F.col("a"), F.col("p")).alias("yoy"),
        labels.period_band(labels.achievement(F.col("a"), F.col("b"))).alias("band"),
        labels.percent_label(labels.achievement(F.col("a"), F.col("b"))).alias("ach_label"),
        labels.percent_label(labels.growth(F.col("a"), F.col("p")), "% YoY").alias("yoy_label"),
        labels.capped_progress(labels.achievement(F.col("a"), F.col("b"))).alias("progress"),
        labels.money_label(F.col("a"), "USD").alias("usd"),
        labels.money_label(F.col("a"), "JPY").alias("jpy"),
    ).collect()
    assert [r.band for r in out] == ["near", "met", "behind", "met", "behind"]
    # 406.25 rounds half to even.
    assert [r.ach_label for r in out] == ["80.0%", "100.0%", "—", "406.2%", "—"]
    assert [r.yoy_label for r in out] == ["—", "-25.0% YoY", "—", "-45.8% YoY", "—"]
    assert [r.progress for r in out] == [80.0, 100.0, 0.0, 120.0, 0.0]
    assert out[0].usd == "$100" and out[3].jpy == "¥650"
    assert out[4].usd == "$-1,234"


def test_monthly_band_zero_budget(spark):
    rows = [(Decimal("5"), Decimal("0")), (Decimal("-5"), Decimal("0")), (Decimal("0"), Decimal("0")),
            (Decimal("5"), None), (Decimal("4"), Decimal("5"))]
    df = spark.createDataFrame(rows, "a decimal(24,6), b decimal(24,6)")
    got = [r.x for r in df.select(labels.monthly_band(F.col("a"), F.col("b")).alias("x")).collect()]
    assert got == ["met", "behind", "no_budget", "no_budget", "near"]

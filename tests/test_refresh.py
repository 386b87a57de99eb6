"""The scheduled refresh on the real tables over a short window: a quarter
rollover moves the closed quarter into history, the recent tier holds the
quarter to date, the stamp names its start, and a rerun changes nothing."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendscope import schemas
from spendscope.config import DEFAULT_CONFIG
from spendscope.sources.tables import SchemaMismatch, SourceTables, scan_budget

from .frames import _norm

CFG = DEFAULT_CONFIG


def rows(df):
    from collections import Counter

    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


class Source(SourceTables):
    """The given tables with other hourly rows."""

    hourly = None

    def __init__(self, spark, data_dir, hourly):
        super().__init__(spark, data_dir)
        self.hourly = hourly


def stored(df) -> dict[dt.date, int]:
    return {r[0]: int(r[1]) for r in df.groupBy("local_date").agg(F.sum("partner_cost_usd")).collect()}


def day(month: int, number: int) -> dt.date:
    return dt.date(2025, month, number)


def test_a_renamed_column_fails_the_second_load_too(spark, tmp_path):
    path = f"{tmp_path}/budget"
    good = spark.createDataFrame([(2025, 1, Decimal(1), Decimal(2))], schemas.BUDGET)
    good.write.parquet(path)
    assert scan_budget(spark, path).count() == 1
    good.withColumnRenamed("partner_cost_usd", "usd").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch):
        scan_budget(spark, path)

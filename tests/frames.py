"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from spendscope import schemas
from spendscope.config import DEFAULT_CONFIG

TABLES = (
    "delivery_hourly",
    "partners",
    "advertisers",
    "campaigns",
    "ad_groups",
    "marketplaces",
    "device_types",
    "budget_lines",
    "campaign_budgets",
    "refresh_stamps",
)


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.000001")), "f")
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return str(v)


def rows_of_spark(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duckdb(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def assert_same(spark_df, con, sql: str) -> None:
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duckdb(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    missing = d_rows - s_rows
    extra = s_rows - d_rows
    assert not missing and not extra, (
        f"{sum(s_rows.values())} vs {sum(d_rows.values())} rows; "
        f"only in reference: {list(missing.items())[:3]}; only in result: {list(extra.items())[:3]}"
    )


def hourly_rows(spark, days: dict[dt.date, int], **columns):
    """Made-up hourly rows of a reported partner: cost per local day at noon UTC."""
    fields = schemas.HOURLY.fieldNames()
    rows = []
    for day, cost in days.items():
        row = dict.fromkeys(fields)
        row |= {
            "report_hour_utc": dt.datetime.combine(day, dt.time(3)),
            "partner_id": DEFAULT_CONFIG.partners[0],
            "advertiser_id": "a",
            "campaign_id": "c",
            "ad_group_id": "g",
            "partner_cost_usd": decimal.Decimal(cost),
            "loaded_at": dt.datetime.combine(day, dt.time(5)),
        } | columns
        rows.append(tuple(row[f] for f in fields))
    return spark.createDataFrame(rows, schemas.HOURLY)

"""Readers for the warehouse tables, each checked against its declared schema.

Tables are Parquet datasets named ``<table>.parquet`` under one base folder.
A table whose column names or types differ from the declaration fails the
load instead of being read by position or silently filled with NULLs.
"""

from __future__ import annotations

import datetime as dt
import warnings
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope import schemas


class SchemaMismatch(ValueError):
    """A source's columns differ from the declared schema."""


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def check_schema(df: DataFrame, declared: T.StructType, source: str) -> DataFrame:
    """Return ``df`` projected to the declared columns, or raise if a declared
    column is missing, mistyped, or an undeclared column is present."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"{f.name} is {found[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    extra = sorted(set(found) - {f.name for f in declared.fields})
    if extra:
        problems.append(f"undeclared columns {extra}")
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))
    return df.select(*declared.fieldNames())


def read_declared(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read a Parquet dataset and check its files against ``declared``."""
    return check_schema(spark.read.parquet(path), declared, path)


def is_missing_path(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(getattr(err, "getCondition", lambda: "")() or "") or "PATH_NOT_FOUND" in str(err)


def scan_budget(spark: SparkSession, path: str) -> DataFrame:
    """Monthly budget lines with the declared schema; a missing source gives a
    typed empty budget and a warning, so achievement later becomes NULL."""
    try:
        return read_declared(spark, path, schemas.BUDGET)
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        warnings.warn(f"budget source {path} not found; using an empty budget", stacklevel=2)
        return spark.createDataFrame([], schemas.BUDGET)


# Budget CSV headers as the reporting team writes them, mapped to column names.
BUDGET_CSV_HEADERS = {
    "Year": "year",
    "Month": "month",
    "PartnerCostInUSD": "partner_cost_usd",
    "PartnerCostInAdvertiserCurrency": "partner_cost_local",
}


def read_budget_csv(spark: SparkSession, path: str) -> DataFrame:
    """Monthly budget from a CSV file with a header, in either the declared
    snake_case names or the reporting team's CamelCase names, in any column
    order. Columns are matched by header name, never by position; a missing
    file gives a typed empty budget and a warning."""
    try:
        header = spark.read.option("header", True).csv(path).columns
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        warnings.warn(f"budget source {path} not found; using an empty budget", stacklevel=2)
        return spark.createDataFrame([], schemas.BUDGET)
    renamed = {h: BUDGET_CSV_HEADERS.get(h, h) for h in header}
    missing = set(schemas.BUDGET.fieldNames()) - set(renamed.values())
    if missing:
        raise SchemaMismatch(f"{path}: budget CSV lacks {sorted(missing)}")
    raw = spark.read.option("header", True).option("mode", "FAILFAST").csv(path)
    return raw.select(
        *[F.col(f"`{h}`").alias(n) for h, n in renamed.items() if n in schemas.BUDGET.fieldNames()]
    ).select(*[F.col(f.name).cast(f.dataType) for f in schemas.BUDGET.fields])


STAMP_FIELDS = T.StructType(
    [
        T.StructField("last_updated", T.StringType()),
        T.StructField("updated_by", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("recent_qtd_start", T.StringType()),
    ]
)


def read_refresh_stamp(spark: SparkSession, path: str) -> DataFrame:
    """A refresh stamp stored as one pretty-printed JSON object (or JSON
    lines); no rows when the file is missing."""
    try:
        return spark.read.schema(STAMP_FIELDS).option("multiLine", True).json(path)
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return spark.createDataFrame([], STAMP_FIELDS)


def local_day_predicates(start: dt.date, end: dt.date, zone_offset_hours: int, days_per_slice: int = 1) -> list[str]:
    """WHERE clauses splitting local days ``start``..``end`` into slices of
    UTC hours, one per JDBC partition, so a warehouse extract is read by
    many tasks in parallel. Bounds are literal UTC timestamps on the raw
    column, which the database can serve from its index."""
    out = []
    day = start
    while day <= end:
        last = min(end, day + dt.timedelta(days=days_per_slice - 1))
        lo = dt.datetime.combine(day, dt.time()) - dt.timedelta(hours=zone_offset_hours)
        hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time()) - dt.timedelta(hours=zone_offset_hours)
        out.append(f"report_hour_utc >= '{lo:%Y-%m-%d %H:%M:%S}' AND report_hour_utc < '{hi:%Y-%m-%d %H:%M:%S}'")
        day = last + dt.timedelta(days=1)
    return out


def read_hourly_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    start: dt.date,
    end: dt.date,
    zone_offset_hours: int = 9,
    days_per_slice: int = 1,
) -> DataFrame:
    """Hourly delivery read from a warehouse over JDBC, one task per slice of
    local days, checked against the declared schema."""
    df = spark.read.jdbc(
        url, table, predicates=local_day_predicates(start, end, zone_offset_hours, days_per_slice), properties=properties
    )
    return check_schema(df, schemas.HOURLY, table)


class SourceTables:
    """The hourly delivery table and its dimensions under one base folder.

    Each table is read and checked once per instance.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def with_hourly(self, hourly: DataFrame) -> SourceTables:
        """The same tables with other hourly rows, such as those that passed a check."""
        other = SourceTables(self.spark, self.base_dir)
        other.hourly = hourly
        return other

    def table(self, name: str) -> DataFrame:
        return read_declared(self.spark, table_path(self.base_dir, name), schemas.SOURCE_SCHEMAS[name])

    @cached_property
    def hourly(self) -> DataFrame:
        return self.table("delivery_hourly")

    def hourly_around(self, start: dt.date, end: dt.date) -> DataFrame:
        """Hourly rows among which are all of the local days ``start``..``end``."""
        return self.hourly

    @cached_property
    def partners(self) -> DataFrame:
        return self.table("partners")

    @cached_property
    def advertisers(self) -> DataFrame:
        return self.table("advertisers")

    @cached_property
    def campaigns(self) -> DataFrame:
        return self.table("campaigns")

    @cached_property
    def ad_groups(self) -> DataFrame:
        return self.table("ad_groups")

    @cached_property
    def marketplaces(self) -> DataFrame:
        return self.table("marketplaces")

    @cached_property
    def device_types(self) -> DataFrame:
        return self.table("device_types")

    @cached_property
    def budget(self) -> DataFrame:
        return scan_budget(self.spark, table_path(self.base_dir, "budget_lines"))

    @cached_property
    def campaign_budgets(self) -> DataFrame:
        return self.table("campaign_budgets")

    @cached_property
    def refresh_stamps(self) -> DataFrame:
        return self.table("refresh_stamps")

"""Shared steps of the report jobs."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.config import ReportConfig
from spendscope.functions import dates
from spendscope.operators.fact import extract_hourly

SQL_DIR = Path(__file__).parent


def _sql_parts(name: str, seen: dict[str, str], dirs: tuple[Path, ...]) -> str:
    path = next((d / f"{name}.sql" for d in dirs if (d / f"{name}.sql").exists()), SQL_DIR / f"{name}.sql")
    text = path.read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- with:"):
        for dep in [d.strip() for d in first[len("-- with:") :].split(",") if d.strip()]:
            if dep not in seen:
                seen[dep] = _sql_parts(dep, seen, dirs)
    return text


def reference_sql(name: str, extra_dirs: tuple[Path, ...] = ()) -> str:
    """DuckDB SQL stating what the job ``name`` returns, kept beside its code
    as an independent check (tables are addressed by their source names).

    A file whose first line is ``-- with: a, b`` reads ``a.sql`` and ``b.sql``
    as common table expressions named ``a`` and ``b``. Files are looked up in
    ``extra_dirs`` first, then beside the jobs.
    """
    deps: dict[str, str] = {}
    dirs = tuple(Path(d) for d in extra_dirs) + (SQL_DIR,)
    body = _sql_parts(name, deps, dirs)
    if not deps:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{text}\n)" for dep, text in deps.items())
    lines = body.splitlines()
    head = [ln for ln in lines if ln.startswith("--")]
    rest = "\n".join(ln for ln in lines if not ln.startswith("--")).lstrip()
    if rest.upper().startswith("WITH "):
        return "\n".join(head) + f"\nWITH {ctes},\n{rest[5:]}"
    return f"WITH {ctes}\n{body}"


def scoped_rows(hourly: DataFrame, cfg: ReportConfig, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Reported partners' hourly rows with their local date; optionally only
    local days ``start``..``end`` (the range filter reaches the scan)."""
    if start is None:
        kept = hourly.where(F.col("partner_id").isin(list(cfg.partners)))
    else:
        kept = extract_hourly(hourly, cfg, start, end)
    return kept.withColumn("local_date", dates.local_date("report_hour_utc", cfg.local_zone))


def with_local_date(hourly: DataFrame, cfg: ReportConfig) -> DataFrame:
    return hourly.withColumn("local_date", dates.local_date("report_hour_utc", cfg.local_zone))


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; stores, staging and
    progress ledgers of the jobs live under it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_root(spark), "spendscope", *parts])


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    stamp = dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S%f")
    return job_folder(spark, job, f"run-{stamp}")

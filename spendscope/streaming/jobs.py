"""Structured Streaming jobs over hourly delivery as it is loaded.

The source is a landing folder to which loads append Parquet files; it is
read with the declared hourly schema. Every job runs with a checkpoint, so a
restart resumes after the last committed micro-batch. Sinks are written in
``foreachBatch`` to folders that belong to the batch, so a replayed batch
rewrites its own output.

No watermark is set, as late rows of any age must still update their day. Sums
by day or hour therefore need no streaming state: each batch stores its own
(``PartialSums``), and reading adds them up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope import schemas
from spendscope.config import ReportConfig
from spendscope.operators import fact as fact_ops
from spendscope.operators import periods as P
from spendscope.operators.dimensions import Lookups
from spendscope.plans.common import with_local_date
from spendscope.plans.quality import OUTCOMES, hourly_outcome
from spendscope.plans.reports import money_sum
from spendscope.sources.store import FactStore
from spendscope.sources.tables import is_missing_path
from spendscope.sources.versions import observed
from spendscope.streaming.partials import PartialSums

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def hourly_stream(spark: SparkSession, landing_dir: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Hourly rows appended to ``landing_dir``, read in file order with the
    declared schema. Batches are measured in bytes: each has a fixed cost, and a
    load may write any number of files."""
    return (
        spark.readStream.schema(schemas.HOURLY)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(landing_dir)
    )


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming aggregation state in RocksDB unless a provider is set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_until_caught_up(writer, checkpoint: str, spark: SparkSession, state_partitions: int | None = None) -> None:
    """Process everything available now, then stop (restartable).

    Stateful queries fix their number of state partitions when their
    checkpoint is created; it is taken from ``state_partitions`` or else the
    cluster's default parallelism, rather than the session's shuffle
    partition count, which is tuned for batch jobs. A restart reuses the
    number stored in the checkpoint.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(key, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if is_missing_path(err):
            return None
        raise


# Daily fact kept current by partial sums ----------------------------------

DAILY_GROUP_SCHEMA = T.StructType(
    [
        T.StructField("local_date", T.DateType()),
        T.StructField("partner_id", T.StringType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("ad_group_id", T.StringType()),
        T.StructField("channel_id", T.IntegerType()),
        T.StructField("device_type_name", T.StringType()),
        T.StructField("market_type", T.StringType()),
    ]
    + [T.StructField(m, schemas.MONEY) for m in schemas.COST_COLUMNS]
    + [T.StructField(m, T.LongType()) for m in schemas.FACT_COUNT_COLUMNS]
)


def daily_group_table(spark: SparkSession, path: str) -> PartialSums:
    return PartialSums(spark, path, fact_ops.FACT_KEYS, "local_date", DAILY_GROUP_SCHEMA)


def _daily_sums(batch: DataFrame, lookups: Lookups, cfg: ReportConfig) -> DataFrame:
    kept = fact_ops.extract_hourly(batch, cfg, cfg.history_start, cfg.history_end)
    return fact_ops.daily_rollup(kept, lookups, cfg)


def stream_daily_groups(
    hourly: DataFrame, lookups: Lookups, cfg: ReportConfig, table: PartialSums, checkpoint: str
) -> None:
    """Add arriving rows of the reported partners and range to the daily groups
    of ``table``."""
    writer = hourly.writeStream.foreachBatch(lambda df, batch_id: table.add(_daily_sums(df, lookups, cfg), batch_id))
    run_until_caught_up(writer, checkpoint, hourly.sparkSession)


def daily_fact_from_groups(table: PartialSums, lookups: Lookups, cfg: ReportConfig) -> DataFrame:
    """The daily fact over the stored groups, names and labels attached on read."""
    return fact_ops.label_daily(table.read(), lookups, cfg)


# Store upsert: rebuild touched days from the sums of every batch so far -------


def upsert_touched_days(
    batch: DataFrame, batch_id: int, lookups: Lookups, cfg: ReportConfig, store: FactStore, groups: PartialSums
) -> None:
    """Add the batch to the daily groups and replace every local day it touches in
    the store by that day's groups. All of a batch's days change at once."""
    added = groups.add(_daily_sums(batch, lookups, cfg), batch_id)
    days = {r[0] for r in added.select("local_date").distinct().collect()}
    if days:
        store.replace_days(fact_ops.label_daily(groups.read(days), lookups, cfg), days)


def stream_upsert_store(
    hourly: DataFrame, lookups: Lookups, cfg: ReportConfig, store: FactStore, groups: PartialSums, checkpoint: str
) -> None:
    writer = hourly.writeStream.foreachBatch(
        lambda df, batch_id: upsert_touched_days(df, batch_id, lookups, cfg, store, groups)
    )
    run_until_caught_up(writer, checkpoint, hourly.sparkSession)


# Period KPIs kept current ---------------------------------------------------

BOTH_CURRENCIES = {"local": "partner_cost_local", "usd": "partner_cost_usd"}
KPI_COLUMNS = (
    "period",
    "start_date",
    "end_date",
    "current_local",
    "current_usd",
    "previous_local",
    "previous_usd",
    "budget_usd",
    "yoy_local",
    "yoy_usd",
    "achievement",
)


def stream_period_kpis(
    hourly: DataFrame, budget: DataFrame, cfg: ReportConfig, as_of: dt.date, sink_path: str, checkpoint: str
) -> None:
    """Running conditional sums for every period (one state row), turned into
    KPI rows against the budget after each batch and written whole."""
    periods = P.reporting_periods(as_of)
    lo, hi = P.covering_range(periods)
    rows = with_local_date(fact_ops.extract_hourly(hourly, cfg, lo, hi), cfg)
    wide = P.period_spend_wide(rows, periods, BOTH_CURRENCIES)
    budget_rows = P.budget_in_range(budget, periods)

    def publish(batch: DataFrame, batch_id: int) -> None:
        spend = P.unpivot_periods(batch, periods, BOTH_CURRENCIES)
        kpis = P.kpi_rows(spend, budget_rows).select(*KPI_COLUMNS)
        kpis.write.mode("overwrite").parquet(sink_path)

    run_until_caught_up(wide.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, hourly.sparkSession)


# Running spend per partner and hour -----------------------------------------

PARTNER_HOUR_SCHEMA = T.StructType(
    [
        T.StructField("partner_id", T.StringType()),
        T.StructField("report_hour_utc", T.TimestampNTZType()),
        T.StructField("rows", T.LongType()),
        T.StructField("partner_cost_usd", schemas.MONEY),
        T.StructField("impression_count", T.LongType()),
    ]
)


def stream_partner_hours(hourly: DataFrame, table: PartialSums, checkpoint: str) -> None:
    """Running rows, spend and impressions per partner and delivery hour; a
    late row updates its hour however late it is."""

    def add(batch: DataFrame, batch_id: int) -> None:
        per_hour = batch.groupBy("partner_id", "report_hour_utc").agg(
            F.count(F.lit(1)).alias("rows"),
            money_sum("partner_cost_usd").alias("partner_cost_usd"),
            F.coalesce(F.sum("impression_count"), F.lit(0)).cast("bigint").alias("impression_count"),
        )
        table.add(per_hour, batch_id)

    run_until_caught_up(hourly.writeStream.foreachBatch(add), checkpoint, hourly.sparkSession)


def partner_hour_table(spark: SparkSession, path: str) -> PartialSums:
    return PartialSums(spark, path, ("partner_id", "report_hour_utc"), "report_hour_utc", PARTNER_HOUR_SCHEMA)


# Validation with quarantine -------------------------------------------------

QUARANTINE_SCHEMA = T.StructType(schemas.HOURLY.fields + [T.StructField("outcome", T.StringType())])
OUTCOME_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("outcome", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("partner_cost_usd", schemas.MONEY),
        T.StructField("batch_id", T.LongType()),
    ]
)


def quarantine_batch(batch: DataFrame, batch_id: int, out_path: str) -> None:
    """Write the batch's rejected rows with their outcome, and its outcome
    counts, each under the batch id (a replay overwrites its own output).
    The counts are taken while the rows pass, so a batch is read once."""
    checked, seen = batch.withColumn("outcome", hourly_outcome()), Observation()
    figures = []
    for name in OUTCOMES:
        found = F.col("outcome") == name
        figures.append(F.count_if(found).alias(f"{name}_rows"))
        figures.append(F.sum(F.when(found, F.col("partner_cost_usd"))).cast(schemas.MONEY).alias(f"{name}_cost"))
    dyn = {"partitionOverwriteMode": "dynamic"}
    (
        checked.observe(seen, *figures)
        .where(F.col("outcome") != "accepted")
        .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .options(**dyn)
        .partitionBy("batch_id")
        .parquet(f"{out_path}/quarantine")
    )
    found = observed(seen)
    counts = [(n, found[f"{n}_rows"], found[f"{n}_cost"], batch_id) for n in OUTCOMES if found.get(f"{n}_rows")]
    (
        batch.sparkSession.createDataFrame(counts, OUTCOME_COUNT_SCHEMA)
        .coalesce(1)
        .write.mode("overwrite")
        .options(**dyn)
        .partitionBy("batch_id")
        .parquet(f"{out_path}/counts")
    )


def stream_quarantine(hourly: DataFrame, out_path: str, checkpoint: str) -> None:
    writer = hourly.writeStream.foreachBatch(lambda df, i: quarantine_batch(df, i, out_path))
    run_until_caught_up(writer, checkpoint, hourly.sparkSession)


def outcome_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """Running outcome counts: the per-batch counts added up."""
    counts = _read_or_none(spark, f"{out_path}/counts", OUTCOME_COUNT_SCHEMA)
    if counts is None:
        counts = spark.createDataFrame([], OUTCOME_COUNT_SCHEMA)
    return counts.groupBy("outcome").agg(
        F.sum("rows").cast("bigint").alias("rows"), money_sum("partner_cost_usd").alias("partner_cost_usd")
    )


def quarantined_rows(spark: SparkSession, out_path: str) -> DataFrame:
    rows = _read_or_none(spark, f"{out_path}/quarantine", QUARANTINE_SCHEMA)
    return spark.createDataFrame([], QUARANTINE_SCHEMA) if rows is None else rows

"""Learned and statistical reports: delivery-shape clusters, a media
classifier for names the keyword rules miss, a spend forecast to period end,
and spend anomalies.

Features are built with DataFrame aggregations (one row per campaign or per
name pair) and the models are Spark ML estimators, so training and scoring
run on the executors.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope import schemas
from spendscope.config import DEFAULT_CONFIG, ReportConfig
from spendscope.functions import classify, dates, labels
from spendscope.operators.dimensions import prepare_lookups
from spendscope.plans.common import run_folder, scoped_rows, with_local_date
from spendscope.plans.reports import weekday_monday_first
from spendscope.sources.tables import SourceTables

# ---------------------------------------------------------------------------
# Delivery-shape clusters


def delivery_shape_features(hourly: DataFrame, cfg: ReportConfig) -> DataFrame:
    """One row per campaign: its impressions share in each local hour (24)
    and local weekday (7), plus total impressions. Campaigns without
    impressions have no shape and are left out."""
    rows = hourly.where(F.col("campaign_id").isNotNull()).select(
        "campaign_id",
        dates.local_time("report_hour_utc", cfg.local_zone).alias("lt"),
        F.coalesce(F.col("impression_count"), F.lit(0)).alias("imps"),
    )
    slots = rows.groupBy("campaign_id", F.hour("lt").alias("h"), weekday_monday_first(F.to_date("lt")).alias("wd")).agg(
        F.sum("imps").alias("imps")
    )
    by_hour = slots.groupBy("campaign_id").pivot("h", list(range(24))).agg(F.sum("imps"))
    by_day = slots.groupBy("campaign_id").pivot("wd", list(range(1, 8))).agg(F.sum("imps"))
    totals = slots.groupBy("campaign_id").agg(F.sum("imps").alias("impressions"))
    joined = totals.where(F.col("impressions") > 0).join(by_hour, "campaign_id").join(
        by_day.select("campaign_id", *[F.col(str(d)).alias(f"wd{d}") for d in range(1, 8)]), "campaign_id"
    )
    total = F.col("impressions").cast("double")
    shares = [(F.coalesce(F.col(str(h)), F.lit(0)) / total).alias(f"hour_{h:02d}") for h in range(24)]
    shares += [(F.coalesce(F.col(f"wd{d}"), F.lit(0)) / total).alias(f"weekday_{d}") for d in range(1, 8)]
    return joined.select("campaign_id", "impressions", *shares)


def campaign_delivery_clusters(
    spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, k: int = 4, seed: int = 7
) -> DataFrame:
    """Cluster campaigns by the shape of their delivery over local hours and
    weekdays with k-means, and describe each campaign's shape.

    Returns campaign_id, cluster, impressions, peak_hour, peak_weekday,
    weekend_share and distance (to its cluster centre).
    """
    feats = delivery_shape_features(SourceTables(spark, data_dir).hourly, cfg)
    share_cols = [f"hour_{h:02d}" for h in range(24)] + [f"weekday_{d}" for d in range(1, 8)]
    assembled = VectorAssembler(inputCols=share_cols, outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features", predictionCol="cluster").fit(assembled)
    centres = model.clusterCenters()
    scored = model.transform(assembled)
    # Distance to the assigned centre, from the (k x 31) centre table broadcast as an array literal.
    centre_arr = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    vec = vector_to_array("features")
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(vec, F.element_at(centre_arr, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    hour_arr = F.array(*[F.col(f"hour_{h:02d}") for h in range(24)])
    day_arr = F.array(*[F.col(f"weekday_{d}") for d in range(1, 8)])
    return scored.select(
        "campaign_id",
        F.col("cluster").cast("int").alias("cluster"),
        F.col("impressions").cast("bigint").alias("impressions"),
        (F.array_position(hour_arr, F.array_max(hour_arr)) - 1).cast("int").alias("peak_hour"),
        F.array_position(day_arr, F.array_max(day_arr)).cast("int").alias("peak_weekday"),
        (F.col("weekday_6") + F.col("weekday_7")).alias("weekend_share"),
        dist.alias("distance"),
    )


# ---------------------------------------------------------------------------
# Media classifier for names the rules leave unlabelled


@F.pandas_udf(T.StringType())
def fold_width(names: pd.Series) -> pd.Series:
    """NFKC-fold names so full-width letters read as their ASCII forms."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s))


def name_pairs(spark: SparkSession, data_dir: str, cfg: ReportConfig) -> DataFrame:
    """Distinct (ad group, campaign) pairs seen in delivery with names, the
    rule media, and the label from the name rules alone."""
    t = SourceTables(spark, data_dir)
    pairs = t.hourly.select("ad_group_id", "campaign_id").distinct()
    lookups = prepare_lookups(t, cfg)
    joined = pairs.join(lookups.ad_group_labels, "ad_group_id", "left").join(
        lookups.campaign_labels, "campaign_id", "left"
    )
    media = classify.media_label(F.col("ad_group_media"), F.col("campaign_name_media"), F.col("campaign_id"), cfg.media)

    def folded(c: str):
        return F.concat(F.lit(" "), F.lower(fold_width(F.coalesce(F.col(c), F.lit("")))), F.lit(" "))

    return joined.select(
        "ad_group_id",
        "campaign_id",
        "ad_group_name",
        "campaign_name",
        media.alias("media"),
        F.coalesce("ad_group_media", "campaign_name_media").alias("name_label"),
        folded("ad_group_name").alias("ad_group_text"),
        folded("campaign_name").alias("campaign_text"),
    )


def media_text_pipeline() -> Pipeline:
    """Character 3- and 4-grams of the folded ad-group and campaign names,
    hashed separately (ad-group rules take precedence, so the two names keep
    apart), into a multinomial logistic regression on the indexed label."""
    stages = []
    vectors = []
    for name in ("ad_group", "campaign"):
        stages.append(
            RegexTokenizer(
                inputCol=f"{name}_text", outputCol=f"{name}_chars", pattern="", minTokenLength=1, toLowercase=False
            )
        )
        for n in (3, 4):
            stages.append(NGram(n=n, inputCol=f"{name}_chars", outputCol=f"{name}_g{n}"))
            stages.append(HashingTF(inputCol=f"{name}_g{n}", outputCol=f"{name}_tf{n}", numFeatures=1 << 14))
            vectors.append(f"{name}_tf{n}")
    stages.append(VectorAssembler(inputCols=vectors, outputCol="features"))
    stages.append(LogisticRegression(maxIter=200, regParam=0.01, elasticNetParam=0.0, family="multinomial"))
    return Pipeline(stages=stages)


def media_classifier_for_unlabelled(
    spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, seed: int = 11
) -> DataFrame:
    """Learn media from names the keyword rules label, then predict media for
    pairs the rules leave at the default label.

    Training uses only labels that come from name rules (campaign-id rules say
    nothing about names). Names are width-folded first, so full-width keyword
    spellings the rules cannot match are recognised. A fifth of the labelled
    pairs is held out; its accuracy is reported with every prediction.
    Returns ad_group_id, campaign_id, ad_group_name, campaign_name,
    predicted_media, probability and holdout_accuracy.
    """
    pairs = name_pairs(spark, data_dir, cfg).where(
        (F.length(F.trim("ad_group_text")) > 0) | (F.length(F.trim("campaign_text")) > 0)
    )
    # Training, evaluation and prediction each read the pairs; delivery is scanned once.
    folder = run_folder(spark, "name_pairs")
    pairs.write.parquet(folder)
    pairs = spark.read.schema(pairs.schema).parquet(folder)
    labelled = pairs.where(F.col("name_label").isNotNull())
    # Split by the pair's ids: a recomputed input can't put a pair on both sides.
    fifth = F.pmod(F.xxhash64("ad_group_id", "campaign_id", F.lit(seed)), F.lit(5))
    train, held_out = labelled.where(fifth != 0), labelled.where(fifth == 0)
    indexer = StringIndexer(inputCol="name_label", outputCol="label", handleInvalid="skip").fit(train)
    model = media_text_pipeline().fit(indexer.transform(train))
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    # The indexer leaves out labels that training never saw; they count as errors.
    held = indexer.transform(held_out)
    known, total = held.count(), held_out.count()
    accuracy = (evaluator.evaluate(model.transform(held)) * known / total if known else 0.0) if total else None
    names = IndexToString(inputCol="prediction", outputCol="predicted_media", labels=indexer.labels)
    unlabelled = pairs.where(F.col("media") == F.lit(cfg.media.default))
    scored = names.transform(model.transform(unlabelled))
    return scored.select(
        "ad_group_id",
        "campaign_id",
        "ad_group_name",
        "campaign_name",
        "predicted_media",
        F.array_max(vector_to_array("probability")).alias("probability"),
        F.lit(accuracy).cast("double").alias("holdout_accuracy"),
    )


# ---------------------------------------------------------------------------
# Spend forecast to month and quarter end


def daily_spend_forecast(
    spark: SparkSession,
    data_dir: str,
    cfg: ReportConfig = DEFAULT_CONFIG,
    lookback_days: int = 56,
) -> DataFrame:
    """Project the reported partners' spend to month end and quarter end.

    Each remaining day is forecast as the mean spend of the same local weekday
    over the ``lookback_days`` before and including ``as_of`` (days without
    delivery count as 0). One row per horizon ('month_end', 'quarter_end'):
    actual to date, forecast for the remaining days, projected total, budget of
    the horizon's whole months and projected achievement, in USD and yen.
    """
    t = SourceTables(spark, data_dir)
    as_of = cfg.as_of
    horizons = {
        "month_end": (as_of.replace(day=1), dates.month_end(as_of)),
        "quarter_end": (dates.quarter_start(as_of), dates.month_end(dates.quarter_start(as_of).replace(
            month=dates.quarter_start(as_of).month + 2))),
    }
    first = min(min(s for s, _ in horizons.values()), as_of - dt.timedelta(days=lookback_days - 1))
    last = max(e for _, e in horizons.values())
    daily = scoped_rows(t.hourly, cfg, first, as_of).groupBy("local_date").agg(
        F.sum("partner_cost_usd").alias("usd"), F.sum("partner_cost_local").alias("local")
    )
    # A calendar from the earliest needed day to the last horizon day (parameter-bounded).
    cal = spark.range(1).select(F.explode(F.sequence(dates.date_lit(first), dates.date_lit(last))).alias("local_date"))
    days = cal.join(daily, "local_date", "left").select(
        "local_date",
        F.coalesce("usd", F.lit(0)).cast("double").alias("usd"),
        F.coalesce("local", F.lit(0)).cast("double").alias("local"),
        weekday_monday_first(F.col("local_date")).alias("weekday"),
    )
    window_start = as_of - dt.timedelta(days=lookback_days - 1)
    profile = (
        days.where(F.col("local_date").between(dates.date_lit(window_start), dates.date_lit(as_of)))
        .groupBy("weekday")
        .agg(F.avg("usd").alias("usd_rate"), F.avg("local").alias("local_rate"))
    )
    future = days.where(F.col("local_date") > dates.date_lit(as_of)).join(F.broadcast(profile), "weekday", "left")
    actual = days.where(F.col("local_date") <= dates.date_lit(as_of))
    aggs = []
    for name, (start, end) in horizons.items():
        in_h = F.col("local_date").between(dates.date_lit(start), dates.date_lit(end))
        aggs.append((name, in_h))
    actual_sums = actual.agg(
        *[F.sum(F.when(c, F.col(v))).alias(f"{n}_actual_{v}") for n, c in aggs for v in ("usd", "local")]
    )
    future_sums = future.agg(
        *[
            F.coalesce(F.sum(F.when(c, F.col(f"{v}_rate"))), F.lit(0.0)).alias(f"{n}_forecast_{v}")
            for n, c in aggs
            for v in ("usd", "local")
        ]
    )
    budget = t.budget.where(F.col("month").between(1, 12))
    idx = F.col("year") * 12 + F.col("month") - 1
    budget_sums = budget.agg(
        *[
            F.sum(F.when(idx.between(s.year * 12 + s.month - 1, e.year * 12 + e.month - 1), F.col(col)))
            .cast("double")
            .alias(f"{n}_budget_{v}")
            for n, (s, e) in horizons.items()
            for v, col in (("usd", "partner_cost_usd"), ("local", "partner_cost_local"))
        ]
    )
    # Forecast and budget sums are single values; read them as scalar subqueries.
    def scalar(frame: DataFrame, col: str):
        return frame.select(col).scalar()

    cells = []
    for n, (s, e) in horizons.items():
        a_usd = F.coalesce(F.col(f"{n}_actual_usd"), F.lit(0.0))
        a_loc = F.coalesce(F.col(f"{n}_actual_local"), F.lit(0.0))
        f_usd = scalar(future_sums, f"{n}_forecast_usd")
        b_usd = scalar(budget_sums, f"{n}_budget_usd")
        p_usd = a_usd + f_usd
        p_loc = a_loc + scalar(future_sums, f"{n}_forecast_local")
        cells.append(
            F.struct(
                F.lit(n).alias("horizon"),
                dates.date_lit(s).alias("start_date"),
                dates.date_lit(e).alias("end_date"),
                a_usd.alias("actual_usd"),
                f_usd.alias("forecast_usd"),
                p_usd.alias("projected_usd"),
                b_usd.alias("budget_usd"),
                labels.achievement(p_usd, b_usd).alias("projected_achievement"),
                a_loc.alias("actual_local"),
                p_loc.alias("projected_local"),
                scalar(budget_sums, f"{n}_budget_local").alias("budget_local"),
            )
        )
    return actual_sums.select(F.inline(F.array(*cells)))


# ---------------------------------------------------------------------------
# Spend anomalies


def spend_anomaly_detection(
    spark: SparkSession,
    data_dir: str,
    cfg: ReportConfig = DEFAULT_CONFIG,
    baseline_days: int = 28,
    min_history: int = 14,
    threshold: float = 4.0,
) -> DataFrame:
    """Partner-days and campaign-days whose USD spend departs sharply from
    their own recent pattern.

    Each entity's daily spend is compared with the mean and standard deviation
    of its spend on its delivering days within the previous ``baseline_days``
    calendar days; a day is flagged when it has at least ``min_history`` such
    days and its z-score reaches ``threshold`` in either direction. Windows are
    partitioned by entity over already-daily rows, so a hot campaign holds one
    row per delivering day, not its hourly rows.
    """
    t = SourceTables(spark, data_dir)
    cells = F.array(
        F.struct(F.lit("partner").alias("entity_type"), F.col("partner_id").alias("entity_id")),
        F.struct(F.lit("campaign").alias("entity_type"), F.col("campaign_id").alias("entity_id")),
    )
    stacked = with_local_date(t.hourly, cfg).select("local_date", "partner_cost_usd", F.inline(cells))
    daily = (
        stacked.where(F.col("entity_id").isNotNull())
        .groupBy("entity_type", "entity_id", "local_date")
        .agg(F.coalesce(F.sum("partner_cost_usd"), F.lit(0)).cast("double").alias("usd"))
        .withColumn("day", F.datediff("local_date", F.lit("1970-01-01").cast("date")))
    )
    w = Window.partitionBy("entity_type", "entity_id").orderBy("day").rangeBetween(-baseline_days, -1)
    scored = daily.select(
        "*",
        F.avg("usd").over(w).alias("baseline_mean"),
        F.stddev_samp("usd").over(w).alias("baseline_std"),
        F.count(F.lit(1)).over(w).alias("history_days"),
    )
    # After constant spend, one percent of it counts as the usual deviation.
    steady = F.greatest(F.abs("baseline_mean") * 0.01, F.lit(0.01))
    z = (F.col("usd") - F.col("baseline_mean")) / F.when(F.col("baseline_std") > 0, F.col("baseline_std")).otherwise(steady)
    flagged = scored.where(F.col("history_days") >= min_history).withColumn("z_score", z)
    return flagged.where(F.abs("z_score") >= threshold).select(
        "entity_type",
        "entity_id",
        "local_date",
        F.col("usd").cast(schemas.MONEY).alias("partner_cost_usd"),
        "baseline_mean",
        "baseline_std",
        "history_days",
        "z_score",
        F.when(F.col("z_score") > 0, "spike").otherwise("drop").alias("direction"),
    )


"""Steps shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.plans.common import job_folder

LAST_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder nobody has used yet, under the work folder the cluster shares."""
    return job_folder(spark, job, uuid.uuid4().hex)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a Parquet table in the shared work folder. Later steps read the
    table instead of computing ``df`` again, also after an executor is lost."""
    path = new_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread_join(left: DataFrame, right: DataFrame, on: list[str], spread_by: Column, salts: int = 16) -> DataFrame:
    """Left join to a ``right`` that has one row per key. Rows of a frequent key
    go to ``salts`` tasks, each of which gets a copy of the key's one row."""
    salted = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    spread = F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int")
    return left.withColumn("_salt", spread).join(salted, [*on, "_salt"], "left").drop("_salt")

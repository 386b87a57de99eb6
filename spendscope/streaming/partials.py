"""Running sums by key, kept as one small table per micro-batch.

A batch adds only its own sums; nothing is held in memory between batches and no
stored row is looked up. Reading adds the batches up. Every few batches they are
folded into a base by month, of which only the months they touch are rewritten, and
their folders are used again for later batches. So the table takes as much room as
its keys need, however many rows have gone into it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.functions import dates
from spendscope.sources.tables import is_missing_path
from spendscope.sources.versions import MonthFolders, Notes, month_number

NOTE = "version long, folded long, months array<struct<month:int,side:int>>"


@dataclass(frozen=True)
class PartialSums:
    """Sums of the columns of ``schema`` that are no ``keys``; a sum of nothing but
    NULL is NULL. ``day`` is the key that tells a row's month. A batch may be added
    again, as after a restart, and still counts once."""

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    day: str
    schema: T.StructType
    fold_every: int = 8

    @property
    def base(self) -> MonthFolders:
        return MonthFolders(self.spark, f"{self.path}/base", self.schema, self.day)

    @property
    def notes(self) -> Notes:
        return Notes(self.spark, f"{self.path}/state", NOTE)

    def _state(self) -> tuple[int, int, dict[int, int]]:
        """Version, last batch folded into the base, and the base's current folders."""
        note = self.notes.latest() or {"version": 0, "folded": -1, "months": []}
        return note["version"], note["folded"], {m["month"]: m["side"] for m in note["months"]}

    def _batches(self, after: int) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        try:
            held = self.spark.read.schema(schema).parquet(f"{self.path}/batches")
        except AnalysisException as err:
            if not is_missing_path(err):
                raise
            held = self.spark.createDataFrame([], schema)
        return held.where(F.col("batch_id") > after).select(*self.schema.fieldNames())

    def _added_up(self, rows: DataFrame) -> DataFrame:
        sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields if f.name not in self.keys]
        return rows.groupBy(*self.keys).agg(*sums).select(*self.schema.fieldNames())

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Stores the sums of one batch, numbered from 0, and returns them as stored.
        ``rows`` may hold a key more than once."""
        folder = f"{self.path}/batches/place={batch_id % (2 * self.fold_every)}"
        numbered = rows.select(*self.schema.fieldNames(), F.lit(batch_id).cast("long").alias("batch_id"))
        numbered.write.mode("overwrite").parquet(folder)
        if (batch_id + 1) % self.fold_every == 0:
            self._fold(batch_id)
        return self.spark.read.schema(self.schema).parquet(folder)

    def _fold(self, batch_id: int) -> None:
        version, folded, current = self._state()
        if folded >= batch_id:
            return
        new = self._batches(folded)
        day = F.to_date(self.day)
        touched = {month_number(*r) for r in new.select(F.year(day), F.month(day)).distinct().collect()}
        old = self.base.read({m: side for m, side in current.items() if m in touched})
        written, _ = self.base.write(self._added_up(old.unionByName(new)), current)
        months = sorted((current | written).items())
        self.notes.write({"version": version + 1, "folded": batch_id, "months": months})

    def read(self, days: set[dt.date] | None = None) -> DataFrame:
        """One row per key, or per key of the given days."""
        _, folded, current = self._state()
        new, months = self._batches(folded), current.keys()
        if days is not None:
            months = {month_number(d.year, d.month) for d in days}
        rows = self.base.read({m: side for m, side in current.items() if m in months}).unionByName(new)
        if days is not None:
            rows = rows.where(F.to_date(self.day).isin([dates.date_lit(d) for d in sorted(days)]))
        # The base alone holds each key once.
        return rows if new.isEmpty() else self._added_up(rows)

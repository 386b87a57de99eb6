"""The nightly run: check new hourly rows, refresh the store, fill the scorecard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from spendscope.config import DEFAULT_CONFIG, ReportConfig
from spendscope.operators.dimensions import Lookups
from spendscope.plans.common import run_folder
from spendscope.plans.dashboard import scorecard_from_store
from spendscope.plans.quality import split_hourly
from spendscope.plans.storage import refresh_recent
from spendscope.sources.store import FactStore
from spendscope.sources.tables import SourceTables


def nightly_update(
    tables: SourceTables,
    store: FactStore,
    cfg: ReportConfig = DEFAULT_CONFIG,
    now: dt.datetime | None = None,
    lookups: Lookups | None = None,
    rejected_dir: str | None = None,
) -> DataFrame:
    """Runs one night for ``cfg.as_of`` and returns the scorecard of the stored fact.

    1. Hourly rows that can't be placed in time or by partner are written aside with
       their outcome, to ``rejected_dir`` or a new folder; the others go on unchanged.
    2. The store is refreshed from the accepted rows: both tiers and the stamp take
       effect with one commit.
    3. The scorecard is read from the store, not from hourly rows.

    A night that stops halfway leaves the store as it was, and one that is run again
    changes nothing. Each attempt writes all rejected rows to a folder of its own. The
    run fails when the store holds no day at its end."""
    accepted, rejected = split_hourly(tables.hourly)
    rejected.write.parquet(rejected_dir or run_folder(store.spark, "rejected_hourly"))
    refresh_recent(tables.with_hourly(accepted), store, cfg, cfg.as_of, now=now, lookups=lookups)
    return scorecard_from_store(store, tables.budget, cfg)

"""Publishing loads only after they passed their check.

A load with too many invalid rows is held back whole: none of its rows reach silver or gold, so
earlier versions of its orders stay. Its invalid rows are in the quarantine table like those of any load.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion import schemas
from medallion.functions.validity import is_valid_order
from medallion.operators.cleanse import silver_updates
from medallion.operators.quality import QUARANTINE_LIMIT
from medallion.plans.jobs import refresh_gold_dates, upsert_silver, write_quarantine
from medallion.sources.notes import Notes
from medallion.sources.tables import Warehouse, WorkFolder

log = logging.getLogger("medallion")

DECISIONS = "ingest_ds date, quarantine_ratio double, published boolean"


def _notes(wh: Warehouse) -> Notes:
    return Notes(wh.spark, f"{wh.root}/_audits")


def load_decisions(wh: Warehouse) -> DataFrame:
    """Every load decided so far: its share of invalid rows, and whether it was published or held back."""
    rows = [(dt.date.fromisoformat(day), ratio, published) for day, ratio, published in _notes(wh).get("loads")]
    return wh.spark.createDataFrame(rows, DECISIONS)


def publish_audited_loads(wh: Warehouse, now: dt.datetime, limit: float = QUARANTINE_LIMIT) -> list[dt.date]:
    """Checks all loads not decided yet, publishes those that pass, and returns the ones held back.

    A load passes if less than ``limit`` of its rows are invalid. Versions of an order are compared by load
    date, so the passed loads go into silver in one step, as if one by one in ascending order. If an
    earlier load lands late, the published ones after it are applied again, so that newer versions still
    win. Decisions are noted at the end; after a stop, the same loads are checked and applied again.

    To decide a held-back load anew after its bronze was corrected, see ``reopen_load``.
    """
    wh.ensure_all()
    decided = {dt.date.fromisoformat(day): (ratio, published) for day, ratio, published in _notes(wh).get("loads")}
    bronze = wh.read(schemas.BRONZE_ORDERS)
    loads = bronze.groupBy("ingest_ds").agg((F.count_if(~is_valid_order()) / F.count("*")).alias("ratio"))
    ratios = {row.ingest_ds: row.ratio for row in loads.collect()}  # one row a load date
    new = sorted(day for day in ratios if day not in decided)
    if new:
        passed = [day for day in new if ratios[day] < limit]
        held_back = sorted(set(new) - set(passed))
        write_quarantine(wh, bronze.where(F.col("ingest_ds").isin(new)), new, now)
        again = [day for day, (_, published) in decided.items() if published and passed and day > passed[0]]
        touched = []
        if passed:
            with WorkFolder(wh.spark, "audited-loads") as work:
                rows = bronze.where(F.col("ingest_ds").isin(passed + again))
                touched = upsert_silver(wh, work.stage(silver_updates(rows, now)))
        refresh_gold_dates(wh, touched, now)
        decided |= {day: (ratios[day], day in passed) for day in new}
        _notes(wh).put("loads", [[day.isoformat(), *decided[day]] for day in sorted(decided)])
        for day in held_back:
            log.warning("load %s held back: %.1f%% of its rows are invalid", day, 100 * ratios[day])
    return [day for day in new if not decided[day][1]]


def reopen_load(wh: Warehouse, ds: dt.date) -> None:
    """Forgets the decision on a load, so that the next run checks it again."""
    _notes(wh).put("loads", [row for row in _notes(wh).get("loads") if row[0] != ds.isoformat()])

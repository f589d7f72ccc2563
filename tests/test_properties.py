"""Properties against plain-Python models: the upsert, the newest-version pick, valid + quarantined = input."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from medallion import schemas
from medallion.functions.time import epoch_micros
from medallion.operators import cleanse
from tests.helpers import NOW

UTC = dt.timezone.utc
DAYS = [dt.date(2025, 1, d) for d in range(1, 5)]
TIMES = [dt.datetime(2025, 1, d, h, tzinfo=UTC) for d in range(1, 4) for h in (0, 12)]

keys = st.sampled_from(["A", "B", "C", "D", None])
silver_rows = st.tuples(keys, st.integers(1, 3), st.sampled_from(DAYS))
update_rows = st.tuples(st.sampled_from(["A", "B", "C", "E"]), st.integers(4, 6), st.sampled_from(DAYS))


def silver_df(spark, rows):
    full = [(k, 1, 1, q, 1.0, float(q), "PAID", TIMES[0], d, TIMES[1]) for k, q, d in rows]
    return spark.createDataFrame(full, schemas.SILVER)


@settings(max_examples=6, deadline=None)
@given(st.lists(silver_rows, max_size=12), st.lists(update_rows, max_size=6, unique_by=lambda r: r[0]))
def test_upsert_matches_a_merge_model(spark, target, updates):
    got = Counter(
        (r["order_id"], r["quantity"], r["order_date"])
        for r in cleanse.merge_upsert(silver_df(spark, target), silver_df(spark, updates)).collect()
    )
    by_key = {k: (k, q, d) for k, q, d in updates}
    want = Counter(by_key.get(k, (k, q, d)) if k is not None else (k, q, d) for k, q, d in target)
    present = {k for k, _, _ in target}
    want.update(row for k, row in by_key.items() if k not in present)
    assert got == want


versions = st.tuples(
    st.sampled_from(["X", "Y"]),
    st.sampled_from(DAYS[:2]),
    st.sampled_from(TIMES[:2]),
    st.one_of(st.none(), st.integers(-1, 3)),
    st.one_of(st.none(), st.sampled_from(["NEW", "PAID"])),
)


def bronze_df(spark, rows):
    full = [(k, 1, 1, q, 2.0, s, TIMES[2], d, t, "src") for k, d, t, q, s in rows]
    return spark.createDataFrame(full, schemas.BRONZE)


@settings(max_examples=6, deadline=None)
@given(st.lists(versions, min_size=1, max_size=14))
def test_newest_version_matches_a_sort_model(spark, rows):
    df = bronze_df(spark, rows).repartition(3)
    newest = cleanse.latest_order_version(df).select(
        "order_id", "ingest_ds", F.unix_micros("_ingested_at").alias("at"), "quantity", "status"
    )
    got = {r["order_id"]: (r["ingest_ds"], r["at"], r["quantity"], r["status"]) for r in newest.collect()}

    def rank(v):
        _, d, t, q, s = v
        return (d, t, q is not None, q or 0, s is not None, s or "")

    want = {}
    for v in rows:
        k, d, t, q, s = v
        if q is None or q <= 0:
            continue
        if k not in want or rank(v) > rank(want[k]):
            want[k] = v
    assert got == {k: (d, epoch_micros(t), q, s) for k, (_, d, t, q, s) in want.items()}
    total = df.count()
    assert cleanse.valid_orders(df).count() + cleanse.quarantine_orders(df, NOW).count() == total

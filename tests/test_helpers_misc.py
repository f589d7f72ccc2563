"""Schema conforming, run-date parsing and the large-data session settings."""

from __future__ import annotations

import datetime as dt

import pytest

from medallion import schemas, session
from medallion.functions.time import as_date
from medallion.operators.cleanse import conform_to_schema


def test_conform_orders_casts_and_drops_extras(spark):
    df = spark.createDataFrame([("7", "A", "x")], "customer_id string, order_id string, extra string")
    target = schemas.T.StructType([schemas.T.StructField("order_id", schemas.T.StringType()),
                                   schemas.T.StructField("customer_id", schemas.T.IntegerType())])
    out = conform_to_schema(df, target)
    assert out.columns == ["order_id", "customer_id"] and out.first()["customer_id"] == 7


def test_conform_refuses_a_missing_column(spark):
    df = spark.createDataFrame([("A",)], "order_id string")
    with pytest.raises(ValueError, match="missing columns"):
        conform_to_schema(df, schemas.ORDER_FIELDS)


def test_run_dates():
    assert as_date("2025-02-03") == dt.date(2025, 2, 3)
    assert as_date(dt.date(2025, 2, 3)) == dt.date(2025, 2, 3)
    with pytest.raises(TypeError):
        as_date(dt.datetime(2025, 2, 3, 10))
    with pytest.raises(ValueError):
        as_date("03/02/2025")


def test_large_data_settings_size_shuffles_by_volume():
    assert session.shuffle_partitions_for(0) == 200
    assert session.shuffle_partitions_for(100 * (1 << 40)) == 409_600
    conf = session.large_data_conf(10 * (1 << 40), "s3a://shared/checkpoints")
    assert conf["spark.sql.shuffle.partitions"] == "40960"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.checkpoint.dir"] == "s3a://shared/checkpoints"

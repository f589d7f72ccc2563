"""Standard statuses, erased customers, the feed of changes and audited loads, on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from medallion import schemas
from medallion.functions.statuses import standard_status
from medallion.operators import sales
from medallion.plans import audited_loads, corrections, jobs
from medallion.sources.tables import Warehouse
from tests.helpers import NOW, bronze, day, order, silver, silver_row

D1, D2, D3 = day("2025-01-01"), day("2025-01-02"), day("2025-01-03")


def figures(gold):
    return sorted(tuple(row)[:7] for row in gold.collect())


def gold_is_right(wh):
    return figures(wh.read(schemas.GOLD_DAILY_PRODUCT_SALES)) == figures(sales.daily_product_sales(wh.read(schemas.SILVER_ORDERS), NOW))


def test_spellings_of_standard_statuses():
    assert standard_status("  paid​ ") == "PAID"
    assert standard_status("ＣＡＮＣＥＬＬＥＤ") == "CANCELLED"  # full-width letters
    assert standard_status("　new ") == "NEW"
    assert standard_status("⁠ SHIPPED") == "SHIPPED"
    assert [standard_status(s) for s in ("", "REFUNDED", "PA ID", "paıd", "CANCELED")] == [None] * 5


def test_statuses_become_standard_only_where_they_are_not(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.ensure_all()
    rows = [silver_row("A", status="cancelled ", order_date="2025-01-01"), silver_row("B", order_date="2025-01-01")]
    rows += [silver_row(f"C{i}", status=s, order_date="2025-01-02") for i, s in enumerate(["PAID", None, "", "Refunded"])]
    wh.replace_all(schemas.SILVER_ORDERS, silver(spark, [*rows, rows[0]]))
    jobs.rebuild_gold(wh, NOW)
    untouched = wh.read(schemas.SILVER_ORDERS).where(F.col("order_date") == D2).select("_metadata.file_path").distinct().collect()
    assert corrections.standardise_statuses(wh, NOW) == 1
    found = {(r.order_id, r.status, r.updated_at == NOW.replace(tzinfo=None) or r.updated_at.timestamp() == NOW.timestamp()) for r in wh.read(schemas.SILVER_ORDERS).collect()}
    assert found == {("A", "CANCELLED", True), ("B", "PAID", False), ("C0", "PAID", False), ("C1", None, False), ("C2", "", False), ("C3", "Refunded", False)}
    assert wh.read(schemas.SILVER_ORDERS).count() == 7 and gold_is_right(wh)
    assert wh.read(schemas.SILVER_ORDERS).where(F.col("order_date") == D2).select("_metadata.file_path").distinct().collect() == untouched
    assert corrections.standardise_statuses(wh, NOW) == 0


def test_erasing_a_customer_is_completed_after_a_stop(spark, workdir, monkeypatch):
    wh = Warehouse(spark, workdir)
    wh.ensure_all()
    wh.replace_all(schemas.BRONZE_ORDERS, bronze(spark, [
        order("A", customer_id=7), order("A", customer_id=None), order("A", customer_id=1), order("B", customer_id=1),
        order("C", customer_id=None, ingest_ds="2025-01-02"), order(None, customer_id=None, ingest_ds="2025-01-02"),
        order("D", customer_id=7, ingest_ds="2025-01-03"),
    ]))
    wh.replace_all(schemas.SILVER_ORDERS, silver(spark, [
        silver_row("C", customer_id=7, order_date="2025-01-02"), silver_row("C", customer_id=7, order_date="2025-01-02"),
        silver_row("B", customer_id=1), silver_row("X", customer_id=None), silver_row("D", customer_id=None, order_date="2025-01-03"),
    ]))
    jobs.quarantine_all(wh, NOW)
    jobs.rebuild_gold(wh, NOW)
    write = Warehouse.overwrite_partitions

    def stop_at_bronze(self, table, *args, **options):
        if table is schemas.BRONZE_ORDERS:
            raise RuntimeError("stopped")
        write(self, table, *args, **options)

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "overwrite_partitions", stop_at_bronze)
        with pytest.raises(RuntimeError):
            corrections.erase_customers(wh, {7}, NOW)
    # Silver no longer knows that order C was theirs, but the note does.
    report = {tuple(row) for row in corrections.erase_customers(wh, {7}, NOW).collect()}
    assert report == {("bronze.orders", D1, 2, 2), ("bronze.orders", D2, 1, 1), ("bronze.orders", D3, 1, 0)}
    assert sorted(row.order_id or "" for row in wh.read(schemas.BRONZE_ORDERS).collect()) == ["", "A", "B"]
    assert sorted(row.order_id for row in wh.read(schemas.SILVER_ORDERS).collect()) == ["B", "X"]
    assert [row.order_id for row in wh.read(schemas.QUARANTINE_ORDERS).collect()] == [None]
    assert gold_is_right(wh)
    assert corrections.erase_customers(wh, {7}, NOW).isEmpty()


def test_records_of_removed_rows_forget_erased_customers(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.ensure_all()
    wh.replace_all(schemas.SILVER_ORDERS, silver(spark, [silver_row("A", customer_id=7, amount=-1.0), silver_row("B", amount=-1.0), silver_row("C")]))
    jobs.repair_silver(wh, NOW)
    assert jobs.removed_orders(wh).count() == 2
    corrections.erase_customers(wh, {7}, NOW)
    assert [row.order_id for row in jobs.removed_orders(wh).collect()] == ["B"]


def test_a_load_written_again_replaces_its_own_changes(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.ensure_all()
    later = {"ingest_ds": "2025-01-02", "ingested_at": "2025-01-02 23:00:00"}
    wh.replace_all(schemas.BRONZE_ORDERS, bronze(spark, [
        order("A"), order("A", quantity=2), order("B"), order("B", **later), order("A", quantity=2, order_ts="2025-01-03 01:00:00", **later),
        order("C", quantity=0, **later),
    ]))
    corrections.write_change_feed(wh)
    wanted = [(D1, "A", "insert", 2, None), (D1, "B", "insert", 1, None), (D2, "A", "update", 2, D1)]

    def feed():
        rows = wh.read(schemas.ORDER_CHANGES).collect()
        return sorted((r.ingest_ds, r.order_id, r.change, r.quantity, r.old_order_date) for r in rows)

    assert feed() == wanted
    corrections.write_change_feed(wh, [D2])
    assert feed() == wanted


def test_a_bad_load_is_held_back_whole_until_it_is_corrected(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.ensure_all()

    def load(ds, *rows):
        jobs.land_bronze(wh, ds, bronze(spark, rows).drop("ingest_ds", "_ingested_at", "_source"), NOW, "test")

    def quantities():
        return {row.order_id: row.quantity for row in wh.read(schemas.SILVER_ORDERS).collect()}

    load(D1, order("A"), order("B"))
    load(D2, order("A", quantity=5), *[order(f"N{i}") for i in range(18)], order("X", quantity=0))  # exactly one in twenty
    assert audited_loads.publish_audited_loads(wh, NOW) == [D2]
    assert quantities() == {"A": 1, "B": 1} and gold_is_right(wh)
    assert wh.read(schemas.QUARANTINE_ORDERS).count() == 1
    load(D3, order("B", quantity=3))
    assert audited_loads.publish_audited_loads(wh, NOW) == []
    load(D2, order("A", quantity=5), order("B", quantity=9))
    audited_loads.reopen_load(wh, D2)
    assert audited_loads.publish_audited_loads(wh, NOW) == []
    assert quantities() == {"A": 5, "B": 3} and gold_is_right(wh)  # the later load of B still wins
    assert [(row.ingest_ds, row.published) for row in audited_loads.load_decisions(wh).collect()] == [(D1, True), (D2, True), (D3, True)]
    assert audited_loads.publish_audited_loads(wh, NOW) == []

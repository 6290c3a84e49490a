"""Table mutations against row-by-row models."""

import datetime as dt
import random
from sluice.plans import shop_jobs
from sluice.sources.files import read_table

CUST = "customer_id string, email string, lastmodified timestamp, first_name string"


def model_insert_ignore(rows, order):
    accepted, ids, emails = [], set(), set()
    for r in sorted(rows, key=order):
        if r["customer_id"] is None or r["email"] is None or r["first_name"] is None:
            continue
        if r["customer_id"] in ids or r["email"] in emails:
            continue
        accepted.append(r)
        ids.add(r["customer_id"])
        emails.add(r["email"])
    return accepted


def _order(r):
    return tuple((r[c] is not None, r[c] or "") if not isinstance(r[c], dt.datetime) else (True, r[c])
                 for c in ["lastmodified", "customer_id", "email", "first_name"])


def test_customer_load_accepts_and_rejects_every_row(spark, sf):
    accepted, rejected = shop_jobs.load_customers(spark, sf)
    total = read_table(spark, sf, "shop_customers").count()
    assert accepted.count() + rejected.count() == total
    assert accepted.groupBy("customer_id").count().where("count > 1").count() == 0
    assert accepted.groupBy("email").count().where("count > 1").count() == 0


PATCH = "update_id bigint, order_id string, set_columns array<string>, order_status string, quantity int, issued_at timestamp"
TABLE = "order_id string, order_status string, quantity int, lastmodified timestamp"


def model_patches(table, patches, columns):
    state = {r[0]: dict(zip(["order_id", "order_status", "quantity", "lastmodified"], r)) for r in table}
    for p in sorted(patches, key=lambda p: p[0]):
        row = state.get(p[1])
        if row is None:
            continue
        vals = {"order_status": p[3], "quantity": p[4]}
        changed = False
        for c in p[2]:
            if row[c] != vals[c]:
                changed = True
            row[c] = vals[c]
        if changed:
            row["lastmodified"] = p[5]
    return sorted(tuple(r.values()) for r in state.values())


def test_change_batch_has_one_row_per_order(spark, sf):
    out = shop_jobs.apply_change_batch(spark, sf)
    assert out.count() == read_table(spark, sf, "shop_orders").count()
    assert out.groupBy("order_id").count().where("count > 1").count() == 0


def test_change_batch_matches_sequential_model_on_tables(spark, data_root):
    import os

    sf01 = os.path.join(data_root, "sf0.01")
    orders = {r.order_id: r.asDict() for r in read_table(spark, sf01, "shop_orders").collect()}
    for u in sorted(read_table(spark, sf01, "order_updates").collect(), key=lambda u: u.update_id):
        row = orders.get(u.order_id)
        if row is None:
            continue
        changed = False
        for c in u.set_columns:
            if row[c] != getattr(u, c):
                changed = True
            row[c] = getattr(u, c)
        if changed:
            row["lastmodified"] = u.issued_at
    want = sorted(tuple(r.values()) for r in orders.values())
    got = sorted(tuple(r) for r in shop_jobs.apply_change_batch(spark, sf01).collect())
    assert got == want


def test_customer_load_matches_sequential_model_on_tables(spark, data_root):
    import os

    sf01 = os.path.join(data_root, "sf0.01")
    rows = [r.asDict() for r in read_table(spark, sf01, "shop_customers").collect()]
    order = ["lastmodified", "customer_id", "email", "first_name", "last_name", "address", "phone_number", "is_deleted"]

    def key(r):
        return tuple((r[c] is not None, r[c] if r[c] is not None else 0) for c in order)

    accepted, ids, emails = [], set(), set()
    for r in sorted(rows, key=key):
        if any(r[c] is None for c in ("customer_id", "first_name", "last_name", "email")):
            continue
        if r["customer_id"] in ids or r["email"] in emails:
            continue
        accepted.append(tuple(r.values()))
        ids.add(r["customer_id"])
        emails.add(r["email"])
    got, _ = shop_jobs.load_customers(spark, sf01)
    assert sorted(tuple(r) for r in got.collect()) == sorted(accepted)


def test_loads_report_what_they_rejected(spark, sf, scratch):
    from sluice.plans import shop_jobs
    from sluice.sources.files import read_table

    offered, accepted = read_table(spark, sf, "shop_customers"), shop_jobs.insert_ignore(spark, sf, f"{scratch}/rejected")
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert accepted.count() + rejected.count() == offered.count()
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {"null_required", "duplicate_customer_id", "duplicate_email"}
    shop_jobs.insert_rows(spark, sf, f"{scratch}/report")
    report = {r.name: r.accepted for r in spark.read.json(f"{scratch}/report").collect()}
    assert set(report) == {"A", "B"} and not report["B"]

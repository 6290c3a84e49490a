"""Streams survive restarts, skip repeated deliveries and equal their batch forms."""

import datetime as dt

from pyspark.sql import functions as F

from sluice.operators.cdc import current_snapshot
from sluice.sources.files import read_table
from sluice.streaming.cdc_stream import ORDER_COLUMNS, maintain_snapshot, read_snapshot
from sluice.streaming.partner_stream import (
    ingest_partner_files,
    read_ingested,
    read_quarantine,
    read_upserted,
    upsert_partner_orders,
)

LINES = "file_name string, arrived_at timestamp, line_no int, line string"
HEADER = "order_id,customer_id,product_id,order_date,order_status,quantity,price"


def _deliver(spark, landing, name, at, body):
    rows = [(name, at, i + 1, line) for i, line in enumerate([HEADER, *body])]
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(landing)


def test_ingest_skips_repeats_and_restarts(spark, scratch):
    # Partner lines made up for the test.
    t = dt.datetime(2024, 3, 5, 10)
    landing, out, chk = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/chk"
    _deliver(spark, landing, "p/2024/03/05/a.csv", t, ["O1,C,P,2024-03-01 10:00:00,Shipped,1,2.00", "bad"])
    ingest_partner_files(spark, landing, out, chk)
    _deliver(spark, landing, "p/2024/03/05/a.csv", t + dt.timedelta(hours=1), ["O1,C,P,2024-03-01 10:00:00,Shipped,1,2.00", "bad"])
    _deliver(spark, landing, "p/2024/03/06/b.csv", t + dt.timedelta(hours=2), ["O2,C,P,2024-03-02 10:00:00,pending,3,1.50"])
    ingest_partner_files(spark, landing, out, chk)
    ingest_partner_files(spark, landing, out, chk)  # nothing new: adds nothing
    got = sorted((r.file_name, r.line_no, r.order_id) for r in read_ingested(spark, out).collect())
    assert got == [("p/2024/03/05/a.csv", 2, "O1"), ("p/2024/03/06/b.csv", 2, "O2")]
    assert [(r.line_no, r.reason) for r in read_quarantine(spark, out).collect()] == [(3, "field_count")]


def test_a_delivery_may_span_micro_batches(spark, scratch):
    # Partner lines made up for the test.
    t = dt.datetime(2024, 3, 5, 10)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for hour in (0, 1):
        for first in (1, 3, 5):
            rows = [("a.csv", t + dt.timedelta(hours=hour), first + i, f"O{first + i},C,P,2024-03-01 10:00:00,Shipped,1,2.00") for i in (0, 1)]
            spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(landing)
    ingest_partner_files(spark, landing, out, f"{scratch}/chk", max_files_per_trigger=1)
    assert sorted(r.line_no for r in read_ingested(spark, out).collect()) == [2, 3, 4, 5, 6]


def test_upsert_newest_file_wins(spark, scratch):
    t = dt.datetime(2024, 3, 5, 10)
    landing, table, chk = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/chk"
    _deliver(spark, landing, "a.csv", t, ["O1,C,P,2024-03-01 10:00:00,Shipped,1,2.00"])
    upsert_partner_orders(spark, landing, table, chk)
    _deliver(spark, landing, "b.csv", t + dt.timedelta(hours=1), ["O1,C,P,2024-03-01 10:00:00,Returned,1,2.00"])
    _deliver(spark, landing, "a.csv", t + dt.timedelta(hours=2), ["O1,C,P,2024-03-01 10:00:00,Lost,1,2.00"])
    upsert_partner_orders(spark, landing, table, chk)
    got = [(r.order_id, r.order_status, r.file_name) for r in read_upserted(spark, table).collect()]
    assert got == [("O1", "Returned", "b.csv")]


def test_snapshot_stream_equals_batch_rebuild(spark, sf, scratch):
    deltas = read_table(spark, sf, "order_deltas")
    landing = f"{scratch}/deltas"
    deltas.where("batch_id <= 20").write.partitionBy("batch_id").parquet(landing)
    maintain_snapshot(spark, landing, f"{scratch}/snap", f"{scratch}/chk", 8)
    deltas.where("batch_id > 20").write.mode("append").partitionBy("batch_id").parquet(landing)
    deltas.where("batch_id = 3").write.mode("append").partitionBy("batch_id").parquet(landing)  # re-landed late batch
    maintain_snapshot(spark, landing, f"{scratch}/snap", f"{scratch}/chk", 8)
    got = {r.order_id for r in read_snapshot(spark, f"{scratch}/snap").collect()}
    want = {r.order_id for r in current_snapshot(deltas, "order_id", ORDER_COLUMNS).collect()}
    assert got == want


def test_new_files_are_processed_once(spark, scratch):
    from sluice.streaming.files import ingest_new_files

    src, dst, chk = f"{scratch}/in", f"{scratch}/out", f"{scratch}/chk"
    import os

    os.makedirs(src)
    with open(f"{src}/a.csv", "w") as fh:
        fh.write("id,v\n1,x\n2,y\n")
    upper = lambda df: df.withColumn("v", F.upper("v"))
    ingest_new_files(spark, src, "id int, v string", dst, chk, upper)
    with open(f"{src}/b.csv", "w") as fh:
        fh.write("id,v\n3,z\n")
    ingest_new_files(spark, src, "id int, v string", dst, chk, upper)
    ingest_new_files(spark, src, "id int, v string", dst, chk, upper)
    assert sorted(tuple(r) for r in spark.read.parquet(dst).collect()) == [(1, "X"), (2, "Y"), (3, "Z")]


def test_keyed_table_after_replays(spark, scratch):
    from sluice.streaming.keyed import KeyedTable

    schema = "k string, t int, v string"
    table = KeyedTable(spark, f"{scratch}/kt", "k", ["t"], schema, ["k", "t", "v"])
    assert table.read().count() == 0
    batches = [[("a", 1, "x"), ("b", 1, "x")], [("a", 3, "y")], [("a", 2, "late"), ("c", 1, "z")], [("b", 5, "w")]]
    for i, rows in enumerate(batches):
        table.apply(spark.createDataFrame(rows, schema), i)
    table.apply(spark.createDataFrame(batches[3], schema), 3)  # replaying the last batch changes nothing
    table.apply(spark.createDataFrame(batches[1], schema), 1)
    table.apply(spark.createDataFrame(batches[3], schema), 3)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 3, "y"), ("b", 5, "w"), ("c", 1, "z")]
    assert sorted(tuple(r) for r in table.read(before=1).collect()) == [("a", 1, "x"), ("b", 1, "x")]


def test_ingest_raw_partner_files(spark, scratch):
    import os

    src, out, chk = f"{scratch}/incoming", f"{scratch}/out", f"{scratch}/chk"
    os.makedirs(f"{src}/2024/03/05")
    # A partner file made up for the test, with a carriage return, a blank line and a bad line.
    with open(f"{src}/2024/03/05/p-1.csv", "w", newline="") as fh:
        fh.write(HEADER + "\nO1,C,P,2024-03-01 10:00:00,Shipped,1,2.00\r\n\nO2,C,P,bad,Shipped,1,2.00\n")
    ingest_partner_files(spark, f"{src}/*/*/*", out, chk, raw_files=True)
    got = [(r.file_name, r.line_no, r.order_id) for r in read_ingested(spark, out).collect()]
    assert len(got) == 1 and got[0][1:] == (2, "O1") and got[0][0].endswith("2024/03/05/p-1.csv")
    assert [(r.line_no, r.reason) for r in read_quarantine(spark, out).collect()] == [(4, "bad_date")]

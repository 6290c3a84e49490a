"""Ordering, approximate aggregates and plan shapes."""

import random

from pyspark.sql import functions as F

from sluice.operators.ordering import preview, sort_with_position
from sluice.plans import shop_jobs
from sluice.sources.files import read_table


def test_global_position_matches_python_sort(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([None, rng.randint(0, 50)])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id bigint, v bigint").repartition(7)
    out = sort_with_position(df, [F.col("v").desc_nulls_last(), F.col("id")])
    got = [(r.position, r.id) for r in out.orderBy("position").collect()]
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(want)]


def test_preview_is_top_k(spark):
    df = spark.range(100).withColumn("g", F.col("id") % 3)
    out = preview(df, 4, [F.col("id").desc()])
    assert [tuple(r) for r in out.collect()] == [(1, 99, 0), (2, 98, 2), (3, 97, 1), (4, 96, 0)]
    assert "TakeOrderedAndProject" in out._jdf.queryExecution().executedPlan().toString()
    anyn = preview(df, 3)
    assert [r.position for r in anyn.collect()] == [1, 2, 3]


def test_profile_is_exact_for_small_and_close_for_large(spark, sf):
    orders = read_table(spark, sf, "shop_orders")
    prof = {r.column_name: r for r in shop_jobs.approx_distinct_profile(spark, sf).collect()}
    assert [prof[c].position for c in orders.columns] == list(range(1, len(orders.columns) + 1))
    for c in orders.columns:
        exact = orders.select(c).where(F.col(c).isNotNull()).distinct().count()
        est = prof[c].distinct_estimate
        assert est == exact if exact <= 100 else abs(est - exact) <= 0.05 * exact
        assert prof[c].null_count + prof[c].non_null_count == orders.count()


def test_plans_stay_in_the_jvm_and_prune_columns(spark, sf):
    plan = shop_jobs.revenue_by_category(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<product_id:string,quantity:int,price:decimal(10,2),is_deleted:boolean>" in plan
    filt = shop_jobs.filter_project(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_status), IsNotNull(quantity), EqualTo(order_status,Completed)" in filt


def test_join_checked_falls_back_to_a_shuffle_join(spark):
    from sluice.runtime import join_checked

    big = spark.range(1000).withColumn("k", F.col("id") % 10)
    small = spark.range(10).withColumnRenamed("id", "k")
    small_plan = join_checked(big, small, "k")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in small_plan
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for limits in ({"max_rows": 5}, {"max_bytes": 10}):
            plan = join_checked(big, small, "k", **limits)
            assert "BroadcastHashJoin" not in plan._jdf.queryExecution().executedPlan().toString()
            assert plan.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_tuned_conf_scales_partitions():
    from sluice.runtime import tuned_conf

    small = tuned_conf(10 * 2**20, 8)
    huge = tuned_conf(100 * 2**40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert huge["spark.sql.shuffle.partitions"] == "200000"  # capped; AQE merges what is small
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_join_checked_skips_counting_a_large_plain_read(spark, sf):
    from sluice.runtime import _shrinks, join_checked

    orders = read_table(spark, sf, "shop_orders")
    assert not _shrinks(orders.select("order_id"))
    assert _shrinks(orders.groupBy("customer_id").count())
    joined = join_checked(orders.select("order_id", "customer_id"), orders.select("order_id"), "order_id", max_bytes=1)
    assert not joined.is_cached and joined.count() == orders.count()


def test_second_run_sees_replaced_tables_and_nothing_stays_cached(spark, scratch):
    product = "product_id string, product_name string, category string, price decimal(10,2), stock_quantity int, lastmodified timestamp, is_deleted boolean"
    order = "order_id string, customer_id string, product_id string, order_date timestamp_ntz, order_status string, quantity int, price decimal(10,2), lastmodified timestamp, is_deleted boolean"
    spark.createDataFrame([("O1", None, "P1", None, None, 1, None, None, False)], order).write.parquet(f"{scratch}/shop_orders.parquet")
    for name, missing in (("P2", 1), ("P1", 0)):
        spark.createDataFrame([(name, None, None, None, None, None, False)], product).write.mode("overwrite").parquet(f"{scratch}/shop_products.parquet")
        assert shop_jobs.orders_unknown_products(spark, scratch).count() == missing
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()

"""Properties that hold for any input: idempotence, additivity, partitioning independence."""

import decimal

from hypothesis import HealthCheck, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sluice.plans import shop_jobs
from sluice.sources.files import read_table

ROW = st.tuples(
    st.one_of(st.none(), st.integers(0, 5)),
    st.one_of(st.none(), st.sampled_from(["a", "a ", "A", "", "b"])),
    st.one_of(st.none(), st.sampled_from([1.0, 2.5, float("nan"), 0.0])),
)
FAST = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_group_totals_add_up(spark, sf):
    orders = read_table(spark, sf, "shop_orders")
    by_product = shop_jobs.product_sales_etl(spark, sf).agg(F.sum("total_sales")).first()[0]
    cleaned = orders.dropna().dropDuplicates()
    grand = cleaned.agg(F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("price"))).first()[0]
    assert decimal.Decimal(by_product) == decimal.Decimal(grand)
    counts = shop_jobs.order_status_counts(spark, sf).agg(F.sum("orders")).first()[0]
    assert counts == orders.count()

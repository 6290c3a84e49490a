"""Jobs over the shop tables: ``shop_orders``, ``shop_products``, ``shop_customers``,
``order_updates`` and ``order_deltas``.

Every job takes ``(spark, data_dir)``. Jobs that produce a new table version
write it to a fresh run folder (never over their input) and return it read
back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.money import line_amount, money_sum
from sluice.operators.aggregate import group_collect as group_collect_op
from sluice.operators.clean import clean_nulls_dups
from sluice.operators.mutate import (
    CUSTOMER_ORDER,
    audit_defaults,
    insert_ignore as insert_ignore_op,
    insert_statements,
    upsert_latest,
    with_defaults,
)
from sluice.operators.mutate import apply_change_batch as apply_change_batch_op
from sluice.operators.mutate import patch_audit
from sluice.operators.mutate import update_where as update_where_op
from sluice.operators.ordering import preview, top_k
from sluice.operators.quality import key_violations, length_violations, null_violations
from sluice.operators.records import normalize_case as normalize_case_op
from sluice.operators.shop import (
    column_profile,
    customer_spend,
    daily_revenue,
    email_case_collisions,
    orders_without_product,
    revenue_by_category as revenue_by_category_op,
    status_counts,
    stock_value,
)
from sluice.runtime import join_checked, run_dir
from sluice.sources.files import read_parquet, read_table, write_json_lines, write_parquet

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "order_status",
    "quantity",
    "price",
    "lastmodified",
    "is_deleted",
]
CUSTOMER_COLUMNS = [
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "address",
    "phone_number",
    "lastmodified",
    "is_deleted",
]
PATCHABLE = ["order_status", "quantity", "price", "is_deleted"]
LOAD_TIME = datetime(2024, 7, 1, tzinfo=timezone.utc)
SPLIT_DATE = "2024-06-01"


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def _fresh(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    """Write a new table version to a fresh folder and return it read back."""
    path = run_dir(spark, job)
    write_parquet(df, path)
    return read_parquet(spark, path)


def product_sales_etl(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Clean order rows (no nulls, no repeats), then total exact sales per product."""
    root = out_root or run_dir(spark, "product_sales_etl")
    write_parquet(clean_nulls_dups(_orders(spark, data_dir)), f"{root}/cleaned")
    cleaned = read_parquet(spark, f"{root}/cleaned")
    totals = cleaned.groupBy("product_id").agg(
        money_sum(line_amount()).alias("total_sales"), F.count(F.lit(1)).alias("order_count")
    )
    write_parquet(totals, f"{root}/product_totals")
    return read_parquet(spark, f"{root}/product_totals")


def filter_project(
    spark: SparkSession,
    data_dir: str,
    predicate: str = "order_status = 'Completed' AND quantity >= 2",
    columns=("order_id", "customer_id", "quantity", "price"),
) -> DataFrame:
    """Rows where the SQL predicate is true, projected to ``columns`` (pushed to the scan)."""
    return _orders(spark, data_dir).where(predicate).select(*columns)


def limit_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First n orders by lastmodified (newest first, nulls last), then order id."""
    return preview(_orders(spark, data_dir), n, [F.col("lastmodified").desc_nulls_last(), F.col("order_id").asc()])


def group_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids of every (exact) category."""
    return group_collect_op(
        read_table(spark, data_dir, "shop_products"), ["category"], "product_id", "product_ids", "product_count"
    )


def normalize_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with upper-cased text columns and a title-cased product name."""
    return normalize_case_op(read_table(spark, data_dir, "shop_products"), title_source="product_name")


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and orders per normalized product category."""
    return revenue_by_category_op(_orders(spark, data_dir), read_table(spark, data_dir, "shop_products"))


def customer_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: live orders, exact spend and first and last order date."""
    return customer_spend(_orders(spark, data_dir))


def top_customers_by_spend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k biggest spenders; ties broken by customer id."""
    spend = customer_spend(_orders(spark, data_dir)).select("customer_id", "spend")
    return top_k(spend, k, [F.col("spend").desc(), F.col("customer_id").asc()]).select(
        F.col("rank").cast("int"), "customer_id", "spend"
    )


def daily_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue per order day, cancelled and deleted orders left out."""
    return daily_revenue(_orders(spark, data_dir))


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and soft-deleted rows per normalized order status."""
    return status_counts(_orders(spark, data_dir))


def product_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock units, value at list price and out-of-stock count per category."""
    return stock_value(read_table(spark, data_dir, "shop_products"))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order column: exact null counts and an approximate distinct count."""
    return column_profile(_orders(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offered customers breaking NOT NULL on id, names or email."""
    return null_violations(
        read_table(spark, data_dir, "shop_customers"),
        ["customer_id", "first_name", "last_name", "email"],
        ["customer_id", "email", "lastmodified"],
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of the customer primary key and unique email."""
    return key_violations(read_table(spark, data_dir, "shop_customers"), ["customer_id", "email"])


# Declared VARCHAR lengths of the customer and product tables.
CUSTOMER_LIMITS = {"customer_id": 255, "first_name": 255, "last_name": 255, "email": 255, "phone_number": 20}
PRODUCT_LIMITS = {"product_id": 255, "product_name": 255, "category": 255}


def customer_email_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offered customer emails that collide when case and outer spaces are ignored."""
    return email_case_collisions(read_table(spark, data_dir, "shop_customers"))


def orders_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders naming a product id missing from the products table."""
    return orders_without_product(_orders(spark, data_dir), read_table(spark, data_dir, "shop_products"))


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than their column's declared length, in both tables."""
    customers = length_violations(read_table(spark, data_dir, "shop_customers"), "shop_customers", "customer_id", CUSTOMER_LIMITS)
    products = length_violations(read_table(spark, data_dir, "shop_products"), "shop_products", "product_id", PRODUCT_LIMITS)
    return customers.unionByName(products)


def apply_defaults(spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME) -> DataFrame:
    """Offered customers without audit columns, given the table defaults."""
    offered = read_table(spark, data_dir, "shop_customers").drop("lastmodified", "is_deleted")
    return with_defaults(offered, audit_defaults(now), CUSTOMER_COLUMNS)


def insert_rows_with_report(spark: SparkSession, data_dir: str):
    """Table before June 2024, then statement A (the later orders) and B (batch 35 images)."""
    orders = _orders(spark, data_dir)
    early = F.col("order_date") < F.lit(SPLIT_DATE).cast("timestamp_ntz")
    base = orders.where(early | F.col("order_date").isNull())
    stmt_a = orders.where(~(early | F.col("order_date").isNull()))
    stmt_b = read_table(spark, data_dir, "order_deltas").where(F.col("batch_id") == 35).select(*ORDER_COLUMNS)
    return insert_statements(base, [("A", stmt_a), ("B", stmt_b)], "order_id")


def insert_rows(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """The orders table after inserting the June orders and the last landed batch as two statements.

    What became of each statement is written to ``report_dir`` (or a new folder) as JSON lines: name,
    accepted, violation, example_key.
    """
    table, results = insert_rows_with_report(spark, data_dir)
    rows = [(r.name, r.accepted, r.violation, r.example_key) for r in results]
    report = spark.createDataFrame(rows, "name string, accepted boolean, violation string, example_key string")
    write_json_lines(report, report_dir or run_dir(spark, "insert_rows_report"))
    return table


def load_customers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Insert-ignore load of offered customers: ``(accepted, rejected)``."""
    return insert_ignore_op(
        read_table(spark, data_dir, "shop_customers"),
        unique_keys=["customer_id", "email"],
        required=["customer_id", "first_name", "last_name", "email"],
        order_by=CUSTOMER_ORDER,
    )


def insert_ignore(spark: SparkSession, data_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Offered customers accepted by an INSERT IGNORE load with unique id and email.

    The rejected ones are written to ``rejected_dir`` (or a new folder) with their ``reason``.
    """
    accepted, rejected = load_customers(spark, data_dir)
    write_parquet(rejected, rejected_dir or run_dir(spark, "insert_ignore_rejected"))
    return accepted


def orders_orphan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose customer was not loaded; the loaded ids are joined by size check."""
    accepted, _ = load_customers(spark, data_dir)
    orders = _orders(spark, data_dir).where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    return join_checked(orders, accepted.select("customer_id"), "customer_id", "left_anti").select(
        "order_id", "customer_id"
    )


def update_where(spark: SparkSession, data_dir: str, now: datetime = LOAD_TIME) -> DataFrame:
    """Cancel pending orders placed before 2024 (quantity 0)."""
    cond = (F.col("order_status") == "Pending") & (F.col("order_date") < F.lit("2024-01-01").cast("timestamp_ntz"))
    return update_where_op(
        _orders(spark, data_dir), cond, {"order_status": F.lit("Cancelled"), "quantity": F.lit(0)}, now
    )


def apply_change_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base + inserts, then keyed partial updates; written to a new snapshot."""
    orders = _orders(spark, data_dir)
    early = F.col("order_date") < F.lit(SPLIT_DATE).cast("timestamp_ntz")
    base = orders.where(early | F.col("order_date").isNull())
    inserts = orders.where(~(early | F.col("order_date").isNull()))
    updated = apply_change_batch_op(base, inserts, read_table(spark, data_dir, "order_updates"), "order_id", PATCHABLE)
    return _fresh(spark, "apply_change_batch", updated)


def order_updates_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every order update against the orders table: unknown order, nothing
    assigned, nothing changed, or changed."""
    return patch_audit(_orders(spark, data_dir), read_table(spark, data_dir, "order_updates"), "order_id", PATCHABLE)


def customer_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest offer per customer id replaces older ones; deleted customers dropped."""
    merged = upsert_latest(
        read_table(spark, data_dir, "shop_customers"),
        "customer_id",
        ["lastmodified", "email", "first_name", "last_name", "address", "phone_number", "is_deleted"],
    )
    return _fresh(spark, "customer_upsert_latest", merged)


# Reference SQL (DuckDB dialect) stating what the jobs above return; the
# tables are views named after them.

PRODUCT_SALES_SQL = """
WITH c AS (
  SELECT DISTINCT * FROM shop_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
    AND order_status IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL AND lastmodified IS NOT NULL
    AND is_deleted IS NOT NULL
)
SELECT product_id, CAST(sum(CAST(quantity AS DECIMAL(10,0)) * price) AS DECIMAL(38,2)) AS total_sales,
       count(*) AS order_count
FROM c GROUP BY product_id
"""

COMPLETED_MULTI_UNIT_ORDERS_SQL = """
SELECT order_id, customer_id, quantity, price FROM shop_orders
WHERE order_status = 'Completed' AND quantity >= 2
"""

PRODUCTS_PER_CATEGORY_SQL = """
SELECT category, list_sort(list(product_id)) AS product_ids, count(*) AS product_count
FROM shop_products GROUP BY category
"""

NEWEST_ORDERS_PREVIEW_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY lastmodified DESC NULLS LAST, order_id) AS position, * FROM shop_orders
) WHERE position <= 5
"""

CATEGORY_REVENUE_SQL = """
SELECT upper(trim(p.category, ' \t\n\r')) AS category,
       CAST(sum(CAST(o.quantity AS DECIMAL(10,0)) * o.price) AS DECIMAL(38,2)) AS revenue,
       sum(o.quantity) AS units, count(*) AS orders
FROM shop_orders o JOIN shop_products p ON o.product_id = p.product_id
WHERE NOT coalesce(o.is_deleted, false) AND o.quantity IS NOT NULL AND o.price IS NOT NULL
GROUP BY 1
"""

CUSTOMER_SPEND_SQL = """
SELECT customer_id, count(*) AS orders,
       coalesce(CAST(sum(CAST(quantity AS DECIMAL(10,0)) * price) AS DECIMAL(38,2)), 0) AS spend,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM shop_orders
WHERE NOT coalesce(is_deleted, false) AND customer_id IS NOT NULL
GROUP BY customer_id
"""

TOP_TEN_SPENDERS_SQL = """
WITH s AS (
  SELECT customer_id, coalesce(CAST(sum(CAST(quantity AS DECIMAL(10,0)) * price) AS DECIMAL(38,2)), 0) AS spend
  FROM shop_orders WHERE NOT coalesce(is_deleted, false) AND customer_id IS NOT NULL GROUP BY customer_id
)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank, customer_id, spend FROM s)
WHERE rank <= 10
"""

DAILY_REVENUE_SQL = """
SELECT CAST(order_date AS DATE) AS day, count(*) AS orders, sum(quantity) AS units,
       CAST(sum(CAST(quantity AS DECIMAL(10,0)) * price) AS DECIMAL(38,2)) AS revenue
FROM shop_orders
WHERE NOT coalesce(is_deleted, false) AND order_date IS NOT NULL
  AND (order_status IS NULL OR lower(trim(order_status, ' \t\n\r')) <> 'cancelled')
GROUP BY 1
"""

STATUS_COUNTS_SQL = """
SELECT lower(trim(order_status, ' \t\n\r')) AS status, count(*) AS orders,
       count(*) FILTER (WHERE is_deleted) AS deleted
FROM shop_orders GROUP BY 1
"""

CATEGORY_STOCK_VALUE_SQL = """
SELECT upper(trim(category, ' \t\n\r')) AS category, count(*) AS products, sum(stock_quantity) AS units,
       CAST(sum(CAST(stock_quantity AS DECIMAL(10,0)) * price) AS DECIMAL(38,2)) AS stock_value,
       count(*) FILTER (WHERE stock_quantity = 0) AS out_of_stock
FROM shop_products WHERE NOT coalesce(is_deleted, false) GROUP BY 1
"""

CUSTOMER_NOT_NULL_VIOLATIONS_SQL = """
SELECT customer_id, email, lastmodified,
       list_filter([CASE WHEN customer_id IS NULL THEN 'customer_id' END,
                    CASE WHEN first_name IS NULL THEN 'first_name' END,
                    CASE WHEN last_name IS NULL THEN 'last_name' END,
                    CASE WHEN email IS NULL THEN 'email' END], lambda x: x IS NOT NULL) AS null_columns
FROM shop_customers
WHERE customer_id IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL
"""

CUSTOMER_KEY_REPEATS_SQL = """
SELECT 'customer_id' AS key_name, customer_id AS key_value, count(*) AS occurrences
FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'email', email, count(*) FROM shop_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""

OVERLONG_TEXT_SQL = """
SELECT 'shop_customers' AS table_name, customer_id AS row_key, c AS column_name, len AS length, m AS max_length
FROM (
  SELECT customer_id, 'customer_id' AS c, length(customer_id) AS len, 255 AS m FROM shop_customers
  UNION ALL SELECT customer_id, 'first_name', length(first_name), 255 FROM shop_customers
  UNION ALL SELECT customer_id, 'last_name', length(last_name), 255 FROM shop_customers
  UNION ALL SELECT customer_id, 'email', length(email), 255 FROM shop_customers
  UNION ALL SELECT customer_id, 'phone_number', length(phone_number), 20 FROM shop_customers
) WHERE len > m
UNION ALL
SELECT 'shop_products', product_id, c, len, m
FROM (
  SELECT product_id, 'product_id' AS c, length(product_id) AS len, 255 AS m FROM shop_products
  UNION ALL SELECT product_id, 'product_name', length(product_name), 255 FROM shop_products
  UNION ALL SELECT product_id, 'category', length(category), 255 FROM shop_products
) WHERE len > m
"""

CUSTOMERS_WITH_DEFAULTS_SQL = """
SELECT customer_id, first_name, last_name, email, address, phone_number,
       TIMESTAMPTZ '2024-07-01 00:00:00+00' AS lastmodified, false AS is_deleted
FROM shop_customers
"""

ORDERS_AFTER_TWO_INSERTS_SQL = """
WITH base AS (SELECT * FROM shop_orders WHERE order_date < TIMESTAMP '2024-06-01' OR order_date IS NULL),
a AS (SELECT * FROM shop_orders WHERE order_date >= TIMESTAMP '2024-06-01'),
a_ok AS (
  SELECT (SELECT count(*) FILTER (WHERE order_id IS NULL) = 0 AND count(order_id) = count(DISTINCT order_id) FROM a)
     AND NOT EXISTS (SELECT 1 FROM a JOIN base USING (order_id)) AS ok
),
t1 AS (
  SELECT *, 'base' AS accepted_by FROM base
  UNION ALL SELECT a.*, 'A' FROM a, a_ok WHERE a_ok.ok
),
b AS (
  SELECT order_id, customer_id, product_id, order_date, order_status, quantity, price, lastmodified, is_deleted
  FROM order_deltas WHERE batch_id = 35
),
b_ok AS (
  SELECT (SELECT count(*) FILTER (WHERE order_id IS NULL) = 0 AND count(order_id) = count(DISTINCT order_id) FROM b)
     AND NOT EXISTS (SELECT 1 FROM b JOIN t1 USING (order_id)) AS ok
)
SELECT * FROM t1
UNION ALL SELECT b.*, 'B' FROM b, b_ok WHERE b_ok.ok
"""

CANCEL_OLD_PENDING_SQL = """
WITH m AS (
  SELECT *, coalesce(order_status = 'Pending' AND order_date < TIMESTAMP '2024-01-01', false) AS hit FROM shop_orders
)
SELECT order_id, customer_id, product_id, order_date,
       CASE WHEN hit THEN 'Cancelled' ELSE order_status END AS order_status,
       CASE WHEN hit THEN 0 ELSE quantity END AS quantity,
       price,
       CASE WHEN hit AND (order_status IS DISTINCT FROM 'Cancelled' OR quantity IS DISTINCT FROM 0)
            THEN TIMESTAMPTZ '2024-07-01 00:00:00+00' ELSE lastmodified END AS lastmodified,
       is_deleted
FROM m
"""

LATEST_CUSTOMER_OFFERS_SQL = """
SELECT customer_id, first_name, last_name, email, address, phone_number, lastmodified, is_deleted FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY lastmodified DESC NULLS LAST, email DESC NULLS LAST, first_name DESC NULLS LAST,
             last_name DESC NULLS LAST, address DESC NULLS LAST, phone_number DESC NULLS LAST,
             is_deleted DESC NULLS LAST) AS rn
  FROM shop_customers WHERE customer_id IS NOT NULL
) WHERE rn = 1 AND NOT coalesce(is_deleted, false)
"""

EMAIL_CASE_COLLISIONS_SQL = """
SELECT lower(trim(email, ' \t\n\r')) AS email_key, count(*) AS offers, count(DISTINCT email) AS spellings,
       count(DISTINCT customer_id) AS customers
FROM shop_customers WHERE email IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT email) > 1 OR count(DISTINCT customer_id) > 1
"""

ORDERS_UNKNOWN_PRODUCTS_SQL = """
SELECT order_id, product_id FROM shop_orders o
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = o.product_id)
"""

ORDER_UPDATE_OUTCOMES_SQL = """
WITH cols(col) AS (VALUES ('order_status'), ('quantity'), ('price'), ('is_deleted')),
cells AS (
  SELECT u.update_id, u.order_id, t.col,
         CASE t.col WHEN 'order_status' THEN u.order_status WHEN 'quantity' THEN CAST(u.quantity AS VARCHAR)
                    WHEN 'price' THEN CAST(u.price AS VARCHAR) ELSE CAST(u.is_deleted AS VARCHAR) END AS v
  FROM order_updates u, unnest(u.set_columns) t(col)
  WHERE t.col IN (SELECT col FROM cols) AND u.order_id IN (SELECT order_id FROM shop_orders)
),
firsts AS (
  SELECT -9223372036854775808 AS update_id, o.order_id, c.col,
         CASE c.col WHEN 'order_status' THEN o.order_status WHEN 'quantity' THEN CAST(o.quantity AS VARCHAR)
                    WHEN 'price' THEN CAST(o.price AS VARCHAR) ELSE CAST(o.is_deleted AS VARCHAR) END AS v
  FROM shop_orders o, cols c
  WHERE o.order_id IN (SELECT order_id FROM order_updates)
),
seq AS (
  SELECT update_id, v, lag(v) OVER (PARTITION BY order_id, col ORDER BY update_id) AS prev
  FROM (SELECT * FROM cells UNION ALL SELECT * FROM firsts)
),
ch AS (
  SELECT update_id, bool_or(v IS DISTINCT FROM prev) AS any_changed
  FROM seq WHERE update_id > -9223372036854775808 GROUP BY update_id
)
SELECT u.update_id, u.order_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = u.order_id) THEN 'unknown_key'
            WHEN len(list_filter(u.set_columns, lambda c: c IN ('order_status', 'quantity', 'price', 'is_deleted'))) = 0
              THEN 'empty'
            WHEN coalesce(ch.any_changed, false) THEN 'changed'
            ELSE 'no_change' END AS outcome
FROM order_updates u LEFT JOIN ch USING (update_id)
"""

CHANGE_BATCH_SNAPSHOT_SQL = """
WITH cols(col) AS (VALUES ('order_status'), ('quantity'), ('price'), ('is_deleted')),
known AS (SELECT u.* FROM order_updates u WHERE u.order_id IN (SELECT order_id FROM shop_orders)),
cells AS (
  SELECT u.update_id, u.order_id, t.col,
         CASE t.col WHEN 'order_status' THEN u.order_status WHEN 'quantity' THEN CAST(u.quantity AS VARCHAR)
                    WHEN 'price' THEN CAST(u.price AS VARCHAR) ELSE CAST(u.is_deleted AS VARCHAR) END AS v
  FROM known u, unnest(u.set_columns) t(col)
  WHERE t.col IN (SELECT col FROM cols)
),
firsts AS (
  SELECT -9223372036854775808 AS update_id, o.order_id, c.col,
         CASE c.col WHEN 'order_status' THEN o.order_status WHEN 'quantity' THEN CAST(o.quantity AS VARCHAR)
                    WHEN 'price' THEN CAST(o.price AS VARCHAR) ELSE CAST(o.is_deleted AS VARCHAR) END AS v
  FROM shop_orders o, cols c
  WHERE o.order_id IN (SELECT order_id FROM known)
),
seq AS (
  SELECT update_id, v IS DISTINCT FROM lag(v) OVER (PARTITION BY order_id, col ORDER BY update_id) AS changed
  FROM (SELECT * FROM cells UNION ALL SELECT * FROM firsts)
),
changing AS (SELECT DISTINCT update_id FROM seq WHERE changed AND update_id > -9223372036854775808),
mods AS (
  SELECT order_id, arg_max(issued_at, update_id) AS lm FROM known WHERE update_id IN (SELECT update_id FROM changing)
  GROUP BY order_id
),
finals AS (
  SELECT order_id,
         count(*) FILTER (WHERE list_contains(set_columns, 'order_status')) AS n_s,
         arg_max_null(order_status, CASE WHEN list_contains(set_columns, 'order_status') THEN update_id END) AS s,
         count(*) FILTER (WHERE list_contains(set_columns, 'quantity')) AS n_q,
         arg_max_null(quantity, CASE WHEN list_contains(set_columns, 'quantity') THEN update_id END) AS q,
         count(*) FILTER (WHERE list_contains(set_columns, 'price')) AS n_p,
         arg_max_null(price, CASE WHEN list_contains(set_columns, 'price') THEN update_id END) AS p,
         count(*) FILTER (WHERE list_contains(set_columns, 'is_deleted')) AS n_d,
         arg_max_null(is_deleted, CASE WHEN list_contains(set_columns, 'is_deleted') THEN update_id END) AS d
  FROM known GROUP BY order_id
)
SELECT o.order_id, o.customer_id, o.product_id, o.order_date,
       CASE WHEN f.n_s > 0 THEN f.s ELSE o.order_status END AS order_status,
       CASE WHEN f.n_q > 0 THEN f.q ELSE o.quantity END AS quantity,
       CASE WHEN f.n_p > 0 THEN f.p ELSE o.price END AS price,
       coalesce(m.lm, o.lastmodified) AS lastmodified,
       CASE WHEN f.n_d > 0 THEN f.d ELSE o.is_deleted END AS is_deleted
FROM shop_orders o LEFT JOIN finals f USING (order_id) LEFT JOIN mods m USING (order_id)
"""

_INSERT_IGNORE_WALK = """
WITH RECURSIVE ordered AS (
  SELECT *, row_number() OVER (
    ORDER BY lastmodified NULLS FIRST, customer_id NULLS FIRST, email NULLS FIRST, first_name NULLS FIRST,
             last_name NULLS FIRST, address NULLS FIRST, phone_number NULLS FIRST, is_deleted NULLS FIRST) AS rn
  FROM shop_customers
),
walk AS (
  SELECT CAST(0 AS BIGINT) AS rn, []::VARCHAR[] AS ids, []::VARCHAR[] AS emails, false AS acc
  UNION ALL
  SELECT n.rn,
         CASE WHEN n.acc THEN list_append(n.ids, n.customer_id) ELSE n.ids END,
         CASE WHEN n.acc THEN list_append(n.emails, n.email) ELSE n.emails END,
         n.acc
  FROM (
    SELECT o.rn, o.customer_id, o.email, w.ids, w.emails,
           (o.customer_id IS NOT NULL AND o.first_name IS NOT NULL AND o.last_name IS NOT NULL
            AND o.email IS NOT NULL AND NOT list_contains(w.ids, o.customer_id)
            AND NOT list_contains(w.emails, o.email)) AS acc
    FROM walk w JOIN ordered o ON o.rn = w.rn + 1
  ) n
),
accepted AS (
  SELECT o.customer_id, o.first_name, o.last_name, o.email, o.address, o.phone_number, o.lastmodified, o.is_deleted
  FROM ordered o JOIN walk w USING (rn) WHERE w.acc
)
"""

INSERT_IGNORE_ACCEPTED_SQL = _INSERT_IGNORE_WALK + "SELECT * FROM accepted"

ORPHAN_CUSTOMER_ORDERS_SQL = _INSERT_IGNORE_WALK + """
SELECT order_id, customer_id FROM shop_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accepted)
"""

CASE_NORMALIZED_PRODUCTS_SQL = """
SELECT upper(product_id) AS product_id, upper(product_name) AS product_name, upper(category) AS category, price,
       stock_quantity, lastmodified, is_deleted,
       array_to_string(list_transform(string_split(trim(regexp_replace(product_name, '\\s+', ' ', 'g')), ' '),
                                      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS name_title
FROM shop_products
"""

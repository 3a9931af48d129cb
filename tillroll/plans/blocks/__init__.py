"""The relational building blocks the analyses are made of, each shown on the data set's tables.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame: scans of each table,
temp views and a chained-CTE query, projections, filters and predicates, the join shapes
(inner, three-way, date-range, right outer), de-duplicating grouping, ordered output, and
the date functions.  Building blocks that already are a whole analysis (ranking windows,
running sums, top-k, two-level aggregation, month series, ...) are not repeated here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import month_start, utc_date
from tillroll.plans import ledger
from tillroll.plans.sales import paired
from tillroll.sources import bind_dataset, read_table

# Spark SQL of the chained-CTE block: monthly net flow, and each customer's span read from it.
MONTHLY_NET_WITH_SPAN_SQL = """
WITH monthly AS (
    SELECT customer_id, trunc(txn_date, 'MM') AS month_start,
           SUM(CASE WHEN txn_type = 'deposit' THEN txn_amount
                    WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount END) AS net
    FROM customer_transactions
    WHERE txn_date IS NOT NULL
    GROUP BY customer_id, trunc(txn_date, 'MM')
),
span AS (
    SELECT customer_id, MIN(month_start) AS first_month, MAX(month_start) AS last_month
    FROM monthly
    GROUP BY customer_id
)
SELECT m.customer_id, m.month_start, m.net, s.first_month, s.last_month
FROM monthly AS m
JOIN span AS s ON m.customer_id = s.customer_id
"""


def scan_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows and columns of purchases."""
    return read_table(spark, data_dir, "purchases")


def scan_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows and columns of the menu."""
    return read_table(spark, data_dir, "menu")


def scan_loyalty_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows and columns of the membership feed."""
    return read_table(spark, data_dir, "loyalty_members")


def scan_customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows and columns of the ledger."""
    return read_table(spark, data_dir, "customer_transactions")


def scan_customer_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows and columns of the allocation history."""
    return read_table(spark, data_dir, "customer_nodes")


def scan_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows and columns of the regions."""
    return read_table(spark, data_dir, "regions")


def define_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the priced purchases (purchases paired with the menu) as temp view ``priced_purchases``."""
    tables = bind_dataset(spark, data_dir)
    priced = paired(tables["purchases"], tables["menu"])
    columns = ["customer_id", "order_date", "product_id", "product_name", "price"]
    priced.select(*columns).createOrReplaceTempView("priced_purchases")
    return spark.table("priced_purchases")


def query_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``priced_purchases`` view like a table: units per customer and item name."""
    define_view(spark, data_dir)
    return spark.sql(
        "SELECT customer_id, product_name, COUNT(*) AS units FROM priced_purchases GROUP BY customer_id, product_name"
    )


def cte_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chained named subqueries, one read twice: monthly net flow with each customer's month span."""
    bind_dataset(spark, data_dir)
    return spark.sql(MONTHLY_NET_WITH_SPAN_SQL)


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick and rename qualified columns."""
    p = read_table(spark, data_dir, "purchases").alias("p")
    return p.select(
        F.col("p.customer_id").alias("shopper"), F.col("p.order_date").alias("day"), F.col("p.product_id").alias("item")
    )


def project_star_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every column of the activity span and add the span's length in months."""
    span = ledger.activity_span(read_table(spark, data_dir, "customer_transactions"))
    return span.withColumn("span_months", (F.months_between("max_month", "min_month") + 1).cast("int"))


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocations to node 1."""
    return read_table(spark, data_dir, "customer_nodes").where(F.col("node_id") == 1)


def filter_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members' purchases made on or after their join date (two date columns compared)."""
    p = read_table(spark, data_dir, "purchases").select("customer_id", "order_date", "product_id")
    m = read_table(spark, data_dir, "loyalty_members").select("customer_id", "join_date")
    return p.join(m, "customer_id").where(F.col("order_date") >= F.col("join_date"))


def filter_date_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases before 31 January 2021 (a date compared with a literal; pushed into the scan)."""
    return read_table(spark, data_dir, "purchases").where(F.col("order_date") < F.lit("2021-01-31").cast("date"))


def predicate_string_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows whose type is exactly 'deposit'."""
    return read_table(spark, data_dir, "customer_transactions").where(F.col("txn_type") == "deposit")


def predicate_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows whose type is exactly 'purchase' or 'withdrawal'."""
    return read_table(spark, data_dir, "customer_transactions").where(F.col("txn_type").isin("purchase", "withdrawal"))


def predicate_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """A three-valued conjunction: positive deposit (NULL when either side is unknown)."""
    tx = read_table(spark, data_dir, "customer_transactions")
    positive_deposit = (F.col("txn_type") == "deposit") & (F.col("txn_amount") > 0)
    return tx.select("txn_id", "loaded_at", positive_deposit.alias("positive_deposit"))


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases inner-joined to the menu on product_id."""
    p = read_table(spark, data_dir, "purchases").select("customer_id", "order_date", "product_id")
    menu = read_table(spark, data_dir, "menu").select("product_id", "product_name", "price")
    joined = p.join(menu, "product_id", "inner")
    return joined.select("customer_id", "order_date", "product_id", "product_name", "price")


def join_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases joined to the members and to the menu."""
    p = read_table(spark, data_dir, "purchases").select("customer_id", "order_date", "product_id")
    members = read_table(spark, data_dir, "loyalty_members").select("customer_id", "join_date")
    menu = read_table(spark, data_dir, "menu").select("product_id", "product_name", "price")
    joined = p.join(members, "customer_id", "inner").join(menu, "product_id", "inner")
    return joined.select("customer_id", "order_date", "join_date", "product_name", "price")


def join_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases before the join date: an equi-join on customer with a date inequality."""
    p = read_table(spark, data_dir, "purchases").select("customer_id", "order_date", "product_id")
    members = read_table(spark, data_dir, "loyalty_members").select(
        F.col("customer_id").alias("member_id"), "join_date"
    )
    cond = (p["customer_id"] == members["member_id"]) & (p["order_date"] < members["join_date"])
    return p.join(members, cond, "inner").select("customer_id", "order_date", "product_id", "join_date")


def join_right_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active-month balances right-joined to every month of each customer's span (idle months NULL)."""
    tx = read_table(spark, data_dir, "customer_transactions")
    balances = ledger.active_month_balance(tx)
    spine = ledger.month_spine(tx).select("customer_id", "month_start")
    joined = balances.join(spine, ["customer_id", "month_start"], "right")
    return joined.select("customer_id", "month_start", "closing_balance")


def agg_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouping with no aggregate: distinct (customer, day, item name) of priced purchases."""
    p, menu = read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "menu")
    return paired(p, menu).select("customer_id", "order_date", "product_name").distinct()


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active-month balances ordered by customer, then month."""
    balances = ledger.active_month_balance(read_table(spark, data_dir, "customer_transactions"))
    return balances.orderBy("customer_id", "month_start")


def fn_month_trunc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger row's month, as the first day of the month (a date, not a timestamp)."""
    tx = read_table(spark, data_dir, "customer_transactions")
    return tx.select("txn_id", "loaded_at", "txn_date", month_start("txn_date").alias("month_start"))


def fn_cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger row's load day: the UTC date of its load time."""
    tx = read_table(spark, data_dir, "customer_transactions")
    return tx.select("txn_id", "loaded_at", utc_date("loaded_at").alias("loaded_on"))

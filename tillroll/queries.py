"""Every analysis bound to a data-set folder: ``fn(spark, data_dir) -> DataFrame``.

Jobs that write tables publish them below ``spark.checkpoint.dir`` (see
``tillroll.sources.tables.output_root``), one folder per input data set, and return the
published rows.  Streaming jobs run until they have caught up with the files present.

A data-set folder holds ``purchases``, ``menu``, ``loyalty_members``,
``customer_transactions``, ``customer_nodes``, ``regions`` and, for the points ledger,
``point_redemptions`` as ``<name>.parquet``.  These
functions read the tables with their declared schemas and call the analyses with their
default parameters; most trigger no Spark action; jobs, streams and models do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (
    approx,
    balances,
    demand,
    history,
    identity,
    jobs,
    ledger,
    loyalty,
    nodes,
    propensity,
    quality,
    sales,
    segments,
    sequences,
    shifts,
    survival,
    unusual,
)
from tillroll.sources import dataset_row_counts as _dataset_row_counts
from tillroll.sources import ingest, read_table
from tillroll.sources.batches import read_current
from tillroll.sources.tables import output_root
from tillroll.streaming import dormancy, redemptions
from tillroll.streaming import ledger as ledger_streams
from tillroll.streaming import purchases as purchase_streams
from tillroll.streaming.feeds import parts_for_backlog, run_to_end, table_stream


def _sales(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "menu")


def _loyalty(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    purchases, menu = _sales(spark, data_dir)
    return purchases, menu, read_table(spark, data_dir, "loyalty_members")


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_transactions")


def _allocations(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "customer_nodes"), read_table(spark, data_dir, "regions")


def dataset_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table of the data set; each table is also registered as a temp view."""
    return _dataset_row_counts(spark, data_dir)


# Sales


def customer_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of menu price over each customer's paired purchases; NULL when every price is NULL."""
    return sales.customer_total_spend(*_sales(spark, data_dir))


def customer_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL order dates per customer, from purchases alone (unlisted products count)."""
    return sales.customer_visit_days(read_table(spark, data_dir, "purchases"))


def customer_first_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct item names bought on each customer's earliest day; an undated row counts as earliest."""
    return sales.customer_first_items(*_sales(spark, data_dir))


def top_selling_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The n most bought item names with their counts; ties by name ascending, NULL last."""
    return sales.top_selling_item(*_sales(spark, data_dir))


def customer_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per customer and item name, most bought first; the NULL-name group counts 0."""
    return sales.customer_item_counts(*_sales(spark, data_dir))


def customer_favorite_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most bought item names, every tie kept, with rank 1."""
    return sales.customer_favorite_items(*_sales(spark, data_dir))


def product_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per day and item name; an undated row forms its own day."""
    return sales.product_daily_sales(*_sales(spark, data_dir))


def monthly_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each item name by units within each calendar month (ties share a rank)."""
    return sales.monthly_product_ranking(*_sales(spark, data_dir))


def customer_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per customer and month, with the running total over the customer's months."""
    return sales.customer_monthly_spend(*_sales(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and money per customer in one pass over purchases."""
    return sales.customer_rfm(*_sales(spark, data_dir))


def unknown_product_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases of product ids that no menu row lists, summarised per product id."""
    return sales.unknown_product_purchases(*_sales(spark, data_dir))


def menu_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price of each menu product over time, as periods of days."""
    return history.menu_price_history(read_table(spark, data_dir, "menu"))


def menu_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids listed on several menu rows, how those rows differ, and the latest price."""
    return sales.menu_key_conflicts(read_table(spark, data_dir, "menu"))


def points_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per customer and item name: summed price times the item's rate."""
    return sales.points_by_item(*_sales(spark, data_dir))


def customer_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per customer, members or not: the item points summed."""
    return sales.customer_points(*_sales(spark, data_dir))


def points_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points each customer earned per calendar month."""
    return sales.points_by_month(*_sales(spark, data_dir))


def purchases_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULL keys, unlisted products, malformed customer codes, repeats and late arrivals."""
    return quality.purchases_quality_report(*_sales(spark, data_dir))


# Loyalty


def member_purchases_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members' purchases on or after joining, ranked by day, earliest first (same day, same rank)."""
    return loyalty.member_purchases_ranked(*_loyalty(spark, data_dir))


def first_purchase_as_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase on each member's first purchase day on or after joining, repeats kept."""
    return loyalty.first_purchase_as_member(*_loyalty(spark, data_dir))


def pre_member_purchases_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members' purchases before joining, ranked by day, latest first."""
    return loyalty.pre_member_purchases_ranked(*_loyalty(spark, data_dir))


def last_purchase_before_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase on each member's last purchase day before joining, repeats kept."""
    return loyalty.last_purchase_before_membership(*_loyalty(spark, data_dir))


def pre_member_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product ids and total spend of each member before joining."""
    return loyalty.pre_member_spend(*_loyalty(spark, data_dir))


def member_promo_points_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members' promotion points per item and day before the cutoff (exclusive), NULLs kept."""
    return loyalty.member_promo_points_detail(*_loyalty(spark, data_dir))


def member_promo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detail points summed per member; NULL when every part is NULL."""
    return loyalty.member_promo_points(*_loyalty(spark, data_dir))


def first_week_promo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members' points through the cutoff (inclusive), doubled for bonus items or in the first week of membership."""
    return loyalty.first_week_promo_points(*_loyalty(spark, data_dir))


def membership_spend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each current member with a join date: spend and visit days before joining and from joining on."""
    return loyalty.membership_spend_split(*_loyalty(spark, data_dir))


def member_days_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each current member's join date to their first purchase on or after it."""
    purchases, _, members = _loyalty(spark, data_dir)
    return loyalty.member_days_to_first_purchase(purchases, members)


def members_without_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member customer ids that never appear, exactly, in purchases."""
    purchases, _, members = _loyalty(spark, data_dir)
    return loyalty.members_without_purchases(purchases, members)


def purchases_with_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase paired with the menu, with its item, price and whether the customer was a member that day."""
    return loyalty.purchases_with_membership(*_loyalty(spark, data_dir))


def member_purchase_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases flagged by membership, each member purchase ranked by day among the customer's member purchases."""
    return loyalty.member_purchase_ranking(*_loyalty(spark, data_dir))


# Ledger


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ledger row, the customer's deposits and expenses up to and including its date."""
    return ledger.running_totals(_ledger(spark, data_dir))


def monthly_cumulative_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and active month (undated rows: a NULL month), the highest running totals reached."""
    return ledger.monthly_cumulative_totals(_ledger(spark, data_dir))


def active_month_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposits minus expenses to date for each customer month with a row, from the monthly highs of the
    running totals."""
    return ledger.active_month_balance(_ledger(spark, data_dir))


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's last and first month with a dated row; both NULL when all rows are undated."""
    return ledger.activity_span(_ledger(spark, data_dir))


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month of each customer's own first-to-last active range, with the bounds repeated."""
    return ledger.month_spine(_ledger(spark, data_dir))


def monthly_closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end balance for every month of each customer's range, carried into the first idle month only."""
    return ledger.monthly_closing_balance(_ledger(spark, data_dir))


def monthly_closing_balance_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """True month-end balance for every month of each customer's range, carried over gaps of any length."""
    return ledger.monthly_closing_balance_filled(_ledger(spark, data_dir))


def monthly_balance_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of the true balance; NULL for a range's first month, 0 for idle months."""
    return ledger.monthly_balance_change(_ledger(spark, data_dir))


def negative_balance_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer months whose true month-end balance is below zero, idle months included."""
    return ledger.negative_balance_months(_ledger(spark, data_dir))


def latest_closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's balance at the end of their last active month: the net of all dated rows."""
    return ledger.latest_closing_balance(_ledger(spark, data_dir))


def customer_daily_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and dated day: deposits, expenses, net flow and rows."""
    return ledger.customer_daily_net_flow(_ledger(spark, data_dir))


def monthly_ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month: active customers, deposits, expenses and rows (undated rows left out)."""
    return ledger.monthly_ledger_totals(_ledger(spark, data_dir))


def transactions_monthly_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and amount per customer, month and transaction type exactly as written."""
    return ledger.transactions_monthly_by_type(_ledger(spark, data_dir))


def transactions_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct ledger row over all columns (NULLs equal), corrections kept."""
    return ledger.transactions_dedup(_ledger(spark, data_dir))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids on two or more rows: rows, distinct load times, and whether the amount changed."""
    return ledger.duplicate_transactions(_ledger(spark, data_dir))


def transactions_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, unknown or oddly written types, reversals, repeats, reused ids and late loads."""
    return quality.transactions_quality_report(_ledger(spark, data_dir))


def transaction_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction type as written (NULL one type): rows, distinct customers and total amount."""
    return ledger.transaction_type_summary(_ledger(spark, data_dir))


def monthly_engaged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active month: customers with more than one credit row and at least one debit row in it."""
    return ledger.monthly_engaged_customers(_ledger(spark, data_dir))


# Allocations


def account_region_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose serving region changed between consecutive month ends, with both regions."""
    return history.account_region_moves(*_allocations(spark, data_dir))


def customer_current_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's latest allocation and its region name."""
    return nodes.customer_current_node(*_allocations(spark, data_dir))


def region_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per region, by their latest allocation."""
    return nodes.region_customer_counts(*_allocations(spark, data_dir))


def region_monthly_closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total true month-end balance per region and month, each account in the region serving it at month end."""
    return nodes.region_monthly_closing_balance(_ledger(spark, data_dir), *_allocations(spark, data_dir))


def node_reallocation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: closed allocations, and the total, average and longest days an account stayed on a node."""
    return nodes.node_reallocation_days(*_allocations(spark, data_dir))


# Approximate analyses


def approx_customer_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL visit days per customer (0 when none), counted exactly."""
    return approx.approx_customer_visit_days(read_table(spark, data_dir, "purchases"))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per calendar month with a dated row, estimated within 5 %; small months exactly."""
    return approx.approx_monthly_active_customers(_ledger(spark, data_dir))


def active_customers_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active customers in the 7, 30, 90 and 365 days up to each day, from stored daily summaries."""
    return jobs.active_customers_job(spark, _ledger(spark, data_dir), f"{output_root(spark, data_dir)}/activity")


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of true month-end balances per month, with exact counts."""
    return approx.approx_balance_quantiles(_ledger(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k best-selling item names with their unit counts, in one pass over purchases."""
    return approx.approx_top_products(*_sales(spark, data_dir))


# Targeting


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_id, RFM measures, r/f/m scores and a named segment, for every customer with an id."""
    return segments.customer_segments(*_sales(spark, data_dir))


def member_join_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-members with their behaviour features and join_score, the modelled probability of joining."""
    return propensity.member_join_propensity(*_loyalty(spark, data_dir))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of items bought on the same visit, how often, and how much more often than by chance."""
    return demand.items_bought_together(*_sales(spark, data_dir))


def visit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customers buy first, next and after that within a month, and how many do."""
    return sequences.visit_sequences(*_sales(spark, data_dir))


def item_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units expected per menu product and day over four weeks, beside the units sold."""
    return demand.item_demand_forecast(*_sales(spark, data_dir))


def member_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new members who still buy in the months after joining."""
    return loyalty.member_retention_cohorts(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "loyalty_members"))


def monthly_average_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and lowest daily balance and days overdrawn per account and month."""
    return balances.monthly_average_balance(_ledger(spark, data_dir))


def balance_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end balances that changed after the books closed, split into late and corrected amounts."""
    return balances.balance_restatements(_ledger(spark, data_dir))


def node_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows and accounts served per day and node."""
    return nodes.node_daily_load(_ledger(spark, data_dir), read_table(spark, data_dir, "customer_nodes"))


# Ingestion and table maintenance


def purchases_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean purchases table plus a quarantine of rows missing a customer, day or product."""
    return ingest.ingest_purchases(spark, data_dir, output_root(spark, data_dir)).table


def transactions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ledger table plus a quarantine of rows missing a date, type or amount."""
    return ingest.ingest_transactions(spark, data_dir, output_root(spark, data_dir)).table


def menu_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The menu unchanged, and a report of product ids listed on several rows."""
    return ingest.ingest_menu(spark, data_dir, output_root(spark, data_dir)).table


def loyalty_members_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The membership feed unchanged as the members table, and a one-row defect report."""
    return ingest.ingest_loyalty_members(spark, data_dir, output_root(spark, data_dir)).table


def customer_nodes_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocation history unchanged, with a report of unknown regions, missing start dates and overlapping
    allocations."""
    return ingest.ingest_customer_nodes(spark, data_dir, output_root(spark, data_dir)).table


def regions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region dimension unchanged."""
    return ingest.load_regions(spark, data_dir, output_root(spark, data_dir)).table


def _upsert(spark: SparkSession, data_dir: str, name: str, key: str, version_col: str) -> DataFrame:
    root = f"{output_root(spark, data_dir)}/current"
    table_dir = f"{root}/{name}"
    stream = table_stream(spark, data_dir, name)
    checkpoint = f"{root}/_checkpoints/{name}"
    run_to_end(*ledger_streams.start_upsert(spark, stream, table_dir, [key], version_col, checkpoint))
    table = read_current(spark, table_dir, [key], version_col)
    return table if table is not None else read_table(spark, data_dir, name).limit(0)


def transactions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each transaction id, merged batch by batch from the ledger feed."""
    return _upsert(spark, data_dir, "customer_transactions", "txn_id", "loaded_at")


def members_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest membership row of each customer, merged batch by batch from the membership feed."""
    return _upsert(spark, data_dir, "loyalty_members", "customer_id", "updated_at")


# Jobs


def restaurant_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every sales and loyalty analysis as a table and return a per-customer summary."""
    purchases, menu, members = _loyalty(spark, data_dir)
    out = f"{output_root(spark, data_dir)}/restaurant_report"
    return jobs.restaurant_report_job(spark, purchases, menu, members, out)


def closing_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish month-end balances with the one-month carry and return the published rows."""
    return jobs.closing_balance_job(spark, _ledger(spark, data_dir), f"{output_root(spark, data_dir)}/closing_balance")


def account_statements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every account's monthly statements as issued, later changes as adjustments on the next one."""
    return jobs.account_statements_job(spark, _ledger(spark, data_dir), f"{output_root(spark, data_dir)}/account_statements")


def priced_purchases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every purchase with the item name and price in force on its day, NULL when not listed then."""
    return jobs.priced_purchases_job(spark, *_sales(spark, data_dir), f"{output_root(spark, data_dir)}/priced_purchases")


def member_points_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points earned, redeemed and owed per member and month; redemptions without member, day or points are set aside."""
    redemptions = read_table(spark, data_dir, "point_redemptions")
    return jobs.member_points_job(spark, *_loyalty(spark, data_dir), redemptions, f"{output_root(spark, data_dir)}/member_points")


def points_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which earned points each redemption used up, oldest first, and which lapse unused after 12 months."""
    redemptions = read_table(spark, data_dir, "point_redemptions")
    return jobs.points_expiry_job(spark, *_loyalty(spark, data_dir), redemptions, f"{output_root(spark, data_dir)}/member_points")


def shopper_code_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopper codes that are probably another's: the same but for case and blanks, or with one wrong digit."""
    purchases, _, members = _loyalty(spark, data_dir)
    return identity.shopper_code_links(purchases, members, read_table(spark, data_dir, "point_redemptions"))


def balance_shift_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each account's daily net flow most likely changed level, and how clearly."""
    return shifts.balance_shift_days(_ledger(spark, data_dir))


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments of more than ten times what the account usually spends."""
    return unusual.unusual_transactions(_ledger(spark, data_dir))


def membership_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of shoppers who have not joined the loyalty programme, by days since their first purchase."""
    purchases, _, members = _loyalty(spark, data_dir)
    return survival.membership_survival(purchases, members)


# Streams, each run until it has caught up with the files present


def _stream_dir(spark: SparkSession, data_dir: str) -> str:
    return f"{output_root(spark, data_dir)}/live"


def purchases_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean purchases table kept current from the feed; unattributable rows go to quarantine."""
    out = _stream_dir(spark, data_dir)
    run_to_end(*purchase_streams.start_purchases_ingest(table_stream(spark, data_dir, "purchases"), out))
    return purchase_streams.read_purchases_ingest(spark, out)


def stream_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's total spend, kept current from the purchase feed."""
    out = _stream_dir(spark, data_dir)
    stream = table_stream(spark, data_dir, "purchases")
    run_to_end(*purchase_streams.start_customer_spend(stream, read_table(spark, data_dir, "menu"), out))
    return purchase_streams.read_result(spark, out, "customer_spend", "customer_id string, amount_spent bigint")


def stream_customer_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's distinct visit days, kept current from the purchase feed."""
    out = _stream_dir(spark, data_dir)
    run_to_end(*purchase_streams.start_customer_visit_days(table_stream(spark, data_dir, "purchases"), out))
    return purchase_streams.read_result(spark, out, "customer_visit_days", "customer_id string, days_visited bigint")


def stream_daily_product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time units per day and item name from the purchase feed; late purchases go to a side table."""
    out = _stream_dir(spark, data_dir)
    stream = table_stream(spark, data_dir, "purchases")
    run_to_end(*purchase_streams.start_daily_product_units(stream, read_table(spark, data_dir, "menu"), out))
    schema = "order_date date, product_name string, units bigint"
    return purchase_streams.read_result(spark, out, "daily_product_units", schema)


def stream_hourly_ingest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows arriving per UTC hour in the purchase feed and how many are late."""
    out = _stream_dir(spark, data_dir)
    run_to_end(*purchase_streams.start_hourly_ingest_volume(table_stream(spark, data_dir, "purchases"), out))
    return purchase_streams.read_result(
        spark, out, "hourly_ingest_volume", "hour_start timestamp, arrived_rows bigint, late_rows bigint"
    )


def stream_transactions_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows from the feed, each distinct row once however late its copies arrive."""
    out = _stream_dir(spark, data_dir)
    run_to_end(*ledger_streams.start_transactions_dedup(table_stream(spark, data_dir, "customer_transactions"), out))
    return spark.read.parquet(f"{out}/transactions_dedup")


def stream_monthly_closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end balances with the one-month carry, kept current from the ledger feed."""
    out = _stream_dir(spark, data_dir)
    stream = table_stream(spark, data_dir, "customer_transactions")
    run_to_end(*ledger_streams.start_monthly_closing_balance(spark, stream, out))
    return purchase_streams.read_result(
        spark, out, "monthly_closing_balance", "customer_id bigint, month_start date, closing_balance bigint"
    )


def stream_overdraft_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for each time an account became overdrawn, in the order the ledger rows were loaded."""
    out = _stream_dir(spark, data_dir)
    with parts_for_backlog(spark, data_dir, "customer_transactions"):
        running = ledger_streams.start_overdraft_alerts(spark, table_stream(spark, data_dir, "customer_transactions"), out)
    run_to_end(*running)
    return ledger_streams.read_overdraft_alerts(spark, out)


def stream_dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for each account that had no transaction for 60 days, raised as the days pass in the feed."""
    out = _stream_dir(spark, data_dir)
    run_to_end(*dormancy.start_dormant_accounts(table_stream(spark, data_dir, "customer_transactions"), out))
    return dormancy.read_dormant_accounts(spark, out)


def stream_redemption_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemptions by shoppers without a purchase in the 30 days before; late redemptions go to a side table."""
    out = _stream_dir(spark, data_dir)
    feeds = (table_stream(spark, data_dir, name) for name in ("purchases", "point_redemptions"))
    run_to_end(*redemptions.start_redemption_check(spark, *feeds, out))
    return redemptions.read_redemption_alerts(spark, out)

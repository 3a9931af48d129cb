"""Declared schemas of the input tables.

Files are always read with these schemas, never with inference, so a file whose column
types drift fails loudly instead of changing results.
"""

# Column names and types of each table, in file order.
SCHEMA_DDL = {
    "purchases": "customer_id STRING, order_date DATE, product_id BIGINT, ingested_at TIMESTAMP",
    "menu": "product_id BIGINT, product_name STRING, price BIGINT, updated_at TIMESTAMP",
    "loyalty_members": "customer_id STRING, join_date DATE, updated_at TIMESTAMP",
    "customer_transactions": (
        "txn_id BIGINT, customer_id BIGINT, txn_date DATE, txn_type STRING, "
        "txn_amount BIGINT, loaded_at TIMESTAMP, memo STRING"
    ),
    "customer_nodes": "customer_id BIGINT, region_id BIGINT, node_id BIGINT, start_date DATE, end_date DATE",
    "regions": "region_id BIGINT, region_name STRING",
    "point_redemptions": "redemption_id BIGINT, customer_id STRING, redeemed_on DATE, points BIGINT, received_at TIMESTAMP",
}

SCHEMAS = SCHEMA_DDL

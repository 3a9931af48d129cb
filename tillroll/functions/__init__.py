"""Column expressions shared by the analyses; all are built-in Spark functions, so they stay in generated code."""

from tillroll.functions.columns import (
    CUSTOMER_CODE_PATTERN,
    credit_amount,
    debit_amount,
    days_after,
    is_customer_code,
    month_start,
    signed_amount,
    utc_date,
)

__all__ = [
    "CUSTOMER_CODE_PATTERN",
    "credit_amount",
    "debit_amount",
    "days_after",
    "is_customer_code",
    "month_start",
    "signed_amount",
    "utc_date",
]

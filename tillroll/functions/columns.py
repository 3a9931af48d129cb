"""Scalar column expressions.

Transaction types are matched exactly: ``'Deposit'`` or ``'purchase '`` are not deposits or
purchases, and a NULL type matches nothing, so its amount adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default transaction types that add to, and take from, an account balance.
CREDIT_TYPES = ("deposit",)
DEBIT_TYPES = ("purchase", "withdrawal")

# Well-formed shopper code: an upper-case C followed by exactly ten ASCII digits.
CUSTOMER_CODE_PATTERN = "^C[0-9]{10}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: str | Column) -> Column:
    """First day of the month, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(_col(c), "month")


def credit_amount(types: Sequence[str] = CREDIT_TYPES, amount: str = "txn_amount", kind: str = "txn_type") -> Column:
    """The amount when the row's type is a credit type, else NULL (so sums skip it)."""
    return F.when(F.col(kind).isin(*types), F.col(amount))


def debit_amount(types: Sequence[str] = DEBIT_TYPES, amount: str = "txn_amount", kind: str = "txn_type") -> Column:
    """The amount when the row's type is a debit type, else NULL."""
    return F.when(F.col(kind).isin(*types), F.col(amount))


def signed_amount(
    credit_types: Sequence[str] = CREDIT_TYPES,
    debit_types: Sequence[str] = DEBIT_TYPES,
    amount: str = "txn_amount",
    kind: str = "txn_type",
) -> Column:
    """+amount for credits, -amount for debits, NULL for other types or a NULL amount."""
    return F.when(F.col(kind).isin(*credit_types), F.col(amount)).when(
        F.col(kind).isin(*debit_types), -F.col(amount)
    )


def days_after(day: str | Column, days: int) -> Column:
    """00:00 UTC of the date ``days`` days after ``day``."""
    return F.timestamp_seconds((F.unix_date(_col(day)).cast("long") + days) * 86400)


def is_customer_code(c: str | Column) -> Column:
    """True for a well-formed shopper code; a trailing blank or lower-case prefix fails."""
    c = _col(c)
    return (F.length(c) == 11) & c.rlike(CUSTOMER_CODE_PATTERN)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))

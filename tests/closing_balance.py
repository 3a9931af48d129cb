"""Month-end balances worked out customer by customer in plain Python."""

from collections import defaultdict


def month_ends(rows, carry):
    """(customer, month, balance) for every month of each customer's range.

    An active month's balance is the highest running deposits less the highest running expenses
    reached in it.  An idle month has the balance of the month before, if that was active and
    ``carry`` is set, else none.
    """
    by_customer = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in rows:
        if r.txn_date is not None:
            day = by_customer[r.customer_id][r.txn_date]
            day[0] += (r.txn_amount or 0) if r.txn_type == "deposit" else 0
            day[1] += (r.txn_amount or 0) if r.txn_type in ("purchase", "withdrawal") else 0
    out = set()
    for customer, days in by_customer.items():
        deposits = expenses = 0
        highest = {}
        for day in sorted(days):
            deposits, expenses = deposits + days[day][0], expenses + days[day][1]
            month = day.replace(day=1)
            a, b = highest.get(month, (deposits, expenses))
            highest[month] = max(a, deposits), max(b, expenses)
        month, last, before = min(highest), max(highest), None
        while month <= last:
            now = highest[month][0] - highest[month][1] if month in highest else None
            out.add((customer, month, before if now is None and carry else now))
            before = now
            month = month.replace(year=month.year + month.month // 12, month=month.month % 12 + 1)
    return out

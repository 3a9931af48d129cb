import datetime as dt

from tillroll.plans.history import account_region_moves, menu_price_history

D = dt.date.fromisoformat
T = lambda s: dt.datetime.fromisoformat(s + "+00:00")


def test_price_periods(spark):
    rows = [
        (1, "Soup", 5, T("2021-01-01T10:00:00")), (1, "Soup", 5, T("2021-01-01T10:00:00")),
        (1, "Soup", 6, T("2021-01-01T23:59:59")), (1, "soup", None, T("2021-02-01T00:00:00")), (2, None, 3, T("2021-03-01T00:00:00")),
    ]
    got = menu_price_history(spark.createDataFrame(rows, "product_id long, product_name string, price long, updated_at timestamp"))
    assert sorted(map(tuple, got.collect())) == [
        (1, D("2021-01-02"), D("2021-02-01"), "Soup", 6),
        (1, D("2021-02-02"), None, "soup", None),
        (2, D("2021-03-02"), None, None, 3),
    ]


def test_region_moves(spark):
    rows = [
        (1, 5, "2021-01-10", "2021-02-14"), (1, 6, "2021-02-15", None), (1, 6, "2021-02-15", None),
        (2, 5, "2021-01-01", "2021-01-31"), (2, 6, "2021-03-01", None),  # February's end has no region
        (3, 5, "2021-01-01", None), (3, 9, "2021-02-10", "2021-02-20"),  # undone before the month's end
        (4, 5, "2021-01-01", None), (4, 9, "2021-02-10", "2021-02-28"), (4, 7, None, None),  # there and back
    ]
    rows = [(c, r, 1, a and D(a), b and D(b)) for c, r, a, b in rows]
    nodes = spark.createDataFrame(rows, "customer_id long, region_id long, node_id long, start_date date, end_date date")
    regions = spark.createDataFrame([(5, "North"), (6, "South")], "region_id long, region_name string")
    assert sorted(map(tuple, account_region_moves(nodes, regions).collect())) == [
        (1, D("2021-02-01"), 5, "North", 6, "South"),
        (4, D("2021-02-01"), 5, "North", 9, None),
        (4, D("2021-03-01"), 9, None, 5, "North"),
    ]

"""Sales and loyalty analyses on the hand-made tables, against results worked out by hand."""

import datetime as dt

import pytest

from tests.fixtures import members_df, menu_df, purchases_df, rows_of
from tillroll.plans import loyalty, sales

D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def tables(spark):
    return purchases_df(spark), menu_df(spark), members_df(spark)


def bag(rows):
    return sorted(rows, key=repr)


def test_total_spend(tables):
    p, m, _ = tables
    assert rows_of(sales.customer_total_spend(p, m)) == bag([("c1", 105), ("c2", 23), ("c3", 11), ("c4", 3)])


def test_visit_days_counts_unlisted_products(tables):
    p, _, _ = tables
    assert rows_of(sales.customer_visit_days(p)) == bag([("c1", 6), ("c2", 2), ("c3", 2), ("c4", 1)])


def test_first_items_collapse_repeats_and_keep_ties(tables):
    p, m, _ = tables
    expected = [("c1", "curry"), ("c1", "sushi"), ("c2", "ramen"), ("c3", "sushi"), ("c4", "tea")]
    assert rows_of(sales.customer_first_items(p, m)) == bag(expected)


def test_top_selling_breaks_ties_by_name(tables):
    p, m, _ = tables
    assert [tuple(r) for r in sales.top_selling_item(p, m).collect()] == [("curry", 4)]
    top3 = [tuple(r) for r in sales.top_selling_item(p, m, n=3).collect()]
    assert top3 == [("curry", 4), ("ramen", 4), ("sushi", 4)]


def test_item_counts_sorted_descending(tables):
    p, m, _ = tables
    got = [tuple(r) for r in sales.customer_item_counts(p, m).collect()]
    counts = [r[2] for r in got]
    assert counts == sorted(counts, reverse=True)
    expected = [
        ("c1", "curry", 3), ("c1", "ramen", 3), ("c1", "sushi", 3), ("c1", "tea", 1),
        ("c2", "curry", 1), ("c2", "ramen", 1), ("c3", "sushi", 1), ("c4", "tea", 1),
    ]
    assert bag(got) == bag(expected)


def test_favorite_items_keep_ties(tables):
    p, m, _ = tables
    expected = [
        ("c1", "curry", 3, 1), ("c1", "ramen", 3, 1), ("c1", "sushi", 3, 1),
        ("c2", "curry", 1, 1), ("c2", "ramen", 1, 1), ("c3", "sushi", 1, 1), ("c4", "tea", 1, 1),
    ]
    assert rows_of(sales.customer_favorite_items(p, m)) == bag(expected)


def test_member_purchases_ranked(tables):
    expected = [
        ("c1", D("2021-01-10"), "curry", 1), ("c1", D("2021-01-10"), "curry", 1),
        ("c1", D("2021-01-16"), "ramen", 3), ("c1", D("2021-01-17"), "ramen", 4),
        ("c1", D("2021-01-31"), "sushi", 5), ("c2", D("2021-01-06"), "ramen", 1),
        ("c2", D("2021-02-01"), "curry", 2),
    ]
    assert rows_of(loyalty.member_purchases_ranked(*tables)) == bag(expected)


def test_first_purchase_as_member_keeps_repeats(tables):
    expected = [("c1", D("2021-01-10"), "curry"), ("c1", D("2021-01-10"), "curry"), ("c2", D("2021-01-06"), "ramen")]
    assert rows_of(loyalty.first_purchase_as_member(*tables)) == bag(expected)


def test_pre_member_purchases_ranked_latest_first(tables):
    expected = [
        ("c1", D("2021-01-08"), "ramen", 1), ("c1", D("2021-01-08"), "tea", 1),
        ("c1", D("2021-01-02"), "curry", 3), ("c1", D("2021-01-02"), "sushi", 3),
        ("c1", D("2021-01-02"), "sushi", 3), ("c4", D("2021-01-04"), "tea", 1),
    ]
    assert rows_of(loyalty.pre_member_purchases_ranked(*tables)) == bag(expected)


def test_last_purchase_before_membership(tables):
    expected = [("c1", D("2021-01-08"), "ramen"), ("c1", D("2021-01-08"), "tea"), ("c4", D("2021-01-04"), "tea")]
    assert rows_of(loyalty.last_purchase_before_membership(*tables)) == bag(expected)


def test_pre_member_spend_counts_products_not_units(tables):
    assert rows_of(loyalty.pre_member_spend(*tables)) == bag([("c1", 4, 48), ("c4", 1, 3)])


def test_points(tables):
    p, m, _ = tables
    expected = [
        ("c1", "curry", 420), ("c1", "ramen", 270), ("c1", "sushi", 660), ("c1", "tea", 30),
        ("c2", "curry", 140), ("c2", "ramen", 90), ("c3", "sushi", 220), ("c4", "tea", 30),
    ]
    assert rows_of(sales.points_by_item(p, m)) == bag(expected)
    assert rows_of(sales.customer_points(p, m)) == bag([("c1", 1380), ("c2", 230), ("c3", 220), ("c4", 30)])


def test_member_promo_points_keep_nulls(tables):
    expected = [
        ("c1", "sushi", D("2021-01-02"), D("2021-01-10"), 440),
        ("c1", "curry", D("2021-01-02"), D("2021-01-10"), 140),
        ("c1", "ramen", D("2021-01-08"), D("2021-01-10"), 90),
        ("c1", "tea", D("2021-01-08"), D("2021-01-10"), None),
        ("c1", "curry", D("2021-01-10"), D("2021-01-10"), 560),
        ("c1", "ramen", D("2021-01-16"), D("2021-01-10"), 180),
        ("c1", "ramen", D("2021-01-17"), D("2021-01-10"), 180),
        ("c2", "ramen", D("2021-01-06"), D("2021-01-05"), 180),
        ("c4", "tea", D("2021-01-04"), D("2021-01-20"), None),
    ]
    assert rows_of(loyalty.member_promo_points_detail(*tables)) == bag(expected)
    assert rows_of(loyalty.member_promo_points(*tables)) == bag([("c1", 1590), ("c2", 180), ("c4", None)])


def test_first_week_promo_points(tables):
    assert rows_of(loyalty.first_week_promo_points(*tables)) == bag([("c1", 1750), ("c2", 180), ("c4", 30)])


def test_members_without_purchases(tables):
    p, _, members = tables
    assert rows_of(loyalty.members_without_purchases(p, members)) == [("c5",)]


def test_exact_text_keys(spark):
    # Made-up codes: a lower-case prefix and a trailing blank are customers of their own.
    p = purchases_df(spark, [("C1", "2021-01-02", 1), ("c1", "2021-01-02", 1), ("C1 ", "2021-01-03", 1), (None, "2021-01-03", 1)])
    m = menu_df(spark, [(1, "sushi", 5), (1, "Sushi", 7)])
    spend = dict((r[0], r[1]) for r in sales.customer_total_spend(p, m).collect())
    assert spend == {"C1": 12, "c1": 12, "C1 ": 12, None: 12}
    names = dict(((r[0], r[1]), r[2]) for r in sales.points_by_item(p, m).collect())
    assert names[("C1", "sushi")] == 100 and names[("C1", "Sushi")] == 70


def test_null_names_and_prices(spark):
    p = purchases_df(spark, [("a", "2021-01-02", 1), ("a", "2021-01-02", 2), ("a", None, 2), ("b", "2021-01-03", 3)])
    m = menu_df(spark, [(1, None, 5), (2, "x", None), (3, "y", None)])
    assert rows_of(sales.customer_total_spend(p, m)) == [("a", 5), ("b", None)]
    counts = rows_of(sales.customer_item_counts(p, m))
    assert ("a", None, 0) in counts and ("a", "x", 2) in counts
    favourites = rows_of(sales.customer_favorite_items(p, m))
    assert ("a", "x", 2, 1) in favourites
    first = rows_of(sales.customer_first_items(p, m))
    assert first == [("a", "x"), ("b", "y")]


def test_empty_inputs(spark):
    p = purchases_df(spark, [])
    m = menu_df(spark, [])
    members = members_df(spark, [])
    assert sales.customer_total_spend(p, m).count() == 0
    assert sales.top_selling_item(p, m).count() == 0
    assert loyalty.member_purchases_ranked(p, m, members).count() == 0


def test_duplicate_dimension_rows_multiply(spark):
    p = purchases_df(spark, [("a", "2021-01-05", 1), ("a", "2021-01-12", 1)])
    m = menu_df(spark, [(1, "sushi", 10), (1, "sushi", 12)])
    members = members_df(spark, [("a", "2021-01-10"), ("a", "2021-01-10"), ("a", None)])
    assert rows_of(sales.customer_total_spend(p, m)) == [("a", 44)]
    ranked = rows_of(loyalty.member_purchases_ranked(p, m, members))
    assert ranked == [("a", D("2021-01-12"), "sushi", 1)] * 4
    detail = rows_of(loyalty.member_promo_points_detail(p, m, members))
    assert ("a", "sushi", D("2021-01-05"), None, None) in detail
    assert ("a", "sushi", D("2021-01-05"), D("2021-01-10"), (10 + 12) * 2 * 20) in detail


def test_decimal_prices(spark):
    p = purchases_df(spark, [("a", "2021-01-05", 1), ("a", "2021-01-06", 2)])
    m = spark.createDataFrame(
        [(1, "sushi", 1.25), (2, "tea", 0.5)], "product_id bigint, product_name string, price double"
    ).selectExpr("product_id", "product_name", "CAST(price AS DECIMAL(10, 2)) AS price")
    spend = sales.customer_total_spend(p, m).first()
    assert str(spend.amount_spent) == "1.75"
    points = {r.product_name: r.points for r in sales.points_by_item(p, m).collect()}
    assert {k: float(v) for k, v in points.items()} == {"sushi": 25.0, "tea": 5.0}


def test_membership_flags_and_ranking(tables):
    ranked = rows_of(loyalty.member_purchase_ranking(*tables))
    c1_member = sorted((r[1], r[4], r[5]) for r in ranked if r[0] == "c1" and r[4] == "Y")
    assert c1_member == [
        (D("2021-01-10"), "Y", 1), (D("2021-01-10"), "Y", 1), (D("2021-01-16"), "Y", 3),
        (D("2021-01-17"), "Y", 4), (D("2021-01-31"), "Y", 5),
    ]
    assert all(r[5] is None for r in ranked if r[4] == "N")
    assert sum(1 for r in ranked if r[0] == "c3") == 1 and all(r[4] == "N" for r in ranked if r[0] == "c3")
    flagged = rows_of(loyalty.purchases_with_membership(*tables))
    assert len(flagged) == len(ranked) == 14


def test_expanding_large_unit_counts(spark):
    folded = spark.createDataFrame(
        [("a", D("2021-01-01"), 1, 25_001), ("a", D("2021-01-02"), 1, 1), ("b", D("2021-01-01"), 2, 10_000)],
        "customer_id string, order_date date, product_id bigint, units bigint",
    )
    counts = {
        (r.customer_id, r.order_date): r["count"]
        for r in loyalty.expand_units(folded).groupBy("customer_id", "order_date").count().collect()
    }
    assert counts == {("a", D("2021-01-01")): 25_001, ("a", D("2021-01-02")): 1, ("b", D("2021-01-01")): 10_000}

"""Operators against brute-force versions on small generated inputs, odd rows included."""

import datetime as dt
import itertools
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators import latest_per_key, overlapping_pairs, spread_months, weighted_rank

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
DAY0 = dt.date(2020, 1, 1)

days = st.integers(min_value=0, max_value=40).map(lambda n: DAY0 + dt.timedelta(days=n))
folded_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), days, st.integers(min_value=1, max_value=4)), min_size=1, max_size=25
)


@SETTINGS
@given(rows=folded_rows, descending=st.booleans())
def test_weighted_rank_equals_rank_over_expanded_rows(spark, rows, descending):
    df = spark.createDataFrame(rows, "k string, d date, units bigint")
    got = Counter(
        (r.k, r.d, r.rk) for r in weighted_rank(df, ["k"], "d", "rk", weight="units", descending=descending).collect()
        for _ in range(r.units)
    )
    expanded = spark.createDataFrame([(k, d) for k, d, n in rows for _ in range(n)], "k string, d date")
    order = F.desc("d") if descending else F.asc("d")
    brute = expanded.withColumn("rk", F.rank().over(Window.partitionBy("k").orderBy(order)))
    assert got == Counter((r.k, r.d, r.rk) for r in brute.collect())


months = st.integers(min_value=0, max_value=30)


@SETTINGS
@given(active=st.lists(st.tuples(st.sampled_from([1, 2, 3]), months), min_size=1, max_size=20, unique=True))
def test_spread_months_equals_spine_join(spark, active):
    def month(i):
        return dt.date(2019 + i // 12, i % 12 + 1, 1)

    df = spark.createDataFrame([(k, month(i), i * 10) for k, i in active], "k int, m date, v int")
    got = {(r.k, r.m): (r.v, r._pos) for r in spread_months(df, ["k"], "m").collect()}
    expected = {}
    for k in {k for k, _ in active}:
        mine = sorted(i for kk, i in active if kk == k)
        for i in range(mine[0], mine[-1] + 1):
            last = max(j for j in mine if j <= i)
            expected[(k, month(i))] = (last * 10, i - last)
    assert got == expected


ranges = st.lists(
    st.tuples(st.sampled_from([1, 2]), st.one_of(st.none(), st.integers(0, 20)), st.one_of(st.none(), st.integers(0, 10))),
    min_size=1,
    max_size=12,
)


@SETTINGS
@given(rows=ranges)
def test_overlapping_pairs_equals_all_pairs_count(spark, rows):
    data = []
    for k, s, length in rows:
        start = None if s is None else DAY0 + dt.timedelta(days=s)
        end = None if (s is None or length is None) else start + dt.timedelta(days=length)
        data.append((k, start, end))
    df = spark.createDataFrame(data, "k int, s date, e date")
    got = {r.k: r.overlap_pairs for r in overlapping_pairs(df, ["k"], "s", "e").collect()}
    far = dt.date(9999, 1, 1)
    expected = {}
    for k in {k for k, s, _ in data if s is not None}:
        mine = [(s, e or far) for kk, s, e in data if kk == k and s is not None]
        expected[k] = sum(1 for a, b in itertools.combinations(mine, 2) if a[0] <= b[1] and b[0] <= a[1])
    assert got == expected


def test_latest_per_key_keeps_whole_latest_row(spark):
    rows = [("x", 1, "old"), ("x", 3, "new"), ("x", 2, "mid"), ("y", 5, None), ("y", 5, None), (None, 1, "n")]
    df = spark.createDataFrame(rows, "k string, v int, payload string")
    got = sorted(latest_per_key(df, ["k"], "v").collect(), key=repr)
    assert [tuple(r) for r in got] == sorted([("x", 3, "new"), ("y", 5, None), (None, 1, "n")], key=repr)

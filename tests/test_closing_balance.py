"""The closing balance in all its forms equals the plain calculation."""

import os

import pytest

from tests.closing_balance import month_ends
from tillroll import queries
from tillroll.plans import blocks
from tillroll.sources import read_table


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query,carry",
    [
        (queries.monthly_closing_balance, True),
        (queries.closing_balance_job, True),
        (queries.stream_monthly_closing_balance, True),
        (blocks.join_right_outer, False),
    ],
)
def test_equals_the_plain_calculation(spark, data_root, data_set, query, carry):
    folder = os.path.join(data_root, data_set)
    got = [tuple(r) for r in query(spark, folder).collect()]
    expected = month_ends(read_table(spark, folder, "customer_transactions").collect(), carry)
    assert len(got) == len(expected) and set(got) == expected

"""Each query with reference SQL returns exactly the rows DuckDB computes from that SQL."""

import inspect
import os

import pytest

from tests.compare import compare, duck_connection
from tillroll import queries
from tillroll.plans import blocks
from tillroll.reference import has_reference_sql, reference_sql


def _entry_points(module):
    return {
        name: fn
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and not name.startswith("_") and has_reference_sql(name)
    }


ENTRY_POINTS = {**_entry_points(queries), **_entry_points(blocks)}
NAMES = sorted(ENTRY_POINTS)

DATA_SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATA_SETS)
def data_set(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck_connection(path)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_set, name):
    path, con = data_set
    problems = compare(ENTRY_POINTS[name](spark, path), con, reference_sql(name))
    assert not problems, "\n".join(problems)

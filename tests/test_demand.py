"""The demand forecast: complete, made from the past alone, and better than repeating it."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillroll.plans.demand import FIRST_DAY, HORIZON, item_demand_forecast
from tillroll.sources import read_table


@pytest.mark.parametrize("name", ["odd", "sf0.001", "sf0.01"])
def test_forecast_beats_the_units_of_four_weeks_earlier(spark, data_root, name):
    purchases, menu = (read_table(spark, os.path.join(data_root, name), t) for t in ("purchases", "menu"))
    rows = item_demand_forecast(purchases, menu).collect()
    assert len({(r.product_id, r.order_date) for r in rows}) == len(rows) == menu.select("product_id").distinct().count() * HORIZON
    sold = {(r.product_id, r.order_date): r["count"] for r in purchases.groupBy("product_id", "order_date").count().collect()}
    assert all(r.units == sold.get((r.product_id, r.order_date), 0) for r in rows)
    earlier = lambda r: sold.get((r.product_id, r.order_date - dt.timedelta(HORIZON)), 0)
    assert sum((r.forecast - r.units) ** 2 for r in rows) <= sum((earlier(r) - r.units) ** 2 for r in rows)


def test_forecast_ignores_what_comes_later(spark, data_root):
    purchases, menu = (read_table(spark, os.path.join(data_root, "odd"), t) for t in ("purchases", "menu"))
    forecasts = lambda p: sorted(map(tuple, item_demand_forecast(p, menu).drop("units").collect()))
    assert forecasts(purchases) == forecasts(purchases.where(F.col("order_date") < F.lit(FIRST_DAY)))
    assert {r.forecast for r in item_demand_forecast(purchases.limit(0), menu).collect()} == {0.0}

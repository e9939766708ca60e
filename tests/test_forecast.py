"""The restocking forecast against a brute-force computation on made-up sales."""

from __future__ import annotations

import datetime as dt

from orderlake.operators.forecast import demand_forecast, reorder_alerts


def test_forecast_matches_hand_computation(spark):
    # Made-up sales: product 1 sells 2 a day for 28 days plus a 100-unit sale day; product 2 once.
    start = dt.date(2023, 3, 14)
    orders = [(i, 1, 2, (start + dt.timedelta(days=i)).isoformat(), "2023", "04", "10") for i in range(28)]
    orders += [(100, 1, 100, "2023-04-10", "2023", "04", "10"), (101, 2, 5, "10/04/2023", "2023", "04", "10")]
    o = spark.createDataFrame(orders, "id bigint, product_id int, quantity int, created_at string, "
                                      "year string, month string, day string")
    p = spark.createDataFrame([(1, "A", "M", "C", 1, "2023", "01", "01"), (2, "B", "N", "D", 2, "2023", "01", "01")],
                              "id bigint, Make string, Model string, Category string, inventory_id int, "
                              "year string, month string, day string")
    i = spark.createDataFrame([(1, 10, "2023", "01", "01"), (2, 50, "2023", "01", "01")],
                              "id bigint, quantity int, year string, month string, day string")
    got = {r.product_id: r for r in demand_forecast(o, p, i).collect()}
    # History ends 2023-04-10 (the latest business date); the peak day (102 units) is left out.
    one = got[1]
    assert one.history_to == dt.date(2023, 4, 10) and one.history_units == 27 * 2 + 102
    assert abs(one.daily_rate - (27 * 2) / 27) < 1e-9 and one.forecast_units == 14
    assert got[2].forecast_units == 0
    alerts = {r.product_id: r.shortfall for r in reorder_alerts(demand_forecast(o, p, i)).collect()}
    assert alerts == {1: 4}

"""The ten-order golden case, worked out by hand, in both report profiles."""

from __future__ import annotations

from decimal import Decimal

import pytest

from orderlake.operators.cleaning import detail_rejects, order_rejects
from orderlake.plans import reports as R
from orderlake.plans.daily_job import compat_order_errors

L = ("2023", "01", "01")


@pytest.fixture(scope="module")
def golden(spark):
    # Made-up shop rows: an oversold product, shared labels, a NULL stock level, a missing stock
    # row, a month-first looking date, an impossible date and incomplete orders.
    inventory = spark.createDataFrame([(1, 100, *L), (2, 3, *L), (3, None, *L)],
                                      "id bigint, quantity int, year string, month string, day string")
    product = spark.createDataFrame([
        (1, "2019", "Acme", "Roadster", "Coupe", 1, "2023-01-01", *L),
        (2, "2021", "Borg", "Hauler", "Pickup", 2, "2023-01-01", *L),
        (3, "2020", "Acme", "Roadster", "Coupe", 3, "2023-01-01", *L),
        (4, "2018", "Cato", "City", "Sedan", 9, "2023-01-01", *L)],
        "id bigint, model_year string, Make string, Model string, Category string, inventory_id int, "
        "created_at string, year string, month string, day string")
    orders = spark.createDataFrame([
        (1, 1, 2, "2023-04-10"), (2, 1, 3, "10/04/2023"), (3, 2, 5, "10-04-2023"), (4, 3, 1, "2023/04/10"),
        (5, 4, 1, "2023-04-10"), (6, 1, 9, "04/10/2023"), (7, 2, None, "2023-04-10"), (8, 99, 4, None),
        (9, None, 6, "2023-04-10"), (10, 1, 7, "31/02/2023")],
        "id bigint, product_id int, quantity int, created_at string").selectExpr(
        "*", "'2023' as year", "'04' as month", "'10' as day")
    details = spark.createDataFrame([
        (1, 1, 1, 5000, "card", "Dollar"), (2, 2, 1, 50_000_000, "cash", "VND"),
        (3, 2, 2, 7000, "card", "Dollar"), (4, 3, 2, 25_000_000, "cash", "VND"),
        (5, 4, 1, 4500, "card", "Dollar"), (6, 4, None, 800, "card", "Dollar"),
        (7, 7, 2, 6000, "cash", "Dollar"), (8, 5, 1, 9000, "card", "Dollar")],
        "id bigint, order_id int, user_id int, total bigint, payment string, unit string").selectExpr(
        "*", "'2023' as year", "'04' as month", "'10' as day")
    return orders, details, product, inventory


def test_compat_report(golden):
    got = R.daily_gross_revenue_compat(*golden, "2023-04-10").collect()
    assert [tuple(r) for r in got] == [
        ("Borg", "Hauler", "Pickup", 10, 2_000_007_000, -7, "2023", "04", "10"),
        ("Acme", "Roadster", "Coupe", 1, 1_000_000_000, None, "2023", "04", "10"),
        ("Acme", "Roadster", "Coupe", 5, 10_000, 95, "2023", "04", "10"),
    ]


def test_corrected_report(golden):
    got = R.daily_gross_revenue_corrected(*golden, "2023-04-10").orderBy("product_id").collect()
    assert [tuple(r)[:7] for r in got] == [
        (1, "Acme", "Roadster", "Coupe", 5, Decimal("14000.00"), 95),
        (2, "Borg", "Hauler", "Pickup", 5, Decimal("1000.00"), -2),
        (3, "Acme", "Roadster", "Coupe", 1, Decimal("4500.00"), None),
    ]


def test_rejects(golden):
    orders, details, _, _ = golden
    compat = sorted(compat_order_errors(orders, details).collect(), key=lambda r: (r.product_id, r.order_id or 0))
    assert [(r.product_id, r.order_id) for r in compat] == [(2, 2), (2, 2), (99, None)]
    assert sorted(r.id for r in order_rejects(orders).collect()) == [7, 8, 9, 10]
    assert [r.id for r in detail_rejects(details).collect()] == [6]


def test_rejects_and_kept_rows_add_up(golden):
    orders, details, _, _ = golden
    from orderlake.operators.cleaning import clean_details, clean_orders
    assert order_rejects(orders).count() + clean_orders(orders).count() == orders.count()
    assert detail_rejects(details).count() + clean_details(details).count() == details.count()

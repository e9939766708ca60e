"""Dirty-data injection invariants and account grouping against a brute-force union-find."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.functions.dates import is_iso_date, parse_business_date
from orderlake.operators import injection as J
from orderlake.operators.identity import connected_accounts


def test_currency_mix_ranges_and_shares(spark, medium):
    details = spark.read.parquet(f"{medium}/order_detail.parquet")
    mixed = J.mix_currencies(details, seed=11)
    stats = mixed.agg(
        F.avg((F.col("unit") == "Dollar").cast("int")).alias("dollar_share"),
        F.count_if((F.col("unit") == "Dollar") & ~F.col("total").between(4500, 44000)).alias("bad_dollar"),
        F.count_if((F.col("unit") == "VND") & ((F.col("total") % 1_000_000 != 0)
                                               | ~F.col("total").between(100_000_000, 1_000_000_000))).alias("bad_vnd"),
    ).first()
    assert abs(stats.dollar_share - 0.5) < 0.01 and stats.bad_dollar == 0 and stats.bad_vnd == 0
    again = J.mix_currencies(details.repartition(5), seed=11)
    assert mixed.exceptAll(again).count() == 0
    assert J.mix_currencies(details, seed=12).exceptAll(mixed).count() > 0


def test_date_formats_keep_the_date(spark, medium):
    orders = spark.read.parquet(f"{medium}/shop_orders.parquet").where(is_iso_date("created_at"))
    mixed = J.mix_date_formats(orders.withColumn("original", F.col("created_at")), seed=5)
    assert mixed.where(parse_business_date("created_at") != F.to_date("original")).count() == 0
    shares = mixed.groupBy(F.regexp_replace("created_at", "[0-9]", "d").alias("shape")).count().collect()
    total = sum(r["count"] for r in shares)
    assert len(shares) == 4 and all(abs(r["count"] / total - 0.25) < 0.02 for r in shares)


def test_hot_date_and_nulls(spark, medium):
    orders = spark.read.parquet(f"{medium}/shop_orders.parquet")
    hot = J.skew_dates(orders, "2023-04-10", 0.5, seed=3)
    before, after = (df.where(F.col("created_at") == "2023-04-10").count() / df.count() for df in (orders, hot))
    assert abs(after - (before + (1 - before) / 2)) < 0.02
    dirty, changes = J.inject_nulls(orders, "shop_orders", ("quantity", "created_at"), 20, seed=3)
    assert 0 < changes.count() <= 20 and orders.exceptAll(dirty).count() > 0
    assert (dirty.where(F.col("quantity").isNull() | F.col("created_at").isNull()).count()
            <= orders.where(F.col("quantity").isNull() | F.col("created_at").isNull()).count() + 20)


def _union_find(pairs, ids):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in ids}


def test_identity_groups_match_brute_force(spark):
    # Made-up accounts: a chain linked alternately by email and address, a guest, a loner.
    users = spark.createDataFrame([
        (1, "guest@x", "2023", "01", "01"), (2, "A@x ", "2023", "01", "01"), (3, "a@x", "2023", "01", "01"),
        (4, "b@x", "2023", "01", "01"), (5, "c@x", "2023", "01", "01"), (6, None, "2023", "01", "01"),
        (7, "", "2023", "01", "01"), (8, "", "2023", "01", "01"), (9, "guest@x", "2023", "01", "01")],
        "id bigint, email string, year string, month string, day string")
    addresses = spark.createDataFrame([
        (1, 3, "1 Main  St", 100), (2, 4, " 1 main st", 100), (3, 4, "9 Side Rd", 5),
        (4, 5, "9 side rd", 5), (5, 6, "9 side rd", None), (6, 7, None, 5), (7, 1, "9 Side Rd", 5)],
        "id bigint, user_id int, address string, postcode int")
    got = {r.user_id: (r.group_id, r.group_size) for r in connected_accounts(users, addresses).collect()}
    pairs = [(2, 3), (3, 4), (4, 5)]
    roots = _union_find(pairs, list(range(1, 10)))
    sizes = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {i: (roots[i], sizes[roots[i]]) for i in range(1, 10)}


def test_copies_of_a_row_count_towards_the_rows_to_blank(spark):
    # Made-up orders, each stored three times.
    orders = spark.range(10).selectExpr("id", "1 quantity", "'2023-04-10' created_at", "explode(array(1, 2, 3)) copy").drop("copy")
    for n in (2, 5, 6):
        dirty, changes = J.inject_nulls(orders, "shop_orders", ("quantity", "created_at"), n, seed=3)
        blanked = dirty.where("quantity IS NULL OR created_at IS NULL").count()
        assert blanked == changes.count() == n // 3 * 3 and dirty.count() == 30

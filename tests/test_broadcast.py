from orderlake.plans.broadcast import broadcast_if_bounded, fits


def test_size_is_checked_in_bytes(spark):
    few_long = spark.range(3).selectExpr("id", "repeat('x', 1000) text")
    assert fits(few_long, 3 * 1100) and not fits(few_long, 3000)
    assert fits(few_long.limit(0), 0)
    assert fits(spark.range(2).selectExpr("cast(null as string) a", "array(id) b"), 100)


def test_only_bounded_sides_are_broadcast(spark):
    side = spark.range(100)
    plan = lambda df: df._jdf.queryExecution().logical().toString()
    assert "broadcast" in plan(broadcast_if_bounded(side))
    assert "broadcast" not in plan(broadcast_if_bounded(side, max_bytes=10))

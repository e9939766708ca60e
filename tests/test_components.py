"""Connected components against a brute-force grouping, long chains included."""

from __future__ import annotations

import random

from orderlake.operators.components import connected_components
from orderlake.operators.identity import connected_accounts


def _brute_force(pairs):
    label = {n: n for pair in pairs for n in pair}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_components_match_brute_force(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)]
    pairs = [(a, b) for a, b in pairs if a != b]
    odd = [(7, 7), (None, 3), pairs[0]]  # self-loop, missing end, repeated edge
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(pairs + odd, "x bigint, y bigint")).collect()}
    assert got == _brute_force(pairs)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "x bigint, y bigint")).count() == 0


def test_a_chain_of_a_thousand_accounts_is_one_group(spark):
    # Made-up accounts 2..1001: each shares an address with the next one.
    users = spark.range(2, 1002).selectExpr("id", "cast(null as string) email")
    addresses = (spark.range(2, 1002).selectExpr("id user_id", "explode(array(id, id + 1)) street")
                 .selectExpr("user_id * 10 id", "cast(user_id as int) user_id", "street || ' Main St' address",
                             "1 postcode"))
    groups = connected_accounts(users, addresses).select("group_id", "group_size").distinct().collect()
    assert [tuple(g) for g in groups] == [(2, 1000)]

import numpy as np
import pytest

from orderlake.llm.nearest_vectors import VantagePointTree, nearest
from tests.llm import brute_force


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_tree_finds_all_nearest_rows(spread):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(20, 8))[random.integers(0, 20, 3000)] + spread * random.normal(size=(3000, 8))
    vectors[100:700] = vectors[100]  # equal vectors, more than a leaf holds
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    asked, rows = VantagePointTree(units).search(units[::30], 6, relax=1.0)
    assert len(set(zip(asked.tolist(), rows.tolist()))) == len(asked)
    for query, cosines in enumerate(units[::30] @ units.T):
        nearest = np.flatnonzero(cosines > np.sort(cosines)[-6] - 1e-12)
        assert set(nearest.tolist()) <= set(rows[asked == query].tolist())


def test_many_shards_and_blocks_equal_a_full_comparison(spark):
    random = np.random.default_rng(3)
    rows = [(i, random.normal(size=4).round(1).tolist(), i % 3) for i in range(400)] + [(1000 + i, [1.0, 2.0, 2.0, 0.0], 0) for i in range(60)]
    rows += rows[:20]  # repeated rows
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, shard long")
    found = {}
    for r in nearest(vectors, vectors.where("vec_id % 5 = 0").distinct(), shard_rows=50, block_rows=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, pytest.approx(r.score)))
    assert found == brute_force.nearest([r[:2] for r in rows], sorted({r[0] for r in rows if r[0] % 5 == 0}), 5)


def test_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest(vectors, vectors).collect() == []

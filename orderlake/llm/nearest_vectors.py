"""Nearest vectors by cosine, with a vantage-point tree per shard.

Vectors are dealt into shards of about ``shard_rows``. Each shard builds a tree:
a node picks a vantage point and splits the others by their distance to it, and
a search skips the half that, by the triangle inequality, holds nothing nearer
than what it has found. ``relax`` multiplies the distance a half must beat: one
is exact, smaller values skip more and may miss neighbours. Distances are those
of unit vectors, which order like the cosine.

A task reads a shard's vectors, builds the tree once, and then lets the queries
stream through it in blocks: each vector is shuffled once, and a task holds one
shard and one block. Each shard's nearest then meet per query. Scores are
computed from the original vectors in double precision.

Defined cases: vectors that are null, empty or zero, or hold null or non-finite
components, take no part on either side; equal scores are ordered by id; equal
ids are the same vector to the search, which never returns a query's own id;
an empty table gives an empty result. All vectors must have one length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 256
MARGIN = 1e-6  # what rounding may add to a distance; equal distances are never skipped


class VantagePointTree:
    """An index over the rows of a matrix of unit vectors."""

    def __init__(self, units: np.ndarray):
        self.units = units
        self.root = self._build(np.arange(len(units)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        distances = _distances(self.units[rows], self.units[rows[:1]])[:, 0]
        radius = np.median(distances)
        inside = distances <= radius
        if inside.all():  # mostly equal vectors: no radius splits them
            return rows
        return rows[0], radius, self._build(rows[inside]), self._build(rows[~inside])

    def search(self, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, row) with at least the ``k`` nearest rows found of each query, ties of the last one included.

        All queries go through the tree together. The first pass leads each to the
        leaf on its own side, which tells how near others must be; the second
        searches every half that may hold nearer rows.
        """
        reach = np.full(len(queries), np.inf)
        for own_side_only in (True, False):
            near, found = np.full((len(queries), k), np.inf), []
            stack = [(self.root, np.arange(len(queries)), np.zeros(len(queries)))]
            while stack:
                node, asked, bounds = stack.pop()
                kept = bounds <= relax * reach[asked] + MARGIN
                asked, bounds = asked[kept], bounds[kept]
                if not len(asked):
                    continue
                if isinstance(node, tuple):
                    vantage, radius, inside, outside = node
                    beyond = _distances(queries[asked], self.units[[vantage]])[:, 0] - radius
                    for half, gap in ((inside, beyond), (outside, -beyond)):
                        sent = (gap <= 0) | (not own_side_only)
                        stack.append((half, asked[sent], np.maximum(bounds, gap)[sent]))
                    continue
                distances = _distances(queries[asked], self.units[node])
                close = distances <= reach[asked, None] + MARGIN
                some = close.any(axis=1)
                asked, distances, close = asked[some], distances[some], close[some]
                near[asked] = np.partition(np.hstack([near[asked], distances]), k - 1, axis=1)[:, :k]
                reach[asked] = np.minimum(reach[asked], near[asked, k - 1])
                pairs, places = np.nonzero(close)
                found.append((asked[pairs], node[places], distances[close]))
        asked, rows, distances = (np.concatenate(x) for x in zip(*found))
        kept = distances <= reach[asked] + MARGIN
        return asked[kept], rows[kept]


def _distances(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Of each of some unit vectors to each of others."""
    return np.sqrt(np.maximum(2 - 2 * (some @ others.T), 0))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosines(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Row by row, in double precision, summed alike for every row, so that equal vectors get equal scores."""
    return (some * others).sum(axis=1) / (np.sqrt((some * some).sum(axis=1)) * np.sqrt((others * others).sum(axis=1)))


def _first_of_equals(ids: np.ndarray, vectors: np.ndarray, keep: int) -> np.ndarray:
    """Rows in order of id, without those that ``keep`` equal vectors of smaller id always come before."""
    order = np.argsort(ids, kind="stable")
    equal = pd.Series([v.tobytes() for v in vectors[order]])
    return order[(equal.groupby(equal).cumcount() < keep).to_numpy()]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = 1.0, id_col: str = "vec_id",
            vector_col: str = "embedding", shard_rows: int = 20_000, block_rows: int = 5_000) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each row of ``queries``: ``query_id``, ``rank``, ``id``, ``score``."""
    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector")).where(
            F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    held = usable(vectors)
    shards = held.count() // shard_rows + 1
    dealt = held.select("*", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"))
    sent = usable(queries).select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                                  F.lit(True).alias("asks"))

    def indexed(parts: list[pd.DataFrame]) -> tuple[np.ndarray, np.ndarray, VantagePointTree]:
        shard = pd.concat(parts)
        ids, held = shard["id"].to_numpy(), np.stack(shard["vector"].to_list())
        rows = _first_of_equals(ids, held, k + 1)
        return ids[rows], held[rows], VantagePointTree(_unit(held[rows]))

    def search(block: pd.DataFrame, ids: np.ndarray, held: np.ndarray, tree: VantagePointTree) -> pd.DataFrame:
        wanted, vectors = block["id"].to_numpy(), np.stack(block["vector"].to_list())
        asked, found = tree.search(_unit(vectors), k + 1, relax)
        other = ids[found] != wanted[asked]
        asked, found = asked[other], found[other]
        pairs = pd.DataFrame({"query": asked, "query_id": wanted[asked], "id": ids[found],
                              "score": _cosines(held[found], vectors[asked])})
        pairs = pairs.sort_values(["score", "id"], ascending=[False, True])
        return pairs[pairs.groupby("query").cumcount() < k][["query_id", "id", "score"]]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each shard's vectors come first, then all queries."""
        current, parts, index = None, [], None
        for batch in batches:
            for (shard, asks), rows in batch.groupby(["shard", "asks"], sort=False):
                if shard != current:
                    current, parts, index = shard, [], None
                if not asks:
                    parts.append(rows)
                    continue
                if parts:
                    index, parts = indexed(parts), []
                if index:
                    yield from (search(rows[i:i + block_rows], *index) for i in range(0, len(rows), block_rows))

    found = (dealt.unionByName(sent).repartition("shard").sortWithinPartitions("shard", "asks")
             .mapInPandas(run, "query_id bigint, id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))

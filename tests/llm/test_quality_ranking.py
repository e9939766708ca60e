"""Quality scores of texts kept out of training, and what odd tables give."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import quality_ranking, queries


def test_held_out_texts(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = queries.quality_scores(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    shares = {r.quality: r.right for r in scored.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert shares[0] > 0.97 and shares[1] > 0.97


def test_pairs_order_rows():
    chance = np.random.default_rng(0)
    rows, truth = chance.normal(size=(400, 6)).astype(np.float32), np.array([3, -2, 1, 0, 0, 0.5])
    one, two = chance.integers(400, size=(2, 5000))
    won = chance.random(5000) < 1 / (1 + np.exp(-(rows[one] - rows[two]) @ truth))
    weights = quality_ranking.learn_from_pairs(rows, np.where(won, one, two), np.where(won, two, one))
    assert weights == pytest.approx(truth, abs=0.25)


def test_every_graded_text_teaches(spark):
    # Made-up texts: a single bad one among 40,000.
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 17, "$$$ !!!").otherwise(
        "Plain words here.").alias("text"))
    grades = docs.select("doc_id", (F.col("doc_id") != 17).cast("int").alias("quality"))
    model = quality_ranking.fit(docs, grades, "quality")
    good, bad = (r[0] for r in docs.where("doc_id in (16, 17)").orderBy("doc_id").select(
        quality_ranking.score(model, F.col("text"))).collect())
    assert good > 0.5 > bad


def test_odd_tables(spark):
    # Made-up texts: null, empty, repeated, with clashing column names.
    docs = spark.createDataFrame([(1, "Good prose here.", 5.0), (1, "Good prose here.", 5.0), (2, "!!! $$$ !!!", 5.0), (3, None, 5.0),
                                  (4, "", 5.0), (None, "x" * 200_000, 5.0)], "doc_id long, text string, score double")
    schema = "doc_id long, quality int"
    grades = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, None), (9, 1), (None, 0)], schema)
    model = quality_ranking.fit(docs, grades, "quality")
    found = [r[0] for r in docs.select(quality_ranking.score(model, F.col("text"))).collect()]
    assert found[0] == found[1] > 0.5 > found[2] and found[3] == found[4] and all(0 <= s <= 1 for s in found)
    untaught = quality_ranking.fit(docs, spark.createDataFrame([(1, 1)], schema), "quality")
    assert {r[0] for r in docs.select(quality_ranking.score(untaught, F.col("text"))).collect()} == {0.5}
    assert docs.limit(0).select(quality_ranking.score(model, F.col("text"))).collect() == []

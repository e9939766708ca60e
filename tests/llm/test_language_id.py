"""Which texts language identification rejects."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.llm import language_id


@pytest.mark.parametrize("untaught", ["de", "es"])
def test_a_language_left_out_of_the_labels_is_rejected(spark, medium, untaught):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text", "lang").where("lang is not null")
    # One scrap among the labelled texts must not open the language to everything.
    scraps = spark.createDataFrame([(-1, "A.", "en"), (-2, "A.", "fr")], docs.schema)
    taught = docs.where((F.col("lang") != untaught) & (F.col("doc_id") % 3 != 0)).union(scraps)
    model = language_id.fit(taught)
    found = (docs.where((F.col("lang") == untaught) | (F.col("doc_id") % 3 == 0)).where(F.length("text") > 200)
             .select("lang", language_id.predict(model, F.col("text")).getField("rejected").cast("int").alias("rejected"))
             .groupBy((F.col("lang") == untaught).alias("new")).agg(F.avg("rejected").alias("share")).collect())
    shares = {r.new: r.share for r in found}
    assert shares[True] > 0.9 and shares[False] < 0.03

"""All stages of the corpus pipeline on odd documents."""

from __future__ import annotations

import pytest

import corpus_pipeline

PROSE = "The quick brown fox jumps over the lazy dog while seven wise owls watch from a tall old tree"


# Made-up texts without language labels: null, empty, repeated, copied, and one very long. Of equal texts the smallest id stays.
ODD = [(1, PROSE), (1, PROSE), (2, None), (3, ""), (None, "No id here"), (4, PROSE), (5, "word " * 50_000)]


@pytest.mark.parametrize("rows, kept", [([], set()), ([(1, None), (None, None)], {1}), (ODD, {1, 2, 5, None})])
def test_unlabelled_documents_reach_the_end(spark, tmp_path, rows, kept):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, None, "s", 0) for i, t in rows], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "seven wise owls")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == kept
    assert sum(p.length for p in pieces) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())

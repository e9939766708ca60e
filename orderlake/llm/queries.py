"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html), ``conversations`` (conv_id,
turn, role, text), ``labels`` (doc_id, quality) and ``embeddings`` (vec_id,
embedding) as Parquet. Results are digests, small enough to compare between
runs; the operators they call return the texts, tokens and files themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (decontamination, language_id, language_model, line_dedup, nearest_vectors, packing,
                           quality_ranking, simhash, surrogates, warc)
from orderlake.session import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(key: str, divisor: int) -> Column:
    """A fixed pseudo-random share of rows: the CRC-32 of the key's text modulo ``divisor``."""
    return F.crc32(F.col(key).cast("string")) % divisor


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines it has and loses because others share them, and the digest of what stays."""
    found = line_dedup.drop_shared_lines(table(spark, folder, "documents"))
    return found.select("doc.doc_id", "n_lines", "n_dropped",
                        F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its fingerprint and the smallest id among its near duplicates."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         F.col("group_id").alias("component_id"))


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data and credentials replaced by surrogates."""
    found = surrogates.replace_entities(table(spark, folder, "documents"), key="corpus-surrogates")
    return found.select("doc.doc_id", F.col("safe").alias("text"), "n_replaced")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to compressed web archives and read back: each record's type, payload digest and reference."""
    path = new_work_dir(spark, "warc")
    warc.write_archive(table(spark, folder, "pages"), path)
    page = lambda record: F.regexp_extract(record, r"<urn:page:(-?\d+)>", 1).cast("bigint")
    return warc.read_archive(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", _remainder("doc_id", 3) == 1)
    model = language_id.fit(docs.where(~F.col("held_out")))
    return (docs.select("doc_id", "held_out", language_id.predict(model, F.col("text")).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    found = nearest_vectors.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 2048 tokens."""
    pieces = packing.pack(packing.tokenize(table(spark, folder, "documents")), 2048)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that lie in benchmark passages and the items they come from."""
    found = decontamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc.doc_id", "found.n_words", "found.n_hit",
                        F.size("found.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a trigram model learned from six sevenths of them."""
    scored = language_model.score_texts(table(spark, folder, "documents"),
                                        training="crc32(cast(doc_id as string)) % 7 != 2")
    return scored.select(F.col("id").alias("doc_id"), (~F.col("trained")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, learned from the labels of two thirds of them."""
    docs, held_out = table(spark, folder, "documents"), _remainder("doc_id", 3) == 1
    model = quality_ranking.fit(docs, table(spark, folder, "labels").where(~held_out), grade_col="quality")
    return (docs.select("doc_id", held_out.alias("held_out"), quality_ranking.score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))

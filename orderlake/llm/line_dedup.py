"""Dropping lines that many documents share, such as licence headers, menus and footers.

Each line is reduced to a key (outer white space stripped, A-Z lower-cased) and
the key to a 96-bit hash. A key held by enough documents is dropped everywhere
but in the document with the smallest id that holds it. Only hashes and
positions are shuffled to find those lines; the texts move once, to meet the
positions they lose. A line that a third of all documents share is counted
map-side and costs one partial count per task.

Defined cases: a null or empty text is one empty line and stays as it is; rows
with equal ids count as one document; a row without id loses nothing; equal
lines within one document are kept or dropped together; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import ascii_lower, with_text
from orderlake.session import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Find and drop the lines of at least ``min_chars`` characters that ``min_docs`` documents hold.

    Returns one row per input row: ``doc`` (the input row as a struct), ``kept``
    (the text without its dropped lines), ``n_lines`` (before dropping) and
    ``n_dropped``.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.hash(text_col).alias("version"),
                       F.split(F.coalesce(text_col, F.lit("")), "\n").alias("lines"))
    key = ascii_lower(F.btrim("line", F.lit(WHITE_SPACE)))
    lines = stored(rows.select("id", "version", F.posexplode("lines").alias("position", "line"))
                   .select("id", "version", "position", key.alias("key")).where(F.char_length("key") >= min_chars)
                   .select("id", "version", "position", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2")),
                   "lines")
    # Stored, so that the join below deals both sides anew and can split a line that very many documents hold.
    shared = stored(lines.groupBy("h1", "h2").agg(F.min("id").alias("keeper"), F.count_distinct("id").alias("holders"))
                    .where(F.col("holders") >= min_docs), "lines")
    dropped = (lines.join(shared, ["h1", "h2"]).where(F.col("id") != F.col("keeper"))
               .groupBy("id", "version").agg(F.array_sort(F.collect_set("position")).alias("dropped")))
    # The lines between dropped positions -1, d1, d2, ..., n are slices, so a long text takes linear time.
    kept = F.flatten(F.zip_with(F.concat(F.array(F.lit(-1)), "dropped"),
                                F.concat("dropped", F.array(F.size("lines"))),
                                lambda before, after: F.slice("lines", before + 2, after - before - 1)))
    return rows.join(dropped, ["id", "version"], "left").select(
        "doc",
        F.when(F.col("dropped").isNull(), F.col("doc").getField(text_col))
        .otherwise(F.array_join(kept, "\n")).alias("kept"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"))


def without_shared_lines(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the same columns and rows, shared lines dropped from the texts."""
    return with_text(drop_shared_lines(docs, text_col=text_col, **options), docs.columns, text_col, F.col("kept"))

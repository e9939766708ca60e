"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint is the majority vote, bit by bit, of the hashes
of its word shingles. Documents whose fingerprints differ in few bits are
linked, and linked documents form groups.

Equal fingerprints are one node, so a group of exact copies costs one row from
there on. Pairs of nodes are found without comparing all: fingerprints are cut
into ``max_bits + 3`` blocks, and two that differ in at most ``max_bits`` bits
agree on some three whole blocks, which are the join key (32 bits for three
bits of difference). Within a key, a table of distances to fixed reference
fingerprints decides first: by the triangle inequality, two fingerprints are at
least as far apart as their distances to any reference differ. Pairs that pass
are verified bit by bit. Only true links leave the join.

Defined cases: a text that is null or without words has fingerprint zero and is
linked like any other; fewer words than a shingle are one shingle; rows may
repeat ids or lack them; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.components import connected_components
from orderlake.session import stored

HASH_SEED = 42
REFERENCES = 16
CHUNK = 100_000  # shingles whose bits are counted at once


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text: A-Z lower-cased, split at ASCII white space."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[i:i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """The fingerprint as a signed 64-bit column (the same bits)."""
    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts.to_pylist()), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return prints(text.cast("binary"))


def _reference_distances(print_: Column) -> Column:
    """Distances to the reference fingerprints, one byte each, eight to a long."""
    references = [xxhash.xxh64_intdigest(str(i)) for i in range(REFERENCES)]
    distances = [F.bit_count(print_.bitwiseXOR(F.lit(r - (1 << 64) if r >> 63 else r))).cast("bigint")
                 for r in references]
    packed = [reduce(Column.bitwiseOR, [F.shiftleft(d, 8 * i) for i, d in enumerate(distances[at:at + 8])])
              for at in range(0, REFERENCES, 8)]
    return F.struct(*[p.alias(f"d{i}") for i, p in enumerate(packed)])


def _may_be_close(a: Column, b: Column, max_bits: int) -> Column:
    """Whether no reference distance differs by more than ``max_bits``."""
    checks = []
    for i in range(REFERENCES):
        one, two = (F.shiftright(x.getField(f"d{i // 8}"), 8 * (i % 8)).bitwiseAND(F.lit(255)) for x in (a, b))
        checks.append(F.abs(one - two) <= max_bits)
    return reduce(Column.__and__, checks)


def _block_masks(max_bits: int) -> list[int]:
    """Masks of every choice of three among ``max_bits + 3`` blocks of a fingerprint, as signed longs."""
    blocks = max_bits + 3
    edges = [64 * i // blocks for i in range(blocks + 1)]
    single = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(single, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_fingerprints(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (low, high) of different values of ``nodes.print`` that differ in at most ``max_bits`` bits."""
    keyed = (nodes.select("print", _reference_distances(F.col("print")).alias("distances"))
             .select("*", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in _block_masks(max_bits)]))
                     .alias("mask", "key")))
    a, b = keyed.alias("a"), keyed.alias("b")
    close = ((F.col("a.mask") == F.col("b.mask")) & (F.col("a.key") == F.col("b.key"))
             & (F.col("a.print") < F.col("b.print"))
             & _may_be_close(F.col("a.distances"), F.col("b.distances"), max_bits)
             & (F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print"))) <= max_bits))
    return a.join(b, close).select(F.col("a.print").alias("low"), F.col("b.print").alias("high")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``print`` (signed fingerprint) and ``group_id``.

    ``group_id`` is the smallest id among all documents that links of at most
    ``max_bits`` bits lead to, the document itself included.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"),
                                fingerprint_column(F.col(text_col), shingle_words).alias("print")), "fingerprints")
    nodes = stored(prints.groupBy("print").agg(F.min("id").alias("first")), "fingerprints")
    components = connected_components(close_fingerprints(nodes, max_bits)).withColumnRenamed("node", "print")
    placed = nodes.join(components, "print", "left").withColumn("component", F.coalesce("component", "print"))
    firsts = placed.groupBy("component").agg(F.min("first").alias("group_id"))
    return prints.join(placed.join(firsts, "component").select("print", "group_id"), "print").select(
        "id", "print", "group_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group, the one with the smallest id; a row without id only if none has one.

    Rows that share an id are told apart by their texts and, if those are equal too, by a number.
    """
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                   F.xxhash64(text_col).alias("text"), F.monotonically_increasing_id().alias("number"))
    # Stored, so that numbers stay with their rows.
    rows = stored(docs.select(F.struct("*").alias("doc"), key.alias("key")), "numbered")
    groups = near_duplicate_groups(rows.select("key", F.col("doc").getField(text_col).alias("text")), id_col="key",
                                   text_col="text", **options)
    copies = groups.where(F.col("id.number") != F.col("group_id.number")).select(F.col("id.number").alias("copy"))
    return rows.join(copies, F.col("key.number") == F.col("copy"), "left_anti").select("doc.*")

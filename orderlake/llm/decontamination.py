"""Finding and removing benchmark passages in training documents.

Both sides are reduced to words (letters, digits and every non-ASCII character;
A-Z lower-cased). Every window of ten consecutive words of a benchmark item
goes into a hash set that each task holds; documents are scanned window by
window with a rolling hash, and hits are verified word by word. Items of fewer
words are one window of their own length.

The benchmark is sent to all tasks, so its size is checked first: beyond
``part_bytes`` it is scanned for in parts of about that size, one after the
other, with the documents stored in between. Results do not depend on the number of parts.

Defined cases: a null text has no words and no hits and stays null; an item
without words matches nothing; items that repeat an id count as one item; an
item without an id is named by an empty string; an empty table on either side
gives no hits.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import with_text
from orderlake.session import stored

WORD_BYTES = bytes(c if chr(c).isalnum() or c >= 0x80 else 0x20 for c in range(256)).lower()
FACTOR = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 20
FOUND = "n_words bigint, n_hit bigint, items array<string>, hit_words array<int>, cuts array<int>"


def _windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """The rolling hash of each ``length`` consecutive word hashes, reduced to the filter's size."""
    total = np.zeros(len(hashes) - length + 1, np.uint64)
    for i in range(length):
        total = total * FACTOR + hashes[i:i + len(total)]
    return (total * FACTOR) >> np.uint64(64 - FILTER_BITS)


class PassageIndex:
    """Windows of benchmark items, by length in words, with a table of their hashes as a first filter."""

    def __init__(self, items: list[tuple[str, bytes]], window_words: int):
        self.by_length: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = text.translate(WORD_BYTES).split()
            length = min(window_words, len(words))
            for i in range(len(words) - length + 1 if length else 0):
                self.by_length[length][b" ".join(words[i:i + length])].add(item)
        self.filters = {}
        for length, windows in self.by_length.items():
            self.filters[length] = np.zeros(1 << FILTER_BITS, bool)
            for window in windows:
                hashes = self._hashes(window.split())
                self.filters[length][_windows(hashes, length)] = True

    @staticmethod
    def _hashes(words: list[bytes]) -> np.ndarray:
        # Python's own hash differs between processes; the filter never leaves this one.
        return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)

    def search(self, text: bytes | None, earlier: dict | None) -> dict:
        """Hit words as [start, end, ...] word positions, and as characters to cut; adds to ``earlier`` hits."""
        text = text or b""
        words = text.translate(WORD_BYTES).split()
        items = set(earlier["items"]) if earlier else set()
        hits = list(zip(earlier["hit_words"][::2], earlier["hit_words"][1::2])) if earlier else []
        hashes = self._hashes(words)
        for length, table in self.filters.items():
            if len(words) < length:
                continue
            for i in np.flatnonzero(table[_windows(hashes, length)]).tolist():
                if found := self.by_length[length].get(b" ".join(words[i:i + length])):
                    items |= found
                    hits.append((i, i + length))
        merged: list[int] = []
        for start, end in sorted(hits):
            if merged and start <= merged[-1]:
                merged[-1] = max(merged[-1], end)
            else:
                merged += [start, end]
        return {"n_words": len(words), "n_hit": sum(merged[1::2]) - sum(merged[::2]), "items": sorted(items),
                "hit_words": merged, "cuts": _characters(text, words, merged) if merged else []}


def _characters(text: bytes, words: list[bytes], bounds: list[int]) -> list[int]:
    """Character positions, from 0, of the first and past the last character of each stretch of words."""
    plain, at, chars, wanted, found = text.translate(WORD_BYTES), 0, 0, set(bounds), {}
    last = 0
    for i, word in enumerate(words[:bounds[-1]]):
        start = plain.index(word, at)
        if i in wanted:
            chars, last = chars + len(text[last:start].decode()), start
            found[i] = chars
        at = start + len(word)
        if i + 1 in wanted:
            chars, last = chars + len(text[last:at].decode()), at
            found[-i - 1] = chars
    return [found[b if k % 2 == 0 else -b] for k, b in enumerate(bounds)]


def _search_column(text: Column, earlier: Column, items: list[tuple[str, bytes]], window_words: int) -> Column:
    schema = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                        ("hit_words", pa.list_(pa.int32())), ("cuts", pa.list_(pa.int32()))])
    index: list[PassageIndex] = []  # built once per task

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        if not index:
            index.append(PassageIndex(items, window_words))
        return pa.array(map(index[0].search, texts.to_pylist(), before.to_pylist()), schema)

    return search(text.cast("binary"), earlier)


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window_words: int = 10, part_bytes: int = 16_000_000) -> DataFrame:
    """One row per row of ``docs``: ``doc`` (the input row as a struct) and ``found``.

    ``found`` has ``n_words``, ``n_hit`` (words inside any benchmark window),
    ``items`` (ids of the items found, as sorted strings), ``hit_words`` (word
    positions as start, end, start, end, ...) and ``cuts`` (the same as characters).
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text_col).cast("binary").alias("text")).where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text") + F.octet_length("item"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    rows = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(f"struct<{FOUND.replace(' ', ':').replace(',:', ',')}>")
                       .alias("found"))
    for part in range(parts):
        held = [(r.item, bytes(r.text)) for r in
                items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()]
        rows = rows.withColumn("found", _search_column(F.col("doc").getField(text_col), F.col("found"), held,
                                                       window_words))
        if part + 1 < parts:
            rows = stored(rows, "passages")
    return rows


def without_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the same columns and rows, benchmark passages cut out of the texts."""
    text, cuts = F.col("doc").getField(text_col), F.col("found.cuts")
    starts = F.concat(F.array(F.lit(0)), F.filter(cuts, lambda _, i: i % 2 == 1))
    ends = F.concat(F.filter(cuts, lambda _, i: i % 2 == 0), F.array(F.char_length(text)))
    kept = F.array_join(F.zip_with(starts, ends, lambda start, end: F.substring(text, start + 1, end - start)), "")
    return with_text(find_passages(docs, benchmark, text_col, **options), docs.columns, text_col,
                     F.when(F.size(cuts) > 0, kept).otherwise(text))

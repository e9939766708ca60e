"""Packing tokenised documents into sequences of fixed length by concatenation.

All documents, each with an end token, form one long stream that is cut every
``length`` tokens, so only the last sequence can be short. The stream is never
gathered: each task stores its documents' tokens with their positions within
the task, prefix sums over the tasks' totals give every document its place in
the stream, and each document is cut where windows end.

Defined cases: a null or empty text is its end token alone; rows may repeat ids
or lack them, each row is a document; an empty table gives no sequences.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import stored

# The vocabulary's split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern above always splits before a space that something visible follows.
CHUNK_START = re.compile(r"(?= \S)")
CACHED_CHUNKS = 200_000


class ChunkTokenizer:
    """Token ids of texts as little-endian 32-bit numbers, remembering the chunks seen lately.

    ``added`` maps the vocabulary's added tokens, which are never split, to their ids.
    """

    def __init__(self, ranks: bytes, added: dict[str, int]):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.seen: dict[str, bytes] = {}
        self.added = {token: np.array([number], "<u4").tobytes() for token, number in added.items()}
        # The longest first: of two that start at the same place, it is the token.
        self.marks = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None

    def ids(self, text: str) -> bytes:
        if not self.marks or not self.marks.search(text):
            return self._plain_ids(text)
        held, at = [], 0
        for mark in self.marks.finditer(text):
            held += [self._plain_ids(text[at:mark.start()]), self.added[mark.group()]]
            at = mark.end()
        return b"".join([*held, self._plain_ids(text[at:])])

    def _plain_ids(self, text: str) -> bytes:
        chunks = CHUNK_START.split(text)
        try:
            return b"".join(map(self.seen.__getitem__, chunks))
        except KeyError:
            if len(self.seen) > CACHED_CHUNKS:
                self.seen.clear()
            for chunk in set(chunks).difference(self.seen):
                self.seen[chunk] = np.array(self.encoding.encode_ordinary(chunk), "<u4").tobytes()
            return b"".join(map(self.seen.__getitem__, chunks))


def added_tokens(vocabulary_file: str) -> dict[str, int]:
    """The tokens that a ``tokenizers`` JSON file adds to its model's vocabulary, with their ids."""
    with open(vocabulary_file, encoding="utf-8") as file:
        found = json.load(file)["added_tokens"]
    if any(token[option] for token in found for option in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{vocabulary_file} has added tokens that depend on the text around them")
    return {token["content"]: token["id"] for token in found}


def tokenize(docs: DataFrame, ranks_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
             end_id: int = 1) -> DataFrame:
    """One row per document: ``id``, ``ids`` (32-bit little-endian), ``n_tokens``, ``task`` and ``before``.

    ``before`` counts the tokens of the task's earlier documents. ``ranks_file``
    is a byte-level vocabulary of ranks; by default ``byte_bpe_50k.tiktoken`` in
    ``TOKENIZER_DIR``. The JSON file of the same name beside it has the added
    tokens. Both are read here and sent to the tasks.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    added = added_tokens(os.path.splitext(path)[0] + ".json")
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, before = ChunkTokenizer(ranks, added), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                ids = [tokenizer.ids(text or "") + end for text in part.column(1).to_pylist()]
                counts = np.fromiter((len(x) // 4 for x in ids), np.int64, len(ids))
                starts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(counts),
                     pa.array(np.full(len(ids), task, np.int64)), pa.array(starts)],
                    names=["id", "ids", "n_tokens", "task", "before"])

    schema = (f"id {docs.schema[id_col].dataType.simpleString()}, ids binary, n_tokens bigint, task bigint, "
              "before bigint")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def pack(tokens: DataFrame, length: int = 2048) -> DataFrame:
    """Cut tokenised documents into pieces, each inside one sequence of ``length`` tokens.

    Takes the columns that :func:`tokenize` makes. Returns per piece: ``id``,
    ``start`` (the document's tokens before it), ``length``, ``ids``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence.
    """
    tokens = stored(tokens, "tokens")
    # One row per task that stored tokens: small enough for a single window and a broadcast at any input size.
    places = (tokens.groupBy("task").agg(F.sum("n_tokens").alias("total"))
              .select("task", (F.sum("total").over(Window.orderBy("task")) - F.col("total")).alias("task_start")))
    begin = F.col("task_start") + F.col("before")
    placed = tokens.join(F.broadcast(places), "task").select(
        "id", "ids", "n_tokens", begin.alias("begin"), (begin + F.col("n_tokens")).alias("end"))

    def piece(window):
        low, high = F.greatest("begin", window * length), F.least("end", (window + 1) * length)
        return F.struct((low - F.col("begin")).alias("start"), (high - low).alias("length"),
                        F.substring("ids", (4 * (low - F.col("begin")) + 1).cast("int"),
                                    (4 * (high - low)).cast("int")).alias("ids"),
                        window.alias("sequence_id"), (low - window * length).alias("offset"))

    windows = F.sequence(F.floor(F.col("begin") / length), F.floor((F.col("end") - 1) / length))
    return (placed.select("id", F.col("n_tokens").alias("doc_tokens"), F.explode(F.transform(windows, piece)).alias("p"))
            .select("id", "p.start", "p.length", "p.ids", "doc_tokens", "p.sequence_id", "p.offset"))


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences: ``sequence_id``, ``ids`` and ``pieces``, the boundaries (offset, length, id) within each."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "length", "id", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return (pieces.groupBy("sequence_id").agg(ordered.alias("parts"))
            .select("sequence_id", joined.alias("ids"),
                    F.transform("parts", lambda p: F.struct(p["offset"], p["length"], p["id"])).alias("pieces")))

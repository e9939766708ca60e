"""Formatting conversations as token sequences with a mask for the loss.

A turn is ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. The
marks are reserved ids beyond the vocabulary, spliced between segments that are
encoded on their own, so a text can never produce them. Control strings written
in a text are escaped as well (``<|`` becomes ``<\\|``, reversibly), so the
formatted text can be read back too. The mask covers what assistants say; it
comes from prefix sums over the segments' lengths.

Rows are turns, ordered within their conversation: a conversation of any length
streams through its task without being gathered, and ``before`` gives each
turn's place in the conversation's sequence. Reading back relies on this order,
so it neither shuffles nor sorts the tokens again.

Defined cases: a null text is empty, a null role is an empty role; turns with
equal numbers are ordered by role and text, and repeated rows are turns of their
own; rows without a conversation id form one conversation; an empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.packing import ChunkTokenizer, added_tokens

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
BATCH = 500


def escape(text: str) -> str:
    """``text`` without any ``<|``: one backslash more in each ``<\\...|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class Vocabulary(NamedTuple):
    """A byte-level vocabulary's ranks, and the first id that none of its tokens has: ``START``'s. ``END``'s follows."""

    ranks: bytes
    start: int


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """A file of ranks, with the JSON file of the same name beside it; by default ``byte_bpe_50k`` in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    used = [int(line.split()[1]) for line in ranks.splitlines()]
    return Vocabulary(ranks, max([*used, *added_tokens(os.path.splitext(path)[0] + ".json").values()]) + 1)


def _assemble(tokenizer: ChunkTokenizer, start: int, roles: list[str], texts: list[str]) -> tuple[np.ndarray, ...]:
    """Ids and loss mask of turns, one after the other, and where each ends."""
    marks = [np.array([start + i], "<u4").tobytes() for i in (0, 1)]
    segments = [s for role, text in zip(roles, texts)
                for s in (marks[0], tokenizer.ids(escape(role) + "\n"), tokenizer.ids(escape(text)), marks[1])]
    ends = np.cumsum([len(s) // 4 for s in segments])
    # +1 where a learned text starts and -1 where it ends; the running sum is the mask.
    steps, learned = np.zeros(ends[-1] + 1, np.int8), np.array([r == LEARNED_ROLE for r in roles])
    np.add.at(steps, ends[1::4][learned], 1)
    np.add.at(steps, ends[2::4][learned], -1)
    return np.frombuffer(b"".join(segments), "<i4"), np.cumsum(steps[:-1], dtype=np.int8), ends[3::4]


def format_turns(conversations: DataFrame, vocabulary: Vocabulary, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per turn: ``id``, ``position`` (from 0), ``before`` (the conversation's tokens so far), ``ids``, ``mask``.

    Rows come out grouped by conversation and in order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, last, position, before = ChunkTokenizer(vocabulary.ranks, {}), object(), 0, 0
        for whole in batches:
            for batch in (whole.slice(i, BATCH) for i in range(0, len(whole), BATCH)):
                keys, roles, texts = (batch.column(i).to_pylist() for i in (0, 2, 3))
                ids, mask, ends = _assemble(tokenizer, vocabulary.start, roles, texts)
                places = []
                for key, length in zip(keys, np.diff(ends, prepend=0).tolist()):
                    if key != last:
                        last, position, before = key, 0, 0
                    places.append((position, before))
                    position, before = position + 1, before + length
                bounds = pa.array(np.append(0, ends), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([p for p, _ in places], pa.int64()),
                     pa.array([b for _, b in places], pa.int64()),
                     pa.ListArray.from_arrays(bounds, pa.array(ids)), pa.ListArray.from_arrays(bounds, pa.array(mask))],
                    names=["id", "position", "before", "ids", "mask"])

    schema = (f"id {conversations.schema[id_col].dataType.simpleString()}, position bigint, before bigint, "
              "ids array<int>, mask array<tinyint>")
    turns = conversations.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                                 F.coalesce(role_col, F.lit("")).alias("role"),
                                 F.coalesce(text_col, F.lit("")).alias("text"))
    return turns.repartition("id").sortWithinPartitions("id", "turn", "role", "text").mapInArrow(run, schema)


def digest_conversations(turns: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Read formatted turns back: per conversation its turns, learned text and length, as counts and SHA-256 digests.

    ``turns`` must come in the order of :func:`format_turns`; an error says if a conversation's turns don't.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = ChunkTokenizer(vocabulary.ranks, {}).encoding.decode
        start, schema, current = vocabulary.start, None, None

        def closed(c):
            return pa.RecordBatch.from_pylist(
                [{**c, "turns_sha256": c["turns_sha256"].hexdigest(), "loss_sha256": c["loss_sha256"].hexdigest()}],
                schema)

        for batch in batches:
            schema = schema or pa.schema([("id", batch.schema.field(0).type), ("n_turns", pa.int64()),
                                          ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                                          ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
            ids, mask = (batch.column(i).values.to_numpy(zero_copy_only=False) for i in (3, 4))
            bounds = batch.column(3).offsets.to_pylist()
            for key, position, a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), bounds, bounds[1:]):
                if position == 0:
                    if current:
                        yield closed(current)
                    current = {"id": key, "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                               "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
                if current is None or (current["id"], current["n_turns"]) != (key, position):
                    raise ValueError(f"turn {position} of conversation {key} doesn't follow the turn before it")
                if (ids[a], ids[b - 1]) != (start, start + 1) or (ids[a + 1:b - 1] >= start).any():
                    raise ValueError(f"turn {position} of conversation {key} isn't marked as one turn")
                inner = decode(ids[a + 1:b - 1].tolist())
                role, _, text = inner.partition("\n")
                learned = unescape(decode(ids[a:b][mask[a:b] == 1].tolist()))
                current["n_turns"] += 1
                current["turns_sha256"].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                current["loss_chars"] += len(learned)
                current["loss_sha256"].update(learned.encode())
                current["formatted_chars"] += len(START) + len(inner) + len(END)
        if current:
            yield closed(current)

    schema = (f"id {turns.schema['id'].dataType.simpleString()}, n_turns bigint, turns_sha256 string, "
              "loss_chars bigint, loss_sha256 string, formatted_chars bigint")
    return turns.mapInArrow(run, schema)

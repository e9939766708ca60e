"""Scoring texts with a word trigram model learned from the corpus itself.

The model is a weighted backoff automaton. Its states are the root, every known
word, and every pair of words seen at least ``pair_state`` times. An arc leads
from a state for each word seen after it; for any other word a failure arc leads
on to the state without its first word, and at last to the root, which knows
every word's own count and can spell any word byte by byte. The state after a
token is the longest one that the last tokens end in. Weights are log10
probabilities of smoothed counts:

    spelling:  s(w)   = the chances of w's bytes and its end, each given the byte before it
    root:      p(w)   = (c(w) - d) / N + s(w) d V / N, without the first part for an unknown word
    state h:   p(w|h) = (c(h w) + k p(w|h')) / (c(h) + k), failing to h' with k / (c(h) + k)

The end token is spelt as the empty word. So the probabilities of all words that
can be written add up to one in every state, and a word never seen is less
likely than the same word seen.

Counts cover every training document and grow with the corpus, so no task holds
the whole automaton. Documents are dealt into blocks of bounded size, and each
block learns the totals of just the n-grams it holds (``Exchange``): first words
and pairs, then the words that follow pairs which are states. With that a block
has every state and arc that its documents can reach. A state reaches back two
tokens at most, so the traversal of all its texts is laid out in arrays: one
step for each kind of state, from the root up.

Defined cases: a null or empty text is its end token alone; a text of any length
is scored whole, in one block; rows may repeat ids or lack them, and rows equal
in id and text share a block; without training documents every token is unknown
and spelt with equal chances, and N is 0; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = np.array(0x2545F4914F6CDD1C, np.uint64)  # stands for the end token among the words' hashes
FACTOR = np.uint64(0x9E3779B97F4A7C15)
ONE = np.uint64(1)
SPACE = 32
LOWER = np.frombuffer(bytes(SPACE if c in b" \t\n\r\x0b\x0c" else c for c in range(256)), np.uint8)  # one kind of space
BLOCK_BYTES = 16_000_000
ASKED = "slot bigint, sender bigint, grams binary, counts binary"
ANSWERED = "sender bigint, slot bigint, totals binary"


def packed(values: np.ndarray) -> bytes:
    """Whole numbers of up to 64 bits, compressed with all first bytes together, then all second ones, and so on."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(values: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(values), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and whether each key in that order differs from the one before."""
    order = np.argsort(keys)
    ranked = keys[order]
    return order, np.append(np.ones(min(len(keys), 1), bool), ranked[1:] != ranked[:-1])


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the counts of each."""
    order, new = _runs(keys)
    first = np.flatnonzero(new)
    return keys[order[first]], np.add.reduceat(counts[order].astype(np.int64), first) if len(first) else first


def spread(keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """For each key its total, from the totals of the distinct keys in order."""
    order, new = _runs(keys)
    found = np.empty(len(keys), np.int64)
    found[order] = totals[np.cumsum(new) - 1]
    return found


@dataclass(frozen=True)
class Exchange:
    """Tells every block how often all blocks together have each of its grams (64-bit hashes).

    A block cuts its sorted grams into ranges of hash values and sends each to
    the task that adds up this range. Up to ``widest`` blocks, one such level is
    enough. Beyond, a task adds up a range for a group of blocks only, and in
    turn cuts it and sends it on as a block does. So a block sends at most
    ``widest`` rows a level, and no task holds more than about a block's grams.
    """

    blocks: int
    widest: int = 1000

    @property
    def levels(self) -> int:
        return next(n for n in range(1, 65) if self.widest ** n >= self.blocks)

    @property
    def fan(self) -> int:
        """Ranges that a sender cuts its grams into: the least number that reaches all blocks."""
        near = int(self.blocks ** (1 / self.levels))
        return next(f for f in range(max(near - 1, 1), near + 3) if f ** self.levels >= self.blocks)

    def ask(self, sender: int, grams: np.ndarray, counts: np.ndarray, level: int = 0) -> pa.Table:
        """A sender's distinct grams in order, with their counts, as one row for each range that has any."""
        groups, wider = (-(-self.blocks // self.fan ** n) for n in (level, level + 1))
        own, group = divmod(sender, groups)
        ranges = range(own * self.fan, (own + 1) * self.fan)
        edges = np.array([(i << 64) // self.fan ** (level + 1) for i in ranges[1:]], np.uint64)
        bounds = [0, *np.searchsorted(grams, edges).tolist(), len(grams)]
        held = [(i * wider + group // self.fan, slice(a, b)) for i, a, b in zip(ranges, bounds, bounds[1:]) if a < b]
        return pa.table({
            "slot": pa.array([slot for slot, _ in held], pa.int64()),
            "sender": pa.array([sender] * len(held), pa.int64()),
            "grams": pa.array([packed(np.diff(grams[part], prepend=np.uint64(0))) for _, part in held], pa.binary()),
            "counts": pa.array([packed(counts[part]) for _, part in held], pa.binary())})

    def _sent_on(self, asked: DataFrame, level: int) -> DataFrame:
        """What the tasks of one level ask those of the next."""
        return asked.groupBy("slot").applyInArrow(
            lambda table: self.ask(table.column("slot")[0].as_py(), *added_up(*_received(table)), level), ASKED)

    def totals(self, asked: DataFrame, level: int = 1) -> DataFrame:
        """Answers to what ``ask`` returned: a sender's rows, in order of ``slot``, hold the totals of its grams."""
        if level == self.levels:
            return asked.groupBy("slot").applyInArrow(
                lambda table: _answer(table, added_up(*_received(table))[1]), ANSWERED)
        above = self.totals(self._sent_on(asked, level), level + 1)
        return asked.groupBy("slot").cogroup(above.groupBy("sender")).applyInArrow(
            lambda table, answers: _answer(table, answered(answers)), ANSWERED)

    def summary(self, asked: DataFrame) -> tuple[int, int, int, int]:
        """The sum of all counts, the number of distinct grams, and of those counted once and twice."""
        for level in range(1, self.levels):
            asked = self._sent_on(asked, level)

        def count(table: pa.Table) -> pa.Table:
            totals = added_up(*_received(table))[1]
            return pa.table({"n": [int(totals.sum())], "v": [len(totals)], "once": [int((totals == 1).sum())],
                             "twice": [int((totals == 2).sum())]})

        found = asked.groupBy("slot").applyInArrow(count, "n bigint, v bigint, once bigint, twice bigint")
        return tuple(x or 0 for x in found.agg(*[F.sum(c) for c in found.columns]).first())


def _grams(table: pa.Table) -> list[np.ndarray]:
    return [np.cumsum(unpacked(g), dtype=np.uint64) for g in table.column("grams").to_pylist()]


def _received(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All grams that a task was sent, and their counts."""
    return np.concatenate(_grams(table)), np.concatenate([unpacked(c) for c in table.column("counts").to_pylist()])


def _answer(table: pa.Table, totals: np.ndarray) -> pa.Table:
    """For each row that a task was sent, the totals of its grams, from those of all distinct grams in order."""
    grams = _grams(table)
    parts = np.split(spread(np.concatenate(grams), totals), np.cumsum([len(g) for g in grams])[:-1])
    return pa.table({"sender": table.column("sender"), "slot": table.column("slot"),
                     "totals": pa.array([packed(p) for p in parts], pa.binary())})


def answered(answers: pa.Table) -> np.ndarray:
    """The totals of one sender's grams, in the order of the grams."""
    parts = [unpacked(t) for t in answers.sort_by("slot").column("totals").to_pylist()]
    return np.concatenate([np.empty(0, np.uint64), *parts]).astype(np.int64)


def _joined(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Odd hashes of n-grams, from those of all but their last word and of this word (even)."""
    mixed = (before * FACTOR) ^ (word + FACTOR)
    return ((mixed ^ (mixed >> np.uint64(31))) * FACTOR) | ONE


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words as even hashes, one text after the other, each closed by ``END``, and each text's tokens."""
    held = [END[None][:0]] * 2
    for text in texts:
        held += [np.fromiter(map(xxhash.xxh3_64_intdigest, (text or b"").lower().split()), np.uint64) & ~ONE, END[None]]
    lengths = np.fromiter(map(len, held[2:]), np.int64, len(held) - 2).reshape(-1, 2).sum(axis=1)
    return np.concatenate(held), lengths


class Tokens:
    """The tokens of a block's texts, the pairs that end at each, and which are in training texts."""

    def __init__(self, table: pa.Table):
        self.words, self.lengths = word_hashes(table.column("text").to_pylist())
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.trained = np.repeat(np.array(table.column("trained").to_pylist(), bool), self.lengths)
        self.second = np.ones(len(self.words), bool)  # tokens with a word before them in their text
        self.second[self.starts] = False
        self.pairs = np.append(END[None], _joined(self.words[:-1], self.words[1:]))

    def words_and_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All words and pairs of words, and whether each is in a training text."""
        return (np.concatenate([self.words, self.pairs[self.second]]),
                np.concatenate([self.trained, self.trained[self.second]]))

    def word_and_pair_counts(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often training texts have each token, and each token after the one before it."""
        counts = spread(self.words_and_pairs()[0], totals)
        pairs = np.zeros(len(self.words), np.int64)
        pairs[self.second] = counts[len(self.words):]
        return counts[:len(self.words)], pairs

    def before(self, counts: np.ndarray, least: int = 1) -> np.ndarray:
        """The count of the state that ends just before each token; 0 where it was seen too rarely to be one."""
        state = np.append(0, counts[:-1])
        state[~self.second | (state < least)] = 0
        return state

    def triples(self, at: np.ndarray) -> np.ndarray:
        """The three words that end at each token for which ``at`` holds."""
        places = np.flatnonzero(at)
        return _joined(self.pairs[places - 1], self.words[places])


def _transitions(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of a text and the one before it as one number, with a space around the text, and where words start."""
    codes = LOWER[np.frombuffer(b" " + (text or b"").lower() + b" ", np.uint8)]
    starts = np.flatnonzero((codes[:-1] == SPACE) & (codes[1:] != SPACE))
    return codes[:-1].astype(np.int32) * 256 + codes[1:], starts


def spelling_weights(docs: DataFrame) -> np.ndarray:
    """Logarithms of the chances of each byte after each other, learned from the ``text`` (binary) of ``docs``.

    A space stands for the start and the end of a word. A space after a space is
    the end of a text, the empty word.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(65536, np.int64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for text in texts:
                found = _transitions(text)[0]
                counts += np.bincount(found[found != SPACE * 257], minlength=65536)
            counts[SPACE * 257] += len(texts)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen])], names=["code", "n"])

    found = docs.select("text").mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))
    counts = np.ones(65536)
    for row in found.collect():  # one row for each pair of byte values, 65,536 at most
        counts[row.code] += row.n
    counts = counts.reshape(256, 256)
    counts[:, LOWER != np.arange(256)] = 0  # other white space never occurs
    return np.log(np.maximum(counts, 1e-300) / counts.sum(axis=1, keepdims=True)).ravel()


def spellings(texts: list[bytes | None], weights: np.ndarray) -> np.ndarray:
    """The logarithm of each token's spelling, for the tokens of ``Tokens``."""
    end = weights[SPACE * 257][None]
    within = weights.copy()
    within[SPACE * 257] = 0  # more white space between words changes nothing
    held = []
    for text in texts:
        found, starts = _transitions(text)
        held += [np.add.reduceat(within[found], starts) if len(starts) else end[:0], end]
    return np.concatenate(held)


def step(lower: np.ndarray, seen: np.ndarray, state: np.ndarray, smoothing: float) -> np.ndarray:
    """Logarithms of each token's probability in its state, which was seen ``state`` times.

    A token ``seen`` after the state has an arc there. Any other takes the
    failure arc to the next lower state, where its probability is ``lower``.
    Where there is no such state (0 times), ``lower`` stays.
    """
    found = lower + np.log(smoothing / (state + smoothing))
    arcs = np.flatnonzero((seen > 0) & (state > 0))
    found[arcs] = np.logaddexp(np.log(seen[arcs]), np.log(smoothing) + lower[arcs]) - np.log(state[arcs] + smoothing)
    return found


def score_texts(docs: DataFrame, training: str, id_col: str = "doc_id", text_col: str = "text",
                smoothing: float = 20.0, pair_state: int = 8, block_bytes: int = BLOCK_BYTES,
                widest: int = 1000) -> DataFrame:
    """Learn from the rows for which the SQL condition ``training`` holds, and score all rows.

    Returns per row: ``id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (unigrams with one added to
    each count) and ``score``, both sums of log10 probabilities.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.expr(training), F.lit(False)).alias("trained"),
                       F.col(text_col).cast("binary").alias("text"))
    size = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 0
    exchange = Exchange(size // block_bytes + 1, widest)
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(exchange.blocks)))

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _ = word_hashes(batch.column(0).to_pylist())
            if len(words):  # any sender will do, since no answer is needed
                yield from exchange.ask(int(words[0]) % exchange.blocks, *added_up(words, np.ones(len(words)))).to_batches()

    def ask_pairs(table: pa.Table) -> pa.Table:
        return exchange.ask(table.column("block")[0].as_py(), *added_up(*Tokens(table).words_and_pairs()))

    def ask_triples(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = Tokens(table)
        at = tokens.before(tokens.word_and_pair_counts(answered(answers))[1], pair_state) > 0
        return exchange.ask(table.column("block")[0].as_py(), *added_up(tokens.triples(at), tokens.trained[at]))

    pairs = exchange.totals(dealt.groupBy("block").applyInArrow(ask_pairs, ASKED))
    triples = exchange.totals(dealt.groupBy("block").cogroup(pairs.groupBy("sender")).applyInArrow(ask_triples, ASKED))
    n, v, once, twice = exchange.summary(rows.where("trained").select("text").mapInArrow(ask_words, ASKED))
    discount = once / (once + 2 * twice) if once else 0.5
    unseen = np.log(discount * v / n) if n else 0.0
    weights = spelling_weights(rows.where("trained"))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = Tokens(table)
        of = lambda words: answered(answers.filter(pc.equal(answers.column("words"), words)))
        word, pair = tokens.word_and_pair_counts(of(2))
        pair_before = tokens.before(pair, pair_state)
        triple = np.zeros(len(word), np.int64)
        triple[pair_before > 0] = spread(tokens.triples(pair_before > 0), of(3))

        found = unseen + spellings(table.column("text").to_pylist(), weights)
        known = np.flatnonzero(word)
        with np.errstate(divide="ignore"):  # a discount of one leaves nothing of a word seen once
            found[known] = np.logaddexp(np.log((word[known] - discount) / max(n, 1)), found[known])
        found = step(found, pair, tokens.before(word), smoothing)
        found = step(found, triple, pair_before, smoothing)
        added = lambda values: np.add.reduceat(values, tokens.starts)
        return pa.table({"id": table.column("id"), "trained": table.column("trained"), "n_tokens": tokens.lengths,
                         "n_known": added((word > 0).astype(np.int64)), "train_tokens": np.full(len(tokens.starts), n),
                         "base_score": added(np.log10((word + 1) / (n + v + 1))), "score": added(found) / np.log(10)})

    answers = pairs.withColumn("words", F.lit(2)).unionByName(triples.withColumn("words", F.lit(3)))
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, trained boolean, n_tokens bigint, n_known bigint, "
              "train_tokens bigint, base_score double, score double")
    return dealt.groupBy("block").cogroup(answers.groupBy("sender")).applyInArrow(score, schema)

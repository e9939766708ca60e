"""Scores of the language model as probabilities, and against an automaton built and walked word by word."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import language_model

PROSE = ["the old owl sat in the tall tree", "the fox ran past the old tree", "an owl and a fox sat in the sun",
         "the sun set and the fox ran home", "a tall fox and an old owl ran past"]


def scored(spark, texts: list[str | None], training: list[str | None], **options) -> list:
    """The scored rows of ``texts``, in order."""
    rows = [(i, t, i < len(training)) for i, t in enumerate(training + texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean")
    found = {r.id: r for r in language_model.score_texts(docs, "known", **options).collect()}
    return [found[len(training) + i] for i in range(len(texts))]


def scores(spark, texts: list[str], training: list[str]) -> dict[str, float]:
    return {t: r.score for t, r in zip(texts, scored(spark, texts, training))}


class Automaton:
    """States with their arcs and failure arcs in dictionaries; a state is the tuple of the last words."""

    def __init__(self, training: list[str | None], smoothing: float, pair_state: int):
        texts = [[*(t or "").lower().split(), ""] for t in training]  # the empty word ends a text
        self.grams = Counter(tuple(t[i:i + n]) for t in texts for n in (1, 2, 3) for i in range(len(t) - n + 1))
        self.words = {g[0]: c for g, c in self.grams.items() if len(g) == 1}
        self.states = {g for g, c in self.grams.items() if len(g) == 1 or len(g) == 2 and c >= pair_state}
        self.smoothing, self.total = smoothing, sum(self.words.values())
        once, twice = (sum(c == n for c in self.words.values()) for n in (1, 2))
        self.discount = once / (once + 2 * twice)
        self.letters = Counter()
        for text in texts:
            for word in text:
                codes = b" " + word.encode() + b" "
                self.letters.update(zip(codes, codes[1:]))

    def spelling(self, word: str) -> float:
        codes, possible = b" " + word.encode() + b" ", 256 - 5  # white space other than the space never occurs
        chance = 1.0
        for a, b in zip(codes, codes[1:]):
            chance *= (self.letters[a, b] + 1) / (sum(c for (x, _), c in self.letters.items() if x == a) + possible)
        return chance

    def chance(self, state: tuple, word: str) -> float:
        if not state:
            unseen = self.discount * len(self.words) / self.total * self.spelling(word)
            return unseen + max(self.words.get(word, 0) - self.discount, 0) / self.total
        lower = self.chance(state[1:], word)
        return (self.grams[(*state, word)] + self.smoothing * lower) / (self.grams[state] + self.smoothing)

    def score(self, text: str | None) -> float:
        state, total = (), 0.0
        for word in [*(text or "").lower().split(), ""]:
            total += math.log10(self.chance(state, word))
            state = (*state, word)[-2:]
            while state and state not in self.states:
                state = state[1:]
        return total


@pytest.mark.parametrize("options", [{}, {"block_bytes": 60, "widest": 2}])
def test_scores_equal_an_automaton_walked_word_by_word(spark, options):
    training = PROSE * 3 + ["The fox\n ran  past the owl", "", None, "the the the the the", "über den Fluss"]
    texts = ["the old owl sat in the sun", "the fox ran past a zebra", "zebra zebra", "", None, "  the \t fox\n\nran ",
             "the the the the", "über den über", "w" * 60, "the old owl sat in the sun"]
    model = Automaton(training, smoothing=5.0, pair_state=3)
    assert any(len(state) == 2 for state in model.states)
    found = scored(spark, texts, training, smoothing=5.0, pair_state=3, **options)
    assert [r.score for r in found] == pytest.approx([model.score(t) for t in texts], rel=1e-9)
    assert {r.train_tokens for r in found} == {model.total}
    assert [r.n_known for r in found] == [sum(w in model.words for w in [*(t or "").lower().split(), ""]) for t in texts]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, known boolean")
    assert language_model.score_texts(docs, "known").collect() == []


def test_gibberish_scores_below_prose(spark):
    # The second text is made-up gibberish with words as long as those of the first.
    prose, gibberish = "the old fox sat in the tree", "xqz wvk jjq zzx qk vxw kqzj"
    found = scores(spark, [prose, gibberish, "the old fxo sat in the tree"], PROSE)
    assert found[gibberish] < found["the old fxo sat in the tree"] < found[prose]


def test_unseen_words_share_one_probability(spark):
    letters = [chr(c) for c in range(33, 127) if not chr(c).isupper()]
    words = letters + [a + b for a in letters for b in letters]
    end = scores(spark, [""], PROSE)[""]
    # Texts of one word: the word after the start, then the end token after a word never seen.
    total = sum(10 ** (score - end) for word, score in scores(spark, words, PROSE).items() if word != "a")
    assert 0 < total < 1


def test_without_training_texts_scores_are_finite(spark):
    found = scores(spark, ["some words", "", "w" * 5000], [])
    assert found["w" * 5000] < found["some words"] < found[""] < 0
    assert found["w" * 5000] > -float("inf") and found[""] == pytest.approx(-2.4, abs=0.1)


def test_counts_beyond_32_bits_are_kept():
    grams = np.array([3, 2 ** 63, 2 ** 64 - 1], np.uint64)
    exchange = language_model.Exchange(2)
    sent = pa.concat_tables([exchange.ask(i, grams, np.array(counts)) for i, counts in
                             enumerate([[7, 5 * 10 ** 9, 1], [1, 2, 3]])])
    distinct, totals = language_model.added_up(*language_model._received(sent))
    assert distinct.tolist() == grams.tolist() and totals.tolist() == [8, 5 * 10 ** 9 + 2, 4]


def test_rows_sent_grow_with_the_blocks():
    grams = np.sort(np.random.default_rng(0).integers(0, 2 ** 64, 5000, np.uint64, endpoint=False))
    sent = lambda blocks: blocks * language_model.Exchange(blocks, widest=8).ask(0, grams, np.ones(5000)).num_rows
    assert sent(8 ** 4) == 8 * sent(8 ** 3) == 64 * sent(8 ** 2)

"""Scoring texts by quality, learned from which of two texts is the better one.

Each text has a latent score, and the better of two texts is the one with the
higher score with probability ``sigmoid(difference)`` (the Bradley-Terry
model). The score is linear in the text's features, so it is learned by
logistic regression on differences of features over pairs of graded texts, and
then applies to any text. A quantile of the graded texts' scores is the
threshold between good and bad; what is returned is the probability that the
text would win against one exactly there.

Features look at form, not at words, so that one model serves all languages:
hashed runs of one to three characters reduced to their kind (letter, capital,
digit, white space, each punctuation mark), and how much words and lines repeat.

Every graded text takes part in the fit. The texts are spread at random over
blocks of about ``block_texts``; each block learns weights from its own pairs,
and the model has their mean. The threshold is the exact quantile over all graded
texts.

Defined cases: a null text is read as an empty one, which scores like any other;
grades that are null or belong to no text teach nothing, repeated ones count
repeatedly; if all grades are equal or there are none, every score is 0.5; an
empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.session import stored

HASHED = 2048
REPEATS = 3  # of words, of words directly after each other, of lines
SMOOTHING = 50  # characters added to each length, so that single characters of short texts weigh little
OTHER_LETTER, PLAIN = 6, 0x250  # letters beyond this code point are of one kind


def _kind(code: int) -> int:
    c = chr(code)
    tests = (c in "\r\n", c.isspace(), c.isdigit(), c.isupper(), c.isalpha())
    return tests.index(True) + 1 if any(tests) else code + 16


KINDS = np.array([_kind(code) for code in range(PLAIN)] + [OTHER_LETTER], np.uint32)


def features(text: str | None) -> np.ndarray:
    """Logarithmic frequencies per thousand characters, words or lines."""
    text = text or ""
    kinds = KINDS[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), PLAIN)]
    counts, gram = np.zeros(HASHED + REPEATS), np.zeros(len(kinds), np.uint32)
    for n in range(3):
        if len(kinds) > n:
            gram = gram[:len(kinds) - n] * np.uint32(0x01000193) + kinds[n:]
            counts[:HASHED] += np.bincount((gram * np.uint32(0x9E3779B1)) >> np.uint32(21), minlength=HASHED)
    counts /= len(kinds) + SMOOTHING
    words, lines = text.split(), text.splitlines()
    counts[HASHED:] = ((len(words) - len(set(words))) / (len(words) + SMOOTHING),
                       sum(map(str.__eq__, words, words[1:])) / (len(words) + 1),
                       (len(lines) - len(set(lines))) / (len(lines) + 1))
    return np.log1p(1000 * counts).astype(np.float32)


@dataclass
class RankingModel:
    """Weights of the features, and the score that parts good from bad."""

    weights: np.ndarray
    threshold: float


def learn_from_pairs(rows: np.ndarray, better: np.ndarray, worse: np.ndarray, penalty: float = 1e-3,
                     steps: int = 300) -> np.ndarray:
    """Weights under which row ``better[i]`` outscores row ``worse[i]``, by gradient descent with momentum."""
    weights, speed = np.zeros(rows.shape[1], np.float32), np.zeros(rows.shape[1], np.float32)
    # The logistic loss curves by at most a quarter of the differences' squared length, which bounds a safe step.
    some = slice(1000)
    step = 1 / (penalty + np.square(rows[better[some]] - rows[worse[some]]).sum(axis=1).mean() / 4)
    for _ in range(steps):
        scores = rows @ weights
        surprise = 1 / (1 + np.exp(np.clip(scores[better] - scores[worse], -50, 50)))
        pull = np.bincount(better, surprise, len(rows)) - np.bincount(worse, surprise, len(rows))
        speed = 0.95 * speed + step * ((pull / len(better)).astype(np.float32) @ rows - penalty * weights)
        weights = weights + speed
    return weights


def learn_block(rows: np.ndarray, grade: np.ndarray, pairs: int, seed: int) -> np.ndarray | None:
    """Weights from random pairs of these rows with different grades; None if all grades are equal."""
    # Each side of a pair is drawn by grade first, so that rare grades are compared as often as common ones.
    order = np.argsort(grade, kind="stable")
    _, starts, sizes = np.unique(grade[order], return_index=True, return_counts=True)
    if len(sizes) < 2:
        return None
    chance = np.random.default_rng(seed)
    one = chance.integers(len(sizes), size=pairs)
    two = (one + chance.integers(1, len(sizes), size=pairs)) % len(sizes)
    worse, better = (order[starts[level] + chance.integers(sizes[level])]
                     for level in (np.minimum(one, two), np.maximum(one, two)))
    return learn_from_pairs(rows, better, worse)


def _mean_weights(graded: DataFrame, block_texts: int, pairs: int, seed: int) -> np.ndarray:
    """The blocks' weights, averaged by their number of texts; zeros if no block has different grades."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, grades = [], []

        def block(size: int) -> Iterator[pa.RecordBatch]:
            weights = learn_block(np.stack(rows[:size]), np.array(grades[:size]), pairs, seed)
            if weights is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights))), pa.array(
                    weights.astype(np.float64) * len(rows[:size])), pa.array(np.full(len(weights), len(rows[:size])))],
                    ["feature", "total", "texts"])
            del rows[:size], grades[:size]

        for batch in batches:
            for text, grade in zip(batch.column("text"), batch.column("grade").to_pylist()):
                rows.append(features(text.as_py()))
                grades.append(grade)
                if len(rows) == 2 * block_texts:  # what is left never makes a small block
                    yield from block(block_texts)
        if rows:
            yield from block(len(rows))

    means = (graded.select("text", "grade").mapInArrow(learn, "feature long, total double, texts long")
             .groupBy("feature").agg((F.sum("total") / F.sum("texts")).alias("weight")).toArrow())  # one row per feature
    weights = np.zeros(HASHED + REPEATS, np.float32)
    weights[means.column("feature").to_numpy()] = means.column("weight").to_numpy()
    return weights


def _quantile(values: DataFrame, share: float, count: int) -> float:
    """The exact quantile of a one-column table, between two values their midpoint."""
    place = share * (count - 1)
    ends = math.floor(place), math.ceil(place)
    found = values.orderBy(*values.columns).rdd.zipWithIndex().filter(lambda row: row[1] in ends).collect()
    return float(np.mean([row[0] for row, _ in found]))


def fit(docs: DataFrame, grades: DataFrame, grade_col: str, id_col: str = "doc_id", text_col: str = "text",
        bad_share: float | None = None, block_texts: int = 5000, pairs: int = 50_000, seed: int = 7) -> RankingModel:
    """Learn from all texts in ``docs`` that ``grades`` grade by id; the higher grade is the better one.

    Each block of texts is compared in ``pairs`` pairs. ``bad_share`` of the graded
    texts score below the threshold; left out, it is the share of texts that do not
    have the highest grade.
    """
    known = grades.select(F.col(id_col).alias("id"), F.col(grade_col).alias("grade")).dropna()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("id").isNotNull())
    blocks = known.count() // block_texts + 1
    # Spread by id, a block has texts from all over the table, however that is sorted. A join may use more partitions.
    graded = texts.repartition(blocks, "id").join(known.repartition(blocks, "id"), "id").coalesce(blocks)
    weights = _mean_weights(graded, block_texts, pairs, seed)
    model = RankingModel(weights, 0.0)
    if not weights.any():
        return model
    scores = stored(texts.select("id", _above_threshold(model, F.col("text")).alias("score")).join(known, "id")
                    .select("score", "grade"), "graded-scores")
    count, best = scores.agg(F.count(F.lit(1)), F.max("grade")).first()
    if bad_share is None:
        bad_share = scores.where(F.col("grade") < best).count() / count
    return RankingModel(weights, _quantile(scores.select("score"), bad_share, count))


def _above_threshold(model: RankingModel, text: Column) -> Column:
    @F.arrow_udf("double")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([float(features(t.as_py()) @ model.weights) - model.threshold for t in texts], pa.float64())

    return column(text)


def score(model: RankingModel, text: Column) -> Column:
    """From 0 to 1: how likely the text is better than one at the threshold, which has 0.5."""
    above = _above_threshold(model, text)
    return 1 / (1 + F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), above))))

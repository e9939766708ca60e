"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed character n-grams (one to three characters,
lower-cased, anything but letters read as one space) with logarithmic counts, weighted by inverse document frequency
and scaled to length one. Each language has a few centroids, clustered from its
training texts, so that tables, prose and short notes need not share one. The
prediction is the language of the centroid with the largest cosine. A text that
is farther from that centroid than nearly all training texts of its length are
from centroids made without them, by a margin, is rejected. Short texts are far
from any centroid; so that there are enough of each length, beginnings of the
training texts count too.

The model is fitted on a random sample of about ``per_language`` labelled texts
of each language (all, if there are fewer); its size depends on the number of
languages only.

Defined cases: a null text, or one without letters, is ``und`` with score 0 and
rejected; so is every text if nothing was labelled; ties go to the language
that sorts first; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.session import stored

UNKNOWN = "und"
DIMENSIONS = 4096
BATCH = 256
LENGTHS = 32  # classes of length, each twice as long as the one before
ALIKE = 50  # training texts, or their beginnings, of about one length that are asked at least
NO_LETTERS = re.compile(r"[\W\d_]+")
PREDICTION = "lang string, score double, rejected boolean"


@dataclass
class CentroidModel:
    """Unit centroids (rows), the language and the least accepted cosines of each by length, and the n-grams' weights."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    weights: np.ndarray


def ngram_counts(text: str) -> np.ndarray:
    """Hashed counts of the text's one- to three-character n-grams."""
    codes = np.frombuffer(NO_LETTERS.sub(" ", text.lower()).encode("utf-32-le"), np.uint32)
    counts, gram = np.zeros(DIMENSIONS, np.int64), np.zeros(len(codes), np.uint32)
    for n in range(3):
        if len(codes) > n:
            gram = gram[:len(codes) - n] * np.uint32(0x01000193) + codes[n:]
            counts += np.bincount((gram * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=DIMENSIONS)
    return counts


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts.astype(np.float32)) * weights)


def _lengths(counts: np.ndarray) -> np.ndarray:
    """Binary logarithms of the numbers of n-grams."""
    return np.log2(np.maximum(counts.sum(axis=1, dtype=np.int64), 1))


def _clusters(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Up to ``k`` unit centroids of unit vectors, starting from vectors far from each other."""
    chosen = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        used = np.unique(nearest)
        centroids = _unit(np.stack([vectors[nearest == c].mean(axis=0) for c in used]))
    return centroids


def _least_cosines(vectors: np.ndarray, openings: np.ndarray, lengths: np.ndarray, k: int, share: float) -> np.ndarray:
    """For each class of length, the cosine that all but ``share`` of a language's texts reach.

    ``lengths`` are those of the texts and then of their ``openings``. Each half
    of the texts is compared with centroids of the other half.
    """
    cosines = np.zeros((2, len(vectors)))
    for half in (0, 1):
        others = vectors[1 - half::2] if len(vectors) > 1 else vectors
        centroids = _clusters(others, k)
        for row, held in zip(cosines, (vectors, openings)):
            row[half::2] = (held[half::2] @ centroids.T).max(axis=1, initial=0)
    cosines, least = cosines.ravel(), np.zeros(LENGTHS)
    for i in range(LENGTHS):
        away = np.abs(lengths - i - 0.5)
        alike = away <= max(0.5, np.sort(away)[:ALIKE][-1])
        least[i] = np.quantile(cosines[alike], share)
    return least


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 500,
        clusters: int = 4, slack: float = 0.6, outliers: float = 0.01, seed: int = 7) -> CentroidModel:
    """Fit on a sample of the rows that have a language and a text.

    ``slack`` times the cosine that all but a share of ``outliers`` of a language's
    training texts of similar length reach is the least that a prediction of it accepts.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & (F.char_length("text") > 0))
    shares = {r.lang: min(1.0, per_language / r["count"]) for r in rows.groupBy("lang").count().collect()}
    if not shares:
        return CentroidModel([], np.zeros((0, DIMENSIONS)), np.zeros((0, LENGTHS)), np.ones(DIMENSIONS))
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    opening = F.substring(F.col("text"), F.lit(1), F.pow(F.lit(2), F.pmod(F.hash("text"), F.lit(7)) + 2).cast("int"))
    sample = stored(rows.where(F.rand(seed) < share).select("lang", _count_column(F.col("text")).alias("counts"),
                                                            _count_column(opening).alias("opening")), "languages")
    held = sample.orderBy("lang").toArrow()  # at most about per_language rows of 16 KB for each language
    langs = np.array(held.column("lang").to_pylist())
    counts, openings = (np.stack([np.frombuffer(c, np.uint16) for c in held.column(name).to_pylist()])
                        for name in ("counts", "opening"))
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    names, centroids, least = [], [], []
    for lang in sorted(set(langs.tolist())):
        own, begun = counts[langs == lang], openings[langs == lang]
        vectors, lengths = _vectors(own, weights), np.concatenate([_lengths(own), _lengths(begun)])
        found = _clusters(vectors, clusters)
        names += [lang] * len(found)
        centroids.append(found)
        lowest = _least_cosines(vectors, _vectors(begun, weights), lengths, clusters, outliers)
        least.append(np.tile(lowest * slack, (len(found), 1)))
    return CentroidModel(names, np.concatenate(centroids), np.concatenate(least), weights)


def _count_column(text: Column) -> Column:
    @F.arrow_udf("binary")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array([np.minimum(ngram_counts(t), 65535).astype(np.uint16).tobytes() for t in texts.to_pylist()],
                        pa.binary())

    return counts(text)


def predict(model: CentroidModel, text: Column) -> Column:
    """A struct per text: ``lang``, ``score`` (the cosine, 0 to 1) and ``rejected``."""
    schema = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])

    def predict_all(texts: list[str | None]) -> list[dict]:
        found = [{"lang": UNKNOWN, "score": 0.0, "rejected": True} for _ in texts]
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if model.languages else []
        if known:
            counts = np.stack([ngram_counts(texts[i]) for i in known])
            cosines = _vectors(counts, model.weights) @ model.centroids.T
            lengths = np.minimum(_lengths(counts).astype(int), LENGTHS - 1).tolist()
            for i, c, length, row in zip(known, np.argmax(cosines, axis=1).tolist(), lengths, cosines):
                found[i] = {"lang": model.languages[c], "score": min(1.0, max(0.0, float(row[c]))),
                            "rejected": bool(row[c] < model.least[c, length])}
        return found

    @F.arrow_udf(PREDICTION)
    def prediction(texts: pa.Array) -> pa.Array:
        parts = (texts.slice(i, BATCH).to_pylist() for i in range(0, len(texts), BATCH))
        return pa.array([row for part in parts for row in predict_all(part)], schema)

    return prediction(text)

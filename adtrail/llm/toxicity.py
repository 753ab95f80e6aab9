"""Toxicity scores from subword-bag embeddings and a linear softmax.

Every character n-gram of a word has a vector (n-grams are hashed into a fixed number of
buckets); a word is the mean of its n-grams, a text the mean of its words, and a linear
softmax over that mean gives the class. Vectors and softmax are trained together, so a
misspelt or inflected form that was never seen still shares most of its n-grams, and so
most of its meaning, with the forms that were.

Scoring uses that everything after the n-gram lookup is linear: each bucket's vector is
projected on the softmax direction once, and a word's contribution is one number.

A score is an average over the whole text, however long. Null texts are scored like empty ones: both get the score of a text without words, which
is the base rate of the training rows.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrail.llm.calibration import calibrate

WORD = re.compile(r"[^\W_]+")
KEPT_WORDS = 300_000  # words whose contribution a task remembers


@dataclass(frozen=True)
class ToxicityParams:
    buckets: int = 1 << 17
    dim: int = 8
    shortest: int = 3
    longest: int = 5
    epochs: int = 3
    rate: float = 0.02
    doubt: float = 1.0  # texts of each class that an n-gram is taken to have been in anyway
    margin: float = 1.0  # log odds below which an n-gram starts without a direction
    seed: int = 7


def subwords(word: str, params: ToxicityParams) -> list[int]:
    """Buckets of a word's character n-grams, word ends marked, and of the word itself."""
    marked = f"<{word}>".encode("utf-32-le", "surrogatepass")
    grams = [marked[4 * i:4 * (i + n)] for n in range(params.shortest, params.longest + 1)
             for i in range(len(marked) // 4 - n + 1)]
    grams.append(marked)
    return [zlib.crc32(g) % params.buckets for g in grams]


def _bag(text: str, params: ToxicityParams) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and the weight of each in the text's mean vector."""
    counts = Counter(WORD.findall(text.lower()))
    total = sum(counts.values())
    weights: dict[int, float] = {}
    for word, n in counts.items():
        grams = subwords(word, params)
        part = n / total / len(grams)
        for g in grams:
            weights[g] = weights.get(g, 0.0) + part
    return np.fromiter(weights, np.int32, len(weights)), np.fromiter(weights.values(), np.float32, len(weights))


class ToxicityModel:
    """A fitted model: each bucket's part of the log odds, and the calibration."""

    def __init__(self, params: ToxicityParams, directions: np.ndarray, scale: float, offset: float):
        self.params, self.directions, self.scale, self.offset = params, directions, scale, offset
        self._kept = _Contributions(self)

    def __reduce__(self):
        return ToxicityModel, (self.params, self.directions, self.scale, self.offset)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """The chance, 0 to 1, that each text is toxic."""
        return np.array([self._score(t) for t in texts], np.float64)

    def _score(self, text: str | None) -> float:
        words = WORD.findall((text or "").lower())
        mean = math.fsum(map(self._kept.__getitem__, words)) / len(words) if words else 0.0
        if len(self._kept) > KEPT_WORDS:
            self._kept.clear()
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.scale * mean + self.offset))))


class _Contributions(dict):
    """What each word adds to the log odds, worked out on first use."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.params, self.directions = model.params, model.directions.tolist()

    def __missing__(self, word: str) -> float:
        ids = subwords(word, self.params)
        value = self[word] = sum(map(self.directions.__getitem__, ids)) / len(ids)
        return value


def train(samples: list[tuple[str, int]], sizes: dict[int, int],
          params: ToxicityParams = ToxicityParams()) -> ToxicityModel:
    """Fit on (text, 0 or 1) rows. ``sizes`` gives how many rows each class has in all,
    which sets the base rate when the sample is balanced.

    Toxic words are a small part of a toxic text, so plain gradient steps on the text's mean
    first learn its common words. The vectors therefore start out along the softmax
    direction by how much more often their n-gram occurs in toxic texts; joint training
    goes on from there.
    """
    bags = [(*_bag(text, params), int(label)) for text, label in samples]
    labels = np.array([b[2] for b in bags], np.int64)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(params, np.zeros(params.buckets, np.float32), *calibrate(np.zeros(len(bags)), labels, sizes))
    seen = np.zeros((2, params.buckets))
    for ids, _, label in bags:
        seen[label, ids] += 1
    shares = np.bincount(labels, minlength=2) / len(labels)
    rates = (seen + params.doubt * shares[:, None]) / np.maximum(np.bincount(labels, minlength=2), 1)[:, None]
    evidence = np.maximum(np.log(rates[1] / rates[0]) - params.margin, 0) ** 2
    means = np.array([w @ evidence[i] for i, w, _ in bags])
    evidence *= 4 / (means.std() or 1.0)

    rng = np.random.default_rng(params.seed)
    softmax = np.zeros((params.dim, 2), np.float32)
    softmax[:, 1] = rng.choice([-1.0, 1.0], params.dim) / math.sqrt(2 * params.dim)
    softmax[:, 0] = -softmax[:, 1]
    vectors = (evidence[:, None] * softmax[None, :, 1]).astype(np.float32)
    vectors += rng.normal(0, 1e-3, vectors.shape).astype(np.float32)
    bias = np.array([0, -4 * means.mean() / (means.std() or 1.0)], np.float32)
    for epoch in range(params.epochs):
        rate = params.rate * (1 - epoch / params.epochs)
        for i in rng.permutation(len(bags)):
            ids, weights, label = bags[i]
            rows = vectors[ids]
            mean = weights @ rows
            logits = mean @ softmax + bias
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[label] -= 1
            p *= 0.5 / shares[label]
            vectors[ids] = rows - rate * weights[:, None] * (softmax @ p)[None, :]
            softmax -= rate * np.outer(mean, p) / (1 + mean @ mean)
            bias -= rate * p
    directions = (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)
    means = np.array([w @ directions[i] for i, w, _ in bags])
    return ToxicityModel(params, directions, *calibrate(means, labels, sizes))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Column with the chance, 0 to 1, that each whole text is toxic."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(x.as_py() for x in texts))

    return score(text)

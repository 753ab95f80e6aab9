"""Language identification with a string kernel.

Two texts are alike when they share many short character n-grams: the blended-spectrum
presence kernel counts the n-grams of one to three letters that both contain, divided by
the geometric mean of how many each has. Comparing a text with every training text would
be slow, so a few training texts serve as landmarks (the Nystrom approximation), and a
kernel ridge regression for each language against the rest is fitted on the kernel values
between texts and landmarks.

N-grams that no landmark contains never count, so a text becomes a row of zeros and ones
over the landmarks' n-grams. A batch of such rows is scored against all languages in one
matrix product. Long texts are read in passages, whose scores are averaged by length.

A text that is null or has no letter gets ``und`` and score 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 300  # texts of each language that a model is fitted on
PRIME = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageParams:
    longest: int = 3  # n-grams of 1 to this many characters
    passage: int = 2000  # characters compared at a time
    landmarks: int = 40  # landmark passages of each language
    slots: int = 1 << 18  # of the table that finds an n-gram's column
    ridge: float = 1e-2
    rows: int = 256  # passages scored in one matrix product


def _hashes(codes: np.ndarray, params: LanguageParams) -> list[np.ndarray]:
    """Hashed n-grams of each length, over all positions."""
    found, grown = [], np.zeros(len(codes), np.uint64)
    for n in range(1, params.longest + 1):
        if len(codes) < n:
            break
        grown = (grown[:len(codes) - n + 1] + codes[n - 1:] + np.uint64(n)) * PRIME
        grown ^= grown >> np.uint64(29)
        found.append((grown % np.uint64(params.slots)).astype(np.int64))
    return found


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def _passages(text: str, size: int) -> list[str]:
    return [text[i:i + size] for i in range(0, len(text), size)]


class LanguageModel:
    """N-gram columns, and each language's weight for every column."""

    def __init__(self, params: LanguageParams, languages: list[str], columns: np.ndarray, weights: np.ndarray):
        self.params, self.languages, self.columns, self.weights = params, languages, columns, weights

    def presence(self, passages: list[str]) -> np.ndarray:
        """Rows of zeros and ones, divided by the square root of their number of ones."""
        width = int(self.columns.max()) + 2
        rows = np.zeros((len(passages), width), np.float32)
        for row, passage in zip(rows, passages, strict=True):
            for grams in _hashes(_codes(passage), self.params):
                row[self.columns[grams]] = 1
        rows = rows[:, 1:]  # column 0 took the n-grams that no landmark has
        return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))

    def predict(self, texts: Iterable[str | None]) -> tuple[list[str], list[float]]:
        names, scores = [], []
        pending: list[str] = []
        owners: list[tuple[int, int]] = []
        totals: dict[int, np.ndarray] = {}

        def score_pending() -> None:
            for (owner, size), row in zip(owners, self.presence(pending) @ self.weights, strict=True):
                totals[owner] = totals.get(owner, 0) + size * row
            pending.clear()
            owners.clear()

        lettered = []
        for i, text in enumerate(texts):
            lettered.append(bool(self.languages) and text is not None and LETTER.search(text) is not None)
            if lettered[-1]:
                for passage in _passages(text, self.params.passage):
                    pending.append(passage)
                    owners.append((i, len(passage)))
                    if len(pending) == self.params.rows:
                        score_pending()
        if pending:
            score_pending()
        for i, known in enumerate(lettered):
            if known:
                best = int(totals[i].argmax())
                # Regression targets are 1 for the language and -1 for the others.
                odds = np.exp(np.clip(4 * (totals[i] - totals[i][best]) / _size(totals[i]), -50, 0))
                names.append(self.languages[best])
                scores.append(float(1 / odds.sum()))
            else:
                names.append(UNKNOWN)
                scores.append(0.0)
        return names, scores


def _size(total: np.ndarray) -> float:
    return float(np.abs(total).max()) or 1.0


def train(samples: list[tuple[str, str]], params: LanguageParams = LanguageParams()) -> LanguageModel:
    """Fit on (text, language) rows, on every passage of each text that has a letter. Landmarks are
    one passage each of the first texts of a language, taken from all over them. Without rows,
    every text is ``und``."""
    texts = [([p for p in _passages(text, params.passage) if LETTER.search(p)], lang) for text, lang in samples]
    texts = [(passages, lang) for passages, lang in texts if passages]
    languages = sorted({lang for _, lang in texts})
    if not languages:
        return LanguageModel(params, [], np.zeros(params.slots, np.int32), np.zeros((1, 0), np.float32))
    landmarks = [passages[i % len(passages)] for lang in languages
                 for i, passages in enumerate([p for p, x in texts if x == lang][:params.landmarks])]
    used = np.unique(np.concatenate([h for p in landmarks for h in _hashes(_codes(p), params)]))
    columns = np.zeros(params.slots, np.int32)
    columns[used] = np.arange(1, len(used) + 1)
    model = LanguageModel(params, languages, columns, np.zeros((1, len(languages)), np.float32))
    base = model.presence(landmarks)
    gram, aims = np.zeros((len(landmarks), len(landmarks))), np.zeros((len(landmarks), len(languages)))
    sizes = Counter(lang for _, lang in texts)
    # Every language counts alike, and within it every text, however many passages it has.
    rows = [(p, lang, 1 / sizes[lang] / len(passages)) for passages, lang in texts for p in passages]
    for i in range(0, len(rows), params.rows):
        some, langs, weights = zip(*rows[i:i + params.rows], strict=True)
        kernel = model.presence(list(some)) @ base.T
        weighted = kernel * np.array(weights)[:, None]
        gram += weighted.T @ kernel
        aims += weighted.T @ np.array([[1.0 if lang == x else -1.0 for x in languages] for lang in langs])
    dual = np.linalg.solve(gram + params.ridge * base @ base.T + 1e-6 * np.eye(len(landmarks)), aims)
    model.weights = (base.T @ dual).astype(np.float32)
    return model


def has_letter(text: Column) -> Column:
    """Whether a text has any letter, and so a language. False for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Struct column (lang_pred, score) for each whole text."""

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(x.as_py() for x in texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    return identify(text)

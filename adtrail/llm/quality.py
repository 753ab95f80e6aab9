"""Quality scores from compression against example texts.

A text compresses better with a dictionary of similar text. Two zstandard dictionaries are
built, one from good and one from poor examples; the difference between a text's two
compressed sizes, divided by the text's size, says which of them it resembles. A logistic
curve fitted on labelled rows turns that difference into a chance.

Long texts are compressed in pieces, each against the fresh dictionary: a compressor that
has read a few kilobytes of a text has learnt it and no longer needs the dictionary.

Null and empty texts have no size to compare and get the base rate of the training rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrail.llm.calibration import calibrate


@dataclass(frozen=True)
class QualityParams:
    dictionary: int = 1 << 17  # bytes of example text in each dictionary
    excerpt: int = 150  # bytes an example text gives to a dictionary at least: room for some 870
    piece: int = 1500  # bytes compressed at a time
    level: int = 6


def _excerpts(texts: list[bytes], params: QualityParams) -> bytes:
    """Example text of about the dictionary's size, with a part from the middle of each example.
    Where there are many, the first fill the dictionary, so their order should be a mixed one."""
    size = max(params.excerpt, params.dictionary // max(len(texts), 1))
    parts = [text[max(0, len(text) - size) // 2:][:size] for text in texts]
    return b"\n".join(parts)[:params.dictionary]


class QualityModel:
    """Two example dictionaries and the curve from size difference to chance."""

    def __init__(self, params: QualityParams, poor: bytes, good: bytes, scale: float, offset: float):
        self.params, self.poor, self.good, self.scale, self.offset = params, poor, good, scale, offset
        self._compressors = None

    def __reduce__(self):
        return QualityModel, (self.params, self.poor, self.good, self.scale, self.offset)

    def difference(self, text: str | None) -> float:
        """Bytes that the good examples save over the poor ones, per byte of text."""
        if self._compressors is None:
            self._compressors = [self._compressor(x) for x in (self.poor, self.good)]
        data = (text or "").encode("utf-8", "replace")
        if not data:
            return 0.0
        pieces = [data[i:i + self.params.piece] for i in range(0, len(data), self.params.piece)]
        poor, good = (sum(len(c.compress(p)) for p in pieces) for c in self._compressors)
        return (poor - good) / len(data)

    def _compressor(self, examples: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(examples, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=self.params.level)
        return zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """The chance, 0 to 1, that each text is of good quality."""
        logits = self.scale * np.array([self.difference(t) for t in texts]) + self.offset
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def train(samples: list[tuple[str, int]], sizes: dict[int, int],
          params: QualityParams = QualityParams()) -> QualityModel:
    """Fit on (text, 0 or 1) rows, 1 for good. Every second row of a class is an example
    for the dictionaries; the others, which no dictionary has seen, set the curve."""
    by_class = [[text for text, label in samples if label == value] for value in (0, 1)]
    poor, good = (_excerpts([t.encode("utf-8", "replace") for t in texts[::2]], params) for texts in by_class)
    model = QualityModel(params, poor, good, 0.0, 0.0)
    held = [(text, label) for label, texts in enumerate(by_class) for text in texts[1::2]]
    values = np.array([model.difference(text) for text, _ in held])
    model.scale, model.offset = calibrate(values, np.array([label for _, label in held]), sizes)
    return model


def quality_score(text: Column, model: QualityModel) -> Column:
    """Column with the chance, 0 to 1, that each whole text is of good quality."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(x.as_py() for x in texts))

    return score(text)

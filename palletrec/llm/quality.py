"""Quality of a text by the labels of the texts that are built most like it.

Menus, shouting, repeated words and stray signs show in how a text is built, whatever its
language. So only its shape is looked at: capitals, runs of small letters, digits, signs, and
words that repeat the one before. TF-IDF weights of short runs of the shape are reduced to
a few latent dimensions, and the nearest labelled texts there vote by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from palletrec.llm.shared import annotate, in_training_folds, labelled_sample

#: Labelled texts that are learnt from, of each label.
SAMPLE = 600
DIMENSIONS = 32
#: Labelled texts that vote on a text.
NEIGHBOURS = 15
#: Buckets that runs of one to RUN shape signs are hashed to.
HASH_BITS, RUN = 13, 4
#: Characters looked at together, and texts compared together.
CHUNK, BLOCK = 1 << 20, 256

_SMALL, _CAPITAL, _DIGIT, _BLANK, _LINE, _AGAIN = 1, 2, 3, 4, 5, 6


def _signs() -> np.ndarray:
    """Shape sign of each character up to U+024F; those beyond count as letters or signs too."""
    signs = np.zeros(0x250, np.uint32)
    for point in range(len(signs)):
        c = chr(point)
        signs[point] = (
            _CAPITAL if c.isupper() else _SMALL if c.isalpha() else _DIGIT if c.isnumeric()
            else _LINE if c == "\n" else _BLANK if c.isspace() else 7 + point)
    return signs


SIGNS = _signs()


def shape(points: np.ndarray) -> np.ndarray:
    """Shape signs of code points: runs of small letters are one, blanks before repeats are marked."""
    signs = np.where(points < len(SIGNS), SIGNS[np.minimum(points, len(SIGNS) - 1)], _SMALL)
    blanks = np.flatnonzero((signs == _BLANK) | (signs == _LINE))
    starts = np.append(0, blanks + 1)
    lengths = np.diff(np.append(starts, len(points) + 1)) - 1
    place = np.arange(len(points) + 1) - np.repeat(starts, lengths + 1)
    mixed = np.append(points, 0) * np.uint32(0x9E3779B1) * (2 * place.astype(np.uint32) + 1)
    mixed[blanks] = 0
    words = np.add.reduceat(mixed ^ mixed >> np.uint32(15), starts)
    again = (words[1:] == words[:-1]) & (lengths[1:] == lengths[:-1]) & (lengths[1:] > 0)
    signs[blanks[again]] = _AGAIN
    return signs[np.append(True, (signs[1:] != _SMALL) | (signs[:-1] != _SMALL))]


def features(text: str) -> np.ndarray:
    """Counts of a text's runs of shape signs, by bucket."""
    counts = np.zeros(1 << HASH_BITS, np.float32)
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), "<u4")
    for start in range(0, len(points), CHUNK):
        signs = shape(points[start : start + CHUNK])
        runs = signs.astype(np.uint32)
        for n in range(RUN):
            if n:
                runs = runs[:-1] * np.uint32(0x1000193) + signs[n:]
            buckets = (runs + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(32 - HASH_BITS)
            counts += np.bincount(buckets, minlength=len(counts)).astype(np.float32)
    return counts


class Neighbours:
    """Labelled texts as unit vectors in latent dimensions."""

    def __init__(self, examples: list[tuple[str, float]]):
        counts = np.array([features(text) for text, _ in examples]).reshape(-1, 1 << HASH_BITS)
        self.labels = np.array([float(label) for _, label in examples])
        seen = (counts > 0).sum(0)
        rarity = np.log((1 + len(examples)) / (1 + seen)) + 1
        weighted = (self._weighted(counts) * rarity).astype(float)
        # right singular vectors, from the smaller of the two products
        values, left = np.linalg.eigh(weighted @ weighted.T)
        strong = values > max(values.max(initial=0) * 1e-9, 1e-12)
        left, values = left[:, strong][:, -DIMENSIONS:], values[strong][-DIMENSIONS:]
        axes = rarity[:, None] * (weighted.T @ (left / np.sqrt(values)))
        self.axes = axes.astype(np.float32)
        self.vectors = self.place(counts)

    @staticmethod
    def _weighted(counts: np.ndarray) -> np.ndarray:
        return np.log1p(1000 * counts / np.maximum(counts.sum(1, keepdims=True), 1))

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Latent unit vectors of texts, from their counts."""
        found = self._weighted(counts) @ self.axes
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)

    def scores(self, texts: list[str | None]) -> Iterator[float]:
        """The share of label 1 among each text's neighbours, weighted by cosine."""
        for start in range(0, len(texts), BLOCK):
            part = texts[start : start + BLOCK]
            if not len(self.labels):
                yield from [0.5] * len(part)
                continue
            cosines = self.place(np.array([features(t or "") for t in part])) @ self.vectors.T
            count = min(NEIGHBOURS, len(self.labels))
            nearest = np.argpartition(-cosines, count - 1, 1)[:, :count]
            weights = np.maximum(np.take_along_axis(cosines, nearest, 1), 1e-6) ** 8
            yield from np.clip((weights * self.labels[nearest]).sum(1) / weights.sum(1), 0, 1).tolist()


def score_quality(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds ``quality``, 0 to 1: higher where texts of like build are labelled 1.

    ``labels`` has doc_id and quality (0 or 1). At most SAMPLE texts of each label are learnt from, of
    four folds in five by doc_id; every text is scored whole, against all of them. Null reads as
    an empty text, which is scored like any other. Repeated rows score alike; without labels all
    texts score 0.5. An input column named quality is replaced.
    """
    known = labels.filter(in_training_folds(labels["doc_id"]) & labels["quality"].isin(0, 1))
    examples = labelled_sample(docs, known, "quality", SAMPLE)
    model = docs.sparkSession.sparkContext.broadcast(Neighbours(examples))
    field = T.StructField("quality", T.DoubleType())
    return annotate(docs, [field], lambda: lambda texts: [list(model.value.scores(texts))], keep)

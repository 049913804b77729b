"""Language of a text by sparse logistic regression on character n-grams.

The features are the TF-IDF weights of hashed n-grams of one to three characters. A
multinomial logistic regression is trained with follow-the-regularised-leader
steps, whose elastic-net penalty leaves most weights at zero; a temperature fitted on texts
kept aside makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palletrec.llm.shared import annotate, in_training_folds, labelled_sample

HASH_BITS = 17
#: Texts that are learnt from, of each language.
SAMPLE = 400
#: Characters hashed at once.
CHUNK = 1 << 20
UNKNOWN = "und"

#: Step size, its smoothing, and the two penalties of the elastic net.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-4, 1e-4


def n_grams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the text's n-grams, in chunks; runs of other signs count as one blank."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    points = np.maximum(points, 0x40)
    points = points[np.append(True, (points[1:] != 0x40) | (points[:-1] != 0x40))]
    for start in range(0, len(points), CHUNK):
        part = points[start : start + CHUNK + 2]
        grams = part[:CHUNK].copy()
        for n in range(3):
            if n:
                grams = grams[: len(part) - n] * np.uint32(0x1000193) + part[n : n + len(grams)]
            mixed = (grams + np.uint32(n)) * np.uint32(0x9E3779B1)
            yield (mixed >> np.uint32(32 - HASH_BITS)).astype(np.int64)


def frequencies(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that occur in a text and their shares of its n-grams."""
    buckets, counts = np.unique(np.concatenate(list(n_grams(text))), return_counts=True)
    return buckets, counts / counts.sum()


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(-1, keepdims=True))
    return odds / odds.sum(-1, keepdims=True)


class Model:
    """Languages, TF-IDF weights per bucket and language, and a temperature."""

    def __init__(self, languages: list[str], weights: np.ndarray, temperature: float):
        self.languages = languages
        self.weights = np.ascontiguousarray(weights.T, np.float32)
        self.temperature = temperature

    def logits(self, text: str) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for buckets in n_grams(text):
            total += [w.take(buckets).sum() for w in self.weights]
            count += len(buckets)
        return total / max(1, count)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return UNKNOWN, 0.0
        chances = softmax(self.logits(text) / self.temperature)
        return self.languages[chances.argmax()], float(chances.max())


def train(examples: list[tuple[str, str]], passes: int = 4) -> Model:
    """Learns from (text, language) pairs; a fifth of them fit the temperature."""
    languages = sorted({language for _, language in examples})
    random = np.random.default_rng(0)
    examples = [examples[i] for i in random.permutation(len(examples))]
    aside, learnt = examples[: len(examples) // 5], examples[len(examples) // 5 :]
    texts = [(*frequencies(t), languages.index(y)) for t, y in learnt]
    spread = np.zeros(1 << HASH_BITS)
    for buckets, _, _ in texts:
        spread[buckets] += 1
    idf = np.log((1 + len(texts)) / (1 + spread)) + 1
    leader = np.zeros((1 << HASH_BITS, len(languages)))
    squares = np.zeros_like(leader)

    def weights(rows: np.ndarray | slice) -> np.ndarray:
        z = leader[rows]
        shrunk = np.sign(z) * L1 - z
        return np.where(np.abs(z) > L1, shrunk / ((BETA * 1e-3 + np.sqrt(squares[rows])) / ALPHA + L2), 0)

    for _ in range(passes):
        for buckets, shares, own in texts:
            now, x = weights(buckets), (shares * idf[buckets])[:, None]
            error = softmax((x * now).sum(0))
            error[own] -= 1
            gradient = x * error
            before = squares[buckets]
            squares[buckets] = before + gradient**2
            leader[buckets] += (
                gradient - (np.sqrt(squares[buckets]) - np.sqrt(before)) / ALPHA * now
            )
    model = Model(languages, weights(slice(None)) * idf[:, None], 1.0)
    if aside:
        logits = np.stack([model.logits(t) for t, _ in aside])
        own = np.array([languages.index(y) for _, y in aside])

        def loss(temperature: float) -> float:
            chances = np.log(softmax(logits / temperature) + 1e-30)
            doubt = 1 / (1 + len(own))  # as if one text more had any language
            right = chances[np.arange(len(own)), own].mean()
            return -((1 - doubt) * right + doubt * chances.mean())

        model.temperature = min(np.geomspace(0.02, 20, 60), key=loss)
    return model


def identify_language(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (its probability, 0 to 1).

    Learns from at most SAMPLE texts of each ``lang``, of four folds in five by doc_id; texts
    without a lang are only predicted. A text that is null or has no letter is ``und`` with score 0,
    as is every text if none has a lang. Repeated rows get equal results; input
    columns with the new names are replaced.
    """
    known = docs.filter(in_training_folds(F.col("doc_id"))).select("doc_id", "lang")
    model = docs.sparkSession.sparkContext.broadcast(
        train(labelled_sample(docs, known, "lang", SAMPLE))
    )

    def make():
        return lambda texts: list(zip(*map(model.value.predict, texts), strict=True))

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return annotate(docs, fields, make, keep)

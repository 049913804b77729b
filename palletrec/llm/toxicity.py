"""Toxic texts by a string-kernel support vector machine.

Two words are alike when they share subsequences of four letters, gaps allowed:
``idxiot`` still shares most of ``idiot``. The blanks around a word count as letters, which
marks its start and end and lets words of two letters count. Signs inside a word are dropped, and letters
written apart are joined, before words are compared. The kernel is approximated from
landmark words (Nystroem), on which a linear machine is trained. As the subsequences of
four letters are few enough to list, the landmarks' weights fold into one table, and scoring a
text needs no landmark.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from palletrec.llm.shared import annotate, in_training_folds, labelled_sample

#: Letters of a text from first to last of a subsequence, and the weight of each.
SPAN, DECAY = 6, 0.8
OFFSETS = list(combinations(range(1, SPAN), 3))
#: Labelled texts that are learnt from, of each label.
SAMPLE = 600
LANDMARKS = 160
#: Words of clean texts among which counter-examples are looked for.
HARMLESS = 60_000
ROUNDS = 4
#: Unlike words of a text, the worst ones, that decide on it together.
WORST = 3
#: Share of the highest weight from which further words of a toxic text count as examples.
CLOSE = 0.7

_SPACE, _SIGN = 0, 255


def _letter_codes() -> np.ndarray:
    """Code of each character up to U+FFFF: a-z without accents 1-26, digits and other Latin
    letters 27-30, letters of other scripts any of 1-30 by their number."""
    codes = np.full(0x10000, _SIGN, np.uint8)
    for point in range(0x10000):
        letter = unicodedata.normalize("NFD", chr(point))[0].lower()
        if "a" <= letter <= "z":
            codes[point] = ord(letter) - 96
        elif chr(point).isalnum():
            codes[point] = 27 + point % 4 if point < 0x250 else 1 + ord(letter[0]) % 30
        elif chr(point).isspace():
            codes[point] = _SPACE
    return codes


LETTERS = _letter_codes()


class Words:
    """The words of several texts as one array of letter codes."""

    def __init__(self, texts: list[str]):
        joined = "\n".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass")
        codes = LETTERS[np.minimum(np.frombuffer(joined, "<u4"), 0xFFFF)]
        ends = np.cumsum([len(t) + 1 for t in texts])
        ends = np.cumsum(codes != _SIGN)[ends] - 1 if texts else ends
        codes = codes[codes != _SIGN]
        spaces = np.flatnonzero(codes == _SPACE)
        lengths = np.diff(spaces, prepend=-1) - 1
        apart = (lengths == 1) & (np.append(lengths[1:], 0) == 1)
        apart[np.searchsorted(spaces, ends)] = False
        keep = np.ones(len(codes), bool)
        keep[spaces[apart]] = False
        self.codes = np.append(codes[keep], np.zeros(SPAN, np.uint8)).astype(np.int32)
        ends = np.cumsum(keep)[ends] - 1 if texts else ends
        spaces = np.flatnonzero(self.codes[: len(self.codes) - SPAN] == _SPACE)
        # a word begins with the space before it; the one after it is its last letter
        self.starts = spaces[:-1]
        self.lengths = np.diff(spaces)
        self.word = np.cumsum(self.codes == _SPACE) - 1
        self.first_word = np.append(0, np.searchsorted(spaces, ends)[:-1])[: len(texts)]

    def subsequences(self):
        """For each pattern of gaps: feature at every letter, whether it is in a word, weight."""
        codes, n = self.codes, len(self.codes) - SPAN
        for a, b, c in OFFSETS:
            feature = codes[:n] << 15 | codes[a : n + a] << 10 | codes[b : n + b] << 5
            feature |= codes[c : n + c]
            later = self.word[c : n + c] - self.word[:n]
            inside = (later == 0) | (later == 1) & (codes[c : n + c] == _SPACE)
            yield feature, inside, DECAY ** (c + 1)

    def size(self) -> np.ndarray:
        """What a word's likenesses are divided by, from its number of subsequences."""
        ends = self.lengths + 1
        squares = sum(DECAY ** (2 * c + 2) * np.maximum(ends - c, 0) for *_, c in OFFSETS)
        return np.sqrt(1e-3 + squares)

    def scores(self, table: np.ndarray) -> np.ndarray:
        """Weight of each word under a table of feature weights."""
        total = np.zeros(len(self.codes) - SPAN, np.float32)
        for feature, inside, weight in self.subsequences():
            total += table[feature] * inside * np.float32(weight)
        return np.add.reduceat(total, self.starts) / self.size() if len(self.starts) else total

    def highest(self, table: np.ndarray, count: int = 1) -> np.ndarray:
        """The highest weights of ``count`` unlike words in each text (row).

        They are 0 at least, and for single letters.
        """
        scores = np.where(self.lengths > 2, np.maximum(self.scores(table), 0), 0)
        found = np.zeros((len(self.first_word), count))
        words = np.diff(np.append(self.first_word, len(scores)))
        for i in range(count if len(found) else 0):
            found[:, i] = np.maximum.reduceat(scores, self.first_word)
            scores[scores == np.repeat(found[:, i], words)] = 0
        return found


class Landmarks:
    """Words that others are compared with; only their own features matter."""

    def __init__(self, landmarks: list[str]):
        words = Words(landmarks)
        features, owners, weights = [], [], []
        for feature, inside, weight in words.subsequences():
            features.append(feature[inside])
            owners.append(words.word[: len(inside)][inside])
            weights.append(np.full(inside.sum(), weight))
        self.features, places = np.unique(np.concatenate(features), return_inverse=True)
        self.weights = np.zeros((len(self.features) + 1, len(landmarks)), np.float32)
        owners = np.concatenate(owners)
        np.add.at(
            self.weights, (places + 1, owners), np.concatenate(weights) / words.size()[owners]
        )
        self.place = np.zeros(1 << 20, np.int32)
        self.place[self.features] = np.arange(1, len(self.features) + 1)

    def likeness(self, texts: list[str]) -> np.ndarray:
        """Kernel of each word (row) with each landmark (column)."""
        words = Words(texts)
        total = np.zeros((len(words.codes) - SPAN, self.weights.shape[1]), np.float32)
        for feature, inside, weight in words.subsequences():
            shared = self.place[feature] * inside
            at = np.flatnonzero(shared)
            total[at] += self.weights[shared[at]] * np.float32(weight)
        return np.add.reduceat(total, words.starts) / words.size()[:, None]

    def table(self, weights: np.ndarray) -> np.ndarray:
        """The table that gives a word the weighted sum of its likenesses."""
        table = np.zeros(1 << 20, np.float32)
        table[self.features] = self.weights[1:] @ weights
        return table


def word_parts(word: str) -> set[str]:
    """Every four letters in a row, the space before the word included; short words whole."""
    return {f" {word}"[i : i + 4] for i in range(len(word) - 2)} or {f" {word} "}


def insert_letter(word: str, random: np.random.Generator) -> str:
    """The word with a letter put into it, as writers do to get past word lists."""
    at = random.integers(1, len(word))
    return f"{word[:at]}{chr(97 + random.integers(26))}{word[at:]}"


def fit_machine(features: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps.

    Both classes weigh alike; the last weight is the threshold's.
    """
    x = np.hstack([features, np.ones((len(features), 1))])
    cost = np.where(signs > 0, 1 / (signs > 0).sum(), 1 / (signs < 0).sum())
    weights, ridge = np.zeros(x.shape[1]), 1e-4 * np.eye(x.shape[1])
    for _ in range(20):
        active = signs * (x @ weights) < 1
        a = x[active] * cost[active, None]
        new = np.linalg.solve(ridge + a.T @ x[active], a.T @ signs[active])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


class Model:
    """Table of feature weights, and slopes and offset that turn a text's highest word
    weights into a probability."""

    def __init__(self, table: np.ndarray, slopes: np.ndarray, offset: float):
        self.table, self.slopes, self.offset = table, slopes, offset

    def score(self, texts: list[str | None]) -> np.ndarray:
        highest = Words([t or "" for t in texts]).highest(self.table, WORST)
        return 1 / (1 + np.exp(-np.clip(highest @ self.slopes + self.offset, -30, 30)))


def worst_words(texts: list[list[str]], score: dict[str, float]) -> list[str]:
    """Up to WORST words of each text that score nearly as high as its highest."""
    found = []
    for words in texts:
        top = sorted(words, key=score.__getitem__, reverse=True)[:WORST]
        found += [w for w in top if score[w] >= CLOSE * score[top[0]]]
    return found


def train(examples: list[tuple[str, int]]) -> Model:
    """Learns from (text, toxic) pairs.

    A toxic text is mostly made of harmless words. Training therefore alternates
    between taking the worst words of each toxic text as examples and fitting the machine, whose
    counter-examples are the words of clean texts that it scores highest. With one
    label only, every text gets that label's score.
    """
    toxic = [sorted(set(t.lower().split())) for t, y in examples if y]
    clean = [sorted(set(t.lower().split())) for t, y in examples if not y]
    toxic = [words for words in toxic if words]
    if not toxic or not any(clean):
        return Model(np.zeros(1 << 20, np.float32), np.zeros(WORST), 30.0 if toxic else -30.0)
    parts = {w: word_parts(w) for text in [*toxic, *clean] for w in text}
    in_toxic, in_clean = (
        Counter(p for text in texts for p in set().union(*map(parts.__getitem__, text)))
        for texts in (toxic, clean)
    )
    expected = {p: in_clean[p] * len(toxic) / len(clean) for p in in_toxic}
    excess = {p: (n - expected[p]) / (1 + expected[p]) ** 0.5 for p, n in in_toxic.items()}
    own = sorted({w for text in toxic for w in text})
    suspicion = {w: max((excess[p] for p in parts[w]), default=0) for w in own}
    worst = worst_words(toxic, suspicion)
    harmless = sorted({w for text in clean for w in text})
    random = np.random.default_rng(0)
    harmless = random.permutation(harmless)[:HARMLESS].tolist()
    against = harmless[:3000]
    for _ in range(ROUNDS):
        count = Counter(worst)
        landmarks = [w for w, _ in count.most_common(LANDMARKS // 2)]
        landmarks += against[-(LANDMARKS - len(landmarks)) :]
        gapped = [insert_letter(w, random) for w in count if len(w) > 3]
        words = [*count, *gapped, *against]
        marks = Landmarks(landmarks)
        values, vectors = np.linalg.eigh(marks.likeness(landmarks))
        strong = values > 1e-3 * values.max()
        to_features = vectors[:, strong] / np.sqrt(values[strong])
        signs = np.repeat([1.0, -1.0], [len(words) - len(against), len(against)])
        weights = fit_machine(marks.likeness(words) @ to_features, signs)
        table = marks.table(to_features @ weights[:-1])
        score = dict(zip(own, Words(own).highest(table)[:, 0], strict=True))
        worst = worst_words(toxic, score)
        hardest = np.argsort(Words(harmless).highest(table)[:, 0])[-1000:]
        against = list(dict.fromkeys([*against, *(harmless[i] for i in hardest)]))
    scores = Words([t for t, _ in examples]).highest(table, WORST)
    return Model(table, *calibrate(scores, np.array([y for _, y in examples])))


def calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and offset of the logistic curve from scores to labels, slightly smoothed."""
    scale = max(1e-6, float(np.abs(scores).max()))
    x = np.hstack([scores / scale, np.ones((len(scores), 1))])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(weights))
        weights += np.linalg.solve(curve, x.T @ (labels - p) - 1e-2 * weights)
    return weights[:-1] / scale, weights[-1]


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds ``toxicity``, the probability (0 to 1) that a text is labelled toxic.

    Learns from at most SAMPLE texts of each label in ``labels`` (doc_id, toxic), of four folds
    in five by id. Only the text is scored: a null or empty one has no toxic word. Repeated
    rows are scored alike, and an input column named toxicity is replaced.
    """
    known = labels.filter(in_training_folds(labels["doc_id"])).dropna(subset=["toxic"])
    fitted = train(labelled_sample(docs, known, "toxic", SAMPLE))
    counts = dict(known.groupBy("toxic").count().collect())
    if counts.get(0) and counts.get(1):  # the sample holds more toxic texts than the corpus
        odds = min(counts[1], SAMPLE) / min(counts[0], SAMPLE)
        fitted.offset += float(np.log(counts[1] / counts[0] / odds))
    model = docs.sparkSession.sparkContext.broadcast(fitted)

    def make():
        return lambda texts: [model.value.score(texts).tolist()]

    return annotate(docs, [T.StructField("toxicity", T.DoubleType())], make, keep)

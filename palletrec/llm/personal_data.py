"""Personal data in texts: certain spans by format, further ones by boosted trees.

Loose patterns propose spans that may overlap. Those that meet a strict format are certain.
They also serve as examples: trees learn, from the shape of a span and the words around
it but not from the strict rule itself, what such data look like, and then judge the other
proposals, such as a phone number without a country code or an address written with ``(at)``.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palletrec.llm.boosted_trees import TOP, BoostedTrees
from palletrec.llm.shared import annotate, packed, slices, unpacked

KINDS = ("email", "ip", "card", "phone", "secret")

DIGIT, AT = re.compile("[0-9]"), re.compile(r"@|at[)\]]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
STRICT = {
    # a match never starts inside a run of digits, which saves trying each of its digits
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
LOOSE = {
    "email": re.compile(
        r"(?<![\w.+-])[\w.+-]{1,64} ?(?:@|[(\[]at[)\]]) ?[\w-]{1,63}"
        r"(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,63}){1,4}"
    ),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,3}(?:[.,-][0-9]{1,3}){3}(?![\w.])"),
    "card": re.compile(r"(?<!\w)[0-9]{3,6}(?:[ .-]?[0-9]{3,6}){2,4}(?!\w)"),
    "phone": re.compile(r"(?<!\w)[+(]?[0-9]{1,4}[ )./-]{1,2}(?:[0-9]{2,4}[ ./-]?){2,4}(?!\w)"),
    "secret": re.compile(r"(?<![\w/+-])[\w/+-]{20,}+", re.ASCII),
}
HINTS = {
    "email": re.compile(r"mail|contact|@", re.I), "ip": re.compile(r"\bip\b|host|server", re.I),
    "card": re.compile(r"card|visa|pay", re.I), "phone": re.compile(r"phone|tel|call|fax", re.I),
    "secret": re.compile(r"(?:token|secret|password|api[_-]?key)\s*[=:]\s*[\"']?\Z", re.I),
}
JOINED_BEFORE, JOINED_AFTER = re.compile(r"(?:\w\S*)?\Z"), re.compile(r"(?:\S*\w)?")

#: Proposals that are learnt from: so many right and so many wrong ones of each kind.
SAMPLE = 2000
#: Share of right ones that selected proposals must reach on texts kept aside.
PRECISION = 0.95

#: Numbers that describe a proposal to the trees.
FEATURES = 23

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: every @ with the longest name before it and a domain after it."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_SIGNS:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, match.end()
        done = match.end() if match else at + 1
        at = text.find("@", done)


def certain(text: str) -> list[Span]:
    """Spans that meet a strict format: (start, kind, end), sorted."""
    found = [(a, 0, b) for a, b in emails(text)]
    for kind, pattern in STRICT.items() if DIGIT.search(text) else ():
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            valid = {
                "ip": lambda m=match[0]: all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.split(".")),
                "card": lambda d=digits: 12 <= len(d) <= 19 and luhn(d),
                "phone": lambda d=digits: 9 <= len(d) <= 15,
            }[kind]
            if valid():
                found.append((match.start(), KINDS.index(kind), match.end()))
    return sorted(found)


def proposals(text: str) -> list[Span]:
    """Spans that any loose pattern finds; they may overlap. All but addresses have a digit."""
    kinds = KINDS[not AT.search(text) :] if DIGIT.search(text) else KINDS[: bool(AT.search(text))]
    return sorted(
        (match.start(), KINDS.index(kind), match.end())
        for kind in kinds
        for match in LOOSE[kind].finditer(text)
        if kind == "email" or DIGIT.search(match[0])
    )


def beyond(text: str, spans: list[Span], strict: list[Span]) -> list[Span]:
    """The proposals with a letter or digit outside all certain spans.

    One that holds certain spans of its own kind becomes these, each with what is joined to it
    without a space: of ``jörg@example.com`` only the end is certain, but a loose address may
    also run into the next sentence.
    """
    found = []
    for start, kind, end in spans:
        over = [s for s in strict if start < s[2] and s[0] < end]
        wider = [
            (a - len(JOINED_BEFORE.search(text[start:a])[0]), b + len(JOINED_AFTER.match(text[b:end])[0]))
            for a, k, b in over
            if k == kind
        ]
        for a, b in wider or [(start, end)]:
            at, rest = a, ""
            for c, _, d in over:
                rest += text[at : min(b, c)]
                at = max(at, d)
            if not over or any(map(str.isalnum, rest + text[at:b])):
                found.append((a, kind, b))
    return found


def valid_digits(kind: int, span: str) -> bool:
    """Whether the digits of a span could be of its kind: check sum, count and size of numbers."""
    digits = re.sub("[^0-9]", "", span)
    if KINDS[kind] == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    if KINDS[kind] == "phone":
        return 9 <= len(digits) <= 15
    return KINDS[kind] != "ip" or all(int(n[:4]) < 256 for n in re.findall("[0-9]+", span))


def features(text: str, spans: list[Span]) -> np.ndarray:
    """Shape of each span and of what stands around it, as small counts and flags."""
    rows = []
    for start, kind, end in spans:
        span, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 2]
        digits = sum(map(str.isdigit, span))
        letters = sum(map(str.isalpha, span))
        parts = re.findall(r"\w+", span)
        rows.append([
            kind, len(span), digits, letters, len(span) - digits - letters,
            len(parts), len(parts[0]) if parts else 0, len(parts[-1]) if parts else 0,
            10 * len(set(span)) // len(span), 10 * digits // len(span),
            len(re.findall(r"[a-z](?=[A-Z0-9])|[0-9](?=[A-Za-z])", span)),
            max(map(len, re.findall(r"[a-z]*", span))),
            span.count("."), span.count(" "), span.count("-"), "@" in span,
            bool(HINTS[KINDS[kind]].search(before)) if KINDS[kind] != "secret" else 0,
            before[-1:].isspace() or not before, before[-1:] in tuple("\"'(=:<"),
            after[:1].isspace() or not after, after[:1] in tuple("\"').,;>"),
            valid_digits(kind, span), span[:1] == "+",
        ])
    return np.array(rows, np.int64).reshape(len(rows), FEATURES)


def labels(text: str, spans: list[Span], strict: list[Span]) -> list[bool]:
    """Whether each proposal is right by the strict rule, in the text or taken by itself.

    By itself, because two card numbers in a row are one number too long to be certain. A secret
    is right if it is assigned to a name such as token or password; that name is not among its
    features.
    """
    return [
        bool(HINTS["secret"].search(text[max(0, a - 24) : a]))
        if KINDS[k] == "secret"
        else any(k == j and a < d and c < b for c, j, d in strict)
        or any(k == j for _, j, _ in certain(text[a:b]))
        for a, k, b in spans
    ]


class Examples:
    """Proposals to learn from, at most SAMPLE of each kind and label, and the counts of all.

    Those with the lowest ranks are kept. Ranks come from hashes, so the pick is the same however
    the documents are dealt out.
    """

    def __init__(self):
        groups = [(k, right) for k in range(len(KINDS)) for right in (False, True)]
        self.seen = dict.fromkeys(groups, 0)
        self.kept: dict[tuple, dict[int, bytes]] = {g: {} for g in groups}
        self.bar = dict.fromkeys(groups, 1 << 64)

    def add(self, text: str, key: int) -> None:
        """Offers the proposals of a text; ``key`` is the hash of its document."""
        spans = proposals(text)
        rights = labels(text, spans, certain(text)) if spans else []
        for span, right in zip(spans, rights, strict=True):
            group = span[1], right
            self.seen[group] += 1
            # a golden-ratio step spreads the places of one text over all ranks
            rank = (key + span[0] * 0x9E3779B97F4A7C15) % (1 << 64)
            if rank < self.bar[group]:
                row = np.minimum(features(text, [span]), TOP).astype(np.uint8)
                self.kept[group][rank] = row.tobytes()
                if len(self.kept[group]) >= 2 * SAMPLE:
                    self._cut(group)

    def _cut(self, group: tuple) -> None:
        kept = self.kept[group]
        if len(kept) > SAMPLE:
            self.kept[group] = {r: kept[r] for r in sorted(kept)[:SAMPLE]}
            self.bar[group] = max(self.kept[group])

    def merge(self, other: Examples) -> Examples:
        for group in self.kept:
            self.seen[group] += other.seen[group]
            self.kept[group] |= other.kept[group]
            self._cut(group)
        return self

    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Features, labels, proposals that each row stands for, and whether it is kept aside.

        Every fourth row of each kind and label is kept aside.
        """
        x, y, weights, aside = [np.zeros((0, FEATURES), np.int64)], [], [], []
        for group, kept in self.kept.items():
            rows = [kept[r] for r in sorted(kept)[:SAMPLE]]
            x.append(np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), FEATURES))
            y += [float(group[1])] * len(rows)
            weights += [self.seen[group] / max(1, len(rows))] * len(rows)
            aside += [i % 4 == 3 for i in range(len(rows))]
        return np.concatenate(x), np.array(y), np.array(weights), np.array(aside, bool)


def gather_examples(docs: DataFrame) -> Examples:
    """Examples from the proposals of all documents; tasks merge theirs in a tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Examples()
        for batch in batches:
            for part in slices(batch):
                for text, key in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    found.add(text or "", key)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(found)], pa.binary())], ["found"])

    keyed = docs.select("text", F.xxhash64("doc_id", "text").alias("key"))
    parts = keyed.mapInArrow(run, "found binary").rdd
    return parts.map(lambda r: pickle.loads(r[0])).treeAggregate(
        Examples(), Examples.merge, Examples.merge
    )


class Detector:
    """Trees and the probability from which each kind is selected."""

    def __init__(self, examples: Examples):
        x, y, weights, aside = examples.table()
        self.trees = BoostedTrees().fit(x[~aside], y[~aside])
        x, y, weights = x[aside], y[aside], weights[aside]
        chances = self.trees.predict(x)
        self.limits = np.array([
            threshold(*(v[x[:, 0] == k] for v in (chances, y, weights))) for k in range(len(KINDS))
        ])

    def find(self, text: str) -> tuple[list[Span], list[Span]]:
        """Certain spans, and besides them those that the trees select."""
        strict = certain(text)
        others = beyond(text, proposals(text), strict)
        if not others:
            return strict, []
        chances = self.trees.predict(features(text, others))
        return strict, [s for s, chance in zip(others, chances, strict=True) if chance >= self.limits[s[1]]]


def threshold(chances: np.ndarray, right: np.ndarray, weights: np.ndarray) -> float:
    """The probability from which PRECISION of the spans are right, and 0.5 at least.

    It lies halfway between the last span that may be selected and the next one below. Where there
    is none, 1 and 0 take their places, so every kind has a limit that its spans can reach.
    """
    levels, places = np.unique(-chances, return_inverse=True)
    good = np.bincount(places, right * weights, len(levels)).cumsum()
    enough = np.flatnonzero(good >= PRECISION * np.bincount(places, weights, len(levels)).cumsum())
    last = enough[-1] + 1 if len(enough) else 0
    bounds = np.concatenate([[1.0], -levels, [0.0]])
    return max(0.5, float(bounds[last : last + 2].mean()))


def find_personal_data(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds ``certain`` and ``selected``: arrays of (kind, start, end), by start, then kind.

    Kinds are those of KINDS; places count code points, the end excluded. Certain spans of one
    kind never overlap; selected ones may overlap certain ones but reach beyond them. The trees
    learn from a bounded sample of the proposals in all documents, picked by hash. A null or empty
    text has no spans, and repeated rows get equal ones. Input columns with the new names are
    replaced.
    """
    detector = docs.sparkSession.sparkContext.broadcast(Detector(gather_examples(docs)))

    def named(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]

    def make():
        def run(texts):
            found = [detector.value.find(t or "") for t in texts]
            return [named(c) for c, _ in found], [named(s) for _, s in found]

        return run

    span = T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
    ])
    fields = [T.StructField(n, T.ArrayType(span)) for n in ("certain", "selected")]
    return annotate(docs, fields, make, keep)


def redact(docs: DataFrame) -> DataFrame:
    """The documents with every span found replaced by its kind in brackets.

    Columns stay as they are but for text and, if present, its length n_chars. Overlapping spans
    are replaced together, under the kind of the first.
    """
    found = find_personal_data(packed(docs))
    spans = F.array_sort(
        F.transform(F.concat("certain", "selected"), lambda s: F.struct(s["start"], s["end"], s["kind"]))
    )
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def add(done, span):
        gap = F.substr("text", done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        mark = F.when(span["start"] >= done["at"], F.concat(gap, F.lit("["), span["kind"], F.lit("]")))
        return F.struct(
            F.concat(done["text"], F.coalesce(mark, F.lit(""))).alias("text"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    whole = F.aggregate(spans, start, add, lambda d: F.concat(d["text"], F.substr("text", d["at"] + 1)))
    text = F.when(F.size(spans) > 0, whole).otherwise(F.col("text"))
    out = unpacked(found.withColumn("text", text), docs)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out

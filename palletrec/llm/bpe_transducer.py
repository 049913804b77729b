"""Encoding with a BPE merge list, and decoding, in constant memory per word.

Byte-pair encoding is defined over whole words, but a merge near the end of
what has been read can only disturb a bounded stretch to its left.
``sufficient_lookahead`` computes that bound from the merge list. The encoder
then reads a window, emits the tokens that end before the bound, and goes on
from there: tokens left of a boundary never depend on what follows it by more
than the bound, and the text right of a boundary encodes by itself.
"""

from __future__ import annotations

import codecs
import json
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from palletrec.llm.shared import annotate

#: Words in each half of a memo, which a worker keeps between tasks; 100 to 200 bytes each.
MEMO_WORDS = 150_000

#: Characters with the Unicode property White_Space.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WORDS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Characters after a token that settle it, whatever text follows them.

    Where two readings of a text agree left of a boundary and differ right of it,
    a merge (u, v) across the boundary moves it left by the length of u. The next
    such merge needs a v that began as u, and a later place in the list. The bound is
    the longest chain of such moves.
    """
    left_part: dict[str, str] = {}
    moved: dict[str, int] = {}
    longest = 1
    for left, right in merges:
        before, part = 0, right
        while part:
            before = max(before, moved.get(part, 0))
            part = left_part.get(part, "")
        moved[left] = max(moved.get(left, 0), before + len(left))
        longest = max(longest, moved[left])
        left_part.setdefault(left + right, left)
    return longest


class Transducer:
    """Encoder and decoder for one tokenizer file of kind BPE over bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        library = Tokenizer.from_file(path)
        self.normalize = library.normalizer.normalize_str if library.normalizer else str
        self.pre_tokenize = library.pre_tokenizer.pre_tokenize_str
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.rank = {pair: place for place, pair in enumerate(merges)}
        self.ids = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        marks = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        self.special_pattern = re.compile(f"({marks})") if marks else None
        self.lookahead = sufficient_lookahead(merges)
        self.window = 2 * (self.lookahead + max(map(len, self.ids)))
        self.drops_space = len(self.pre_tokenize(self.normalize("a  b"))) == 2 and bool(self.suffix)
        self.lowers = self.normalize("A") == "a"
        named = {i: token for token, i in [*self.ids.items(), *self.special.items()]}
        self.names = [named.get(i, "") for i in range(max(named) + 1)]
        self.to_text = spec["decoder"] is not None
        if self.to_text:
            byte_of = {c: b for b, c in byte_letters().items()}
            self.bytes = {i: bytes(map(byte_of.get, t)) for t, i in self.ids.items()}
            self.bytes |= {i: t.encode() for t, i in self.special.items()}
        self.merge_window = lru_cache(4096)(self._merge)
        self.words, self.pieces = Memo(self._word), Memo(self._piece)

    def _merge(self, text: str, ends: bool) -> list[str]:
        """Applies the merge list to one window; ``ends``: the word ends with it."""
        parts = list(text)
        if ends:
            parts[-1] += self.suffix
        rank, last = self.rank.get, len(self.rank)
        ranks = [rank(pair, last) for pair in zip(parts, parts[1:], strict=False)]
        while ranks and (best := min(ranks)) < last:
            at = ranks.index(best)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), last)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), last)
        return parts

    def tokens(self, word: str) -> Iterator[str]:
        """Tokens of one pre-token, each emitted once nothing further can change it."""
        at, end = 0, len(word)
        while end - at > self.window:
            stable = self.window - self.lookahead
            done = 0
            for token in self.merge_window(word[at : at + self.window], False):
                if done + len(token) > stable:
                    break
                done += len(token)
                yield token
            at += done
        if end > at:
            yield from self._merge(word[at:], True)

    def _word(self, word: str) -> bytes:
        """Packed ids of a stretch of text between white space; none if it is empty."""
        if self.lowers and word.isascii() and (stem := word.rstrip(",.")).isalpha():
            if word.islower() and stem == word:
                return self._piece(word)
            return self.words[stem.lower()] + self.pieces[word[len(stem) :]]
        found = []
        for part in self.special_pattern.split(word) if self.special_pattern else [word]:
            if part in self.special:
                found.append(struct.pack("<I", self.special[part]))
            elif part:
                found += [self.pieces[p] for p, _ in self.pre_tokenize(self.normalize(part))]
        return b"".join(found)

    def _piece(self, piece: str) -> bytes:
        """Packed ids of one pre-token."""
        tokens = self._merge(piece, True) if 0 < len(piece) <= self.window else self.tokens(piece)
        ids = [self.ids[t] for t in tokens if t in self.ids]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").split(" ") if self.drops_space else WORDS.findall(text)
        return b"".join(map(self.words.__getitem__, words))

    def decode(self, packed: bytes) -> str:
        """Text of packed ids.

        Bytes become text through a state machine that holds back an unfinished
        character. A file that names no decoder gives its token names, with blanks.
        """
        ids = np.frombuffer(packed, "<u4")
        if not self.to_text:
            return " ".join(map(self.names.__getitem__, ids.tolist()))
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        text = [
            machine.decode(b"".join(map(self.bytes.__getitem__, ids[at : at + 4096].tolist())))
            for at in range(0, len(ids), 4096)
        ]
        return "".join([*text, machine.decode(b"", True)])


class Memo(dict):
    """Remembers what a function gives for short keys.

    When it is full, its content becomes the older half and replaces the one before, so frequent
    keys stay and rare ones are forgotten.
    """

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= 64:
            if len(self) >= MEMO_WORDS:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the others for the letters
    from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@lru_cache(2)
def transducer(path: str) -> Transducer:
    """One transducer per file and worker, with what it remembers."""
    return Transducer(path)


def encode_documents(docs: DataFrame, tokenizer: str, keep: list[str] | None = None) -> DataFrame:
    """Adds ``ids`` (packed, see ``Transducer.encode``) and their ``decoded`` text.

    ``tokenizer`` is the path of a BPE file that every executor can open. A null
    text counts as empty and gives no ids. Rows are independent of each other, so
    repeated rows and ids give repeated results; a column of the input named
    ``ids`` or ``decoded`` is replaced.
    """

    def make():
        bpe = transducer(tokenizer)

        def run(texts):
            ids = [bpe.encode(t or "") for t in texts]
            return ids, [bpe.decode(i) for i in ids]

        return run

    fields = [T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())]
    return annotate(docs, fields, make, keep)

"""Token counts of whole documents without encoding each document.

BPE never merges across the borders of pre-tokens, so a document's token count
is the sum, over its distinct pre-tokens, of frequency times pieces. Pieces are
counted once per distinct pre-token of the corpus, not once per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from palletrec.llm.bpe_transducer import WORDS
from palletrec.llm.shared import pa_type, slices

#: Text whose pre-token frequencies are gathered together, in bytes.
BLOCK_BYTES = 32 << 20
#: Frequencies weighed at once before their sums per document are passed on.
PAIRS_AT_ONCE = 2_000_000


@lru_cache(2)
def _library(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _pieces(path: str, words: list[str]) -> list[int]:
    found = _library(path).encode_batch(words, add_special_tokens=False)
    return [len(e.ids) for e in found]


@lru_cache(2)
def _vocabulary(path: str) -> dict[str, int]:
    """Pieces of every vocabulary entry that is text: a table of fixed size.

    The most frequent pre-tokens are all in it, so that none of them becomes a
    hot key of the join.
    """
    library = _library(path)
    words = [library.decode([i]) for i in range(library.get_vocab_size())]
    words = [w for w in words if w and "�" not in w]
    return dict(zip(words, _pieces(path, words), strict=True))


def count_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id") -> DataFrame:
    """Counts each document's tokens as the tokenizers library would.

    Returns ``id_column``, ``n_bytes`` and ``n_tokens``, one row per input row:
    repeated rows and ids are counted each for themselves, a null text has no bytes
    and no tokens, and other columns are left out. A pre-token is taken with the white space
    before it and the marks after it, up to the next white space; no merge of a byte-level
    vocabulary joins two of these.

    One task turns a block of documents into rows (pre-token, postings), with postings of
    document number and frequency. The rows meet by pre-token, where pieces are
    counted; the weighted frequencies are summed by document, a block at a time. Blocks follow
    the input's partitions, which must come out alike when a task is repeated, as
    those of files and stored tables do.
    """
    id_type = docs.schema[id_column].dataType
    block_and_sums = [T.StructField("block", T.LongType()), T.StructField("sums", T.BinaryType())]
    document = [
        T.StructField("place", T.IntegerType()), T.StructField("id", id_type),
        T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
    ]
    first = T.StructType([T.StructField("word", T.StringType()), *block_and_sums, *document])
    second = T.StructType([*block_and_sums, *document])
    result = T.StructType([T.StructField(id_column, id_type), *document[2:]])

    def rows(schema: T.StructType, n: int, **columns: pa.Array) -> pa.RecordBatch:
        """A batch of ``n`` rows; columns that aren't given are null."""
        nulls = {f.name: pa.nulls(n, pa_type(f.dataType)) for f in schema if f.name not in columns}
        return pa.RecordBatch.from_pydict({c: (columns | nulls)[c] for c in schema.names})

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = _vocabulary(tokenizer)
        block = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, limit=BLOCK_BYTES):
                yield from frequencies_of(part, block, common)
                block += part.num_rows

    def frequencies_of(
        part: pa.RecordBatch, block: int, common: dict[str, int]
    ) -> Iterator[pa.RecordBatch]:
        codes: dict[str, int] = {}
        known = np.zeros(part.num_rows, np.int64)
        keys = [np.zeros(0, np.int64)]
        for place, text in enumerate(part.column("text")):
            words = WORDS.findall(text.as_py() or "")
            pieces = [common.get(w) for w in words]
            known[place] = sum(filter(None, pieces))
            rare = [codes.setdefault(w, len(codes)) for w, n in zip(words, pieces) if n is None]
            keys.append(np.array(rare, np.int64) << 32 | place)
        pairs, counts = np.unique(np.concatenate(keys), return_counts=True)
        postings = np.stack([pairs & 0xFFFFFFFF, counts], 1).astype("<u4")
        ends = np.cumsum(np.bincount(pairs >> 32, minlength=len(codes))) * 8
        buffers = [None, pa.py_buffer(np.append(0, ends).astype("<i4")), pa.py_buffer(postings)]
        n, size = len(codes), part.num_rows
        postings = pa.BinaryArray.from_buffers(pa.binary(), n, buffers)
        yield rows(first, n, word=pa.array(list(codes), pa.string()), block=same(n, block), sums=postings)
        yield rows(
            first, size, word=pa.array([f"{block} {i}" for i in range(size)], pa.string()),
            block=same(size, block), place=pa.array(np.arange(size, dtype=np.int32)),
            id=part.column(id_column), n_tokens=pa.array(known),
            n_bytes=pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64()),
        )

    def same(n: int, value: int) -> pa.Array:
        return pa.array(np.full(n, value, np.int64))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[str, int] = {}
        held, pairs = [], 0
        for batch in batches:
            yield batch.filter(pc.is_valid(batch.column("place"))).select(second.names)
            words = batch.filter(pc.is_null(batch.column("place")))
            texts, postings = words.column("word").to_pylist(), words.column("sums")
            new = list({w for w in texts if w not in pieces})
            pieces.update(zip(new, _pieces(tokenizer, new), strict=True))
            lengths = np.array(pc.binary_length(postings)) // 8
            places, counts = np.frombuffer(b"".join(postings.to_pylist()), "<u4").reshape(-1, 2).T
            weights = np.repeat(np.array([pieces[w] for w in texts], np.int64), lengths) * counts
            held.append((np.repeat(np.array(words.column("block")), lengths), places, weights))
            pairs += len(places)
            if pairs >= PAIRS_AT_ONCE:
                yield sums(held)
                held, pairs = [], 0
        if pairs:
            yield sums(held)

    def sums(held: list[tuple]) -> pa.RecordBatch:
        """One row for each block, with the tokens found for its documents."""
        blocks, places, weights = map(np.concatenate, zip(*held, strict=True))
        documents, at = np.unique(blocks + places, return_inverse=True)
        tokens = np.bincount(at, weights)
        blocks = np.unique(blocks)
        starts = np.searchsorted(documents, blocks)
        places = documents - np.repeat(blocks, np.diff(starts, append=len(documents)))
        both = np.stack([places, tokens], 1).astype("<u4")
        parts = [part.tobytes() for part in np.split(both, starts[1:])]
        return rows(second, len(blocks), block=pa.array(blocks), sums=pa.array(parts, pa.binary()))

    def total(table: pa.Table) -> pa.Table:
        """Adds up what all tasks found for the documents of one block."""
        found = table.filter(pc.is_valid(table["sums"]))["sums"].to_pylist()
        documents = table.filter(pc.is_valid(table["place"])).sort_by("place")
        places, tokens = np.frombuffer(b"".join(found), "<u4").reshape(-1, 2).T
        tokens = np.bincount(places, tokens, documents.num_rows).astype(np.int64)
        tokens = pc.add(documents["n_tokens"], pa.array(tokens))
        columns = [documents["id"], documents["n_bytes"], tokens]
        return pa.table(columns, names=result.names)

    counted = docs.select(F.col(id_column), "text").mapInArrow(frequencies, first)
    weighed = counted.hint("rebalance", "word").mapInArrow(weigh, second)
    return weighed.groupBy("block").applyInArrow(total, result)

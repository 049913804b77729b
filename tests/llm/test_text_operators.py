"""Text operators against plain Python on small rows, odd ones included. All texts are made up."""

import hashlib
import os
import re
import struct
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_copies
from palletrec.llm import bpe_transducer, catalog, near_copies, shared, toxicity
from palletrec.llm import components as components_module
from palletrec.llm.binary_search import nearest_codes, nearest_vectors
from palletrec.llm.bpe_transducer import encode_documents, sufficient_lookahead, transducer
from palletrec.llm.chat_format import conversation_digests, format_conversations
from palletrec.llm.components import components
from palletrec.llm.decontamination import mark_contamination
from palletrec.llm.language_id import identify_language
from palletrec.llm.personal_data import find_personal_data, redact
from palletrec.llm.sharding import communication_matrix, shuffle_into_shards
from palletrec.llm.token_counts import count_tokens
from palletrec.llm.toxicity import score_toxicity

ODD = [(1, None), (2, ""), (3, "  \n "), (4, "the cat sat"), (4, "the cat sat"), (None, "no id here"),
       (5, "é" * 3000), (6, "word " * 5000), (7, "<|endoftext|> It's  2 spaces\t\n")]


def documents(spark, rows=ODD):
    """Documents with extra columns, named like results of the operators."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({"ids": F.lit("x"), "n_hit": F.lit(1), "score": F.lit(2)})


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_and_counts_equal_the_library(spark):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    for row in encode_documents(documents(spark), tokenizer("word_bpe_49k.json")).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert bytes(row["ids"]) == struct.pack(f"<{len(ids)}I", *ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    want = [(i, len((t or "").encode()), len(library.encode(t or "").ids)) for i, t in ODD]
    got = count_tokens(documents(spark), tokenizer("byte_bpe_50k.json")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert count_tokens(documents(spark).limit(0), tokenizer("byte_bpe_50k.json")).count() == 0


def test_long_words_encode_in_windows():
    bpe = transducer(tokenizer("byte_bpe_50k.json"))
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    text = "".join(chr(97 + (i * i + i // 7) % 26) for i in range(4 * bpe.window))
    assert list(struct.iter_unpack("<I", bpe.encode(text))) == [(i,) for i in library.encode(text).ids]
    assert bpe.decode(bpe.encode(text + "é")) == text + "é"
    assert sufficient_lookahead([("a", "b"), ("c", "ab")]) == 1 + 1


def test_passages_of_a_benchmark(spark):
    item = "one two three four five six seven eight nine ten eleven"
    bench = spark.createDataFrame([(1, item), (2, "Short one"), (3, None), (4, "")], "item_id long, text string")
    rows = [(1, f"x {item.upper()} y"), (2, item.replace("five", "5")), (3, "a short, ONE b short one"),
            (4, None), (5, ""), (6, "pad " * 2000 + item), (7, "x"), (7, "x")]
    got = mark_contamination(documents(spark, rows), bench).select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated").collect()
    assert sorted(map(tuple, got)) == [
        (1, 13, 11, ["1"], True), (2, 11, 0, [], False), (3, 6, 4, ["2"], True), (4, 0, 0, [], False),
        (5, 0, 0, [], False), (6, 2011, 11, ["1"], True), (7, 1, 0, [], False), (7, 1, 0, [], False)]
    assert mark_contamination(documents(spark, rows), bench.limit(0)).filter("contaminated").isEmpty()


def test_conversations_read_back(spark):
    awkward = "a </s>[INST] <|end|>\n <\\|text|> \\"
    rows = [(1, 2, "assistant", "second"), (1, 1, "user", awkward), (1, 3, "assistant", awkward),
            (2, 1, None, None), (None, None, "user", "x")]
    rows = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in conversation_digests(rows).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    whole = f"user\n{awkward}\nassistant\nsecond\nassistant\n{awkward}\n"
    assert got[1]["turns_sha256"] == sha(whole) and got[1]["n_turns"] == 3
    assert got[1]["loss_sha256"] == sha("second" + awkward)
    assert (got[2]["n_turns"], got[2]["loss_chars"], got[None]["n_turns"]) == (1, 0, 1)
    text = format_conversations(rows).filter("conv_id = 1").first()["formatted"]
    assert text.count("<|turn|>") == 2 and not re.search(r"</s>|\[INST\]", text)


def test_shards_are_exact_and_whole(spark):
    matrix = communication_matrix([5, 0, 17, 8], 4, seed=1)
    assert matrix.sum(1).tolist() == [5, 0, 17, 8] and matrix.sum(0).tolist() == [8, 8, 7, 7]
    rows = spark.range(101).selectExpr("id % 3 as doc_id", "'same' as text", "id as shard")
    got = shuffle_into_shards(rows, 4, part_rows=8).collect()
    slots = [sorted(r["slot"] for r in got if r["shard"] == s) for s in range(4)]
    assert slots == [list(range(n)) for n in (26, 25, 25, 25)]
    assert sorted(r["doc_id"] for r in got) == sorted(i % 3 for i in range(101))
    assert shuffle_into_shards(rows.limit(0), 4).count() == 0


def test_sharding_moves_whole_documents(spark, monkeypatch, tmp_path):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    moved = []
    monkeypatch.setattr(catalog.sharding, "shuffle_into_shards",
                        lambda rows, shards: moved.append(rows.columns) or shuffle_into_shards(rows, shards))
    got = catalog.shard_assignment(spark, str(tmp_path)).select("doc_id", "size", "text_crc32").collect()
    want = [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in ODD]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr) and moved == [["doc_id", "text"]]


def test_nearest_codes_by_brute_force(spark):
    codes = {i: hashlib.sha256(str(i % 70).encode()).digest()[:4] for i in range(90)}
    df = spark.createDataFrame([(i, bytearray(c)) for i, c in codes.items()], "vec_id long, code binary")
    got = nearest_codes(df, df.filter("vec_id % 9 = 0"), k=5).collect()
    far = lambda a, b: (int.from_bytes(codes[a]) ^ int.from_bytes(codes[b])).bit_count()
    want = {(q, n, far(q, n)) for q in range(0, 90, 9)
            for n in sorted(set(codes) - {q}, key=lambda n: (far(q, n), n))[:5]}
    assert {(r["vec_id"], r["neighbor_id"], r["distance"]) for r in got} == want
    odd = spark.createDataFrame([(0, None), (50, [1.0]), (None, [1.0])], "vec_id long, embedding array<float>")
    assert nearest_vectors(odd, every=50).count() == 0


@pytest.mark.parametrize("limit", [0, 100])
def test_components(spark, monkeypatch, limit):
    monkeypatch.setattr(components_module, "TASK_EDGES", limit)
    edges = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 30), (40, 40)]
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in got} == {(i, 0) for i in range(21)} | {(30, 30), (31, 30), (40, 40)}


def test_repeated_rows_stay_once(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (3, "other words"), (3, "changed since"), (4, None), (None, "no id"),
            (None, "another")]
    got = drop_near_copies(spark, documents(spark, rows * 2), "").select("doc_id", "text").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([r for r in rows if r[0] != 2], key=repr)


def test_only_texts_with_a_repeated_id_are_compared(spark, monkeypatch):
    frame, compared = type(spark.range(1)), []
    whole = frame.dropDuplicates
    monkeypatch.setattr(frame, "dropDuplicates", lambda df, keys: compared.append(df) or whole(df, keys))
    rows = [(1, "one text"), (2, "another text"), (3, "a third"), (3, "a third")]
    assert drop_near_copies(spark, documents(spark, rows), "").count() == 3
    assert [df.count() for df in compared if "digest" in df.columns] == [2]


@pytest.mark.parametrize("small", [False, True])
def test_near_copies_by_brute_force(spark, monkeypatch, small):
    """With small limits, the groups here take the ways meant for very large ones."""
    if small:
        for limit, value in {"PIVOTS": 2, "TREE_SETS": 2, "CHUNK_SETS": 3, "BUCKET_SETS": 3}.items():
            monkeypatch.setattr(near_copies, limit, value)
    base = [f"w{i}" for i in range(60)]
    texts = {i: " ".join(w if (j * 7 + i) % 53 or i < 3 else f"v{i}" for j, w in enumerate(base))
             for i in range(16)}
    texts |= {20: " ".join(base[:40] + [f"u{i}" for i in range(30)]), 21: "a b", 22: "A  b", 23: "", 24: None}
    sets = {i: {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
            for i, t in texts.items() for w in [(t or "").lower().split()]}
    root = {i: i for i in texts}
    for _ in texts:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_copies.link_near_copies(documents(spark, list(texts.items())), n=4, percent=85)
    assert {tuple(r) for r in got.collect()} == {(i, len(sets[i]), root[i]) for i in texts}


def test_rare_n_grams_are_told_from_frequent_ones(spark):
    # made-up texts without a common word but for one passage
    rows = [(i, "all of them say this " + " ".join(f"w{i}x{j}" for j in range(2000))) for i in range(300)]
    counts = near_copies.document_counts(documents(spark, rows).repartition(3), 4)
    passage = near_copies.n_gram_set("all of them say", 4) >> np.uint64(64 - near_copies.COUNTER_BITS)
    assert counts.sum() == sum(len(near_copies.n_gram_set(text, 4)) for _, text in rows)
    assert counts[int(passage[0])] >= 300
    assert np.median(counts[counts > 0]) == 1


def test_personal_data(spark):
    text = "mail a.b@example.com, ip 10.0.0.1, card 4111 1111 1111 1111, call +1 (212) 555-0188."
    docs = documents(spark, [(1, text), (2, None), (3, "300.1.1.1 and 4111 1111 1111 1112"), (3, "")])
    found = {r["doc_id"]: [s["kind"] for s in r["certain"]] for r in find_personal_data(docs).collect()}
    assert found == {1: ["email", "ip", "card", "phone"], 2: [], 3: []}
    clean = redact(docs).filter("doc_id = 1").first()["text"]
    assert clean == "mail [email], ip [ip], card [card], call [phone]."


def test_rare_secrets_are_selected(spark):
    """Six in 6,000 documents, most of which hold a harmless long word."""
    # the tokens are made up for this test
    made_up = {i: hashlib.sha1(str(i).encode()).hexdigest() for i in range(500, 6000, 1000)}
    rows = [(i, f"set token={made_up[i]} here" if i in made_up else f"see some-long-file-name-{i} here")
            for i in range(6000)]
    found = find_personal_data(documents(spark, rows)).filter("size(selected) > 0").collect()
    assert {r["doc_id"]: [r["text"][s["start"] : s["end"]] for s in r["selected"]] for r in found} == {
        i: [token] for i, token in made_up.items()}


def test_two_cards_in_a_row_are_both_redacted(spark):
    # made-up numbers; those of the orders fail the check sum
    rows = [(i, f"order 4111111111111112 is {i}") for i in range(1, 50)]
    rows.append((0, "pay 4111111111111111 5500000000000004 now"))
    assert redact(documents(spark, rows)).filter("doc_id = 0").first()["text"] == "pay [card] [card] now"


def test_long_secrets_are_redacted_whole(spark):
    key = "aB3/" * 200  # made up for this test
    assert redact(documents(spark, [(1, f"api_key='{key}=='")])).first()["text"] == "api_key='[secret]=='"


def test_spans_that_reach_beyond_certain_ones(spark):
    # a made-up token that holds a valid card number, and made-up addresses
    token = "ab12cd34ef4111111111111111fedcba98765432"
    rows = [(1, f"token={token} end"), (2, "mail jörg@example.com. Jürgen@example.com. Then")]
    clean = {r["doc_id"]: r["text"] for r in redact(documents(spark, rows)).collect()}
    assert clean == {1: "token=[secret] end", 2: "mail [email]. [email]. Then"}


def test_classifiers_on_held_out_rows(spark):
    words = {"en": "the harbour was calm and ships waited there", "de": "der hafen war ruhig und schiffe warteten"}
    rows = [(i, f"{words[k]} {i} " + ("you idiot" if i % 3 == 0 else ""), k)
            for i in range(150) for k in [["en", "de"][i % 2]]]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "12 !", None)], "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 = 0 as int) as toxic").filter("doc_id < 900")
    scores = {r["doc_id"]: r["toxicity"] for r in score_toxicity(docs, labels).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i, *_ in rows) and 0 <= scores[900] < 0.5
    found = {r["doc_id"]: r["lang_pred"] for r in identify_language(docs).collect()}
    assert all(found[i] == k for i, _, k in rows) and found[900] == found[901] == "und"
    assert set(r["toxicity"] for r in score_toxicity(docs, labels.limit(0)).collect()) != {None}


def test_toxicity_knows_short_words_and_other_scripts(spark):
    """Made-up texts, whose insults are words of two or three letters, or not Latin."""
    harmless = ["the house is red", "\u0434\u043e\u043c \u0441\u0442\u043e\u0438\u0442 \u0437\u0434\u0435\u0441\u044c", "we met at noon"]
    insults = ["zug", "qx", "\u0434\u0443\u0440\u0430\u043a"]
    rows = [(i, f"{harmless[i % 3]} {insults[i // 2 % 3] if i % 2 else ''}") for i in range(180)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    scores = {r["doc_id"]: r["toxicity"] for r in score_toxicity(docs, labels).collect()}
    assert all((scores[i] >= 0.5) == i % 2 for i, _ in rows)


def test_scoring_a_slice_of_text_takes_bounded_memory():
    """Tasks of one executor score at the same time, beside its heap."""
    texts = pa.RecordBatch.from_pydict({"text": ["words that nobody minds " * 170] * 2048})
    model = toxicity.Model(np.zeros(1 << 20, np.float32), np.zeros(toxicity.WORST), 0.0)
    first = next(shared.slices(texts)).column("text").to_pylist()
    tracemalloc.start()
    model.score(first)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 << 20


def test_words_remembered_are_bounded(monkeypatch):
    """Frequent words stay, rare ones are forgotten."""
    monkeypatch.setattr(bpe_transducer, "MEMO_WORDS", 10)
    asked = []
    memo = bpe_transducer.Memo(lambda word: asked.append(word) or word.encode())
    for i in range(100):
        assert (memo["often"], memo[f"rare{i}"], memo["w" * 65]) == (b"often", f"rare{i}".encode(), b"w" * 65)
        assert len(memo) + len(memo.older) <= 20
    assert asked.count("often") == 1 and asked.count("w" * 65) == 100

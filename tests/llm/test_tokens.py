"""Tokenization, packing, archives, rules and transcripts: exact round trips and small cases."""

import base64
import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from brecha.llm import byte_bpe, packing, piece_encoder, quality_rules, suffix_sort, token_store, transcripts, warc
from brecha.llm.word_encoder import WordEncoder
from tests.llm import plain

# Made-up texts with unusual characters.
ODD = ["", "Hello WORLD's, ok...", "a\x1cb c\x85d e f", "<|endoftext|> x<|endoftext|>y", "ΑΣ Σ İstanbul é é", "日本語 １２３ ½",
       "  \t\n\n  a   b\r\n ", "🙂🙂 don't", "x" * 3000, "Straße, Œuvre. ÀÉ.."]


def folder():
    return os.environ["TOKENIZER_DIR"]


def test_word_encoder_equals_the_tokenizer():
    path = f"{folder()}/word_bpe_49k.json"
    whole = Tokenizer.from_file(path)
    for size in (3, 1000):  # with and without forgetting words
        encoder = WordEncoder(path, max_words=size)
        for _ in range(2):
            got = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(ODD)]
            assert got == [whole.encode(t, add_special_tokens=False).ids for t in ODD]


def test_byte_bpe_equals_tiktoken():
    path = f"{folder()}/byte_bpe_50k.tiktoken"
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = byte_bpe.ByteBpe(path)
    for text in ODD:
        ids = bpe.encode(text)
        assert ids == other.encode_ordinary(text) and bpe.decode(ids) == text.encode()


def test_packing_is_optimal_on_small_cases():
    r = random.Random(3)
    for _ in range(60):
        lengths = [r.randint(1, 12) for _ in range(r.randint(1, 5))]
        bins = packing.pack(lengths, 12, effort=100_000)
        assert sorted(itertools.chain(*bins)) == sorted(lengths) and max(map(sum, bins)) <= 12
        fits = lambda places: all(sum(x for x, p in zip(lengths, places) if p == k) <= 12 for k in set(places))
        assert len(bins) == min(len(set(p)) for p in itertools.product(range(len(lengths)), repeat=len(lengths)) if fits(p))


def test_packed_documents_have_every_piece_once(spark):
    # Made-up texts: one over several sequences, a null one, and repeated rows.
    path = f"{folder()}/word_bpe_49k.json"
    texts = [None, *ODD, "one more word " * 700, *["same text"] * 30]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, length int")
    got = packing.pack_documents(docs, path, capacity=256, group_documents=15).collect()
    whole, expected = Tokenizer.from_file(path), []
    for k, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        expected += [(k, at // 256, at, len(ids[at:at + 256]), zlib.crc32(np.array(ids[at:at + 256], "<u4").tobytes()))
                     for at in range(0, len(ids), 256)]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == expected
    for _, rows in itertools.groupby(sorted(got, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in rows:
            assert r.offset == end
            end += r.length
        assert end <= 256
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_byte_bpe_round_trip(spark):
    path = f"{folder()}/byte_bpe_50k.tiktoken"
    bpe, texts = byte_bpe.ByteBpe(path), [None, *ODD, "long text " * 120_000, ODD[1]]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    digest = lambda data: hashlib.sha256(data).hexdigest()
    ids = [bpe.encode(t or "") for t in texts]
    assert sorted(map(tuple, byte_bpe.round_trip(docs, path).collect())) == [
        (k, len(ids[k]), digest(" ".join(map(str, ids[k])).encode()), digest((t or "").encode())) for k, t in enumerate(texts)]
    assert byte_bpe.round_trip(docs.limit(0), path).count() == 0


def test_suffixes_are_sorted():
    r = random.Random(4)
    made = [bytes(r.choice(b"ab") for _ in range(r.randint(0, 9))) for _ in range(200)]
    made += [b"a" * 80 + x for x in made]
    assert [made[i] for i in suffix_sort.deep_shallow_sort(made)] == sorted(made)


def test_token_store_gives_single_documents(spark, scratch):
    path = f"{folder()}/word_bpe_49k.json"
    texts = [None, *ODD, "long text, " * 120_000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, frames string")
    token_store.write_store(docs, f"{scratch}/store", path)
    whole = Tokenizer.from_file(path)
    ids = [whole.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    assert [x.tolist() for x in token_store.read_document(spark, f"{scratch}/store", 2)] == [ids[2]]
    index = sorted(token_store.read_index(spark, f"{scratch}/store").collect())
    starts = [0, *itertools.accumulate(map(len, ids))]
    assert [tuple(r) for r in index] == [
        (k, starts[k], len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for k, x in enumerate(ids)]
    token_store.write_store(docs.limit(0), f"{scratch}/empty", path)
    assert token_store.read_index(spark, f"{scratch}/empty").count() == 0


def test_dictionary_sample_does_not_grow(spark, monkeypatch):
    # Made-up documents; half the rows repeat one id.
    seen = []
    monkeypatch.setattr(WordEncoder, "encode", lambda self, texts: seen.append(len(texts)) or [b""])
    for n in (4_000, 40_000):
        docs = spark.range(n).selectExpr("if(id % 2 = 0, 7, id) AS doc_id", "concat('text ', id) AS text")
        token_store.train_dictionary(docs, f"{folder()}/word_bpe_49k.json", sample=400)
    assert all(100 < k < 300 for k in seen)


def test_archived_pages_come_back_whole(spark, scratch):
    # Made-up pages: a long one in segments, copies, an empty and a null one.
    long = "é\r\n\r\nWARC/1.1" * 9000
    pages = spark.createDataFrame([(1, "u", long), (2, "u", long), (3, None, "x"), (4, "v", "x"), (5, "w", ""), (6, "w", None)],
                                  "page_id long, url string, html string")
    warc.write_pages(pages, f"{scratch}/warc")
    read = warc.read_pages(spark, f"{scratch}/warc")
    assert {bytes(r.payload).decode() for r in read.where("complete AND record_type = 'response'").collect()} == {long, "x", ""}
    got = sorted(warc.page_report(read).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect())
    sized = lambda text: (len(text.encode()), hashlib.sha1(text.encode()).hexdigest())
    assert [tuple(r) for r in got] == [(1, *sized(long), "revisit", 2), (2, *sized(long), "response", None), *(
        (k, *sized(t), "response", None) for k, t in ((3, "x"), (4, "x"), (5, ""), (6, "")))]
    warc.write_pages(pages.limit(0), f"{scratch}/empty")
    assert warc.page_report(warc.read_pages(spark, f"{scratch}/empty")).count() == 0


def test_statistics_and_rules(spark):
    texts = [None, "", "a b c a b c a b", "# x\n# x\n\n \n# x", "é$ " * 30, "one\x0btwo\tthree"]
    rows = quality_rules.with_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain.statistics(texts[r.doc_id])
    r = np.random.default_rng(1)
    values = r.random((3000, len(quality_rules.FEATURES)))
    bad = (values[:, 2] > 0.8) & (values[:, 0] < 0.5)
    rules = quality_rules.learn_rules(values[:2000], bad[:2000])
    found = np.any([quality_rules._matches(x.conditions, values[2000:]) for x in rules], axis=0)
    assert (found == bad[2000:]).mean() > 0.97
    assert quality_rules.learn_rules(values, np.zeros(3000, dtype=bool)) == []


def test_judge_applies_base_limits_before_rules(spark):
    # Made-up texts: too short, too repetitive, rejected by a rule, and good.
    good = " ".join(f"w{k}" for k in range(60))
    texts = [None, "few words", "a b c " * 40, good + " ####", good, good]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, source int")
    rules = [quality_rules.Rule((quality_rules.Condition("symbol_share", True, 0.01),))]
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.judge(docs, rules).collect()}
    assert got == {0: (True, False), 1: (True, False), 2: (True, False), 3: (False, False), 4: (False, True), 5: (False, True)}
    assert quality_rules.judge(docs.limit(0), rules).count() == 0


def test_states_are_the_most_likely_path():
    # Made-up counts and lines; every possible path is tried.
    r = random.Random(8)
    lines = ["User: hi?", "and more.", "Bot: yes!", "User: fine", "so"]
    states = range(len(transcripts.STATES))
    seen = [transcripts.observe(x) for x in lines]
    for _ in range(20):
        model = transcripts.estimate({
            **{("step", b, str(s)): r.randint(0, 9) for b in (-1, *states) for s in states},
            **{(str(k), s, x[k]): r.randint(0, 9) for k in range(3) for s in states for x in seen}})

        def odds(path):
            steps = [model.start.get(path[0], -np.inf), *(model.step.get(p, -np.inf) for p in itertools.pairwise(path))]
            return sum(steps) + sum(model.emit[k].get((s, x[k]), model.unseen[k][s]) for s, x in zip(path, seen) for k in range(3))

        best = max(map(odds, itertools.product(states, repeat=len(lines))))
        assert odds(model.path(lines)) == pytest.approx(best)


@pytest.mark.parametrize("text, roles", [("User: hi there\nand more.\nBot: hello.", ["user", "assistant"]), ("", []), (None, [])])
def test_transcripts(spark, text, roles):
    # Made-up chat turns.
    known = [("User: how are you?\nplease say.\nBot: fine.\nreally fine.", [2, 3, 4, 5])] * 20
    model = transcripts.fit_roles(spark.createDataFrame(known, "text string, states array<long>"))
    made = spark.createDataFrame([(1, text)], "transcript_id long, text string")
    row = transcripts.parse_transcripts(made, model).first()
    assert row.roles == roles and row.rendered.count("<|im_start|>") == len(roles)


def test_piece_encoder_equals_the_library():
    path = f"{folder()}/piece_bpe_32k.model"
    r = random.Random(6)
    made = [*ODD, " ", "a ", "  a   b  ", "▁", "a▁▁ b", "<s> x </s><unk><0x41>", "a\x00b\x07", "a" + " " * 70,
            *("".join(r.choice(" ▁aeé\n🙂.,thn") for _ in range(r.randint(1, 40))) for _ in range(500))]
    for size in (10, 100_000):  # with and without forgetting words
        encoder = piece_encoder.PieceEncoder(path, max_chars=size)
        for part in (made[:30], made, made[20:]):
            assert [np.frombuffer(x, np.int32).tolist() for x in encoder.encode(part)] == encoder.model.encode(part)


def test_piece_round_trip(spark):
    path = f"{folder()}/piece_bpe_32k.model"
    model = piece_encoder.PieceEncoder(path).model
    texts = [None, *ODD, "long " * 300_000, ODD[1]]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in piece_encoder.round_trip(docs, path).collect()}
    for k, text in enumerate(texts):
        ids = model.encode(text or "")
        assert (got[k].n_tokens, got[k].ids_sha256, got[k].decoded_sha256) == (
            len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), model.decode(ids) if ids else "")))
    assert piece_encoder.round_trip(docs.limit(0), path).count() == 0

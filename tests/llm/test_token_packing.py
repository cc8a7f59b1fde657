import os
import random
import struct
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from sparktally.llm import token_packing
from sparktally.llm.token_packing import Packer, Piece, cut_up, pack_documents, packing_report, token_encoder


def tokenizer(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def check_pieces(rows, texts, path, tokens):
    """Every token of every document lies in exactly one piece; returns the sequence lengths."""
    encoder = Tokenizer.from_file(path)
    wanted = {i: encoder.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts.items()}
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = list(struct.unpack(f"<{r.length}I", r.ids))
        assert r.length > 0 and r.doc_tokens == len(wanted[r.doc_id])
        documents[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert documents.keys() == wanted.keys()
    for doc_id, pieces in documents.items():
        whole = []
        for start, ids in sorted(pieces):
            assert start == len(whole)
            whole += ids
        assert whole == wanted[doc_id]
    lengths = []
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        lengths.append(end)
    assert all(n == tokens or n & n - 1 == 0 for n in lengths)
    short = [n for n in lengths if n != tokens]
    assert len(short) == len(set(short)) and max(lengths, default=0) <= tokens
    return lengths


TEXTS = ["", None, "a", " \t\n ", "Don't stop, it's 12345!", "Ünïcode café é ΑΣ ΟΣ", "x y z\u0085w\x1cv", "🙂👍🏽 ok",
         "word " * 9000, "same text", "same text", "<|endoftext|> in a text"]


@pytest.mark.parametrize("task_tokens", [1 << 24, 3000])
def test_round_trip(spark, monkeypatch, task_tokens):
    monkeypatch.setattr(token_packing, "TASK_TOKENS", task_tokens)
    rng = random.Random(5)
    texts = TEXTS + [" ".join(rng.choices(["alpha", "Beta", "gamma,", "x1", "ß"], k=rng.choice((3, 40, 200)))) for _ in range(150)]
    texts = dict(enumerate(texts))
    # Columns that are also in the result must not disturb it.
    docs = spark.createDataFrame([(i, t, 7, "z") for i, t in texts.items()], "doc_id int, text string, start int, ids string").repartition(6)
    rows = pack_documents(docs, tokenizer(), tokens=512, windows=5).collect()
    lengths = check_pieces(rows, texts, tokenizer(), 512)
    assert lengths.count(512) > 30


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(monkeypatch, name):
    monkeypatch.setattr(token_packing, "KNOWN_WORDS", 5)
    path, texts = tokenizer(name), [text or "" for text in TEXTS]
    encode, whole = token_encoder(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    wanted = [whole.encode(text, add_special_tokens=False).ids for text in texts]
    wanted = [struct.pack(f"<{len(ids)}I", *ids) for ids in wanted]
    texts = [text.encode() for text in texts]
    assert encode(texts) == encode(texts[::-1])[::-1] == encode(texts[:4]) + encode(texts[4:]) == wanted


def test_best_fit_and_fullest_first():
    piece = lambda doc_id, n: Piece(doc_id, 0, bytes(4 * n), n)
    packer = Packer(16, 2)
    assert packer.add(piece(1, 10)) == packer.add(piece(2, 13)) == []
    [full] = packer.add(piece(3, 3))                       # fits both windows, the second exactly
    assert [p.doc_id for p in full] == [2, 3]
    assert packer.add(piece(4, 12)) == []
    [full] = packer.add(piece(5, 9))                       # fits none: the fullest takes its head
    assert [(p.doc_id, p.start, p.length) for p in full] == [(4, 0, 12), (5, 0, 4)]
    assert [(p.doc_id, p.start, p.length) for p in packer.rest()] == [(1, 0, 10), (5, 4, 5)]
    assert [sum(p.length for p in s) for s in cut_up(packer.rest() + [piece(6, 8)], 16)] == [16, 4, 2, 1]


def test_empty_table(spark):
    assert packing_report(spark.createDataFrame([], "doc_id bigint, text string"), tokenizer()).collect() == []


def test_other_lengths_are_refused(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), tokenizer(), tokens=1000)

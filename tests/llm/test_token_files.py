"""Token files give back the ids that the tokenizer gives, in document order."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cellwright.llm import token_files
from cellwright.llm.encoding import TextEncoder, pack_ids, tokenizer_path
from cellwright.llm.huffman import Decoder, Encoder, code_lengths

VOCABULARY = "word_bpe_49k.json"


@pytest.mark.parametrize("counts", [[0, 5], [1, 1], [1, 2, 4, 8, 16, 32, 64, 0, 3], [2**i for i in range(40)]])
def test_huffman_round_trip(counts):
    counts = np.array(counts)
    lengths = code_lengths(counts, 7 if len(counts) == 40 else None)
    used = np.flatnonzero(counts)
    assert sum(2.0 ** -lengths[used].astype(float)) <= 1
    rng = np.random.default_rng(0)
    for n in (0, 1, 255, 256, 1000):
        ids = rng.choice(used, n)
        bits, offsets = Encoder(lengths).encode(ids, 256)
        assert Decoder(lengths).decode(bits, offsets, 256, n).tolist() == ids.tolist()


def test_lengths_are_optimal_when_the_limit_does_not_bind():
    lengths = code_lengths(np.array([45, 13, 12, 16, 9, 5]))
    assert lengths.tolist() == [1, 3, 3, 3, 4, 4]


@pytest.mark.parametrize("text", [
    "it's a<|endoftext|>b 'S \t x y", "Größe 1234 ÉTÉ, naïve!!", "á ́ = ̸", "", "  \n ", "x" * 5000])
@pytest.mark.parametrize("name", [VOCABULARY, "byte_bpe_50k.json"])
def test_remembered_words_equal_whole_texts(text, name):
    whole = Tokenizer.from_file(tokenizer_path(name)).encode(text, add_special_tokens=False).ids
    assert TextEncoder(tokenizer_path(name)).encode(text) == pack_ids(whole)


def test_files_hold_all_documents_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 50)
    texts = ["one two", None, "", "one two", "long " * 700, "ünï 12"]
    rows = [(i * 7 % 40, texts[i % len(texts)], "x", "y") for i in range(40)] + [(3, "again", "x", "y"), (None, "no id", "x", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string, part string").repartition(5)
    manifest = token_files.write_token_files(df, "doc_id", "text", tokenizer_path(VOCABULARY), scratch + "/t", 1)
    got = token_files.read_token_files(manifest).orderBy("start").collect()
    tok = Tokenizer.from_file(tokenizer_path(VOCABULARY))
    want, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = pack_ids(tok.encode(text or "", add_special_tokens=False).ids + [1])
        want.append((doc_id, start, zlib.crc32(ids)))
        start += len(ids) // 4
    assert [(r.doc_id, r.start, zlib.crc32(r.ids)) for r in got] == want


def test_no_documents(spark, scratch):
    df = spark.createDataFrame([], "doc_id long, text string")
    manifest = token_files.write_token_files(df, "doc_id", "text", tokenizer_path(VOCABULARY), scratch + "/t", 1)
    assert token_files.read_token_files(manifest).count() == 0

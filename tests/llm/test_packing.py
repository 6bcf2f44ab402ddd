"""Packing places every token once, within all limits, and leaves little padding."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellwright.llm.encoding import TextEncoder, tokenizer_path
from cellwright.llm.packing import Limits, Pool, pack_documents

VOCABULARY = "word_bpe_49k.json"


@pytest.mark.parametrize("limits", [Limits(), Limits(64, 3, 20, 1), Limits(1, 1, 1, 1), Limits(100, 100, 7, 50)])
def test_every_token_once_and_limits_hold(spark, limits):
    rows = [(i, ["a b", None, "", "word " * (i * 3), "é 1"][i % 5], [None, "please answer", ""][i % 3], i) for i in range(60)]
    df = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, ask string, offset int").repartition(3)
    got = pack_documents(df, "doc_id", "text", tokenizer_path(VOCABULARY), 1, limits, "ask").collect()
    sequences, docs = defaultdict(list), defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append(r)
        docs[r.doc_id].append(r)
    for pieces in sequences.values():
        assert len(pieces) <= limits.segments and sum(p.loss_tokens for p in pieces) <= limits.loss_tokens
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += len(p.ids) // 4
        assert at <= limits.tokens
    encoder = TextEncoder(tokenizer_path(VOCABULARY))
    for doc_id, text, ask, _ in rows:
        whole = encoder.encode(ask) + encoder.encode(text) + b"\1\0\0\0"
        pieces = sorted(docs[doc_id], key=lambda p: p.start)
        if doc_id == 3:  # given twice
            assert sum(len(p.ids) for p in pieces) == 2 * len(whole)
            continue
        assert b"".join(p.ids for p in pieces) == whole
        assert sum(p.loss_tokens for p in pieces) == (len(encoder.encode(text)) + 4) // 4


def test_little_padding():
    rng = np.random.default_rng(1)
    pool = Pool(Limits())
    pool.add([(i, int(n), 0) for i, n in enumerate(rng.lognormal(6, 1.2, 2000) + 1)])
    total, sequences = pool.tokens(), 0
    while len(pool.pieces):
        pool.next_sequence()
        sequences += 1
    assert sequences * 2048 < 1.01 * total + 2048


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(df, "doc_id", "text", tokenizer_path(VOCABULARY), 1).agg(F.count("*")).first()[0] == 0

"""The jobs over a folder of tables return what plain Python finds in the same tables."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest
from tokenizers import Tokenizer

from cellwright.llm.decontaminate import corpus_contamination
from cellwright.llm.quality import corpus_quality
from cellwright.llm.suffix_dedup import corpus_without_repeats
from cellwright.llm.token_counts import corpus_token_counts
from cellwright.llm.warc import archive_round_trip

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


@pytest.fixture(scope="module")
def docs(spark, odd):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]


def rows(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def windows(words, size):
    return [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]


def test_quality_measures(spark, odd, docs):
    expected = Counter()
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        seen = Counter(windows(words, 3))
        repeated = {j for i, w in enumerate(windows(words, 3)) if seen[w] > 1 for j in range(i, i + 3)}
        expected[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines),
                 len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words)] += 1
    got = corpus_quality(spark, odd)
    assert rows(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected
    assert got.filter("base_failed and kept").count() == 0


def test_contamination(spark, odd, docs):
    def words_of(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    holders = defaultdict(set)
    for item in spark.read.parquet(f"{odd}/benchmark.parquet").collect():
        words = words_of(item.text)
        for window in windows(words, min(13, len(words))) if words else []:
            holders[window].add("" if item.item_id is None else str(item.item_id))
    expected = Counter()
    for doc_id, text in docs:
        words, hit, items = words_of(text), set(), set()
        for size in {len(window) for window in holders}:
            for i, window in enumerate(windows(words, size)):
                if window in holders:
                    hit.update(range(i, i + size))
                    items |= holders[window]
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected[doc_id, len(words), len(hit), len(items), digest, len(hit) > 0 and 20 * len(hit) >= len(words)] += 1
    assert rows(corpus_contamination(spark, odd), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_repeated_passages(spark, odd, docs):
    data = [(doc_id, text.encode()) for doc_id, text in docs]
    seen = Counter(hash(d[i:i + 200]) for _, d in data for i in range(len(d) - 199))
    expected = Counter()
    for doc_id, d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[hash(d[i:i + 200])] > 1:
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(b for b, out in zip(d, gone, strict=True) if not out)
        expected[doc_id, len(d), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()] += 1
    assert rows(corpus_without_repeats(spark, odd), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_token_counts(spark, odd, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    counts = [(doc_id, len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids)) for doc_id, text in docs]
    expected = Counter((*row, row[2] > 2048) for row in counts)
    assert rows(corpus_token_counts(spark, odd), "doc_id", "n_bytes", "n_tokens", "over_limit") == expected


def test_archived_pages(spark, odd):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    largest = {}
    for page_id, payload in pages:
        digest = hashlib.sha1(payload).hexdigest()
        largest[digest] = max((i for i in (largest.get(digest), page_id) if i is not None), default=None)
    got = archive_round_trip(spark, odd)
    assert rows(got, "page_id", "payload_bytes", "payload_digest") == Counter((i, len(p), hashlib.sha1(p).hexdigest()) for i, p in pages)
    responses = Counter()
    for r in got.collect():
        if r.record_type == "revisit":
            assert r.payload_bytes >= 1000 and r.refers_to == largest[r.payload_digest]
        else:
            assert r.refers_to is None
            responses[r.payload_digest] += r.payload_bytes >= 1000
    assert max(responses.values()) == 1

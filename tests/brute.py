"""Plain-Python models of the jobs, used as independent checks in the tests."""

from __future__ import annotations

import json
import math
import re

FIELDS = ["catid", "classify", "author", "id", "title", "content", "tags", "post_date", "view_count"]
OPS = ("put", "patch", "upsert", "delete")
_EDGE = "".join(chr(i) for i in range(33))
_TOKEN = None


def parse_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def text_value(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    return None


def doc_fields(obj):
    out = {}
    for f in FIELDS:
        v = (obj or {}).get(f)
        if f == "tags":
            out[f] = [x for x in v if isinstance(x, str)] if isinstance(v, list) else None
        else:
            out[f] = text_value(v)
    return out


def norm_op(op):
    return None if op is None else op.strip(_EDGE).lower()


def valid(change):
    op = norm_op(change["op"])
    if change["_id"] is None:
        return "null_id"
    if op not in OPS:
        return "bad_op"
    if op in ("put", "patch", "upsert") and parse_object(change["doc"]) is None:
        return "bad_payload"
    if op == "upsert" and parse_object(change["upsert_doc"]) is None:
        return "bad_payload"
    return None


def apply_changes(docs, changes, ops=OPS):
    """docs: rows with _id and _source; changes: distinct rows.  Returns (collection, status by seq)."""
    state = {d["_id"]: doc_fields(parse_object(d["_source"])) for d in docs}
    status = {}
    for c in sorted(changes, key=lambda c: c["seq"]):
        op = norm_op(c["op"])
        if valid(c) is not None or op not in ops:
            status[c["seq"]] = "invalid"
            continue
        key, present = c["_id"], c["_id"] in state
        if op == "put":
            state[key] = doc_fields(parse_object(c["doc"]))
            status[c["seq"]] = "updated" if present else "created"
        elif op == "delete":
            state.pop(key, None)
            status[c["seq"]] = "deleted" if present else "not_found"
        elif op == "patch" or (op == "upsert" and present):
            if present:
                patch = parse_object(c["doc"])
                new = doc_fields(patch)
                for f in FIELDS:
                    if f in patch:
                        state[key][f] = new[f]
                status[c["seq"]] = "updated"
            else:
                status[c["seq"]] = "document_missing"
        else:
            state[key] = doc_fields(parse_object(c["upsert_doc"]))
            status[c["seq"]] = "created"
    return state, status


def tokens(s):
    import regex

    global _TOKEN
    if _TOKEN is None:
        _TOKEN = regex.compile(r"\p{Han}|[\p{L}\p{N}--\p{Han}]+", regex.V1)
    return [] if s is None else _TOKEN.findall(s.lower())


def bm25(docs_tokens, query_tokens):
    """docs_tokens: {key: token list}; BM25 per key for keys sharing a query token."""
    with_tokens = {k: t for k, t in docs_tokens.items() if t}
    n_docs = len(with_tokens)
    if not n_docs:
        return {}
    avgdl = sum(len(t) for t in with_tokens.values()) / n_docs
    q = list(dict.fromkeys(query_tokens))
    df = {t: sum(1 for toks in with_tokens.values() if t in toks) for t in q}
    out = {}
    for k, toks in with_tokens.items():
        if not any(t in toks for t in q):
            continue
        s = 0.0
        for t in q:
            tf = toks.count(t)
            if tf:
                idf = math.log(1 + (n_docs - df[t] + 0.5) / (df[t] + 0.5))
                s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(toks) / avgdl))
        out[k] = s
    return out


def strip_edges(s):
    return s.strip(_EDGE)


def lenient_int(s):
    if s is None:
        return None
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", strip_edges(s))
    return int(m.group(1)) if m else None


def swap_distance(a, b):
    """Insertions, deletions, substitutions and swaps of neighbours, no part edited twice."""
    rows = [[i + j if not i * j else 0 for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            rows[i][j] = min(rows[i - 1][j] + 1, rows[i][j - 1] + 1, rows[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 2:i] == b[j - 2:j][::-1]:
                rows[i][j] = min(rows[i][j], rows[i - 2][j - 2] + 1)
    return rows[-1][-1]

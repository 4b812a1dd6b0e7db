"""Byte-level token ids against the tokenizer library, and both searches against plain Python.

All texts and vectors are made up for the tests.
"""

import base64
import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from veeduria.llm import byte_tokens
from veeduria.llm.byte_tokens import Decoder, Encoder, class_runs, ranks_file
from veeduria.llm.hard_negatives import Anchor, codes, hard_negatives
from veeduria.llm.queries import byte_token_digests, documents_for_items
from veeduria.llm.ranked_search import ranked_documents

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = ranks_file()
LIBRARY = tiktoken.Encoding("test", pat_str=SPLIT, special_tokens={},
                            mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, RANKS.splitlines())})
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SIGNS = ["'", "'", "s", "t", "re", "ve", "ll", "D", "m", " ", " ", "\n", "\t", " ", "　", "1", "²", "é", "ñ", "😀", "!", "\x1c", "\x00", "\r\n", "中", "the"]
rng = random.Random(11)
ODD = ["".join(rng.choices(SIGNS, k=rng.randint(0, 25))) for _ in range(4000)]
LONG = [" " * 3000, "x" * 30_000, "ab" * 9000 + " 'tis", "'" * 999, "", "<|endoftext|>", "ñu 'tis " * 300]


def as_numbers(data):
    return np.frombuffer(data, "<u4").tolist()


def test_ids_equal_the_library_and_decode_to_the_text():
    texts, decoder = ODD + LONG, Decoder(RANKS)
    for text, (ids, marks) in zip(texts, Encoder(RANKS, class_runs().tobytes()).encoded(texts), strict=True):
        assert as_numbers(ids) == LIBRARY.encode_ordinary(text)
        assert decoder.decoded(ids, marks) == text.encode()
    for mark, place in enumerate(as_numbers(marks)):
        assert decoder.decoded(ids, marks, mark) == text.encode()[place:]


def test_forgetting_pieces_and_short_runs_change_nothing(monkeypatch):
    monkeypatch.setattr(byte_tokens, "KEPT_CHARS", 50)
    monkeypatch.setattr(byte_tokens, "MARK_EVERY", 2)
    monkeypatch.setattr(byte_tokens, "TOKENS_AT_ONCE", 4)
    encoder, decoder = Encoder(RANKS, class_runs().tobytes()), Decoder(RANKS)
    for text in ODD[:300]:
        (ids, marks), = encoder.encoded([text])
        assert as_numbers(ids) == LIBRARY.encode_ordinary(text) and decoder.decoded(ids, marks) == text.encode()


def test_digests_of_every_document(spark, tmp_path):
    rows = [(i, text, "clash", "clash") for i, text in enumerate([None, *ODD[:50], *LONG])]
    schema = "doc_id long, text string, ids string, data string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    found = {row["doc_id"]: row for row in byte_token_digests(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        ids = np.array(LIBRARY.encode_ordinary(text or ""), "<u4")
        row = found[doc_id]
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert byte_token_digests(spark, f"{tmp_path}/none").count() == 0


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ranked(docs, items, best=10):
    """All scores in plain Python."""
    counts = {doc_id: Counter(terms(text)) for doc_id, text in docs if terms(text)}
    total = sum(sum(c.values()) for c in counts.values())
    holding = Counter(term for c in counts.values() for term in c)
    out = []
    for item_id, text in items:
        scores = Counter()
        for term in terms(text):
            weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[term] + 1)))
            for doc_id, c in counts.items():
                length = 25 + 75 * sum(c.values()) * len(counts) // total
                scores[doc_id] += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * length))
        top = sorted((-score, doc_id) for doc_id, score in scores.items() if score > 0)[:best]
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(top, 1)]
    return sorted(out)


def test_ranked_documents_match_all_scores(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("veeduria.llm.ranked_search.BLOCK_DOCS", 25)
    vocabulary = [f"w{int(rng.paretovariate(0.5))}" for _ in range(3000)] + ["Ñu", "ÑU", "ß", "x_y", "A1"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 60)))) for i in range(300)]
    docs += [(1000 + i, docs[5][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, "?! \n"), (2003, "w1 " * 50_000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=20))) for i in range(12)] + [(50, None), (51, ""), (52, "unheard-of"), (53, docs[5][1])]
    both = "string, score string, block string, term string"
    spark.createDataFrame([(*d, "a", "a", "a") for d in docs], f"doc_id long, text {both}").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(*i, "a", "a", "a") for i in items + items[:2]], f"item_id long, text {both}").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = documents_for_items(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    expected = ranked(docs, items)
    assert sorted(map(tuple, found.collect())) == expected
    one, two = spark.read.parquet(f"{tmp_path}/documents.parquet"), spark.read.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(map(tuple, ranked_documents(one, two, owners=7, bundle_chars=900).collect())) == expected
    assert ranked_documents(one.limit(0), two).count() == ranked_documents(one, two.limit(0)).count() == 0


def test_intervals_hold_every_score():
    for size in (3, 64, 100):
        vectors = np.floor(np.random.default_rng(size).normal(size=(400, size)) * 50).astype(np.int64)
        vectors[7] = 0
        code, aligned, left_out = codes(vectors)
        for i in range(10):
            low, high = Anchor(i, 0, vectors[i]).interval(code, aligned, left_out)
            scores = vectors @ vectors[i]
            assert (low <= scores).all() and (scores <= high).all()


def test_hard_negatives_match_all_scores(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 16))
    vectors = [(centres[i % 6] + draw.normal(size=16) * 0.4).tolist() for i in range(400)]
    vectors += [vectors[0]] * 30 + [[0.0] * 16, vectors[3][:9]]
    odd = [None, [], [None] + [1.0] * 15, [float("nan")] * 16, [float("-inf")] + [1.0] * 15]
    rows = [(i, v, None if i % 97 == 1 else i % 4, "clash", "clash") for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, rank string, vector string").repartition(3)
    taking_part = [(i, np.floor(256 * np.array(v)).astype(np.int64), label) for i, v, label, *_ in rows[:len(vectors)] if label is not None]
    expected = []
    for anchor, own, label in taking_part:
        if anchor % 20:
            continue
        scores = sorted((-int(own @ v), i, other) for i, v, other in taking_part if len(v) == len(own) and i != anchor)
        for positive, near, _ in [row for row in scores if row[2] == label][:5]:
            fitting = [(i, -s) for s, i, other in scores if other != label and 50 * -positive <= 100 * -s <= 95 * -positive][:3]
            expected += [(anchor, near, rank, i, -positive, s) for rank, (i, s) in enumerate(fitting, 1)]
    is_anchor = F.col("vec_id") % 20 == 0
    assert sorted(map(tuple, hard_negatives(table, is_anchor).collect())) == sorted(expected) != []
    assert sorted(map(tuple, hard_negatives(table, is_anchor, anchors_at_once=5).collect())) == sorted(expected)
    assert hard_negatives(table.limit(0), is_anchor).count() == hard_negatives(table, F.lit(False)).count() == 0

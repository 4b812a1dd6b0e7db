"""The ready-to-run corpus jobs on small stored tables, each against a slow plain version.

All texts are made up for the tests, credentials included.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from veeduria.llm import queries
from veeduria.llm.quality_rules import BUCKETS, LEAST_RATIO

rng = random.Random(11)
WORDS = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(400)]
FRAGMENTS = ["password", "Secret", "ſecret", "token", "API_key", "apikey", '"', "'", " ", "  ", ":", "=", "==", "AKIA", "akia", "A1B2C3D4E5F6G7H8",
             "0123abcd", "deadbeef", "\n", "é", "😀", "x", "hunter2", "/+._-"]


def text(at: int) -> str:
    words = rng.choices(WORDS, k=rng.randint(40, 90))
    if at % 4 == 0:
        return " ".join(word.upper() + "!!" for word in words) + " | buy $$$ <now>"
    lines = [" ".join(words[start:start + 9]) for start in range(0, len(words), 9)]
    return "\n".join(lines + (lines[:2] + ["", " "] if at % 5 == 0 else [])) + "."


TEXTS = {at: text(at) for at in range(160)}
TEXTS |= {200: None, 201: "", 202: " \n\t\r", 203: "one", 204: TEXTS[1], 205: "É é ß\x00", 206: "a b c " * 40, 207: "#*$%&|<> " * 60}
TEXTS |= {300 + at: "".join(rng.choices(FRAGMENTS, k=40)) for at in range(150)}
LABELS = {at: int(at % 4 > 0) for at in range(160)}


def words_of(value: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", value or "")


def fold(doc_id: int, modulus: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % modulus


def folder_of(spark, path, labels: dict[int, int]) -> str:
    docs = spark.createDataFrame([(i, value, "extra") for i, value in TEXTS.items()], "doc_id long, text string, score string")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    rows = [(i, quality, 0) for i, quality in labels.items()]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return folder_of(spark, tmp_path_factory.mktemp("corpus"), LABELS)


def test_quality_scores_learn_from_three_folds_only(spark, folder, tmp_path):
    rows = {row["doc_id"]: row for row in queries.quality_scores(spark, folder).collect()}
    assert set(rows) == set(TEXTS)
    for i, row in rows.items():
        assert row["held_out"] == (fold(i, 4) == 2) and 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= 0.7)
    for name, changed in (("held-out", 2), ("learnt", 1)):
        labels = {i: 1 - quality if fold(i, 4) == changed else quality for i, quality in LABELS.items()}
        again = {row["doc_id"]: row["score"] for row in queries.quality_scores(spark, folder_of(spark, tmp_path / name, labels)).collect()}
        assert (again == {i: row["score"] for i, row in rows.items()}) == (name == "held-out")


def test_text_probabilities_match_a_plain_byte_model(spark, folder):
    learnt = [i for i in TEXTS if fold(i, 7) != 2]
    padded = {i: b"\xff" * 4 + (value or "").encode() + b"\xff" for i, value in TEXTS.items()}
    followers = defaultdict(Counter)
    for i in learnt:
        for at in range(4, len(padded[i])):
            for length in range(5):
                followers[padded[i][at - length:at]][padded[i][at]] += 1

    def chance(data: bytes, at: int) -> float:
        total, excluded = 0.0, set()
        for length in range(4, -1, -1):
            seen = followers.get(data[at - length:at], {})
            left = {byte: n for byte, n in seen.items() if byte not in excluded}
            whole = sum(left.values()) + len(left)
            if data[at] in left:
                return total + math.log10(left[data[at]] / whole)
            total += math.log10(len(left) / whole) if left else 0.0
            excluded |= set(seen)
        return total - math.log10(256 - len(excluded))

    for row in queries.text_probabilities(spark, folder).collect():
        data = padded[row["doc_id"]]
        assert row["held_out"] == (fold(row["doc_id"], 7) == 2)
        assert row["score"] == pytest.approx(sum(chance(data, at) for at in range(4, len(data))), rel=1e-4)


def test_documents_like_trusted_match_plain_counts(spark, folder):
    def buckets(words: list[str]) -> list[int]:
        codes = [xxhash.xxh3_64_intdigest(word.encode()) for word in words]
        pairs = [(a * 0x9E3779B97F4A7C15 + b) * 0xD6E8FEB86659FD93 % 2**64 >> 40 for a, b in zip(codes, codes[1:])]
        return [code % BUCKETS for code in codes + pairs]

    grams = {i: buckets(words_of(value)) for i, value in TEXTS.items()}
    every = Counter(bucket for own in grams.values() for bucket in own)
    good = Counter(bucket for i, own in grams.items() if LABELS.get(i) for bucket in own)
    shift = math.log((every.total() + BUCKETS) / (good.total() + BUCKETS))
    verdicts = set()
    for row in queries.documents_like_trusted(spark, folder).collect():
        value, own = TEXTS[row["doc_id"]] or "", grams[row["doc_id"]]
        lines = value.split("\n")
        assert row["n_symbols"] == sum(value.count(symbol) for symbol in "#*$%&|<>")
        assert row["n_dup_lines"] == sum(bool(words_of(line)) and line in lines[:at] for at, line in enumerate(lines))
        ratio = sum(math.log((good[bucket] + 1) / (every[bucket] + 1)) + shift for bucket in own) / max(1, len(own))
        assert row["ratio"] == pytest.approx(ratio, abs=1e-9)
        assert row["kept"] == (not row["base_failed"] and ratio >= LEAST_RATIO)
        verdicts.add((row["base_failed"], row["kept"]))
    assert {(True, False), (False, True)} <= verdicts


def test_secrets_in_documents_match_the_stated_forms(spark, folder):
    lower = {code: code + 32 for code in range(65, 91)}  # A-Z only, so places stay the same
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
    totals = Counter()
    for row in queries.secrets_in_documents(spark, folder).collect():
        value = TEXTS[row["doc_id"]] or ""
        found = [(m.start(), 0, m.end()) for m in assign.finditer(value.translate(lower)) if len(m[1]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", value) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", value) if len(m[0]) >= 24]
        base = [f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(found)]
        kinds = Counter(kind for _, kind, _ in found)
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == (kinds[0], kinds[1], kinds[2])
        assert row["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [span for span in row["spans"].split(",") if span and not span.startswith("entropy")] == base
        totals += kinds
    assert min(totals[kind] for kind in range(3)) > 0

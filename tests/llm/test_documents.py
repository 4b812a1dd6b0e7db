"""Document operators against plain Python on small tables with odd rows.

All texts are made up for the tests, credentials included.
"""

import json
import math
import random
import re
import tracemalloc
import weakref
import zlib
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import mixed_documents, packed_documents
from veeduria.llm import packing
from veeduria.llm.language_model import CHARS_AT_ONCE, ORDER, Trie, byte_grams, language_scores
from veeduria.llm.mixing import WHOLE, exact_shares, mixed_order, schedule
from veeduria.llm.near_duplicates import near_duplicates, shingle_sets, split_groups
from veeduria.llm.packing import pack, pack_documents, pack_in_order, plan
from veeduria.llm.quality_model import fitted, quality
from veeduria.llm.quality_rules import measured, quality_rules
from veeduria.llm.secrets import highest_entropy, masked, secret_spans, spans
from veeduria.llm.tiles import dealt
from veeduria.llm.token_files import pack_numbers, read_token_files, unpack_numbers, write_token_files
from veeduria.llm.tokens import encoder, tokenizer_json

TOKENIZER = tokenizer_json()
SCHEMA = "doc_id long, text string, source string, score double, word string, position string"
rng = random.Random(5)
WORDS = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 9))) for _ in range(900)]
BASE = rng.choices(WORDS, k=300)


def edited(times: int) -> str:
    words = list(BASE)
    for at in rng.sample(range(300), times):
        words[at] = rng.choice(WORDS)
    return " ".join(words)


TEXTS = [None, "", " \n\t ", "one two", "One  TWO", "É é", "a b c d e", "a b c d f", " ".join(BASE), " ".join(BASE).upper(),
         *(edited(n) for n in range(0, 30, 2)), "same words " * 300, "x" * 9000, "don't\r\n\r\n<b>1,5</b>\x00   ﬁ",
         " ".join(rng.choices(WORDS, k=9000)), *(" ".join(rng.choices(WORDS, k=80)) for _ in range(12))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i + 1, text, [None, "a", "b"][i % 3], 0.5, "clash", "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_str(TOKENIZER)
    return {3 * i + 1: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4") for i, text in enumerate(TEXTS)}


def test_packed_pieces_hold_every_token_once(docs, empty, ids):
    rows = pack_documents(docs, TOKENIZER, with_ids=True).toPandas().sort_values(["sequence_id", "offset"])
    for doc_id, own in rows.sort_values("start").groupby("doc_id"):
        assert np.array_equal(np.concatenate(own["ids"].to_list()), ids[doc_id]) and (own["doc_tokens"] == len(ids[doc_id])).all()
    assert set(rows["doc_id"]) == set(ids)
    for _, own in rows.groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 4096
    assert pack_documents(empty, TOKENIZER).count() == 0


def test_packed_sequences_follow_the_mix(spark, empty):
    texts = {"a": "one two three " * 90, "b": "four five " * 200, None: "six " * 700}
    rows = [(i, texts[source], source) for i, source in enumerate(rng.choices(["a", "b", None], (6, 3, 1), k=900))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixed_documents(spark, docs, "").cache()
    packed = packed_documents(spark, mixed, "").toPandas().sort_values(["sequence_id", "offset"])
    order = [row["doc_id"] for row in mixed.orderBy("position").collect()]
    assert sorted(packed["doc_id"]) == sorted(order) and packed.groupby("sequence_id")["length"].sum().max() <= 4096
    assert sorted(set(packed["sequence_id"])) == list(range(packed["sequence_id"].max() + 1))
    turned = mixed.withColumn("position", -F.col("position"))
    assert packed_documents(spark, turned, "").toPandas().sort_values(["sequence_id", "offset"])["doc_id"].tolist() != packed["doc_id"].tolist()
    # in small sections every document stays near its place in the mix
    parts = packed[["doc_id", "start", "length"]]
    near = pack_in_order(spark.createDataFrame(parts), mixed, section=60).toPandas().sort_values(["sequence_id", "offset"])
    place = {doc_id: at for at, doc_id in enumerate(order)}
    assert np.abs(near["doc_id"].map(place).to_numpy() - np.arange(len(near))).max() < 150
    assert packed_documents(spark, mixed_documents(spark, empty, ""), "").count() == 0


def test_stored_pieces_are_read_a_few_rows_at_a_time(spark, monkeypatch):
    kept = []

    def keep(*args, plain=packing.stored, **options):
        kept.append(plain(*args, **options))
        return kept[-1]

    monkeypatch.setattr(packing, "stored", keep)
    parts = spark.range(0, 3000, 1, 1).selectExpr("id doc_id", "0L start", "id % 9 + 1 length")
    for packed in (pack(parts), pack_in_order(parts, parts.selectExpr("doc_id", "doc_id position"))):
        assert packed.count() == 3000
    pieces = [table for table in kept if table.columns == parts.columns]
    assert len(pieces) == 2
    for table in pieces:
        stored = pq.ParquetFile(urlparse(table.inputFiles()[0]).path).metadata
        assert stored.num_rows == 3000 and max(stored.row_group(at).num_rows for at in range(stored.num_row_groups)) <= 256


def test_very_short_texts_leave_little_padding(spark):
    lengths = np.random.default_rng(4).integers(3, 20, 20_000)
    parts = spark.createDataFrame([(i, 0, int(n)) for i, n in enumerate(lengths)], "doc_id long, start long, length long").cache()
    order = parts.select("doc_id", F.col("doc_id").alias("position"))
    for packed in (pack(parts), pack_in_order(parts, order)):
        rows = packed.toPandas().sort_values(["sequence_id", "offset"])
        assert sorted(rows["doc_id"]) == list(range(len(lengths))) and (rows.set_index("doc_id")["length"].sort_index() == lengths).all()
        assert (rows["offset"] == rows.groupby("sequence_id")["length"].cumsum() - rows["length"]).all()
        sizes = rows.groupby("sequence_id")["length"].sum()
        assert sizes.max() <= 4096 and sizes.sum() > 0.97 * 4096 * len(sizes)


def test_remembered_words_are_freed_after_a_task():
    encode = encoder(TOKENIZER)
    encode("one two")
    words = weakref.ref(encode.words)
    del encode
    assert words() is None


def test_many_texts_get_the_ids_of_the_library():
    # made up for the test: accents apart from their letters, special tokens, other scripts and blanks
    odd = ["", " ", "\n\n", "A\u030a H\u0331 e\u0301t\u00e9", "a<|endoftext|>b <|ENDOFTEXT|>", "don't, WE'LL! (x).", "\u0395\u03a3 \u0130I \u01c5", "a\tb\r\u00a0c\u2028d", "7up, 3.14", "x" * 500, "``\u00c9T\u00c9'' \u00d7\u00f7", "\U0001f600.", "one" * 30 + " one."]
    plain = json.loads(TOKENIZER) | {"normalizer": None}  # tells upper from lower case, so words are no longer enough
    for tokenizer, by_word in ((TOKENIZER, True), (json.dumps(plain), False)):
        encode, library = encoder(tokenizer), Tokenizer.from_str(tokenizer)
        assert encode.by_word == by_word
        for texts in ([*TEXTS, *odd], odd[:1], []):
            texts = [text or "" for text in texts]
            ids, ends = encode.all(texts)
            own = [library.encode(text, add_special_tokens=False).ids for text in texts]
            assert ids.tolist() == [i for part in own for i in part] and ends.tolist() == np.cumsum([len(part) for part in own], dtype=int).tolist()


def test_words_of_many_texts_are_encoded_once():
    encode, calls = encoder(TOKENIZER), []
    encode.words.clear()
    encode.words.tokenize = lambda word, plain=encode.words.tokenize: calls.append(word) or plain(word)
    for _ in range(2):
        encode.all(["Harbour lantern, harbour", "LANTERN! (harbour) harbour.", "Harbour... lantern; lantern"])
    assert sorted(calls) == ["harbour", "lantern"]


def test_short_texts_in_order_share_a_section(spark):
    # in sections of 8192 pieces, each would end in a sequence of its own that is nearly empty
    parts = spark.range(20_480).selectExpr("id AS doc_id", "0L AS start", "2L AS length")
    packed = pack_in_order(parts, parts.selectExpr("doc_id", "doc_id AS position"))
    assert packed.select("sequence_id").distinct().count() == 10


def test_counting_a_batch_of_texts_takes_little_memory():
    tracemalloc.start()
    byte_grams([b"x" * CHARS_AT_ONCE])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64_000_000


def test_plan_covers_the_histogram_with_little_padding():
    histogram = np.bincount(np.minimum(64, np.random.default_rng(2).geometric(0.08, 5000)), minlength=65)[1:]
    used = plan(histogram)
    assert (sum(times * counts for times, counts in used) == histogram).all()
    sizes = np.arange(1, 65)
    assert all(counts @ sizes <= 64 for _, counts in used)
    assert histogram @ sizes / 64 / sum(times for times, _ in used) > 0.99


def test_token_files_round_trip(spark, docs, empty, ids, tmp_path):
    write_token_files(docs, f"{tmp_path}/a", TOKENIZER)
    start = 0
    for row in sorted(read_token_files(spark, f"{tmp_path}/a", with_ids=True).collect(), key=lambda r: r["doc_id"]):
        own = ids.pop(row["doc_id"])
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(own), zlib.crc32(own.tobytes())) and row["ids"] == own.tolist()
        start += len(own)
    assert not ids
    write_token_files(empty, f"{tmp_path}/b", TOKENIZER)
    assert read_token_files(spark, f"{tmp_path}/b").count() == 0


def test_numbers_of_every_width_round_trip():
    numbers = np.array([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], "<u4")
    for count in range(len(numbers) + 1):
        assert np.array_equal(unpack_numbers(*pack_numbers(numbers[:count]), count), numbers[:count])


@pytest.mark.parametrize("block", [3, 512])
def test_near_duplicates_match_all_pairs(docs, empty, block):
    sets, found = {}, {}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().lower().split()
        sets[3 * i + 1] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:  # labels spread until nothing changes
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    for row in near_duplicates(docs, block).collect():
        found[row["doc_id"]] = (row["n_shingles"], row["component_id"])
    assert found == {i: (len(sets[i]), component[i]) for i in sets}
    assert near_duplicates(empty, block).count() == 0


def test_pages_that_share_only_a_template_part(spark):
    template = " ".join(rng.choices(WORDS, k=80))
    texts = [f"{template} {' '.join(rng.choices(WORDS, k=80))}" for _ in range(3000)]
    texts += [text + " more" for text in texts[:20]]
    rows = [(at, 0, grams.tobytes()) for at, grams in shingle_sets(texts)] + [(9000, 9000, b"12345678"), (9001, 9000, b"87654321")]
    full = spark.createDataFrame(rows, "doc_id long, group long, grams binary").cache()
    groups = split_groups(full, 512).groupBy("group").agg(F.sort_array(F.collect_list("doc_id")).alias("ids")).collect()
    assert sorted(row["ids"] for row in groups) == [*([at, 3000 + at] for at in range(20)), [9000, 9001]]


def test_no_task_loads_more_than_two_blocks_of_a_large_group(spark):
    members = spark.range(4000).select("id", F.when(F.col("id") < 3900, 0).otherwise(F.col("id")).alias("group")).cache()
    rows = dealt(members, ["group"], "id", block=100, rows_per_task=1000)
    loaded = rows.groupBy("_task").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("_tile").alias("tiles")).toPandas()
    assert len(rows.where("group = 0").select("_tile").distinct().collect()) == 39 * 40 // 2
    assert loaded["n"].max() < 300 and loaded["n"].sum() == 3900 * 39 + 100  # blocks are dealt by a hash


def test_language_scores(docs, empty):
    rows = {row["doc_id"]: row for row in language_scores(docs, docs.where("doc_id % 2 = 0")).collect()}
    tokens = {3 * i + 1: [*(text or "").encode().lower().split(), None] for i, text in enumerate(TEXTS)}
    counts = Counter(token for i, own in tokens.items() if i % 2 == 0 for token in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in own)
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert rows[i]["base_score"] == pytest.approx(base) and rows[i]["score"] < 0
    assert len(rows) == len(TEXTS) and language_scores(empty, empty).count() == 0
    untrained = {row["doc_id"]: row["score"] for row in language_scores(docs, empty).collect()}
    assert untrained[4] == pytest.approx(-math.log10(256))


@pytest.mark.parametrize("most", [40, 1 << 20])
def test_the_byte_model_keeps_every_gram_whatever_a_worker_holds(docs, most):
    encoded = {3 * i + 1: (text or "").encode() for i, text in enumerate(TEXTS)}
    trie = Trie(*np.unique(byte_grams([text for i, text in encoded.items() if i % 2 == 0])[0], return_counts=True))
    for row in language_scores(docs, docs.where("doc_id % 2 = 0"), most_grams=most).collect():
        assert row["score"] == pytest.approx(trie.by_levels(byte_grams([encoded[row["doc_id"]]])[0]).sum(), rel=1e-5)


def test_next_byte_chances_sum_to_one():
    trie = Trie(*np.unique(byte_grams([(text or "").encode() for text in TEXTS[:12]])[0], return_counts=True))
    for context in (b"\xff" * ORDER, b"a b ", b"zzzz", b"zz a"):
        keys = np.uint64(int.from_bytes(context, "big") << 8) + np.arange(256, dtype=np.uint64)
        assert (10 ** trie.by_levels(keys)).sum() == pytest.approx(1)


def test_quality_model_tells_junk_from_text(spark, empty):
    junk = lambda: " ".join(word.upper() + "!!" for word in rng.choices(WORDS, k=60))
    good = lambda: " ".join(rng.choices(WORDS, k=60)) + "."
    docs = spark.createDataFrame([(i, junk() if i % 4 == 0 else good()) for i in range(400)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(201, None)], "doc_id long, quality int")
    scores = {row["doc_id"]: row["score"] for row in docs.select("doc_id", quality(fitted(docs, labels)).alias("score")).collect()}
    right = sum((scores[i] >= 0.7) == (i % 4 > 0) for i in range(200, 400))  # none of these labels was learnt
    assert right >= 196 and 0 <= scores[900] == scores[901] <= 1
    assert empty.select(quality(fitted(empty, labels))).count() == 0


def test_quality_rules_measure_and_judge(docs, empty, spark):
    rows = {row["doc_id"]: row for row in quality_rules(docs, docs.where("doc_id > 60").select("doc_id")).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        times, covered = Counter(zip(words, words[1:], words[2:])), set()
        for j in range(len(words) - 2):
            covered |= {j, j + 1, j + 2} if times[tuple(words[j:j + 3])] > 1 else set()
        row = rows[3 * i + 1]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words)) and not (row["base_failed"] and row["kept"])
    assert quality_rules(empty, empty).count() == 0


def test_words_with_large_numbers_do_not_repeat_by_chance():
    assert measured(b"", np.array([0, 1 << 21, 5, 1, 0, 5]))[4] == 0
    assert measured(b"", np.array([7, 1 << 30, 5, 7, 1 << 30, 5]))[4] == 6


def test_secrets(spark):
    key = "q7Zp0LmX2vB9sK4tR8wY1nC6"  # made up
    text = f"é token = 'abc123' secret=no AKIA{'A1' * 8} {'0f' * 12} {key} {'0' * 12}-not {WORDS[0] * 30}"
    found = {text[start:end]: kind for start, kind, end in spans(text)}
    assert found == {"token = 'abc123": 0, f"AKIA{'A1' * 8}": 1, "0f" * 12: 2, key: 3}
    assert key not in masked(text) and masked("plain text") == "plain text"
    assert spans("id 123e4567-e89b-12d3-a456-426614174000") == []
    run = "aab1" * 6 + key
    direct = max(-sum(n / 20 * math.log2(n / 20) for n in Counter(run[i:i + 20]).values()) for i in range(len(run) - 19))
    assert highest_entropy(run) == pytest.approx(direct)
    rows = secret_spans(spark.createDataFrame([(1, None), (2, text)], "doc_id long, text string")).collect()
    assert [(r["n_assign"], r["n_access"], r["n_hex"]) for r in sorted(rows)] == [(0, 0, 0), (1, 1, 1)]


def test_secrets_that_only_begin_with_a_known_form_are_masked_whole():
    # made up
    pair = f"AKIA{'B2' * 8}/wJ4lrXUtnF9EMI7K2MDENGbPxRf1CYzEq8Lk0ZvT"
    parts = "9f86d081884c7d659a2feaa0c55ad015-a3bf4f1b-2b0b822c"
    assert masked(f"use {pair} or {parts} now") == "use [secret] or [secret] now"
    assert [kind for _, kind, _ in spans(parts[:32])] == [2]


def test_random_keys_of_any_characters_are_secrets():
    letters = "abcdefghijklmnopqrstuvwxyz"
    for characters in (letters, letters + letters.upper(), letters + letters.upper() + "/_-", "0123456789"):
        keys = ["".join(rng.choices(characters, k=32)) for _ in range(300)]  # made up
        assert sum(bool(spans(key)) for key in keys) >= 294
    for plain in ("/usr/local/share/documentation/index", "internationalization_of_strings", "Donaudampfschifffahrtsgesellschaft",
                  "978-3-16-148410-0-12345", "ProductID_2024-01-15_final_version3", "Krzysztof_Szczebrzeszynski", "averyveryverylongwordwithoutspaces", "home/users/settings/2024", "-" * 40, "12345678901234567890"):
        assert spans(plain) == []


@pytest.mark.parametrize("weights", [[5.0, 1.3, 0.2, 0.01], [0.5, *[0.0625] * 8], [0.5, *[0.5 / 12_000] * 12_000], [3.0], [0.9**i for i in range(60)]])
def test_mix_stays_within_one_block_of_its_exact_weights(weights):
    shares = exact_shares(weights)
    assert sum(shares) == WHOLE and min(shares) > 0
    order = schedule(shares, 50_000)
    passed = np.arange(1, len(order) + 1)
    for source in {*range(min(len(weights), 40)), len(weights) - 1}:
        assert np.abs(np.cumsum(order == source) - passed * (weights[source] / sum(weights))).max() < 1 + 1e-6


def test_blocks_keep_the_shares(spark):
    rows = [(i, "a" if i % 10 < 6 else "b" if i % 10 < 9 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    weights = {"a": 0.6, "b": 0.3, None: 0.1}
    order = [row["source"] for row in mixed_order(docs, weights, slots=300).orderBy("position").collect()]
    for name, weight in weights.items():
        held = np.cumsum([source == name for source in order])
        assert held[-1] == 3000 * weight and np.abs(held - np.arange(1, 3001) * weight).max() <= 20  # blocks of ten
    with pytest.raises(ValueError, match="without a weight"):
        mixed_order(docs, {"a": 1, "b": 1})


def test_mixed_order_keeps_every_document(docs, empty):
    rows = sorted(mixed_order(docs, {None: 1, "a": 1, "b": 2}).collect(), key=lambda row: row["position"])
    assert len({row["position"] for row in rows}) == len({row["doc_id"] for row in rows}) == len(rows) == len(TEXTS)
    assert [sum(row["source"] == name for row in rows[:12]) for name in (None, "a", "b")] == [3, 3, 6]
    assert mixed_order(empty, {}).count() == 0

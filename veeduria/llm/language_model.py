"""Scores texts with prediction by partial matching over bytes, and with a word baseline.

The model is a trie of byte contexts, up to four bytes long, with the bytes that followed
them in the training texts. A byte is predicted by the longest context that has been
followed by it. Each longer context that has not must first be escaped: its escape chance is
the number of different bytes that followed it over that number plus its count. Bytes of an
escaped context are excluded from the shorter ones, since they would have been coded there.
What no context has seen is uniform over the bytes left.

The trie is counted over all training texts and keeps every n-gram. While it has at most
``MOST_GRAMS`` of the longest ones, each worker holds all of it. A larger one stays a stored
table: workers hold the chances of its most common n-grams, and those of the others are worked
out where their contexts are and joined, with the same result. Texts begin and end with a byte
that UTF-8 never uses; its end is predicted like any other byte.

The baseline is a unigram model over words with add-one smoothing. Its vocabulary grows
with the corpus, so counts of all but the most common words stay distributed and are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veeduria.llm.texts import hashes, numbered_words, pieces, text_or_empty
from veeduria.session import stored

ORDER = 4
MOST_GRAMS = 1 << 20
COMMON_WORDS = 1 << 16
EDGE = b"\xff"
SLOT_BITS = 22
GRAMS_PER_TASK = 200_000
CHARS_AT_ONCE = 1_000_000  # scoring takes over a hundred bytes of memory per character


def byte_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every text, and its end, as a number that spells its context and itself;
    and where each text starts."""
    data = np.frombuffer(b"".join(EDGE * ORDER + text + EDGE for text in texts), np.uint8).astype(np.uint64)
    sizes = np.array([len(text) + ORDER + 1 for text in texts])
    starts = np.cumsum(sizes) - sizes
    grams = data.copy()
    for back in range(1, ORDER + 1):
        grams[back:] |= data[:-back] << np.uint64(8 * back)
    real = np.ones(len(grams), bool)
    real[(starts[:, None] + np.arange(ORDER)).ravel()] = False
    return grams[real], starts - ORDER * np.arange(len(texts))


def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their times."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(times[order], first) if len(keys) else times


class Common:
    """Chances of common n-grams, each found in one step."""

    def __init__(self, keys: np.ndarray, chances: np.ndarray):
        """``keys`` are given with the most common last; of those that fall together it stays."""
        self.keys = np.zeros(1 << SLOT_BITS, np.uint64)
        self.chances = np.full(1 << SLOT_BITS, np.nan, np.float32)
        slots = self.slots(keys)
        self.keys[slots] = keys
        held = self.keys[slots] == keys
        self.chances[slots[held]] = chances[held]

    @staticmethod
    def slots(keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The chance of each key, or NaN."""
        slots = self.slots(keys)
        return np.where(self.keys[slots] == keys, self.chances[slots], np.nan).astype(np.float64)


class Trie:
    """Next-byte chances from the counts of n-grams of ``ORDER + 1`` bytes.

    A part of the n-grams will do for keys whose last two context bytes are those of no other
    n-gram, if ``short`` has the n-grams of two bytes, and their counts, of all of them.
    """

    def __init__(self, grams: np.ndarray, times: np.ndarray, short: tuple[np.ndarray, np.ndarray] | None = None):
        self.levels = []
        lower = None
        grams, times = summed(grams.astype(np.uint64), times.astype(np.float64))
        by_length = [(grams, times)]
        for length in range(ORDER, 0, -1):
            shorter = summed(by_length[-1][0] & np.uint64((1 << 8 * length) - 1), by_length[-1][1])
            by_length.append(short if short and length == 2 else shorter)
        for grams, times in reversed(by_length):
            contexts, first = np.unique(grams >> np.uint64(8), return_index=True)
            total = np.add.reduceat(times, first) if len(first) else np.zeros(0)
            kinds = np.diff(np.r_[first, len(grams)]).astype(float)
            barred = np.zeros(len(total))  # what this context's bytes count in the next shorter one
            if lower is not None and len(first):
                mask = np.uint64((1 << 8 * len(self.levels)) - 1)
                barred = np.add.reduceat(lower[1][np.searchsorted(lower[0], grams & mask)], first)
            self.levels.append((grams, times, contexts, total, kinds, barred))
            lower = (grams, times)

    def common(self) -> Common:
        keys = self.levels[-1][0][np.argsort(self.levels[-1][1], kind="stable")]
        return Common(keys, self.by_levels(keys))

    def by_levels(self, keys: np.ndarray) -> np.ndarray:
        """log10 of the chance of each key's last byte after its other ones."""
        chance = np.zeros(len(keys))
        waiting = np.ones(len(keys), bool)
        barred_times, barred_kinds = np.zeros(len(keys)), np.zeros(len(keys))
        for length in range(ORDER, -1, -1):
            grams, times, contexts, total, kinds, barred = self.levels[length]
            if not len(grams):
                continue
            own = keys & np.uint64((1 << 8 * (length + 1)) - 1)
            at = np.minimum(np.searchsorted(contexts, own >> np.uint64(8)), len(contexts) - 1)
            met = contexts[at] == own >> np.uint64(8)
            gram = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            found = waiting & (grams[gram] == own)
            left_kinds = kinds[at] - barred_kinds
            whole = total[at] - barred_times + left_kinds
            chance[found] += np.log10(times[gram[found]] / whole[found])
            waiting &= ~found
            escaped = waiting & met & (left_kinds > 0)
            chance[escaped] += np.log10(left_kinds[escaped] / whole[escaped])
            barred_times, barred_kinds = np.where(met, barred[at], 0.0), np.where(met, kinds[at], 0.0)
        return chance - waiting * np.log10(np.maximum(1.0, 256 - barred_kinds))


def counted(docs: DataFrame, keys_of, name: str) -> DataFrame:
    """Counts of the keys that ``keys_of(texts)`` finds, summed in each task before the shuffle."""

    def counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for frame in pieces(frames, chars=CHARS_AT_ONCE):
            more, more_times = keys_of([text.encode() for text in frame["text"]])
            keys, times = summed(np.concatenate([keys, more]), np.concatenate([times, more_times]))
        yield pd.DataFrame({name: keys.view(np.int64), "times": times})

    return docs.select(text_or_empty()).mapInPandas(counts, f"{name} long, times long").groupBy(name).agg(F.sum("times").alias("times"))


def common_chances(grams: DataFrame, most: int) -> Common:
    """Chances of the ``most`` common n-grams; each has followed its whole context, so none is escaped."""
    context = F.shiftright("gram", 8)
    contexts = grams.groupBy(context.alias("context")).agg(F.sum("times").alias("total"), F.count(F.lit(1)).alias("kinds"))
    kept = grams.orderBy(F.desc("times"), "gram").limit(most).withColumn("context", context).join(contexts, "context").toPandas()
    kept = kept.sort_values(["times", "gram"])
    return Common(kept["gram"].to_numpy(np.int64).view(np.uint64), np.log10(kept["times"] / (kept["total"] + kept["kinds"])).to_numpy())


def rare_chances(grams: DataFrame, wanted: DataFrame) -> DataFrame:
    """``gram, chance`` for the distinct n-grams ``wanted``, met in training or not.

    N-grams are dealt by the last two bytes of their contexts, so all longer contexts are
    complete in one task; shorter ones have at most 65,536 n-grams and go to every task.
    """
    short = grams.groupBy(F.col("gram").bitwiseAND(0xFFFF).alias("gram")).agg(F.sum("times").alias("times")).toPandas().sort_values("gram")
    short = short["gram"].to_numpy(np.int64).view(np.uint64), short["times"].to_numpy(np.float64)
    tasks = -(-(grams.count() + wanted.count()) // GRAMS_PER_TASK) or 1
    task = F.pmod(F.xxhash64(F.shiftright("gram", 8).bitwiseAND(0xFFFF)), F.lit(tasks)).alias("task")

    def chances(keys: pd.DataFrame, seen: pd.DataFrame) -> pd.DataFrame:
        trie = Trie(seen["gram"].to_numpy(np.int64).view(np.uint64), seen["times"].to_numpy(np.int64), short)
        return pd.DataFrame({"gram": keys["gram"], "chance": trie.by_levels(keys["gram"].to_numpy(np.int64).view(np.uint64))})

    return (wanted.select("gram", task).groupBy("task").cogroup(grams.select("gram", "times", task).groupBy("task"))
            .applyInPandas(chances, "gram long, chance double"))


def word_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the words, with only A-Z in lower case, and of an end per text (an empty word)."""
    ids, _, words = numbered_words([text.lower() for text in texts])
    return np.append(hashes(words), hashes([b""])), np.append(np.bincount(ids, minlength=len(words)), len(texts))


def language_scores(docs: DataFrame, training: DataFrame, most_grams: int = MOST_GRAMS) -> DataFrame:
    """One row per document of ``docs``, scored by models of all texts of ``training``.

    Returns ``doc_id, n_tokens`` (words and one end), ``n_known`` (tokens met in training),
    ``train_tokens, base_score`` (word baseline) and ``score`` (byte model), both the log10
    probability of the whole text. Null texts are empty, and have an end. With no training
    text every byte is equally likely. ``most_grams`` limits what a worker holds, not the model.
    """
    spark = docs.sparkSession
    grams = stored(counted(training, lambda texts: np.unique(byte_grams(texts)[0], return_counts=True), "gram"), "gram-counts")
    trie = None
    if grams.count() <= most_grams:
        held = grams.toPandas()
        trie = Trie(held["gram"].to_numpy(np.int64).view(np.uint64), held["times"].to_numpy(np.int64))
    model = spark.sparkContext.broadcast((trie.common() if trie else common_chances(grams, most_grams), trie))
    counts = stored(counted(training, word_counts, "word"), "word-counts")
    seen, different = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count(F.lit(1))).first()
    common = counts.orderBy(F.desc("times"), "word").limit(COMMON_WORDS).toPandas().sort_values("word")
    common_keys, common_times = common["word"].to_numpy(np.int64), common["times"].to_numpy(np.float64)
    columns = ["doc_id", "word", "times", "n_tokens", "n_known", "base", "score", "gram"]
    whole = {name: "Int64" for name in ("word", "times", "n_tokens", "n_known", "gram")}

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row per document with what common words and n-grams give, and a row per other one in it."""
        common, trie = model.value
        for frame in pieces(frames, chars=CHARS_AT_ONCE):
            texts = [text.encode() for text in frame["text"]]
            ids, ends, words = numbered_words([text.lower() for text in texts])
            ids, ends, words = np.insert(ids, ends, len(words)), ends + np.arange(1, len(texts) + 1), [*words, b""]
            keys = hashes(words).view(np.int64)
            at = np.minimum(np.searchsorted(common_keys, keys), max(0, len(common_keys) - 1))
            known = common_keys[at] == keys if len(common_keys) else np.zeros(len(keys), bool)
            gain = np.where(known, np.log10(common_times[at] + 1), 0.0) if len(common_keys) else np.zeros(len(keys))
            lengths = np.diff(ends, prepend=0)
            starts = ends - lengths
            doc = np.repeat(np.arange(len(texts)), lengths)
            grams, first = byte_grams(texts)
            chance = common.look_up(grams)
            other = np.flatnonzero(np.isnan(chance))
            distinct, same = np.unique(grams[other], return_inverse=True)
            chance[other] = trie.by_levels(distinct)[same] if trie else 0.0
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_tokens": lengths, "n_known": np.add.reduceat(known[ids].astype(np.int64), starts),
                                "base": np.add.reduceat(gain[ids], starts), "score": np.add.reduceat(chance, first)}).reindex(columns=columns).astype(whole)
            rare = ~known[ids]
            pair, times = np.unique(doc[rare] * len(words) + ids[rare], return_counts=True)
            yield (pd.DataFrame({"doc_id": frame["doc_id"].to_numpy()[pair // len(words)], "word": keys[pair % len(words)], "times": times})
                   .reindex(columns=columns).astype(whole))
            if not trie:
                pair, times = np.unique((np.searchsorted(first, other, "right") - 1) * len(distinct) + same, return_counts=True)
                yield (pd.DataFrame({"doc_id": frame["doc_id"].to_numpy()[pair // max(1, len(distinct))], "times": times,
                                     "gram": distinct.view(np.int64)[pair % max(1, len(distinct))]}).reindex(columns=columns).astype(whole))

    rows = docs.select("doc_id", text_or_empty()).mapInPandas(
        look_up, "doc_id long, word long, times long, n_tokens long, n_known long, base double, score double, gram long")
    if not trie:
        rows = stored(rows, "looked-up")
        other = rows.where("gram is not null").select("doc_id", "gram", "times")
        chances = stored(rare_chances(grams, other.select("gram").distinct()), "chances")
        other = other.join(chances, "gram").groupBy("doc_id").agg(F.sum(F.col("times") * F.col("chance")).alias("score"))
        rows = rows.where("gram is null").unionByName(other, allowMissingColumns=True)
    # a document's own row has no word: dealt by its id instead, and matched by nothing
    rows = rows.withColumn("key", F.coalesce("word", F.xxhash64("doc_id")))
    counts = counts.select(F.col("word").alias("key"), F.col("times").alias("seen"))
    met = F.when(F.col("word").isNotNull(), F.col("seen"))
    sums = (rows.join(counts, "key", "left").groupBy("doc_id")
            .agg(F.sum("n_tokens").alias("n_tokens"), F.sum(F.coalesce("n_known", F.when(met.isNotNull(), F.col("times")), F.lit(0))).alias("n_known"),
                 F.sum(F.coalesce("base", F.col("times") * F.log10(met + 1), F.lit(0.0))).alias("base"), F.sum("score").alias("score")))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(seen).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(seen + different + 1)))).alias("base_score"), "score")

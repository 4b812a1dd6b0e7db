"""Links documents whose sets of word 5-grams have a Jaccard similarity of 0.75 or more.

Candidates must agree under several global orders of the tokens at once:

1. Over the whole corpus an order is given by a hash. Two sets with similarity s have the
   same first token under a random order with chance s. A filter asks for the same first
   token under six orders, which sets that merely share a passage hardly ever pass. There
   are seventy such filters, so a pair at the limit is missed once in a million, and a closer
   one far more rarely. Documents that pass a filter together are tied to one of them, not
   to each other, and connected ties form groups.
2. Groups too large for one comparison are split by a further order over all their members:
   rare tokens first. Documents stay together only if they share a token of their prefix (see
   below), so pages that have a template in common, but no text of their own, part here.
3. Inside a group, tokens are ordered by how few of the group's documents hold them, with
   ties broken by two different hashes. Similar sets of sizes n and m share a token among
   the first ``n - ceil(0.75 n) + 1`` and ``m - ceil(0.75 m) + 1`` tokens under any order,
   so pairs must share such a prefix token under both.

Only pairs that pass are verified, by their full sets. Equal sets are compared once, and
large groups are compared in tiles, so neither copies nor near copies meet in one task, and
pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veeduria.llm.texts import broadcast_if_small, hashes, numbered_words, pieces, text_or_empty
from veeduria.llm.tiles import compared, new_pairs, runs, smallest_linked
from veeduria.operators.components import connected_components
from veeduria.session import stored

WORDS = 5
SIMILAR = 75  # hundredths
FILTERS, ORDERS = 70, 6
BLOCK = 512
COUNTERS = 1 << 20

ORDER_FACTORS = np.random.default_rng(0).integers(0, 1 << 31, FILTERS * ORDERS, np.uint32) * np.uint32(2) + np.uint32(1)
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier that spreads bits


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    values = (values ^ np.uint64(seed * 0x632BE59BD9B4E019 % 2**64)) * MIX
    return (values ^ (values >> np.uint64(29))) * MIX


def prefix_length(sizes):
    return sizes + (-SIMILAR * sizes // 100) + 1


def shingle_sets(texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """For each text with words: its position and the hashes of its distinct 5-grams. Fewer
    words form one shorter gram."""
    ids, ends, words = numbered_words([text.encode().lower() for text in texts])  # bytes: only A-Z change
    codes = hashes(words)[ids]
    start = 0
    for at, end in enumerate(ends.tolist()):
        own, start = codes[start:end], end
        if len(own):
            windows = np.lib.stride_tricks.sliding_window_view(own, min(WORDS, len(own)))
            grams = np.full(len(windows), len(own) if len(own) < WORDS else 0, np.uint64)
            for column in windows.T:
                grams = mixed(grams, 1) + column
            yield at, np.unique(mixed(grams, 2))


def filter_keys(grams: np.ndarray) -> np.ndarray:
    """One number per filter that spells the first token under each of its orders."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    first = np.full(len(ORDER_FACTORS), 2**32 - 1, np.uint32)
    for start in range(0, len(short), 256):
        np.minimum(first, (short[start:start + 256, None] * ORDER_FACTORS).min(0), out=first)
    keys = np.arange(FILTERS, dtype=np.uint64)
    for column in first.reshape(FILTERS, ORDERS).T:
        keys = mixed(keys, 3) + column
    return mixed(keys, 4).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: ``n_shingles``, the hash ``shape`` of its whole set and its filter ``keys``
    (both null without words)."""

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames):
            sizes, shapes, keys = np.zeros(len(frame), np.int64), [None] * len(frame), [None] * len(frame)
            for at, grams in shingle_sets(frame["text"]):
                sizes[at], shapes[at], keys[at] = len(grams), xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63, filter_keys(grams)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_shingles": sizes, "shape": pd.array(shapes, "Int64"), "keys": keys})

    return docs.select("doc_id", text_or_empty()).mapInPandas(sign, "doc_id long, n_shingles long, shape long, keys array<long>")


def tied_groups(keys: DataFrame) -> DataFrame:
    """``node, component`` for all documents that have a key in common with another one, where
    ``keys`` holds ``key, doc_id``."""

    def tie(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Ties documents with the same key to the smallest; only that one keeps the key.
        Runs before the shuffle and after it, so a common key is one row per task there."""
        rows = pd.concat(list(frames) or [pd.DataFrame({"key": [], "doc_id": [], "peer": []}, dtype="int64")])
        done, rows = rows[rows["doc_id"] != rows["peer"]], rows[rows["doc_id"] == rows["peer"]]
        rows = rows.sort_values(["key", "doc_id"])
        key, doc = rows["key"].to_numpy(), rows["doc_id"].to_numpy()
        start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, int)
        peer = np.repeat(doc[start], np.diff(np.r_[start, len(key)]))
        yield pd.DataFrame({"key": key[start], "doc_id": doc[start], "peer": doc[start]})
        pairs = pd.DataFrame({"doc_id": doc, "peer": peer})[doc != peer].drop_duplicates()
        yield pd.concat([done, pairs.assign(key=pairs["doc_id"])])

    schema = "key long, doc_id long, peer long"
    own = keys.select("key", "doc_id", F.col("doc_id").alias("peer"))
    ties = own.mapInPandas(tie, schema).repartition("key").mapInPandas(tie, schema)
    groups = connected_components(ties.where("doc_id != peer").select("doc_id", "peer"))
    return groups.unionAll(groups.select("component", "component")).distinct()


def split_groups(full: DataFrame, block: int) -> DataFrame:
    """``full`` (``doc_id, group, grams``) with every group of more than ``block`` documents
    split into those that share a token of their prefixes, rare tokens first. A group is named
    by its smallest document, before and after.

    Similar documents always share such a token, so no link is lost. Tokens are counted in a
    fixed number of counters; those that fall into the same one only look more common.
    """
    large = stored(full.groupBy("group").count().where(F.col("count") > block).select("group"), "large-groups")
    if large.isEmpty():
        return full
    members = full.join(broadcast_if_small(large), "group")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for frame in frames:
            for grams in frame["grams"]:
                total += np.bincount(np.frombuffer(grams, np.uint64) % np.uint64(COUNTERS), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"counter": used, "n": total[used]})

    counted = (members.select("grams").mapInPandas(count, "counter long, n long")
               .groupBy("counter").agg(F.sum("n").alias("n")).toPandas())  # at most COUNTERS rows
    holders = np.zeros(COUNTERS, np.int64)
    holders[counted["counter"]] = counted["n"]

    def prefixes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys = []
            for group, grams in zip(frame["group"], frame["grams"]):
                tokens = np.frombuffer(grams, np.uint64)
                held = holders[tokens % np.uint64(COUNTERS)]
                first = np.lexsort((mixed(tokens, 5), held))[:prefix_length(len(tokens))]
                keys.append(mixed(tokens[first[held[first] > 1]], group).view(np.int64))
            yield pd.DataFrame({"key": np.concatenate(keys), "doc_id": np.repeat(frame["doc_id"].to_numpy(), [len(k) for k in keys])})

    parts = stored(tied_groups(members.mapInPandas(prefixes, "key long, doc_id long"))
                   .select(F.col("node").alias("doc_id"), F.col("component").alias("group")), "groups")
    return (full.join(broadcast_if_small(large), "group", "left_anti").select("doc_id", "group", "grams")
            .unionByName(full.drop("group").join(broadcast_if_small(parts), "doc_id")))


def similar_pairs(sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Of the pairs in a square matrix, those whose sets are similar enough."""
    sizes = np.array([len(s) for s in sets])
    tokens, owner = np.concatenate(sets), runs(sizes)
    _, token, holders = np.unique(tokens, return_inverse=True, return_counts=True)
    pairs = pairs & (100 * np.minimum(sizes[:, None], sizes) >= SIMILAR * np.maximum(sizes[:, None], sizes))
    starts = np.cumsum(sizes) - sizes
    for seed in (3, 4):
        order = np.lexsort((mixed(tokens, seed), holders[token], owner))
        place = np.arange(len(tokens)) - starts[owner]
        chosen = order[place < prefix_length(sizes)[owner]]
        pairs = pairs & (shared(token[chosen], owner[chosen], holders, len(sets)) > 0)
        if not pairs.any():
            return pairs
    left = np.flatnonzero(pairs.any(1))
    inside = np.isin(owner, left)
    common = shared(token[inside], owner[inside], holders, len(sets))
    return pairs & (100 * common >= SIMILAR * (sizes[:, None] + sizes - common))


def shared(token: np.ndarray, owner: np.ndarray, holders: np.ndarray, count: int, width: int = 4096) -> np.ndarray:
    """How many of the given tokens each two of ``count`` sets share."""
    several = holders[token] > 1
    used, token = np.unique(token[several], return_inverse=True)
    owner = owner[several]
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    total = np.zeros((count, count), np.float32)
    for start in range(0, len(used), width):
        low, high = np.searchsorted(token, (start, start + width))
        held = np.zeros((count, min(width, len(used) - start)), np.float32)
        held[owner[low:high], token[low:high] - start] = 1
        total += held @ held.T
    return total.astype(np.int64)


def near_duplicates(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own
    included. Texts without words (or null) have no shingles and link with nothing; fewer than
    five words are one shingle. ``doc_id`` must be unique and not null; other columns of
    ``docs`` are not read. At most two times ``block`` documents are compared at once.
    """
    signed = stored(signatures(docs), "signatures")
    distinct = stored(signed.where("shape is not null").groupBy("shape").agg(F.min(F.struct("doc_id", "keys")).alias("of"))
                      .select("shape", F.col("of.doc_id").alias("doc_id"), F.col("of.keys").alias("keys")), "signatures")
    members = stored(tied_groups(distinct.select(F.explode("keys").alias("key"), "doc_id"))
                     .select(F.col("node").alias("doc_id"), F.col("component").alias("group")), "groups")

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames):
            yield frame[["doc_id", "group"]].assign(grams=[grams.tobytes() for _, grams in shingle_sets(frame["text"])])

    def links(rows: pd.DataFrame, side: np.ndarray | None) -> pd.DataFrame | None:
        ids = rows["doc_id"].to_numpy()
        linked = similar_pairs([np.frombuffer(grams, np.uint64) for grams in rows["grams"]], new_pairs(side, len(rows)))
        lowest = smallest_linked(linked, ids)
        return pd.DataFrame({"a": ids, "b": lowest})[ids != lowest]

    texts = docs.select("doc_id", text_or_empty()).join(broadcast_if_small(members), "doc_id")
    full = stored(texts.mapInPandas(sets, "doc_id long, group long, grams binary"), "shingles")
    close = split_groups(full, block)
    linked = connected_components(compared(close, ["group"], "doc_id", links, "a long, b long", block, rows_per_task=1000))
    classes = stored(distinct.join(linked, distinct["doc_id"] == linked["node"], "left")
                     .select(F.col("shape").alias("same"), F.coalesce("component", "doc_id").alias("component_id")), "classes")
    return (signed.join(classes, signed["shape"] == classes["same"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))

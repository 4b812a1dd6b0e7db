"""Finds the documents that rank highest for each item of a question set, by the words they share.

One pass over the documents builds an inverted index of the items' terms, in blocks of some
thousand documents. The terms are dealt to a few owners, rare ones first. A bundle of items
then visits one owner after the other: per block it carries a score for each document met so
far, and the owner adds what its own terms contribute. Scores are whole numbers, so neither
the order of owners nor that of tasks changes them.

After each owner a document is dropped from a block's bundle only if it can no longer come
among the block's best, even with the most that the remaining terms can add. So the result
is exact, while common words, which nearly all documents hold, add few entries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veeduria.llm.texts import pieces
from veeduria.session import stored

BEST = 10
OWNERS = 4
BLOCK_DOCS = 10_000
BUNDLE_CHARS = 4_000_000  # text of the items that are searched for together
MOST_A_TERM_ADDS = 1_000_000  # times its weight

# Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z is lower-cased.
AS_TERMS = bytes(b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

INDEX = "block long, term int, places binary, counts binary"
BUNDLE = "block long, item int, places binary, scores binary"


def terms_of(text: str | None) -> list[bytes]:
    return text.encode().translate(AS_TERMS).split() if text else []


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def block_rows(block: int, ids: list[np.ndarray], terms: list[np.ndarray]) -> pd.DataFrame:
    """The index rows of one block from its documents' ids and term numbers (0: in no item).

    Row 0 holds the ids and term counts of all documents with a term. The row of a term
    holds the places of its documents in row 0 and how often it occurs there.
    """
    sizes = np.array([len(own) for own in terms], np.int64)
    used = np.flatnonzero(sizes)
    places = np.repeat(np.arange(len(used)), sizes[used])
    numbers = np.concatenate([np.zeros(0, np.int64), *terms])
    known = numbers > 0
    keys, counts = np.unique(numbers[known] << 32 | places[known], return_counts=True)
    term = keys >> 32
    starts = np.flatnonzero(np.diff(term, prepend=0))
    bounds = list(zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]))
    places, counts = (keys & 0xFFFFFFFF).astype(np.int32), counts.astype(np.int32)
    return pd.DataFrame({
        "block": block, "term": np.concatenate([[0], term[starts]]),
        "places": [np.array(ids, np.int64)[used].tobytes(), *(places[a:b].tobytes() for a, b in bounds)],
        "counts": [sizes[used].tobytes(), *(counts[a:b].tobytes() for a, b in bounds)]})


def indexed(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """The inverted index of ``docs`` for the terms of ``vocabulary``."""

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, ids, terms = TaskContext.get().partitionId() << 32, [], []
        for frame in pieces(frames):
            for doc_id, text in zip(frame["doc_id"].tolist(), frame["text"]):
                words = terms_of(text)
                ids.append(doc_id)
                terms.append(np.fromiter(map(vocabulary.get, words, repeat(0)), np.int64, len(words)))
            if len(ids) >= BLOCK_DOCS:
                yield block_rows(block, ids, terms)
                block, ids, terms = block + 1, [], []
        if ids:
            yield block_rows(block, ids, terms)

    return docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInPandas(index, INDEX)


def visited(bundles: DataFrame, postings: DataFrame, weights: dict[int, int], wanted: list[list[tuple[int, int]]], rest: list[int],
            documents: int, total_terms: int, best: int, last: bool) -> DataFrame:
    """``bundles`` after a visit to the owner of ``postings``.

    ``wanted`` lists for every item the owner's terms with how often the item repeats them,
    ``rest`` the most that later owners can add to a document for it. The last owner names
    the documents by id instead of place, and keeps at most ``best`` of a block for an item.
    """

    def visit(held: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        rows = {term: (places, counts) for term, places, counts in own[["term", "places", "counts"]].itertuples(index=False)}
        ids, sizes = (np.frombuffer(x, np.int64) for x in rows.pop(0))
        length = 25 + 75 * sizes * documents // total_terms
        added = {}
        for term, (places, counts) in rows.items():
            at, count = np.frombuffer(places, np.int32), np.frombuffer(counts, np.int32).astype(np.int64)
            added[term] = at, weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[at]))
        before = {item: (places, scores) for item, places, scores in held[["item", "places", "scores"]].itertuples(index=False)}
        out = []
        for item, terms in enumerate(wanted):
            score = np.zeros(len(ids), np.int64)
            if item in before:
                places, scores = before[item]
                score[np.frombuffer(places, np.int32)] = np.frombuffer(scores, np.int64)
            for term, times in terms:
                if term in added:
                    at, more = added[term]
                    score[at] += times * more
            found = np.flatnonzero(score)
            if len(found) > best:
                limit = np.partition(score[found], -best)[-best]
                found = found[score[found] + rest[item] >= limit]
            if last:
                found = found[np.lexsort((ids[found], -score[found]))[:best]]
            if len(found):
                out.append((own["block"][0], item, (ids[found] if last else found.astype(np.int32)).tobytes(), score[found].tobytes()))
        return pd.DataFrame(out, columns=["block", "item", "places", "scores"])

    return bundles.groupBy("block").cogroup(postings.groupBy("block")).applyInPandas(visit, BUNDLE)


def search_bundle(docs: DataFrame, items: pd.DataFrame, best: int, owners: int) -> DataFrame | None:
    """The best documents for one bundle of items, as ``item, doc_id, score, rank``; ``item`` is
    the row in ``items``. None if no item or no document has a term."""
    spark = docs.sparkSession
    texts = [[term for text in own for term in terms_of(text)] for own in items["texts"]]
    vocabulary = {term: number for number, term in enumerate(sorted(set(chain.from_iterable(texts))), 1)}
    if not vocabulary:
        return None
    index = stored(indexed(docs, vocabulary), "search-index")
    # at most a row per term of the bundle
    holding = {row["term"]: row["n"] for row in index.where("term > 0").groupBy("term").agg((F.sum(F.length("places")) / 4).cast("long").alias("n")).collect()}
    sums = index.where("term = 0").mapInPandas(
        lambda frames: (pd.DataFrame({"n": f["counts"].str.len() // 8, "terms": [int(np.frombuffer(c, np.int64).sum()) for c in f["counts"]]}) for f in frames),
        "n long, terms long").agg(F.sum("n"), F.sum("terms")).first()
    if not sums[0]:
        return None
    documents, total_terms = sums
    weights = {term: term_weight(documents, n) for term, n in holding.items()}

    # rare terms first; every owner gets about as many index entries
    order = sorted(holding, key=lambda term: (holding[term], term))
    shares = np.cumsum([holding[term] for term in order])
    owner_of = {term: int(min(owners - 1, (share - 1) * owners // shares[-1])) for term, share in zip(order, shares.tolist())}
    counted = []
    for own in texts:
        numbers, times = np.unique([vocabulary[term] for term in own], return_counts=True)
        counted.append([(term, n) for term, n in zip(numbers.tolist(), times.tolist()) if term in owner_of])
    owned = spark.createDataFrame(pd.DataFrame({"of": list(owner_of), "owner": list(owner_of.values())}, dtype=np.int32), "of int, owner int")
    dealt = index.join(F.broadcast(owned), F.col("term") == F.col("of"), "left")

    bundles = spark.createDataFrame([], BUNDLE)
    for owner in range(owners):
        wanted = [[(term, n) for term, n in own if owner_of[term] == owner] for own in counted]
        rest = [sum(n * weights[term] * MOST_A_TERM_ADDS for term, n in own if owner_of[term] > owner) for own in counted]
        postings = dealt.where((F.col("term") == 0) | (F.col("owner") == owner)).select("block", "term", "places", "counts")
        bundles = visited(bundles, postings, weights, wanted, rest, documents, total_terms, best, owner == owners - 1)

    def opened(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = [np.frombuffer(x, np.int64) for x in frame["places"]]
            yield pd.DataFrame({"item": np.repeat(frame["item"].to_numpy(), [len(x) for x in ids]), "doc_id": np.concatenate([[], *ids]).astype(np.int64),
                                "score": np.frombuffer(b"".join(frame["scores"]), np.int64)})

    first = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    return bundles.mapInPandas(opened, "item int, doc_id long, score long").withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= best)


def ranked_documents(docs: DataFrame, items: DataFrame, best: int = BEST, owners: int = OWNERS, bundle_chars: int = BUNDLE_CHARS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents for each item, the highest score first.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other columns are not
    read. A document's score sums, over the item's terms with repeats, the term's weight
    times a share of a million that grows with how often the document holds the term, less
    so in long documents. Equal scores come by ascending ``doc_id``. Documents that share no
    term with an item are not listed, so an item without known terms has no rows, and empty
    tables give an empty result. Null texts have no terms. Repeated item rows count once, and
    different texts of one ``item_id`` count together.

    Items are searched for in bundles of about ``bundle_chars`` characters; each bundle reads
    the documents once.
    """
    spark = docs.sparkSession
    grouped = items.where("text IS NOT NULL").select("item_id", "text").distinct().groupBy("item_id").agg(F.collect_list("text").alias("texts"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = -(-chars // bundle_chars) or 1
    kind = items.schema["item_id"].dataType
    out = spark.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id long, score long")
    for bundle in range(count):
        own = grouped.where(F.pmod(F.xxhash64("item_id"), F.lit(count)) == bundle).toPandas()
        found = search_bundle(docs, own, best, owners)
        if found is not None:
            names = own[["item_id"]].assign(item=np.arange(len(own), dtype=np.int32))
            names = spark.createDataFrame(names, f"item_id {kind.simpleString()}, item int")
            out = out.unionByName(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return out

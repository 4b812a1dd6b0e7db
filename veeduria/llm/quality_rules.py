"""Keeps documents that read more like trusted texts than like the corpus as a whole.

Words and word pairs are hashed into a fixed number of buckets. Two multinomials over the
buckets, one of trusted documents and one of all documents, give every n-gram a
log-likelihood ratio; a document's score is the mean over its n-grams. A document is kept
if its score reaches a fixed threshold. Plain measures of the text come with the score, and
documents that are too short or mostly repeat themselves fail first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veeduria.llm.texts import broadcast_if_small, hashes, numbered_words, pieces, text_or_empty

BUCKETS = 1 << 17
LEAST_RATIO = -0.2  # natural log; trusted texts lie between -0.05 and 0.2, junk below -0.2
SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


def gram_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers and their ends per text; the bucket of each word and of each word with the next."""
    ids, ends, words = numbered_words(texts)
    codes = hashes(words)[ids]
    pairs = (codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:]) * np.uint64(0xD6E8FEB86659FD93)
    return ids, ends, (codes % np.uint64(BUCKETS)).astype(np.int64), (pairs >> np.uint64(40)).astype(np.int64) % BUCKETS


def bucket_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log-likelihood ratio per bucket, counted over all documents; ``trusted`` holds ``doc_id``."""

    def counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, BUCKETS), np.int64)
        for frame in pieces(frames):
            for row, part in ((0, frame), (1, frame[frame["trusted"]])):
                _, ends, single, pairs = gram_buckets([text.encode() for text in part["text"]])
                inside = np.ones(len(pairs), bool)
                inside[ends[(ends > 0) & (ends < len(single))] - 1] = False
                total[row] += np.bincount(single, minlength=BUCKETS) + np.bincount(pairs[inside], minlength=BUCKETS)
        at = np.flatnonzero(total[0])
        yield pd.DataFrame({"bucket": at, "raw": total[0, at], "trusted": total[1, at]})

    marked = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    texts = docs.select("doc_id", text_or_empty()).join(broadcast_if_small(marked), "doc_id", "left")
    found = (texts.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
             .mapInPandas(counts, "bucket long, raw long, trusted long").groupBy("bucket").agg(F.sum("raw"), F.sum("trusted")).collect())
    total = np.ones((2, BUCKETS))  # one row per bucket at most, whatever the corpus
    for bucket, raw, good in found:
        total[:, bucket] += raw, good
    share = np.log(total / total.sum(1, keepdims=True))
    return share[1] - share[0]


def measured(text: bytes, words: np.ndarray) -> tuple:
    """The plain measures of one text; ``words`` numbers its words, equal words alike."""
    count = len(words)
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    repeated = 0
    if count > 2:
        pairs = np.unique((words[:-2] << 32) | words[1:-1], return_inverse=True)[1]  # numbered, so three words fit in 64 bits
        _, same, times = np.unique((pairs << 32) | words[2:], return_inverse=True, return_counts=True)
        again = np.concatenate([times[same] > 1, [False, False]])
        repeated = int((again | np.roll(again, 1) | np.roll(again, 2)).sum())
    in_words = text.translate(None, SPACES)
    return (count, len(in_words.decode()), len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated,
            count < 50 or 100 * repeated > 50 * count)


def quality_rules(docs: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """One row per document: ``doc_id``, the plain measures, ``base_failed``, ``ratio`` and ``kept``.

    ``ratio`` is the mean log-likelihood ratio of the document's words and word pairs; a text
    without words has 0 and fails the plain rules. Null texts are empty.
    """
    ratios = bucket_ratios(docs, trusted)

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames):
            texts = [text.encode() for text in frame["text"]]
            ids, ends, single, pairs = gram_buckets(texts)
            one, two = ratios[single], np.append(ratios[pairs], 0.0)
            rows, start = [], 0
            for doc_id, text, end in zip(frame["doc_id"], texts, ends.tolist()):
                grams = max(1, 2 * (end - start) - 1)
                ratio = float(one[start:end].sum() + two[start:max(start, end - 1)].sum()) / grams
                row = measured(text, ids[start:end])
                rows.append((doc_id, *row, ratio, not row[-1] and ratio >= least_ratio))
                start = end
            yield pd.DataFrame(rows, columns=["doc_id", *(c.split()[0] for c in MEASURES.split(", ")), "ratio", "kept"])

    return docs.select("doc_id", text_or_empty()).mapInPandas(judge, f"doc_id long, {MEASURES}, ratio double, kept boolean")

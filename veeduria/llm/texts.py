"""Words, word hashes and corpus-wide word statistics shared by the text operators.

A word is a run of characters other than the space and U+0009 to U+000D.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHARS_AT_ONCE = 4_000_000
BROADCAST_ROWS = 1_000_000


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def crc32_remainder(column: str, modulus: int) -> Column:
    """The crc32 of a column's text form, modulo ``modulus``; splits rows into folds."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(modulus))


def broadcast_if_small(narrow: DataFrame) -> DataFrame:
    """A table of a few numbers a row, marked for broadcast if it has at most a million rows;
    a larger one is joined by a shuffle, with the same result."""
    return F.broadcast(narrow) if narrow.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else narrow


def pieces(frames: Iterator[pd.DataFrame], column: str = "text", chars: int = CHARS_AT_ONCE) -> Iterator[pd.DataFrame]:
    """The rows of ``frames`` in runs of at most ``chars`` characters (a longer text alone),
    so that memory does not depend on how many rows Spark sends at once."""
    for frame in frames:
        ends = frame[column].str.len().fillna(0).cumsum().to_numpy()
        start = 0
        while start < len(frame):
            limit = chars + (ends[start - 1] if start else 0)
            stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
            yield frame.iloc[start:stop].reset_index(drop=True)
            start = stop


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def numbered_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The words of all texts as numbers into a list of distinct words, and each text's end."""
    split = [text.split() for text in texts]
    ends = np.cumsum([len(words) for words in split], dtype=np.int64)
    vocabulary: dict[bytes, int] = defaultdict(count().__next__)
    ids = np.fromiter(map(vocabulary.__getitem__, chain.from_iterable(split)), np.int64, int(ends[-1]) if len(ends) else 0)
    return ids, ends, list(vocabulary)


def crc32(data: bytes) -> int:
    return zlib.crc32(data)

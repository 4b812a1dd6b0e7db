"""Byte-pair merges of many short words at once."""

from __future__ import annotations

import numpy as np

NO_RANK = 1 << 32


class Merges:
    """Which neighbouring ids may be joined, in which order, and to what."""

    def __init__(self, pairs: list[tuple[int, int, int]], joined: np.ndarray | None = None):
        """``pairs`` holds rows ``first id, second id, rank``. ``joined`` gives the id that
        each rank makes; without it, that is the rank itself."""
        table = np.array(pairs, np.int64).reshape(-1, 3)
        keys = table[:, 0] << 32 | table[:, 1]
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.int64(1) << 62)
        self.ranks = np.append(table[order, 2], NO_RANK)
        self.joined = joined

    def rank(self, at: np.ndarray, ids: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The rank of joining the ids at ``at`` with the next ones, where those belong to the same word."""
        after = np.minimum(at + 1, len(ids) - 1)
        key = ids[at] << 32 | ids[after]
        place = np.searchsorted(self.keys, key)
        return np.where((self.keys[place] == key) & (word[at] == word[after]) & (after > at), self.ranks[place], NO_RANK)

    def merged(self, ids: np.ndarray, lengths: list[int]) -> list[bytes]:
        """Final ids of words given by their first ids in a row, as unsigned little-endian
        32-bit integers. Each round joins one pair of every word: that of the lowest rank,
        and of equal ones the left one. No word may be empty."""
        word, ids = np.repeat(np.arange(len(lengths)), lengths), ids.astype(np.int64)
        ranks, done = self.rank(np.arange(len(ids)), ids, word), [(word[:0], ids[:0])]
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest, count = np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ids))
            more = np.repeat(lowest < NO_RANK, count)
            done.append((word[~more], ids[~more]))
            lowest = np.repeat(lowest, count)[more]
            word, ids, ranks = word[more], ids[more], ranks[more]
            at = np.flatnonzero(ranks == lowest)
            at = at[np.flatnonzero(np.diff(word[at], prepend=-1))]
            ids[at] = ranks[at] if self.joined is None else self.joined[ranks[at]]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            word, ids, ranks = word[kept], ids[kept], ranks[kept]
            at -= np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            ranks[changed] = self.rank(changed, ids, word)
        word, ids = map(np.concatenate, zip(*done))
        data = ids[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(lengths)))).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

"""Byte-level BPE token ids of texts, and the texts from the ids.

A text is first cut into pieces: contractions, and runs of letters, of numbers, of other
signs or of white space, with a leading space. Instead of a regular expression, a small
automaton reads the class of every code point. What a code point does to the automaton's
state is a function; functions are combined in pairs, pairs of pairs and so on, for all
positions at once, until each position's combined function no longer depends on where it
started. That takes a few array operations, however long the text is.

Each piece is then merged by the ranks of a tokenizer file. Merging is costly, so pieces
met lately are remembered. Next to the ids, the byte position of every 64th token is kept,
so decoding can start at any of those, and copies every token's bytes to its place.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veeduria.llm.merges import Merges
from veeduria.llm.texts import pieces, text_or_empty

CODE_POINTS = 0x110000
ENDS = np.array([CODE_POINTS], np.uint32)  # follows every text
MARK_EVERY = 64  # tokens between those whose byte position is kept
TOKENS_AT_ONCE = MARK_EVERY * 10_000
CHARS_AT_ONCE = 1_000_000
KEPT_CHARS = 4_000_000  # characters of remembered pieces, 20 more counted for each
LONG_PIECE = 100  # bytes

# What a code point is, seen with its neighbours. SHORT and LONG are apostrophes that can open
# a contraction of one or two letters; LAST_SPACE and LAST_BLANK end a run of white space
# before something else, and only a space (U+0020) joins what follows.
END, LETTER, NUMBER, OTHER, SHORT, LONG, BLANK, LAST_SPACE, LAST_BLANK = range(9)
# The piece that a code point leaves open. CLOSED: whatever comes next starts a piece.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_BLANKS, ONE_MORE, TWO_MORE = range(8)
# For each kind: the state after a code point that starts a piece, and the states in which it
# continues the open piece instead, with the state after that.
RULES = {
    END: (CLOSED, {}),
    LETTER: (IN_LETTERS, {IN_LETTERS: IN_LETTERS, AFTER_SPACE: IN_LETTERS, TWO_MORE: ONE_MORE, ONE_MORE: CLOSED}),
    NUMBER: (IN_NUMBERS, {IN_NUMBERS: IN_NUMBERS, AFTER_SPACE: IN_NUMBERS}),
    OTHER: (IN_OTHERS, {IN_OTHERS: IN_OTHERS, AFTER_SPACE: IN_OTHERS}),
    SHORT: (ONE_MORE, {IN_OTHERS: IN_OTHERS, AFTER_SPACE: IN_OTHERS}),
    LONG: (TWO_MORE, {IN_OTHERS: IN_OTHERS, AFTER_SPACE: IN_OTHERS}),
    BLANK: (IN_BLANKS, {IN_BLANKS: IN_BLANKS}),
    LAST_SPACE: (AFTER_SPACE, {}),
    LAST_BLANK: (CLOSED, {}),
}
AFTER = np.array([[joins.get(state, start) for state in range(8)] for start, joins in RULES.values()], np.uint8)
STARTS = np.array([[state not in joins for state in range(8)] for _, joins in RULES.values()])


def composed_functions() -> tuple[np.ndarray, np.ndarray]:
    """Every function of the state that some run of code points amounts to, and the number of
    the function that two of them make, the second one first. The first nine are single kinds."""
    functions = list(dict.fromkeys(map(tuple, AFTER.tolist())))
    number = {f: i for i, f in enumerate(functions)}
    for f in functions:  # grows while it is read
        for kind in map(tuple, AFTER.tolist()):
            for both in (tuple(f[s] for s in kind), tuple(kind[s] for s in f)):
                if both not in number:
                    number[both] = len(functions)
                    functions.append(both)
    together = [[number[tuple(later[s] for s in earlier)] for earlier in functions] for later in functions]
    return np.array(functions, np.uint8), np.array(together, np.uint8)


FUNCTIONS, TOGETHER = composed_functions()
OF_KIND = np.array([FUNCTIONS.tolist().index(row) for row in AFTER.tolist()], np.uint8)
SETTLED = (FUNCTIONS == FUNCTIONS[:, :1]).all(1)


def states_before(kinds: np.ndarray) -> np.ndarray:
    """The automaton's state before each code point; it starts with no piece open."""
    total = OF_KIND[kinds]
    reach = 1
    while reach < len(total) and not SETTLED[total[reach:]].all():
        total[reach:] = TOGETHER[total[reach:], total[:-reach]]
        reach *= 2
    states = np.full(len(kinds), CLOSED, np.uint8)
    states[1:] = FUNCTIONS[total[:-1], CLOSED]
    return states


@lru_cache(maxsize=1)
def class_runs() -> np.ndarray:
    """Letters, numbers and white space as rows ``first, last, kind`` of code points.

    Unicode versions differ in what they count as a letter, so the tokenizer library itself
    is asked: it gets all characters and keeps those that match a class.
    """
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, CODE_POINTS)]))
    single_bytes = {bytes([b]): b for b in range(256)}
    rows = []
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", BLANK)):
        kept = bytes(tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
                     .encode_ordinary(everything)).decode()
        points = np.frombuffer(kept.encode("utf-32-le"), np.uint32).astype(np.int64)
        breaks = np.flatnonzero(np.diff(points) != 1)
        first, last = points[np.r_[0, breaks + 1]], points[np.r_[breaks, len(points) - 1]]
        rows.append(np.stack([first, last, np.full(len(first), kind)], 1))
    return np.concatenate(rows)


def kinds_of_all(runs: np.ndarray) -> np.ndarray:
    """The kind of every code point; one past the last stands for the end of a text."""
    kinds = np.full(CODE_POINTS + 1, OTHER, np.uint8)
    for first, last, kind in runs:
        kinds[first:last + 1] = kind
    kinds[-1] = END
    return kinds


def piece_starts(points: np.ndarray, kinds_of: np.ndarray) -> np.ndarray:
    """Where pieces start in code points of texts, each text followed by ``CODE_POINTS``
    (which counts as a start)."""
    kinds = kinds_of[points]
    blank = kinds == BLANK
    last = np.flatnonzero(blank[:-1] & ~blank[1:] & (kinds[1:] != END))
    quotes = np.flatnonzero(points == ord("'"))
    kinds[last] = np.where(points[last] == ord(" "), LAST_SPACE, LAST_BLANK)
    # an end follows every text, so a quote has a next code point; there may be no second one
    one, two = points[quotes + 1], points[np.minimum(quotes + 2, len(points) - 1)]
    kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pair = one.astype(np.int64) << 32 | two
    kinds[quotes[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    return np.flatnonzero(STARTS[kinds, states_before(kinds)])


def merged_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: neighbours are joined, the lowest rank first, the left one of equals.
    With the pairs in a heap, time grows little faster than the length."""
    if piece in ranks:
        return [ranks[piece]]
    ends = list(range(1, len(piece) + 1))  # where the part that starts here ends; 0 once joined
    before = list(range(-1, len(piece) - 1))
    heap = [(rank, at, at + 2) for at in range(len(piece) - 1) if (rank := ranks.get(piece[at:at + 2])) is not None]
    heapify(heap)
    while heap:
        _, at, end = heappop(heap)
        middle = ends[at]
        if not middle or middle >= end or ends[middle] != end:
            continue  # one of the two has been joined to another part since
        ends[at], ends[middle] = end, 0
        if end < len(piece):
            before[end] = at
            if (rank := ranks.get(piece[at:ends[end]])) is not None:
                heappush(heap, (rank, at, ends[end]))
        if at and (rank := ranks.get(piece[before[at]:end])) is not None:
            heappush(heap, (rank, before[at], end))
    return [ranks[piece[at:end]] for at, end in enumerate(ends) if end]


def ranks_of(ranks_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines()) if token}


class Encoder:
    """Encodes by a file of ranks; one per worker process."""

    def __init__(self, ranks_file: bytes, runs: bytes):
        self.ranks = ranks = ranks_of(ranks_file)
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.kinds = kinds_of_all(np.frombuffer(runs, np.int64).reshape(-1, 3))
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        self.merges = Merges([(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks])
        self.known, self.known_chars = {}, 0

    def learn(self, new: list[str]) -> None:
        """Remembers the ids of pieces."""
        self.known_chars += sum(map(len, new)) + 20 * len(new)
        data = [piece.encode() for piece in new]
        whole = [piece in self.ranks or len(piece) > LONG_PIECE for piece in data]
        self.known.update((text, np.array(merged_long(piece, self.ranks), "<u4").tobytes())
                          for text, piece, alone in zip(new, data, whole) if alone)
        rest = [i for i, alone in enumerate(whole) if not alone]
        if rest:
            self.known.update(zip([new[i] for i in rest], self.merges.merged(self.of_byte[np.frombuffer(b"".join(data[i] for i in rest), np.uint8)], [len(data[i]) for i in rest])))

    def encoded(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """For each text its ids and the byte positions of every 64th token, as unsigned
        little-endian 32-bit integers."""
        points = np.concatenate([x for text in texts for x in (np.frombuffer(text.encode("utf-32-le"), np.uint32), ENDS)])
        starts = piece_starts(points, self.kinds)
        parts, first, offset = [], 0, 0
        for text in texts:
            last = int(np.searchsorted(starts, offset + len(text)))
            cuts = (starts[first:last + 1] - offset).tolist()
            parts.append([text[a:b] for a, b in zip(cuts, cuts[1:])])
            first, offset = last + 1, offset + len(text) + 1
        if self.known_chars > KEPT_CHARS:
            self.known.clear()
            self.known_chars = 0
        self.learn(list(set().union(*parts).difference(self.known)))
        out = []
        for own in parts:
            ids = b"".join(map(self.known.__getitem__, own))
            lengths = self.lengths[np.frombuffer(ids, "<u4")]
            out.append((ids, (np.cumsum(lengths) - lengths)[::MARK_EVERY].astype("<u4").tobytes()))
        return out


class Decoder:
    """Decodes by a file of ranks; one per worker process."""

    def __init__(self, ranks_file: bytes):
        tokens = {rank: token for token, rank in ranks_of(ranks_file).items()}
        self.lengths = np.array([len(tokens.get(rank, b"")) for rank in range(max(tokens) + 1)])
        self.places = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens[rank] for rank in sorted(tokens)), np.uint8)

    def decoded(self, ids: bytes, marks: bytes, first: int = 0) -> bytes:
        """The text's bytes from the mark number ``first`` on."""
        ids, marks = np.frombuffer(ids, "<u4"), np.frombuffer(marks, "<u4")
        parts = []
        for at in range(first * MARK_EVERY, len(ids), TOKENS_AT_ONCE):
            some = ids[at:at + TOKENS_AT_ONCE]
            lengths = self.lengths[some]
            places = np.cumsum(lengths) - lengths
            assert (places[::MARK_EVERY] + marks[at // MARK_EVERY] == marks[at // MARK_EVERY:][:-(-len(some) // MARK_EVERY)]).all(), "ids and marks differ"
            parts.append(self.data[np.arange(lengths.sum()) + np.repeat(self.places[some] - places, lengths)].tobytes())
        return b"".join(parts)


@lru_cache(maxsize=1)
def encoder(ranks: bytes, runs: bytes) -> Encoder:
    return Encoder(ranks, runs)


@lru_cache(maxsize=1)
def decoder(ranks: bytes) -> Decoder:
    return Decoder(ranks)


def ranks_file(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """A file of ranks, read where the job is planned; tasks get its content, not the path."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, ids, marks`` for every row of ``docs`` (``doc_id, text``; more columns are left out).

    ``ids`` holds the text's token ids and ``marks`` the byte position of every 64th token, both
    as unsigned little-endian 32-bit integers. Null and empty texts have none. Texts are never
    cut, and no special tokens are added or recognised. An empty table gives an empty one.
    """
    runs = class_runs().tobytes()

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames, chars=CHARS_AT_ONCE):
            ids, marks = zip(*encoder(ranks, runs).encoded(frame["text"].to_list()))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "ids": ids, "marks": marks})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty()).mapInPandas(encode, f"doc_id {kind}, ids binary, marks binary")


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """The rows of :func:`encode_documents` with ``data``, the UTF-8 text that the ids stand for."""

    def decode(ids: pd.Series, marks: pd.Series) -> pd.Series:
        return pd.Series(list(map(decoder(ranks).decoded, ids, marks)), dtype=object)

    return encoded.withColumn("data", F.pandas_udf(decode, "binary")("ids", "marks"))

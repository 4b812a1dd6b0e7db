"""Scores text quality with an additive model of single features and pairs of features.

Training is cyclic boosting: in each round every feature in turn gets a shallow tree on
its own bins, fitted to what the model still misses, and the trees of a feature add up to
one lookup table. The pairs with the largest remaining gain then get tables in two
dimensions in the same way. A score is the logistic function of a sum of table entries, so
every table can be read as what its feature contributes.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veeduria.llm.texts import numbered_words, pieces, text_or_empty

LABELLED_ROWS = 20_000
ACCEPTED = 0.7
FEATURES = ["log_bytes", "log_words", "word_length", "distinct_words", "top_word", "repeated_word", "distinct_trigrams", "capitals",
            "digits", "sentence_marks", "exclamations", "symbols", "bars", "beyond_ascii", "line_words", "repeated_lines"]
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"#*$%&@^~=+<>{}[]\\_`", b"|", bytes(range(128, 256))]


def features(texts: list[str]) -> np.ndarray:
    """One row of ``FEATURES`` per text; all shares are 0 for an empty text."""
    data = [text.encode() for text in texts]
    ids, ends, _ = numbered_words(data)
    out, start = np.zeros((len(data), len(FEATURES))), 0
    for row, text, end in zip(out, data, ends.tolist()):
        words, start = ids[start:end], end
        if not len(words):
            continue
        lines = [line for line in text.split(b"\n") if line.strip()]
        letters = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        times = np.unique(words, return_counts=True)[1]
        trigrams = np.unique((words[:-2] << 42) ^ (words[1:-1] << 21) ^ words[2:])
        row[:7] = (np.log(len(text)), np.log(len(words)), len(text) / len(words), len(times) / len(words), times.max() / len(words),
                   np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0, len(trigrams) / max(1, len(words) - 2))
        row[7:14] = [letters[list(kind)].sum() / len(text) for kind in CLASSES]
        row[14:] = len(words) / len(lines), 1 - len(set(lines)) / len(lines)
    return out


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope ** 2 / (weight + 1.0)


def _halves(slope: np.ndarray, weight: np.ndarray):
    """Sums left and right of every cut along the last axis."""
    s, w = slope.cumsum(-1), weight.cumsum(-1)
    return s[..., :-1], w[..., :-1], s[..., -1:] - s[..., :-1], w[..., -1:] - w[..., :-1]


def _cut(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best gain and place of one cut along the last axis."""
    left, left_weight, right, right_weight = _halves(slope, weight)
    gains = _gain(left, left_weight) + _gain(right, right_weight)
    return gains.max(-1), gains.argmax(-1) + 1


def shallow_tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf values, per bin, of a tree with one cut and one further cut in each half."""
    out = np.zeros(len(slope))
    middle = int(_cut(slope, weight)[1])
    for low, high in ((0, middle), (middle, len(slope))):
        cut = low + int(_cut(slope[low:high], weight[low:high])[1]) if high - low > 1 else high
        for a, b in ((low, cut), (cut, high)):
            out[a:b] = slope[a:b].sum() / (weight[a:b].sum() + 1.0)
    return out


def shallow_pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The same over two features: one cut along the first, then one along the second in each half."""
    low, low_weight = slope.cumsum(0)[:-1], weight.cumsum(0)[:-1]
    high, high_weight = slope.sum(0) - low, weight.sum(0) - low_weight
    (gain_low, at_low), (gain_high, at_high) = _cut(low, low_weight), _cut(high, high_weight)
    best = int((gain_low + gain_high).argmax())
    out = np.zeros(slope.shape)
    for rows, at in ((slice(0, best + 1), int(at_low[best])), (slice(best + 1, None), int(at_high[best]))):
        for columns in (slice(0, at), slice(at, None)):
            out[rows, columns] = slope[rows, columns].sum() / (weight[rows, columns].sum() + 1.0)
    return out, float((gain_low + gain_high)[best])


class AdditiveModel:
    def __init__(self, x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 120, pairs: int = 8, rate: float = 0.15):
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
        binned = self.binned(x)
        sizes = [len(edges) + 1 for edges in self.edges]
        share = np.clip(y.mean(), 0.01, 0.99)
        self.base = float(np.log(share / (1 - share)))
        self.tables = [np.zeros(size) for size in sizes]
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables: list[np.ndarray] = []
        total = np.full(len(y), self.base)

        def missed(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-total))
            return np.bincount(at, y - chance, size), np.bincount(at, chance * (1 - chance), size)

        for _ in range(rounds):
            for column, table in zip(binned.T, self.tables):
                if len(table) > 1:
                    step = rate * shallow_tree(*missed(column, len(table)))
                    table += step
                    total += step[column]
        cells = {(a, b): binned[:, a] * sizes[b] + binned[:, b] for a, b in combinations(range(len(sizes)), 2) if min(sizes[a], sizes[b]) > 1}
        shape = {(a, b): (sizes[a], sizes[b]) for a, b in cells}
        tree = lambda pair: shallow_pair_tree(*(m.reshape(shape[pair]) for m in missed(cells[pair], int(np.prod(shape[pair])))))
        self.pairs = sorted(cells, key=lambda pair: -tree(pair)[1])[:pairs]
        self.pair_tables = [np.zeros(shape[pair]) for pair in self.pairs]
        for _ in range(rounds // 2):
            for pair, table in zip(self.pairs, self.pair_tables):
                step = rate * tree(pair)[0]
                table += step
                total += step.ravel()[cells[pair]]

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, x.T)], 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        at = self.binned(x)
        total = self.base + sum(table[column] for table, column in zip(self.tables, at.T))
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total = total + table[at[:, a], at[:, b]]
        return 1 / (1 + np.exp(-total))


def fitted(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> AdditiveModel:
    """Learns ``labels.quality`` (1 good, 0 bad) of ``doc_id`` from the whole texts of at most
    ``rows`` labelled documents, chosen by a hash of ``doc_id``. Null labels are left out;
    without any label every text scores 0.5."""
    chosen = labels.where("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    names = ", ".join(f"{name} double" for name in FEATURES)

    def measured(frames):
        for frame in pieces(frames):
            yield pd.DataFrame(features(frame["text"].to_list()), columns=FEATURES).assign(quality=frame["quality"])

    # at most ``rows`` ids
    found = (docs.select("doc_id", text_or_empty()).join(F.broadcast(chosen), "doc_id").select("text", "quality")
             .mapInPandas(measured, f"{names}, quality int").toPandas())
    if found.empty:
        return AdditiveModel(np.zeros((2, len(FEATURES))), np.array([0.0, 1.0]))
    found = found.sort_values([*FEATURES, "quality"])  # sums do not depend on the order of arrival
    return AdditiveModel(found[FEATURES].to_numpy(), found["quality"].to_numpy(float))


def quality(model: AdditiveModel, column: str = "text") -> Column:
    """The score of a text column, from 0 to 1; null texts score as empty ones."""

    def score(texts: pd.Series) -> pd.Series:
        parts = [model.score(features(part["text"].to_list())) for part in pieces(iter([texts.to_frame("text")]))]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return F.pandas_udf(score, "double")(text_or_empty(column))

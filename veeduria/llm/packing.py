"""Packs tokenised documents into fixed-length training sequences with little padding.

Documents are cut into pieces of at most ``window`` tokens. Lengths are counted in units of
``unit`` tokens, and so that rounding up costs next to nothing, short pieces of one length are
first bundled: 16 pieces of 7 tokens fill 7 units exactly. What is to be packed is then one
histogram of at most ``window / unit`` counts, whatever the size of the corpus. The planner

1. enumerates shallow patterns, i.e. combinations of lengths that fill a window exactly:
   up to three lengths, or one length repeated with another one to fill the rest;
2. finds how often to repeat each pattern with non-negative least squares against the
   histogram, and rounds down;
3. packs what remains greedily, longest first, again on the histogram.

Spark then numbers the pieces of each length and deals them to the places of the plan, so
no task or group ever holds more than a window's pieces.

Documents that are in a given order are packed in sections instead: runs of about
``SECTION`` pieces in that order, each with a plan of its own. As each may leave its last
sequence nearly empty, sections of very short pieces are longer and fill ``SECTION_WINDOWS``. Sections follow each other,
and inside one the repeats of each pattern are spread evenly and take bundles in order. What
the order balances, such as the shares of sources, is then balanced in the sequences too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veeduria.llm.texts import broadcast_if_small, crc32, text_or_empty
from veeduria.llm.tokens import as_bytes, encoder
from veeduria.llm.ranking import numbered
from veeduria.session import stored

WINDOW = 4096
UNIT = 16
ROUNDING = 0.02  # most of a bundle that rounding up to whole units may add
SECTION = 8192
SECTION_WINDOWS = 64
TOKENS_AT_ONCE = 500_000
MOST_TASKS = 20_000  # larger corpora get several sections a task
# Readers load up to 4096 rows of a row group at once, which with token ids may be 64 MB and more.
FEW_ROWS = {"parquet.block.row.count.limit": 256}


@lru_cache(2)
def patterns(size: int) -> np.ndarray:
    """Combinations of lengths 1..size that sum to ``size``: a row of counts per combination."""
    rows = {}
    for a in range(1, size + 1):
        for b in range(a, size - a + 1):
            c = size - a - b
            if c == 0 or c >= b:
                rows[tuple(sorted((a, b, c)))] = None
        for times in range(1, size // a + 1):
            rest = size - a * times
            rows[tuple(sorted([a] * times + [rest]))] = None
    out = np.zeros((len(rows), size + 1), np.float32)
    for i, lengths in enumerate(rows):
        np.add.at(out[i], list(lengths), 1)
    return out[:, 1:]


def non_negative_least_squares(columns: np.ndarray, target: np.ndarray, tolerance: float = 1e-6) -> np.ndarray:
    """x >= 0 that minimises |x @ columns - target|, by an active set of columns."""
    x, active = np.zeros(len(columns)), np.zeros(len(columns), bool)
    scale = tolerance * max(1.0, float(np.abs(target).max()))
    for _ in range(3 * columns.shape[1] if len(columns) else 0):
        gain = columns @ (target - x @ columns)
        gain[active] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= scale:
            break
        active[best] = True
        while active.any():
            chosen = np.flatnonzero(active)
            solved = np.linalg.lstsq(columns[chosen].T.astype(float), target, rcond=None)[0]
            if solved.min() > 0:
                x[:] = 0
                x[chosen] = solved
                break
            falling = solved <= 0  # step towards the solution until the first column reaches zero
            now = x[chosen]
            step = np.min(now[falling] / np.maximum(now[falling] - solved[falling], 1e-300))
            x[chosen] = now + step * (solved - now)
            active[chosen[x[chosen] <= 1e-12]] = False
            x[~active] = 0
    return x


def plan(histogram: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(repeats, counts per length) for every pattern used; covers ``histogram`` exactly.

    ``histogram[i]`` counts the pieces of length ``i + 1``, in units; a pattern's lengths
    sum to at most ``len(histogram)``.
    """
    size, left = len(histogram), histogram.astype(np.int64).copy()
    if not left.any():
        return []
    shapes = patterns(size)
    shapes = shapes[(shapes[:, left == 0] == 0).all(1)]
    used = []
    repeats = np.floor(non_negative_least_squares(shapes, left.astype(float)) + 1e-6).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable"):
        counts = shapes[i].astype(np.int64)
        times = min(int(repeats[i]), int((left[counts > 0] // counts[counts > 0]).min()))
        if times > 0:
            used.append((times, counts))
            left -= times * counts
    while left.any():  # each turn uses up a length or nearly so
        counts, room = np.zeros(size, np.int64), size
        while room and (fits := np.flatnonzero(left[:room] > counts[:room])).size:
            longest = int(fits[-1])
            take = min(room // (longest + 1), int(left[longest] - counts[longest]))
            counts[longest] += take
            room -= take * (longest + 1)
        times = int((left[counts > 0] // counts[counts > 0]).min())
        used.append((times, counts))
        left -= times * counts
    return used


@lru_cache(2)
def bundle_sizes(window: int, unit: int) -> np.ndarray:
    """For lengths 1..window: how many pieces of that length to place together."""
    times, lengths = np.arange(1, unit + 1)[:, None], np.arange(1, window + 1)
    total = times * lengths
    fitting = (-total % unit <= ROUNDING * total) & (total <= window)
    return np.where(fitting.any(0), fitting.argmax(0) + 1, 1)


def bundles(counts: np.ndarray, unit: int) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """The bundles for ``counts[i]`` pieces of length ``i + 1``, and their histogram in units.

    Each row ``(length, since, until, held, units, first)`` says that pieces number ``since`` to
    ``until`` of that length are placed ``held`` at a time, as the bundles of so many units from
    number ``first``. Pieces that don't fill a last bundle form a smaller one.
    """
    rows, histogram = [], np.zeros(-(-len(counts) // unit), np.int64)
    for at in np.flatnonzero(counts).tolist():
        count, held = int(counts[at]), int(bundle_sizes(len(counts), unit)[at])
        whole = count - count % held
        for since, until, held in ((0, whole, held), (whole, count, count - whole)):
            if since < until:
                units = -(-held * (at + 1) // unit)
                rows.append((at + 1, since, until, held, units, int(histogram[units - 1])))
                histogram[units - 1] += (until - since) // held
    return rows, histogram


def tokenised(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``window`` tokens: ``doc_id, start, length, ids_crc32, doc_tokens``
    and, on request, ``ids`` (array of int). Each document ends with ``end_id``; a null text
    is empty. Only ``doc_id`` and ``text`` are read; other columns may have any name."""
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + (", ids array<int>" if with_ids else "")
    names = [column.split()[0] for column in schema.split(", ")]

    def batch(rows: list[tuple[int, ...]], held: list[bytes]) -> pa.RecordBatch:
        columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
        if with_ids:
            ends = np.cumsum([0, *(len(part) // 4 for part in held)], dtype=np.int32)
            columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(held), "<i4")))
        return pa.RecordBatch.from_arrays(columns, names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Turns one text at a time into a Python string, and sends pieces on once they hold enough tokens."""
        encode, end = encoder(tokenizer), as_bytes([end_id])
        rows, held, tokens = [], [], 0
        for texts in batches:
            for doc_id, text in zip(texts["doc_id"], texts["text"]):
                ids = encode(text.as_py()) + end
                for at in range(0, len(ids), 4 * window):
                    part = ids[at:at + 4 * window]
                    rows.append((doc_id.as_py(), at // 4, len(part) // 4, crc32(part), len(ids) // 4))
                    if with_ids:
                        held.append(part)
                    tokens += len(part) // 4
                    if tokens >= TOKENS_AT_ONCE:
                        yield batch(rows, held)
                        rows, held, tokens = [], [], 0
        if rows:
            yield batch(rows, held)

    return docs.select("doc_id", text_or_empty()).mapInArrow(cut, schema)


def pack(parts: DataFrame, window: int = WINDOW, unit: int = UNIT) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces identified by ``doc_id, start`` with a
    ``length`` of 1 to ``window``. Offsets are gapless from 0 in each sequence. An empty table
    stays empty; pieces of equal length take places in a fixed pseudo-random order."""
    spark = parts.sparkSession
    parts = stored(parts, "packing", **FEW_ROWS)
    counts = np.zeros(window, np.int64)
    for row in parts.groupBy("length").count().collect():  # at most one row per length
        counts[row["length"] - 1] = row["count"]
    together, histogram = bundles(counts, unit)
    places, taken, first = [], np.zeros(len(histogram), np.int64), 0
    for times, held in plan(histogram):
        for at in np.flatnonzero(held):
            until = int(taken[at] + times * held[at])
            places.append((int(at) + 1, int(taken[at]), until, first, times))
            taken[at] = until
        first += times
    # at most two entries per length, and a few per length and pattern, whatever the corpus: safe to broadcast
    together = spark.createDataFrame(together, "size long, low long, high long, held long, units long, lead long")
    places = spark.createDataFrame(places, "at long, since long, until long, first long, times long")
    rows = numbered(parts, "length", ["doc_id", "start"], "number")
    rows = rows.join(F.broadcast(together), (F.col("length") == F.col("size")) & (F.col("number") >= F.col("low")) & (F.col("number") < F.col("high")))
    rows = rows.withColumn("number", F.col("lead") + F.floor((F.col("number") - F.col("low")) / F.col("held")))
    dealt = rows.join(F.broadcast(places), (F.col("units") == F.col("at")) & (F.col("number") >= F.col("since"))
                      & (F.col("number") < F.col("until")))
    dealt = dealt.withColumn("sequence_id", F.col("first") + (F.col("number") - F.col("since")) % F.col("times"))
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (dealt.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .select(*parts.columns, "sequence_id", "offset"))


def placed_in_order(rows: pd.DataFrame, window: int = WINDOW, unit: int = UNIT) -> pd.DataFrame:
    """The pieces of one section, given in order with their ``length``, with ``sequence`` (from 0
    in the section) and ``offset``."""
    lengths = rows["length"].to_numpy()
    number = rows.groupby("length").cumcount().to_numpy() // bundle_sizes(window, unit)[lengths - 1]
    _, first, bundle, held = np.unique(lengths * len(rows) + number, return_index=True, return_inverse=True, return_counts=True)
    units = -(-held * lengths[first] // unit)
    used = plan(np.bincount(units, minlength=-(-window // unit) + 1)[1:])
    times = np.array([n for n, _ in used])
    shape = np.repeat(np.arange(len(used)), times)
    when = (np.arange(len(shape)) - np.repeat(np.cumsum(times) - times, times) + 0.5) / times[shape]
    room = np.stack([counts for _, counts in used])[shape[np.argsort(when, kind="stable")]]  # sequence x length
    sequence, in_order = np.zeros(len(units), np.int64), np.argsort(first)
    for size in np.unique(units):
        sequence[in_order[units[in_order] == size]] = np.repeat(np.arange(len(room)), room[:, size - 1])
    rows = rows.assign(sequence=sequence[bundle]).sort_values("sequence", kind="stable")
    return rows.assign(offset=rows.groupby("sequence")["length"].cumsum() - rows["length"])


def pack_in_order(parts: DataFrame, order: DataFrame, window: int = WINDOW, unit: int = UNIT, section: int | None = None) -> DataFrame:
    """Like :func:`pack`, with sequences that follow ``order``: a ``position`` per ``doc_id``.
    ``section`` sets how many pieces are planned together."""
    spark = parts.sparkSession
    parts = stored(parts, "packing", **FEW_ROWS)
    keys = parts.select("doc_id", "start", "length").join(order.select("doc_id", "position"), "doc_id")
    count, tokens = parts.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    section = section or max(SECTION, -(-SECTION_WINDOWS * window * count // max(1, tokens)))
    sections = -(-count // section) or 1

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [frame for frame in frames if len(frame)]
        if frames:
            rows, first = pd.concat(frames).sort_values(["position", "start"], ignore_index=True), 0
            ends = np.linspace(0, len(rows), max(1, round(len(rows) / section)) + 1).astype(int).tolist()
            for start, end in zip(ends, ends[1:]):
                placed = placed_in_order(rows.iloc[start:end], window, unit)
                placed["sequence"] += first
                first = int(placed["sequence"].max()) + 1
                yield placed[["doc_id", "start", "task", "sequence", "offset"]]

    dealt = keys.repartitionByRange(min(sections, MOST_TASKS), "position", "start").withColumn("task", F.spark_partition_id())
    places = stored(dealt.mapInPandas(place, "doc_id long, start long, task int, sequence long, offset long"), "places")
    sizes = sorted(places.groupBy("task").agg(F.max("sequence") + 1).collect())  # at most MOST_TASKS rows
    before = np.cumsum([0, *(size for _, size in sizes)]).tolist()
    firsts = spark.createDataFrame([(at, first) for (at, _), first in zip(sizes, before)], "task int, first long")
    places = places.join(F.broadcast(firsts), "task").select("doc_id", "start", (F.col("first") + F.col("sequence")).alias("sequence_id"), "offset")
    return parts.join(broadcast_if_small(places), ["doc_id", "start"])


def pack_documents(docs: DataFrame, tokenizer: str, with_ids: bool = False, in_order: bool = False) -> DataFrame:
    """Tokenises and packs whole documents; see :func:`tokenised` and :func:`pack`. With
    ``in_order``, sequences follow the column ``position`` of ``docs``."""
    parts = tokenised(docs, tokenizer, with_ids=with_ids)
    return pack_in_order(parts, docs) if in_order else pack(parts)

"""Finds credentials in texts by their form and by how random they look.

Known forms are assignments to names like ``password``, access key ids and long hexadecimal
runs. Beyond these, every long enough run of key characters is a candidate: a window slides
over it, the counts of its characters are updated step by step, and where the Shannon
entropy of the window reaches the limit of the candidate's character class, the run is
reported. Strings that are random by design but no secrets are on an allow-list.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veeduria.llm.texts import pieces, text_or_empty

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "entropy"]

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# Character classes with the entropy (bits a character) that a window of 20 must reach.
CLASSES = [(re.compile(r"[0-9]+"), 2.7), (re.compile(r"[0-9A-Fa-f-]+"), 2.9), (re.compile(r"[A-Za-z/_=-]+"), 3.3),
           (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.7)]
# Random-looking strings that are public: UUIDs, digests named as such, digits that count up, numbers
# in groups (dates, phone and book numbers), and names: keys don't have a capital at every start and nowhere else.
ALLOWED = [re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"), re.compile(r"sha(1|256|384|512)[-_=].*"),
           re.compile(r"0?(1234567890)+[0-9]{0,9}"), re.compile(r"[0-9]{1,12}([-_/=][0-9]{1,12})+"),
           re.compile(r"[A-Z][a-z]+([-_/][A-Z][a-z]+)*")]
# So are words, and paths and file names of words and numbers. Most letter pairs of words in European languages are among
# these; of random letters one pair in six is.
WORDY = re.compile(r"[/_=-]*(([A-Za-z]+[0-9]{0,4}|[0-9]{1,8})([/_=-]+|$))*")
PAIRS = frozenset("""th he in er an re nd at on nt ha es st en ed to it ou ea hi is or ti as te et ng of al de se le sa si ar ve ra ld
    ur ro ri io ic ne me co ta ec el ll na ce ch li om us di ma ho ca la ac ge pe tr pr un em wi ss ee ly ul il mo po rs no ot so ct
    im ol ir am ut ad ow ie wa ke id ig op ay ev fo ni ns ts rt ck ue pa be do lo ab ag ap fi ex ey up au da ei ff ft if sc""".split())
LEAST_PAIRS = 0.42

STEP = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def highest_entropy(run: str, window: int = WINDOW) -> float:
    """The largest Shannon entropy of any ``window`` characters in a row."""
    counts: dict[str, int] = {}
    total, lowest = 0.0, math.inf  # the sum of n log n over the window's counts n
    for at, new in enumerate(run):
        n = counts.get(new, 0)
        counts[new] = n + 1
        total += STEP[n + 1] - STEP[n]
        if at >= window - 1:
            lowest = min(lowest, total)
            old = run[at - window + 1]
            total += STEP[counts[old] - 1] - STEP[counts[old]]
            counts[old] -= 1
    return math.log2(window) - lowest / window


def plain_words(run: str, window: int = WINDOW - 1) -> bool:
    """Whether common letter pairs are frequent enough all along, so no random part hides among words."""
    run = run.lower()
    common = [a + b in PAIRS for a, b in zip(run, run[1:]) if a.isalpha() and b.isalpha()]
    return all(sum(common[at:at + window]) >= LEAST_PAIRS * min(window, len(common)) for at in range(max(1, len(common) - window + 1)))


def looks_random(run: str) -> bool:
    limit = next(limit for letters, limit in CLASSES if letters.fullmatch(run))
    if any(form.fullmatch(run) for form in ALLOWED) or highest_entropy(run) < limit:
        return False
    return not (WORDY.fullmatch(run) and plain_words(run))


def covered(start: int, end: int, known: list[tuple[int, int, int]]) -> bool:
    """Whether the spans, in order, leave nothing of ``start`` to ``end``."""
    for low, _, high in known:
        if low <= start:
            start = max(start, high)
    return start >= end


def spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets in order; ``kind`` is a position in ``KINDS``. A random
    run that a known form covers in part is a span of its own, so spans may overlap."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted(found)
    for m in CANDIDATE.finditer(text):
        if looks_random(m[0]) and not covered(m.start(), m.end(), known):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def listed(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, how many secrets of each known form it has, the
    SHA-256 of their list, and the list of all ``spans`` as ``kind:start:end`` in characters.
    Null texts are empty and have none."""

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames):
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                found = spans(text)
                kinds = [kind for _, kind, _ in found]
                known = listed([span for span in found if span[1] < 3])
                rows.append((doc_id, kinds.count(0), kinds.count(1), kinds.count(2), hashlib.sha256(known.encode()).hexdigest(), listed(found)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", text_or_empty()).mapInPandas(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def masked(text: str, mask: str = "[secret]") -> str:
    """The text with every secret replaced; secrets that overlap are replaced together."""
    out, done = [], 0
    for start, _, end in spans(text):
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def without_secrets(column: str = "text") -> Column:
    """A text column with its secrets masked; null stays null."""

    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(masked, na_action="ignore")

    return F.pandas_udf(mask, "string")(F.col(column))

"""Token ids of texts from a tokenizer file of the ``tokenizers`` library.

Encoding a word costs far more than looking it up. Where a tokenizer drops white space,
the ids of a text are those of its words in a row, so the encoder remembers words it has
met. Whether that holds for a given file is tried out on a sample; if not, each text is
encoded as a whole. Many texts at once are split and numbered as columns, so that each
distinct word of theirs is looked up once.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Letters whose lower case is one letter of the same range, and marks that never join letters.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
WORD = re.compile(rf"(?P<letters>[{LETTERS}]*)(?P<marks>[!-&(-/:-@\[-`{{-~]*)")
ONLY_LETTERS = re.compile(f"[{LETTERS}]+")
SAMPLE = "An  Évening,\nßo Long... don't stop!!  x=1 (Über) naïve</p> a\tb"
LONGEST_KEPT = 64


class Words(dict):
    """Ids of recently met words as bytes; holds at most ``2 * kept`` words, some 100 MB, and
    those learnt last."""

    def __init__(self, tokenizer: Tokenizer, kept: int = 300_000):
        self.tokenizer, self.kept, self.older = tokenizer, kept, {}
        self.tokenize = tokenizer.model.tokenize
        letters = re.findall(f"[{LETTERS}]", "".join(map(chr, range(256))))
        split = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda c: [(c, None)]
        self.as_pieces = str.maketrans({c: "".join(piece for piece, _ in split(c)) for c in letters})

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encoded(word)
        if len(self) >= self.kept:
            self.older = dict(self)
            self.clear()
        if len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids

    def learn(self, words: list[str]) -> None:
        """Encodes the new ones of lower-case words together, which costs less than one by one.
        Words with other characters than letters are left for when they are looked up."""
        new = [word for word in words if word not in self and word not in self.older and len(word) <= LONGEST_KEPT and ONLY_LETTERS.fullmatch(word)]
        if len(self) + len(new) > self.kept:
            self.older = dict(self)
            self.clear()
        ids, ends, tokenize = array("I"), [0], self.tokenize
        for pieces in "\n".join(new).translate(self.as_pieces).split("\n") if new else ():
            ids.extend([token.id for token in tokenize(pieces)])
            ends.append(4 * len(ids))
        data = ids.tobytes()
        self.update(zip(new, [data[a:b] for a, b in pairwise(ends)]))

    def encoded(self, word: str) -> bytes:
        letters, marks = m.groups() if (m := WORD.fullmatch(word)) else ("", word)
        if letters and (marks or letters != letters.lower()):
            return self[letters.lower()] + (self[marks] if marks else b"")
        if letters:
            return as_bytes([t.id for t in self.tokenize(letters.translate(self.as_pieces))])
        return as_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.words = Words(self.tokenizer)
        self.by_word = self._joined(SAMPLE) == self._whole(SAMPLE)

    def _joined(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))

    def _whole(self, text: str) -> bytes:
        return as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __call__(self, text: str) -> bytes:
        """Ids as unsigned little-endian 32-bit integers, without special tokens."""
        return self._joined(text) if self.by_word else self._whole(text)

    def all(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text end."""
        if not self.by_word:
            whole = list(map(self._whole, texts))
            return np.frombuffer(b"".join(whole), "<u4"), np.cumsum([len(ids) // 4 for ids in whole], dtype=np.int64)
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        words = split.values.dictionary_encode()
        # each distinct word is its letters in lower case and the marks after them, or else stays whole
        parts = pc.extract_regex(words.dictionary, f"^{WORD.pattern}$")
        letters = pc.coalesce(pc.utf8_lower(pc.struct_field(parts, "letters")), words.dictionary)
        parts = pa.concat_arrays([letters, pc.coalesce(pc.struct_field(parts, "marks"), "")]).dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.words.learn(distinct)
        known = list(map(self.words.__getitem__, distinct))
        ids, sizes = np.frombuffer(b"".join(known), "<u4"), np.fromiter(map(len, known), np.int64, len(known)) // 4
        ids, sizes = runs(ids, sizes, parts.indices.to_numpy().reshape(2, -1).T.ravel())
        ids, sizes = runs(ids, sizes.reshape(-1, 2).sum(1), words.indices.to_numpy())
        return ids, np.append(0, sizes.cumsum())[split.offsets.to_numpy()[1:]]


def runs(values: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values`` consists of runs of the given sizes; returns the chosen runs in a row, and their sizes."""
    counts = sizes[chosen]
    places = np.repeat((sizes.cumsum() - sizes)[chosen] - (counts.cumsum() - counts), counts)
    places += np.arange(len(places))
    return values[places], counts


@lru_cache(maxsize=2)
def loaded(tokenizer_json: str) -> Tokenizer:
    """One tokenizer per worker process and file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(tokenizer_json)


def encoder(tokenizer_json: str) -> Encoder:
    """An encoder for one task. The words it remembers go with it, as worker processes outlive
    their tasks and an executor may keep more of them than it runs tasks."""
    return Encoder(loaded(tokenizer_json))


def tokenizer_json(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The text of a tokenizer file, read where the job is planned; tasks get the text, not the path."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()

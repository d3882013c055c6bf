"""Tell languages apart by hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is their product, the
second and third vector rotated by one and two places (binding). A text is the sum of its runs
(bundling), and so is a language over its training texts. The text's language is the one whose
vector points the same way most, by cosine.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.word_blocks import mix, text_slices, whole_texts

DIMENSIONS = 1024
UNKNOWN = "und"
#: Bounds on what a task holds: cells of a table of texts by kinds of runs, and vectors of kinds.
CELLS = 1 << 24
KINDS_AT_ONCE = 4096


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A row of +1 and -1 for each code point; 0 is the gap between words."""
    lanes = DIMENSIONS // 64
    bits = mix(letters.astype(np.uint64)[:, None] * np.uint64(lanes) + np.arange(1, lanes + 1, dtype=np.uint64))
    return np.unpackbits(np.ascontiguousarray(bits).view(np.uint8), axis=1).astype(np.int8) * 2 - 1


class _Runs:
    """The three-letter runs of some texts, numbered by kind."""

    def __init__(self, texts: pa.Array):
        lowered = pc.utf8_lower(whole_texts(texts)).to_pylist()
        codes = np.frombuffer("\n".join(["", *lowered, ""]).encode("utf-32-le", "replace"), np.uint32)
        sizes = np.fromiter(map(len, lowered), np.int64, len(lowered)) + 1
        letter = _is_letter()[codes]
        used = letter.copy()
        used[1:] |= letter[:-1]  # of the gap after a word, the first character
        used[:-1] |= letter[1:] & ~letter[:-1]  # and the last one, before the next word
        at = np.flatnonzero(used)
        codes = np.where(letter, codes, 0)[at]
        seen = np.zeros(0x110000, bool)
        seen[codes] = True
        letters, number = np.flatnonzero(seen), (np.cumsum(seen) - 1)[codes]
        keys = (number[:-2] * len(letters) + number[1:-1]) * len(letters) + number[2:]
        keys, middle = keys[letter[at[1:-1]]], at[1:-1][letter[at[1:-1]]]
        #: Text i has runs[starts[i]:starts[i + 1]].
        self.starts = np.searchsorted(middle, np.concatenate([[0], np.cumsum(sizes)]) + 1)
        self.runs, self.kinds = pd.factorize(keys)
        one = letter_vectors(letters)
        self.letters = one, np.roll(one, 1, axis=1), np.roll(one, 2, axis=1)

    def _vectors(self, kinds: np.ndarray) -> np.ndarray:
        first, second, third = self.letters
        n, keys = len(first), self.kinds[kinds]
        return (first[keys // n**2] * second[keys // n % n] * third[keys % n]).astype(np.float32)

    def bundle(self, first: int, last: int, owner: np.ndarray, n_owners: int) -> np.ndarray:
        """The vector of each owner of texts; `owner` has a number for every text from `first` to before `last`."""
        runs = self.runs[self.starts[first] : self.starts[last]]
        present = np.bincount(runs, minlength=len(self.kinds)) > 0
        kinds, column = np.flatnonzero(present), np.cumsum(present) - 1
        cells = np.repeat(owner, np.diff(self.starts[first : last + 1])) * len(kinds) + column[runs]
        counts = np.bincount(cells, minlength=n_owners * len(kinds)).reshape(n_owners, len(kinds))
        vectors = np.zeros((n_owners, DIMENSIONS), np.float32)
        for i in range(0, len(kinds), KINDS_AT_ONCE):
            part = slice(i, i + KINDS_AT_ONCE)
            vectors += counts[:, part].astype(np.float32) @ self._vectors(kinds[part])
        return vectors

    def groups(self) -> Iterator[tuple[int, int]]:
        """Cut the texts so that a table of each one's runs by kind has at most `CELLS` cells, or one row."""
        first = 0
        for i, end in enumerate(self.starts[1:].tolist()):
            if i > first and (i + 1 - first) * min(end - self.starts[first], len(self.kinds)) > CELLS:
                yield first, i
                first = i
        yield first, len(self.starts) - 1


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSIONS))
    for batch in text_slices(batches):
        owner, langs = pd.factorize(batch["lang"].to_numpy(zero_copy_only=False))
        for lang, vector in zip(langs, _Runs(batch["text"]).bundle(0, batch.num_rows, owner, len(langs))):
            sums[lang] += vector
    for lang, vector in sums.items():
        yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "at": np.arange(DIMENSIONS), "value": vector})


def _tell(langs: list[str], prototypes: np.ndarray):
    names = np.array([*langs, UNKNOWN], object)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            runs = _Runs(batch["text"])
            best = np.full(batch.num_rows, len(langs))
            scores = np.zeros(batch.num_rows)
            for first, last in runs.groups() if langs else ():
                for i, vector in enumerate(runs.bundle(first, last, np.arange(last - first), last - first), first):
                    cosines = prototypes @ vector / max(float(np.linalg.norm(vector)), 1e-9)
                    best[i] = np.argmax(cosines)
                    scores[i] = min(max(float(cosines[best[i]]), 0.0), 1.0)
            empty = np.diff(runs.starts) == 0
            best[empty], scores[empty] = len(langs), 0
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "lang_pred": names[best], "score": scores})

    return tell


def identify_language(docs: DataFrame, train: Column) -> DataFrame:
    """Learn a profile of each `lang` from the rows where `train` holds, and tell the language of every text.

    Returns one row per input row: doc_id, lang_pred (a learned language) and score, the cosine
    with its profile, from 0 to 1. A text that is null or has no letter, or any text if nothing
    could be learned, is `und` with score 0. Rows without a language teach nothing. Equal cosines
    go to the first language by name. The profiles take 8 kB for each language.
    """
    lessons = docs.where(train & F.col("lang").isNotNull()).select("text", F.col("lang").cast("string").alias("lang"))
    sums = lessons.mapInArrow(_learn, "lang string, at long, value double").groupBy("lang", "at").agg(F.sum("value").alias("value"))
    profiles = sums.toPandas().pivot(index="lang", columns="at", values="value").sort_index()
    vectors = profiles.to_numpy(np.float64).reshape(-1, DIMENSIONS)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_tell(list(profiles.index), vectors.astype(np.float32)), "doc_id long, lang_pred string, score double")

"""Find benchmark items in documents, also reworded ones, by latent semantic retrieval.

1. Passages are TF-IDF vectors over the words of the benchmark. A randomised singular value
   decomposition finds the directions along which passages and items vary most.
2. Every document is cut into overlapping passages. Those that point the same way as an item in
   that latent space, by cosine, are candidates.
3. A candidate is a leak if most of the item's words recur in it in order (longest common
   subsequence), or 60% of them and also the answer: the item's last words. Half of them would not
   do, as a short item's common words recur that often in unrelated texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.word_blocks import split_words, text_slices
from lapsekit.session import checkpoint_root

#: The benchmark is searched for in blocks of this many items, whose model takes a few MB.
ITEMS = 1_000
DIMENSIONS, SPARE = 192, 16
#: The partitions' sums, of a few MB each, are added up in so many tasks before the driver reads them.
SUMS = 8
#: Passages for learning have this many words; for the search they are as long as the items, in steps.
PASSAGE, STEP = 64, 16
#: Steps that are held at a time.
STEPS_AT_ONCE = 2048
#: Candidates whose words are counted at a time.
CHECKED_AT_ONCE = 20_000
#: A candidate has this cosine with the item and this much of the item's own length in its direction.
#: Both are low, as the words that a reworded item keeps may be its common ones, which weigh little.
MIN_COSINE, MIN_CONTAINED = 0.1, 0.2
COPIED, REWORDED, ANSWERED = 0.8, 0.6, 0.8
ANSWER_WORDS = 6
#: So many hashes of leaking texts (8 MB) are sent to all tasks; more are joined by a shuffle.
FEW_ROWS = 1_000_000
#: Not part of a word when at its ends.
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _vocabulary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Word numbers of all texts in a row, where each text starts, and the words without marks."""
    words = split_words(texts, lower=True)
    return words.ids, words.starts, pc.ascii_trim(words.vocabulary, MARKS)


def _coded(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words as places in `vocabulary`, or its length where they are not in it."""
    ids, starts, own = _vocabulary(texts)
    place = pc.index_in(own, value_set=vocabulary).fill_null(len(vocabulary)).to_numpy(zero_copy_only=False).astype(np.int64)
    return place[ids], starts


def common_length(item: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence, bit-parallel; `item` has the places of each word as bits."""
    row, full = (1 << size) - 1, (1 << size) - 1
    for word in words:
        matches = item.get(word)
        if matches:
            both = row & matches
            row = ((row + both) | (row - both)) & full
    return size - row.bit_count()


def _bits(words: list[int]) -> dict[int, int]:
    places: dict[int, int] = {}
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    return places


@dataclass
class LeakSearch:
    """A block of items, ready to be searched for: word weights times directions (zeros for other words), and the items' vectors."""

    vocabulary: pa.Array
    item_ids: list[int | None]
    items: list[list[int]]
    projection: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray

    def __post_init__(self):
        self.sizes = sizes = np.array([len(x) for x in self.items])
        #: Items by the length of the passages that they are compared with, in steps.
        self.spans = {int(span): np.flatnonzero(np.ceil(sizes / STEP) == span) for span in np.unique(np.ceil(sizes / STEP)) if span}
        self.words = [frozenset(x) for x in self.items]
        self.bits = [_bits(x) for x in self.items]
        self.answers = [_bits(x[-ANSWER_WORDS:]) for x in self.items]

    def leaks(self, coded: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, float, float]]:
        """Text, item, cosine and share of the item found, for each item in each text; see `_coded` for the texts."""
        # The last step of a text may be shorter than the others.
        steps = -(-np.diff(starts) // STEP)
        text = np.repeat(np.arange(len(steps)), steps)
        first = starts[text] + (np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps)) * STEP
        found: dict[tuple[int, int], tuple[float, float]] = {}
        has = np.zeros((len(self.items), len(self.vocabulary) + 1), bool)
        for item, words in enumerate(self.items):
            has[item, words] = True
        padded = np.append(coded, len(self.vocabulary))
        for low in range(0, len(text), STEPS_AT_ONCE):
            end = low + STEPS_AT_ONCE + max(self.spans, default=0)
            for rows, members, span, cosines in self._candidates(coded, text[low:end], np.append(first, len(coded))[low : end + 1]):
                own = np.flatnonzero(rows < STEPS_AT_ONCE)
                for part in np.array_split(own, len(own) // CHECKED_AT_ONCE + 1):
                    row, item = low + rows[part], members[part]
                    begin, stop = first[row], starts[text[row] + 1]
                    places = begin[:, None] + np.arange((span + 1) * STEP)
                    window = padded[np.where(places < stop[:, None], places, len(coded))]
                    # No more words can recur in order than the passage has of the item's.
                    enough = has[item[:, None], window].sum(axis=1) >= REWORDED * self.sizes[item] - 1e-9
                    for i in np.flatnonzero(enough).tolist():
                        key = int(text[row[i]]), int(item[i])
                        if found.get(key, (0.0, 0.0))[1] < COPIED:
                            share = self.share_found(key[1], window[i, : stop[i] - begin[i]].tolist())
                            if share > found.get(key, (0.0, 0.0))[1]:
                                found[key] = float(cosines[part[i]]), share
        yield from ((*key, *scores) for key, scores in found.items())

    def _candidates(self, coded: np.ndarray, text: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int, np.ndarray]]:
        """First steps, items, the items' steps and cosines, for passages that start at some steps; `first` has their first words and the end."""
        # A row for each step, filled up with the place after the vocabulary, whose vector is zero.
        places = first[:-1, None] + np.arange(STEP)
        words = np.where(places < first[1:, None], coded[np.minimum(places, len(coded) - 1)], len(self.vocabulary))
        running = np.zeros((len(text), self.projection.shape[1]), np.float32)
        for column in words.T:
            running += self.projection[column]
        longer, reach = running.copy(), 0
        for span, members in self.spans.items():
            # A passage of `span` + 1 steps that starts at any step holds an item of `span` steps whole.
            for reach in range(reach + 1, min(span, len(text) - 1) + 1):
                same = np.flatnonzero(text[reach:] == text[:-reach])
                longer[same] += running[same + reach]
            length = np.linalg.norm(longer, axis=1)
            near = np.flatnonzero(length >= max(MIN_CONTAINED * self.lengths[members].min(), 1e-6))
            along = longer[near] @ self.vectors[members].T
            candidates = (along >= MIN_COSINE * length[near, None]) & (along >= MIN_CONTAINED * self.lengths[members])
            at, item = np.nonzero(candidates)
            yield near[at], members[item], span, along[at, item] / length[near[at]]

    def share_found(self, item: int, window: list[int]) -> float:
        """How much of the item is in the passage, in order; 0 if that is no leak."""
        size = len(self.items[item])
        # At most the words that the passage has at all recur in order; few candidates have enough.
        if size - len(self.words[item].difference(window)) < REWORDED * size:
            return 0.0
        share = common_length(self.bits[item], size, window) / size
        if share < COPIED:
            answer = min(ANSWER_WORDS, size)
            if share < REWORDED or common_length(self.answers[item], answer, window) < ANSWERED * answer:
                return 0.0
        return share


class CodedDocuments:
    """Documents as numbers of those words that the benchmark has, for any block of its items to read.

    `table` has doc_id, text_key (a hash of the text) and codes.
    """

    def __init__(self, docs: DataFrame, vocabulary: pa.Array):
        """`vocabulary` has the words of all items, sorted."""
        self.vocabulary, self.kind = vocabulary, np.uint16 if len(vocabulary) < 1 << 16 else np.uint32
        kind = self.kind

        def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                coded, starts = _coded(batch["text"], vocabulary)
                codes = coded.astype(kind)
                packed = pa.array([codes[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], packed], ["doc_id", "text_key", "codes"])

        checkpoint_root(docs.sparkSession)
        chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
        self.table = chosen.mapInArrow(code, "doc_id long, text_key long, codes binary").checkpoint()

    def reader(self, vocabulary: pa.Array) -> Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]:
        """A function that gives the documents of a batch in the words of `vocabulary`, as `_coded` does."""
        place = pc.index_in(self.vocabulary, value_set=vocabulary).fill_null(len(vocabulary)).to_numpy(zero_copy_only=False)
        place, kind = np.append(place, len(vocabulary)).astype(np.int64), self.kind

        def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            sizes = pc.binary_length(batch["codes"]).to_numpy() // np.dtype(kind).itemsize
            return place[np.frombuffer(b"".join(batch["codes"].to_pylist()), kind)], np.concatenate([[0], np.cumsum(sizes)])

        return read


def _frequencies(read: Callable, size: int):
    """In how many passages each of `size` words occurs, and how many passages there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for batch in text_slices(batches, column="codes"):
            coded, _ = read(batch)
            for low in range(0, len(coded), PASSAGE * 256):
                part = coded[low : low + PASSAGE * 256]
                seen = np.zeros((256, size + 1), bool)
                seen[np.arange(len(part)) // PASSAGE, part] = True
                total[:-1] += np.count_nonzero(seen, axis=0)[:-1]
            total[-1] += len(coded) // PASSAGE + 1
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(total)), "n": total})

    return count


def _outer(read: Callable, weights: np.ndarray, basis: np.ndarray):
    """Each partition's share of AᵀA times `basis`, where the rows of A are its passages."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(basis)
        for batch in text_slices(batches, column="codes"):
            total += _times(read(batch)[0], weights, basis)
        yield pa.RecordBatch.from_pydict({"total": pa.array([total.tobytes()], pa.binary())})

    return multiply


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for x in batch["total"]:
            part = np.frombuffer(x.as_buffer(), np.float32)
            total = part.astype(float) if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_pydict({"total": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def _times(coded: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """AᵀA times `basis` for passages that lie end to end."""
    total = np.zeros_like(basis)
    weighted = weights[:, None] * basis
    for low in range(0, len(coded), PASSAGE * 256):
        part = coded[low : low + PASSAGE * 256]
        places = np.flatnonzero(part < len(weights))
        if len(places):
            # The few words of some passages make a small dense table, which is multiplied fastest.
            words, column = np.unique(part[places], return_inverse=True)
            shape = int(places[-1]) // PASSAGE + 1, len(words)
            table = np.bincount(places // PASSAGE * len(words) + column, minlength=shape[0] * shape[1]).reshape(shape).astype(basis.dtype)
            total[words] += table.T @ (table @ weighted[words])
    return total * weights[:, None]


def words_of_items(texts: list[str | None]) -> pa.Array:
    """The distinct words of the texts, sorted."""
    words = _vocabulary(pa.array(texts, pa.string()))[2]
    return words.filter(pc.greater(pc.binary_length(words), 0)).unique().sort()


def learn_search(docs: CodedDocuments, item_ids: list[int | None], texts: list[str | None]) -> LeakSearch:
    """Word weights and directions from all documents and items."""
    vocabulary = words_of_items(texts)
    read = docs.reader(vocabulary)
    coded, starts = _coded(pa.array(texts, pa.string()), vocabulary)
    items = [[x for x in coded[a:b].tolist() if x < len(vocabulary)] for a, b in zip(starts, starts[1:])]
    counts = docs.table.select("codes").mapInArrow(_frequencies(read, len(vocabulary)), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(len(vocabulary) + 1)
    seen[counts["word"].to_numpy(np.int64)] = counts["n"].to_numpy(float)
    weights = np.log((1 + seen.max(initial=0)) / (1 + seen[:-1])) + 1e-3
    width = min(DIMENSIONS + SPARE, max(len(vocabulary), 1))
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((len(vocabulary), width)))[0] if len(vocabulary) else np.zeros((0, width))
    for _ in range(2 if len(vocabulary) else 0):
        sums = docs.table.select("codes").mapInArrow(_outer(read, weights.astype(np.float32), basis.astype(np.float32)), "total binary")
        rows = sums.repartition(SUMS).mapInArrow(_added, "total binary").toLocalIterator()
        passages = sum((np.frombuffer(x["total"], np.float32).reshape(basis.shape) for x in rows), np.zeros_like(basis))
        own = sum((_times(np.array(x, np.int64), weights, basis) for x in items), np.zeros_like(basis))
        # The items weigh as much as all passages, however many there are.
        basis = np.linalg.svd(sum(x / max(np.linalg.norm(x), 1e-9) for x in (passages, own)), full_matrices=False)[0]
    projection = np.vstack([weights[:, None] * basis[:, :DIMENSIONS], np.zeros((1, min(width, DIMENSIONS)))]).astype(np.float32)
    vectors = np.stack([projection[x].sum(axis=0) for x in items]) if items else np.zeros((0, projection.shape[1]), np.float32)
    lengths = np.linalg.norm(vectors, axis=1)
    return LeakSearch(vocabulary, item_ids, items, projection, vectors / np.maximum(lengths, 1e-9)[:, None], lengths)


def _leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each item in each document: doc_id, text_key, item_id, cosine, share_found.

    Items are searched for in blocks; only the words of the benchmark and one block at a time are held.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    n_blocks = items.count() // ITEMS + 1
    blocks = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)))
    words = [words_of_items([x["text"] for x in blocks.where(F.col("block") == i).collect()]) for i in range(n_blocks)]
    coded = CodedDocuments(docs, pa.concat_arrays(words).unique().sort())
    schema = "doc_id long, text_key long, item_id long, cosine double, share_found double"
    found = docs.sparkSession.createDataFrame([], schema)
    for i in range(n_blocks):
        rows = sorted(blocks.where(F.col("block") == i).collect(), key=lambda x: (x["item_id"] is None, x["item_id"], x["text"]))
        if rows:
            search = learn_search(coded, [x["item_id"] for x in rows], [x["text"] for x in rows])
            found = found.union(coded.table.mapInArrow(_pairs(search, coded.reader(search.vocabulary)), schema))
    return found


def _pairs(search: LeakSearch, read: Callable):
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, column="codes"):
            found = [x for x in search.leaks(*read(batch)) if x[3] > 0]
            rows = pa.array([x[0] for x in found], pa.int64())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(rows), "text_key": batch["text_key"].take(rows),
                "item_id": pa.array([search.item_ids[x[1]] for x in found], pa.int64()),
                "cosine": pa.array([x[2] for x in found], pa.float64()), "share_found": pa.array([x[3] for x in found], pa.float64()),
            })

    return pairs


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents hold which items: doc_id, item_id, cosine, share_found (of the item's words, in order).

    Words are compared without case (A-Z) and marks at their ends. Null or empty texts and items
    match nothing. Items or documents that repeat give a row each time. Other columns are not read.
    """
    return _leaking(docs, benchmark).drop("text_key")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, in which `find_leaks` finds no item. Texts are told apart by a hash."""
    leaking = _leaking(docs, benchmark).select("text_key").distinct().checkpoint()
    key = F.xxhash64("text") == F.col("text_key")
    return docs.join(F.broadcast(leaking) if leaking.count() <= FEW_ROWS else leaking, key, "left_anti")

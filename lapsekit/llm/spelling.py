"""Group spelling variants: words that differ by one letter, found with k-d trees over letter counts.

One inserted, deleted or replaced letter changes how often each letter occurs by two at most, all
letters together. Words of one length are therefore kept in a k-d tree over their letter counts, and a
word looks for its neighbours among words of its own length and of the next one, skipping every box
that its counts can't reach. What is left is compared letter by letter.

The upper levels of a tree cut the vocabulary into blocks, which tasks then search on their own. A
word is sent to the few blocks that it can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.session import checkpoint_root

#: Letters of English and neighbouring languages; lower-casing leaves those beyond A-Z alone.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Words in a block, and how many of them are looked at to place its borders.
BLOCK_WORDS = 30_000
SAMPLE_WORDS = 50
#: Words in a box at the bottom of a tree.
BOX_WORDS = 64
DIMENSIONS = 32
_PAIRS = 1 << 22


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every run of letters in the texts, A-Z in lower case: doc_id and word, in no order. A null text has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    return runs.select("doc_id", lower_ascii(F.col("run")).alias("word"))


def lower_ascii(text: Column) -> Column:
    """The text with A-Z, and no other letters, in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def code_points(words: list[str], length: int) -> np.ndarray:
    """Words of one length as rows of code points."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)
    return points.astype(np.uint8) if points.max(initial=0) < 256 else points


def letter_counts(points: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word. a-z have places of their own, all others share six."""
    place = points.astype(np.int64) - 97
    place = np.where((place >= 0) & (place < 26), place, 26 + points % (DIMENSIONS - 26))
    counts = np.bincount((place + np.arange(len(points))[:, None] * DIMENSIONS).ravel(), minlength=len(points) * DIMENSIONS)
    return np.minimum(counts, 127).astype(np.int8).reshape(-1, DIMENSIONS)


class LetterTree:
    """A k-d tree: each node halves its words by how often one letter occurs in them.

    `nodes` holds (letter, most, left, right): words with at most `most` of the letter are on the left.
    A child below 0 is the box ~child.
    """

    def __init__(self, counts: np.ndarray, box_words: int):
        self.nodes: list[list[int]] = []
        self.boxes: list[np.ndarray] = []
        waiting = [(np.arange(len(counts)), -1, 0)]
        while waiting:
            members, parent, side = waiting.pop()
            split = self._split(counts[members]) if len(members) > box_words else None
            if split is None:
                self.boxes.append(members)
                child = -len(self.boxes)
            else:
                child = len(self.nodes)
                self.nodes.append([*split, 0, 0])
                left = counts[members, split[0]] <= split[1]
                waiting += [(members[left], child, 2), (members[~left], child, 3)]
            if parent >= 0:
                self.nodes[parent][side] = child

    @staticmethod
    def _split(counts: np.ndarray) -> tuple[int, int] | None:
        """The letter and number that part the words most evenly; None for words with equal counts."""
        best, found = 0.0, None
        for most in range(int(counts.max(initial=0))):
            share = (counts <= most).mean(axis=0)
            even = np.minimum(share, 1 - share)
            letter = int(even.argmax())
            if even[letter] > best:
                best, found = even[letter], (letter, most)
        return found

    def reach(self, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each box, the words (rows of `counts`) that may have a neighbour in it.

        A neighbour has up to `more` letters that the word lacks and lacks up to `fewer` that it has.
        """
        n = len(counts)
        low, high = np.zeros(DIMENSIONS, np.int8), np.full(DIMENSIONS, 127, np.int8)
        columns = np.ascontiguousarray(counts.T)
        waiting = [(0 if self.nodes else -1, np.arange(n), np.full(n, more, np.int8), np.full(n, fewer, np.int8), low, high)]
        while waiting:
            child, rows, more_left, fewer_left, low, high = waiting.pop()
            if not len(rows):
                continue
            if child < 0:
                yield ~child, rows
                continue
            letter, most, left, right = self.nodes[child]
            own = columns[letter][rows]
            # A border moves on from where an earlier cut by the same letter had put it.
            fewer_then = fewer_left - np.maximum(own - most, 0) + np.maximum(own - high[letter], 0)
            more_then = more_left - np.maximum(most + 1 - own, 0) + np.maximum(low[letter] - own, 0)
            below, above = fewer_then >= 0, more_then >= 0
            left_high, right_low = high.copy(), low.copy()
            left_high[letter], right_low[letter] = most, most + 1
            waiting.append((left, rows[below], more_left[below], fewer_then[below], low, left_high))
            waiting.append((right, rows[above], more_then[above], fewer_left[above], right_low, high))


def _bits(counts: np.ndarray) -> np.ndarray:
    """Counts as bits, up to four a letter, so that differing bits never exceed differing letters."""
    return np.packbits(counts[:, :, None] > np.arange(4, dtype=np.int8), axis=None).view(np.uint64).reshape(-1, 2)


def _one_apart(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether rows differ by one replaced letter, or by one inserted letter if `others` are one longer."""
    length = words.shape[1]
    if others.shape[1] == length:
        return (words != others).sum(axis=1) == 1
    before, after = words != others[:, :-1], words != others[:, 1:]
    first = np.where(before.any(axis=1), before.argmax(axis=1), length)
    last = np.where(after.any(axis=1), length - 1 - after[:, ::-1].argmax(axis=1), -1)
    return last < first


def near_pairs(words: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of a row of `words` and one of `others`, as long or one letter longer, that are one letter apart."""
    longer = others.shape[1] - words.shape[1]
    counts, other_counts = letter_counts(words), letter_counts(others)
    bits, other_bits = _bits(counts), _bits(other_counts)
    tree = LetterTree(other_counts, BOX_WORDS)
    for box, rows in tree.reach(counts, 1, 1 - longer):
        members = tree.boxes[box]
        for at in range(0, len(rows), max(_PAIRS // len(members), 1)):
            some = rows[at : at + max(_PAIRS // len(members), 1)]
            unlike = sum(np.bitwise_count(bits[some, None, i] ^ other_bits[None, members, i]) for i in (0, 1))
            a, b = np.nonzero(unlike <= 2 - longer)
            a, b = some[a], members[b]
            near = _one_apart(words[a], others[b])
            yield a[near], b[near]


def _search_block(table: pa.Table) -> pa.Table:
    """What the words of a block and those sent to it know of each other: word, n_near and the best near word so far."""
    words, n, guest = table["word"].to_pylist(), table["n"].to_numpy(), table["guest"].to_numpy()
    order = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))  # the best form comes first
    words, n, guest = [words[i] for i in order], n[order], guest[order]
    length = np.array([len(x) for x in words])
    home = np.flatnonzero(~guest)
    most = length[home[0]] if len(home) else 0
    count, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    points = code_points([words[i] for i in home], most)
    for shorter in (0, 1):
        asking = np.flatnonzero(length == most - shorter)
        if not len(asking) or not len(home):
            continue
        for a, b in near_pairs(code_points([words[i] for i in asking], most - shorter), points):
            a, b = asking[a], home[b]
            np.add.at(count, a, 1)
            np.minimum.at(best, a, b)
            if shorter:  # words of equal length each ask for themselves
                np.add.at(count, b, 1)
                np.minimum.at(best, b, a)
    found = np.flatnonzero(count)
    word, form = (pa.array([words[i] for i in x], pa.string()) for x in (found, best[found]))
    return pa.table({"word": word, "n_near": count[found], "form_n": n[best[found]], "form": form})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word with a word one letter apart: word, n_near and, of these, the most frequent one (form, form_n).

    `vocabulary` has distinct words and their number n. Ties go to the first in code-point order.
    """
    lengths = {x["length"]: x["words"] for x in vocabulary.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("words")).collect()}
    large = {k: v for k, v in lengths.items() if v > BLOCK_WORDS}
    share = F.coalesce(*(F.when(F.length("word") == k, SAMPLE_WORDS / BLOCK_WORDS) for k in large), F.lit(0.0))
    chance = F.pmod(F.xxhash64("word"), F.lit(1 << 20)) / (1 << 20)
    sample = [x["word"] for x in vocabulary.where(chance < share).select("word").collect()] if large else []
    trees = {}
    for length in large:
        words = [x for x in sample if len(x) == length]
        trees[length] = LetterTree(letter_counts(code_points(words, length)), SAMPLE_WORDS)
    whole = LetterTree(np.zeros((0, DIMENSIONS), np.int8), 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_pylist()
            length = np.array([len(x) for x in words])
            for own in np.unique(length).tolist():
                rows = np.flatnonzero(length == own)
                counts = letter_counts(code_points([words[i] for i in rows], own))
                tree = trees.get(own, whole)
                home = np.zeros(len(rows), np.int64)
                for box, some in tree.reach(counts, 0, 0):
                    home[some] = box
                for longer in (0, 1):
                    if longer and own + 1 not in lengths:
                        continue
                    for box, some in trees.get(own + longer, whole).reach(counts, 1, 1 - longer):
                        guest = (home[some] != box) | bool(longer)
                        block = pa.array(np.full(len(some), ((own + longer) << 32) + box))
                        yield pa.RecordBatch.from_pydict({"block": block, "guest": guest, **{x: batch[x].take(pa.array(rows[some])) for x in ("word", "n")}})

    sent = vocabulary.select("word", "n").mapInArrow(send, "block long, guest boolean, word string, n long")
    found = sent.groupBy("block").applyInArrow(_search_block, "word string, n_near long, form_n long, form string")
    better = F.struct((-F.col("form_n")).alias("less"), F.col("form").alias("form"))
    merged = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(better).alias("best"))
    return merged.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def group_spelling_variants(words: DataFrame, min_letters: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Lead each word to the form that it is probably a variant of.

    `words` has a column `word` with one row per occurrence. Those with fewer than `min_letters` code
    points or `min_count` occurrences are left out, as is null. Two words are near if one inserted,
    deleted or replaced letter separates them. A word's form is its most frequent near word, if that
    occurs at least `times` times as often; its root is found by going from form to form.

    Returns one row per word: word, form, root (the word itself without a form), n (occurrences),
    n_near (near words) and form_n (occurrences of the form). Of near words that occur equally often,
    the first in code-point order is the form. Letter case counts; see `letter_runs`. `times` must be
    above 1, so that no way from form to form comes back.
    """
    if times <= 1:
        raise ValueError("times must be above 1")
    checkpoint_root(words.sparkSession)
    counted = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = counted.where(F.col("n") >= min_count).checkpoint()
    near = vocabulary.join(near_words(vocabulary), "word", "left")
    leads = F.col("form_n") >= times * F.col("n")
    forms = near.select(
        "word", F.when(leads, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("form_n")).alias("form_n")
    ).checkpoint()
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each turn doubles the steps that a root is away
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = ahead.select("word", "root")
        if ahead.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

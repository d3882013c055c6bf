"""Pack tokenised documents into training sequences with a steady mixture of sources.

Each source is a queue of tokens. Windows of several sequences are filled by deficit round robin:
a window takes from every queue its share, and the fraction of a token that it could not take is
owed to the next one. With the queues' totals known, what a queue has given after any number of
windows is a formula. So every document can work out where its tokens go, on any task, and the
deficits carry across windows and partitions without a pass over the windows.

Where there are many sources, small ones form groups. A group is a queue whose tokens come from its
members in the same way, window by window.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.llm.word_blocks import text_slices, whole_texts
from lapsekit.session import checkpoint_root

END = 0
WINDOW_SEQUENCES = 64
#: So many queues are drawn on at a time; with more sources, all but the largest are in groups of this size.
QUEUES = 256
#: Pieces of text whose ids a task remembers; of more, it keeps the latest half.
REMEMBERED = 1_000_000


class TextEncoder:
    """Encodes texts with a `tokenizers` file, each distinct piece only once.

    Byte-level vocabularies split a text before white space first, and between letters and what follows
    them, so its ids are those of its pieces: words, each with the space before it, and the marks and
    line ends between them. Texts with more than one white space in a row, where this does not hold,
    are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.type = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        #: Known pieces, how many ids each has, and all their ids in a row.
        self.pieces, self.sizes, self.ids = pa.array([], pa.large_string()), np.zeros(0, np.int64), np.zeros(0, self.type)

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each text has, and all ids."""
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return sizes, np.fromiter(chain.from_iterable(ids), self.type, sizes.sum())

    def _known(self, pieces: pa.Array) -> np.ndarray:
        """Places of distinct pieces among the known ones; new ones are encoded and added."""
        if len(self.pieces) > REMEMBERED:
            half = len(self.pieces) // 2
            self.ids = self.ids[self.sizes[:half].sum() :]
            self.pieces, self.sizes = whole_texts(self.pieces.slice(half)), self.sizes[half:]
        place = pc.index_in(pieces, value_set=self.pieces)
        new = pieces.filter(place.is_null())
        sizes, ids = self._encoded(new.to_pylist())
        place = place.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        place[place < 0] = len(self.pieces) + np.arange(len(new))
        self.pieces = pa.concat_arrays([self.pieces, new])
        self.sizes, self.ids = np.concatenate([self.sizes, sizes]), np.concatenate([self.ids, ids])
        return place

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another and each with END, and where each text starts."""
        texts = whole_texts(texts)
        odd = pc.match_substring_regex(texts, r"\x00|[\x09-\x0D\x1C-\x20\x{85}\pZ] ")
        marked = pc.replace_substring(pc.if_else(odd, "", texts), " ", "\x00 ")
        for border in (r"(\pL)([.,;:!?\n])", r"(\n)(\pL)"):
            marked = pc.replace_substring_regex(marked, border, "\\1\x00\\2")
        pieces = pc.split_pattern(marked, "\x00")
        coded = pieces.flatten().dictionary_encode()
        known = self._known(coded.dictionary)
        whole, whole_ids = self._encoded(texts.filter(odd).to_pylist())
        sizes = np.concatenate([self.sizes, whole, [1]])
        flat = np.concatenate([self.ids, whole_ids, np.array([END], self.type)])
        # The order of pieces: of each text its own, or the text as a whole, then the end.
        ends = pieces.offsets.to_numpy()[1:] - pieces.offsets.to_numpy()[0]
        order = known[coded.indices.to_numpy()]
        order[ends[odd.to_numpy(zero_copy_only=False)] - 1] = len(self.sizes) + np.arange(len(whole))
        order = np.insert(order, ends, len(sizes) - 1)
        lengths = sizes[order]
        after = np.cumsum(lengths)
        from_flat = np.repeat((np.cumsum(sizes) - sizes)[order] - (after - lengths), lengths)
        starts = np.concatenate([[0], after[ends + np.arange(len(ends))]])
        return flat[from_flat + np.arange(len(from_flat))], starts


@cache
def encoder_of(path: str) -> TextEncoder:
    """The encoder of a tokenizer file. A Python worker keeps it, with the pieces it knows, from task to task."""
    return TextEncoder(path)


def _encode(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(path)
        given: dict[str | None, int] = {}
        for batch in text_slices(batches, 2 << 20):
            ids, starts = encoder.encode(batch["text"])
            before = []
            for source, n in zip(batch["source"].to_pylist(), np.diff(starts).tolist()):
                before.append(given.get(source, 0))
                given[source] = before[-1] + n
            packed = [ids[a:b].tobytes() for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "source": batch["source"], "part": batch["part"],
                "before": pa.array(before, pa.int64()), "n": np.diff(starts), "ids": pa.array(packed, pa.binary()),
            })

    return encode


class Schedule:
    """Where the tokens of each queue go: window by window, queue after queue within a window."""

    def __init__(self, totals: np.ndarray, weights: np.ndarray, length: int, window: int):
        self.totals, self.weights, self.window = totals, weights, window
        self.total = int(totals.sum())
        # Queues are drawn on in proportion to their weights, until they run out one after another.
        self.times = np.concatenate([[0.0], np.unique(totals / weights)])
        self.served = np.minimum(self.times[:, None] * weights, totals).sum(axis=1)
        # The last sequence is cut at powers of two, which need no padding.
        full = self.total // length
        rest = self.total - full * length
        tail = [1 << i for i in reversed(range(length.bit_length())) if rest >> i & 1]
        self.length, self.full = length, full
        self.tail = full * length + np.concatenate([[0], np.cumsum(tail)]).astype(np.int64)

    def given(self, windows: np.ndarray) -> np.ndarray:
        """What each queue (column) has given before each window (row)."""
        position = windows * self.window
        times = np.interp(position, self.served, self.times)
        taken = np.floor(np.minimum(times[:, None] * self.weights, self.totals) + 1e-6).astype(np.int64)
        return np.where(position[:, None] >= self.total, self.totals, taken)

    def window_of(self, queue: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The window that takes the token at place `at` of the queue."""
        window = np.interp(at / self.weights[queue], self.times, self.served).astype(np.int64) // self.window
        rows = np.arange(len(at))
        while True:
            late, early = self.given(window)[rows, queue] > at, self.given(window + 1)[rows, queue] <= at
            if not (late | early).any():
                return window
            window = window - late + early

    def draw(self, queue: np.ndarray, at: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where `n` tokens from place `at` of each queue go, in pieces: row, start in it, position and length."""
        row, window = _spread(self.window_of(queue, at), self.window_of(queue, at + n - 1))
        before, after = self.given(window), self.given(window + 1)
        rows, own = np.arange(len(row)), queue[row]
        start = np.maximum(at[row], before[rows, own])
        end = np.minimum(at[row] + n[row], after[rows, own])
        others = np.cumsum(after - before, axis=1)[rows, own] - (after - before)[rows, own]
        position = before.sum(axis=1) + others + start - before[rows, own]
        some = end > start
        return row[some], (start - at[row])[some], position[some], (end - start)[some]

    def sequence_of(self, position: np.ndarray) -> np.ndarray:
        return np.where(position < self.full * self.length, position // self.length, self.full - 1 + np.searchsorted(self.tail, position, "right"))

    def start_of(self, sequence: np.ndarray) -> np.ndarray:
        over = np.clip(sequence - self.full, 0, len(self.tail) - 1)
        return np.where(sequence < self.full, sequence * self.length, self.tail[over])


class GroupedSchedule(Schedule):
    """A schedule for any number of queues. In a group, queues that run out at about the same time take turns."""

    def __init__(self, totals: np.ndarray, weights: np.ndarray, length: int, window: int):
        #: For each round of grouping: every queue's new number and its place in its group, the first group's number, and the groups.
        self.rounds: list[tuple[np.ndarray, np.ndarray, int, list[Schedule]]] = []
        while len(totals) > QUEUES:
            order = np.argsort(-weights, kind="stable")
            alone, rest = order[: QUEUES // 2], order[QUEUES // 2 :]
            rest = rest[np.argsort((totals / weights)[rest], kind="stable")]
            groups = [rest[i : i + QUEUES] for i in range(0, len(rest), QUEUES)]
            number, member = np.zeros(len(totals), np.int64), np.zeros(len(totals), np.int64)
            number[alone] = np.arange(len(alone))
            number[rest], member[rest] = len(alone) + np.arange(len(rest)) // QUEUES, np.arange(len(rest)) % QUEUES
            self.rounds.append((number, member, len(alone), [Schedule(totals[x], weights[x], length, window) for x in groups]))
            totals, weights = (np.concatenate([x[alone], [x[group].sum() for group in groups]]) for x in (totals, weights))
        super().__init__(totals, weights, length, window)

    def draw(self, queue: np.ndarray, at: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        row, start = np.arange(len(at)), np.zeros(len(at), np.int64)
        for number, member, first, groups in self.rounds:
            new = number[queue]
            alone = new < first
            parts = [(row[alone], start[alone], new[alone], at[alone], n[alone])]
            for group in np.unique(new[~alone]):
                own = np.flatnonzero(new == group)
                piece, begin, position, size = groups[group - first].draw(member[queue[own]], at[own], n[own])
                parts.append((row[own[piece]], start[own[piece]] + begin, np.full(len(piece), group), position, size))
            row, start, queue, at, n = map(np.concatenate, zip(*parts))
        piece, begin, position, size = super().draw(queue, at, n)
        return row[piece], start[piece] + begin, position, size


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from first to last of each row, and the row of each."""
    n = last - first + 1
    row = np.repeat(np.arange(len(n)), n)
    return row, first[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)


def _place(schedule: Schedule, queues: np.ndarray, kind: type):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cut in range(0, batch.num_rows, 500):
                yield _placed(schedule, queues, kind, batch.slice(cut, 500))

    return place


def _placed(schedule: Schedule, queues: np.ndarray, kind: type, batch: pa.RecordBatch) -> pa.RecordBatch:
    """`queues` has the ids of all queues in the schedule's order."""
    queue, at, n = (batch[x].to_numpy() for x in ("queue", "at", "n"))
    doc, start, position, size = schedule.draw(np.searchsorted(queues, queue), at, n)
    piece, sequence = _spread(schedule.sequence_of(position), schedule.sequence_of(position + size - 1))
    first = np.maximum(position[piece], schedule.start_of(sequence))
    last = np.minimum((position + size)[piece], schedule.start_of(sequence + 1))
    doc, begins = doc[piece], start[piece] + first - position[piece]
    ids = [np.frombuffer(x.as_buffer(), kind) for x in batch["ids"]]
    cut = [ids[d][a : a + k].astype("<u4").tobytes() for d, a, k in zip(doc.tolist(), begins.tolist(), (last - first).tolist())]
    return pa.RecordBatch.from_pydict({
        "doc_id": batch["doc_id"].take(pa.array(doc)), "start": begins, "length": last - first, "doc_tokens": n[doc],
        "sequence_id": sequence, "offset": first - schedule.start_of(sequence), "ids": pa.array(cut, pa.binary()),
    })


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = 1024, mixture: Mapping[str, float] | None = None, window_sequences: int = WINDOW_SEQUENCES
) -> DataFrame:
    """Pack all documents into sequences of `length` tokens; sources take turns in every window.

    `tokenizer` is a `tokenizers` file that every executor can read. `mixture` gives the relative
    share of sources (1 where none is given) for as long as they last; by default each source has
    its share of all tokens, and all end together. With more than `QUEUES` sources, a small one has its
    share over several windows instead of in each, so that its documents are not cut into single tokens.

    Returns one row per piece of a document: doc_id, start (its tokens before), length, doc_tokens
    (with the end, id 0), sequence_id, offset in the sequence, and ids (little-endian unsigned
    32-bit). Every token is in one piece. Sequences are full; the last tokens form sequences whose
    lengths are powers of two.

    A null or empty text is just its end. Rows may repeat; each is packed. A missing source is a
    source. Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    kind = TextEncoder(tokenizer).type
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("source").cast("string").alias("source"))
    tokens = chosen.withColumn("part", F.spark_partition_id()).mapInArrow(
        _encode(tokenizer), "doc_id long, source string, part int, before long, n long, ids binary"
    ).checkpoint()
    parts = tokens.groupBy("source", "part").agg(F.sum("n").alias("n"))
    weights = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in (mixture or {}).items()], "source string, weight double")
    sources = parts.groupBy("source").agg(F.sum("n").alias("n")).alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source"), "left")
    # Ids rise in this order, with gaps.
    sources = sources.select("s.source", "n", F.coalesce("weight", F.lit(1.0)).alias("weight")).orderBy(F.desc("n"), "source")
    sources = sources.withColumn("queue", F.monotonically_increasing_id()).checkpoint()
    queues = sources.select("queue", "n", "weight").toArrow().sort_by("queue")
    totals = queues["n"].to_numpy()
    shares = totals.astype(float) if mixture is None else queues["weight"].to_numpy()
    schedule = GroupedSchedule(totals, shares, length, length * window_sequences)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")).alias("p")
    parts = parts.join(sources.alias("s"), F.expr("p.source <=> s.source")).select("p.source", "part", "offset", "queue")
    placed = tokens.alias("t").join(parts.alias("p"), F.expr("t.source <=> p.source AND t.part = p.part")).select(
        "doc_id", "queue", (F.col("before") + F.col("offset")).alias("at"), "t.n", "ids"
    )
    return placed.mapInArrow(
        _place(schedule, queues["queue"].to_numpy(), kind), "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )

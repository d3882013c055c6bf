"""Remove passages that an earlier document has already: repeated-phrase automata.

A *window* is `size` consecutive words of one document. A word goes if a window that covers it
also starts in a document with a smaller id.

1. Every block of documents sends its distinct windows, hashed, with their smallest document.
2. Each key range finds the smallest document of the whole corpus for each window and replies.
3. Each block compiles the passages confirmed as recurring into an Aho-Corasick automaton and
   streams its documents through it. A hit is compared word by word with the passage before
   anything is removed.

So there is one automaton per block, holding only what can occur there: its size is bounded by
the block, and no document has to pass through the phrases of the whole corpus.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.word_blocks import (
    BLOCK_BYTES, SHARD_BYTES, Words, block_of, hash_words, mix, pack, shard_slices, split_words, text_bytes, unpack,
)

#: Stands for a missing doc_id: later than every real one.
NO_ID = np.iinfo(np.int64).max
#: Words are coded as this many characters at most; words that share one are told apart by the comparison.
CODES = 1_000_000
#: Hits compared at a time.
HITS = 200_000


class _Block:
    """The documents of a block in order of their ids, and their distinct windows in order of hash."""

    def __init__(self, table: pa.Table, size: int):
        ids = table["doc_id"].fill_null(NO_ID).to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.table = table.take(pa.array(self.order))
        self.doc_ids = ids[self.order]
        self.words: Words = split_words(self.table["text"])
        self.owner = owner = self.words.owner
        self.word_doc = self.doc_ids[owner]
        n = len(owner) - size + 1
        starts = np.flatnonzero(owner[: max(n, 0)] == owner[size - 1 :]) if n > 0 else np.zeros(0, np.int64)
        hashed = hash_words(self.words.vocabulary)[self.words.ids]
        keys = np.zeros(max(n, 0), np.uint64)
        for i in range(size if n > 0 else 0):
            keys = keys * np.uint64(0xD6E8FEB86659FD93) + hashed[i : i + n]
        keys = mix(keys[starts])
        order = np.argsort(keys, kind="stable")
        keys, starts = keys[order], starts[order]
        new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        last = np.concatenate([first[1:], [len(keys)]]) - 1 if len(first) else first
        #: For each distinct window: hash, where it starts first, its smallest and largest document.
        self.keys, self.at = keys[first], starts[first]
        self.smallest, self.largest = self.word_doc[self.at], self.word_doc[starts[last]]


def _ask(size: int, n_shards: int):
    def ask(key: tuple, table: pa.Table) -> pa.Table:
        block = _Block(table, size)
        parts = shard_slices(block.keys, n_shards)
        return pa.table({
            "block": pa.array([key[0].as_py()] * len(parts), pa.int64()),
            "shard": pa.array([i for i, _ in parts], pa.int64()),
            "windows": pa.array([pack(block.keys[s]) for _, s in parts], pa.binary()),
            "smallest": pa.array([pack(block.smallest[s]) for _, s in parts], pa.binary()),
        })

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """The smallest document of each window over all blocks, as the difference from the block's own."""
    keys = [unpack(x, np.uint64) for x in table["windows"].to_pylist()]
    own = [unpack(x, np.int64) for x in table["smallest"].to_pylist()]
    cuts = np.cumsum([len(x) for x in keys])[:-1]
    every, docs = np.concatenate(keys), np.concatenate(own)
    del keys
    order = np.argsort(every)
    every = every[order]
    groups = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    least = np.minimum.reduceat(docs[order], groups)
    found = np.empty_like(docs)
    found[order] = np.repeat(least, np.diff(np.append(groups, len(every))))
    return pa.table({
        "block": table["block"], "shard": table["shard"],
        "earlier": pa.array([pack(x) for x in np.split(found ^ docs, cuts)], pa.binary()),
    })


def _covered(block: _Block, earliest: np.ndarray, size: int) -> np.ndarray:
    """Which words of the block lie in a window that starts in an earlier document."""
    ids = block.words.ids
    gone = np.zeros(len(ids) + 1, np.int64)
    recurs = np.flatnonzero(earliest < block.largest)
    if not len(recurs):
        return gone[:-1] > 0
    #: For each word: the earliest document of the confirmed window that starts there, where it was first seen.
    known = np.full(len(ids), NO_ID)
    known[block.at[recurs]] = earliest[recurs]
    confirmed = np.zeros(len(ids), bool)
    confirmed[block.at[recurs]] = True
    starts = np.sort(block.at[recurs])
    # Neighbouring windows form a passage. It is compiled as phrases of half a window, end to end, so that
    # every window of the passage holds one of them whole.
    phrase = (size + 1) // 2
    run = np.flatnonzero(np.concatenate([[True], np.diff(starts) != 1]))
    length = np.diff(np.append(run, len(starts)))
    tiles = np.concatenate([np.arange(a, a + n + size - phrase, phrase) for a, n in zip(starts[run], length)])
    codes = (ids % CODES + 1).astype("<u4")
    codes[codes >= 0xD800] += 0x800  # characters from there on are not allowed in a string
    text = codes.tobytes().decode("utf-32-le")
    places: dict[str, list[int]] = {}
    for at in tiles.tolist():
        places.setdefault(text[at : at + phrase], []).append(at)
    automaton = ahocorasick.Automaton()
    for i, words in enumerate(places):
        automaton.add_word(words, i)
    automaton.make_automaton()
    hits = np.fromiter((x for hit in automaton.iter(text) for x in hit), np.int64).reshape(-1, 2)
    count = np.fromiter(map(len, places.values()), np.int64, len(places))
    first = np.concatenate([[0], np.cumsum(count)])
    spots = np.fromiter((x for at in places.values() for x in at), np.int64, first[-1])
    here_ids = np.concatenate([np.full(size, -1), ids, np.full(size, -1)])  # beyond the ends nothing matches
    there_ids = np.concatenate([np.full(size, -2), ids, np.full(size, -2)])
    steps = np.arange(phrase - size, size)  # around a phrase, the words of every window that holds it
    pairs = np.cumsum(count[hits[:, 1]])
    cut = 0
    while cut < len(hits):
        base = pairs[cut - 1] if cut else 0
        end = max(cut + 1, int(np.searchsorted(pairs, base + HITS, "right")))
        n = count[hits[cut:end, 1]]
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        here, there = np.repeat(hits[cut:end, 0] - phrase + 1, n), spots[np.repeat(first[hits[cut:end, 1]], n) + inside]
        for a in range(0, len(here), HITS):
            h, t = here[a : a + HITS], there[a : a + HITS]
            same = here_ids[h[:, None] + steps + size] == there_ids[t[:, None] + steps + size]
            matched = np.concatenate([np.zeros((len(h), 1), np.int64), np.cumsum(same, axis=1)], axis=1)
            for i in range(size - phrase + 1):
                start, source = h + steps[i], t + steps[i]
                whole = np.flatnonzero(matched[:, i + size] - matched[:, i] == size)
                start, source = start[whole], source[whole]
                real = confirmed[source] & (known[source] < block.word_doc[start]) & (block.owner[start + size - 1] == block.owner[start])
                np.add.at(gone, start[real], 1)
                np.add.at(gone, start[real] + size, -1)
        cut = end
    return np.cumsum(gone)[:-1] > 0


def _remove(size: int):
    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, size)
        earliest = block.smallest
        if answers.num_rows:
            answers = answers.sort_by("shard")
            earliest = earliest ^ np.concatenate([unpack(x, np.int64) for x in answers["earlier"].to_pylist()])
        kept = ~_covered(block, earliest, size)
        before = np.concatenate([[0], np.cumsum(kept)])[block.words.starts]
        words = pa.ListArray.from_arrays(pa.array(before, pa.int32()), block.words.flat.filter(pa.array(kept)).cast(pa.string()))
        n_words = np.diff(block.words.starts)
        found = {"n_words": pa.array(n_words), "n_removed": pa.array(n_words - np.diff(before)), "kept": pc.binary_join(words, " ")}
        carried = {name: block.table[name] for name in table.column_names if name.startswith("carried_")}
        return pa.table({"doc_id": block.table["doc_id"]} | found | carried)

    return remove


def remove_repeated_passages(docs: DataFrame, size: int = 13, carry: tuple[str, ...] = (), block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove each word that lies in a window of `size` words which also starts in an earlier document.

    Returns one row per input row: doc_id, n_words, n_removed, kept (the remaining words, joined by
    one space) and, if `carry` names any columns, the struct `carried` with them. Only doc_id, text
    and those columns are read, so others may have any name.

    A null or empty text has no words and an empty `kept`. Rows without a doc_id come after all
    others and remove nothing from each other; nor do rows that share a doc_id. Texts below `size`
    words stay whole. Windows are hashed to 64 bits to find the recurring ones.
    """
    total = text_bytes(docs)
    n_blocks, n_shards = total // block_bytes + 1, total // SHARD_BYTES + 1
    blocks = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", block_of(docs, n_blocks).alias("block"),
        *(F.col(name).alias(f"carried_{i}") for i, name in enumerate(carry)),
    )
    asked = blocks.groupBy("block").applyInArrow(_ask(size, n_shards), "block long, shard long, windows binary, smallest binary")
    answers = asked.groupBy("shard").applyInArrow(_answer, "block long, shard long, earlier binary")
    types = "".join(f", carried_{i} {docs.schema[name].dataType.simpleString()}" for i, name in enumerate(carry))
    kept = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _remove(size), f"doc_id long, n_words long, n_removed long, kept string{types}"
    )
    carried = F.struct(*(F.col(f"carried_{i}").alias(name) for i, name in enumerate(carry))).alias("carried")
    return kept.select("doc_id", "n_words", "n_removed", "kept", *[carried] * bool(carry))

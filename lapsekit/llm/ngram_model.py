"""Score texts with a word-pair language model smoothed by deleted interpolation.

The probability of a token after its predecessor mixes three estimates: uniform over the
vocabulary, the token's share of all tokens, and its share among the followers of the
predecessor. How much each counts depends on how often the predecessor was seen (one set of
weights per power of two). The weights are learned by expectation-maximisation on held-out
counts: each training document in turn is taken out of the counts and predicted from the rest.

Counts are exact over the whole corpus. Each block of documents sends the distinct words and
pairs it holds, and gets back their totals (see `word_blocks`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.word_blocks import (
    BLOCK_BYTES, SHARD_BYTES, block_of, hash_words, mix, pack, shard_slices, split_words, text_bytes, unpack,
)
from lapsekit.session import checkpoint_root

#: Steps per power of two when held-out tokens are summed by the size of their estimates.
STEPS = 4
LEVELS = 64 * STEPS + 2
BASE_ADDS = 0.1


class _Block:
    """The tokens of a block (0 ends a document) and their distinct words and pairs in order of hash."""

    def __init__(self, table: pa.Table):
        words = split_words(table["text"], lower=True)
        n_docs = table.num_rows
        owner = words.owner
        self.tokens = np.zeros(len(words.ids) + n_docs, np.int64)
        self.tokens[np.arange(len(words.ids)) + owner] = words.ids + 1
        self.starts = words.starts + np.arange(n_docs + 1)
        self.owner = np.repeat(np.arange(n_docs), np.diff(self.starts))
        self.train = table["train"].fill_null(False).to_numpy()
        hashed = np.concatenate([np.array([0x5BF03635], np.uint64), hash_words(words.vocabulary)])
        keys = mix(hashed)
        self.word_order = np.argsort(keys)
        self.word_keys = keys[self.word_order]
        own = np.bincount(self.tokens[self.train[self.owner]], minlength=len(keys))
        self.word_counts = own[self.word_order]
        before = np.concatenate([[0], self.tokens[:-1]])
        pairs = mix(hashed[before] * np.uint64(0xD6E8FEB86659FD93) + hashed[self.tokens])
        order = np.argsort(pairs)
        ordered = pairs[order]
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        self.pair = np.empty(len(pairs), np.int64)  # of each token: which distinct pair ends there
        self.pair[order] = np.cumsum(new) - 1
        self.pair_keys = ordered[new]
        self.pair_counts = np.bincount(self.pair[self.train[self.owner]], minlength=len(self.pair_keys))


def _ask(n_shards: int):
    def ask(key: tuple, table: pa.Table) -> pa.Table:
        block = _Block(table)
        rows = [
            {"block": key[0].as_py(), "shard": first + i, "keys": pack(keys[part]), "counts": pack(counts[part])}
            for first, keys, counts in ((0, block.word_keys, block.word_counts), (n_shards, block.pair_keys, block.pair_counts))
            for i, part in shard_slices(keys, n_shards)
        ]
        return pa.Table.from_pylist(rows, pa.schema({"block": pa.int64(), "shard": pa.int64(), "keys": pa.binary(), "counts": pa.binary()}))

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Totals of each key over all blocks, and on one row how many keys were seen in training at all."""
    keys = [unpack(x, np.uint64) for x in table["keys"].to_pylist()]
    cuts = np.cumsum([len(x) for x in keys])[:-1]
    every = np.concatenate(keys)
    del keys
    order = np.argsort(every)
    every = every[order]
    groups = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    counts = np.concatenate([unpack(x, np.int64) for x in table["counts"].to_pylist()])[order]
    sums = np.add.reduceat(counts, groups)
    totals = np.empty_like(counts)
    totals[order] = np.repeat(sums, np.diff(np.append(groups, len(every))))
    kinds = np.zeros(table.num_rows, np.int64)
    kinds[0] = np.count_nonzero(sums)
    return pa.table({
        "block": table["block"], "shard": table["shard"],
        "totals": pa.array([pack(x) for x in np.split(totals, cuts)], pa.binary()), "kinds": pa.array(kinds),
    })


def _own(block: _Block, kind: np.ndarray) -> np.ndarray:
    """How often each token's word or pair occurs in its own document."""
    keys = block.owner * (kind.max(initial=0) + 1) + kind
    order = np.argsort(keys)
    ordered = keys[order]
    groups = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    counts = np.empty_like(keys)
    sizes = np.diff(np.append(groups, len(keys)))
    counts[order] = np.repeat(sizes, sizes)
    return counts


def _previous(values: np.ndarray, starts: np.ndarray, first: np.ndarray | int) -> np.ndarray:
    """Of each token's predecessor; `first` at the start of a document."""
    shifted = np.concatenate([[0], values[:-1]])
    shifted[starts[:-1]] = first
    return shifted


def _bucket(seen: np.ndarray) -> np.ndarray:
    """0 for contexts never seen, else 1 more for each power of two."""
    return np.where(seen > 0, np.frexp(seen.astype(float))[1], 0)


def _look_up(n_shards: int):
    def look_up(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table)
        answers = answers.sort_by("shard")
        totals = np.concatenate([unpack(x, np.int64) for x in answers["totals"].to_pylist()])
        of_word = np.empty(len(block.word_keys), np.int64)
        of_word[block.word_order] = totals[: len(block.word_keys)]
        words, pairs = of_word[block.tokens], totals[len(block.word_keys) :][block.pair]
        own_words, trained = _own(block, block.tokens), block.train[block.owner]
        before = _previous(words, block.starts, of_word[0]) - _previous(own_words, block.starts, 1)
        rest, together = (words - own_words)[trained], (pairs - _own(block, block.pair))[trained]
        before = before[trained]
        with np.errstate(divide="ignore", invalid="ignore"):
            size = np.where(rest > 0, 1 + np.rint(STEPS * np.log2(rest)), 0)
            share = np.where(together > 0, 1 + np.rint(STEPS * np.log2(before / together)), 0)
        cells = np.bincount(((_bucket(before) * LEVELS + size) * LEVELS + share).astype(np.int64))
        held = np.flatnonzero(cells)
        new_words = np.where(answers["shard"].to_numpy() < n_shards, answers["kinds"].to_numpy(), 0).sum()
        return pa.table({
            "doc_ids": [table["doc_id"].to_pylist()], "starts": [pack(block.starts)],
            "words": [pack(words)], "pairs": [pack(pairs)], "ends": [int(of_word[0])],
            "n_trained": [int(trained.sum())], "n_kinds": [int(new_words)], "cells": [held], "held": [cells[held]],
        })

    return look_up


def learn_weights(cells: np.ndarray, held: np.ndarray, n_tokens: int, n_kinds: int) -> np.ndarray:
    """Expectation-maximisation of the mixture weights, a row (uniform, word, pair) for each bucket.

    A cell stands for held-out tokens whose context bucket, word count and pair share are about
    the same. A bucket without any keeps even weights, without pairs for contexts never seen.
    """
    bucket, size, share = cells // LEVELS**2, cells // LEVELS % LEVELS, cells % LEVELS
    estimates = np.stack([
        np.full(len(cells), 1 / (n_kinds + 1)),
        np.where(size > 0, 2.0 ** ((size - 1) / STEPS), 0) / max(n_tokens, 1),
        np.where(share > 0, 2.0 ** (-(share - 1) / STEPS), 0),
    ], axis=1)
    weights = np.full((65, 3), 1 / 3)
    weights[0] = 0.5, 0.5, 0
    seen = np.bincount(bucket, held, minlength=65)[:, None]
    before = -np.inf
    while True:
        parts = weights[bucket] * estimates
        total = parts.sum(axis=1)
        likelihood = float((held * np.log(total)).sum())
        if likelihood - before <= 1e-7 * abs(likelihood):
            return weights
        before = likelihood
        parts *= (held / total)[:, None]
        sums = np.stack([np.bincount(bucket, x, minlength=65) for x in parts.T], axis=1)
        weights = np.where(seen > 0, sums / np.maximum(seen, 1), weights)


def _score(weights: np.ndarray, n_tokens: int, n_kinds: int):
    def score(batches):
        for batch in batches:
            for row in batch.to_pylist():
                starts, words, pairs = (unpack(row[x], np.int64) for x in ("starts", "words", "pairs"))
                before = _previous(words, starts, row["ends"])
                mixed = weights[_bucket(before)]
                chance = mixed[:, 0] / (n_kinds + 1) + mixed[:, 1] * words / max(n_tokens, 1) + mixed[:, 2] * pairs / np.maximum(before, 1)
                base = np.log10((words + BASE_ADDS) / (n_tokens + BASE_ADDS * (n_kinds + 1)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": np.diff(starts),
                    "n_known": np.add.reduceat((words > 0).astype(np.int64), starts[:-1]),
                    "train_tokens": np.full(len(starts) - 1, n_tokens),
                    "base_score": np.add.reduceat(base, starts[:-1]), "score": np.add.reduceat(np.log10(chance), starts[:-1]),
                })

    return score


def score_texts(docs: DataFrame, train: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Learn from the rows where `train` holds and score every row.

    Returns one row per input row: doc_id, n_tokens (words, A-Z lower-cased, and one end),
    n_known (tokens seen in training), train_tokens (all tokens of training), score (log10 of the
    text's probability) and base_score (the same with 0.1 added to every word count, no contexts).

    A null or empty text is just its end. A null in `train` means no. Without any training text
    all tokens are equally likely. Rows may repeat; each is counted and scored. Other columns are
    not read.
    """
    checkpoint_root(docs.sparkSession)
    total = text_bytes(docs)
    n_blocks, n_shards = total // block_bytes + 1, total // SHARD_BYTES + 1
    blocks = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", train.alias("train"), block_of(docs, n_blocks).alias("block"))
    asked = blocks.groupBy("block").applyInArrow(_ask(n_shards), "block long, shard long, keys binary, counts binary")
    answers = asked.groupBy("shard").applyInArrow(_answer, "block long, shard long, totals binary, kinds long")
    counted = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _look_up(n_shards),
        "doc_ids array<long>, starts binary, words binary, pairs binary, ends long, n_trained long, n_kinds long, cells array<long>, held array<long>",
    ).checkpoint()
    n_tokens, n_kinds = counted.agg(F.sum("n_trained"), F.sum("n_kinds")).first()
    # At most 65 buckets of LEVELS x LEVELS cells, whatever the corpus.
    cells = counted.select(F.explode(F.arrays_zip("cells", "held")).alias("x")).groupBy("x.cells").agg(F.sum("x.held").alias("held")).toPandas()
    weights = learn_weights(cells["cells"].to_numpy(np.int64), cells["held"].to_numpy(float), n_tokens or 0, n_kinds or 0)
    return counted.mapInArrow(
        _score(weights, n_tokens or 0, n_kinds or 0),
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )

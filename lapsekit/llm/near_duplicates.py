"""Group near-duplicate texts: MinHash bands find candidates, odd sketches screen them.

Texts are compared as sets of word shingles. Texts with the same set are one *node*. Nodes that
agree on a band of MinHash values are candidates; their odd sketches (parity bitmaps of the
MinHash samples, whose difference counts the samples they disagree on) rule out most of the
others, and full sets confirm the rest.

A bucket of candidates may hold a large part of all texts, so its pairs are never listed. Each bucket
draws its own hub, so a text meets a different one in most of its buckets, and groups grow together
once every text is compared with the closest few. Then only members outside a bucket's largest group
are left. They are compared with the whole bucket, slice by slice, inside a join that emits just the
links. Every pair of candidates thus ends up in one group or compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.llm.components import connected_components, stored
from lapsekit.llm.word_blocks import hash_words, mix, split_words, text_slices
from lapsekit.session import checkpoint_root

SAMPLES = 264
#: Two texts at the limit of similarity agree on no band with this probability at most.
MISSED = 2e-6
SKETCH_BITS = 1024
#: Tables of number pairs with at most this many rows (3 MB) are sent to all tasks, so that texts and sets needn't be shuffled.
FEW_ROWS = 100_000
#: A text is first compared with so many of its buckets' hubs. Groups of random links, three from each member, hold together.
HUBS = 3
#: Shingles of a bucket that a task holds at a time (40 MB); larger buckets are cut into slices.
SLICE_SHINGLES = 5_000_000
_FACTORS = np.random.default_rng(7).integers(1, 1 << 32, (SAMPLES, 1), np.uint32) | np.uint32(1)
_SHIFTS = np.random.default_rng(8).integers(1, 1 << 32, (SAMPLES, 1), np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of `size` words, hashed and sorted; a shorter text is one shingle."""
    words = split_words(texts, lower=True)
    hashed = hash_words(words.vocabulary)[words.ids]
    keys = np.zeros(max(len(hashed) - size + 1, 0), np.uint64)
    for i in range(size if len(keys) else 0):
        keys = keys * np.uint64(0xD6E8FEB86659FD93) + hashed[i : i + len(keys)]
    keys = mix(keys)
    sets = []
    for a, b in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
        if 0 < b - a < size:
            whole = np.array([b - a], np.uint64)
            for i in range(a, b):
                whole = whole * np.uint64(0xD6E8FEB86659FD93) + hashed[i : i + 1]
            sets.append(mix(whole))
        else:
            shingles = np.sort(keys[a : max(b - size + 1, a)])
            sets.append(shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])] if len(shingles) else shingles)
    return sets


def band_rows(similarity: float) -> int:
    """How many samples a band can have: 6 for a similarity of 0.8, fewer for less."""
    for rows in (6, 4, 3, 2, 1):
        if (1 - similarity**rows) ** (SAMPLES // rows) <= MISSED:
            return rows
    raise ValueError(f"similarity must be 0.1 or more, not {similarity}")


def _signature(shingles: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketch of a set."""
    least = np.full(SAMPLES, np.uint32(0xFFFFFFFF))
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 4096):  # a piece stays in the processor's cache
        np.minimum(least, ((short[i : i + 4096] ^ _SHIFTS) * _FACTORS).min(axis=1), out=least)
    samples = mix(least.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(40)))
    keys = np.zeros(SAMPLES // rows, np.uint64)
    for column in samples.reshape(-1, rows).T:
        keys = keys * np.uint64(0xD6E8FEB86659FD93) + column
    parity = np.bincount((samples % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return mix(keys).view(np.int64), np.packbits(parity.astype(np.uint8)).view(np.int64)


def _sign(size: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch["text"], size)
            signed = [_signature(x, rows) if len(x) else (None, None) for x in sets]
            nodes = [int(mix(np.array([mix(x).sum()]) + np.uint64(len(x))).view(np.int64)[0]) if len(x) else None for x in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "text_key": batch["text_key"], "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                "node": pa.array(nodes, pa.int64()), "bands": pa.array([x for x, _ in signed], pa.list_(pa.int64())),
                "sketch": pa.array([x for _, x in signed], pa.list_(pa.int64())),
            })

    return sign


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [x.view(np.int64) for x in shingle_sets(batch["text"], size)]
            yield pa.RecordBatch.from_pydict({"node": batch["node"], "shingles": pa.array(found, pa.list_(pa.int64()))})

    return sets


def _linked(a: Column, b: Column, similarity: float) -> Column:
    """Whether two sets are similar enough: shared >= similarity * (all of both - shared)."""
    return F.size(F.array_intersect(a, b)) * (1 + similarity) >= (F.size(a) + F.size(b)) * similarity - 1e-6


def sketch_limit(similarity: float) -> int:
    """How many bits the sketches of two sets of this similarity differ in at most, save once in a million."""
    unlike = SAMPLES * (1 - similarity)
    unlike += 5.5 * np.sqrt(unlike * similarity)
    bits = SKETCH_BITS * (1 - np.exp(-4 * unlike / SKETCH_BITS)) / 2
    return int(np.ceil(bits))


def _distance(a: Column, b: Column) -> Column:
    return reduce(add, (F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH_BITS // 64)))


def _few(rows: DataFrame) -> DataFrame:
    """The rows, marked to be sent to all tasks of a join if there are few of them."""
    return F.broadcast(rows) if rows.count() <= FEW_ROWS else rows


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group texts that a chain of links connects; a link is a Jaccard similarity of at least `similarity`.

    `similarity` can be 0.1 or more; the lower it is, the more candidates there are.

    Returns one row per input row: doc_id, text_key (a hash of the text), n_shingles, group_key (null
    without words) and component_id, the smallest doc_id of the group.

    A text shorter than a shingle is one shingle. A null text or one without words has none and is
    a group by itself. Rows may repeat or share an id; they are grouped by their text. A missing
    doc_id is never the smallest of a group unless all are missing. Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    signed = stored(docs.mapInArrow(
        _sign(shingle_words, band_rows(similarity)), "doc_id long, text_key long, n_shingles long, node long, bands array<long>, sketch array<long>"
    ))
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.first("bands").alias("bands"), F.first("sketch").alias("sketch"), F.min("text_key").alias("text_key")
    )
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    drawn = F.min(F.expr("node ^ bucket")).bitwiseXOR(F.col("bucket"))  # another node in each bucket, as if by lot
    shared = banded.groupBy("bucket").agg(drawn.alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(banded.join(shared, "bucket"))
    wanted = stored(nodes.select("node", "sketch", "text_key").join(members.select("node").distinct(), "node"))
    sketches = wanted.select("node", "sketch")
    texts = _few(wanted.select("node", "text_key")).join(docs, "text_key").select("node", "text")
    sets = stored(texts.mapInArrow(_sets(shingle_words), "node long, shingles array<long>").dropDuplicates(["node"]))
    far = sketch_limit(similarity)

    hubs = members.where("node != hub").select("node", F.col("hub").alias("other")).distinct()
    hubs = hubs.join(sketches, "node").join(sketches.toDF("other", "other_sketch"), "other")
    hubs = hubs.select("node", "other", _distance(F.col("sketch"), F.col("other_sketch")).alias("distance")).where(F.col("distance") <= far)
    nearest = F.row_number().over(Window.partitionBy("node").orderBy("distance", "other"))
    hubs = stored(hubs.withColumn("place", nearest).where(F.col("place") <= HUBS).select("node", "other"))
    others = _few(hubs.select("other").distinct()).join(sets.toDF("other", "other_shingles"), "other").alias("o")
    linked = _linked(F.col("shingles"), F.col("other_shingles"), similarity)
    links = _few(hubs).join(sets, "node").alias("h").join(others, (F.col("h.other") == F.col("o.other")) & linked)
    roots = connected_components(links.select("node", "h.other"))

    placed = members.select("bucket", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = placed.groupBy("bucket", "root").agg(F.count("*").alias("n")).groupBy("bucket")
    mixed = groups.agg(F.max_by("root", "n").alias("most"), F.count("*").alias("groups")).where("groups > 1").drop("groups")
    placed = stored(placed.join(mixed, "bucket"))
    compared = stored(_few(placed.select("node").distinct()).join(sets, "node").join(sketches, "node"))
    sizes = placed.join(compared.select("node", F.size("shingles").alias("n")), "node").groupBy("bucket").agg(F.sum("n").alias("n"))
    slices = sizes.select("bucket", F.ceil(F.col("n") / SLICE_SHINGLES).alias("slices"))
    placed = placed.join(slices, "bucket").join(compared, "node")
    rest = placed.where("root != most").withColumn("slice", F.explode(F.expr("sequence(1L, slices)"))).alias("r")
    whole = placed.withColumn("slice", F.pmod(F.xxhash64("node"), "slices") + 1).alias("w")
    # Both of a pair may be outside the largest group; one of the two comparisons is enough then.
    once = F.expr("r.bucket = w.bucket AND r.slice = w.slice AND r.root != w.root AND (w.root = w.most OR r.node < w.node)")
    close = _distance(F.col("r.sketch"), F.col("w.sketch")) <= far
    links = rest.join(whole, once & close & _linked(F.col("r.shingles"), F.col("w.shingles"), similarity))
    links = stored(links.select("r.node", F.col("w.node").alias("other")).distinct())
    if not links.isEmpty():
        roots = connected_components(roots.toDF("node", "other").union(links))
    placed = signed.select("doc_id", "text_key", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "root", "left").select(
        "doc_id", "text_key", "n_shingles", F.col("root").alias("group_key"),
        F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents, with all their columns, without near-duplicates: of each group the smallest doc_id stays.

    Rows that repeat a doc_id and its text are one document. Texts without words all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, similarity).where("group_key is not null")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key")).alias("first")
    chosen = groups.groupBy("group_key").agg(first).select(F.col("first.doc_id").alias("chosen_id"), F.col("first.text_key").alias("chosen_key"))
    rows = docs.select(
        F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
        F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).alias("has_words"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (F.col("text_key") == F.col("chosen_key"))
    kept = rows.where("has_words").join(chosen, same, "left_semi").dropDuplicates(["doc_id", "text_key"])
    return kept.union(rows.where("not has_words")).select("document.*")

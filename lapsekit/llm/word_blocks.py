"""Documents in bounded blocks: split words, pack number columns, look keys up corpus-wide.

Word statistics of a large corpus have about as many distinct keys (word pairs, word
windows) as words. Shuffling one row per key would move several times the text itself. The
helpers here let a task handle one *block* of documents, a bounded amount of text, and send
one compressed array per key range instead. A block's keys are sorted, so the reply can be an
array in the same order, without the keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text that one task holds at a time, and text per range of keys.
BLOCK_BYTES = 6 << 20
SHARD_BYTES = 24 << 20


@dataclass
class Words:
    """The words of some texts: `ids` index `vocabulary`; text i has ids[starts[i]:starts[i + 1]]."""

    ids: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array
    flat: pa.Array

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def whole_texts(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The texts in one array of their own, null ones as empty.

    The copy matters: some Arrow functions misread a slice that was cast to another type.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    return texts.cast(pa.large_string()).fill_null("").take(pa.array(np.arange(len(texts))))


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Words are runs of anything but ASCII white space; a null text has none. `lower` folds A-Z only."""
    texts = whole_texts(texts)
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat, offsets = lists.flatten(), lists.offsets.to_numpy()
    real = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    flat = flat.filter(real)
    coded = flat.dictionary_encode()
    return Words(coded.indices.to_numpy().astype(np.int64), before[offsets - offsets[0]], coded.dictionary, flat)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    return pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over their range."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(32))


def pack(values: np.ndarray) -> bytes:
    """Compress an integer array, one byte plane after another, so that small or sorted numbers take few bytes."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, dtype: type) -> np.ndarray:
    """The array that `pack` got."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(planes.reshape(size, -1).T).view(dtype).ravel()


def text_bytes(docs: DataFrame) -> int:
    """Bytes in all texts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def block_of(docs: DataFrame, n_blocks: int) -> Column:
    """The block of a row. The text's ends take part, so rows that share an id or lack one still spread."""
    return F.pmod(F.xxhash64("doc_id", F.octet_length("text"), F.substring("text", 1, 64)), F.lit(n_blocks))


def shard_slices(keys: np.ndarray, n_shards: int) -> list[tuple[int, slice]]:
    """Cut sorted 64-bit keys into equal ranges of the key space; ranges without keys are left out."""
    edges = np.array([(i << 64) // n_shards for i in range(1, n_shards)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    return [(i, slice(a, b)) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]


def text_slices(batches: Iterable[pa.RecordBatch], most: int = BLOCK_BYTES, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about `most` bytes in a text or binary column, or one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)

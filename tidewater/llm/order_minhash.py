"""Order MinHash: document fingerprints that are sensitive to edit distance.

An ordinary MinHash sees a text as a bag of k-mers and cannot tell a text from one
with its paragraphs swapped. Here each k-mer carries the number of its occurrence,
and each of ``HASHES`` hash functions selects the ``TUPLE`` smallest of them. They
are put back into the order they have in the text, and hashed together. Two
fingerprints agree in a place if the same k-mers were selected in the same order, so
the share of equal places falls with the edit distance of the texts.

A k-mer is ``KMER`` characters (code points) long. A text with fewer characters
is a k-mer of its own; NULL counts as the empty text. Equal texts have equal
fingerprints. Long texts are hashed block by block, in bounded memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewater.llm.jaccard_join import mixed

KMER = 8  # a power of two
TUPLE = 2
HASHES = 64
PLACE_HEX = 4  # hexadecimal digits of each place of a fingerprint
BLOCK = 4096  # k-mers hashed together

_random = np.random.Generator(np.random.PCG64(20))
_FACTORS = _random.integers(0, 1 << 32, HASHES, np.uint32)[:, None] | np.uint32(1)
_ROWS = np.arange(HASHES)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def kmer_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each k-mer in text order."""
    if len(text) < KMER:
        return np.array([xxhash.xxh3_64_intdigest(text.encode())], np.uint64)
    total, size, weight = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64), 1, _STEP
    while size < KMER:  # two neighbours of equal size make one of twice the size
        total = total[:-size] * weight + total[size:]
        size, weight = 2 * size, mixed(weight[None])[0] | np.uint64(1)
    return mixed(total)


def numbered(hashes: np.ndarray) -> np.ndarray:
    """``hashes`` with the occurrence number mixed in, so that all differ."""
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    ordered = np.sort((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64))
    places = (ordered & low).astype(np.int64)
    first = np.ones(len(hashes), bool)
    first[1:] = (ordered[1:] ^ ordered[:-1]) > low
    ranks = np.arange(len(hashes))
    again = ranks - np.maximum.accumulate(np.where(first, ranks, 0))
    out = hashes.copy()
    repeats = np.flatnonzero(again)
    out[places[repeats]] = mixed(hashes[places[repeats]] + again[repeats].astype(np.uint64) * _STEP)
    return out


def smallest(values: np.ndarray, count: int = TUPLE) -> np.ndarray:
    """For each hash function the places of its ``count`` smallest values, in text order."""
    low = values.astype(np.uint32)
    places, hashes = [], []
    room = np.empty((HASHES, min(BLOCK, len(low))), np.uint32)
    for at in range(0, len(low), BLOCK):
        some = low[at : at + BLOCK]
        block = np.multiply(some, _FACTORS, out=room[:, : len(some)])
        for _ in range(min(count, block.shape[1])):
            place = block.argmin(axis=1)
            places.append(place + at)
            hashes.append(block[_ROWS, place])
            block[_ROWS, place] = np.uint32(0xFFFFFFFF)
    best = np.argsort(np.stack(hashes, axis=1), axis=1, kind="stable")[:, :count]
    return np.sort(np.take_along_axis(np.stack(places, axis=1), best, axis=1), axis=1)


def fingerprint_of(text: str | None) -> str:
    values = numbered(kmer_hashes(text or ""))
    chosen = values[smallest(values)]
    total = np.zeros(HASHES, np.uint64)
    for place in range(chosen.shape[1]):
        total = mixed(total * _STEP + chosen[:, place])
    return (total & np.uint64(16**PLACE_HEX - 1)).astype(">u2").tobytes().hex()


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Column function: the fingerprint of a text, ``HASHES`` places of ``PLACE_HEX`` digits."""
    return pa.array((fingerprint_of(t.as_py()) for t in texts), pa.string())


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of places in which two fingerprints agree, from 0 to 1; NULL if either is NULL."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    starts = F.array(*[F.lit(1 + PLACE_HEX * i) for i in range(HASHES)])
    equal = F.filter(starts, lambda at: F.substr(a, at, F.lit(PLACE_HEX)) == F.substr(b, at, F.lit(PLACE_HEX)))
    return F.when(a.isNotNull() & b.isNotNull(), F.size(equal) / HASHES)

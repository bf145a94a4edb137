"""Long byte strings that occur more than once in a corpus, and texts without them.

A repeat is a string of ``length`` bytes that starts at two or more places, in
one text or several. Only strings of that one length are compared, for equality.

One suffix array of a whole corpus fits no machine. So every string of
``length`` bytes is assigned to a core, a shorter string inside it that depends
on its content only: the k-gram with the smallest hash, extended to the side
that has room. Equal strings have equal cores, and neighbouring strings with one
core form a segment.

Most repeats are segments that occur as a whole more than once; their digests
show that. Only different segments of one core are compared string by string,
one copy of each: a few are sorted together, while those of a core with many (a
passage in thousands of different surroundings) are dealt out by the digest of
each string, so no task needs to hold all of them.

NULL and short texts have no repeats. ``doc_id`` must identify a row: texts of
rows that share an id, or have none, are not searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored

LENGTH = 400
GRAM = 32  # bytes of the k-gram that a core is built around
BLOCK = 1 << 20  # string starts looked at together
SORTED_SEGMENTS = 200  # different segments of a core that are sorted in memory, at most

_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _smallest_gram(data: bytes, length: int) -> np.ndarray:
    """For each start of a string of ``length`` bytes, where its smallest k-gram begins."""
    count = len(data) - GRAM + 1
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    hashes = eight[:count].copy()
    for at in range(8, GRAM, 8):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * _ODD[0] + eight[at : at + count]
    hashes = (hashes ^ (hashes >> np.uint64(29))) * _ODD[1]
    hashes ^= hashes >> np.uint64(32)
    places, covered, window = np.arange(count, dtype=np.int32), 1, length - GRAM + 1
    while covered < window:
        step = min(covered, window - covered)
        later = hashes[step:] < hashes[:-step]  # the first of equal ones wins
        hashes = np.where(later, hashes[step:], hashes[:-step])
        places = np.where(later, places[step:], places[:-step])
        covered += step
    return places


def core_runs(data: bytes, length: int = LENGTH) -> tuple[list[int], list[bytes], list[int], list[int]]:
    """Core hash, digest of the segment, first and last string start of each run of strings that share a core."""
    room = (length - GRAM + 1) // 2
    cores, firsts, lasts = [], [], []
    for block in range(0, len(data) - length + 1, BLOCK):
        part = data[block : block + BLOCK + length - 1]
        grams = _smallest_gram(part, length)
        starts = np.where(grams - np.arange(len(grams)) >= room, grams - room, grams)
        edges = np.flatnonzero(np.diff(starts)) + 1
        first = np.concatenate(([0], edges))
        cores += [xxhash.xxh3_64_intdigest(part[c : c + room + GRAM]) - (1 << 63) for c in starts[first].tolist()]
        firsts += (first + block).tolist()
        lasts += (np.concatenate((edges, [len(grams)])) - 1 + block).tolist()
    digests = [xxhash.xxh3_128_digest(data[a : b + length]) for a, b in zip(firsts, lasts)]
    return cores, digests, firsts, lasts


def repeated_starts(segments: list[bytes], length: int = LENGTH, keep_first: bool = False) -> list[list[int]]:
    """For each segment, in order of position, the starts of strings that occur again.

    ``keep_first`` leaves out the first occurrence of each string.
    """
    owners = [(number, at) for number, s in enumerate(segments) for at in range(len(s) - length + 1)]
    strings = [segments[number][at : at + length] for number, at in owners]
    order = sorted(range(len(strings)), key=strings.__getitem__)  # equal strings by position
    found: list[list[int]] = [[] for _ in segments]
    earlier = False
    for i, place in enumerate(order):
        later = i + 1 < len(order) and strings[place] == strings[order[i + 1]]
        if earlier or (later and not keep_first):
            number, at = owners[place]
            found[number].append(at)
        earlier = later
    return found


def _covered(starts: list[int], length: int) -> list[tuple[int, int]]:
    """Runs of bytes covered by strings at ``starts``."""
    runs: list[tuple[int, int]] = []
    for at in sorted(starts):
        if runs and at <= runs[-1][1]:
            runs[-1] = (runs[-1][0], at + length)
        else:
            runs.append((at, at + length))
    return runs


def _group_repeats(rows: list[tuple[int, int, bytes]], length: int, keep_first: bool) -> Iterator[tuple[int, int, int]]:
    """``(doc_id, start, end)`` of repeats among the different segments of one core."""
    rows.sort(key=lambda r: r[:2])
    for (doc_id, first, _), starts in zip(rows, repeated_starts([r[2] for r in rows], length, keep_first)):
        for start, end in _covered(starts, length):
            yield doc_id, first + start, first + end


def _sorted_repeats(segments: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeats among segments whose cores have few; the segments of a core are sorted in one task."""

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
            columns = list(zip(*found)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "end"])

        core, group, found = None, [], []
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("core", "doc_id", "first", "data"))):
                if row[0] != core:
                    found += _group_repeats(group, length, keep_first)
                    core, group = row[0], []
                group.append(row[1:])
            if len(found) > 10_000:
                yield batch_of(found)
                found = []
        found += _group_repeats(group, length, keep_first)
        yield batch_of(found)

    by_core = segments.select("core", "doc_id", "first", "data").repartition("core").sortWithinPartitions("core")
    return by_core.mapInArrow(repeats, "doc_id long, start long, end long")


def _dealt_repeats(segments: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeats among any number of segments, found by the digests of their strings."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                columns: list[list] = [[], [], []]
                for doc_id, first, data in zip(*(batch.slice(at, 100)[c].to_pylist() for c in ("doc_id", "first", "data"))):
                    count = len(data) - length + 1
                    columns[0] += [xxhash.xxh3_128_digest(data[i : i + length]) for i in range(count)]
                    columns[1] += [doc_id] * count
                    columns[2] += range(first, first + count)
                types = (pa.binary(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["string", "doc_id", "start"])

    found = segments.select("doc_id", "first", "data").mapInArrow(strings, "string binary, doc_id long, start long")
    earliest = [F.min(F.struct("doc_id", "start")).alias("earliest")] if keep_first else []
    repeated = found.groupBy("string").agg(F.count(F.lit(1)).alias("n"), *earliest).where("n > 1").drop("n")
    again = found.join(stored(repeated, "repeated_strings"), "string")
    if keep_first:
        again = again.where(F.struct("doc_id", "start") != F.col("earliest"))
    return again.select("doc_id", "start", (F.col("start") + length).alias("end"))


def find_repeats(
    docs: DataFrame, length: int = LENGTH, keep_first: bool = False, sorted_segments: int = SORTED_SEGMENTS
) -> DataFrame:
    """``doc_id``, ``text`` and ``pieces`` of each text with repeats.

    ``pieces`` cover the repeated bytes (of later copies only, if
    ``keep_first``), as ``start`` and ``end`` in the text's UTF-8 bytes. They
    may overlap; ``merged`` joins them. Cores with more than ``sorted_segments``
    different segments are not sorted in one task; the result is the same.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = core_runs((text.as_py() or "").encode(), length)
                columns[0] += [doc_id] * len(found[0])
                for column, values in zip(columns[1:], found):
                    column += values
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "core", "digest", "first", "last"]
            )

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, spans in zip(*(batch[c] for c in ("doc_id", "text", "spans"))):
                data, spans = text.as_py().encode(), spans.as_py()
                for at in range(0, len(spans), 5000):
                    some = spans[at : at + 5000]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "core": [s["core"] for s in some],
                            "many": [s["many"] for s in some],
                            "doc_id": [doc_id.as_py()] * len(some),
                            "first": [s["first"] for s in some],
                            "data": [data[s["first"] : s["last"] + length] for s in some],
                        }
                    )

    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    shared_ids = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "shared_ids")
    docs = docs.join(shared_ids, "doc_id", "left_anti")
    cores = stored(docs.mapInArrow(runs, "doc_id long, core long, digest binary, first long, last long"), "text_cores")
    # Counts are stored before they are joined: then a join on a common core can be split at run time.
    shared = stored(cores.groupBy("core").count().where("count > 1").select("core"), "shared_cores")
    cores = stored(cores.join(shared, "core"), "shared_segments")
    place = F.min(F.struct("doc_id", "first", "last")).alias("place")
    different = stored(cores.groupBy("core", "digest").agg(F.count(F.lit(1)).alias("copies"), place), "different_segments")

    copies = cores.join(different.where("copies > 1"), ["core", "digest"])
    if keep_first:
        copies = copies.where("doc_id != place.doc_id OR first != place.first")
    copies = copies.select("doc_id", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    kinds = stored(different.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "segment_kinds")
    span = F.struct("core", (F.col("kinds") > sorted_segments).alias("many"), "place.first", "place.last")
    spans = different.join(kinds, "core").groupBy(F.col("place.doc_id").alias("doc_id")).agg(F.collect_list(span).alias("spans"))
    segments = docs.join(spans, "doc_id").mapInArrow(cut_out, "core long, many boolean, doc_id long, first long, data binary")
    segments = stored(segments, "compared_segments")

    found = (
        copies.union(_sorted_repeats(segments.where("NOT many"), length, keep_first))
        .union(_dealt_repeats(segments.where("many"), length, keep_first))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("pieces"))
    )
    return docs.join(found, "doc_id")


def merged(pieces: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted runs from ``pieces`` that may overlap or touch."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(pieces):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def cut(data: bytes, cuts: list[tuple[int, int]]) -> bytes:
    """``data`` without the given byte runs."""
    kept, at = [], 0
    for start, end in cuts:
        kept.append(data[at:start])
        at = end
    return b"".join([*kept, data[at:]])


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, keep_first: bool = False, sorted_segments: int = SORTED_SEGMENTS
) -> DataFrame:
    """What is left of each text with repeats: ``doc_id``, ``n_removed``, ``n_spans``, ``kept``.

    ``kept`` holds bytes, as a cut may fall inside a character.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, pieces in zip(*(batch[c] for c in ("doc_id", "text", "pieces"))):
                data = text.as_py().encode()
                cuts = merged([(p["start"], p["end"]) for p in pieces.as_py()])
                kept = cut(data, cuts)
                rows.append((doc_id.as_py(), len(data) - len(kept), len(cuts), kept))
            if rows:
                names = ["doc_id", "n_removed", "n_spans", "kept"]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return find_repeats(docs, length, keep_first, sorted_segments).mapInArrow(
        remove, "doc_id long, n_removed long, n_spans long, kept binary"
    )

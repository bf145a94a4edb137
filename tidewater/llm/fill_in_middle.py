"""Fill-in-the-middle: texts rearranged so that a model learns to complete gaps.

A text is cut at two places into prefix, middle and suffix, and written with the
middle last, each part behind its mark. Cuts fall between units (lines), never
inside. Where they fall depends on the document's key and a seed only, so a
document is transformed alike in every run and on every machine.

Finding the n-th unit of a text takes the units of all that comes before. Texts of a
corpus share much of their content, so a text is first divided where its own bytes say
so (a rolling hash of the last bytes), which divides equal passages alike wherever
they stand. What is known of a chunk, the ends of its units and its number of
characters, is remembered and found again by the chunk's content, compared in full.
Adding up the counts of the chunks gives the number of units and the chunk that a cut
falls into; only there are ends looked at.

NULL counts as the empty text. Empty texts and texts that contain a mark stay as they are.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
TRANSFORMED_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50

WINDOW = 8  # bytes that decide whether a chunk ends
CHUNK_BITS = 10  # one place in 2 ** CHUNK_BITS ends a chunk
LONGEST_CHUNK = 1 << 16
REMEMBERED_BYTES = 32 << 20  # of chunks, in each worker

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end; the last ends with the text."""
    ends: list[int] = []
    if len(data) > WINDOW:
        windows = np.ndarray((len(data) - WINDOW + 1,), "<u8", data, strides=(1,))
        ends = (np.flatnonzero(windows * _FACTOR >> np.uint64(64 - CHUNK_BITS) == 0) + WINDOW).tolist()
    if not ends or ends[-1] < len(data):
        ends.append(len(data))
    bounded, at = [], 0
    for end in ends:
        bounded += range(at + LONGEST_CHUNK, end, LONGEST_CHUNK)
        bounded.append(end)
        at = end
    return bounded


class Chunk(NamedTuple):
    """What is remembered of a chunk: the ends of its lines, and its characters."""

    line_ends: np.ndarray
    characters: int

    @classmethod
    def of(cls, data: bytes) -> Chunk:
        raw = np.frombuffer(data, np.uint8)
        return cls(np.flatnonzero(raw == 10) + 1, int(np.count_nonzero(raw & 0xC0 != 0x80)))


class Chunks:
    """Known chunks by content. Forgets them all once they take too much memory."""

    def __init__(self, limit: int = REMEMBERED_BYTES):
        self.limit, self.held, self.known = limit, 0, {}

    def look_up(self, data: bytes) -> Chunk:
        chunk = self.known.get(data)
        if chunk is None:
            if self.held > self.limit:
                self.known, self.held = {}, 0
            chunk = self.known[data] = Chunk.of(data)
            self.held += len(data) + chunk.line_ends.nbytes + 200
        return chunk


class Lines:
    """The lines of a text, counted chunk by chunk. A last line needs no newline."""

    def __init__(self, data: bytes, chunks: Chunks):
        self.data, self.ends = data, chunk_ends(data) if data else []
        self.starts = [0, *self.ends]
        self.parts = [chunks.look_up(data[a:b]) for a, b in zip(self.starts, self.ends)]
        self.lines_upto = list(accumulate(len(p.line_ends) for p in self.parts))
        self.characters_upto = [0, *accumulate(p.characters for p in self.parts)]
        newlines = self.lines_upto[-1] if self.parts else 0
        self.count = newlines + (bool(data) and not data.endswith(b"\n"))

    def end_of(self, line: int) -> tuple[int, int]:
        """Bytes and characters of the first ``line`` lines."""
        if line == 0:
            return 0, 0
        if line == self.count:
            return len(self.data), self.characters_upto[-1]
        number = bisect_left(self.lines_upto, line)
        part, start = self.parts[number], self.starts[number]
        end = start + int(part.line_ends[line - self.lines_upto[number] - 1])
        inside = np.frombuffer(self.data, np.uint8, end - start, start)
        return end, self.characters_upto[number] + int(np.count_nonzero(inside & 0xC0 != 0x80))


def random_numbers(key: object, seed: int) -> list[int]:
    """Four numbers below 2 ** 32 that depend on the key and the seed."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


class Transformed(NamedTuple):
    """A rearranged text; ``form`` is plain (unchanged), psm or spm, by the order of the parts."""

    output: str
    form: str
    n: int
    prefix_chars: int | None
    middle_chars: int | None


def transform(
    key: object,
    text: str | None,
    chunks: Chunks,
    seed: int = SEED,
    transformed_percent: int = TRANSFORMED_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> Transformed:
    text = text or ""
    data = text.encode()
    lines = Lines(data, chunks)
    one, two, form, order = random_numbers(key, seed)
    marked = any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or form % 100 >= transformed_percent:
        return Transformed(text, "plain", lines.count, None, None)
    first, last = sorted((one % (lines.count + 1), two % (lines.count + 1)))
    (a, a_chars), (b, b_chars) = lines.end_of(first), lines.end_of(last)
    prefix, middle, suffix = PREFIX + data[:a].decode(), MIDDLE + data[a:b].decode(), SUFFIX + data[b:].decode()
    sizes = lines.count, a_chars, b_chars - a_chars
    if order % 100 < suffix_first_percent:
        return Transformed(suffix + prefix + middle, "spm", *sizes)
    return Transformed(prefix + suffix + middle, "psm", *sizes)


_RESULT = (
    StructType()
    .add("output", StringType())
    .add("form", StringType())
    .add("n", LongType())
    .add("prefix_chars", LongType())
    .add("middle_chars", LongType())
)
_ARROW_TYPES = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
_chunks = Chunks()


@F.arrow_udf(_RESULT)
def rearranged(keys: pa.Array, texts: pa.Array) -> pa.Array:
    """Column function: the text of a document (key, text) with its middle last.

    Gives ``output``, ``form``, the number of lines ``n``, and the characters of
    prefix and middle, NULL if the text stayed as it was.
    """
    rows = [transform(k.as_py(), t.as_py(), _chunks) for k, t in zip(keys, texts)]
    columns = zip(*rows) if rows else [()] * 5
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, _ARROW_TYPES)], Transformed._fields)


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that a rearranged one was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )

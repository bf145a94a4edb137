"""Tokenised corpora as binary shards: one id array and its document boundaries.

A shard has two files. ``.ids`` holds the token ids of its documents one after
the other, in the narrowest unsigned type that fits the vocabulary. ``.bounds``
holds two Elias-Fano sequences: where each document ends, and the documents'
ids. Shards follow each other in ascending document id.

NULL and empty texts have the end id only. Rows that share an id stay apart, in
the order of their texts; rows without an id come first.
"""

from __future__ import annotations

import os
import string
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidewater.llm.elias_fano import EliasFano
from tidewater.llm.storage import new_folder, open_file, open_new_file, stored

END_ID = 1

# Words whose ids a task remembers; the memory is emptied when full.
REMEMBERED_WORDS = 600_000

# An ordinary character that stands between words encoded together.
_MARK = "\x01"
# Punctuation that may follow a word of letters.
_ENDINGS = ".,;:!?"
_OTHER_SPACES = "\t\n\r\x0b\x0c"

_BOUNDS_HEADER = "<Bqq"  # bytes per id, rows without an id, smallest id


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _words(text: str) -> list[str]:
    for space in _OTHER_SPACES:
        text = text.replace(space, " ")
    return text.split(" ")


class WordEncoder:
    """Token ids of whole texts for a tokenizer that drops white space.

    Such a tokenizer never joins what white space separates, so the ids of a
    text are those of its words in turn. New words go to the tokenizer many at
    a time; frequent ones are remembered. Where the tokenizer marks the last
    token of each run of letters, and sets punctuation apart, words of letters
    are learned without the punctuation after them.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.width = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.known: dict[str, bytes] = {}
        mark = self._ids(_MARK)
        if len(mark) != 1 or len(self._ids("a b")) != len(self._ids("a")) + len(self._ids("b")):
            raise ValueError("the tokenizer must treat white space as a mere separator")
        self.mark = mark[0]
        self.last = self._last_tokens()
        capitals = string.ascii_uppercase
        self.ignores_case = np.array_equal(self._ids(capitals), self._ids(capitals.lower()))

    def _last_tokens(self) -> np.ndarray | None:
        """For each id, whether it ends a run of letters; None if ids do not tell."""
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        if not suffix or any(c + suffix not in vocabulary for c in ByteLevel.alphabet()):
            return None
        if any(len(self._ids("a" + c)) != 1 + len(self._ids(c)) for c in _ENDINGS):
            return None
        last = np.zeros(max(vocabulary.values()) + 1, bool)
        last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        return last

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.width)

    def _remember(self, words: list[str], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        data, size = ids.tobytes(), ids.itemsize
        for word, a, b in zip(words, (starts * size).tolist(), (ends * size).tolist(), strict=True):
            self.known[word] = data[a:b]

    def _learn_any(self, words: list[str]) -> None:
        plain = [w for w in words if _MARK not in w]
        for at in range(0, len(plain), 100):
            some = plain[at : at + 100]
            ids = self._ids(f" {_MARK} ".join(some))
            marks = np.flatnonzero(ids == self.mark)
            self._remember(some, ids, np.append(0, marks + 1), np.append(marks, len(ids)))
        for word in set(words).difference(plain):
            self.known[word] = self._ids(word).tobytes()

    def _learn_letters(self, words: list[str]) -> None:
        for at in range(0, len(words), 100):
            some = words[at : at + 100]
            ids = self._ids(" ".join(some))
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(some):
                self._remember(some, ids, np.append(0, ends[:-1]), ends)
            else:  # normalising has split a word
                self._learn_any(some)

    def _learn(self, words: list[str]) -> None:
        if self.last is None:
            return self._learn_any(words)
        parts, others = {}, set()
        for word in words:
            stem = word.rstrip(_ENDINGS)
            if stem.isalpha():
                ending = word[len(stem) :]
                parts[word] = (stem.lower() if self.ignores_case and stem.isascii() else stem, ending)
                others.add(ending)
            else:
                others.add(word)
        self._learn_any(list(others.difference(self.known)))
        self._learn_letters(list({stem for stem, _ in parts.values()}.difference(self.known)))
        for word, (stem, ending) in parts.items():
            self.known[word] = self.known[stem] + self.known[ending]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, in ``width``."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        split = [_words(t or "") for t in texts]
        self._learn(list(set().union(*split).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def write_shards(docs: DataFrame, tokenizer_path: str, folder: str | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into shards below ``folder`` (default: a new shared one).

    Returns ``path`` (without suffix), ``first_id``, ``documents``, ``tokens``
    and ``start``, the number of ids in all shards before.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    folder = folder or new_folder(spark, "token_shards")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoder(definition.value)
        end = np.array([END_ID], coder.width).tobytes()
        path, out = f"{folder}/{uuid.uuid4().hex}", None
        ids, ends, total = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                encoded = [e + end for e in coder.encode(part["text"].to_pylist())]
                out = out or open_new_file(path + ".ids")
                out.write(b"".join(encoded))
                sizes = np.array([len(e) for e in encoded]) // len(end)
                ends.append(total + np.cumsum(sizes))
                total = int(ends[-1][-1])
                ids += part["doc_id"].to_pylist()
        if out is None:
            return
        out.close()
        present = np.array([i for i in ids if i is not None], np.int64)
        least = int(present[0]) if len(present) else 0
        with open_new_file(path + ".bounds") as bounds:
            bounds.write(struct.pack(_BOUNDS_HEADER, len(end), len(ids) - len(present), least))
            bounds.write(EliasFano.of(np.concatenate(ends)).to_bytes())
            bounds.write(EliasFano.of(present - least).to_bytes())
        row = {"path": path, "first_id": None if len(present) < len(ids) else least, "documents": len(ids), "tokens": total}
        yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema(
        [("path", pa.string()), ("first_id", pa.int64()), ("documents", pa.int64()), ("tokens", pa.int64())]
    )
    ordered = docs.select(F.col("doc_id").cast("long"), "text")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text")
    written = stored(
        ordered.mapInArrow(write, "path string, first_id long, documents long, tokens long"), "token_shards"
    )
    start, rows = 0, []
    for row in written.orderBy(F.asc_nulls_first("first_id")).collect():  # one row per shard
        rows.append((*row, start))
        start += row.tokens
    return spark.createDataFrame(rows, "path string, first_id long, documents long, tokens long, start long")


class Shard:
    """One shard opened for reading single documents or all of them."""

    def __init__(self, path: str):
        with open_file(path + ".bounds") as f:
            data = f.read()
        self.width, self.unnamed, self.least = struct.unpack_from(_BOUNDS_HEADER, data)
        data = data[struct.calcsize(_BOUNDS_HEADER) :]
        self.ends, size = EliasFano.from_bytes(data)
        self.ids, _ = EliasFano.from_bytes(data[size:])
        self.file = open_file(path + ".ids")

    def span(self, number: int) -> tuple[int, int]:
        """First id and end of the ``number``-th document, counted in ids."""
        return (self.ends.select(number - 1) if number else 0), self.ends.select(number)

    def tokens(self, first: int, end: int) -> np.ndarray:
        self.file.seek(first * self.width)
        return np.frombuffer(self.file.read((end - first) * self.width), f"<u{self.width}").astype("<u4")


def read_shards(shards: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` (unsigned 32-bit) of every document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                shard = Shard(path)
                ends = shard.ends.values()
                starts = np.concatenate(([0], ends[:-1]))
                names = [None] * shard.unnamed + (shard.ids.values() + shard.least).tolist()
                at = 0
                while at < len(ends):
                    # About four million ids at a time, one document at least.
                    to = max(at + 1, int(np.searchsorted(ends, starts[at] + (1 << 22), "right")))
                    tokens = shard.tokens(int(starts[at]), int(ends[to - 1]))
                    cuts = (ends[at:to] - starts[at]).tolist()
                    values = [tokens[a:b].tobytes() for a, b in zip([0, *cuts], cuts)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(names[at:to], pa.int64()),
                            pa.array(base + starts[at:to], pa.int64()),
                            pa.array((ends - starts)[at:to], pa.int64()),
                            pa.array(values, pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    at = to

    files = shards.select("path", "start")
    count = max(files.count(), 1)
    return files.repartitionByRange(count, "start").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )

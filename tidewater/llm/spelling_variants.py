"""Spelling variants: words of a corpus grouped around their most frequent spelling.

Two words are near if one inserted, deleted or replaced letter makes one of the
other. Comparing all words with all others is out of the question, and so is
joining every possible edit of every word with the vocabulary. So the edits are
first looked up in Bloom filters of the vocabulary, one per word length, which
fit into every executor's memory; only the few that seem to be words take part in
a join, which removes those that are not.

Hashes of edits follow from the hash of the word in a few operations each, without
building the edited strings. A filter never exceeds ``FILTER_BYTES``: a larger
vocabulary is looked up in several passes, each with the words of one slice.

Words are runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF), only A-Z being
lower-cased. NULL and wordless texts have none; an empty corpus gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.jaccard_join import mixed
from tidewater.llm.storage import stored

MIN_LETTERS = 5
MIN_COUNT = 3
FORM_FACTOR = 2  # a word's form must be so many times as frequent

BLOCK_BYTES = 1 << 22  # text looked at together
FILTER_BYTES = 32 << 20
WORD_BITS = 20  # of the filter, per word
LONGEST_SHARD = 64  # longer words share one filter
WORDS_A_TASK = 50_000

_BASE = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_BASE, -1, 1 << 64))

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), 0xC3]] = True  # 0xC3 begins each of U+00C0 to U+00FF
_APART = re.compile(rb"[\x00-@\[-`{-\x7f]")


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """The texts in UTF-8, apart from each other, in blocks of about ``size`` bytes that cut no word."""
    held, total = [], 0
    for text in texts:
        data, at = (text.as_py() or "").encode(), 0
        while len(data) - at > size:
            cut = _APART.search(data, at + size)
            if cut is None:
                break
            yield data[at : cut.start()]
            at = cut.start()
        held.append(data[at:])
        total += len(data) - at
        if total > size:
            yield b"\n".join(held)
            held, total = [], 0
    yield b"\n".join(held)


def letter_runs(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and length of each word in the bytes of a lower-cased UTF-8 text."""
    inside = _LETTER[raw]
    inside[1:] |= raw[:-1] == 0xC3
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def words_of(data: bytes) -> pa.StringArray:
    """All words of a UTF-8 text in their order."""
    data = data.lower()
    starts, lengths = letter_runs(np.frombuffer(data, np.uint8))
    bounds = np.empty(2 * len(starts) + 1, np.int32)  # words are every other piece of the text
    bounds[:-1:2], bounds[1::2], bounds[-1] = starts, starts + lengths, len(data)
    pieces = pa.StringArray.from_buffers(2 * len(starts), pa.py_buffer(bounds), pa.py_buffer(data))
    return pieces.take(pa.array(np.arange(0, len(pieces), 2)))


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``: how often each word occurs in the texts of ``docs``.

    Only words of ``min_letters`` or more letters and ``min_count`` or more occurrences.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in text_blocks(batch["text"]):
                words = words_of(data)
                found = words.filter(pc.greater_equal(pc.utf8_length(words), min_letters)).value_counts()
                yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _terms(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each letter adds to its word's hash, and the weight of each place."""
    weights = np.cumprod(np.full(letters.shape[1], _BASE, np.uint64), dtype=np.uint64)
    return mixed(letters.astype(np.uint64) + np.uint64(1)) * weights, weights


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of equal length, and their letters as a matrix; a bounded number at a time."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]).tolist():
        places = np.flatnonzero(lengths == length)
        step = max(1, (1 << 16) // length)
        for at in range(0, len(places), step):
            some = places[at : at + step]
            letters = "".join(words.take(pa.array(some)).to_pylist()).encode("utf-32-le")
            yield some, np.frombuffer(letters, "<u4").reshape(len(some), length)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    hashes = np.zeros(len(words), np.uint64)
    for places, letters in _by_length(words):
        hashes[places] = _terms(letters)[0].sum(axis=1, dtype=np.uint64)
    return hashes


class WordFilter:
    """Blocked Bloom filters, one for each word length.

    A word sets four bits of one 64-bit block, so a look-up touches one place in
    memory. With several ``slices``, a filter holds the words of one of them.
    """

    def __init__(self, counts: dict[int, int], slices: int = 1, number: int = 0):
        self.slices, self.number = np.uint64(slices), np.uint64(number)
        self.sizes = {shard: n * WORD_BITS // (64 * slices) + 1 for shard, n in counts.items()}
        firsts = np.concatenate(([0], np.cumsum(list(self.sizes.values()), dtype=np.int64)))
        self.firsts = dict(zip(self.sizes, firsts.tolist()))
        self.blocks = np.zeros(int(firsts[-1]), np.uint64)

    @staticmethod
    def shard(length: int) -> int:
        return min(length, LONGEST_SHARD)

    def places(self, shard: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each hash belongs to the slice, its block and its bits."""
        spread = mixed(hashes)
        block = (spread >> np.uint64(32)) * np.uint64(self.sizes[shard]) >> np.uint64(32)
        bits = np.zeros(hashes.shape, np.uint64)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << (spread >> np.uint64(shift) & np.uint64(63))
        ours = np.True_ if self.slices == 1 else (spread >> np.uint64(24)) % self.slices == self.number
        return ours, block.astype(np.int64) + self.firsts[shard], bits

    def holds(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """Whether a word of ``length`` letters may have the hash; a few wrong ones are let through."""
        shard = self.shard(length)
        if shard not in self.sizes:
            return np.zeros(hashes.shape, bool)
        ours, block, bits = self.places(shard, hashes)
        return (self.blocks[block] & bits == bits) & ours


def near_hashes(letters: np.ndarray, alphabet: np.ndarray, known: WordFilter) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edits that may be words: rows of ``letters`` and hashes.

    Edits delete a letter, or replace it by a later one of ``alphabet``. Each pair
    of near words is met once: from the longer one, or from the one with the earlier letter.
    """
    length = letters.shape[1]
    terms, weights = _terms(letters)
    whole = terms.sum(axis=1, dtype=np.uint64)[:, None]
    upto = np.cumsum(terms, axis=1, dtype=np.uint64)
    shorter = upto - terms + (whole - upto) * _BACK
    found = known.holds(length - 1, shorter)
    found[:, 1:] &= letters[:, 1:] != letters[:, :-1]  # either letter of a double leaves the same word
    rows, places = np.nonzero(found)
    yield rows, shorter[rows, places]
    for letter in alphabet:
        value = mixed(np.array([letter], np.uint64) + np.uint64(1))
        other = whole - terms + value * weights
        rows, places = np.nonzero(known.holds(length, other) & (letters < letter))
        yield rows, other[rows, places]


def _vocabulary(words: DataFrame) -> DataFrame:
    """``words`` with their hash and the filter they belong to, stored."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = pc.min_element_wise(pc.utf8_length(batch["word"]), LONGEST_SHARD).cast(pa.int32())
            columns = [batch["word"], batch["n"], pa.array(word_hashes(batch["word"]).view(np.int64)), shard]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "hash", "shard"])

    return stored(words.select("word", "n").mapInArrow(hashed, "word string, n long, hash long, shard int"), "vocabulary")


def _filled(empty: WordFilter, vocabulary: DataFrame) -> WordFilter:
    """``empty`` with the words of its slice; Spark merges each block before it is sent."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, hashes = batch["shard"].to_numpy(), batch["hash"].to_numpy().view(np.uint64)
            for shard in np.unique(shards).tolist():
                ours, block, bits = empty.places(shard, hashes[shards == shard])
                ours = np.broadcast_to(ours, block.shape)
                columns = [pa.array(block[ours]), pa.array(bits[ours].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["block", "bits"])

    found = vocabulary.select("shard", "hash").mapInArrow(blocks, "block long, bits long")
    merged = found.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    empty.blocks[merged["block"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return empty


def _seeming_words(vocabulary: DataFrame, filter_bytes: int) -> DataFrame:
    """``source`` and ``edit``: hashes of words and of those of their edits that seem to be words."""
    spark = vocabulary.sparkSession
    counts = {r.shard: r["count"] for r in vocabulary.groupBy("shard").count().collect()}
    total = sum(counts.values())
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r.letter) for r in letters if r.letter), np.uint32)
    slices = max(1, -(-total * WORD_BITS // (8 * filter_bytes)))
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // WORDS_A_TASK))
    dealt = vocabulary.select("word", "hash").repartition(tasks, "hash")

    def one_pass(number: int) -> DataFrame:
        known = spark.sparkContext.broadcast(_filled(WordFilter(counts, slices, number), vocabulary))

        def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes = batch["hash"].to_numpy()
                for places, letters in _by_length(batch["word"]):
                    for rows, found in near_hashes(letters, alphabet, known.value):
                        columns = [pa.array(hashes[places[rows]]), pa.array(found.view(np.int64))]
                        yield pa.RecordBatch.from_arrays(columns, ["source", "edit"])

        return stored(dealt.mapInArrow(edits, "source long, edit long"), "seeming_words")

    return reduce(DataFrame.union, map(one_pass, range(slices)))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following the forms from each word ends.

    Each round doubles the steps taken. Chains are short, as a form is at least
    ``FORM_FACTOR`` times as frequent as its word.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        new = stored(roots.join(ahead, "root", "left").select("word", "root", "ahead"), "roots")
        if new.where("ahead IS NOT NULL").isEmpty():
            return new.select("word", "root")
        roots = new.select("word", F.coalesce("ahead", "root").alias("root"))


def group_variants(words: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Each row of ``words`` (distinct ``word``, ``n``) with its near words and its usual spelling.

    ``n_near`` counts near words. ``form`` is the most frequent of them (ties: the
    first in code-point order) if it occurs ``FORM_FACTOR`` times as often as the
    word, and ``form_n`` how often it does. ``root`` is where following forms ends,
    the word itself if it has none.
    """
    vocabulary = _vocabulary(words)
    # Words could share a hash: each pair of hashes is joined once, and the words themselves decide.
    pairs = (
        _seeming_words(vocabulary, filter_bytes)
        .distinct()
        .join(vocabulary.select(F.col("hash").alias("edit"), F.col("word").alias("b"), F.col("n").alias("b_n")), "edit")
        .join(vocabulary.select(F.col("hash").alias("source"), F.col("word").alias("a"), F.col("n").alias("a_n")), "source")
        .where(F.levenshtein("a", "b", 1) == 1)
    )
    there = F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n"))
    back = F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))
    near = pairs.select(F.inline(F.array(there, back)))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    judged = vocabulary.join(near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best), "word", "left")
    usual = -F.col("best.less") >= FORM_FACTOR * F.col("n")
    judged = stored(
        judged.select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        ),
        "near_words",
    )
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

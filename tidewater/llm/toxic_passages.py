"""Toxic passages as maximum-scoring segments of a text.

Training compares how many toxic and clean texts use each word stem, with a
Dirichlet prior taken from the stems' overall frequency; stems that are
significantly commoner in toxic texts form a lexicon of log-odds. A word scores
its stem's log-odds, every other word the log-odds of standing in a toxic passage
although it is not in the lexicon, which are below 0. So some forty ordinary words
outweigh a toxic one. In a text, every maximal segment of positive total is found in one
linear pass.

How surprising a segment is follows from extreme-value theory: in clean text of
``n`` words, segments reach a total of ``x`` about ``K n exp(-x)`` times. What a
total has beyond ``ln(1 + K n)`` is evidence. It is summed over the significant
passages and turned into a probability by a curve fitted to the training texts.

NULL and empty texts have no passage and get the lowest score. Without any
toxic training text the lexicon is empty and every text gets that score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from tidewater.llm.storage import stored

# Labelled texts used for training at most, and stems in the lexicon at most.
TRAINING_TEXTS = 20_000
LEXICON_STEMS = 50_000

# A word stands for itself and its beginnings of these lengths, so that
# inflected forms not seen in training are recognised.
STEM_CHARS = (4, 5, 6)

PRIOR_SHARE = 0.1  # weight of the Dirichlet prior, as a share of the training texts
MIN_Z = 4.0  # how significant a stem's log-odds must be
MIN_LOG_ODDS = 2.0

# Share of a toxic passage's words that are in the lexicon; in clean text it is near 0.
TOXIC_SHARE = 1 / 12

_WORD = re.compile(r"\w+")
_MEMORY = 300_000  # words whose score a task remembers


class ToxicModel(NamedTuple):
    """Log-odds by stem, the score of all other words, K, and the curve from evidence to odds."""

    lexicon: dict[str, float]
    other_word: float = math.log(1 - TOXIC_SHARE)
    k: float = 0.0
    offset: float = -5.0
    slope: float = 1.0


def stems(word: str) -> list[str]:
    """The word, marked as whole, and its beginnings."""
    return [word + "$", *(word[:n] for n in STEM_CHARS if len(word) >= n)]


class Passage(NamedTuple):
    start: int
    end: int
    total: float


def maximal_segments(places: list[int], scores: list[float], other: float) -> list[Passage]:
    """All maximal segments of a text whose words at ``places`` have positive ``scores``.

    Every other word scores ``other`` (below 0). Linear in the number of places:
    each segment remembers the last one before it that started lower, so no
    comparison is made twice.
    """
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, start, end, lower one
    total, seen = 0.0, 0
    for place, score in zip(places, scores):
        total += other * (place - seen)
        low, high, start = total, total + score, place
        total, seen = high, place + 1
        lower = len(found) - 1
        while lower >= 0:
            if found[lower][0] >= low:
                lower = found[lower][4]
            elif found[lower][1] >= high:
                break
            else:  # joining gives a larger total than either part
                low, _, start, _, before = found[lower]
                del found[lower:]
                lower = before
        found.append((low, high, start, place + 1, lower))
    return [Passage(start, end, high - low) for low, high, start, end, _ in found]


class Scorer:
    """Scores whole texts with one model."""

    def __init__(self, model: ToxicModel):
        self.model = model
        self.memory: dict[str, float] = {}

    def _word_score(self, word: str) -> float:
        if len(self.memory) > _MEMORY:
            self.memory.clear()
        get = self.model.lexicon.get
        score = self.memory[word] = max(get(stem, 0.0) for stem in stems(word))
        return score

    def passages(self, text: str | None) -> tuple[int, list[Passage]]:
        """Number of words, and the maximal segments in word positions."""
        words = _WORD.findall(text.lower()) if text else []
        known = self.memory.get
        scores = [s if (s := known(w)) is not None else self._word_score(w) for w in words]
        places = list(compress(range(len(scores)), scores))
        return len(words), maximal_segments(places, [scores[p] for p in places], self.model.other_word)

    def judge(self, text: str | None) -> tuple[float, list[Passage]]:
        """Score from 0 to 1 and the significant passages."""
        n, found = self.passages(text)
        chance = math.log1p(self.model.k * n)
        significant = [p for p in found if p.total > chance]
        evidence = sum(p.total - chance for p in significant)
        odds = self.model.offset + self.model.slope * evidence
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, odds)))), significant


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {0: Counter(), 1: Counter()}

    def rows() -> pa.RecordBatch:
        names = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(names, pa.string())]
        columns += [pa.array([counts[k][s] for s in names], pa.int64()) for k in (0, 1)]
        return pa.RecordBatch.from_arrays(columns, ["stem", "clean", "toxic"])

    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = set(_WORD.findall((text or "").lower()))
            counts[toxic].update({stem for word in words for stem in stems(word)})
        if len(counts[0]) + len(counts[1]) > 500_000:
            yield rows()
            counts = {0: Counter(), 1: Counter()}
    yield rows()


def train(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS) -> ToxicModel:
    """Fit a model to at most ``max_texts`` labelled texts.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1; rows with NULL are ignored). Which texts are used depends
    on a hash of their ids only. The bounded list of labels is sent to the
    executors, so texts are not shuffled.
    """
    spark = docs.sparkSession
    chosen = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_texts)
    )
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+")
    texts = stored(
        docs.select("doc_id", "text", words.alias("words"))
        .join(F.broadcast(chosen), "doc_id")
        .groupBy(_family(F.col("words")).alias("family"), "toxic")
        .agg(F.min("text").alias("text")),  # the same text in every run
        "toxic_training",
    )
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not n_toxic:
        return ToxicModel({})

    counts = texts.mapInArrow(_count_stems, "stem string, clean long, toxic long").groupBy("stem").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    prior_texts = PRIOR_SHARE * (n_clean + n_toxic)
    weight = PRIOR_SHARE * (F.col("clean") + F.col("toxic"))

    def log_odds(seen: Column, texts_in_class: int) -> Column:
        return F.log((seen + weight) / (texts_in_class + prior_texts - seen - weight + 0.5))

    lexicon = (
        counts.where("toxic >= 2")
        .select(
            "stem",
            (log_odds(F.col("toxic"), n_toxic) - log_odds(F.col("clean"), n_clean)).alias("score"),
            F.sqrt(1 / (F.col("toxic") + weight) + 1 / (F.col("clean") + weight)).alias("error"),
        )
        .where((F.col("score") > MIN_Z * F.col("error")) & (F.col("score") > MIN_LOG_ODDS))
        .orderBy(F.desc(F.col("score") / F.col("error")), "stem")
        .limit(LEXICON_STEMS)
        .collect()
    )
    return _calibrate(texts, ToxicModel({r.stem: r.score for r in lexicon}))


def _family(words: Column) -> Column:
    """Smallest hash of three words in a row: mostly equal for copies of one text.

    One text per family is enough; many copies would make its rare words look toxic.
    """
    last = F.size(words) - 3
    hashes = F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.array_min(hashes)


def _calibrate(texts: DataFrame, model: ToxicModel) -> ToxicModel:
    """Fit K to the clean training texts, then the curve from evidence to odds to all.

    Brings one small row per training text to the driver, ``TRAINING_TEXTS`` at most.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            found = [scorer.passages(t) for t in batch["text"].to_pylist()]
            columns = [[n for n, _ in found], [[p.total for p in some] for _, some in found]]
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.list_(pa.float64()))],
                ["toxic", "words", "totals"],
            )

    rows = texts.select("text", "toxic").mapInArrow(segments, "toxic int, words long, totals array<double>").collect()
    clean = [r for r in rows if not r.toxic]
    reached = sum(len(r.totals) for r in clean) + 0.5
    k = reached * math.exp(MIN_LOG_ODDS) / (sum(r.words for r in clean) + 1.0)
    evidence = np.array([sum(max(0.0, t - math.log1p(k * r.words)) for t in r.totals) for r in rows])
    offset, slope = _logistic(evidence, np.array([r.toxic for r in rows], float))
    return model._replace(k=k, offset=offset, slope=slope)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 50) -> tuple[float, float]:
    """Offset and slope of a logistic curve, by Newton's method; ``ridge`` keeps the slope finite."""
    features, weights = np.column_stack([np.ones_like(x), np.minimum(x, 20.0)]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (p - y) + ridge * weights
        curvature = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(2)
        change = np.clip(np.linalg.solve(curvature, gradient), -2, 2)
        weights -= change
        if np.abs(change).max() < 1e-6:
            break
    return float(weights[0]), float(max(weights[1], 0.0))


_RESULT = StructType().add("score", DoubleType()).add(
    "passages",
    ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType()).add("total", DoubleType())),
)


def toxicity(model: ToxicModel, docs: DataFrame, text: str = "text") -> Column:
    """Column with ``score`` and the significant ``passages`` (in word positions) of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by LEXICON_STEMS
    arrow = pa.struct(
        [
            ("score", pa.float64()),
            ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("total", pa.float64())]))),
        ]
    )

    @F.arrow_udf(_RESULT)
    def score(texts: pa.Array) -> pa.Array:
        scorer = Scorer(shared.value)
        judged = (scorer.judge(t.as_py()) for t in texts)
        return pa.array(({"score": s, "passages": [p._asdict() for p in found]} for s, found in judged), arrow)

    return score(text)

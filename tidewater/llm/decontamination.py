"""Finding benchmark passages in training documents, even with words replaced.

Spaced seeds: a mask picks five of the next six or seven words and ignores the
others, so a replaced word that falls on an ignored place changes no hash. All
seeds of the documents are joined with those of the benchmark. Around each hit
the passage is laid over the document and compared word by word.

A document is contaminated by an item when, at one alignment, it holds at least
``MIN_SHARE`` of the item's words, or ``MIN_RUN`` matching words in a stretch
of which four fifths match. Items shorter than a mask have no seed; their few
words stand in many clean texts, so only a document that consists of nothing
else counts. NULL and empty texts contain nothing. Items with equal words count
as one, under the smallest id.

Everything is built from DataFrame functions. Seeds and hits are narrow rows;
texts are joined only with documents that have a hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored

# Places of the words each mask looks at. With every fifth word of a 15-word
# passage replaced, 99.9 % of passages still share a seed.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 3, 5, 6))
SPAN = 1 + max(m[-1] for m in MASKS)

MIN_SHARE = 0.8
MIN_RUN = 13

_BETWEEN_WORDS = r"[^\p{L}\p{N}]+"


def word_list(text: Column | str) -> Column:
    """Lower-case words of letters and digits; may start or end with an empty one."""
    return F.split(F.lower(text), _BETWEEN_WORDS)


def seeds(texts: DataFrame, key: str) -> DataFrame:
    """``key``, ``at`` (word position) and ``seed`` of each mask at each position of ``words``."""
    last = F.size("words") - SPAN
    places = F.when(last >= 0, F.sequence(F.lit(0), last))  # NULL gives no rows
    at = texts.select(key, "words", F.explode(places).alias("at"))
    hashes = [
        F.xxhash64(F.lit(number), *[F.col("words")[F.col("at") + place] for place in mask])
        for number, mask in enumerate(MASKS)
    ]
    return at.select(key, "at", F.explode(F.array(*hashes)).alias("seed"))


def _padded(words: Column) -> Column:
    """Words with room for the longer mask at the end, so that the last ones have all seeds."""
    return F.concat(words, F.array_repeat(F.lit(""), SPAN - 1 - MASKS[0][-1]))


def _matches() -> Column:
    """For each word of the item, whether the document has it at the aligned place."""
    return F.transform(
        "item_words",
        lambda word, i: F.coalesce(F.get("words", F.col("shift") + i) == word, F.lit(False)),
    )


def _longest_run(matches: Column) -> Column:
    """Most matching words in a stretch where each mismatch is paid for by four matches."""
    start = F.struct(F.lit(0).alias("sum"), F.lit(0).alias("hits"), F.lit(0).alias("best"))

    def step(state: Column, match: Column) -> Column:
        total = state["sum"] + F.when(match, 1).otherwise(-4)
        hits = F.when(total > 0, state["hits"] + match.cast("int")).otherwise(0)
        return F.struct(
            F.greatest(total, F.lit(0)).alias("sum"),
            hits.alias("hits"),
            F.greatest(state["best"], hits).alias("best"),
        )

    return F.aggregate(matches, start, step, lambda state: state["best"])


def _whole_texts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents whose words are exactly those of an item without seeds."""
    most = MASKS[0][-1]
    parts = F.split(F.lower("text"), _BETWEEN_WORDS)
    # Splitting stops early in longer texts. An empty part may stand at either end.
    short = docs.where(F.size(F.split("text", _BETWEEN_WORDS, most + 3)) <= most + 2)
    n = F.size("item_words")
    return (
        short.select("doc_id", parts.alias("parts"))
        .select("doc_id", F.filter("parts", lambda w: w != "").alias("item_words"), (F.col("parts")[0] == "").alias("gap"))
        .join(items.where(n.between(1, most)), "item_words")
        .select("doc_id", "item_id", n.alias("n"), (-F.col("gap").cast("int")).alias("before"))
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per contaminated document and benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Returns ``doc_id``, ``item_id``,
    ``matched_words``, ``item_words`` and ``word_at`` (where in the document
    the item would start; below 0 if its beginning is missing).
    """
    items = (
        benchmark.select("item_id", F.filter(word_list("text"), lambda w: w != "").alias("item_words"))
        .groupBy("item_words")
        .agg(F.min("item_id").alias("item_id"))
    )
    whole = _whole_texts(docs, items).select("doc_id", "item_id", F.struct(F.col("n").alias("matched"), "before", "n").alias("found"))
    items = items.where(F.size("item_words") > MASKS[0][-1])
    texts = docs.select("doc_id", _padded(word_list("text")).alias("words"))
    item_seeds = seeds(items.select("item_id", _padded(F.col("item_words")).alias("words")), "item_id")
    hits = stored(
        seeds(texts, "doc_id")
        .join(item_seeds.withColumnRenamed("at", "item_at"), "seed")
        .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct(),
        "leak_hits",
    )
    compared = (
        texts.join(hits, "doc_id")
        .join(items, "item_id")
        .select("doc_id", "item_id", "shift", F.size("item_words").alias("n"), _matches().alias("matches"))
        .select(
            "doc_id",
            "item_id",
            "n",
            "shift",
            F.size(F.filter("matches", lambda m: m)).alias("matched"),
            _longest_run(F.col("matches")).alias("run"),
        )
        .where((F.col("matched") >= F.col("n") * MIN_SHARE) | (F.col("run") >= MIN_RUN))
    )
    found = compared.select("doc_id", "item_id", F.struct("matched", (-F.col("shift")).alias("before"), "n").alias("found"))
    return found.union(whole).groupBy("doc_id", "item_id").agg(F.max("found").alias("best")).select(
        "doc_id",
        "item_id",
        F.col("best.matched").alias("matched_words"),
        F.col("best.n").alias("item_words"),
        (-F.col("best.before")).alias("word_at"),
    )

"""Quality rules whose strictness depends on the host a document comes from.

A single document is thin evidence: a list of prices breaks a symbol rule, a
poem repeats its lines. So failures are first counted per host, the rate of
small hosts is drawn towards the corpus by a beta prior fitted to all hosts,
and the resulting verdict decides how much a document of that host may break:

* trusted host: one soft rule may fail,
* ordinary host: no soft rule may fail,
* poor host: the document must also do with half as many symbols.

A clean document is thus kept whatever its host; one that breaks a base rule
goes in any case. Everything is built from DataFrame functions.

Defined results for odd input: a NULL or empty text has no words and fails the
base rules; documents without a host are judged by the corpus-wide rate; rows
that share an id are judged one by one; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_BREAK = r"[ \x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

# Soft rules: symbols per word, and the range of the mean word length.
MAX_SYMBOLS_PER_WORD = 0.1
MEAN_WORD_CHARS = (2.0, 15.0)

# Everything but the scripts that put no spaces between words. Where those make
# up half a text, the mean word length says nothing and has no upper limit.
SPACED = r"[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]+"

# Verdicts by the host's shrunken failure rate.
TRUSTED_BELOW = 0.02
POOR_ABOVE = 0.5

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _window_hashes(words: Column, count: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(0), count - WINDOW),
        lambda i: F.xxhash64(*[words[i + k] for k in range(WINDOW)]),
    )


def measure(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id", "source")) -> DataFrame:
    """``keep``, the counts named in ``METRICS`` and ``long_words``, one row per document.

    The words in repeated windows are found inside each row: windows are
    hashed, and only where a text has equal ones are they sorted, so that
    equal neighbours tell which positions repeat.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    row = docs.select(
        F.struct(*keep).alias("key"),
        F.split(F.btrim(whole, F.lit(WHITE_SPACE)), WORD_BREAK).alias("words"),
        F.length(F.regexp_replace(whole, WORD_BREAK, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(whole, SYMBOLS, "")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        whole.alias("whole"),
    )
    long_words = F.col("word_chars") > F.size("words") * MEAN_WORD_CHARS[1]
    unspaced = F.length(F.regexp_replace("whole", SPACED, "")) * 2 >= F.col("word_chars")
    row = row.select(
        "key",
        "words",
        F.when(F.col("word_chars") == 0, 0).otherwise(F.size("words")).alias("n"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(long_words, ~unspaced).otherwise(False).alias("long_words"),
    )
    row = row.withColumn(
        "windows", F.when(F.col("n") >= WINDOW, _window_hashes(F.col("words"), F.col("n")))
    )
    # NULL unless some window repeats: (hash, position) in hash order.
    row = row.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    ordered = F.col("ordered")
    repeated = F.filter(
        ordered,
        lambda w, j: (w["h"] == F.get(ordered, j + 1)["h"])
        | ((j > 0) & (w["h"] == F.get(ordered, j - 1)["h"])),
    )
    covered = F.array_distinct(
        F.flatten(F.transform(repeated, lambda w: F.sequence(w["i"], w["i"] + (WINDOW - 1))))
    )
    return row.select(
        "key.*",
        F.col("n").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.when(ordered.isNull(), 0).otherwise(F.size(covered)).cast("long").alias("n_repeat_words"),
        "long_words",
    )


def base_failed() -> Column:
    """Too few words, or too many of them in passages the text repeats."""
    return (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    )


def soft_failures(strictness: float = 1.0) -> Column:
    """How many soft rules a measured document breaks, with limits narrowed by ``strictness``."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    short_words = F.col("word_chars") / words < MEAN_WORD_CHARS[0]
    return (F.col("n_symbols") / words > MAX_SYMBOLS_PER_WORD / strictness).cast("int") + (
        short_words | F.col("long_words")
    ).cast("int")


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """``host`` and ``failure_rate``, shrunken by a beta prior fitted to all hosts.

    The prior's mean is the corpus rate; its weight follows from how much more
    the hosts' rates vary than chance would make them (method of moments).
    """
    failed = base_failed() | (soft_failures() > 0)
    hosts = measured.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count(F.lit(1)).alias("n"), F.sum(failed.cast("long")).alias("x")
    )
    total = hosts.agg(F.count(F.lit(1)), F.sum("n"), F.sum("x"), F.sum(F.col("x") * F.col("x") / F.col("n"))).first()
    count, n, x, squares = total[0], total[1] or 1, total[2] or 0, total[3] or 0.0
    mean = (x + 0.5) / (n + 1)
    chance = mean * (1 - mean)
    spread = squares / n - (x / n) ** 2 - max(count - 1, 0) * chance / n
    weight = min(max(chance / spread - 1, 1.0), 1e6) if spread > 0 else 1e6
    return hosts.select(
        host, ((F.col("x") + mean * weight) / (F.col("n") + weight)).alias("failure_rate")
    )


def judge(measured: DataFrame, host: str = "source") -> DataFrame:
    """``measured`` with ``base_failed``, ``host_verdict`` and ``kept``.

    ``measured`` is read twice, so pass a stored table.
    """
    rate = F.col("failure_rate")
    verdict = (
        F.when(rate < TRUSTED_BELOW, "trusted").when(rate > POOR_ABOVE, "poor").otherwise("ordinary")
    )
    allowed = (
        F.when(F.col("host_verdict") == "trusted", soft_failures() <= 1)
        .when(F.col("host_verdict") == "poor", soft_failures(strictness=2.0) == 0)
        .otherwise(soft_failures() == 0)
    )
    return (
        measured.join(host_rates(measured, host), host, "left")
        .withColumn("host_verdict", verdict)
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & allowed)
        .drop("failure_rate")
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measure every document of ``docs`` (doc_id, source, text) once and judge it."""
    return judge(stored(measure(docs), "quality"))

"""Spelling variants against a plain search. All words are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from tidewater.llm import spelling_variants as variants

rng = random.Random(3)
STEMS = ["".join(rng.choices("abcdeéÀß", k=rng.randint(4, 9))) for _ in range(60)]


def changed(word: str) -> str:
    at = rng.randrange(len(word) + 1)
    return word[:at] + rng.choice(["", "b", "é"]) + word[at + rng.randint(0, 1) :]


WORDS = list(dict.fromkeys(STEMS + [changed(w) for w in STEMS * 8] + ["aabb", "abb", "x" * 90, "x" * 91, "x" * 3000, "x" * 2999]))
COUNTS = {w: rng.choice([3, 3, 4, 6, 7, 13, 14, 40, 90]) for w in WORDS if w}


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("filter_bytes", [100, 1 << 20])
def test_forms_and_roots_match_comparing_all_words(spark, filter_bytes):
    rows = [(w, n, "clash") for w, n in COUNTS.items()]
    words = spark.createDataFrame(rows, "word string, n long, root string")
    found = {w: [v for v in COUNTS if near(w, v)] for w in COUNTS}
    form = {}
    for word, around in found.items():
        best = min(around, key=lambda v: (-COUNTS[v], v), default=None)
        form[word] = best if best and COUNTS[best] >= 2 * COUNTS[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    got = {r.word: tuple(r)[1:] for r in variants.group_variants(words, filter_bytes).collect()}
    assert got == {w: (form[w], root(w), n, len(found[w]), COUNTS.get(form[w])) for w, n in COUNTS.items()}
    assert sum(f is not None for f in form.values()) > 50
    assert variants.group_variants(words.where("false"), filter_bytes).count() == 0


def test_words_are_counted_as_a_plain_pattern_finds_them(spark):
    texts = [None, "", "12 ..", "Straße, STRASSE straße ×÷ Ünder_ünder", "ab\x00abÿ İstanbul 日本é語abcde", "abc " * 50_000, "z" * 300_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts * 2)], "doc_id long, text string, n int")
    counts = Counter(
        w
        for t in texts * 2
        for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    )
    got = variants.count_words(docs, min_letters=3, min_count=2)
    assert {r.word: r.n for r in got.collect()} == {w: n for w, n in counts.items() if len(w) >= 3 and n >= 2}

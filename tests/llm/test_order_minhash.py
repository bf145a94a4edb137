"""Order MinHash against plain selection. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np

from tidewater.llm import order_minhash as omh

rng = random.Random(11)


def prose(words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words))


def same(a: str, b: str) -> float:
    a, b = omh.fingerprint_of(a), omh.fingerprint_of(b)
    size = omh.PLACE_HEX
    return sum(a[i : i + size] == b[i : i + size] for i in range(0, len(a), size)) / omh.HASHES


def test_repeated_kmers_are_numbered_in_text_order():
    text = "abcdefgh" * 5 + prose(30)
    hashes = omh.kmer_hashes(text)
    kmers = [text[i : i + omh.KMER] for i in range(len(text) - omh.KMER + 1)]
    assert len(set(hashes.tolist())) == len(set(kmers)) and len(hashes) == len(kmers)
    numbered, seen, by_number = omh.numbered(hashes), Counter(), {}
    for kmer, value in zip(kmers, numbered.tolist()):
        assert by_number.setdefault((kmer, seen[kmer]), value) == value
        seen[kmer] += 1
    assert len(set(numbered.tolist())) == len(kmers)


def test_selected_kmers_are_the_smallest_whatever_the_text_length():
    for size in (1, 2, 3, 100, omh.BLOCK, 2 * omh.BLOCK + 7):
        values = np.array(rng.choices(range(1 << 62), k=size), np.uint64)
        low = values.astype(np.uint32)
        want = [sorted(np.argsort(low * f, kind="stable")[: omh.TUPLE].tolist()) for f in omh._FACTORS[:, 0]]
        assert omh.smallest(values).tolist() == want


def test_likeness_follows_edits_and_order():
    a, b = prose(400), prose(400)
    assert same(a, a) == 1 and same(a, b) < 0.05
    assert same(a + " " + b, b + " " + a) < 0.8  # the same words in another order
    slightly, heavily = a[:1000] + "x" + a[1001:], a[: len(a) // 2] + b[: len(b) // 2]
    assert same(a, slightly) > 0.85 > 0.5 > same(a, heavily) > 0.02


def test_column_functions_cover_odd_texts(spark):
    texts = [None, "", "short", "short", "é" * 7, prose(3000), "a" * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = rows.select("doc_id", omh.fingerprint("text").alias("f"))
    got = [r.f for r in prints.orderBy("doc_id").collect()]
    assert got == [omh.fingerprint_of(t) for t in texts]
    assert got[0] == got[1] != got[2] == got[3]
    pairs = spark.createDataFrame([(got[2], got[3]), (got[2], got[4]), (None, got[0])], "a string, b string")
    assert [r.x for r in pairs.select(omh.likeness("a", "b").alias("x")).collect()] == [1.0, same("short", "é" * 7), None]

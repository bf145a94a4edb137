"""Rearranged texts against a plain version. All texts are made up for the tests."""

import hashlib
import random
import re

from tidewater.llm import fill_in_middle as fim

rng = random.Random(5)
SHARED = "\n".join("".join(rng.choices("abc déß日 \n", k=rng.randint(0, 60))) for _ in range(300))
TEXTS = [
    None, "", "\n", "\n\n", "one line", "one\ntwo", "one\ntwo\n", "with <P> in it\n", "<S", ">\r\n<", SHARED,
    "before\n" + SHARED, SHARED + "after", SHARED, "x" * 200_000, ("y" * 70_000 + "\n") * 3, "é" * 9, "\n" * 5000,
]


def plain(key: int, text: str) -> tuple:
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return text, "plain", len(units), None, None
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h[3] % 100 < 50
    return f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}", "spm" if spm else "psm", len(units), len(p), len(m)


def test_rearranged_texts_match_a_plain_version_and_can_be_restored(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash") for i in range(5 * len(TEXTS))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    out = docs.select("doc_id", fim.rearranged("doc_id", "text").alias("out"))
    got = out.select("doc_id", "out.*", fim.restored("out.output", "out.form").alias("restored")).collect()
    assert len(got) == len(rows)
    for row in got:
        text = rows[row.doc_id][1] or ""
        assert tuple(row)[1:6] == plain(row.doc_id, text)
        assert row.restored == text
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert docs.where("false").select(fim.rearranged("doc_id", "text")).count() == 0


def test_chunks_end_alike_wherever_a_passage_stands():
    data = SHARED.encode()
    own = {data[a:b] for a, b in zip([0, *fim.chunk_ends(data)], fim.chunk_ends(data))}
    moved = b"something else " + data
    ends = fim.chunk_ends(moved)
    again = {moved[a:b] for a, b in zip([0, *ends], ends)}
    assert ends[-1] == len(moved) and len(own) > 5
    assert len(own - again) <= 1


def test_forgetting_chunks_changes_nothing():
    forgetful = fim.Chunks(limit=0)
    for key, text in enumerate(TEXTS):
        assert tuple(fim.transform(key, text, forgetful)) == plain(key, text or "")

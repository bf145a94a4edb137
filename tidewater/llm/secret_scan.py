"""Finding credentials in texts, and removing them.

One Aho-Corasick pass finds every keyword of a text. Only there are the
(anchored) patterns tried, and token formats that carry a checksum count only
if it is right. Runs of hexadecimal digits have no keyword and are searched
for directly.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_ASCII_LOWER = {ord(c): ord(c.lower()) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def base62_crc32_holds(token: str) -> bool:
    """Whether the last six characters are the CRC-32 of those after the prefix, in base 62."""
    body, stated = token.partition("_")[2][:-6], token[-6:]
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits == stated


class Rule(NamedTuple):
    """A kind of secret: its keywords (lower case), pattern and final test."""

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    accept: Callable[[re.Match], bool]


# In the order in which spans that start together are listed.
RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        lambda m: len(m[2]) >= 6,
    ),
    Rule("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Rule("hex", (), re.compile(r"[0-9a-f]{24,}"), lambda m: True),
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile(r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
        lambda m: base62_crc32_holds(m[0]),
    ),
    Rule(
        "npm",
        ("npm_",),
        re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
        lambda m: base62_crc32_holds(m[0]),
    ),
)
KINDS = tuple(rule.kind for rule in RULES)


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, rule in enumerate(RULES):
        for word in rule.keywords:
            automaton.add_word(word, (number, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` in code points, sorted; none for NULL or empty text.

    Matches of one kind never overlap: after a match, even one that fails its
    final test, the search goes on behind it. Kinds may overlap each other.
    """
    if not text:
        return []
    lower = text.lower()
    if len(lower) != len(text):  # a few letters grow when lower-cased, which would shift positions
        lower = text.translate(_ASCII_LOWER)
    found = []
    searched_to = [0] * len(RULES)
    hits = [(last - size + 1, number) for last, (number, size) in _keywords().iter(lower)]
    for start, number in sorted(hits):
        if start < searched_to[number]:
            continue
        match = RULES[number].pattern.match(text, start)
        if match:
            searched_to[number] = match.end()
            if RULES[number].accept(match):
                found.append((start, number, match.end()))
    for number, rule in enumerate(RULES):
        if not rule.keywords:
            found += [(m.start(), number, m.end()) for m in rule.pattern.finditer(text)]
    return sorted(found)


def redact(text: str | None, mark: str = "[redacted]") -> str | None:
    """``text`` with each stretch covered by secrets replaced by ``mark``; NULL stays NULL."""
    out, at, open_until = [], 0, -1
    for start, _, end in find_secrets(text):
        if start > open_until:
            out += [text[at:start], mark]
        open_until = max(open_until, end)
        at = open_until
    return text if not out else "".join(out) + text[at:]


_SPAN = StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType())


@F.arrow_udf(ArrayType(_SPAN))
def secret_spans(texts: pa.Array) -> pa.Array:
    """Column function: all secrets of a text by start, then kind; empty for NULL."""
    return pa.array(
        (
            [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_secrets(t.as_py())]
            for t in texts
        ),
        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])),
    )


@F.arrow_udf(StringType())
def redacted(texts: pa.Array) -> pa.Array:
    """Column function: the text without its secrets."""
    return pa.array((redact(t.as_py()) for t in texts), pa.string())


def count_kind(spans, kind: str):
    """How many of the spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans, kinds: tuple[str, ...] | None = None):
    """``kind:start:end`` of the spans (of ``kinds`` only, if given), joined by commas."""
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )

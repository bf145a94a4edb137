"""Byte-level BPE: texts to token ids and back to the exact bytes.

``encode_text`` and ``decode_ids`` are column functions, so they fit into any
``select``. Token ids travel as one binary value per text, each id a
little-endian unsigned 32-bit integer.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files: contractions, words,
# numbers, other symbols, white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Texts longer than this many characters are encoded piece by piece.
PIECE_CHARS = 1 << 16

# No match of the split pattern contains a non-space character followed by
# white space, so a text may be cut between the two without changing a match.
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")

# The pattern engine runs out of stack on hundreds of thousands of white-space
# characters in a row. These are the characters it counts as white space.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def rank_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """Path of a rank file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut ``text`` after about ``size`` characters each, at safe boundaries only.

    A stretch without white space stays whole, however long it is.
    """
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=2)
def encoding(rank_data: bytes) -> tiktoken.Encoding:
    """The encoder for the contents of a rank file; built once per process."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in rank_data.splitlines() if line)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_one(coder: tiktoken.Encoding, text: str | None, piece_chars: int = PIECE_CHARS) -> bytes:
    """Token ids of a whole text.

    In a very long run of white space the split pattern would match all but the
    last character, or the whole run at the end of a text; that match is encoded
    without the pattern.
    """
    text = text or ""
    ids: list[int] = []
    start = 0
    for run in _LONG_SPACE.finditer(text):
        for piece in safe_pieces(text[start : run.start()], piece_chars):
            ids += coder.encode_ordinary(piece)
        start = run.end() if run.end() == len(text) else run.end() - 1
        ids += coder._encode_single_piece(text[run.start() : start])
    for piece in safe_pieces(text[start:], piece_chars):
        ids += coder.encode_ordinary(piece)
    return np.array(ids, "<u4").tobytes()


class BpeCodec:
    """Encoder and decoder columns for one rank file.

    The file is read where the job is started and sent to the executors once;
    it holds one vocabulary, so its size does not depend on the corpus.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as f:
            data = spark.sparkContext.broadcast(f.read())

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            coder = encoding(data.value)
            return pa.array((encode_one(coder, t.as_py()) for t in texts), pa.binary())

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            coder = encoding(data.value)
            return pa.array(
                (
                    None if i is None else coder.decode_bytes(np.frombuffer(i, "<u4").tolist())
                    for i in (x.as_py() for x in ids)
                ),
                pa.binary(),
            )

        self._encode, self._decode = encode, decode

    def encode_text(self, text: Column | str) -> Column:
        """Token ids of the whole text; NULL and the empty text give no ids.

        Strings that look like special tokens are ordinary text.
        """
        return self._encode(text)

    def decode_ids(self, ids: Column | str) -> Column:
        """The bytes that ``ids`` stand for; NULL stays NULL.

        Ids cut in the middle of a character decode to the bytes they cover,
        which need not be valid UTF-8.
        """
        return self._decode(ids)


def token_count(ids: Column | str) -> Column:
    """Number of ids in an encoded value."""
    return (F.octet_length(ids) / 4).cast("long")

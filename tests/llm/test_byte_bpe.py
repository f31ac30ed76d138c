"""Byte-level BPE against the tiktoken library, and the round trip."""

from __future__ import annotations

import base64
import random
import sys

import numpy as np
import pytest
import tiktoken

from aerotrace.llm import byte_bpe

PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SIGNS = ["'", "s", "t", "re", "ll", "d", "m", "ve", " ", "  ", "\n", "\t", "a", "é", "ß", "1", "²", "!",
         "€", "漢", "😀", "\x1c", "\x85", "​", " ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library():
    with open(byte_bpe.default_ranks_path(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    rng = random.Random(7)  # texts made up for the test
    texts = [None, "", " ", "x  ", "'", "it's 'sam' they'll''s", "a" * 20_000, "word " * 3000,
             "".join(rng.choices("abcdefé", k=90_000)), "\u1c89's \U00010d40's"]
    texts += ["".join(rng.choices(SIGNS, k=rng.randrange(50))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string")
    rows = byte_bpe.decode(byte_bpe.encode(docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "one"), (None, "one")], "doc_id long, text string")
    assert [r.ids for r in byte_bpe.encode(docs).collect()] == [[505], [505]]
    assert byte_bpe.decode(byte_bpe.encode(docs.limit(0))).count() == 0
    missing = spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")
    assert bytes(byte_bpe.decode(missing).first().decoded) == b""


def test_every_sign_is_classed_as_in_the_library(library):
    signs = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c <= 0xDFFF]
    for kind, pattern in ((byte_bpe.LETTER, r"\p{L}"), (byte_bpe.NUMBER, r"\p{N}"), (byte_bpe.SPACE, r"\s")):
        only = tiktoken.Encoding("one", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        found = {ord(c) for at in range(0, len(signs), 20_000)
                 for c in bytes(only.encode_ordinary("".join(signs[at:at + 20_000]))).decode()}
        assert found == set(np.flatnonzero(byte_bpe._kinds() == kind).tolist())

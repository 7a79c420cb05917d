"""BPE encoding and decoding against the tokenizer library, and as exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from curated_lake.llm import bpe


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_random_texts(path):
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        codec = bpe.ByteBpe(file.read())
    library, rng = Tokenizer.from_file(path), random.Random(3)
    # Letters of several scripts, white space of every kind, unassigned and special ones.
    alphabets = ["ab \n", "aeiounrst  ", "Āé 日本՘Ᲊ꟒ .'s", "the and ingtion'll 12 \t\r\n!?", "\x1c\x1f\x85  a　\0", "   x"]
    texts = ["".join(rng.choices(rng.choice(alphabets), k=rng.randrange(80))) for _ in range(2000)]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 0x3000), rng.randrange(0x10000, 0x1FFFF)])) for _ in range(20)) for _ in range(500)]
    texts += ["a<|endoftext|> b <|endoftext|><|endoftext|>", "x" * 9000, "ab" * 9000, "".join(rng.choices("abcdef", k=5000)), "", " "]
    ids = codec.encode(texts)
    assert [np.frombuffer(x, dtype="<u4").tolist() for x in ids] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert list(map(codec.decode, ids)) == texts
    # Speculation alone settles most of the pairs, but not all.
    assert {True, False} == set(codec.apart.values())


def test_cut_characters_are_replaced(path):
    with open(path, encoding="utf-8") as file:
        codec = bpe.ByteBpe(file.read())
    ids = codec.encode(["日"])[0]
    assert codec.decode(ids[:4]) == "�"


def test_odd_rows(spark, path):
    rows = [(1, None, b"a"), (2, "", b"a"), (None, "two words", None), (3, "again", b"a"), (3, "again", b"a"), (4, "wörd " * 30_000, b"a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids binary")
    encoded = bpe.encode_texts(table, path)
    decoded = {(r["id"], r["decoded"]) for r in bpe.decode_tokens(encoded, path).collect()}
    assert decoded == {(i, t or "") for i, t, _ in rows} and encoded.count() == 6
    assert {r["id"]: r["n_tokens"] for r in encoded.collect()}[1] == 0
    assert bpe.decode_tokens(bpe.encode_texts(table.limit(0), path), path).count() == 0

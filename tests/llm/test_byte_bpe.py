"""Byte-level encoding against the tokenizer library, and round trips. The texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from fundmart.llm import byte_bpe
from fundmart.llm.byte_bpe import PIECES, ByteBpe, decode_tokens, encode_texts

ODD = ["", " ", "\n\n  \n a", "we'll've 12345 x²", "<|endoftext|>", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "é è ñ ß 中文字 🙂🙂👩‍👩‍👧", "\x00\x1c﻿​", "  　 x  "]


def ranks_of(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_texts(tokens: list[bytes]) -> list[str]:
    draw = random.Random(3)
    joined = [b"".join(draw.choices(tokens, k=draw.randint(1, 8))).decode("utf-8", "replace") for _ in range(3000)]
    letters = ["".join(draw.choices("aab eeth in", k=draw.randint(1, 40))) for _ in range(1000)]
    return [*ODD, *joined, *letters, " ".join(joined) * 5]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_tokens_equal_those_of_the_library(name, monkeypatch):
    monkeypatch.setattr(byte_bpe, "KEPT_STATES", 3000)
    monkeypatch.setattr(byte_bpe, "KEPT_PIECES", 500)
    with open(ranks_of(name), "rb") as file:
        bpe = ByteBpe(file.read())
    ranks = bpe.transducer.ranks
    library = tiktoken.Encoding("library", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    for text in mixed_texts(list(ranks)):
        assert bpe.encode(text) == library.encode_ordinary(text), text
        assert bpe.decode(bpe.encode(text)) == text


def test_characters_come_whole_from_split_bytes(monkeypatch):
    monkeypatch.setattr(byte_bpe, "DECODED_AT_ONCE", 1)
    with open(ranks_of("byte_bpe_50k.tiktoken"), "rb") as file:
        bpe = ByteBpe(file.read())
    single = {token: rank for token, rank in bpe.transducer.ranks.items() if len(token) == 1}
    text = "é🙂!"
    assert list(filter(None, bpe.transducer.decode([single[bytes([b])] for b in text.encode()]))) == ["é", "🙂", "!"]
    assert bpe.decode([single[b"\xf0"], single[b"a"]]) == "�a"


def test_tables_keep_their_rows_and_columns(spark):
    rows = [(i, text, "x", 1) for i, text in enumerate([None, *ODD, *ODD])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string, `a.b` int")
    found = decode_tokens(encode_texts(docs)).orderBy("doc_id")
    assert found.columns == ["doc_id", "text", "tokens", "a.b", "decoded"]
    assert [r["decoded"] for r in found.collect()] == ["", *ODD, *ODD]
    assert encode_texts(docs.limit(0)).count() == 0

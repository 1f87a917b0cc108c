"""Encoding text with a public byte-pair vocabulary, and decoding it again.

The distinct words of a batch go into a trie, which is walked depth first.
Each node keeps one number, the last token of the encoding of the letters on
its path, so the encoding of a prefix that many words share is found once. A
word's tokens are read off backwards from its end.

That a last token is enough rests on a property of byte-pair merging: an
encoding stays right when a token is added at its end exactly if merging the
two last tokens' text alone would leave the border between them untouched.

The vocabulary file describes its own rules: lower-casing, how words are cut
and the mark at a word's end. Texts never leave their partition, and memory is
bounded by the words kept (``KEPT_WORDS``), whatever the corpus.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import chain
from struct import pack
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmart.llm.common import column

WORD_END = "</w>"
KEPT_WORDS = 500_000
NEVER = 1 << 30

# Characters that stand for bytes in the vocabulary: printable ones for themselves, the rest from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_BYTES_AS_CHARS = str.maketrans({chr(b): c for b, c in _BYTE_CHARS.items()})

_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_ODD_SPACE = regex.compile(r"[\x1c-\x1f]")  # white space to Python alone


class WordBpe:
    """A vocabulary whose words end in a mark, read from the JSON of a tokenizer file."""

    def __init__(self, definition: str) -> None:
        data = json.loads(definition)
        model = data["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.texts = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        cut = next(p["pattern"]["Regex"] for p in data["pre_tokenizer"]["pretokenizers"] if "pattern" in p)
        self.pieces = regex.compile(cut).findall
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # Tokens by number: those of one character first, then one for each merge, in the order of merging.
        self.merge: dict[tuple[int, int], int] = {}
        merges = [tuple(m) for m in model["merges"]]
        made = {a + b for a, b in merges}
        names = [t for t in self.ids if t not in made]
        self.first_merge = len(names)
        number = {t: i for i, t in enumerate(names)}
        self.halves: list[tuple[int, int] | None] = [None] * len(names)
        for a, b in merges:
            pair = number[a], number[b]
            self.merge[pair] = number[a + b] = len(self.halves)
            self.halves.append(pair)
            names.append(a + b)
        self.vocab_id = [self.ids[t] for t in names]
        self.right = [self._spine(t, 1) for t in range(len(names))]
        self.left = [self._spine(t, 0) for t in range(len(names))]
        self.borders: dict[int, bool] = {}
        # A token is of use only if merging its own text gives it back.
        self.inner: dict[str, int] = {}
        self.final: dict[str, int] = {}
        for t, text in enumerate(names):
            if self.halves[t] is None or self._holds(*self.halves[t], until=t):
                if text.endswith(WORD_END) and text != WORD_END:
                    self.final[text.removesuffix(WORD_END)] = t
                else:
                    self.inner[text] = t
        self.width = [len(t.removesuffix(WORD_END)) for t in names]
        self.known_ids: dict[str, bytes] = {}
        self.known_texts: dict[str, bytes] = {}

    def _spine(self, token: int, side: int) -> tuple[int, ...]:
        """The tokens that stand at one end of ``token`` while it is merged, from a character on."""
        found = [token]
        while half := self.halves[found[-1]]:
            found.append(half[side])
        return tuple(reversed(found))

    def _holds(self, a: int, b: int, until: int = NEVER) -> bool:
        """Whether no merge before ``until`` crosses the border between tokens a and b."""
        ends, starts, i, j = self.right[a], self.left[b], 0, 0
        while True:
            crossing = self.merge.get((ends[i], starts[j]), NEVER)
            next_end = ends[i + 1] if i + 1 < len(ends) else NEVER
            next_start = starts[j + 1] if j + 1 < len(starts) else NEVER
            # Of equal pairs in a row, the leftmost merges first.
            if crossing < until and crossing < next_end and crossing <= next_start:
                return False
            if next_end == next_start == NEVER:
                return True
            if next_end <= next_start:
                i += 1
            else:
                j += 1

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Each distinct word, given in the vocabulary's characters, with its token ids."""
        last = [-1] * 64  # by depth: the last token on the path to the node there
        borders, width, inner, final, path = self.borders, self.width, self.inner, self.final, ""
        # Sorted words visit the trie's nodes depth first; ``last`` is the path from the root.
        for word in sorted(words):
            n = len(word)
            if n >= len(last):
                last.extend([-1] * n)
            shared, most = 0, min(len(path), n) - 1
            while shared < most and path[shared] == word[shared]:
                shared += 1
            for end in range(shared + 1, n + 1):
                vocabulary = inner if end < n else final
                # Just one token fits. Most often it prolongs the last one, so that is tried first.
                start, next_start = end - 1 - width[last[end - 1]] if end > 1 else 0, end - 1
                while True:
                    token = vocabulary.get(word[start:end])
                    if token is not None:
                        if not start:
                            break
                        border = last[start] << 20 | token
                        holds = borders.get(border)
                        if holds is None:
                            holds = borders[border] = self._holds(last[start], token)
                        if holds:
                            break
                    if next_start < 0:
                        raise ValueError(f"the vocabulary lacks a character of {word!r}")
                    start = next_start
                    next_start -= 1
                last[end] = token
            found = []
            while n:
                token = last[n]
                found.append(self.vocab_id[token])
                n -= width[token]
            path = word
            yield word, found[::-1]
        if len(borders) > 2 * KEPT_WORDS:
            borders.clear()

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' texts, word ends marked, with a space between tokens."""
        return " ".join([self.texts[i] for i in ids])

    def _split(self, text: str) -> list[str]:
        return [w for w in _SPACE.split(text) if w] if _ODD_SPACE.search(text) else text.split()

    def _learn(self, words: set[str]) -> None:
        """Encode the words not yet known; a word may hold several pieces."""
        if len(self.known_ids) > KEPT_WORDS:
            self.known_ids.clear()
            self.known_texts.clear()
        whole, cut = {}, {}
        for word in words - self.known_ids.keys():
            if word.isascii():
                lower = word.lower()
                if lower.isalpha():
                    whole[word] = lower
                    continue
            else:
                lower = normalize("NFC", word).replace("Σ", "σ").lower()
            cut[word] = [p if p.isascii() and p.isprintable() else p.encode().decode("latin-1").translate(_BYTES_AS_CHARS) for p in self.pieces(lower)]
        ids, texts = {}, {}
        for piece, found in self.encode_words({*whole.values(), *chain.from_iterable(cut.values())}):
            ids[piece], texts[piece] = pack(f"<{len(found)}I", *found), self.decode(found).encode()
        for word, piece in whole.items():
            self.known_ids[word], self.known_texts[word] = ids[piece], texts[piece]
        for word, pieces in cut.items():
            self.known_ids[word], self.known_texts[word] = b"".join([ids[p] for p in pieces]), b" ".join([texts[p] for p in pieces])

    def encode_batch(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """For each text its token ids, as little-endian 32-bit numbers, and the text they decode to."""
        cut = []
        for text in texts:
            if self.marks and "<" in text and self.marks.search(text):
                parts = self.marks.split(text)
                cut.append([w for i, p in enumerate(parts) for w in ([p] if i % 2 else self._split(p))])
            else:
                cut.append(self._split(text))
        self._learn(set(chain.from_iterable(cut)) - self.special.keys())
        for token, i in self.special.items():
            self.known_ids[token], self.known_texts[token] = pack("<I", i), token.encode()
        for words in cut:
            yield b"".join(map(self.known_ids.__getitem__, words)), b" ".join(map(self.known_texts.__getitem__, words))


def _batches(texts: list[str], characters: int = 4_000_000) -> Iterator[list[str]]:
    """Runs of texts of bounded length together, so few distinct words are held at once."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= characters:
            yield texts[start : i + 1]
            start, total = i + 1, 0
    yield texts[start:]


def _ids(bpe: WordBpe, texts: pa.Array) -> pa.Array:
    joined = [ids for part in _batches([t or "" for t in texts.to_pylist()]) for ids, _ in bpe.encode_batch(part)]
    ends = np.cumsum([0, *(len(x) // 4 for x in joined)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(joined), "<i4")))


def _digests(bpe: WordBpe, texts: pa.Array) -> pa.Array:
    rows = []
    for part in _batches([t or "" for t in texts.to_pylist()]):
        for ids, decoded in bpe.encode_batch(part):
            rows.append({"n_tokens": len(ids) // 4, "ids": sha256(ids).hexdigest(), "decoded": sha256(decoded).hexdigest()})
    return pa.array(rows, pa.struct({"n_tokens": pa.int64(), "ids": pa.string(), "decoded": pa.string()}))


def _texts(bpe: WordBpe, tokens: pa.Array) -> pa.Array:
    return pa.array([bpe.decode(ids or []) for ids in tokens.to_pylist()], pa.string())


def _with_vocabulary(apply: Callable[[WordBpe, pa.Array], pa.Array], kind: str, vocabulary: str | None) -> Callable[[Column], Column]:
    """A column function that reads the vocabulary once per task.

    ``vocabulary`` is a tokenizer file, by default word_bpe_49k.json in the
    folder that TOKENIZER_DIR names; its content travels with the function.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = WordBpe(definition)
        for values in columns:
            yield apply(bpe, values)

    return F.arrow_udf(run, kind).asNondeterministic()


def encode_texts(docs: DataFrame, text_col: str = "text", output: str = "tokens", vocabulary: str | None = None) -> DataFrame:
    """Add the token ids of every whole text as a list of integers.

    Null and empty texts have no tokens. The strings of special tokens in a
    text become those tokens. A column of the same name is replaced.
    """
    return docs.withColumn(output, _with_vocabulary(_ids, "array<int>", vocabulary)(column(text_col)))


def decode_tokens(docs: DataFrame, tokens_col: str = "tokens", output: str = "decoded", vocabulary: str | None = None) -> DataFrame:
    """Add the text that a list of token ids stands for; null and empty lists give an empty text."""
    return docs.withColumn(output, _with_vocabulary(_texts, "string", vocabulary)(column(tokens_col)))


def token_digests(docs: DataFrame, text_col: str = "text", output: str = "encoded", vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every text; add n_tokens and the SHA-256 of the ids and of the decoded text in a struct."""
    return docs.withColumn(output, _with_vocabulary(_digests, "n_tokens long, ids string, decoded string", vocabulary)(column(text_col)))

"""Encoding text with a byte-level pair vocabulary, and decoding it again, as a stream.

The merges become a finite-state transducer that reads a piece of text byte by
byte. A state holds every place where the token now being read may have begun;
for each it keeps the vocabulary's prefix read since, the last token before it
and the tokens not yet put out. What all places have in common is put out at
once, so no more bytes are held back than the longest token has. Equal states
are one, and a state's next steps are worked out when a text first takes them.

Two tokens may follow each other exactly if merging their bytes alone would
never cross the border between them, and every prefix of a piece has just one
encoding. So each byte adds a single new place to begin at.

A piece that comes again is looked up instead of read again. States and pieces
are forgotten when there are more than ``KEPT_STATES`` and ``KEPT_PIECES``, so
memory stays the same whatever the corpus, and so do the results.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmart.llm.common import column

# How text is cut into pieces that are encoded one by one; the vocabulary was made with this pattern.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

KEPT_STATES = 250_000
KEPT_PIECES = 500_000
DECODED_AT_ONCE = 65_536
NEVER = 1 << 30
ROOT = 0
NONE = -1


class State(dict):
    """A state of the transducer: byte -> (next state, tokens put out), filled in when first asked for."""

    __slots__ = ("machine", "places", "rest")

    def __init__(self, machine: Transducer, places: tuple) -> None:
        self.machine = machine
        self.places = places
        self.rest = places[-1][2]  # put out if the piece ends here

    def __missing__(self, byte: int) -> tuple[State, tuple[int, ...]]:
        self[byte] = step = self.machine.step(self.places, byte)
        return step


class Transducer:
    """The merges of a vocabulary, given as its tokens' bytes and their ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes = {rank: token for token, rank in ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        # Tokens that merging never gives; they stand only for a piece that equals them.
        self.whole: dict[bytes, int] = {}
        self.child: dict[int, int] = {}  # (prefix, byte) -> longer prefix
        self.token = [NONE]  # by prefix: the token of these bytes
        self.longer = [True]  # by prefix: whether a token goes on from it
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            halves = self._halves(token, rank) if len(token) > 1 else None
            if len(token) > 1 and halves is None:
                self.whole[token] = rank
                continue
            if halves:
                self.halves[rank] = halves
            self._add(token, rank)
        self.borders: dict[tuple[int, int], bool] = {}
        self._forget()

    def _halves(self, token: bytes, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge gives ``token``, None if merging its bytes leads elsewhere."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            merged = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = min(merged)
            if best >= rank:
                return None
            at = merged.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        found = self.ranks[parts[0]], self.ranks[parts[1]]
        if len(token) > 2 and max(found) >= rank:
            raise ValueError(f"the parts of token {token!r} rank behind it")
        return found

    def _add(self, token: bytes, rank: int) -> None:
        prefix = ROOT
        for byte in token:
            self.longer[prefix] = True
            key = prefix << 8 | byte
            prefix = self.child.get(key, NONE)
            if prefix == NONE:
                prefix = self.child[key] = len(self.token)
                self.token.append(NONE)
                self.longer.append(False)
        self.token[prefix] = rank

    def _forget(self) -> None:
        self.states: dict[tuple, State] = {}
        self.borders.clear()
        self.start = self.state(((ROOT, NONE, ()),))

    def state(self, places: tuple) -> State:
        found = self.states.get(places)
        if found is None:
            if len(self.states) >= KEPT_STATES:
                self._forget()
            found = self.states[places] = State(self, places)
        return found

    def step(self, places: tuple, byte: int) -> tuple[State, tuple[int, ...]]:
        """Where ``byte`` leads from a state, and the tokens that are certain by then."""
        going, ended = [], None
        for prefix, last, waiting in places:
            prefix = self.child.get(prefix << 8 | byte, NONE)
            if prefix == NONE:
                continue
            token = self.token[prefix]
            if ended is None and token != NONE and (last == NONE or self.may_follow(last, token)):
                ended = (ROOT, token, (*waiting, token))
            if self.longer[prefix]:
                going.append((prefix, last, waiting))
        if ended is None:
            raise ValueError(f"the vocabulary lacks byte {byte}")
        going.append(ended)
        sure = min(len(waiting) for _, _, waiting in going)
        for _, _, waiting in going:
            while waiting[:sure] != ended[2][:sure]:
                sure -= 1
        return self.state(tuple((p, t, w[sure:]) for p, t, w in going)), ended[2][:sure]

    def may_follow(self, a: int, b: int) -> bool:
        """Whether merging the bytes of tokens a and b together leaves the border between them."""
        found = self.borders.get((a, b))
        if found is None:
            found = self.borders[a, b] = self._border_holds(a, b)
        return found

    def _stages(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stands at one end of ``token`` while it is merged, each with the rank at which it is merged into more."""
        stages, until = [], NEVER
        while True:
            stages.append((token, until))
            if token not in self.halves:
                return stages[::-1]
            token, until = self.halves[token][side], token

    def _border_holds(self, a: int, b: int) -> bool:
        ends, starts = self._stages(a, 1), self._stages(b, 0)
        while ends and starts:
            (end, end_until), (start, start_until) = ends[0], starts[0]
            crossing = self.ranks.get(self.bytes[end] + self.bytes[start], NEVER)
            # Of equal pairs in a row the leftmost merges first: one within a before, one within b after.
            if crossing < end_until and crossing <= start_until and crossing != NEVER:
                return False
            (ends if end_until <= start_until else starts).pop(0)
        return True

    def encode(self, piece: str) -> tuple[int, ...]:
        """The tokens of one piece."""
        data = piece.encode("utf-8", "replace")
        if data in self.whole:
            return (self.whole[data],)
        found: list[int] = []
        state = self.start
        for byte in data:
            state, sure = state[byte]
            if sure:
                found += sure
        return (*found, *state.rest)

    def decode(self, ids: list[int]) -> Iterator[str]:
        """The text of a run of tokens, block by block.

        A character whose bytes are spread over several tokens, or blocks,
        comes out whole; bytes that form no character give U+FFFD.
        """
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(ids), DECODED_AT_ONCE):
            yield reader.decode(b"".join([self.bytes[i] for i in ids[start : start + DECODED_AT_ONCE]]))
        yield reader.decode(b"", final=True)


class Pieces(dict):
    """The tokens of the pieces met so far; any other is sent through the transducer when asked for."""

    def __init__(self, transducer: Transducer) -> None:
        self.transducer = transducer

    def __missing__(self, piece: str) -> tuple[int, ...]:
        self[piece] = found = self.transducer.encode(piece)
        return found


class ByteBpe:
    """Encodes and decodes whole texts with a vocabulary of base-64 tokens and their ranks, one a line."""

    def __init__(self, lines: bytes, pattern: str = PIECES) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        self.transducer = Transducer(ranks)
        self.pieces = Pieces(self.transducer)
        self.pattern = regex.compile(pattern)

    def encode(self, text: str | None) -> list[int]:
        """The token ids of a text; a null text has none."""
        if not text:
            return []
        if len(self.pieces) > KEPT_PIECES:
            self.pieces.clear()
        return list(chain.from_iterable(map(self.pieces.__getitem__, self.pattern.findall(text))))

    def decode(self, ids: list[int] | None) -> str:
        return "".join(self.transducer.decode(ids or []))


@lru_cache(maxsize=1)
def _loaded(lines: bytes, pattern: str) -> ByteBpe:
    """The vocabulary, kept by a worker from task to task with the states it has found."""
    return ByteBpe(lines, pattern)


def _ids(bpe: ByteBpe, texts: pa.Array) -> pa.Array:
    found = [np.array(bpe.encode(t.as_py()), np.int32) for t in texts]
    ends = np.cumsum([0, *map(len, found)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))


def _digests(bpe: ByteBpe, texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        ids, decoded = bpe.encode(text.as_py()), sha256()
        for part in bpe.transducer.decode(ids):
            decoded.update(part.encode())
        rows.append({"n_tokens": len(ids), "ids": sha256(" ".join(map(str, ids)).encode()).hexdigest(), "decoded": decoded.hexdigest()})
    return pa.array(rows, pa.struct({"n_tokens": pa.int64(), "ids": pa.string(), "decoded": pa.string()}))


def _texts(bpe: ByteBpe, tokens: pa.Array) -> pa.Array:
    return pa.array([bpe.decode(ids.as_py()) for ids in tokens], pa.string())


def _with_vocabulary(apply: Callable[[ByteBpe, pa.Array], pa.Array], kind: str, vocabulary: str | None, pattern: str) -> Callable[[Column], Column]:
    """A column function over whole texts or token lists.

    ``vocabulary`` is a file of ranks, by default byte_bpe_50k.tiktoken in the
    folder that TOKENIZER_DIR names; its content travels with the function.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        lines = file.read()

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _loaded(lines, pattern)
        for values in columns:
            yield apply(bpe, values)

    return F.arrow_udf(run, kind).asNondeterministic()


def encode_texts(docs: DataFrame, text_col: str = "text", output: str = "tokens", vocabulary: str | None = None, pattern: str = PIECES) -> DataFrame:
    """Add the token ids of every whole text as a list of integers.

    Null and empty texts have no tokens; strings that look like special tokens
    are ordinary text. A column of the same name is replaced, all others and
    repeated rows stay as they are.
    """
    return docs.withColumn(output, _with_vocabulary(_ids, "array<int>", vocabulary, pattern)(column(text_col)))


def decode_tokens(docs: DataFrame, tokens_col: str = "tokens", output: str = "decoded", vocabulary: str | None = None, pattern: str = PIECES) -> DataFrame:
    """Add the text that a list of token ids stands for; null and empty lists give an empty text."""
    return docs.withColumn(output, _with_vocabulary(_texts, "string", vocabulary, pattern)(column(tokens_col)))


def token_digests(docs: DataFrame, text_col: str = "text", output: str = "encoded", vocabulary: str | None = None, pattern: str = PIECES) -> DataFrame:
    """Encode and decode every text; add n_tokens and the SHA-256 of the ids, in decimal, and of the decoded bytes in a struct."""
    return docs.withColumn(output, _with_vocabulary(_digests, "n_tokens long, ids string, decoded string", vocabulary, pattern)(column(text_col)))

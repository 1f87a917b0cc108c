"""Mining phrases whose words come together far more often than chance has it.

Most word sequences of a corpus are rare, so counting them all to find the
frequent ones would move several times the corpus. Instead their hashes are
dealt into parts, and each part keeps a Misra-Gries summary: a number of
counters that, when too many are in use, all lose as much as the largest one
beyond that number has. A summary with more than mass / threshold counters
loses less than the threshold in all, however its pieces are merged, so every
sequence that reaches the threshold survives.

Pairs of words are summarised first, and longer sequences only where all their
pairs survived. A last pass counts the survivors exactly, as text. What survives
travels to the tasks as a bit table of fixed size; a sequence that shares a bit
with a survivor costs work, and is then dropped by its exact count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmart.llm.common import column
from fundmart.session import stored

SLOTS = 1 << 28
BITS = 32768  # of one row of the bit table
SLICE_BYTES = 2_000_000  # of text looked at together
PART_BYTES = 64_000_000  # of text for each part; its summary stays small
PENDING = 1_000_000  # hashes merged at once
LONG_WORD = 48
MOST_WORDS = 5

SPACE, END = 1, 2
_CLASS = np.zeros(256, np.uint8)
_CLASS[list(b" \t")] = SPACE
_CLASS[list(b".,;:!?\n\x0b\x0c\r")] = END
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)
_LOW = np.uint64(0xFFFFFFFF)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = (a ^ b) * _FACTOR
    return h ^ (h >> _SHIFT)


class Words:
    """The words of some texts: where they are, what they hash to, and which stand in a row."""

    def __init__(self, texts: list[bytes], seeds: list[int]) -> None:
        ends = np.cumsum([0, *map(len, texts)])
        data = np.frombuffer(b"".join(texts), np.uint8)
        self.data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
        kind = _CLASS[self.data]
        border = np.zeros(len(data) + 1, bool)
        border[ends] = True
        word = kind == 0
        self.start = np.flatnonzero(word & (border[:-1] | ~np.append(False, word[:-1])[: len(word)]))
        self.stop = np.flatnonzero(word & (border[1:] | ~np.append(word[1:], False)[: len(word)])) + 1
        self.piece = np.cumsum((kind == END) | border[:-1], dtype=np.int64)[self.start]
        self.owner = np.searchsorted(ends, self.start, "right") - 1
        self.plain = self._hashes()
        self.first = _mixed(self.plain, np.array(seeds, np.uint64)[self.owner]) if len(self.start) else self.plain

    def _hashes(self) -> np.ndarray:
        size = self.stop - self.start
        found = np.full(len(size), 7, np.uint64)
        left, at = np.flatnonzero(size <= LONG_WORD), 0
        while len(left):
            found[left] = _mixed(found[left], self.data[self.start[left] + at])
            at += 1
            left = left[size[left] > at]
        for i in np.flatnonzero(size > LONG_WORD).tolist():
            found[i] = xxhash.xxh3_64_intdigest(self.data[self.start[i] : self.stop[i]].tobytes())
        return found

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(number of words, hash from each word on, whether the words stand in one piece), from one word up."""
        found, whole = self.first, np.ones(len(self.first), bool)
        yield 1, found, whole
        for size in range(2, longest + 1):
            n = max(len(self.first) - size + 1, 0)
            found = _mixed(found[:n] * _FACTOR, self.plain[size - 1 :])
            yield size, found, self.piece[:n] == self.piece[size - 1 :]

    def text(self, at: int, size: int) -> bytes:
        """The words from one on, joined by single spaces."""
        return b" ".join(self.data[self.start[at] : self.stop[at + size - 1]].tobytes().replace(b"\t", b" ").split())


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    """Whole texts in groups of bounded size, with their languages."""
    for batch in batches:
        texts, langs, size = [], [], 0
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            texts.append(text.as_py())
            langs.append(lang)
            size += len(texts[-1])
            if size >= SLICE_BYTES:
                yield Words(texts, [xxhash.xxh3_64_intdigest(x) for x in langs]), langs
                texts, langs, size = [], [], 0
        if texts:
            yield Words(texts, [xxhash.xxh3_64_intdigest(x) for x in langs]), langs


def merged(keys: np.ndarray, counts: np.ndarray, capacity: int | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """Add up the counters of equal keys; if more than ``capacity`` are left, all lose the same. Also returns that loss."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    keys, counts = keys[start], np.add.reduceat(counts, start) if len(start) else counts
    if capacity is None or len(keys) <= capacity:
        return keys, counts, 0
    loss = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
    return keys[counts > loss], counts[counts > loss] - loss, loss


def _slot(part: np.ndarray | int, low: np.ndarray) -> np.ndarray:
    """The bit that stands for a hash."""
    return (((np.asarray(part).astype(np.uint64) << np.uint64(32)) | low.astype(np.uint64)) * _FACTOR >> np.uint64(36)).astype(np.int64)


class Survivors:
    """The bit table of the sequences that a summary kept."""

    def __init__(self, packed: bytes, parts: int) -> None:
        self.bits = np.frombuffer(zlib.decompress(packed), np.uint8)
        self.parts = np.uint64(parts)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        slot = _slot((hashes >> np.uint64(32)) % self.parts, hashes & _LOW)
        return (self.bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _all_pairs_hold(pairs: np.ndarray, size: int) -> np.ndarray:
    n = max(len(pairs) - size + 2, 0)
    return np.logical_and.reduce([pairs[i : i + n] for i in range(size - 1)])


def _counters(batches: Iterator[pa.RecordBatch], parts: int, pairs: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """Each task's own counters, by part: of pairs, or with ``pairs`` of longer sequences made of them."""
    known = Survivors(pairs.value, parts) if pairs else None
    pending: list[np.ndarray] = []

    def packed() -> pa.RecordBatch:
        keys = np.concatenate([*pending, np.zeros(0, np.uint64)])
        part, low = (keys >> np.uint64(32)) % np.uint64(parts), keys & _LOW
        keys, counts, _ = merged(part << np.uint64(32) | low, np.ones(len(keys), np.int64))
        part = (keys >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)]).tolist()
        spans = list(zip(cuts, [*cuts[1:], len(part)]))
        columns = {
            "part": pa.array([int(part[a]) for a, _ in spans], pa.int64()),
            "mass": pa.array([int(counts[a:b].sum()) for a, b in spans], pa.int64()),
            "keys": pa.array([keys[a:b].astype(np.uint32).tobytes() for a, b in spans], pa.binary()),
            "counts": pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in spans], pa.binary()),
        }
        return pa.RecordBatch.from_pydict(columns)

    for words, _ in _slices(batches):
        held = None
        for size, hashes, whole in words.phrases(MOST_WORDS if known else 2):
            if size == 2 and known:
                held = whole & known.holds(hashes)
            elif size > 1:
                pending.append(hashes[whole & _all_pairs_hold(held, size)] if known else hashes[whole])
        if sum(map(len, pending)) >= PENDING:
            yield packed()
            pending = []
    yield packed()


def _surviving(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """Merge the counters of each part into its summary; the bits of the sequences that may reach the threshold."""
    part, lost, total = None, 0, 0
    keys, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def merge_waiting() -> None:
        nonlocal keys, counts, lost, waiting
        parts = [(keys, counts), *waiting]
        keys, counts, loss = merged(*(np.concatenate(x) for x in zip(*parts)), capacity=total // threshold + 1)
        lost, waiting = lost + loss, []

    def finished() -> pa.RecordBatch:
        merge_waiting()
        slots = np.unique(_slot(part or 0, keys[counts + lost >= threshold]))
        return pa.RecordBatch.from_arrays([pa.array(slots)], ["slot"])

    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] != part:
                if part is not None:
                    yield finished()
                part, lost, total = row["part"], 0, row["total"]
                keys, counts = keys[:0], counts[:0]
            waiting.append((np.frombuffer(row["keys"], np.uint32), np.frombuffer(row["counts"], np.uint32).astype(np.int64)))
            if sum(len(k) for k, _ in waiting) >= PENDING:
                merge_waiting()
    yield finished()


def _survivors(texts: DataFrame, parts: int, threshold: int, pairs: Broadcast | None = None) -> Broadcast:
    """The sequences that may come ``threshold`` times, as a bit table of fixed size, compressed."""
    counters = texts.mapInArrow(partial(_counters, parts=parts, pairs=pairs), "part long, mass long, keys binary, counts binary")
    # The mass of a part must be known before its summary is begun.
    weighed = counters.withColumn("total", F.sum("mass").over(Window.partitionBy("part")))
    slots = weighed.mapInArrow(partial(_surviving, threshold=threshold), "slot long")
    row = F.shiftright("slot", 15).alias("row")
    bits = slots.groupBy(row).agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit(BITS - 1))).alias("bits"))
    table = np.zeros((SLOTS // BITS, BITS // 8), np.uint8)
    for at, found in bits.toLocalIterator():
        table[at] = np.frombuffer(found, np.uint8)
    return texts.sparkSession.sparkContext.broadcast(zlib.compress(table.tobytes(), 1))


def _occurrences(batches: Iterator[pa.RecordBatch], parts: int, pairs: Broadcast, longer: Broadcast) -> Iterator[pa.RecordBatch]:
    """How often each word and each surviving sequence comes in a slice, as text; a null phrase counts all words."""
    known, known_longer = Survivors(pairs.value, parts), Survivors(longer.value, parts)
    for words, langs in _slices(batches):
        rows: list[tuple[str, int, bytes | None, int]] = []
        for owner, n in zip(*np.unique(words.owner, return_counts=True)):
            rows.append((langs[owner], 0, None, int(n)))
        held = None
        for size, hashes, whole in words.phrases(MOST_WORDS):
            if size == 2:
                whole = held = whole & known.holds(hashes)
            elif size > 2:
                at = np.flatnonzero(whole & _all_pairs_hold(held, size))
                whole = np.zeros(len(whole), bool)
                whole[at] = known_longer.holds(hashes[at])
            at = np.flatnonzero(whole)
            _, first, n = np.unique(hashes[at], return_index=True, return_counts=True)
            rows += [(langs[words.owner[i]], size, words.text(i, size), k) for i, k in zip(at[first].tolist(), n.tolist())]
        lang, size, phrase, n = zip(*rows) if rows else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(size, pa.int32()), pa.array(phrase, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())],
            ["lang", "size", "phrase", "n"],
        )


def frequent_phrases(docs: DataFrame, threshold: int = 100, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, size, phrase, a): every phrase of up to five words with its exact count ``a``, at least ``threshold``.

    A row without a phrase holds the number of all words of its language.
    """
    texts = docs.select(
        F.coalesce(column(lang_col), F.lit("und")).alias("lang"), F.coalesce(column(text_col), F.lit("")).cast("binary").alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    pairs = _survivors(texts, parts, threshold)
    longer = _survivors(texts, parts, threshold, pairs)
    counted = texts.mapInArrow(partial(_occurrences, parts=parts, pairs=pairs, longer=longer), "lang string, size int, phrase string, n long")
    found = counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("a"))
    return found.where((F.col("a") >= threshold) | F.col("phrase").isNull())


def mine_collocations(docs: DataFrame, threshold: int = 100, kept: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The best phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Texts are cut at ``. , ; : ! ?`` and line ends, and A-Z count as a-z. A
    phrase of two to five words that comes ``a`` times is cut in two where that
    makes its score, 1000 * a * n / (l * r), least; l and r count the two parts and
    n all words. A phrase that never stands outside one longer phrase is left
    out. The first ``kept`` by score, then by count, then by phrase, stay.

    Null and empty texts hold no phrase, a null language is ``und``, repeated
    rows count each time, and other columns are not looked at.
    """
    found = stored(frequent_phrases(docs, threshold, text_col, lang_col))
    counts = found.where(F.col("phrase").isNotNull())
    words = F.split("phrase", " ")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", "a", words.alias("words"))

    def joined(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    k = F.col("k")
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", joined(F.lit(1), k).alias("left"), joined(k + 1, F.col("size") - k).alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    totals = found.where(F.col("phrase").isNull()).select("lang", F.col("a").alias("n"))
    scored = cut.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang").withColumn(
        "score", F.expr("(1000 * cast(a AS decimal(15, 0)) * cast(n AS decimal(18, 0))) div (cast(l AS decimal(18, 0)) * cast(r AS decimal(18, 0)))")
    )
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # If a longer phrase holds all occurrences of a phrase, then so does one that is longer by one word.
    inner = F.explode(F.array(joined(F.lit(1), F.col("size") - 1), joined(F.lit(2), F.col("size") - 1)))
    around = phrases.where("size > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    free = best.join(around, ["lang", "phrase"], "left").where(F.coalesce("around", F.lit(0)) < F.col("a"))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

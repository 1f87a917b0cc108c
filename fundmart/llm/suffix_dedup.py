"""Removing repeated byte strings by merging Burrows-Wheeler transforms.

Any string of 50 bytes that an earlier document holds is removed. Two equal
strings hold the same smallest hash of 24 bytes, their anchor, so a text falls
into short fragments by anchor, and only fragments of one anchor can share
strings. Whole copies of an earlier text go first. Anchors of a single document
are then dropped with a bit table of fixed size, and equal fragments count once,
which also splits up passages that very many documents share.

Where one anchor has several distinct fragments, these are read and dealt into buckets by anchor. In each, small shards
are sorted and transformed on their own. Their transforms are then merged by
refining an interleave: each pass orders all suffixes by one more byte, reading
only the transforms, so no suffix is compared again. Suffixes that still lie
together after 50 passes share a prefix of 50 bytes; these are the repeats.

A phrase that very many documents hold in differing sentences gives one anchor
a distinct fragment for each of them. Such crowded anchors are not merged in
one task: their strings are dealt singly, by hash.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundmart.llm.common import packed, raw_bytes, same_document, with_columns, word_hashes
from fundmart.session import stored

LENGTH = 50
ANCHOR = 24  # a multiple of 8; shorter strings recur by chance too often
LONGEST_RUN = 64  # string starts in one fragment
SLOTS = 1 << 29
RANGE = 1 << 18  # slots whose anchors are counted together
BITS = 32768  # of one row of the bit table
TOGETHER = 1 << 22  # anchors that a task sorts before it passes them on
SHARD_BYTES = 1 << 16
BUCKET_BYTES = 1 << 18  # what a merge reads in each pass stays in the processor's cache
CROWD = 10_000  # distinct fragments of one anchor that a task merges at most


def fragments(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, start, number of strings) of each run of 50-byte strings with one anchor."""
    if len(text) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    h = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)

    def followed(by: np.ndarray) -> np.ndarray:
        return (h[: len(by)] ^ (h[: len(by)] >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F) + by

    for reach in (1, 2, 4):  # a hash of 1, 2, 4 and then 8 bytes
        h = followed(h[reach:])
    eight = h
    for reach in range(8, ANCHOR, 8):
        h = followed(eight[reach:])
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x165667B19E3779F9)
    h ^= h >> np.uint64(32)
    window, reach = LENGTH - ANCHOR + 1, 1
    while 2 * reach <= window:
        h = np.minimum(h[:-reach], h[reach:])
        reach *= 2
    h = np.minimum(h[: len(h) - (window - reach)], h[window - reach :])
    start = np.flatnonzero(np.append(True, h[1:] != h[:-1]))
    size = np.diff(np.append(start, len(h)))
    parts = -(-size // LONGEST_RUN)
    shift = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * LONGEST_RUN
    start, size = np.repeat(start, parts) + shift, np.minimum(np.repeat(size, parts) - shift, LONGEST_RUN)
    return h[start], start, size


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each document, packed by the range that their slots fall in.

    32 bits tell the anchors of a range apart: those of the slot and 14 more.
    """

    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        anchors = np.concatenate(found)
        part = (anchors % np.uint64(SLOTS)) // np.uint64(RANGE)
        rest = (anchors // np.uint64(SLOTS)) % np.uint64((1 << 32) // RANGE) * np.uint64(RANGE) + anchors % np.uint64(RANGE)
        keys = np.sort(part << np.uint64(32) | rest)
        keys = keys[np.append([True, True], keys[2:] != keys[:-2])[: len(keys)]]  # twice tells as much as more often
        part = (keys >> np.uint64(32)).astype(np.int32)
        start = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
        ends = np.append(start, len(part)).astype(np.int32) * 4
        values = pa.BinaryArray.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(keys.astype(np.uint32))])
        return pa.RecordBatch.from_arrays([pa.array(part[start]), values], ["part", "anchors"])

    found, held = [], 0
    for batch in batches:
        for text in raw_bytes(batch.column("text")):
            found.append(np.unique(fragments(text)[0]))
            held += len(found[-1])
            if held >= TOGETHER:
                yield packed(found)
                found, held = [], 0
    if found:
        yield packed(found)


def _twice(table: pa.Table) -> pa.Table:
    """A bit for every slot of a range, set where an anchor comes twice."""
    anchors = np.sort(np.concatenate([np.frombuffer(a, np.uint32) for a in table.column("anchors").to_pylist()]))
    bits = np.zeros(RANGE, bool)
    bits[anchors[1:][anchors[1:] == anchors[:-1]] % RANGE] = True
    return pa.Table.from_arrays([table.column("part")[:1], pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["part", "bits"])


def _bit_table(parts: DataFrame) -> Broadcast:
    """The bits of all slots, given by rows of equally many, for the tasks that look them up; its size is fixed.

    Each row stays compressed by itself, so that only tasks hold the whole table.
    """
    rows = {part: zlib.compress(found, 1) for part, found in stored(parts).toLocalIterator()}
    return parts.sparkSession.sparkContext.broadcast(rows)


def _slots(table: Broadcast) -> np.ndarray:
    """The bit table, eight slots a byte."""
    slots = np.zeros(SLOTS // 8, np.uint8)
    for part, row in table.value.items():
        found = np.frombuffer(zlib.decompress(row), np.uint8)
        slots[part * len(found) : (part + 1) * len(found)] = found
    return slots


def _repeated(documents: DataFrame) -> Broadcast:
    """The bit table of the anchors that two documents use."""
    anchors = documents.select("text").mapInArrow(_anchors, "part int, anchors binary")
    return _bit_table(anchors.groupBy("part").applyInArrow(_twice, "part int, bits binary"))


def _differing(several: DataFrame) -> Broadcast:
    """The bit table of the given anchors."""
    slots = several.select(F.col("anchor").bitwiseAND(F.lit(SLOTS - 1)).alias("slot"))
    bits = F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit(BITS - 1)))
    return _bit_table(slots.groupBy(F.shiftright("slot", 15).cast("int").alias("part")).agg(bits.alias("bits")))


def _held(text: bytes, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """(anchor, start, number of strings, bytes) of the fragments whose anchors have their bit set."""
    anchor, start, size = fragments(text)
    slot = (anchor % np.uint64(SLOTS)).astype(np.int64)
    held = np.flatnonzero((table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1)
    anchor, start, size = anchor[held].view(np.int64), start[held], size[held]
    return anchor, start, size, [text[a : a + n + LENGTH - 1] for a, n in zip(start.tolist(), size.tolist(), strict=True)]


def _cut(batches: Iterator[pa.RecordBatch], shared: Broadcast, names: list[str]) -> Iterator[pa.RecordBatch]:
    """The fragments of each document whose anchors others use as well, named by anchor and a hash."""
    table = _slots(shared)
    for batch in batches:
        none = np.zeros(0, np.int64)
        owner, anchors, keys, starts, sizes = [none], [none], [none], [none], [none]
        for i, text in enumerate(raw_bytes(batch.column("text"))):
            anchor, start, size, texts = _held(text, table)
            owner.append(np.full(len(start), i))
            anchors.append(anchor)
            keys.append(word_hashes(texts).view(np.int64))
            starts.append(start)
            sizes.append(size)
        rows = pa.array(np.concatenate(owner))
        numbers = [pa.array(np.concatenate(x).astype(np.int64)) for x in (anchors, keys, starts, sizes)]
        yield pa.RecordBatch.from_arrays([batch.column("id").take(rows), batch.column("h").take(rows), *numbers], names)


def _texts(batches: Iterator[pa.RecordBatch], differing: Broadcast) -> Iterator[pa.RecordBatch]:
    """The bytes of fragments whose anchors have their bit set, once in a batch."""
    table = _slots(differing)
    for batch in batches:
        found = {}
        for text in raw_bytes(batch.column("text")):
            anchor, _, _, texts = _held(text, table)
            found.update(zip(zip(anchor.tolist(), word_hashes(texts).view(np.int64).tolist(), strict=True), texts, strict=True))
        anchors, keys = ([name[i] for name in found] for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(anchors, pa.int64()), pa.array(keys, pa.int64()), pa.array(found.values(), pa.binary())], ["anchor", "key", "text"])


def transform(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of the texts, each ended by a 0 byte, and the places of its suffixes."""
    joined = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    n, ended = len(joined), joined == 0
    bits = np.uint64((n + 255).bit_length())
    # Suffixes are ranked by their first byte, then by 2, 4, 8 and so on, until all differ. Ends rank by text.
    rank = np.where(ended, np.cumsum(ended), len(texts) + joined.astype(np.int64)).astype(np.uint64)
    reach = 1
    while True:
        keys = np.arange(n, dtype=np.uint64)
        keys[: n - reach] |= rank[reach:] << bits
        keys |= rank << (bits + bits)
        keys.sort()
        places = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        keys >>= bits
        new = np.append(True, keys[1:] != keys[:-1])
        if new.all():
            return joined[places - 1], places
        rank[places] = np.cumsum(new)
        reach *= 2


def merge(transforms: list[np.ndarray], depth: int) -> np.ndarray:
    """Merge transforms until suffixes are ordered by ``depth`` bytes; the group of equal prefixes of each suffix."""
    symbols = np.concatenate(transforms)
    shard = np.repeat(np.arange(len(transforms), dtype=np.uint16), [len(t) for t in transforms])
    ended = shard[symbols == 0]  # one for each text, in the order of shards
    group = np.zeros(len(symbols), np.int32)
    for _ in range(depth):
        place = np.argsort(shard, kind="stable")
        read = np.empty_like(symbols)
        read[place] = symbols
        order = np.argsort(read, kind="stable")
        read, group, shard = read[order], group[order], shard[order]
        shard[: len(ended)] = ended
        new = np.append(True, (read[1:] != read[:-1]) | (group[1:] != group[:-1]))
        new[: len(ended) + 1] = True  # a text's end equals nothing
        group = np.cumsum(new, dtype=np.int32) - 1
    return group[np.argsort(shard, kind="stable")]


def _first_holders(table: pa.Table, names: list[str]) -> pa.Table:
    """For the fragments of a bucket, their runs of strings and the first document that holds them.

    A fragment that comes once needs only the runs that an earlier document holds.
    """
    kind = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64(), "first": table.schema.field("first").type}))
    # No text holds the byte 255, so it can stand for 0, which ends texts here.
    texts = [t.replace(b"\0", b"\xff") for t in table.column("text").to_pylist()]
    first = table.column("first").to_pylist()
    order = sorted(range(len(first)), key=lambda i: (first[i]["id"] is not None, first[i]["id"], first[i]["h"]))
    rank = np.empty(len(first), np.int64)
    rank[order] = np.arange(len(first))
    sizes = np.array([len(t) + 1 for t in texts])
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SHARD_BYTES)) + 1
    bounds = [0, *cuts.tolist(), len(texts)]
    parts = [transform(texts[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
    begin = np.cumsum([0, *(len(p) for _, p in parts)])
    group = np.empty(begin[-1], np.int64)
    group[np.concatenate([p + b for (_, p), b in zip(parts, begin, strict=False)])] = merge([t for t, _ in parts], LENGTH)
    owner = np.repeat(np.arange(len(texts)), sizes)
    best = np.full(group.max() + 1, len(texts))
    np.minimum.at(best, group, rank[owner])
    held, rows, runs = best[group], [], []
    begins = np.cumsum(sizes) - sizes
    earlier = np.logical_or.reduceat(held < rank[owner], begins)
    again = table.column("again").to_numpy()
    for i in np.flatnonzero(earlier | again).tolist():
        at = begins[i]
        ranks = held[at : at + sizes[i] - LENGTH]
        change = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(ranks)]
        found = [{"start": a, "stop": b, "first": first[order[ranks[a]]]} for a, b in zip(change, change[1:], strict=False) if again[i] or ranks[a] < rank[i]]
        if found:
            rows.append(i)
            runs.append(found)
    table = table.take(pa.array(rows, pa.int64()))
    return pa.Table.from_arrays([table.column("anchor"), table.column("key"), pa.array(runs, kind)], names)


def _first_holders_of_strings(crowded: DataFrame) -> DataFrame:
    """The same as ``_first_holders`` for fragments of crowded anchors, string by string."""
    starts = F.sequence(F.lit(1), F.octet_length("text") - LENGTH + 1)
    hashes = F.transform(starts, lambda at: F.xxhash64(F.substring(F.col("text"), at, F.lit(LENGTH))))
    strings = stored(crowded.select("anchor", "key", "first", F.posexplode(hashes).alias("start", "string")))
    first = strings.groupBy("anchor", "string").agg(F.min("first").alias("first"))
    start = F.col("start").cast("long")
    run = F.struct(start.alias("start"), (start + 1).alias("stop"), "first")
    return strings.drop("first").join(first, ["anchor", "string"]).groupBy("anchor", "key").agg(F.collect_list(run).alias("runs"))


def _whole_copies(documents: DataFrame) -> DataFrame:
    """(id, h) of the documents of 50 bytes or more whose whole text an earlier one has."""
    long = documents.where(F.octet_length("text") >= LENGTH)
    named = stored(long.select("id", "h", F.md5("text").alias("digest")))
    first = named.groupBy("digest").agg(F.min(F.struct("id", "h")).alias("first"), F.count("*").alias("rows")).where(F.col("rows") > 1)
    return stored(named.join(first, "digest").where(F.col("first") < F.struct("id", "h")).select("id", "h").distinct())


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(id, h, spans): the byte ranges of ``documents`` (id, h, text) covered by strings of earlier ones."""
    schema = T.StructType([documents.schema["id"], documents.schema["h"]])
    for number in ("anchor", "key", "at", "size"):
        schema = schema.add(number, T.LongType())
    own = F.struct("id", "h")
    shared = _repeated(documents)
    found = stored(documents.select("id", "h", "text").mapInArrow(partial(_cut, shared=shared, names=schema.names), schema))
    shared.destroy()
    distinct = stored(found.groupBy("anchor", "key").agg(F.min(own).alias("first"), F.min("size").alias("size"), (F.count("*") > 1).alias("again")))

    # A fragment alone with its anchor shares strings with its own copies only, so its bytes are not needed.
    # One that comes once and holds its strings first has no repeats.
    several = stored(distinct.groupBy("anchor").count().where(F.col("count") > 1))
    run = F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("stop"), "first")
    alone = distinct.where("again").join(several, "anchor", "left_anti").select("anchor", "key", F.array(run).alias("runs"))
    differing = _differing(several)
    texts = documents.select("text").mapInArrow(partial(_texts, differing=differing), "anchor long, key long, text binary")
    texts = texts.groupBy("anchor", "key").agg(F.max("text").alias("text"))
    rivals = stored(distinct.drop("size").join(several, "anchor").join(texts, ["anchor", "key"]))
    differing.destroy()

    crowded = rivals.where(F.col("count") > CROWD)
    merging = rivals.where(F.col("count") <= CROWD).drop("count")
    size = merging.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket = F.pmod("anchor", F.lit(max(1, math.ceil(size / BUCKET_BYTES))))
    run = T.StructType().add("start", T.LongType()).add("stop", T.LongType()).add("first", distinct.schema["first"].dataType)
    kind = T.StructType().add("anchor", T.LongType()).add("key", T.LongType()).add("runs", T.ArrayType(run))
    holders = partial(_first_holders, names=kind.names)
    merged = merging.groupBy(bucket).applyInArrow(lambda table: holders(table), kind)
    held = stored(alone.union(merged).union(_first_holders_of_strings(crowded)))
    spans = found.drop("size").join(held, ["anchor", "key"]).select("id", "h", "at", F.explode("runs").alias("run")).where(F.col("run.first") < own)
    span = F.struct((F.col("at") + F.col("run.start")).alias("start"), (F.col("at") + F.col("run.stop") + LENGTH - 1).alias("stop"))
    return spans.groupBy("id", "h").agg(F.collect_set(span).alias("spans"))


def drop_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add n_bytes, n_removed, n_spans (maximal removed runs) and kept, the remaining bytes.

    Strings are judged on the input, not on what is left of it. Null and
    empty texts and those under 50 bytes stay whole. Rows repeating both id and
    text are one document and keep the same bytes. Columns of the same names
    are replaced.
    """
    documents = packed(docs, id_col, text_col)
    copies = _whole_copies(documents)
    spans = repeated_spans(documents.join(copies, same_document(documents, copies), "left_anti"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(None).cast("long").alias("stop")))
    spans = stored(spans.union(copies.select("id", "h", whole)))

    def remove(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for text, ranges in zip(raw_bytes(texts), found.to_pylist(), strict=True):
            kept, at, runs = [], 0, 0
            # A span without an end reaches to the end of the text.
            for start, stop in sorted((r["start"], len(text) if r["stop"] is None else r["stop"]) for r in ranges or []):
                runs += start > at or not runs
                kept.append(text[at : max(at, start)])
                at = max(at, stop)
            left = b"".join([*kept, text[at:]])
            rows.append({"n_bytes": len(text), "n_removed": len(text) - len(left), "n_spans": runs, "kept": left})
        return pa.array(rows, pa.struct({"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}))

    cut = F.arrow_udf(remove, "n_bytes long, n_removed long, n_spans long, kept binary").asNondeterministic()
    marked = documents.join(spans, same_document(documents, spans), "left").select("row", cut("text", "spans").alias("cut"))
    return with_columns(marked, **{c: F.col("cut")[c] for c in ("n_bytes", "n_removed", "n_spans", "kept")})

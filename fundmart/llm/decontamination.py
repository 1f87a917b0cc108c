"""Finding benchmark text in a corpus with a distributed positional inverted index.

The corpus is indexed in shards of a few million words: for each term that
the benchmark uses, the sorted places where it occurs. The index is stored
once in the session's shared folder, and its term counts tell which term of a
phrase is rarest.
A phrase is looked up from its rarest term on: that term's postings, shifted
by its place in the phrase, are the candidate starts, and each further term,
rarest first, keeps only the candidates that its own shifted postings hold.
With ``slop`` above 0 a term may lie that many words from its place, which
gives proximity matches.

The benchmark is taken in blocks of bounded size, so what the driver holds
and broadcasts is bounded for any benchmark; usually it is one block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundmart.llm.common import column, packed, raw_bytes, same_document, with_columns
from fundmart.session import stored

# Lower-cases A-Z and blanks every ASCII character but letters and digits.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
SHARD_WORDS = 2_000_000
CANDIDATES = 1_000_000  # places looked at together


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return text.translate(_FOLD).split()


def _one(values: pa.Array) -> pa.Array:
    """A single list that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _index(batches: Iterator[pa.RecordBatch], terms: Broadcast, names: list[str]) -> Iterator[pa.RecordBatch]:
    number = {t: i for i, t in enumerate(terms.value)}

    def shard(ids: pa.Array, hashes: pa.Array, found: list[np.ndarray]) -> pa.RecordBatch:
        at = np.concatenate(found)
        places = np.flatnonzero(at >= 0).astype(np.int32)
        places = places[np.argsort(at[places], kind="stable")]
        held, counts = np.unique(at[places], return_counts=True)
        lists = [ids, hashes, pa.array([len(x) for x in found], pa.int32()), pa.array(held, pa.int32()), pa.array(counts, pa.int32())]
        return pa.RecordBatch.from_arrays([*map(_one, lists), pa.array([places.tobytes()])], names=names)

    for batch in batches:
        found, total, start = [], 0, 0
        for i, text in enumerate(raw_bytes(batch.column("text"))):
            words = words_of(text)
            found.append(np.fromiter(map(number.get, words, repeat(-1)), np.int32, len(words)))
            total += len(words)
            if total >= SHARD_WORDS or i == batch.num_rows - 1:
                yield shard(batch.column("id")[start : i + 1], batch.column("h")[start : i + 1], found)
                found, total, start = [], 0, i + 1


def build_index(documents: DataFrame, terms: list[bytes]) -> DataFrame:
    """Index the terms in ``documents`` (id, h, text): a row per shard, stored in the shared folder.

    A row lists its documents (ids, hashes, and lengths in words) and the
    terms found, by number, with their counts; places holds the terms'
    places in the shard as 32-bit integers, term after term, each ascending.
    """
    schema = T.StructType().add("ids", T.ArrayType(documents.schema["id"].dataType)).add("hashes", T.ArrayType(T.LongType()))
    for numbers in ("lengths", "terms", "counts"):
        schema = schema.add(numbers, T.ArrayType(T.IntegerType()))
    schema = schema.add("places", T.BinaryType())
    known = documents.sparkSession.sparkContext.broadcast(terms)
    return stored(documents.select("id", "h", "text").mapInArrow(partial(_index, terms=known, names=schema.names), schema))


def _search(batches: Iterator[pa.RecordBatch], phrases: Broadcast, slop: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    words, order, items, item_ids = phrases.value
    rows = np.arange(len(words))
    size = (order >= 0).sum(axis=1)
    for batch in batches:
        for r in range(batch.num_rows):
            ids, hashes, lengths, terms, counts = (batch.column(c)[r].values for c in range(5))
            places = np.frombuffer(batch.column(5)[r].as_py(), np.int32).astype(np.int64)
            counts, terms, ends = np.asarray(counts), np.asarray(terms), np.cumsum(np.asarray(lengths), dtype=np.int64)
            span = int(ends[-1]) + 1
            postings = np.repeat(terms.astype(np.int64), counts) * span + places
            often = np.zeros(max(words.max(initial=0), terms.max(initial=0)) + 1, np.int64)
            often[terms] = counts
            begin = np.cumsum(often) - often
            rarest = words[rows, order[:, 0]]
            load = np.cumsum(often[rarest])
            found = []
            for part in np.split(rows, np.searchsorted(load, np.arange(CANDIDATES, load[-1], CANDIDATES))) if len(rows) else []:
                n = often[rarest[part]]
                phrase = np.repeat(part, n)
                place = places[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begin[rarest[part]], n)]
                doc = np.searchsorted(ends, place, side="right")
                start = place - order[phrase, 0]
                for i in range(1, order.shape[1]):
                    shift = order[phrase, i]
                    first, last = (ends[doc - 1] * (doc > 0)), ends[doc] - 1
                    low = np.maximum(start + shift - slop, first)
                    high = np.minimum(start + shift + slop, last)
                    term = words[phrase, shift] * span
                    at = np.minimum(np.searchsorted(postings, term + low), len(postings) - 1)
                    keep = (shift < 0) | ((low <= high) & (postings[at] >= term + low) & (postings[at] <= term + high))
                    phrase, doc, start = phrase[keep], doc[keep], start[keep]
                found.append(np.stack([doc, items[phrase], start, start + size[phrase]], axis=1))
            hits = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
            if len(hits):
                # Overlapping hits of one item in one document are one match.
                hits = hits[np.lexsort((hits[:, 2], hits[:, 1], hits[:, 0]))]
                new = np.ones(len(hits), bool)
                new[1:] = (hits[1:, :2] != hits[:-1, :2]).any(axis=1) | (hits[1:, 2] > hits[:-1, 3])
                first = np.flatnonzero(new)
                stop = np.maximum.reduceat(hits[:, 3], first)
                doc, item, start, _ = hits[first].T
                base = np.where(doc > 0, ends[doc - 1], 0)
                bounds = [np.maximum(start - base, 0), np.minimum(stop, ends[doc]) - base]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(doc)), hashes.take(pa.array(doc)), item_ids.take(pa.array(item)), *(pa.array(b, pa.int32()) for b in bounds)],
                    names=names,
                )


def _phrases(items: list[Row], window: int) -> tuple[dict[bytes, int], np.ndarray, np.ndarray]:
    """Numbered terms; each item's windows as rows of terms, filled up with -1; the item of each."""
    number: dict[bytes, int] = {}
    rows, owner = [], []
    for i, item in enumerate(items):
        words = [number.setdefault(w, len(number)) for w in words_of((item["text"] or "").encode())]
        windows = dict.fromkeys(tuple(words[at : at + window]) for at in range(max(1, len(words) - window + 1)) if words)
        rows += [(*w, *[-1] * (window - len(w))) for w in windows]
        owner += [i] * len(windows)
    return number, np.array(rows, np.int64).reshape(-1, window), np.array(owner, np.int64)


def find_passages(
    documents: DataFrame, benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", window: int = 10, slop: int = 0, block_mb: int = 8
) -> DataFrame:
    """Where ``documents`` (id, h, text) hold ``window`` consecutive words of a benchmark item.

    Returns (id, h, item, start, stop), the item's id as text and stop exclusive, in words of the
    document; overlapping hits of one item are one row. An item of fewer words
    is one window; one without words, or null, matches nothing.
    """
    items = benchmark.select(column(item_col).cast("string").alias("item"), column(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / (block_mb * 1_000_000)))
    schema = T.StructType([documents.schema["id"], documents.schema["h"], items.schema["item"]])
    schema = schema.add("start", T.IntegerType()).add("stop", T.IntegerType())
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        number, words, owner = _phrases(rows, window)
        index = build_index(documents, list(number))
        counts = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.sum("t.counts"))
        often = np.zeros(len(number) + 1)
        for term, n in counts.collect():
            often[term] = n
        often[-1] = np.inf  # what fills up short windows comes last
        order = np.argsort(often[words], axis=1, kind="stable")
        order[np.take_along_axis(words, order, axis=1) < 0] = -1
        item_ids = pa.array([r["item"] for r in rows], pa.string())
        phrases = documents.sparkSession.sparkContext.broadcast((words, order, owner, item_ids))
        found.append(index.mapInArrow(partial(_search, phrases=phrases, slop=slop, names=schema.names), schema))
    return reduce(DataFrame.union, found)


def _hits(passages: DataFrame) -> DataFrame:
    """Per document: the words inside any passage, counted once, and the items found."""
    spans = F.array_sort(F.collect_set(F.struct("start", "stop")))
    begin = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("stop"))

    def cover(done, span):
        fresh = F.greatest(span["stop"] - F.greatest(span["start"], done["stop"]), F.lit(0))
        return F.struct((done["covered"] + fresh).alias("covered"), F.greatest(done["stop"], span["stop"]).alias("stop"))

    return (
        passages.groupBy("id", "h")
        .agg(spans.alias("spans"), F.array_sort(F.collect_set(F.col("item"))).alias("items"))
        .select("id", "h", F.aggregate("spans", begin, cover)["covered"].alias("n_hit"), "items")
    )


def mark_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **search) -> DataFrame:
    """Add n_words, n_hit (words in benchmark passages), items (their ids as sorted text) and contaminated.

    A null or empty text has no words and is clean. Items without an id count
    as hits but are not listed. Rows repeating both id and text get the same
    result. With an empty benchmark every document is clean. Columns of the
    same names are replaced. ``search`` goes to :func:`find_passages`.
    """
    documents = packed(docs, id_col, text_col)
    hits = stored(_hits(find_passages(documents, benchmark, **search)))
    marked = documents.withColumn("words", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)))
    marked = marked.join(hits, same_document(marked, hits), "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return with_columns(marked, n_words=F.col("words").cast("long"), n_hit=n_hit, items=items, contaminated=n_hit > 0)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **search) -> DataFrame:
    """Only the rows whose text quotes no benchmark passage."""
    documents = packed(docs, id_col, text_col)
    found = stored(find_passages(documents, benchmark, **search).select("id", "h").distinct())
    return with_columns(documents.join(found, same_document(documents, found), "left_anti"))
